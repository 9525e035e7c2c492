"""Readers, writers, catalog, JSON and generator functions, and the user-function surface."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from trawl.functions import fields
from trawl.functions import json as fjson
from trawl.operators import matrix, udfs
from trawl.sources import files


def test_readers_and_writers_round_trip(spark, workdir):
    df = spark.createDataFrame([(1, "a b", None), (2, "", 3.5)], "id int, text string, x double")
    files.write_csv(df, f"{workdir}/csv", header=True)
    back = files.read_csv(spark, f"{workdir}/csv", header=True, schema="id int, text string, x double")
    # empty fields come back as null
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a b", None), (2, None, 3.5)]
    as_text = files.read_csv(spark, f"{workdir}/csv", header=True)
    assert all(t == "string" for _, t in as_text.dtypes)
    files.write_parquet(df, f"{workdir}/pq", partition_by=["id"])
    part = files.read_partition(spark, f"{workdir}/pq/id=2", base_path=f"{workdir}/pq")
    assert part.columns[-1] == "id" and part.first()["x"] == 3.5
    with pytest.raises(Exception):
        files.write_parquet(df, f"{workdir}/pq")
    files.write_text(files.pair_lines(df, "id", "text"), f"{workdir}/txt")
    assert sorted(r["line"] for r in files.read_text(spark, f"{workdir}/txt").collect()) == ["(1,a b)", "(2,)"]
    spark.createDataFrame([("1|x|2.5",), ("2|y|",)], "v string").write.text(f"{workdir}/pipe")
    d = files.read_delimited(spark, f"{workdir}/pipe", "|", "a int, b string, c double")
    assert sorted(tuple(r) for r in d.collect()) == [(1, "x", 2.5), (2, "y", None)]
    with open(f"{workdir}/people.json", "w") as fh:
        json.dump([{"name": "a", "age": 1}, {"name": "b", "age": None}], fh, indent=1)
    assert files.read_json(spark, f"{workdir}/people.json", multiline=True).count() == 2


def test_sql_over_views_and_catalog(spark):
    df = files.from_rows(spark, [(1,), (2,)], "n int")
    out = files.sql_over_views(spark, "SELECT sum(n) AS s FROM nums", {"nums": df})
    assert out.first()["s"] == 3
    g = files.sql_over_views(spark, "SELECT count(*) AS c FROM global_temp.gnums", {"gnums": df}, global_scope=True)
    assert g.first()["c"] == 2
    assert "default" in [r[0] for r in files.list_catalog(spark).collect()]
    assert files.inclusive_range(spark, 1, 5).count() == 5


def test_json_functions(spark):
    click = {"curpage": "home", "client_ip": "1.2.3.4", "timestamp": 1772323200,
             "terminal": {"mode": "x", "uid": "u1"}}
    df = spark.createDataFrame([(json.dumps(click),), ("{bad",)], "j string")
    row = df.select(fjson.json_path("j", "$.terminal.uid").alias("uid"), fjson.is_json_object("j").alias("ok"),
                    fjson.json_parse("j", "curpage string, `timestamp` long, terminal map<string,string>").alias("p"),
                    ).collect()
    assert row[0]["uid"] == "u1" and row[0]["ok"] and not row[1]["ok"]
    assert row[0]["p"]["terminal"]["mode"] == "x"
    fields_row = df.select(fjson.json_fields("j", "curpage", "client_ip")).first()
    assert tuple(fields_row) == ("home", "1.2.3.4")
    rendered = spark.range(1).select(fjson.json_render(F.lit("a").alias("k"), F.lit(1).alias("v")).alias("t"))
    assert rendered.first()["t"] == '{"k":"a","v":1}'
    arr = spark.createDataFrame([('[{"source":"s","monthSales":3}]',)], "j string")
    assert arr.select(fjson.json_array_rows("j", "source string, monthSales long")).first()["monthSales"] == 3


def test_generators(spark):
    df = spark.createDataFrame([(1, ["a", "b"], "x,y", "1,2"), (2, [], "z", "3")],
                               "id int, arr array<string>, p string, q string")
    assert df.select(fields.explode_array("arr")).count() == 2
    assert df.select(fields.explode_array("arr", outer=True)).count() == 3
    assert df.select(fields.explode_positions("arr")).columns == ["pos", "col"]
    assert fields.split_product(df, ["p", "q"]).count() == 5
    m = spark.createDataFrame([("a1=1&b_2=&c=3",)], "u string").select(F.posexplode(fields.regex_matches("u", r"[A-Za-z0-9_]+=[^&]*")))
    assert [r["col"] for r in m.collect()] == ["a1=1", "b_2=", "c=3"]


def test_user_functions(spark):
    df = spark.createDataFrame([(["a", "b"],), (None,)], "t array<string>")
    assert [r[0] for r in df.select(udfs.token_count()("t")).collect()] == [2, 0]

    def mean(v: pd.Series) -> float:
        return float(v.mean())

    agg = udfs.aggregate_udf(mean, "double")
    g = spark.createDataFrame([("k", 1.0), ("k", 3.0)], "k string, v double").groupBy("k").agg(agg("v").alias("m"))
    assert g.first()["m"] == 2.0
    n = spark.createDataFrame([(3,)], "n int")
    native = [r["piece"] for r in udfs.repeated_prefixes(n, "n").collect()]
    assert native == ["a", "aa", "aaa"]
    spark.udtf.register("repeated_prefixes", udfs.RepeatedPrefixes)
    via_udtf = [r["piece"] for r in spark.sql("SELECT * FROM repeated_prefixes(3)").collect()]
    assert via_udtf == native
    rep = spark.range(1).select(udfs.replace_when(F.lit(1), F.lit(True), F.lit(2)).alias("x")).first()["x"]
    assert rep == 2


def test_iterate_until_counts_down(spark):
    start = spark.createDataFrame([(0,), (5,)], "v long")
    out = udfs.iterate_until(start, lambda d: d.withColumn("v", F.col("v") - 1), F.col("v") > 0,
                             checkpoint_every=2)
    assert sorted(r["v"] for r in out.collect()) == [-1, 0]


def test_row_matrix_shapes(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0])], "idx long, x array<double>")
    assert tuple(matrix.row_matrix_shape(df, "x", "idx").first()) == (3, 2)
    assert tuple(matrix.row_matrix_shape(df, "x").first()) == (2, 2)
    e = matrix.row_entries(df, "x", "idx")
    back = {r["i"]: r["x"] for r in matrix.rows_from_entries(e, 2).collect()}
    assert back == {1: [1.0, 2.0], 2: [3.0, 4.0]}


def test_string_parts(spark):
    row = spark.createDataFrame([(" ab12c ",)], "t string").select(
        fields.string_parts("t", 2, 3, "x:").alias("s")).first()["s"]
    assert (row["part"], row["trimmed"], row["prefixed"], row["length"], row["no_digits"]) == \
        ("ab1", "ab12c", "x: ab12c ", 7, " abc ")
    assert row["chars"] == [" ", "a", "b", "1", "2", "c", " "]
