"""Known answers and brute-force checks of the operators, on small rows built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from trawl.functions.fields import after_first, before_first, parse_event_time, pick_fields, words
from trawl.operators import features, matrix, windows
from trawl.operators.joins import pair_join, range_join, running_sum_by_period
from trawl.plans import capture
from trawl import schemas


def _packets(spark, rows):
    """Made-up capture rows for the test (missing trailing fields are null)."""
    full = [tuple(list(r) + [None] * (17 - len(r))) for r in rows]
    return spark.createDataFrame(full, schemas.PACKETS)


def test_intervals_known_answer(spark):
    rows = [(1000, 0, 60, "a"), (1000, 100, 60, "a"), (1000, 400, 60, "a"), (1000, 50, 60, "b")]
    out = capture.intervals(_packets(spark, rows), bucket_seconds=10).orderBy("smac", "ts").collect()
    assert [r["interval"] for r in out] == [200.0, 100.0, 300.0, 0.0]
    assert {r["http_host"] for r in out} == {"isnull"}
    # o_time is floor(ts / 10 s) - 1 in microseconds
    assert out[0]["o_time"] == 1000 * 1_000_000 // 10_000_000 - 1


def test_intervals_repeated_rows_get_zero_gap(spark):
    rows = [(5, 10, 60, "a"), (5, 10, 60, "a"), (5, 30, 60, "a")]
    out = sorted(r["interval"] for r in capture.intervals(_packets(spark, rows)).collect())
    # the first copy gets the mean of the others (0 and 20), the second 0, the third 20
    assert out == [0.0, 10.0, 20.0]


def test_interval_etl_csv_round_trip(spark, workdir):
    src = f"{workdir}/capture"
    _packets(spark, [(1000, 0, 60, "a"), (1000, 100, 61, "a")]).write.csv(src)
    capture.run_interval_etl(spark, src, f"{workdir}/out")
    back = spark.read.option("header", "true").csv(f"{workdir}/out")
    assert back.columns[-1] == "interval" and back.count() == 2


def test_interval_plan_has_one_exchange(spark):
    df = _packets(spark, [(1, 1, 1, "a")])
    plan = capture.intervals(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_trailing_count_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    ts = sorted(rng.integers(0, 3000, 300).tolist())
    rows = [(int(t), "hot" if i % 3 else "cold") for i, t in enumerate(ts)] + [(ts[5], "hot")]
    df = spark.createDataFrame(rows, "ts long, smac string")
    got = windows.trailing_count(df, ["smac"], "ts", span=100, chunk_width=250)
    got = sorted((r["ts"], r["smac"], r["recent"]) for r in got.collect())
    want = sorted((t, m, sum(1 for t2, m2 in rows if m2 == m and t - 100 <= t2 <= t)) for t, m in rows)
    assert got == want


def test_mean_of_smaller_brute_force(spark):
    rows = [("a", 5), ("a", 5), ("a", 3), ("a", 9), ("a", None), ("b", 1)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = sorted(((r["k"], r["v"], r["mean_smaller"]) for r in windows.mean_of_smaller(df, ["k"], "v").collect()),
                 key=repr)
    assert sorted(got, key=repr) == sorted([("a", 5, 3.0), ("a", 5, 3.0), ("a", 3, None), ("a", 9, 13 / 3),
                                            ("a", None, None), ("b", 1, None)], key=repr)


def test_sequence_number_across_chunks(spark):
    rows = [("d", t) for t in [5, 1, 9, 3, 7, 2]] + [(None, 4), (None, 1)]
    df = spark.createDataFrame(rows, "k string, t int")
    out = windows.sequence_number(df, ["k"], ["t"], chunk=(F.col("t") / 3).cast("int"))
    got = sorted(((r["k"], r["t"], r["seq"]) for r in out.collect()), key=repr)
    want = sorted([("d", t, i + 1) for i, t in enumerate(sorted([5, 1, 9, 3, 7, 2]))] + [(None, 1, 1), (None, 4, 2)],
                  key=repr)
    assert got == want


def test_previous_in_key_crosses_chunks(spark):
    rows = [("u", 1, 10), ("u", 2, 20), ("u", 5, 30), ("v", 1, 7)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    out = windows.moving_sum(df, ["k"], ["t"], "v", chunk=(F.col("t") / 2).cast("int"), out="m")
    assert sorted((r["t"], r["k"], r["m"]) for r in out.collect()) == [(1, "u", 10), (1, "v", 7), (2, "u", 30),
                                                                       (5, "u", 50)]


def test_range_join_strict_bounds(spark):
    ranges = spark.createDataFrame([(10, 20), (20, 40)], "s long, e long")
    points = spark.createDataFrame([(t,) for t in [10, 11, 19, 20, 21, 39, 40, 55]], "t long")
    got = sorted((r["t"], r["s"]) for r in range_join(points, ranges, "t", "s", "e", bin_width=7).collect())
    assert got == [(11, 10), (19, 10), (21, 20), (39, 20)]


def test_running_sum_by_period(spark):
    # Made-up stock movements of three depots.
    rows = [("north", "q1", 400), ("north", "q3", -150), ("north", "q1", 5), ("south", "q2", 70), (None, "q1", 8)]
    df = spark.createDataFrame(rows, "depot string, quarter string, crates int")
    out = sorted((r["depot"], r["quarter"], r["running_sum"]) for r in
                 running_sum_by_period(df, "depot", "quarter", "crates").collect())
    assert out == [("north", "q1", 405), ("north", "q3", 255), ("south", "q2", 70)]


def test_pair_join_nests_whole_records(spark):
    l = spark.createDataFrame([(1, "a")], "k long, x string")
    r = spark.createDataFrame([(1, 9.5)], "k long, y double")
    row = pair_join(l, r, "k", "k").first()
    assert row["left"]["x"] == "a" and row["right"]["y"] == 9.5


def test_feature_expressions_known_answers(spark):
    df = spark.createDataFrame([(v,) for v in [-999.9, -0.5, -0.3, 0.0, 0.2, 999.9, None]], "v double")
    splits = [float("-inf"), -0.5, 0.0, 0.5, float("inf")]
    got = [r["b"] for r in df.select(features.bucket_expr(F.col("v"), splits).alias("b")).collect()]
    assert got == [0.0, 1.0, 1.0, 2.0, 2.0, 3.0, None]
    from trawl.plans.flows import outer_product, polynomial_terms, unit_norm
    one = spark.createDataFrame([(3.0, -1.0)], "x double, y double")
    poly = one.select(polynomial_terms(F.col("x"), F.col("y")).alias("p")).first()["p"]
    assert poly == [3, 9, 27, -1, -3, -9, 1, 3, -1]
    cross = spark.range(1).select(outer_product([F.lit(1.0), F.lit(2.0), F.lit(3.0)],
                                                [F.lit(8.0), F.lit(4.0), F.lit(5.0)]).alias("c")).first()["c"]
    assert cross == [8, 4, 5, 16, 8, 10, 24, 12, 15]
    norm = spark.range(1).select(unit_norm(F.array(F.lit(1.0), F.lit(0.5), F.lit(-1.0)), 1.0).alias("n")).first()["n"]
    assert norm == pytest.approx([0.4, 0.2, -0.4])


def test_svd_and_pca_known_answers(spark):
    a = [[0, 1, 0, 7, 0], [2, 0, 3, 4, 5], [4, 0, 0, 6, 7]]
    df = spark.createDataFrame([([float(v) for v in r],) for r in a], "x array<double>")
    cov = matrix.covariance(df, "x", 5)
    _, comps = matrix.top_eigen(cov, 1)
    proj = sorted(abs(r["p"][0]) for r in df.select(matrix.project(F.col("x"), comps).alias("p")).collect())
    assert proj == pytest.approx(sorted([1.6486, 4.6451, 6.4289]), abs=1e-4)
    vals, vecs = matrix.truncated_svd(df, "x", 5, 2)
    assert vals == pytest.approx(np.linalg.svd(np.array(a, float), compute_uv=False)[:2])
    assert all(np.abs(vecs[:, c]).argmax() == vecs[:, c].argmax() for c in range(2))


def test_transpose_times_self(spark):
    e = spark.createDataFrame([(0, 0, 1.0), (0, 1, 2.0), (1, 1, 3.0)], "i long, j long, value double")
    got = {(r["j"], r["k"]): r["value"] for r in matrix.transpose_times_self(e).collect()}
    dense = np.array([[1.0, 2.0], [0.0, 3.0]])
    g = dense.T @ dense
    assert got == {(0, 0): g[0, 0], (0, 1): g[0, 1], (1, 0): g[1, 0], (1, 1): g[1, 1]}


def test_line_parsing_functions(spark):
    rows = [("2026-03-01 00:00:05,a b  c ",), ("1772323200000,x",), ("no comma here",), ("bad,y",)]
    df = spark.createDataFrame(rows, "line string")
    out = df.select(parse_event_time(before_first("line")).alias("t"), words(after_first("line")).alias("w")).collect()
    assert [r["w"] for r in out] == [["a", "b", "c"], ["x"], ["no", "comma", "here"], ["y"]]
    assert out[2]["t"] is None and out[3]["t"] is None
    assert str(out[0]["t"]) == "2026-03-01 00:00:05" and str(out[1]["t"]) == "2026-03-01 00:00:00"
    rec = spark.createDataFrame([("a\u0001b",)], "v string").select(*pick_fields("v", {"x": 0, "y": 1, "z": 5}))
    assert tuple(rec.first()) == ("a", "b", None)


def test_java_split_keeps_inner_empties(spark):
    df = spark.createDataFrame([("a  b ",), ("",)], "s string")
    out = [r["w"] for r in df.select(words("s", drop_empty=False).alias("w")).collect()]
    assert out == [["a", "", "b"], [""]]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_frequency_index_joined_either_way(spark, monkeypatch, broadcast_bytes):
    from trawl.operators import encoding
    monkeypatch.setattr(encoding, "BROADCAST_BYTES", broadcast_bytes)
    df = spark.createDataFrame([(c,) for c in "abacabdxyzzz"] + [(None,)], "c string")
    got = {r["c"]: r["c_label"] for r in encoding.frequency_index(df, ["c"]).collect()}
    assert got == {"a": 0.0, "z": 1.0, "b": 2.0, "c": 3.0, "d": 4.0, "x": 5.0, "y": 6.0, None: None}


def test_total_before_carries_sums_over_ranges(spark):
    rows = [(g, i, i % 3) for g, n in (("hot", 500), ("small", 4)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, i int, n int").repartition(7)
    got = {(r["g"], r["i"]): r["before"]
           for r in windows.total_before(df, "g", [F.col("i").desc()], "n", "before").collect()}
    assert got == {(g, i): sum(m for h, j, m in rows if h == g and j > i) for g, i, _ in rows}


def test_block_product_splits_the_rows(spark):
    entries = spark.createDataFrame([(i, i % 3, float(i)) for i in range(40)], "i long, j long, value double")
    product = matrix.block_gram(entries, 40, 3, 4)
    got = {(r["i"], r["j"]): r["value"] for r in product.collect() if r["value"]}
    assert got == {(j, j): float(sum(i * i for i in range(40) if i % 3 == j)) for j in range(3)}


def test_occurrence_number_over_splits(spark):
    rows = [("x",)] * 7 + [("y",)] * 2
    df = spark.createDataFrame(rows, "line string").repartition(3)
    got = sorted((r["line"], r["occurrence"]) for r in windows.occurrence_number(df, ["line"]).collect())
    assert got == [("x", i) for i in range(1, 8)] + [("y", 1), ("y", 2)]


def test_scalings_quantiles_and_imputation_known_answers(spark):
    one = spark.createDataFrame([([0.1, -8.0],), ([1.1, -4.0],), ([10.1, 8.0],)], "v array<double>")
    out = features.vector_scalings(one, "v", 2).orderBy(F.col("v")[0]).collect()
    assert [r["minmax"][0] for r in out] == pytest.approx([0.0, 0.1, 1.0])
    assert [r["maxabs"][1] for r in out] == pytest.approx([-1.0, -0.5, 1.0])
    q = spark.createDataFrame([(v,) for v in [18.0, 19.0, 8.0, 5.0, 2.2]], "x double")
    got = {r["x"]: r["bucket"] for r in features.quantile_buckets(q, "x", 3).collect()}
    assert got == {18.0: 2.0, 19.0: 2.0, 8.0: 1.0, 5.0: 1.0, 2.2: 0.0}
    imp = spark.createDataFrame([(v,) for v in [1.0, 2.0, float("nan"), 4.0, 5.0]], "a double")
    filled = [r["a_filled"] for r in features.impute(imp, "a").collect()]
    assert filled == [1.0, 2.0, 3.0, 4.0, 5.0]
    marker = [r["a_filled"] for r in features.impute(imp, "a", missing=1.0).collect()]
    # with a marker, the marker is replaced and NaN is kept
    assert marker[0] == pytest.approx(11 / 3) and math.isnan(marker[2])


def test_frequency_order_and_unseen_known_answer(spark):
    from trawl.plans.media import index_with_unseen
    df = spark.createDataFrame([(c,) for c in ["a", "b", "c", "a", "a", "c"]], "c string")
    d = dict((r["c"], r["idx"]) for r in index_with_unseen(df, "c", "idx").collect())
    assert d == {"a": 0.0, "c": 1.0, "b": 2.0}
    probe = spark.createDataFrame([("a",), ("zz",), (None,)], "c string")
    from trawl.operators.encoding import frequency_dictionary
    fd = frequency_dictionary(df, "c", "idx")
    n = fd.count()
    got = probe.join(fd, "c", "left").select("c", F.coalesce("idx", F.lit(float(n))).alias("i")).collect()
    assert sorted((r["c"] or "", r["i"]) for r in got) == [("", 3.0), ("a", 0.0), ("zz", 3.0)]


def test_purchase_summary_known_answer(spark):
    from trawl.plans.media import summarize_purchases
    # Made-up purchases.
    rows = [("mara", "kettle", 31.25), ("odo", "ladle", 4.0), ("mara", "ladle", 4.5), ("ines", "ladle", None)]
    schema = "user_name string, product string, price double"
    s = summarize_purchases(spark.createDataFrame(rows, schema)).first()
    assert (s["purchases"], s["buyers"], str(s["revenue"])) == (4, 3, "39.75")
    assert (s["best_seller"], s["best_seller_count"]) == ("ladle", 3)
    empty = summarize_purchases(spark.createDataFrame([], schema)).collect()
    assert [(r["purchases"], r["best_seller"]) for r in empty] == [(0, None)]
    tie = [("u", "b", 1.0), ("u", "a", 1.0)]
    t = summarize_purchases(spark.createDataFrame(tie, "user_name string, product string, price double")).first()
    assert t["best_seller"] == "a"


def test_one_hot_drops_last_category(spark):
    from trawl.plans import media
    df = spark.createDataFrame([(1, "x"), (2, "x"), (3, "y"), (4, "z")], "user_id long, gender string")
    idx = media.index_with_unseen(df, "gender", "gender_index")
    slots = F.sequence(F.lit(0), F.col("__n").cast("int") - 2)
    vec = F.transform(slots, lambda s: F.when(s.cast("double") == F.col("gender_index"), 1.0).otherwise(0.0))
    got = {r["gender"]: r["v"] for r in idx.select("gender", vec.alias("v")).collect()}
    assert got["z"] == [0.0, 0.0] and got["x"] == [1.0, 0.0] and got["y"] == [0.0, 1.0]


def test_iterate_until_reports_rows_that_are_left(spark):
    from trawl.operators.udfs import iterate_until
    df = spark.createDataFrame([(1,), (50,)], "n long")
    with pytest.raises(RuntimeError, match="left after 3 rounds"):
        iterate_until(df, lambda d: d.select((F.col("n") - 1).alias("n")), F.col("n") > 0, max_rounds=3)
