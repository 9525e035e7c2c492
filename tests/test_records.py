"""Parsing jobs on hand-made odd records (truncated JSON, short records, odd remarks and lines)."""

import json
import struct

from pyspark.sql import functions as F

from trawl.plans import flows, records


def test_flatten_telemetry_odd_bodies(spark):
    # made-up uploads for the test, including a deliberately truncated body
    good = {"type": 1, "mac": "m", "pid": "9", "tt": 100, "st": 101,
            "data": [{"p": 6, "h": [1, 2, 3, 4], "d": [[0, 10, 100, 60, 1, 0], [1, 11, 101, 61]]},
                     {"p": 17, "h": [5, 6], "d": [[0, 1, 2, 3]]}]}
    rows = [(1, json.dumps(good)), (1, json.dumps(good)), (2, json.dumps(good, indent=2)),
            (3, json.dumps(good)[:40]), (4, json.dumps({"type": 1, "data": None})), (5, json.dumps({"data": []}))]
    df = spark.createDataFrame(rows, "upload_id long, body string")
    flat = records.flatten_uploads(df).orderBy("upload_id", "block", "sample").collect()
    assert len(flat) == 6
    first = flat[0]
    assert (first["tsec"], first["packsize"], first["sip"], first["dip"], first["sport"], first["dport"]) == \
        (100, 60, 1, 3, 2, 4)
    assert flat[1]["syn"] is None and flat[2]["dip"] is None and flat[2]["dport"] is None
    bad = records.unparsable_uploads(df).collect()
    assert [r["upload_id"] for r in bad] == [3]


def test_change_values_odd_elements(spark):
    # made-up change records for the test, one deliberately truncated
    payload = {"beforeImages": None, "afterImages": [
        {"precision": 4, "value": "12"}, None, {"type": "ENUM", "value": "PAID"},
        {"charset": "utf8", "value": {"bytes": "  café ★ "}}, {"timestamp": 1, "millis": 2},
        {"charset": "utf8", "value": {"bytes": ""}}]}
    rows = [(1, "t", json.dumps(payload)), (2, "t", json.dumps(payload)[:30]), (3, "t", '{"afterImages": null}')]
    df = spark.createDataFrame(rows, "change_id long, table_name string, payload string")
    out = [(r["pos"], r["value"]) for r in records.change_values(df).orderBy("pos").collect()]
    assert out == [(0, "12"), (2, "PAID"), (3, "  café ★ "), (5, "")]
    assert records.unparsable_changes(df).first()[0] == 1


def test_remark_items_and_totals(spark):
    # made-up settlement remarks for the test
    remark = ("Fee:0.00; OrderDesc:1|2|优选%22#2#Trail Bottle 750ml^CNY137.58^10#果风^CNY12.50^3"
              "#Bad^CNY 1.00^1#Case (Pro)+^CNY0.56^1|; PayRef:1;")
    df = spark.createDataFrame([(1, remark), (2, "OrderDesc:2|1|ShopHub%1#0#|;")], "remark_id long, remark string")
    items = records.remark_items(df).orderBy("item_pos").collect()
    assert [(r["item"], str(r["price"]), r["quantity"]) for r in items] == [
        ("Trail Bottle 750ml", "137.58", 10), ("果风", "12.50", 3), ("Case (Pro)+", "0.56", 1)]
    assert items[0]["platform"] == "优选"
    totals = {r["remark_id"]: (str(r["total"]), r["items"]) for r in records.remark_totals(df).collect()}
    assert totals == {1: ("150.64", 3), 2: ("0.00", 0)}


def test_catalogue_lines(spark):
    # made-up catalogue lines for the test
    lines = ["1|Heat (Le Film): Part II (1995)|14-Mar-1995||http://x.example/t?Heat%20(1995)|" + "|".join("01" * 9 + "1"),
             "2|No Year|01-Jan-1990||http://x.example/a (1990)|" + "|".join(["0"] * 19),
             "3|Blank Date (2001)|||http://x.example/b (2001)(2002) tail|0|1",
             "x|Bad Id (2000)|01-Jan-2000||http://x.example/c (2000)|" + "|".join(["1"] * 19)]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    t = {r["movie_id"]: (r["title"], r["url"]) for r in records.titles(df).collect()}
    assert t == {1: ("Heat (Le Film): Part II", "http://x.example/t?Heat%20(1995)"),
                 3: ("Blank Date", "http://x.example/b (2001)(2002)")}
    ages = {r["movie_id"]: (r["release_year"], r["age"], r["date_missing"]) for r in records.ages(df, 2026).collect()}
    assert ages == {1: (1995, 31, False), 2: (1990, 36, False), 3: (1900, 126, True)}
    genres = {r["genre_pos"]: r["films"] for r in records.genre_counts(df).collect()}
    assert len(genres) == 19 and genres[1] == 2 and genres[0] == 1


def test_flow_lines_parse_and_quarantine(spark, workdir):
    # made-up flow lines for the test, some deliberately malformed
    ok = "02:00:00:00:00:03 10.0.0.6 192.168.60.10 59136 123 93 24645 17 1 2026-03-12 05:44:13"
    lines = [ok, "  " + ok.replace(" 123 ", "  123 ") + "\r", ok.replace("59136", "-"), "short line", "",
             ok.replace("192.168.60.10", "10.9.9.9")]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    good, bad = flows.parse_flow_lines(df)
    got = good.collect()
    assert len(got) == 3 and bad.count() == 3
    assert [r["label"] for r in got] == [0, 0, 1] and got[0]["time"] == "2026-03-12 05:44:13"
    feats = flows.with_feature_vector(good).collect()
    assert all(len(r["features"]) == 8 for r in feats)


def _murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86 32-bit, written out for the test (signed result)."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = struct.unpack_from("<I", data, 4 * i)[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_flow_text_job_writes_features_and_quarantine(spark, workdir):
    # made-up flow lines for the test
    ok = "02:00:00:00:00:03 10.0.0.6 192.168.60.10 59136 123 93 24645 17 1 2026-03-12 05:44:13"
    spark.createDataFrame([(ok,), ("broken",), (ok,)], "v string").coalesce(1).write.text(f"{workdir}/in")
    bad = flows.run_flow_features(spark, f"{workdir}/in", f"{workdir}/out", f"{workdir}/bad")
    assert bad == 1 and spark.read.parquet(f"{workdir}/out").count() == 2


def test_telemetry_csv_export_header_and_quarantine(spark, sf_small, workdir):
    from trawl.sources.files import read_table
    tele = read_table(spark, sf_small, "telemetry", ["upload_id", "body"])
    flat = records.flatten_uploads(tele)
    records.export_telemetry_csv(flat, f"{workdir}/csv")
    back = spark.read.option("header", "true").csv(f"{workdir}/csv")
    assert back.columns == records.TELEMETRY_CSV_HEADER and back.count() == flat.count()
    bad = records.unparsable_uploads(tele).select("upload_id").collect()
    assert all(r["upload_id"] is not None for r in bad)
    n_bad = flows.quarantine_flow_lines(spark, sf_small, f"{workdir}/bad-lines")
    good, _ = flows.parse_flow_lines(read_table(spark, sf_small, "flow_lines"))
    assert n_bad + good.count() == read_table(spark, sf_small, "flow_lines").count()


def test_loading_a_batch_again_changes_nothing_and_late_uploads_correct_earlier_days(spark, workdir):
    def body(day, mac='"m"'):
        return f'{{"mac":{mac},"tt":{day * 86400 + 5},"data":[{{"d":[[0,1,2,30],[0,1]]}},null,{{"d":null}}]}}'

    # Made-up uploads; the last three have no text mac, no whole body and a time in text form.
    first = spark.createDataFrame([(1, body(1)), (1, body(1)), (2, body(2)), (3, body(1, "7")), (4, body(1)[:-3]),
                                   (5, '{"mac":"m","tt":"9"}')], "upload_id long, body string")
    late = spark.createDataFrame([(6, body(1)), (7, '{"mac":"m","tt":86400}')], "upload_id long, body string")

    def load(rows, date):
        records.load_uploads(rows, F.lit(date).cast("date"), workdir)
        return sorted((str(r["day"]), *tuple(r)[2:]) for r in records.daily_load(spark, workdir).collect())

    assert load(first, "1970-01-05") == [("1970-01-02", 1, 2, 30, 1), ("1970-01-03", 1, 2, 30, 1)]
    after = [("1970-01-02", 3, 4, 60, 2), ("1970-01-03", 1, 2, 30, 1)]
    assert load(late, "1970-01-06") == after
    assert load(first, "1970-01-05") == after and load(late, "1970-01-06") == after
    rejected = spark.read.parquet(f"{workdir}/rejected")
    assert sorted(r["upload_id"] for r in rejected.collect()) == [3, 4, 5]
