"""Semi-structured record jobs: device telemetry JSON, row-change capture JSON, payment
remarks and the film catalogue text.

All parsing is built-in expressions (``from_json``, ``get_json_object``, regular
expressions), evaluated inside generated code; nothing goes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl import schemas
from trawl.functions.fields import split_product
from trawl.functions.json import has_member, is_json_object
from trawl.session import scratch_path
from trawl.sources.files import read_table, write_csv

# ---------------------------------------------------------------- telemetry

TELEMETRY_COLUMNS = ["upload_id", "block", "sample", "tsec", "packsize", "mac", "pid", "sip", "dip", "sport",
                     "dport", "protocol", "len", "flag", "syn", "syn_ack"]
# Column order of the exported CSV.
TELEMETRY_CSV_HEADER = ["tsec", "packsize", "mac", "pid", "sip", "dip", "sport", "dport", "protocol", "len",
                        "flag", "syn", "syn_ack"]


def unique_uploads(telemetry: DataFrame) -> DataFrame:
    """One row per upload id; redeliveries are exact copies, so any copy will do."""
    return telemetry.dropDuplicates(["upload_id"])


def parsed_uploads(telemetry: DataFrame) -> DataFrame:
    """Uploads with ``ok`` (body is a complete JSON object) and the typed ``doc``."""
    return telemetry.withColumn("ok", is_json_object("body")) \
        .withColumn("doc", F.when(F.col("ok"), F.from_json("body", schemas.TELEMETRY_BODY)))


def flatten_uploads(telemetry: DataFrame) -> DataFrame:
    """One row per packet sample ``data[block].d[sample]`` with header and block fields."""
    doc = parsed_uploads(unique_uploads(telemetry)).where("ok")
    blocks = doc.select("upload_id", F.col("doc.mac").alias("mac"), F.col("doc.pid").alias("pid"),
                        F.posexplode("doc.data").alias("block", "b"))
    samples = blocks.select("upload_id", "mac", "pid", "block", F.col("b.p").alias("protocol"),
                            F.col("b.h").alias("h"), F.posexplode("b.d").alias("sample", "d"))
    d, h = F.col("d"), F.col("h")
    return samples.select(
        "upload_id", F.col("block").cast("int"), F.col("sample").cast("int"),
        F.get(d, 2).alias("tsec"), F.get(d, 3).alias("packsize"), "mac", "pid",
        F.get(h, 0).alias("sip"), F.get(h, 2).alias("dip"), F.get(h, 1).alias("sport"), F.get(h, 3).alias("dport"),
        "protocol", F.get(d, 1).alias("len"), F.get(d, 0).alias("flag"), F.get(d, 4).alias("syn"),
        F.get(d, 5).alias("syn_ack"))


def flatten_telemetry(spark: SparkSession, base: str) -> DataFrame:
    return flatten_uploads(read_table(spark, base, "telemetry", ["upload_id", "body"]))


def unparsable_uploads(telemetry: DataFrame) -> DataFrame:
    """Quarantine: upload ids (once each) whose body is not a complete JSON object."""
    return parsed_uploads(unique_uploads(telemetry)).where(~F.col("ok")).select("upload_id", "body")


def export_telemetry_csv(flat: DataFrame, path: str) -> None:
    """Write flattened samples as CSV with the 13-field header."""
    write_csv(flat.select(*TELEMETRY_CSV_HEADER), path, header=True)


FLATTEN_TELEMETRY_SQL = """
WITH u AS (SELECT DISTINCT ON (upload_id) upload_id, body FROM telemetry),
j AS (SELECT upload_id, json_transform(body, '{"mac":"VARCHAR","pid":"VARCHAR",
        "data":[{"p":"INTEGER","h":["BIGINT"],"d":[["BIGINT"]]}]}') AS doc
      FROM u WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
b AS (SELECT upload_id, doc.mac AS mac, doc.pid AS pid, bi - 1 AS block, doc.data[bi] AS blk
      FROM j, range(1, coalesce(len(doc.data), 0) + 1) t(bi)),
s AS (SELECT upload_id, mac, pid, block, blk.p AS protocol, blk.h AS h, si - 1 AS sample, blk.d[si] AS d
      FROM b, range(1, coalesce(len(blk.d), 0) + 1) t(si))
SELECT upload_id, CAST(block AS INTEGER) AS block, CAST(sample AS INTEGER) AS sample, d[3] AS tsec, d[4] AS packsize,
       mac, pid, h[1] AS sip, h[3] AS dip, h[2] AS sport, h[4] AS dport, protocol, d[2] AS len, d[1] AS flag,
       d[5] AS syn, d[6] AS syn_ack
FROM s
"""


def telemetry_headers(spark: SparkSession, base: str) -> DataFrame:
    """Typed header fields and the first block's protocol per upload; bad bodies give nulls."""
    doc = parsed_uploads(unique_uploads(read_table(spark, base, "telemetry", ["upload_id", "body"])))
    data = F.col("doc.data")
    return doc.select(
        "upload_id", F.col("doc.type").alias("type"), F.col("doc.mac").alias("mac"), F.col("doc.pid").alias("pid"),
        F.col("doc.tt").alias("tt"), F.col("doc.st").alias("st"), F.timestamp_seconds("doc.tt").alias("tt_time"),
        F.get(data, 0).getField("p").alias("first_protocol"),
        F.when(F.col("ok"), F.coalesce(F.when(data.isNotNull(), F.size(data)), F.lit(0))).cast("int").alias("blocks"))


TELEMETRY_HEADERS_SQL = """
WITH u AS (SELECT DISTINCT ON (upload_id) upload_id, body FROM telemetry),
v AS (SELECT upload_id, json_transform(body,
               '{"type":"INTEGER","mac":"VARCHAR","pid":"VARCHAR","tt":"BIGINT","st":"BIGINT","data":[{"p":"INTEGER"}]}')
             AS doc FROM u WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
j AS (SELECT u.upload_id, v.upload_id IS NOT NULL AS ok, v.doc FROM u LEFT JOIN v ON u.upload_id = v.upload_id)
SELECT upload_id, doc.type AS type, doc.mac AS mac, doc.pid AS pid, doc.tt AS tt, doc.st AS st,
       to_timestamp(doc.tt) AS tt_time, doc.data[1].p AS first_protocol,
       CASE WHEN ok THEN CAST(coalesce(len(doc.data), 0) AS INTEGER) END AS blocks
FROM j
"""


LOADED_TOTALS = "mac string, uploads long, samples long, bytes long, day date, batch date"


def member_type(path: str) -> Column:
    """The type of a member of the JSON text in ``body`` as it is written there; null if it is absent."""
    return F.schema_of_variant(F.variant_get(F.try_parse_json("body"), path, "variant"))


def load_uploads(uploads: DataFrame, batch: Column, root: str) -> None:
    """Add one batch of uploads to the daily totals under ``root``; loading it again changes nothing.

    ``root/totals`` is partitioned by day and batch, so late uploads only write to the days that they
    correct, and a repeated load replaces what it wrote before. An upload is rejected unless its body is a
    complete JSON object with a text ``mac`` and a whole number ``tt``; those go to ``root/rejected``.
    """
    fine = F.coalesce((member_type("$.mac") == "STRING") & (member_type("$.tt") == "BIGINT"), F.lit(False))
    judged = parsed_uploads(unique_uploads(uploads)).withColumn("accepted", F.col("ok") & fine).withColumn("batch", batch)
    blocks = F.coalesce("doc.data", F.array())
    samples = F.flatten(F.transform(blocks, lambda b: F.coalesce(b["d"], F.array())))
    size = F.aggregate("samples", F.lit(0).cast("long"), lambda total, d: total + F.coalesce(F.get(d, 3), F.lit(0)))
    totals = (judged.where("accepted")
              .select("batch", F.to_date(F.timestamp_seconds("doc.tt")).alias("day"), F.col("doc.mac").alias("mac"), samples.alias("samples"))
              .groupBy("day", "batch", "mac")
              .agg(F.count("*").alias("uploads"), F.sum(F.size("samples").cast("long")).alias("samples"), F.sum(size).alias("bytes")))
    for rows, name, parts in ((totals, "totals", ["day", "batch"]),
                              (judged.where("not accepted").select("upload_id", "body", "batch"), "rejected", ["batch"])):
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts)
         .parquet(f"{root}/{name}"))


def daily_load(spark: SparkSession, root: str) -> DataFrame:
    """The table that ``load_uploads`` keeps: ``day, mac, uploads, samples, bytes, batches``."""
    return (spark.read.schema(LOADED_TOTALS).parquet(f"{root}/totals").groupBy("day", "mac")
            .agg(*(F.sum(c).alias(c) for c in ("uploads", "samples", "bytes")), F.count("*").alias("batches")))


def telemetry_daily_load(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Daily totals per device, loaded in batches, one for each date on which uploads were received.

    Uploads without such a date are a batch of their own. Each load reads only the rows of its date.
    """
    uploads = read_table(spark, base, "telemetry", ["upload_id", "received_at", "body"])
    target = root or scratch_path(spark, "telemetry-load")
    dates = [r[0] for r in uploads.select(F.to_date("received_at").alias("d")).distinct().orderBy("d").collect()]
    for date in dates or [None]:
        start = F.lit(date).cast("timestamp")
        received = F.col("received_at")
        chosen = received.isNull() if date is None else (received >= start) & (received < start + F.expr("INTERVAL 1 DAY"))
        load_uploads(uploads.where(chosen), F.lit(date).cast("date"), target)
    return daily_load(spark, target)


TELEMETRY_DAILY_LOAD_SQL = """
WITH u AS (SELECT DISTINCT ON (upload_id) upload_id, CAST(received_at AS DATE) AS batch, body FROM telemetry),
j AS (SELECT batch, body::JSON AS b FROM u WHERE json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.mac') = 'VARCHAR' AND json_type(body, '$.tt') IN ('BIGINT', 'UBIGINT')),
d AS (SELECT batch, CAST(make_timestamp(CAST(b->>'$.tt' AS BIGINT) * 1000000) AS DATE) AS day, b->>'$.mac' AS mac,
             flatten(list_transform(coalesce(json_transform(b, '{"data":[{"d":[["BIGINT"]]}]}').data, []), lambda x: coalesce(x.d, []))) AS s
      FROM j)
SELECT day, mac, count(*) AS uploads, CAST(sum(len(s)) AS BIGINT) AS samples,
       CAST(sum(coalesce(list_sum(list_transform(s, lambda x: coalesce(x[4], 0))), 0)) AS BIGINT) AS bytes,
       count(DISTINCT coalesce(batch, DATE '0001-01-01')) AS batches
FROM d GROUP BY day, mac
"""


# ---------------------------------------------------------------- change capture

def change_values(change_log: DataFrame) -> DataFrame:
    """Column values of each change's ``afterImages``: ``value`` of precision/type elements,
    ``value.bytes`` of charset elements; nulls and timestamps skipped."""
    images = F.from_json("payload", "struct<afterImages: array<string>>").getField("afterImages")
    ok = change_log.where(is_json_object("payload")).select("change_id", "table_name", images.alias("imgs"))
    el = ok.select("change_id", "table_name", F.posexplode("imgs").alias("pos", "e")).where(F.col("e").isNotNull())
    value = F.when(has_member("e", "precision") | has_member("e", "type"), F.get_json_object("e", "$.value")) \
        .when(has_member("e", "charset"), F.get_json_object("e", "$.value.bytes"))
    keep = has_member("e", "precision") | has_member("e", "type") | has_member("e", "charset")
    return el.where(keep).select("change_id", "table_name", F.col("pos").cast("int"), value.alias("value"))


def change_log_values(spark: SparkSession, base: str) -> DataFrame:
    return change_values(read_table(spark, base, "change_log", ["change_id", "table_name", "payload"]))


def unparsable_changes(change_log: DataFrame) -> DataFrame:
    """Number of payloads that are not complete JSON objects."""
    return change_log.agg(F.count(F.when(~is_json_object("payload"), 1)).alias("unparsable"))


CHANGE_LOG_VALUES_SQL = """
WITH p AS (SELECT change_id, table_name, json_extract(payload, '$.afterImages') AS imgs FROM change_log
           WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
e AS (SELECT change_id, table_name, i AS pos, json_extract(imgs, '$[' || i || ']') AS el
      FROM p, range(0, CAST(CASE WHEN json_type(imgs) = 'ARRAY' THEN json_array_length(imgs) ELSE 0 END AS BIGINT)) t(i))
SELECT change_id, table_name, CAST(pos AS INTEGER) AS pos,
       CASE WHEN list_contains(json_keys(el), 'precision') OR list_contains(json_keys(el), 'type')
            THEN json_extract_string(el, '$.value') ELSE json_extract_string(el, '$.value.bytes') END AS value
FROM e WHERE json_type(el) = 'OBJECT' AND (list_contains(json_keys(el), 'precision') OR
      list_contains(json_keys(el), 'type') OR list_contains(json_keys(el), 'charset'))
"""


# ---------------------------------------------------------------- payment remarks

# Platform: digits '|' digits '|' then a run of Latin letters and CJK ideographs.
PLATFORM_PATTERN = "[0-9]+[|][0-9]+[|]([A-Za-z一-龥]*)"
# Item: '#' name '^CNY' price '^' quantity; a name has no '#' or '^'.
ITEM_PATTERN = "#([^#^]*)\\^CNY([0-9]+[.][0-9]+)\\^([0-9]+)"


def remark_items(remarks: DataFrame) -> DataFrame:
    """Platform and one row per purchased item ``(item, price, quantity)`` of each remark."""
    r = F.col("remark")
    items = F.arrays_zip(F.regexp_extract_all(r, F.lit(ITEM_PATTERN), 1).alias("item"),
                         F.regexp_extract_all(r, F.lit(ITEM_PATTERN), 2).alias("price"),
                         F.regexp_extract_all(r, F.lit(ITEM_PATTERN), 3).alias("quantity"))
    df = remarks.select("remark_id", F.regexp_extract(r, PLATFORM_PATTERN, 1).alias("platform"),
                        F.posexplode(items).alias("item_pos", "it"))
    return df.select("remark_id", F.col("item_pos").cast("int"), "platform", F.col("it.item").alias("item"),
                     F.col("it.price").cast("decimal(18,2)").alias("price"),
                     F.col("it.quantity").cast("int").alias("quantity"))


def order_items(spark: SparkSession, base: str) -> DataFrame:
    return remark_items(read_table(spark, base, "payment_remarks"))


ORDER_ITEMS_SQL = """
WITH r AS (SELECT remark_id, regexp_extract(remark, '[0-9]+[|][0-9]+[|]([A-Za-z一-龥]*)', 1) AS platform,
                  regexp_extract_all(remark, '#([^#^]*)\\^CNY([0-9]+[.][0-9]+)\\^([0-9]+)', 1) AS it,
                  regexp_extract_all(remark, '#([^#^]*)\\^CNY([0-9]+[.][0-9]+)\\^([0-9]+)', 2) AS pr,
                  regexp_extract_all(remark, '#([^#^]*)\\^CNY([0-9]+[.][0-9]+)\\^([0-9]+)', 3) AS qt
           FROM payment_remarks)
SELECT remark_id, CAST(i - 1 AS INTEGER) AS item_pos, platform, it[i] AS item, CAST(pr[i] AS DECIMAL(18,2)) AS price,
       CAST(qt[i] AS INTEGER) AS quantity
FROM r, range(1, len(it) + 1) t(i)
"""


def remark_totals(remarks: DataFrame) -> DataFrame:
    """Exact decimal sum of the item prices of each remark (quantities ignored) and the item count."""
    prices = F.regexp_extract_all(F.col("remark"), F.lit(ITEM_PATTERN), 2)
    zero = F.lit(0).cast("decimal(18,2)")
    total = F.aggregate(prices, zero, lambda acc, p: (acc + p.cast("decimal(18,2)")).cast("decimal(18,2)"))
    return remarks.select("remark_id", total.alias("total"), F.size(prices).cast("int").alias("items"))


def order_totals(spark: SparkSession, base: str) -> DataFrame:
    return remark_totals(read_table(spark, base, "payment_remarks"))


ORDER_TOTALS_SQL = """
SELECT remark_id,
       CAST(coalesce(list_sum(list_transform(regexp_extract_all(remark,
            '#([^#^]*)\\^CNY([0-9]+[.][0-9]+)\\^([0-9]+)', 2), lambda x: CAST(x AS DECIMAL(18,2)))), 0) AS DECIMAL(18,2)) AS total,
       CAST(len(regexp_extract_all(remark, '#([^#^]*)\\^CNY([0-9]+[.][0-9]+)\\^([0-9]+)', 2)) AS INTEGER) AS items
FROM payment_remarks
"""


# Settlement date: a day right after its key.
SETTLED_PATTERN = "SettleDate:([0-9]{4}-[0-9]{2}-[0-9]{2})"


def platform_daily_sales(spark: SparkSession, base: str) -> DataFrame:
    """Orders, items and revenue per settlement day and sales platform.

    Remarks without a platform or a day count under null. Each remark is summed up before any shuffle.
    """
    r = F.col("remark")
    parts = [F.regexp_extract_all(r, F.lit(ITEM_PATTERN), i) for i in (2, 3)]
    amounts = F.zip_with(*parts, lambda price, n: (price.cast("decimal(18,2)") * n.cast("decimal(9,0)")).cast("decimal(28,2)"))
    zero = F.lit(0).cast("decimal(28,2)")
    remarks = read_table(spark, base, "payment_remarks").select(
        F.regexp_extract(r, SETTLED_PATTERN, 1).try_cast("date").alias("day"),
        F.nullif(F.regexp_extract(r, PLATFORM_PATTERN, 1), F.lit("")).alias("platform"),
        F.aggregate(parts[1], F.lit(0).cast("long"), lambda total, n: total + n.cast("long")).alias("items"),
        F.aggregate(amounts, zero, lambda total, x: (total + x).cast("decimal(28,2)")).alias("revenue"))
    return remarks.groupBy("day", "platform").agg(F.count("*").alias("orders"), F.sum("items").alias("items"),
                                                  F.sum("revenue").cast("decimal(28,2)").alias("revenue"))


PLATFORM_DAILY_SALES_SQL = """
WITH r AS (SELECT TRY_CAST(nullif(regexp_extract(remark, 'SettleDate:([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE) AS day,
                  nullif(regexp_extract(remark, '[0-9]+[|][0-9]+[|]([A-Za-z一-龥]*)', 1), '') AS platform,
                  regexp_extract_all(remark, '#([^#^]*)\\^CNY([0-9]+[.][0-9]+)\\^([0-9]+)', 2) AS pr,
                  regexp_extract_all(remark, '#([^#^]*)\\^CNY([0-9]+[.][0-9]+)\\^([0-9]+)', 3) AS qt FROM payment_remarks),
t AS (SELECT day, platform, coalesce(list_sum([CAST(q AS BIGINT) FOR q IN qt]), 0) AS items,
             coalesce(list_sum([CAST(pr[i] AS DECIMAL(18,2)) * CAST(qt[i] AS INTEGER) FOR i IN range(1, len(pr) + 1)]), 0) AS revenue FROM r)
SELECT day, platform, count(*) AS orders, CAST(sum(items) AS BIGINT) AS items, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
FROM t GROUP BY 1, 2
"""


# ---------------------------------------------------------------- shop listings

SALE = "source string, monthSales bigint, userCount bigint, score string"


def listing_rows(listings: DataFrame) -> DataFrame:
    """Every combination of an area, a goods id and a sale of the same listing, with their positions.

    List items stay as written, empty ones too. Null elements of the array of sales make no row but
    keep their position, and so do sales without a usable score, which have none.
    """
    # A text that isn't one complete array makes no rows; Spark alone would read a cut one as far as it goes.
    whole = F.when(F.json_array_length("sale_info").isNotNull(), F.from_json("sale_info", f"array<struct<{SALE}>>"))
    sales = (listings.select("listing_id", "areas", "goods_ids", F.posexplode(whole).alias("sale_pos", "sale"))
             .where("sale is not null"))
    rows = split_product(sales, ["areas", "goods_ids"], positions=True)
    score = F.when(F.col("sale.score").rlike("^-?[0-9]+([.][0-9]+)?$"), F.col("sale.score").try_cast("double"))
    return rows.select("listing_id", F.col("areas_pos").alias("area_pos"), F.col("areas").alias("area"),
                       F.col("goods_ids_pos").alias("goods_pos"), F.col("goods_ids").alias("goods_id"), "sale_pos",
                       "sale.source", F.col("sale.monthSales").alias("month_sales"), F.col("sale.userCount").alias("user_count"),
                       score.alias("score"))


def sales_json_rows(spark: SparkSession, base: str) -> DataFrame:
    """All listings as typed rows, one for each area, goods id and sale."""
    return listing_rows(read_table(spark, base, "shop_listings"))


SALES_JSON_ROWS_SQL = """
WITH l AS (SELECT listing_id, string_split(areas, ',') AS a, string_split(goods_ids, ',') AS g, try_cast(sale_info AS JSON) AS s
           FROM shop_listings),
s AS (SELECT *, unnest(range(CASE WHEN json_type(s) = 'ARRAY' THEN json_array_length(s) ELSE 0 END::BIGINT)) AS k FROM l),
r AS (SELECT *, json_extract(s, '$[' || k || ']') AS o FROM s)
SELECT listing_id, CAST(i AS INTEGER) AS area_pos, a[i + 1] AS area, CAST(j AS INTEGER) AS goods_pos, g[j + 1] AS goods_id,
       CAST(k AS INTEGER) AS sale_pos, o->>'$.source' AS source, TRY_CAST(o->>'$.monthSales' AS BIGINT) AS month_sales,
       TRY_CAST(o->>'$.userCount' AS BIGINT) AS user_count, TRY_CAST(o->>'$.score' AS DOUBLE) AS score
FROM r, range(0, len(a)) t(i), range(0, len(g)) u(j) WHERE json_type(o) = 'OBJECT'
"""


# ---------------------------------------------------------------- film catalogue

def catalogue_fields(lines: DataFrame) -> DataFrame:
    """``|``-separated catalogue fields (empty fields kept) and the integer ``movie_id``."""
    parts = F.split(F.col("line"), "[|]", -1)
    first = F.get(parts, 0)
    mid = F.when(first.rlike("^-?[0-9]+$"), first.try_cast("long"))
    return lines.select(mid.alias("movie_id"), parts.alias("f"))


# Title field ending: a blank and a four-digit year in parentheses.
TITLE_PATTERN = r"^(.*) \(([0-9]{4})\)$"
# URL: a scheme of letters, '://', then text up to and including the last '(yyyy)'.
URL_PATTERN = r"^([A-Za-z]+://.*\([0-9]{4}\))"


def titles(lines: DataFrame) -> DataFrame:
    """Film title without its year, and its URL up to the last year; lines that do not fit give nothing."""
    f = catalogue_fields(lines)
    t, u = F.get("f", 1), F.get("f", 4)
    out = f.select("movie_id", F.regexp_extract(t, TITLE_PATTERN, 1).alias("title"),
                   t.rlike(TITLE_PATTERN).alias("__t"), F.regexp_extract(u, URL_PATTERN, 1).alias("url"))
    return out.where(F.col("movie_id").isNotNull() & F.coalesce("__t", F.lit(False)) & (F.col("url") != "")) \
        .select("movie_id", "title", "url")


def movie_titles(spark: SparkSession, base: str) -> DataFrame:
    return titles(read_table(spark, base, "movie_lines"))


MOVIE_TITLES_SQL = r"""
WITH f AS (SELECT string_split(line, '|') AS f FROM movie_lines),
g AS (SELECT CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS movie_id, f[2] AS t, f[5] AS u
      FROM f)
SELECT movie_id, regexp_extract(t, '^(.*) \(([0-9]{4})\)$', 1) AS title, regexp_extract(u, '^([A-Za-z]+://.*\([0-9]{4}\))', 1) AS url
FROM g WHERE movie_id IS NOT NULL AND regexp_matches(t, '^(.*) \(([0-9]{4})\)$')
  AND regexp_extract(u, '^([A-Za-z]+://.*\([0-9]{4}\))', 1) <> ''
"""

# Release year used for films without a usable release date.
MISSING_RELEASE_YEAR = 1900


def ages(lines: DataFrame, as_of_year: int) -> DataFrame:
    """Age in years at ``as_of_year``; a missing or unparsable date counts as released in 1900."""
    f = catalogue_fields(lines).where(F.col("movie_id").isNotNull())
    year = F.year(F.try_to_timestamp(F.get("f", 2), F.lit("dd-MMM-yyyy")))
    out = f.select("movie_id", year.alias("__y"))
    return out.select("movie_id", F.coalesce("__y", F.lit(MISSING_RELEASE_YEAR)).cast("int").alias("release_year"),
                      (F.lit(as_of_year) - F.coalesce("__y", F.lit(MISSING_RELEASE_YEAR))).cast("int").alias("age"),
                      F.col("__y").isNull().alias("date_missing"))


def movie_ages(spark: SparkSession, base: str, as_of_year: int = 2026) -> DataFrame:
    return ages(read_table(spark, base, "movie_lines"), as_of_year)


MOVIE_AGES_SQL = """
WITH f AS (SELECT string_split(line, '|') AS f FROM movie_lines),
g AS (SELECT CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS movie_id,
             year(try_strptime(f[3], '%d-%b-%Y')) AS y FROM f)
SELECT movie_id, CAST(coalesce(y, 1900) AS INTEGER) AS release_year, CAST(2026 - coalesce(y, 1900) AS INTEGER) AS age,
       y IS NULL AS date_missing
FROM g WHERE movie_id IS NOT NULL
"""

GENRES = 19


def genre_counts(lines: DataFrame) -> DataFrame:
    """Films flagged '1' at each of the 19 genre positions (fields 6 to 24), zero counts included.

    One aggregation with a counter per position; lines with fewer than 24 fields count nowhere.
    """
    parts = F.split(F.col("line"), "[|]", -1)
    full = lines.select(parts.alias("f")).where(F.size("f") >= 5 + GENRES)
    one = full.agg(*[F.count(F.when(F.get("f", 5 + g) == "1", 1)).alias(f"g{g}") for g in range(GENRES)])
    return one.select(F.explode(F.array(*[F.struct(F.lit(g).alias("genre_pos"), F.col(f"g{g}").alias("films"))
                                          for g in range(GENRES)])).alias("s")).select("s.*")


def movie_genre_counts(spark: SparkSession, base: str) -> DataFrame:
    return genre_counts(read_table(spark, base, "movie_lines"))


MOVIE_GENRE_COUNTS_SQL = """
WITH f AS (SELECT string_split(line, '|') AS f FROM movie_lines),
g AS (SELECT f FROM f WHERE len(f) >= 24)
SELECT CAST(p AS INTEGER) AS genre_pos, (SELECT count(*) FROM g WHERE g.f[6 + p] = '1') AS films
FROM range(0, 19) t(p)
"""
