"""Packet capture jobs: interval ETL, traffic summaries, encodings and archives.

The capture (``packets``) is the largest input. Every job here reads only the columns
it needs, aggregates map-side before any shuffle, and windows inside bounded time
chunks so that a hot MAC (the gateway sends about a tenth of all packets) never lands
in one task whole.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl import schemas
from trawl.functions.fields import bucket_of, epoch_micros, utc_day
from trawl.operators import relational, stats, windows
from trawl.operators.encoding import frequency_index
from trawl.operators.joins import bounded_cross_join, range_join
from trawl.operators.features import bucketize_columns
from trawl.session import scratch_path
from trawl.sources.files import read_table, write_csv

HTTP_FIELDS = ("http_host", "http_method", "http_uri")
# Text written in place of a missing HTTP field.
MISSING_HTTP = "isnull"

INTERVAL_COLUMNS = ["ts", "o_time", "pack_size", "smac", "dmac", "sip", "dip", "sport", "dport",
                    "trans_protocol", "syn", "ack", "payload_len", "http_host", "http_method", "http_uri"]


def capture(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "packets")


def fill_http(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(MISSING_HTTP)) for c in HTTP_FIELDS})


def intervals(packets: DataFrame, bucket_seconds: int = 10) -> DataFrame:
    """Gap since the previous packet of the same source MAC and time bucket.

    ``ts`` is epoch microseconds and ``o_time`` the bucket number (floor division minus
    one). Ties in ``ts`` are ordered by every other output column, so the result is
    deterministic; the group's first packet gets the mean of the other gaps.
    """
    df = fill_http(packets).withColumn("ts", epoch_micros("time", "msec")) \
        .withColumn("o_time", bucket_of(F.col("ts"), bucket_seconds))
    df = df.select(*INTERVAL_COLUMNS)
    tie = [c for c in INTERVAL_COLUMNS if c != "ts"]
    return windows.interval_since_previous(df, ["o_time", "smac"], "ts", tie_order=tie)


def packet_intervals(spark: SparkSession, base: str, bucket_seconds: int = 10) -> DataFrame:
    """Flagship ETL over the ``packets`` table."""
    return intervals(capture(spark, base), bucket_seconds)


PACKET_INTERVALS_SQL = """
WITH p AS (
  SELECT time * 1000000 + msec AS ts, pack_size, smac, dmac, sip, dip, sport, dport,
         trans_protocol, syn, ack, payload_len,
         coalesce(http_host, 'isnull') AS http_host, coalesce(http_method, 'isnull') AS http_method,
         coalesce(http_uri, 'isnull') AS http_uri
  FROM packets),
b AS (SELECT *, CAST(floor(ts / 10000000) AS BIGINT) - 1 AS o_time FROM p)
SELECT ts, o_time, pack_size, smac, dmac, sip, dip, sport, dport, trans_protocol, syn, ack,
       payload_len, http_host, http_method, http_uri,
       CAST(coalesce(ts - lag(ts) OVER w,
                     CASE WHEN count(*) OVER g > 1
                          THEN (max(ts) OVER g - min(ts) OVER g) / (count(*) OVER g - 1)
                          ELSE 0 END) AS DOUBLE) AS interval
FROM b
WINDOW g AS (PARTITION BY o_time, smac),
       w AS (PARTITION BY o_time, smac ORDER BY ts, o_time NULLS FIRST, pack_size NULLS FIRST,
             smac NULLS FIRST, dmac NULLS FIRST, sip NULLS FIRST, dip NULLS FIRST, sport NULLS FIRST,
             dport NULLS FIRST, trans_protocol NULLS FIRST, syn NULLS FIRST, ack NULLS FIRST,
             payload_len NULLS FIRST, http_host NULLS FIRST, http_method NULLS FIRST, http_uri NULLS FIRST)
"""


def run_interval_etl(spark: SparkSession, input_path: str, output_path: str, bucket_seconds: int = 10) -> None:
    """Read a headerless CSV capture (17 declared columns), compute intervals, write CSV with a header."""
    raw = (spark.read.schema(schemas.PACKETS).option("header", "false").option("mode", "PERMISSIVE")
           .csv(input_path))
    write_csv(intervals(raw, bucket_seconds), output_path, header=True)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Packet interval ETL: CSV capture in, CSV out.")
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--bucket-seconds", type=int, default=10)
    args = parser.parse_args(argv)
    from trawl.session import build_session
    spark = build_session(app_name="packet-intervals")
    run_interval_etl(spark, args.input, args.output, args.bucket_seconds)


# ---------------------------------------------------------------- encodings

ENCODED = ["smac", "dmac", "sip", "dip", "http_host", "http_method", "http_uri"]


def http_encode(spark: SparkSession, base: str) -> DataFrame:
    """Frequency-ranked numeric code ``<col>_label`` for MACs, IPs and HTTP fields."""
    df = fill_http(read_table(spark, base, "packets", ENCODED))
    coded = frequency_index(df, ENCODED, suffix="_label")
    return coded.select(*ENCODED, *[c + "_label" for c in ENCODED])


HTTP_ENCODE_SQL = "WITH p AS (SELECT smac, dmac, sip, dip, coalesce(http_host,'isnull') AS http_host, " \
    "coalesce(http_method,'isnull') AS http_method, coalesce(http_uri,'isnull') AS http_uri FROM packets)" \
    + "".join(f", d_{c} AS (SELECT {c} AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS DOUBLE) AS code "
              f"FROM p GROUP BY {c})" for c in ENCODED) \
    + " SELECT " + ", ".join(f"p.{c}" for c in ENCODED) + ", " \
    + ", ".join(f"d_{c}.code AS {c}_label" for c in ENCODED) + " FROM p " \
    + " ".join(f"JOIN d_{c} ON p.{c} = d_{c}.v" for c in ENCODED)


# ---------------------------------------------------------------- summaries

def hourly_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Packets, bytes and largest packet per UTC date and hour."""
    df = read_table(spark, base, "packets", ["time", "pack_size"])
    t = F.timestamp_seconds("time")
    return (df.groupBy(F.to_date(t).alias("day"), F.hour(t).alias("hour"))
            .agg(F.count(F.lit(1)).alias("packets"), F.sum("pack_size").cast("long").alias("bytes"),
                 F.max("pack_size").alias("max_size"))
            .select("day", F.col("hour").cast("int"), F.date_format("day", "yyyy-MM-dd").alias("day_text"),
                    F.year("day").alias("year"), "packets", "bytes", "max_size"))


HOURLY_TRAFFIC_SQL = """
SELECT CAST(to_timestamp(time) AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(hour(to_timestamp(time) AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       strftime(CAST(to_timestamp(time) AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d') AS day_text,
       CAST(year(to_timestamp(time) AT TIME ZONE 'UTC') AS INTEGER) AS year,
       count(*) AS packets, CAST(sum(pack_size) AS BIGINT) AS bytes, max(pack_size) AS max_size
FROM packets GROUP BY 1, 2, 3, 4
"""


def top_talkers(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` source MACs with the most packets, ties by MAC ascending."""
    df = read_table(spark, base, "packets", ["smac", "pack_size"])
    top = relational.top_k(df, "smac", k, [F.sum("pack_size").cast("long").alias("bytes")])
    return top.select("rank", "smac", F.col("count").alias("packets"), "bytes")


TOP_TALKERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, smac) AS INTEGER) AS rank, smac,
       count(*) AS packets, CAST(sum(pack_size) AS BIGINT) AS bytes
FROM packets GROUP BY smac ORDER BY packets DESC, smac LIMIT 10
"""


def capture_totals(spark: SparkSession, base: str) -> DataFrame:
    df = read_table(spark, base, "packets", ["pack_size"])
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count("pack_size").alias("sized"),
                  F.sum("pack_size").cast("long").alias("bytes"),
                  F.avg("pack_size").alias("mean_size"))


CAPTURE_TOTALS_SQL = """
SELECT count(*) AS rows, count(pack_size) AS sized, CAST(sum(pack_size) AS BIGINT) AS bytes,
       CAST(avg(pack_size) AS DOUBLE) AS mean_size FROM packets
"""


def mac_daily_running_bytes(spark: SparkSession, base: str) -> DataFrame:
    """Bytes per source MAC and UTC day, with the MAC's running total over days."""
    df = read_table(spark, base, "packets", ["smac", "time", "pack_size"])
    daily = (df.groupBy("smac", utc_day("time").alias("day"))
             .agg(F.coalesce(F.sum("pack_size"), F.lit(0)).cast("long").alias("bytes")))
    return windows.running_total(daily, ["smac"], "day", "bytes", "running_bytes") \
        .withColumn("running_bytes", F.col("running_bytes").cast("long"))


MAC_DAILY_RUNNING_BYTES_SQL = """
WITH d AS (SELECT smac, CAST(to_timestamp(time) AT TIME ZONE 'UTC' AS DATE) AS day,
                  CAST(coalesce(sum(pack_size), 0) AS BIGINT) AS bytes
           FROM packets GROUP BY 1, 2)
SELECT smac, day, bytes,
       CAST(sum(bytes) OVER (PARTITION BY smac ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS running_bytes
FROM d
"""


def packet_size_mean_of_smaller(spark: SparkSession, base: str) -> DataFrame:
    """Per packet, the mean size of the same MAC's strictly smaller packets that UTC day."""
    df = read_table(spark, base, "packets", ["time", "msec", "smac", "pack_size"]) \
        .withColumn("day", utc_day("time"))
    out = windows.mean_of_smaller(df, ["smac", "day"], "pack_size")
    return out.select("time", "msec", "smac", "pack_size", "mean_smaller")


PACKET_SIZE_MEAN_OF_SMALLER_SQL = """
WITH p AS (SELECT time, msec, smac, pack_size, CAST(to_timestamp(time) AT TIME ZONE 'UTC' AS DATE) AS day FROM packets)
SELECT time, msec, smac, pack_size,
       CASE WHEN pack_size IS NULL THEN NULL ELSE
       CAST(avg(pack_size) OVER (PARTITION BY smac, day ORDER BY pack_size
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS DOUBLE) END AS mean_smaller
FROM p
"""


def packet_trailing_count(spark: SparkSession, base: str, span_seconds: int = 10) -> DataFrame:
    """Per packet, how many packets its source MAC sent in the trailing ``span_seconds``."""
    df = read_table(spark, base, "packets", ["time", "msec", "smac"]) \
        .withColumn("ts", epoch_micros("time", "msec"))
    out = windows.trailing_count(df, ["smac"], "ts", span_seconds * 1_000_000)
    return out.select("time", "msec", "smac", "recent")


PACKET_TRAILING_COUNT_SQL = """
WITH p AS (SELECT time, msec, smac, time * 1000000 + msec AS ts FROM packets)
SELECT time, msec, smac,
       count(*) OVER (PARTITION BY smac ORDER BY ts RANGE BETWEEN 10000000 PRECEDING AND CURRENT ROW) AS recent
FROM p
"""


def maintenance_windows(spark: SparkSession, first_day: str, last_day: str,
                        start: str = "02:00:00", end: str = "02:30:00") -> DataFrame:
    """One daily window per UTC day from ``first_day`` to ``last_day`` inclusive."""
    days = spark.sql(f"SELECT explode(sequence(DATE'{first_day}', DATE'{last_day}', INTERVAL 1 DAY)) AS d")
    return days.select(
        F.to_timestamp(F.concat(F.col("d").cast("string"), F.lit(" " + start))).alias("window_start"),
        F.to_timestamp(F.concat(F.col("d").cast("string"), F.lit(" " + end))).alias("window_end"))


def maintenance_window_traffic(spark: SparkSession, base: str, first_day: str = "2026-03-01",
                               last_day: str = "2026-03-30") -> DataFrame:
    """Packets strictly inside each daily maintenance window, including empty windows.

    A range join on hour bins; the window table has one row per day of the parameter
    range, so broadcasting it is bounded by construction.
    """
    win = maintenance_windows(spark, first_day, last_day).withColumns({
        "__s": F.unix_micros("window_start"), "__e": F.unix_micros("window_end")})
    first, last = (F.unix_timestamp(F.lit(day), "yyyy-MM-dd") for day in (first_day, last_day))
    pk = read_table(spark, base, "packets", ["time", "msec", "pack_size"]) \
        .where((F.col("time") >= first) & (F.col("time") < last + 86_400)) \
        .withColumn("__t", epoch_micros("time", "msec"))
    matched = range_join(pk, win, "__t", "__s", "__e", bin_width=3600 * 1_000_000, broadcast_ranges=True)
    per = matched.groupBy("window_start").agg(F.count(F.lit(1)).alias("packets"),
                                               F.sum("pack_size").cast("long").alias("bytes"))
    return (win.select("window_start", "window_end").join(per, "window_start", "left")
            .select("window_start", "window_end", F.coalesce("packets", F.lit(0)).alias("packets"),
                    F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes")))


MAINTENANCE_WINDOW_TRAFFIC_SQL = """
WITH w AS (SELECT CAST(d AS TIMESTAMP) + INTERVAL 2 HOUR AS window_start,
                  CAST(d AS TIMESTAMP) + INTERVAL 150 MINUTE AS window_end
           FROM range(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY) t(d)),
p AS (SELECT time * 1000000 + msec AS t, pack_size FROM packets)
SELECT w.window_start, w.window_end, count(p.t) AS packets, CAST(coalesce(sum(p.pack_size), 0) AS BIGINT) AS bytes
FROM w LEFT JOIN p ON epoch_us(w.window_start) < p.t AND p.t < epoch_us(w.window_end)
GROUP BY 1, 2
"""


def protocol_port_grid(spark: SparkSession, base: str) -> DataFrame:
    """Every (transport protocol, destination port) combination of seen values.

    Both sides are bounded by their domains (protocol numbers below 256, ports below
    65536), so the product is bounded too.
    """
    df = read_table(spark, base, "packets", ["trans_protocol", "dport"])
    protocols = df.where(F.col("trans_protocol").isNotNull()).select("trans_protocol").distinct()
    ports = df.where(F.col("dport").isNotNull()).select("dport").distinct()
    return bounded_cross_join(protocols, ports).select("trans_protocol", "dport")


PROTOCOL_PORT_GRID_SQL = """
SELECT a.trans_protocol, b.dport
FROM (SELECT DISTINCT trans_protocol FROM packets WHERE trans_protocol IS NOT NULL) a
CROSS JOIN (SELECT DISTINCT dport FROM packets WHERE dport IS NOT NULL) b
"""


def packet_size_kurtosis(spark: SparkSession, base: str) -> DataFrame:
    df = read_table(spark, base, "packets", ["trans_protocol", "pack_size"])
    return relational.kurtosis_agg(df, ["trans_protocol"], "pack_size")


PACKET_SIZE_KURTOSIS_SQL = """
WITH m AS (SELECT trans_protocol, count(pack_size) AS n, avg(pack_size) AS mu FROM packets GROUP BY 1),
c AS (SELECT p.trans_protocol, m.n, avg(power(p.pack_size - m.mu, 2)) AS m2, avg(power(p.pack_size - m.mu, 4)) AS m4
      FROM packets p JOIN m ON p.trans_protocol IS NOT DISTINCT FROM m.trans_protocol GROUP BY 1, 2)
SELECT trans_protocol, n, CASE WHEN n > 0 AND m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis FROM c
"""


def protocol_chi2_goodness(spark: SparkSession, base: str, expected: dict | None = None) -> DataFrame:
    """Goodness of fit of packet counts per transport protocol to uniform (or given) proportions."""
    df = read_table(spark, base, "packets", ["trans_protocol"])
    return stats.chi2_goodness(df, "trans_protocol", expected)


# Query parameter pattern: a name of word characters, '=', then anything up to '&'.
URI_PARAM_PATTERN = r"[A-Za-z0-9_]+=[^&]*"


def http_uri_params(spark: SparkSession, base: str) -> DataFrame:
    """Every query parameter in each HTTP URI, left to right, one row per match."""
    df = read_table(spark, base, "packets", ["time", "msec", "smac", "http_uri"]) \
        .where(F.col("http_uri").isNotNull())
    matches = F.regexp_extract_all("http_uri", F.lit(URI_PARAM_PATTERN), 0)
    return df.select("time", "msec", "smac", F.posexplode(matches).alias("pos", "param")) \
        .withColumn("pos", F.col("pos").cast("int"))


HTTP_URI_PARAMS_SQL = """
SELECT time, msec, smac, CAST(u.pos - 1 AS INTEGER) AS pos, u.param
FROM (SELECT time, msec, smac, regexp_extract_all(http_uri, '[A-Za-z0-9_]+=[^&]*') AS ms FROM packets
      WHERE http_uri IS NOT NULL) p,
     LATERAL (SELECT unnest(ms) AS param, generate_subscripts(ms, 1) AS pos) u
"""

# Split points for packet and payload sizes, in bytes.
SIZE_SPLITS = [float("-inf"), 64.0, 128.0, 512.0, 1024.0, float("inf")]


def packet_size_buckets(spark: SparkSession, base: str) -> DataFrame:
    df = read_table(spark, base, "packets", ["time", "msec", "smac", "pack_size", "payload_len"])
    out = bucketize_columns(df, {"pack_size": ("size_bucket", SIZE_SPLITS),
                                 "payload_len": ("payload_bucket", SIZE_SPLITS)})
    return out.select("time", "msec", "smac", "size_bucket", "payload_bucket")


PACKET_SIZE_BUCKETS_SQL = """
SELECT time, msec, smac,
  CAST(CASE WHEN pack_size IS NULL THEN NULL WHEN pack_size < 64 THEN 0 WHEN pack_size < 128 THEN 1
       WHEN pack_size < 512 THEN 2 WHEN pack_size < 1024 THEN 3 ELSE 4 END AS DOUBLE) AS size_bucket,
  CAST(CASE WHEN payload_len IS NULL THEN NULL WHEN payload_len < 64 THEN 0 WHEN payload_len < 128 THEN 1
       WHEN payload_len < 512 THEN 2 WHEN payload_len < 1024 THEN 3 ELSE 4 END AS DOUBLE) AS payload_bucket
FROM packets
"""


# ---------------------------------------------------------------- archive and dedup

def archive_by_day(packets: DataFrame, root: str) -> None:
    """Write the capture as Parquet partitioned by the UTC day of ``time``; fails if ``root`` exists."""
    (packets.withColumn("day", utc_day("time"))
     .write.mode("errorifexists").partitionBy("day").parquet(root))


def read_archived_day(spark: SparkSession, root: str, day: str) -> DataFrame:
    """One day of an archive, read through its partition directory with the root as base path."""
    return spark.read.option("basePath", root).parquet(f"{root}/day={day}")


def packet_archive(spark: SparkSession, base: str, day: str = "2026-03-15", root: str | None = None) -> DataFrame:
    """Archive the capture by day under ``root`` (a fresh folder by default) and read back ``day``."""
    target = root or scratch_path(spark, "packet-archive")
    archive_by_day(capture(spark, base), target)
    return read_archived_day(spark, target, day)


PACKET_ARCHIVE_SQL = """
SELECT *, CAST(to_timestamp(time) AT TIME ZONE 'UTC' AS DATE) AS day FROM packets
WHERE CAST(to_timestamp(time) AT TIME ZONE 'UTC' AS DATE) = DATE '2026-03-15'
"""


def dedup_captures(*exports: DataFrame) -> DataFrame:
    """Union capture exports by position and keep one copy of each distinct row."""
    return relational.distinct_rows(relational.union_all(*exports))


def capture_dedup(spark: SparkSession, base: str) -> DataFrame:
    return dedup_captures(capture(spark, base))


CAPTURE_DEDUP_SQL = "SELECT DISTINCT * FROM packets"


if __name__ == "__main__":
    main()
