"""Device log jobs: field extraction, per-device sequences, the streaming device inventory,
envelope token streams, offset audits, replays and registry upserts.

Device log records arrive in a message envelope (key, value, topic, partition, offset,
timestamp, timestamp_type); the value is UTF-8 text with fields joined by U+0001:
0 event_time, 1 device, 2 kind, 3 version, 4 sequence, 5 smac, 6 dmac, 7 sip, 8 dip, 9 bytes.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trawl.functions.fields import decode_utf8, parse_datetime, split_fields, with_computed
from trawl.operators.relational import upsert_by_key
from trawl.operators.runs import value_runs
from trawl.operators.windows import sequence_number
from trawl.session import scratch_path
from trawl.sources.files import read_table
from trawl.streaming import io as sio

ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type"]
# Positions of the named fields within a record value.
FIELD_POSITIONS = {"event_time": 0, "device": 1, "smac": 5, "dmac": 6, "sip": 7, "dip": 8}
MIN_FIELDS = 9


def with_fields(env: DataFrame) -> DataFrame:
    """Add ``__parts`` (the split value) and the named fields; absent fields are null."""
    df = with_computed(env, "__parts", split_fields(decode_utf8("value")))
    return df.withColumns({name: F.get("__parts", i) for name, i in FIELD_POSITIONS.items()})


def device_log_fields(spark: SparkSession, base: str) -> DataFrame:
    """Named fields of every record, short records included (absent fields null)."""
    env = read_table(spark, base, "device_log", ["value", "topic", "partition", "offset"])
    return with_fields(env).select("topic", "partition", "offset", "event_time", "smac", "dmac", "sip", "dip")


DEVICE_LOG_FIELDS_SQL = """
WITH r AS (SELECT topic, partition, "offset", string_split(decode(value), chr(1)) AS p FROM device_log)
SELECT topic, partition, "offset", p[1] AS event_time, p[6] AS smac, p[7] AS dmac, p[8] AS sip, p[9] AS dip FROM r
"""


def device_event_sequence(spark: SparkSession, base: str) -> DataFrame:
    """Position of each record within its device by event time (then topic, partition, offset).

    Numbered per (device, hour) and shifted by the device's earlier hours, so a busy device
    is spread over many tasks.
    """
    env = read_table(spark, base, "device_log", ["value", "topic", "partition", "offset"])
    df = with_fields(env).withColumn("event_time", parse_datetime("event_time")) \
        .where(F.col("device").isNotNull() & F.col("event_time").isNotNull())
    seq = sequence_number(df, ["device"], ["event_time", "topic", "partition", "offset"],
                          chunk=F.date_trunc("hour", "event_time"))
    return seq.select("device", "seq", "event_time", "topic", "partition", "offset")


DEVICE_EVENT_SEQUENCE_SQL = """
WITH r AS (SELECT topic, partition, "offset", string_split(decode(value), chr(1)) AS p FROM device_log),
k AS (SELECT p[2] AS device, try_strptime(p[1], '%Y-%m-%d %H:%M:%S') AS event_time, topic, partition, "offset" FROM r)
SELECT device, row_number() OVER (PARTITION BY device ORDER BY event_time, topic, partition, "offset") AS seq,
       event_time, topic, partition, "offset"
FROM k WHERE device IS NOT NULL AND event_time IS NOT NULL
"""


# ---------------------------------------------------------------- inventory

def kept_records(env: DataFrame) -> DataFrame:
    """Records with all nine fields, a parsable event time and both MACs non-empty."""
    df = with_fields(env).withColumn("event_ts", parse_datetime("event_time"))
    ok = (F.size("__parts") >= MIN_FIELDS) & F.col("event_ts").isNotNull() & (F.col("smac") != "") & (F.col("dmac") != "")
    return df.where(ok)


def sightings(env: DataFrame) -> DataFrame:
    """Two sightings per kept record: ``(event_time, mac, ip)`` for each end."""
    kept = kept_records(env)
    ends = F.array(F.struct(F.col("event_ts").alias("event_time"), F.col("smac").alias("mac"), F.col("sip").alias("ip")),
                   F.struct(F.col("event_ts").alias("event_time"), F.col("dmac").alias("mac"), F.col("dip").alias("ip")))
    return kept.select(F.inline(ends))


def inventory(env: DataFrame) -> DataFrame:
    """Per MAC: first and last sighting and the IP of its greatest (time, IP) pair.

    Every aggregate is idempotent under repeats, so redelivered records change nothing;
    the aggregation combines map-side, so a MAC seen in a third of all records still
    shuffles only one partial row per task.
    """
    s = sightings(env)
    return s.groupBy("mac").agg(F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
                                F.max(F.struct("event_time", "ip")).getField("ip").alias("latest_ip"))


def dropped_short_records(env: DataFrame) -> DataFrame:
    """Number of records with fewer than nine fields."""
    return with_fields(env).agg(F.count(F.when(F.size("__parts") < MIN_FIELDS, 1)).alias("short_records"))


def run_inventory_stream(env_stream: DataFrame, root: str) -> StreamingQuery:
    """Maintain the inventory from an envelope stream, in update mode.

    Each micro-batch's changed inventory rows go to ``root/inventory/batch_id=<n>`` and
    its short-record count to ``root/dropped/batch_id=<n>``; the checkpoint under
    ``root/checkpoint`` makes a restart resume without losing or repeating input.
    """
    counts_root = f"{root}/dropped"
    inv = inventory(env_stream)
    query = sio.run_available(inv, f"{root}/checkpoint", mode="update",
                              batch_fn=sio.batch_log_writer(f"{root}/inventory"))
    short = with_fields(env_stream).where(F.size("__parts") < MIN_FIELDS).select("topic", "partition", "offset")

    def count_short(batch: DataFrame, batch_id: int) -> None:
        batch.agg(F.count(F.lit(1)).alias("short_records")).write.mode("overwrite") \
            .parquet(f"{counts_root}/batch_id={batch_id}")

    sio.run_available(short, f"{root}/checkpoint-dropped", mode="append", batch_fn=count_short)
    return query


def short_record_count(spark: SparkSession, root: str) -> int:
    """Short records dropped by the inventory stream so far."""
    log = spark.read.option("basePath", f"{root}/dropped").parquet(f"{root}/dropped")
    return int(log.agg(F.coalesce(F.sum("short_records"), F.lit(0))).first()[0])


def read_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The inventory table as of the last committed batch."""
    log = sio.read_batch_log(spark, f"{root}/inventory")
    return sio.latest_per_key(log, ["mac"]).select("mac", "first_seen", "last_seen", "latest_ip")


def device_inventory(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Streaming device inventory over the ``device_log`` envelope table."""
    target = root or scratch_path(spark, "device-inventory")
    run_inventory_stream(sio.stream_table(spark, base, "device_log"), target)
    return read_inventory(spark, target)


DEVICE_INVENTORY_SQL = """
WITH r AS (SELECT string_split(decode(value), chr(1)) AS p FROM device_log),
k AS (SELECT try_strptime(p[1], '%Y-%m-%d %H:%M:%S') AS t, p FROM r WHERE len(p) >= 9),
s AS (SELECT t, p[6] AS mac, p[8] AS ip FROM k WHERE t IS NOT NULL AND p[6] <> '' AND p[7] <> ''
      UNION ALL SELECT t, p[7] AS mac, p[9] AS ip FROM k WHERE t IS NOT NULL AND p[6] <> '' AND p[7] <> '')
SELECT mac, min(t) AS first_seen, max(t) AS last_seen, max({'t': t, 'ip': ip}).ip AS latest_ip FROM s GROUP BY mac
"""


def inventory_json(inv: DataFrame) -> DataFrame:
    """Inventory rows as JSON objects (mac, first_seen, last_seen, latest_ip; ISO-8601 UTC times)."""
    body = F.to_json(F.struct("mac", "first_seen", "last_seen", "latest_ip"),
                     {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX"})
    return inv.select("mac", body.alias("json"))


def device_inventory_json(spark: SparkSession, base: str) -> DataFrame:
    return inventory_json(inventory(read_table(spark, base, "device_log", ["value"])))


DEVICE_INVENTORY_JSON_SQL = "WITH inv AS (" + DEVICE_INVENTORY_SQL + """)
SELECT mac, '{"mac":' || to_json(mac) || ',"first_seen":"' || strftime(first_seen, '%Y-%m-%dT%H:%M:%SZ')
       || '","last_seen":"' || strftime(last_seen, '%Y-%m-%dT%H:%M:%SZ') || '"'
       || CASE WHEN latest_ip IS NULL THEN '' ELSE ',"latest_ip":' || to_json(latest_ip) END || '}' AS json
FROM inv
"""


def device_registry_upsert(spark: SparkSession, base: str, split_at: str = "2026-03-16",
                           root: str | None = None) -> DataFrame:
    """Upsert the inventory of later records into the inventory of earlier ones, keyed by MAC.

    The result is written to a new location (never over the table being read) and read back.
    """
    env = read_table(spark, base, "device_log", ["value", "timestamp"])
    before = F.col("timestamp") < F.to_timestamp(F.lit(split_at))
    target = inventory(env.where(before))
    updates = inventory(env.where(~before))
    out = root or scratch_path(spark, "device-registry")
    upsert_by_key(target, updates, ["mac"]).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("mac", "first_seen", "last_seen", "latest_ip")


def _inv_sql(where: str) -> str:
    return DEVICE_INVENTORY_SQL.replace("FROM device_log)", f"FROM device_log WHERE {where})")


DEVICE_REGISTRY_UPSERT_SQL = "WITH t AS (" + _inv_sql("\"timestamp\" < TIMESTAMPTZ '2026-03-16 00:00:00+00'") \
    + "), u AS (" + _inv_sql("\"timestamp\" >= TIMESTAMPTZ '2026-03-16 00:00:00+00'") + """)
SELECT * FROM u UNION ALL SELECT * FROM t WHERE mac NOT IN (SELECT mac FROM u)
"""


# ---------------------------------------------------------------- envelope streams

def tokens(env: DataFrame) -> DataFrame:
    """One row per value field, with the record's key, topic, partition, offset and time."""
    return env.select("topic", "partition", "offset", "timestamp", decode_utf8("key").alias("key"),
                      F.posexplode(split_fields(decode_utf8("value"))).alias("pos", "token")) \
        .withColumn("pos", F.col("pos").cast("int"))


def stream_tokens(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Token stream of the device log, appended to Parquet with a checkpoint."""
    target = root or scratch_path(spark, "stream-tokens")
    sio.run_available(tokens(sio.stream_table(spark, base, "device_log")), f"{target}/checkpoint",
                      mode="append", path=f"{target}/data")
    return spark.read.parquet(f"{target}/data")


STREAM_TOKENS_SQL = """
WITH r AS (SELECT topic, partition, "offset", "timestamp", decode(key) AS key, string_split(decode(value), chr(1)) AS p
           FROM device_log)
SELECT topic, partition, "offset", "timestamp", key, CAST(i - 1 AS INTEGER) AS pos, p[i] AS token
FROM r, range(1, len(p) + 1) t(i)
"""


def offset_ranges(batch: DataFrame, batch_id: int) -> DataFrame:
    """Offset range read from each topic partition in one micro-batch."""
    return batch.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("records")).select(F.lit(batch_id).cast("long").alias("batch_id"), "*")


def stream_offset_ranges(spark: SparkSession, base: str, root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per micro-batch and topic partition, the offsets read, recorded as a side table."""
    target = root or scratch_path(spark, "offset-ranges")

    def record(batch: DataFrame, batch_id: int) -> None:
        offset_ranges(batch, batch_id).drop("batch_id").write.mode("overwrite") \
            .parquet(f"{target}/ranges/batch_id={batch_id}")

    env = sio.stream_table(spark, base, "device_log", max_files_per_trigger).select("topic", "partition", "offset")
    sio.run_available(env, f"{target}/checkpoint", batch_fn=record)
    log = spark.read.option("basePath", f"{target}/ranges").parquet(f"{target}/ranges")
    return log.select(F.col("batch_id").cast("long"), "topic", "partition", "from_offset", "until_offset", "records")


def replay_filter(env: DataFrame, topics: list[str] | None = None, pattern: str | None = None,
                  starting: str | Mapping[tuple[str, int], int] = "earliest") -> DataFrame:
    """Envelope rows a subscription would deliver: matching topics, offsets from the start points.

    ``pattern`` must match the whole topic name; partitions absent from ``starting``
    start at their earliest offset.
    """
    if topics:
        env = env.where(F.col("topic").isin(list(topics)))
    elif pattern:
        env = env.where(F.col("topic").rlike(f"^(?:{pattern})$"))
    if isinstance(starting, str):
        if starting != "earliest":
            raise ValueError("a replay from files supports 'earliest' or per-partition offsets")
        return env
    cond = F.lit(True)
    for (topic, part), off in starting.items():
        cond = cond & ~((F.col("topic") == topic) & (F.col("partition") == part) & (F.col("offset") < off))
    return env.where(cond)


def replay_from_bus(spark: SparkSession, servers: str, pattern: str | None = None, topics: list[str] | None = None,
                    starting: str | Mapping[tuple[str, int], int] = "earliest",
                    security: Mapping[str, str] | None = None) -> DataFrame:
    """The same replay from a Kafka cluster at ``servers`` (connection options passed through)."""
    return sio.kafka_stream(spark, servers=servers, topics=topics, pattern=pattern, starting=starting,
                            security=security)


def device_log_replay(spark: SparkSession, base: str, pattern: str = ".*-log",
                      starting: str | Mapping[tuple[str, int], int] = "earliest", root: str | None = None
                      ) -> DataFrame:
    """Replay device log records from a topic pattern and start offsets (file-backed stream)."""
    target = root or scratch_path(spark, "device-replay")
    env = replay_filter(sio.stream_table(spark, base, "device_log"), pattern=pattern, starting=starting)
    sio.run_available(env.select(*ENVELOPE_COLUMNS), f"{target}/checkpoint", path=f"{target}/data")
    return spark.read.parquet(f"{target}/data").select(*ENVELOPE_COLUMNS)


DEVICE_LOG_REPLAY_SQL = """SELECT key, value, topic, partition, "offset", "timestamp", timestamp_type FROM device_log
WHERE regexp_full_match(topic, '.*-log')"""


def distinct_sightings(env: DataFrame, delay: str | None = None) -> DataFrame:
    """Distinct ``(event_time, mac, ip)`` triples of records with all nine fields.

    Without ``delay`` the de-duplication state grows with the number of distinct
    triples; with ``delay`` (and an event-time watermark) it is evicted.
    """
    df = with_fields(env).where(F.size("__parts") >= MIN_FIELDS)
    ends = F.array(F.struct(F.col("event_time"), F.col("smac").alias("mac"), F.col("sip").alias("ip")),
                   F.struct(F.col("event_time"), F.col("dmac").alias("mac"), F.col("dip").alias("ip")))
    s = df.select("timestamp", F.inline(ends))
    if delay:
        return s.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(["event_time", "mac", "ip"]) \
            .select("event_time", "mac", "ip")
    return s.select("event_time", "mac", "ip").dropDuplicates(["event_time", "mac", "ip"])


def stream_distinct(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Each distinct device sighting emitted once over the whole stream (append mode, checkpointed)."""
    target = root or scratch_path(spark, "stream-distinct")
    sio.run_available(distinct_sightings(sio.stream_table(spark, base, "device_log")), f"{target}/checkpoint",
                      mode="append", path=f"{target}/data")
    return spark.read.parquet(f"{target}/data")


STREAM_DISTINCT_SQL = """
WITH r AS (SELECT string_split(decode(value), chr(1)) AS p FROM device_log),
k AS (SELECT p FROM r WHERE len(p) >= 9)
SELECT DISTINCT event_time, mac, ip FROM (SELECT p[1] AS event_time, p[6] AS mac, p[8] AS ip FROM k
                                          UNION ALL SELECT p[1], p[7], p[9] FROM k)
"""


def ip_history(env: DataFrame) -> DataFrame:
    """The periods in which each MAC kept an address: ``mac, seq, ip, first_seen, last_seen, sightings``.

    Equal sightings count once. Periods are put together per hour and then joined, so a busy MAC is spread over tasks.
    """
    found = value_runs(sightings(env).distinct(), ["mac"], ["event_time", "ip"], "ip", F.date_trunc("hour", "event_time"), {
        "first_seen": ("min", "event_time"), "last_seen": ("max", "event_time"), "sightings": ("count", "event_time")})
    return found.select("mac", "seq", "ip", "first_seen", "last_seen", "sightings")


def device_ip_history(spark: SparkSession, base: str) -> DataFrame:
    """Which address each device used when, from both ends of every device log record."""
    return ip_history(read_table(spark, base, "device_log", ["value"]))


DEVICE_IP_HISTORY_SQL = """
WITH r AS (SELECT string_split(decode(value), chr(1)) AS p FROM device_log),
k AS (SELECT try_strptime(p[1], '%Y-%m-%d %H:%M:%S') AS event_time, p FROM r WHERE len(p) >= 9 AND p[6] <> '' AND p[7] <> ''),
s AS (SELECT event_time, p[6] AS mac, p[8] AS ip FROM k WHERE event_time IS NOT NULL
      UNION SELECT event_time, p[7], p[9] FROM k WHERE event_time IS NOT NULL),
n AS (SELECT *, CASE WHEN lag(ip) OVER (PARTITION BY mac ORDER BY event_time, ip) = ip THEN 0 ELSE 1 END AS new FROM s),
g AS (SELECT *, sum(new) OVER (PARTITION BY mac ORDER BY event_time, ip) AS seq FROM n)
SELECT mac, CAST(seq AS BIGINT) AS seq, ip, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS sightings
FROM g GROUP BY mac, seq, ip
"""
