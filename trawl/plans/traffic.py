"""Jobs that follow traffic over time: flows, contacts, floods and what spreads by packets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.functions.fields import epoch_micros
from trawl.operators.encoding import Categories
from trawl.operators.joins import as_of_join
from trawl.operators.runs import gap_runs
from trawl.operators.udfs import iterate_until
from trawl.operators.windows import lag_gap
from trawl.session import scratch_path
from trawl.plans.devices import sightings
from trawl.sources.files import read_table

SECOND = 1_000_000
FLOW_KEYS = {"smac": "mac", "sip": "src_ip", "dip": "dest_ip", "sport": "src_port", "dport": "dest_port",
             "trans_protocol": "types"}


def assemble_flows(packets: DataFrame, idle_seconds: int = 60) -> DataFrame:
    """Packets put together into flow summaries.

    A flow is a run of packets between the same ends, ports and protocol in which none comes more
    than ``idle_seconds`` after the one before. Each direction is a flow of its own, missing ports equal
    each other, and unknown sizes count as no bytes.
    """
    rows = packets.withColumn("instant", epoch_micros("time", "msec")).withColumn("size", F.coalesce("pack_size", F.lit(0)))
    flows = gap_runs(rows, list(FLOW_KEYS), "instant", idle_seconds * SECOND,
                     {"package_num": ("count", "instant"), "bytes": ("sum", "size"),
                      "started": ("min", "instant"), "ended": ("max", "instant")})
    return flows.select(*(F.col(a).alias(b) for a, b in FLOW_KEYS.items()), "package_num", "bytes",
                        *(F.timestamp_micros(c).alias(c) for c in ("started", "ended")))


def capture_flows(spark: SparkSession, base: str, idle_seconds: int = 60) -> DataFrame:
    """Flow summaries of the whole capture, the kind of record that the flow classifiers learn from."""
    return assemble_flows(read_table(spark, base, "packets", [*FLOW_KEYS, "time", "msec", "pack_size"]), idle_seconds)


CAPTURE_FLOWS_SQL = """
WITH p AS (SELECT smac, sip, dip, sport, dport, trans_protocol, pack_size, time * 1000000 + msec AS t FROM packets),
n AS (SELECT *, CASE WHEN t - lag(t) OVER w <= 60000000 THEN 0 ELSE 1 END AS new FROM p
      WINDOW w AS (PARTITION BY smac, sip, dip, sport, dport, trans_protocol ORDER BY t)),
f AS (SELECT *, sum(new) OVER (PARTITION BY smac, sip, dip, sport, dport, trans_protocol ORDER BY t
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS flow FROM n)
SELECT smac AS mac, sip AS src_ip, dip AS dest_ip, sport AS src_port, dport AS dest_port, trans_protocol AS types,
       count(*) AS package_num, CAST(coalesce(sum(pack_size), 0) AS BIGINT) AS bytes,
       make_timestamp(min(t)) AS started, make_timestamp(max(t)) AS ended
FROM f GROUP BY smac, sip, dip, sport, dport, trans_protocol, flow
"""


def beacon_hosts(spark: SparkSession, base: str, quiet_seconds: int = 60, min_contacts: int = 10) -> DataFrame:
    """How evenly each host's contacts with each address are spaced; malware that calls home keeps a beat.

    A contact is a run of packets with no pause longer than ``quiet_seconds``. ``spread`` is the standard
    deviation of the times between contacts relative to their mean, near 0 for a steady beat.
    """
    packets = read_table(spark, base, "packets", ["sip", "dip", "time", "msec"]).withColumn("instant", epoch_micros("time", "msec"))
    contacts = gap_runs(packets, ["sip", "dip"], "instant", quiet_seconds * SECOND, {"start": ("min", "instant")})
    spaced = lag_gap(contacts, ["sip", "dip"], ["start"], "start", F.floor(F.col("start") / (86_400 * SECOND)))
    gap = F.col("gap") / SECOND
    stats = (spaced.groupBy("sip", "dip")
             .agg(F.count("*").alias("contacts"), F.avg(gap).alias("mean_gap"), F.stddev_pop(gap).alias("deviation")))
    return (stats.where(F.col("contacts") >= min_contacts)
            .select("sip", "dip", "contacts", "mean_gap", (F.col("deviation") / F.col("mean_gap")).alias("spread")))


BEACON_HOSTS_SQL = """
WITH p AS (SELECT sip, dip, time * 1000000 + msec AS t FROM packets),
n AS (SELECT *, lag(t) OVER (PARTITION BY sip, dip ORDER BY t) AS before FROM p),
c AS (SELECT sip, dip, t, lag(t) OVER (PARTITION BY sip, dip ORDER BY t) AS before FROM n
      WHERE before IS NULL OR t - before > 60000000)
SELECT sip, dip, count(*) AS contacts, avg((t - before) / 1000000.0) AS mean_gap,
       stddev_pop((t - before) / 1000000.0) / avg((t - before) / 1000000.0) AS spread
FROM c GROUP BY sip, dip HAVING count(*) >= 10
"""


def syn_flood_report(spark: SparkSession, base: str) -> DataFrame:
    """Half-open connection attempts per target and hour, beside the target's usual number an hour.

    The usual number is over all hours of the capture, quiet ones included.
    """
    packets = read_table(spark, base, "packets", ["time", "sip", "dip", "syn", "ack"])
    hour = F.floor(F.col("time") / 3600)
    hours = packets.agg((F.max(hour) - F.min(hour) + 1).alias("hours"))
    # First per source, so that a flooded target is spread over tasks.
    by_source = (packets.where("syn = 1 and ack = 0").groupBy("dip", hour.alias("hour"), "sip").count()
                 .groupBy("dip", "hour").agg(F.sum("count").alias("syns"), F.count("*").alias("sources")))
    totals = by_source.groupBy("dip").agg(F.sum("syns").alias("total")).crossJoin(F.broadcast(hours))
    usual = F.col("total") / F.col("hours")
    return (by_source.join(totals, "dip")
            .select("dip", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "syns", "sources", usual.alias("usual"),
                    (F.col("syns") / usual).alias("ratio")))


SYN_FLOOD_REPORT_SQL = """
WITH h AS (SELECT max(time // 3600) - min(time // 3600) + 1 AS hours FROM packets),
s AS (SELECT dip, time // 3600 AS hour, count(*) AS syns, count(DISTINCT sip) AS sources
      FROM packets WHERE syn = 1 AND ack = 0 GROUP BY 1, 2),
u AS (SELECT *, sum(syns) OVER (PARTITION BY dip) / hours AS usual FROM s, h)
SELECT dip, make_timestamp(hour * 3600000000) AS hour, syns, sources, usual, syns / usual AS ratio FROM u
"""

# A sender's links are dealt over this many parts, so that a gateway's are spread over tasks.
LINK_PARTS = 16


def links_by_sender(links: DataFrame) -> DataFrame:
    """``links`` (``sip, dip, instant``) dealt and sorted by sender and ``part``, and kept so, to be joined again and again."""
    part = F.pmod(F.xxhash64("dip"), F.lit(LINK_PARTS))
    tasks = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (links.select("sip", "dip", "instant", part.alias("part")).repartition(tasks, "sip", "part")
            .sortWithinPartitions("sip", "part").persist())


def links_from(held: DataFrame, reached: DataFrame) -> DataFrame:
    """The links of ``links_by_sender`` that leave an address of ``reached`` (``ip, instant``) later than its instant.

    Only ``reached`` is shuffled.
    """
    since = reached.select(F.col("ip").alias("sip"), F.col("instant").alias("since"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(LINK_PARTS - 1).cast("long"))).alias("part"))
    return held.join(since, ["sip", "part"]).where("instant > since")


def spread_from(links: DataFrame, start: str, max_rounds: int = 1000) -> DataFrame:
    """The earliest time at which something spreading from ``start`` reaches each address: ``ip, instant, via``.

    ``links`` holds ``sip, dip, instant``. A link carries it on if its sender was reached strictly before.
    ``via`` is the sender of the earliest such link, the least as text of several. Each round follows the
    links of addresses that were reached, or reached earlier, in the round before. Fails if
    ``max_rounds`` don't suffice.
    """
    spark = links.sparkSession
    held = links_by_sender(links.where((F.col("dip") != start) & (F.col("sip") != F.col("dip"))))

    def follow(known: DataFrame) -> DataFrame:
        found = (links_from(held, known.where("fresh")).groupBy(F.col("dip").alias("ip"))
                 .agg(F.min(F.struct("instant", F.col("sip").alias("via"))).alias("best"))
                 .select("ip", "best.instant", "best.via", F.lit(None).cast("long").alias("before")))
        every = known.select("ip", "instant", "via", F.col("instant").alias("before")).union(found)
        best = every.groupBy("ip").agg(F.min(F.struct("instant", "via")).alias("best"), F.max("before").alias("before"))
        return best.select("ip", "best.instant", "best.via",
                           (F.col("before").isNull() | (F.col("best.instant") < F.col("before"))).alias("fresh"))

    first = spark.range(1).select(F.lit(start).alias("ip"), F.lit(-(1 << 62)).alias("instant"),
                                  F.lit(None).cast("string").alias("via"), F.lit(True).alias("fresh"))
    try:
        reached = iterate_until(first, follow, F.col("fresh"), max_rounds, together=True)
    finally:
        held.unpersist()
    return reached.where(F.col("ip") != start).select("ip", "instant", "via")


def traffic_reach(spark: SparkSession, base: str, start_ip: str = "10.0.0.1", max_rounds: int = 1000) -> DataFrame:
    """When each address could first have caught an infection that spreads from ``start_ip`` by packets, and from whom."""
    links = read_table(spark, base, "packets", ["sip", "dip", "time", "msec"]).select("sip", "dip", epoch_micros("time", "msec").alias("instant"))
    return spread_from(links, start_ip, max_rounds).select("ip", F.timestamp_micros("instant").alias("reached_at"), "via")


# Requests before this moment (2026-03-16 00:00 UTC) are learned from.
LEARN_UNTIL = 1_773_619_200
REQUEST_FIELDS = ("http_host", "http_method", "http_uri")


def web_request_codes(spark: SparkSession, base: str, learn_until: int = LEARN_UNTIL, order: str = "text",
                      invalid: str = "keep", path: str | None = None) -> DataFrame:
    """Later web requests in the categories of earlier ones, as a model meets them that was trained before.

    Hosts and methods also come as vectors with a slot for each learned value. The categories are
    written to ``path``, by default a new folder in the checkpoint folder.
    """
    requests = read_table(spark, base, "packets", ["time", "msec", "smac", "app_protocol", *REQUEST_FIELDS]).where("app_protocol = 1")
    learned = Categories.learn(requests.where(F.col("time") < learn_until), REQUEST_FIELDS,
                               path or scratch_path(spark, "categories"), order)
    names = {field: f"{field.removeprefix('http_')}_index" for field in REQUEST_FIELDS}
    coded = learned.encode(requests.where(F.col("time") >= learn_until), names, invalid)
    return coded.select("time", "msec", "smac", *REQUEST_FIELDS,
                        "host_index", learned.one_hot("http_host", "host_index").alias("host_vector"),
                        "method_index", learned.one_hot("http_method", "method_index").alias("method_vector"), "uri_index")


def _codes_sql(name: str) -> str:
    return f"""(SELECT http_{name} AS v, CAST(row_number() OVER (ORDER BY encode(http_{name})) - 1 AS DOUBLE) AS i
    FROM (SELECT DISTINCT http_{name} FROM packets WHERE app_protocol = 1 AND time < {LEARN_UNTIL} AND http_{name} IS NOT NULL))"""


WEB_REQUEST_CODES_SQL = f"""
WITH h AS {_codes_sql("host")}, m AS {_codes_sql("method")}, u AS {_codes_sql("uri")},
n AS (SELECT (SELECT count(*) FROM h) AS h, (SELECT count(*) FROM m) AS m, (SELECT count(*) FROM u) AS u)
SELECT time, msec, smac, http_host, http_method, http_uri, CAST(coalesce(h.i, n.h) AS DOUBLE) AS host_index,
       list_transform(range(n.h), lambda s: CASE WHEN s = h.i THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS host_vector,
       CAST(coalesce(m.i, n.m) AS DOUBLE) AS method_index,
       list_transform(range(n.m), lambda s: CASE WHEN s = m.i THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS method_vector,
       CAST(coalesce(u.i, n.u) AS DOUBLE) AS uri_index
FROM packets p CROSS JOIN n LEFT JOIN h ON p.http_host = h.v LEFT JOIN m ON p.http_method = m.v LEFT JOIN u ON p.http_uri = u.v
WHERE app_protocol = 1 AND time >= {LEARN_UNTIL}
"""


def traffic_by_device(packets: DataFrame, env: DataFrame) -> DataFrame:
    """Packets and bytes of each day and device: ``day, mac, packets, bytes``.

    A packet belongs to the device that was last seen with its source address, by the device log (``env``);
    ``mac`` is null where the address had not been seen yet. Packets are first added up by address and second.
    """
    seconds = packets.groupBy(F.col("sip").alias("ip"), "time").agg(F.count("*").alias("packets"), F.sum("pack_size").alias("bytes"))
    seen = sightings(env).select("ip", F.unix_seconds("event_time").alias("time"), "mac")
    return (as_of_join(seconds, seen, "ip", "time", "mac", 3600)
            .groupBy(F.to_date(F.timestamp_seconds("time")).alias("day"), "mac")
            .agg(F.sum("packets").alias("packets"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")))


def device_daily_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Daily traffic of each device, whichever address it held at the time."""
    return traffic_by_device(read_table(spark, base, "packets", ["time", "sip", "pack_size"]),
                             read_table(spark, base, "device_log", ["value"]))


DEVICE_DAILY_TRAFFIC_SQL = """
WITH r AS (SELECT string_split(decode(value), chr(1)) AS p FROM device_log),
k AS (SELECT epoch(try_strptime(p[1], '%Y-%m-%d %H:%M:%S')) AS t, p FROM r WHERE len(p) >= 9 AND p[6] <> '' AND p[7] <> ''),
s AS (SELECT ip, CAST(t AS BIGINT) AS t, min(mac) AS mac
      FROM (SELECT t, p[6] AS mac, p[8] AS ip FROM k UNION ALL SELECT t, p[7], p[9] FROM k) WHERE t IS NOT NULL GROUP BY ALL)
SELECT CAST(make_timestamp("time" * 1000000) AS DATE) AS day, mac, count(*) AS packets,
       CAST(coalesce(sum(pack_size), 0) AS BIGINT) AS bytes
FROM packets ASOF LEFT JOIN s ON packets.sip = s.ip AND packets."time" >= s.t GROUP BY ALL
"""
