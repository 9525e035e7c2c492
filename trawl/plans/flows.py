"""Flow summary jobs: parse flow lines, label target-server flows, summarise and transform features.

A flow line is ``mac srcIP destIP srcPort destPort packageNum bytes types direction
yyyy-MM-dd HH:mm:ss``. Parsing is pure column expressions; malformed lines are kept
apart so they can be counted or written to a quarantine folder.
"""

from __future__ import annotations

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.functions.fields import with_computed
from trawl.operators import stats
from trawl.operators.encoding import frequency_index
from trawl.operators.features import quantile_buckets, vector_scalings
from trawl.sources.files import read_libsvm, read_table, write_libsvm
from trawl.session import scratch_path

# Destination address of the server whose flows are the target class.
TARGET_IP = "192.168.60.10"
INT_FIELDS = ["src_port", "dest_port", "package_num", "bytes", "types", "direction"]
FEATURE_NAMES = ["mac_index", "src_ip_index", *INT_FIELDS]
NUMERIC_DIMS = INT_FIELDS


def _parts(line: Column) -> Column:
    trimmed = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.split(trimmed, r"\s+", -1)


def parse_flow_lines(lines: DataFrame, target_ip: str = TARGET_IP) -> tuple[DataFrame, DataFrame]:
    """Split lines into typed flows and malformed lines.

    A valid line has exactly 11 blank-separated fields with fields 4 to 9 integers. The
    flows keep the raw ``line``; ``label`` is 0 for flows to ``target_ip``, else 1.
    """
    p = with_computed(lines, "__p", _parts(F.col("line")))
    ok = F.size("__p") == 11
    for i in range(3, 9):
        ok = ok & F.get("__p", i).rlike(r"^-?[0-9]+$") & F.get("__p", i).try_cast("int").isNotNull()
    p = p.withColumn("__ok", F.coalesce(ok, F.lit(False)))
    good = p.where("__ok").select(
        "line",
        F.get("__p", 0).alias("mac"), F.get("__p", 1).alias("src_ip"), F.get("__p", 2).alias("dest_ip"),
        *[F.get("__p", 3 + i).cast("int").alias(name) for i, name in enumerate(INT_FIELDS)],
        F.concat_ws(" ", F.get("__p", 9), F.get("__p", 10)).alias("time"))
    good = good.withColumn("label", F.when(F.col("dest_ip") == F.lit(target_ip), 0).otherwise(1))
    bad = p.where(~F.col("__ok")).select("line")
    return good, bad


def flows(spark: SparkSession, base: str, target_ip: str = TARGET_IP) -> DataFrame:
    """Valid flows of the ``flow_lines`` table (with the raw line)."""
    return parse_flow_lines(read_table(spark, base, "flow_lines"), target_ip)[0]


def quarantine_flow_lines(spark: SparkSession, base: str, out_path: str) -> int:
    """Write malformed lines as text under ``out_path`` and return how many there were."""
    bad = parse_flow_lines(read_table(spark, base, "flow_lines"))[1]
    bad.write.mode("errorifexists").text(out_path)
    return spark.read.text(out_path).count()


def run_flow_features(spark: SparkSession, lines_path: str, output_path: str, quarantine_path: str,
                      target_ip: str = TARGET_IP) -> int:
    """Read flow summary text files as lines, write the feature rows as Parquet and the
    malformed lines as text; returns the number of malformed lines."""
    from trawl.sources.files import read_text
    good, bad = parse_flow_lines(read_text(spark, lines_path), target_ip)
    with_feature_vector(good).select(*FEATURE_COLUMNS).write.mode("errorifexists").parquet(output_path)
    bad.write.mode("errorifexists").text(quarantine_path)
    return spark.read.text(quarantine_path).count()


def with_feature_vector(valid: DataFrame) -> DataFrame:
    """Add ``mac_index``, ``src_ip_index`` (frequency ranks over all valid rows) and ``features``."""
    out = frequency_index(valid, ["mac", "src_ip"], names={"mac": "mac_index", "src_ip": "src_ip_index"})
    return out.withColumn("features", F.array(*[F.col(c).cast("double") for c in FEATURE_NAMES]))


FEATURE_COLUMNS = ["mac", "src_ip", "dest_ip", *INT_FIELDS, "time", "label", "mac_index", "src_ip_index",
                   "features"]


def flow_features(spark: SparkSession, base: str, target_ip: str = TARGET_IP) -> DataFrame:
    """Typed, labelled flows with frequency-ranked MAC and source-IP indexes and a feature vector."""
    return with_feature_vector(flows(spark, base, target_ip)).select(*FEATURE_COLUMNS)


VALID_FLOWS_SQL = r"""
WITH s AS (SELECT line, regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS p FROM flow_lines),
v AS (SELECT p[1] AS mac, p[2] AS src_ip, p[3] AS dest_ip, CAST(p[4] AS INTEGER) AS src_port,
             CAST(p[5] AS INTEGER) AS dest_port, CAST(p[6] AS INTEGER) AS package_num, CAST(p[7] AS INTEGER) AS bytes,
             CAST(p[8] AS INTEGER) AS types, CAST(p[9] AS INTEGER) AS direction, p[10] || ' ' || p[11] AS time,
             CASE WHEN p[3] = '192.168.60.10' THEN 0 ELSE 1 END AS label
      FROM s WHERE len(p) = 11 AND regexp_full_match(p[4], '-?[0-9]+') AND regexp_full_match(p[5], '-?[0-9]+')
        AND regexp_full_match(p[6], '-?[0-9]+') AND regexp_full_match(p[7], '-?[0-9]+')
        AND regexp_full_match(p[8], '-?[0-9]+') AND regexp_full_match(p[9], '-?[0-9]+')
        AND TRY_CAST(p[4] AS INTEGER) IS NOT NULL AND TRY_CAST(p[5] AS INTEGER) IS NOT NULL
        AND TRY_CAST(p[6] AS INTEGER) IS NOT NULL AND TRY_CAST(p[7] AS INTEGER) IS NOT NULL
        AND TRY_CAST(p[8] AS INTEGER) IS NOT NULL AND TRY_CAST(p[9] AS INTEGER) IS NOT NULL)
"""

FLOW_FEATURES_SQL = VALID_FLOWS_SQL + """,
dm AS (SELECT mac AS k, CAST(row_number() OVER (ORDER BY count(*) DESC, mac) - 1 AS DOUBLE) AS mac_index FROM v GROUP BY mac),
di AS (SELECT src_ip AS k, CAST(row_number() OVER (ORDER BY count(*) DESC, src_ip) - 1 AS DOUBLE) AS src_ip_index
       FROM v GROUP BY src_ip)
SELECT mac, src_ip, dest_ip, src_port, dest_port, package_num, bytes, types, direction, time, label,
       mac_index, src_ip_index,
       [mac_index, src_ip_index, CAST(src_port AS DOUBLE), CAST(dest_port AS DOUBLE), CAST(package_num AS DOUBLE),
        CAST(bytes AS DOUBLE), CAST(types AS DOUBLE), CAST(direction AS DOUBLE)] AS features
FROM v JOIN dm ON v.mac = dm.k JOIN di ON v.src_ip = di.k
"""


# ---------------------------------------------------------------- summaries

def flow_column_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per numeric dimension: count, mean, sample variance, extremes, norms and non-zeros."""
    return stats.column_stats(flows(spark, base), NUMERIC_DIMS)


FLOW_COLUMN_STATS_SQL = VALID_FLOWS_SQL + "," + """
l AS (SELECT unnest([0,1,2,3,4,5]) AS dim, unnest(['src_port','dest_port','package_num','bytes','types','direction']) AS name,
             unnest([src_port, dest_port, package_num, bytes, types, direction]) AS x FROM v)
SELECT CAST(dim AS INTEGER) AS dim, name, count(x) AS count, avg(x) AS mean, var_samp(x) AS variance,
       CAST(min(x) AS DOUBLE) AS min, CAST(max(x) AS DOUBLE) AS max, CAST(sum(abs(x)) AS DOUBLE) AS norm_l1,
       sqrt(sum(CAST(x AS DOUBLE) * x)) AS norm_l2, count(*) FILTER (WHERE x <> 0) AS nonzeros
FROM l GROUP BY dim, name
"""


def flow_weighted_stats(spark: SparkSession, base: str) -> DataFrame:
    """Packet-weighted mean and variance of bytes and destination port."""
    return stats.weighted_stats(flows(spark, base), ["bytes", "dest_port"], "package_num")


FLOW_WEIGHTED_STATS_SQL = VALID_FLOWS_SQL + "," + """
l AS (SELECT unnest(['bytes', 'dest_port']) AS name, unnest([bytes, dest_port]) AS x, CAST(package_num AS DOUBLE) AS w FROM v),
m AS (SELECT name, sum(w) AS sw, sum(w * w) AS sww, sum(w * x) / sum(w) AS mean FROM l GROUP BY name)
SELECT m.name, m.sw AS weight_sum, m.mean, sum(l.w * (l.x - m.mean) * (l.x - m.mean)) / (m.sw - m.sww / m.sw) AS variance
FROM l JOIN m ON l.name = m.name GROUP BY m.name, m.sw, m.sww, m.mean
"""


def flow_pearson_corr(spark: SparkSession, base: str) -> DataFrame:
    return stats.pearson_matrix(flows(spark, base), NUMERIC_DIMS)


def _corr_sql(src: str) -> str:
    dims = NUMERIC_DIMS
    parts = []
    for i, a in enumerate(dims):
        for j, b in enumerate(dims):
            parts.append(f"SELECT {i} AS i, {j} AS j, CASE WHEN stddev_samp({a}) = 0 OR stddev_samp({b}) = 0 "
                         f"THEN 'NaN'::DOUBLE WHEN {i} = {j} THEN 1.0 ELSE corr({a}, {b}) END AS corr FROM {src}")
    return "SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j, corr FROM (" + " UNION ALL ".join(parts) + ")"


FLOW_PEARSON_CORR_SQL = VALID_FLOWS_SQL + " " + _corr_sql("v")


def flow_spearman_corr(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of average ranks (ties share their mean rank)."""
    ranked = stats.average_ranks(flows(spark, base), NUMERIC_DIMS)
    return stats.pearson_matrix(ranked, NUMERIC_DIMS)


FLOW_SPEARMAN_CORR_SQL = VALID_FLOWS_SQL + ", r AS (SELECT " + ", ".join(
    f"rank() OVER (ORDER BY {d}) + (count(*) OVER (PARTITION BY {d}) - 1) / 2.0 AS {d}" for d in NUMERIC_DIMS) \
    + " FROM v) " + _corr_sql("r")


def flow_chi2_features(spark: SparkSession, base: str) -> DataFrame:
    """Chi-squared independence of types, direction and destination port from the label."""
    return stats.chi2_independence(flows(spark, base), ["types", "direction", "dest_port"], "label")


def flow_bytes_quantile_buckets(spark: SparkSession, base: str, buckets: int = 3,
                                relative_error: float = 0.0005) -> DataFrame:
    """Equal-frequency buckets of flow bytes from approximate quantiles (one pass to learn splits)."""
    return quantile_buckets(flows(spark, base).select("bytes"), "bytes", buckets, relative_error)


def flow_sql_transform(spark: SparkSession, base: str) -> DataFrame:
    """A SQL pipeline stage over the current table: bytes per packet for every flow."""
    stage = SQLTransformer(statement="SELECT *, CASE WHEN package_num = 0 THEN NULL "
                                     "ELSE CAST(bytes AS DOUBLE) / package_num END AS bytes_per_packet FROM __THIS__")
    return stage.transform(flows(spark, base)).select("mac", "package_num", "bytes", "bytes_per_packet")


FLOW_SQL_TRANSFORM_SQL = VALID_FLOWS_SQL + """
SELECT mac, package_num, bytes, CASE WHEN package_num = 0 THEN NULL ELSE CAST(bytes AS DOUBLE) / package_num END
  AS bytes_per_packet FROM v
"""


def flow_libsvm_roundtrip(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write label and features as LIBSVM text and read them back with 8 features."""
    target = path or scratch_path(spark, "flow-libsvm")
    write_libsvm(flow_features(spark, base), target, "label", "features")
    back = read_libsvm(spark, target, len(FEATURE_NAMES))
    from pyspark.ml.functions import vector_to_array
    return back.select("label", vector_to_array("features").alias("features"))


FLOW_LIBSVM_ROUNDTRIP_SQL = FLOW_FEATURES_SQL.replace(
    "SELECT mac, src_ip, dest_ip, src_port, dest_port, package_num, bytes, types, direction, time, label,\n"
    "       mac_index, src_ip_index,\n       [", "SELECT CAST(label AS DOUBLE) AS label, [")


# ---------------------------------------------------------------- vector transforms

def _features_only(spark: SparkSession, base: str) -> DataFrame:
    return flow_features(spark, base).select("features", "label", *INT_FIELDS)


def flow_scaled_features(spark: SparkSession, base: str) -> DataFrame:
    """Features scaled by sample standard deviation, to the unit range and by maximum absolute value."""
    df = _features_only(spark, base).select("features")
    return vector_scalings(df, "features", len(FEATURE_NAMES))


# Element-wise weights applied before normalising (damps packet and byte counts).
UNIT_NORM_WEIGHTS = [1.0, 1.0, 1.0, 1.0, 0.01, 0.001, 1.0, 1.0]


def unit_norm(vec: Column, p: float) -> Column:
    """Divide a vector (array) by its p-norm; a zero vector stays zero."""
    norm = F.pow(F.aggregate(vec, F.lit(0.0), lambda acc, v: acc + F.pow(F.abs(v), F.lit(p))), F.lit(1.0 / p))
    return F.when(norm == 0, vec).otherwise(F.transform(vec, lambda v: v / norm))


def flow_unit_norm(spark: SparkSession, base: str, weights=tuple(UNIT_NORM_WEIGHTS), p: float = 3.0) -> DataFrame:
    df = _features_only(spark, base)
    w = F.array(*[F.lit(float(x)) for x in weights])
    weighted = F.zip_with(F.col("features"), w, lambda a, b: a * b)
    out = df.select("features", weighted.alias("weighted"))
    return out.withColumn("normalized", unit_norm(F.col("weighted"), p))


def polynomial_terms(x: Column, y: Column) -> Column:
    """Monomials of degree 1 to 3 in two variables: x, x², x³, y, xy, x²y, y², xy², y³."""
    return F.array(x, x * x, x * x * x, y, x * y, x * x * y, y * y, x * y * y, y * y * y)


def outer_product(a: list[Column], b: list[Column]) -> Column:
    """Flattened outer product, the first input varying slowest."""
    return F.array(*[u * v for u in a for v in b])


def flow_feature_crosses(spark: SparkSession, base: str) -> DataFrame:
    df = flows(spark, base)
    x, y = F.col("package_num").cast("double"), F.col("bytes").cast("double")
    cross = outer_product([F.col("types").cast("double"), F.col("direction").cast("double")], [x, y])
    return df.select("package_num", "bytes", polynomial_terms(x, y).alias("poly"), cross.alias("cross"))


FLOW_FEATURE_CROSSES_SQL = VALID_FLOWS_SQL + """
SELECT package_num, bytes,
  [x, x*x, x*x*x, y, x*y, x*x*y, y*y, x*y*y, y*y*y] AS poly,
  [t*x, t*y, d*x, d*y] AS cross
FROM (SELECT package_num, bytes, CAST(package_num AS DOUBLE) AS x, CAST(bytes AS DOUBLE) AS y,
             CAST(types AS DOUBLE) AS t, CAST(direction AS DOUBLE) AS d FROM v)
"""


def flow_vector_index(spark: SparkSession, base: str, max_categories: int = 4) -> DataFrame:
    """Recode dimensions with at most ``max_categories`` distinct values as category indexes.

    Distinct (dimension, value) pairs are counted per dimension by aggregation; only the
    values of dimensions within the limit (at most ``max_categories`` each) are gathered,
    so nothing unbounded meets in one task. Category order is ascending with 0.0 (when
    present) first.
    """
    df = _features_only(spark, base)
    n = len(FEATURE_NAMES)
    pairs = df.select(F.posexplode("features").alias("dim", "v")).distinct()
    small = pairs.groupBy("dim").agg(F.count(F.lit(1)).alias("__k")).where(F.col("__k") <= max_categories)
    vals = pairs.join(F.broadcast(small), "dim").groupBy("dim").agg(F.sort_array(F.collect_list("v")).alias("vals"))
    cats = vals.select("dim", F.when(F.array_contains("vals", 0.0),
                                     F.concat(F.array(F.lit(0.0)), F.filter("vals", lambda v: v != 0.0)))
                       .otherwise(F.col("vals")).alias("vals"))
    table = cats.agg(F.map_from_entries(F.collect_list(F.struct(F.col("dim").cast("int"), "vals"))).alias("m"),
                     F.sort_array(F.collect_list(F.col("dim").cast("int"))).alias("categorical"))
    out = df.crossJoin(F.broadcast(table))  # one row: at most n arrays of max_categories values
    indexed = F.array(*[F.when(F.col("m")[i].isNotNull(),
                               (F.array_position(F.col("m")[i], F.col("features")[i]) - 1).cast("double"))
                        .otherwise(F.col("features")[i]) for i in range(n)])
    return out.select("features", indexed.alias("indexed"),
                      F.coalesce("categorical", F.array().cast("array<int>")).alias("categorical"))


def flow_slice_select(spark: SparkSession, base: str) -> DataFrame:
    """Slots 4 and 5 then the slot named ``types``; and the categorical slot most dependent on the label."""
    df = flow_features(spark, base)
    names = FEATURE_NAMES
    sliced = F.array(F.col("features")[4], F.col("features")[5], F.col("features")[names.index("types")])
    candidates = ["dest_port", "types", "direction"]
    tests = stats.chi2_independence(df, candidates, "label")
    order = F.create_map(*[x for i, c in enumerate(candidates) for x in (F.lit(c), F.lit(names.index(c)))])
    best = tests.withColumn("slot", order[F.col("feature")]) \
        .orderBy(F.col("p_value").asc(), F.col("slot").asc()).limit(1) \
        .select(F.col("feature").alias("selected_slot"), F.col("slot").alias("__slot"))
    out = df.crossJoin(F.broadcast(best))  # one row
    return out.select("features", sliced.alias("sliced"),
                      F.array(F.col("features")[F.col("__slot")]).alias("selected"), "selected_slot")


# ---------------------------------------------------------------- matrix views of flows

def flow_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Flows with the six numeric dimensions as an ``array<double>`` row vector ``x``."""
    df = flows(spark, base)
    return df.withColumn("x", F.array(*[F.col(c).cast("double") for c in NUMERIC_DIMS]))


def flow_maintenance_overlap(spark: SparkSession, base: str, first_day: str = "2026-03-01",
                             last_day: str = "2026-03-30") -> DataFrame:
    """Flows whose start time falls strictly inside a daily maintenance window (02:00-02:30
    UTC), counted per window with their packets and bytes; empty windows included.

    The same binned range join as the packet job: windows are exploded into hour bins and
    equi-joined, and the window table (one row per day of the range) is broadcast.
    """
    from trawl.operators.joins import range_join
    from trawl.plans.capture import maintenance_windows
    win = maintenance_windows(spark, first_day, last_day).withColumns({
        "__s": F.unix_micros("window_start"), "__e": F.unix_micros("window_end")})
    fl = flows(spark, base).withColumn("__t", F.unix_micros(F.to_timestamp("time", "yyyy-MM-dd HH:mm:ss")))
    matched = range_join(fl.where(F.col("__t").isNotNull()), win, "__t", "__s", "__e",
                         bin_width=3600 * 1_000_000, broadcast_ranges=True)
    per = matched.groupBy("window_start").agg(F.count(F.lit(1)).alias("flows"),
                                               F.sum("package_num").cast("long").alias("packets"),
                                               F.sum("bytes").cast("long").alias("bytes"))
    return (win.select("window_start", "window_end").join(per, "window_start", "left")
            .select("window_start", "window_end", F.coalesce("flows", F.lit(0)).alias("flows"),
                    F.coalesce("packets", F.lit(0)).cast("long").alias("packets"),
                    F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes")))


FLOW_MAINTENANCE_OVERLAP_SQL = VALID_FLOWS_SQL + """,
w AS (SELECT CAST(d AS TIMESTAMP) + INTERVAL 2 HOUR AS window_start,
             CAST(d AS TIMESTAMP) + INTERVAL 150 MINUTE AS window_end
      FROM range(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY) t(d)),
f AS (SELECT try_strptime(time, '%Y-%m-%d %H:%M:%S') AS t, package_num, bytes FROM v)
SELECT w.window_start, w.window_end, count(f.t) AS flows, CAST(coalesce(sum(f.package_num), 0) AS BIGINT) AS packets,
       CAST(coalesce(sum(f.bytes), 0) AS BIGINT) AS bytes
FROM w LEFT JOIN f ON w.window_start < f.t AND f.t < w.window_end GROUP BY 1, 2
"""
