"""File readers and writers.

All readers take explicit paths and, where the layout is known, an explicit schema,
so no job pays for schema inference on a large input.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read the Parquet table ``name`` under ``base``.

    Timestamps without a zone are read as UTC instants, since watermarks and
    epoch conversions need zoned timestamps; calendar fields (days, hours, months) are
    UTC, so the session clock is set to UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.read.parquet(table_path(base, name))
    if columns:
        df = df.select(*columns)
    fixes = [F.col(f.name).cast("timestamp").alias(f.name)
             if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)
             for f in df.schema.fields]
    if any(isinstance(f.dataType, T.TimestampNTZType) for f in df.schema.fields):
        df = df.select(*fixes)
    return df


def read_text(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """One string row per line of the text files at ``path``."""
    return spark.read.text(path).withColumnRenamed("value", column)


def read_delimited(spark: SparkSession, path: str, sep: str, schema: T.StructType) -> DataFrame:
    """Headerless lines split on ``sep`` into typed positional fields, no quoting."""
    return (spark.read.schema(schema)
            .option("sep", sep).option("quote", "").option("header", "false")
            .option("mode", "PERMISSIVE")
            .csv(path))


def read_csv(spark: SparkSession, path: str, header: bool = True,
             schema: T.StructType | None = None, sep: str = ",",
             names: Sequence[str] | None = None, infer: bool = False) -> DataFrame:
    """CSV with an optional header. Empty fields become null.

    Without a schema and without ``infer`` every column is a string.
    """
    reader = spark.read.option("header", str(header).lower()).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    return df.toDF(*names) if names else df


def read_json(spark: SparkSession, path: str, multiline: bool = False,
              schema: T.StructType | None = None) -> DataFrame:
    """JSON lines, or with ``multiline`` a top-level array giving one row per element."""
    reader = spark.read.option("multiLine", str(multiline).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_partition(spark: SparkSession, partition_path: str, base_path: str | None = None) -> DataFrame:
    """Read one ``col=value`` directory; with ``base_path`` the partition column is kept (last)."""
    reader = spark.read
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(partition_path)


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """``label i:v ...`` lines as a double label and a sparse vector (indices 0-based)."""
    return (spark.read.format("libsvm").option("numFeatures", str(num_features)).load(path))


def from_rows(spark: SparkSession, rows: Iterable, schema) -> DataFrame:
    """A table from a literal collection of rows."""
    return spark.createDataFrame(list(rows), schema)


def inclusive_range(spark: SparkSession, start: int, end: int, partitions: int | None = None) -> DataFrame:
    """Integers ``start`` to ``end`` inclusive, as column ``id``."""
    return spark.range(start, end + 1, 1, partitions)


def sql_over_views(spark: SparkSession, sql: str, views: dict[str, DataFrame],
                   global_scope: bool = False) -> DataFrame:
    """Register DataFrames as views and run SQL over them.

    Global views live in the ``global_temp`` database and are shared between sessions.
    """
    for name, df in views.items():
        if global_scope:
            df.createOrReplaceGlobalTempView(name)
        else:
            df.createOrReplaceTempView(name)
    return spark.sql(sql)


def list_catalog(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Databases in the catalog, or the tables of one database."""
    if database is None:
        return spark.sql("SHOW DATABASES")
    return spark.sql(f"SHOW TABLES IN `{database}`")


# ---------------------------------------------------------------- writers

def write_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a single string column as text part files."""
    df.write.mode(mode).text(path)


def pair_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(key,value)`` text lines, as produced by a pair RDD's string form."""
    return df.select(F.format_string("(%s,%s)", F.col(key), F.col(value)).alias("value"))


def write_csv(df: DataFrame, path: str, header: bool = True, order_by: Sequence[str | Column] | None = None,
              single_file: bool = False, mode: str = "errorifexists") -> None:
    """CSV output. A single sorted file only on request, since it funnels all rows into one task."""
    if order_by:
        df = df.orderBy(*order_by)
    if single_file:
        df = df.coalesce(1)
    df.write.mode(mode).option("header", str(header).lower()).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                  mode: str = "errorifexists") -> None:
    """Parquet output, optionally as ``col=value`` directories. Fails if the path exists by default."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_libsvm(df: DataFrame, path: str, label: str = "label", features: str = "features",
                 mode: str = "errorifexists") -> None:
    """Write ``label i:v`` lines, 1-based ascending indices, zero entries left out.

    ``features`` may be an ``array<double>`` or a vector column.
    """
    col = F.col(features)
    if not isinstance(df.schema[features].dataType, T.ArrayType):
        from pyspark.ml.functions import vector_to_array
        col = vector_to_array(col)
    entries = F.filter(
        F.transform(col, lambda v, i: F.struct((i + 1).alias("i"), v.alias("v"))),
        lambda e: e["v"] != 0.0)
    body = F.array_join(F.transform(entries, lambda e: F.concat(
        F.lit(" "), e["i"].cast("string"), F.lit(":"), e["v"].cast("string"))), "")
    df.select(F.concat(F.col(label).cast("double").cast("string"), body).alias("value")) \
        .write.mode(mode).text(path)


def spread(df: DataFrame, keys: Sequence[str] = (), min_partitions: int | None = None) -> DataFrame:
    """Spread an input that arrives in fewer splits than the cluster has cores.

    For CPU-heavy jobs over a small or unsplittable input (one large row group, say), a
    repartition lets every core work; with ``keys`` it hash-partitions on them, so a
    later aggregation whose keys include them needs no further shuffle. An input that
    already has enough splits, as any large table does, is left alone.
    """
    n = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= n:
        return df
    return df.repartition(n, *keys) if keys else df.repartition(n)
