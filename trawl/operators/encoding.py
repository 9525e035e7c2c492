"""Category encoders that stay distributed for any number of distinct values.

A dictionary numbers the distinct values of a column 0, 1, ... by descending row count,
ties by ascending value (the frequency order of Spark's ``StringIndexer``), without ever
collecting the labels to the driver:

* counts for all encoded columns come from one aggregation (one scan, map-side combined);
* values are numbered by ranges of that order, spread over tasks;
* a dictionary is sent to every task only if its text is known to be small; otherwise it is joined
  with a shuffle, where adaptive execution splits the partitions of hot values.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.operators.windows import total_before

# Largest dictionary sent to every task, and what an entry takes beside its text.
BROADCAST_BYTES = 32 << 20
ENTRY_BYTES = 64


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(name, value, n)``: row counts of every non-null value of every column, in one aggregation."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value"))
                                for c in cols])).alias("__p")
    return (df.select(pairs).select("__p.name", "__p.value").where(F.col("value").isNotNull())
            .groupBy("name", "value").agg(F.count(F.lit(1)).alias("n")))


def dictionaries(df: DataFrame, cols: Sequence[str], out: str = "index") -> dict[str, tuple[DataFrame, bool]]:
    """Per column: ``(value, out)`` dictionary and whether it is small enough to broadcast."""
    counts = value_counts(df, cols).withColumn("one", F.lit(1))
    numbered = total_before(counts, "name", [F.col("n").desc(), F.col("value").asc()], "one", out).persist()
    size = F.sum(F.octet_length("value") + ENTRY_BYTES)
    sizes = {r["name"]: r["size"] for r in numbered.groupBy("name").agg(size.alias("size")).collect()}
    return {c: (numbered.where(F.col("name") == c).select("value", F.col(out).cast("double").alias(out)),
                sizes.get(c, 0) <= BROADCAST_BYTES) for c in cols}


def frequency_dictionary(df: DataFrame, col: str, out: str) -> DataFrame:
    """Dictionary ``(col, out)`` of one column (see the module notes)."""
    d, _ = dictionaries(df, [col], out)[col]
    return d.withColumnRenamed("value", col)


def frequency_index(df: DataFrame, cols: Sequence[str], suffix: str = "_label",
                    names: dict[str, str] | None = None) -> DataFrame:
    """Add a frequency-ranked code column for each of ``cols`` (null values get null codes)."""
    out = df
    for c, (d, small) in dictionaries(df, cols, "__code").items():
        name = (names or {}).get(c, c + suffix)
        d = d.select(F.col("value").alias("__v"), F.col("__code").alias(name))
        d = F.broadcast(d) if small else d
        out = out.join(d, F.col(c).cast("string") == F.col("__v"), "left").drop("__v")
    return out


def number_values(df: DataFrame, col: str, out: str) -> DataFrame:
    """``(col, out)``: the distinct non-null values of a column, numbered from 0 in ascending order."""
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    return total_before(values.withColumns({"all": F.lit(0), "one": F.lit(1)}), "all", [F.col(col).asc()], "one", out).select(col, out)


# How learned values can be numbered; equally frequent ones follow each other by text.
ORDERS = {
    "most_frequent": [F.desc, F.asc], "least_frequent": [F.asc, F.asc],
    "text": [None, F.asc], "text_descending": [None, F.desc],
}


class Categories:
    """Numbers for the values that some columns held when they were learned, to encode later data with.

    They are a table, ``name, value, index``, that is written once and joined to the data, so they may
    be as many as the rows. ``counts`` has the number of values of each column.
    """

    def __init__(self, table: DataFrame):
        self.table = table
        sizes = table.groupBy("name").agg(F.count("*").alias("n"), F.sum(F.octet_length("value") + ENTRY_BYTES).alias("size"))
        held = {row["name"]: row for row in sizes.collect()}
        self.counts = {name: row["n"] for name, row in held.items()}
        self.small = {name for name, row in held.items() if row["size"] <= BROADCAST_BYTES}

    @classmethod
    def learn(cls, df: DataFrame, cols: Sequence[str], path: str, order: str = "most_frequent") -> Categories:
        """Numbers the distinct non-null values of ``cols`` from 0 in one of ``ORDERS`` and writes them to ``path``."""
        by_count, by_text = ORDERS[order]
        ranked = ([by_count("n")] if by_count else []) + [by_text("value")]
        kept: list[DataFrame] = []
        counts = value_counts(df, cols).withColumn("one", F.lit(1))
        numbered = total_before(counts, "name", ranked, "one", "index", kept)
        numbered.select("name", "value", F.col("index").cast("double").alias("index")).write.parquet(path)
        kept[0].unpersist()
        return cls.load(df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Categories:
        return cls(spark.read.schema("name string, value string, index double").parquet(path))

    def encode(self, df: DataFrame, names: dict[str, str], invalid: str = "keep") -> DataFrame:
        """Adds the number of each column's value under the name that ``names`` gives.

        Null values and those not learned get the number after the last (``keep``), or their rows are
        dropped (``drop``), or the job fails when it meets one (``fail``).
        """
        if invalid not in ("keep", "drop", "fail"):
            raise ValueError("invalid must be keep, drop or fail")
        for col, name in names.items():
            held = self.table.where(F.col("name") == col).select(F.col("value").alias("__value"), F.col("index").alias(name))
            held = F.broadcast(held) if col in self.small else held
            df = df.join(held, F.col(col).cast("string") == F.col("__value"), "inner" if invalid == "drop" else "left").drop("__value")
            if invalid == "keep":
                df = df.withColumn(name, F.coalesce(name, F.lit(float(self.counts.get(col, 0)))))
            elif invalid == "fail":
                said = F.concat(F.lit(f"{col} holds a value that was not learned: "), F.coalesce(F.col(col).cast("string"), F.lit("null")))
                df = df.withColumn(name, F.when(F.col(name).isNull(), F.raise_error(said).cast("double")).otherwise(F.col(name)))
        return df

    def one_hot(self, col: str, index: str, drop_last: bool = False, invalid_slot: bool = False) -> Column:
        """The number of ``col``'s value as a vector that is 1 in its slot; no slot for a value not learned unless wanted."""
        slots = self.counts.get(col, 0) + int(invalid_slot) - int(drop_last)
        at = F.col(index).cast("int")
        if slots <= 0:
            return F.array().cast("array<double>")
        return F.when((at >= 0) & (at < slots), F.concat(F.array_repeat(F.lit(0.0), at), F.array(F.lit(1.0)),
                                                        F.array_repeat(F.lit(0.0), F.lit(slots - 1) - at))
                      ).otherwise(F.array_repeat(F.lit(0.0), slots))
