"""Field splitting, time parsing and text tokenising expressions."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of device syslog records.
FIELD_SEP = "\u0001"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(value: str | Column, sep: str = FIELD_SEP) -> Column:
    """Split text on a literal separator, keeping empty fields."""
    return F.split(col_of(value), _literal_pattern(sep), -1)


def field_at(parts: Column, index: int) -> Column:
    """0-based field of a split record, null when the record is shorter (no ANSI error)."""
    return F.get(parts, index)


def pick_fields(value: str | Column, positions: dict[str, int], sep: str = FIELD_SEP) -> list[Column]:
    """Named columns from positions of a separated record; absent fields are null."""
    parts = split_fields(value, sep)
    return [field_at(parts, i).alias(name) for name, i in positions.items()]


def _literal_pattern(sep: str) -> str:
    special = set(".^$*+?()[]{}|\\")
    return "".join("\\" + ch if ch in special else ch for ch in sep)


def decode_utf8(c: str | Column) -> Column:
    """Binary to text, decoded as UTF-8."""
    return F.decode(col_of(c), "UTF-8")


def epoch_micros(sec: str | Column, usec: str | Column) -> Column:
    """Seconds plus microseconds-within-second as one epoch-microsecond long."""
    return col_of(sec).cast("long") * F.lit(1_000_000) + col_of(usec).cast("long")


def floor_div(value: str | Column, width: int) -> Column:
    """Floor division of a long by a positive constant, in exact integer arithmetic."""
    v = col_of(value)
    w = F.lit(int(width))
    # v - pmod(v, w) is an exact multiple of w, so the quotient is exact.
    return ((v - F.pmod(v, w)) / w).cast("long")


def bucket_of(ts_micros: str | Column, seconds: int) -> Column:
    """The time bucket number used by the capture ETL: floor division, minus one."""
    return floor_div(ts_micros, int(seconds) * 1_000_000) - F.lit(1)


def utc_day(epoch_seconds: str | Column) -> Column:
    """The UTC calendar date of an epoch-seconds value (session zone is UTC)."""
    return F.to_date(F.timestamp_seconds(col_of(epoch_seconds)))


def date_parts(ts: str | Column) -> list[Column]:
    """Date, hour, ``yyyy-MM-dd`` text and year of a timestamp."""
    t = col_of(ts)
    return [F.to_date(t).alias("day"), F.hour(t).alias("hour"),
            F.date_format(t, "yyyy-MM-dd").alias("day_text"), F.year(t).alias("year")]


def parse_datetime(text: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text to timestamp in the session zone; null when it does not parse."""
    return F.try_to_timestamp(col_of(text), F.lit(fmt))


def parse_event_time(prefix: str | Column) -> Column:
    """A line's event time: ``yyyy-MM-dd HH:mm:ss`` text, or digits read as epoch milliseconds."""
    p = col_of(prefix)
    millis = F.when(p.rlike("^[0-9]+$"), F.timestamp_millis(p.try_cast("long")))
    return F.coalesce(millis, F.when(~p.rlike("^[0-9]+$"), parse_datetime(p)))


def before_first(text: str | Column, sep: str = ",") -> Column:
    """Text before the first ``sep``; null when there is none."""
    t = col_of(text)
    pos = F.instr(t, sep)
    return F.when(pos > 0, F.substring(t, F.lit(1), pos - 1))


def after_first(text: str | Column, sep: str = ",") -> Column:
    """Text after the first ``sep``; the whole text when there is none."""
    t = col_of(text)
    pos = F.instr(t, sep)
    return F.when(pos > 0, F.substr(t, pos + F.lit(len(sep)))).otherwise(t)


def words(text: str | Column, sep: str = " ", drop_empty: bool = True) -> Column:
    """Split on single ``sep`` characters; empty tokens dropped unless ``drop_empty`` is off,
    in which case only trailing empty tokens go (as Java's split does)."""
    parts = F.split(col_of(text), _literal_pattern(sep), -1)
    if drop_empty:
        return F.filter(parts, lambda w: w != F.lit(""))
    # Java's String.split drops trailing empty strings only.
    joined = F.array_join(parts, "\u0000")
    trimmed = F.regexp_replace(joined, "\u0000+$", "")
    return F.when(trimmed == "", F.array(F.lit(""))).otherwise(F.split(trimmed, "\u0000", -1))


def fill_text(c: str, value: str) -> Column:
    return F.coalesce(F.col(c), F.lit(value)).alias(c)


def regex_matches(text: str | Column, pattern: str) -> Column:
    """Every non-overlapping match of ``pattern``, left to right (use with ``posexplode``)."""
    return F.regexp_extract_all(col_of(text), F.lit(pattern), 0)


def explode_array(c: str | Column, outer: bool = False) -> Column:
    """One row per element; the outer form keeps an empty or null array as one null row."""
    return F.explode_outer(col_of(c)) if outer else F.explode(col_of(c))


def explode_positions(c: str | Column) -> Column:
    """``(pos, value)`` per array element or ``(pos, key, value)`` per map entry."""
    return F.posexplode(col_of(c))


def split_product(df, cols: Sequence[str], sep: str = ",", positions: bool = False):
    """Per-row product of several separated lists (chained lateral views).

    Each list's column holds its item; with ``positions``, ``<column>_pos`` counts them from 0.
    """
    for c in cols:
        items = F.posexplode(F.split(F.col(c), _literal_pattern(sep), -1)).alias("__pos", "__item")
        df = df.select("*", items).withColumn(c, F.col("__item")).drop("__item")
        df = df.withColumnRenamed("__pos", f"{c}_pos") if positions else df.drop("__pos")
    return df


def with_computed(df, name: str, expr: Column):
    """Add ``expr`` as column ``name``, evaluated once per row.

    The optimizer may otherwise copy an expensive expression (a regex split, say) into
    every place that reads it, and into pushed-down filters. Producing it through a
    one-element ``inline`` generator materialises it as a plain column.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


def string_parts(text: str | Column, start: int = 1, length: int = 3, prefix: str = "") -> Column:
    """Common string derivations in one record: a substring (1-based), the trimmed text,
    the prefixed text, its length, the text without digits and its characters."""
    t = col_of(text)
    return F.struct(F.substring(t, start, length).alias("part"), F.trim(t).alias("trimmed"),
                    F.concat(F.lit(prefix), t).alias("prefixed"), F.length(t).alias("length"),
                    F.regexp_replace(t, "[0-9]", "").alias("no_digits"),
                    F.filter(F.split(t, ""), lambda c: c != "").alias("chars"))
