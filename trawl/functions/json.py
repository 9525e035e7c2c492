"""JSON expressions: validation, paths, typed parsing and rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trawl.functions.fields import col_of


def is_json_object(text: str | Column) -> Column:
    """True when the text is one complete, well-formed JSON object."""
    return col_of(text).isNotNull() & F.json_object_keys(col_of(text)).isNotNull()


def has_member(obj_text: str | Column, name: str) -> Column:
    """True when a JSON object text has a top-level member ``name`` (whatever its value)."""
    return F.coalesce(F.array_contains(F.json_object_keys(col_of(obj_text)), F.lit(name)), F.lit(False))


def json_path(text: str | Column, path: str) -> Column:
    """Scalar or sub-object at a JSONPath, as text; strings are unescaped."""
    return F.get_json_object(col_of(text), path)


def json_fields(text: str | Column, *names: str) -> Column:
    """Several top-level fields in one parse (use with ``select``)."""
    return F.json_tuple(col_of(text), *names)


def json_parse(text: str | Column, schema: T.DataType | str) -> Column:
    """Typed parse; malformed input yields null fields instead of failing."""
    return F.from_json(col_of(text), schema, {"mode": "PERMISSIVE"})


def json_render(*cols: str | Column, timestamp_format: str | None = None) -> Column:
    """A record of the given columns rendered as JSON text."""
    opts = {"timestampFormat": timestamp_format} if timestamp_format else {}
    return F.to_json(F.struct(*[col_of(c) for c in cols]), opts)


def json_array_rows(text: str | Column, element_schema: str) -> Column:
    """A JSON array of objects as rows (use with ``select``): ``inline(from_json(...))``."""
    return F.inline(F.from_json(col_of(text), f"array<struct<{element_schema}>>"))
