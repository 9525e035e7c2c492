"""Jobs over the shop's order and event tables: per-customer running totals by month and
typed fields from event property JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.functions.json import json_fields, json_parse, json_path
from trawl.operators.joins import running_sum_by_period
from trawl.sources.files import read_table


def customer_monthly_running_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per customer and order month: the month's order total and the customer's running total.

    Amounts are summed as exact decimals, so totals do not depend on row order.
    """
    o = read_table(spark, base, "orders", ["o_custkey", "o_orderdate", "o_totalprice"])
    df = o.select(F.col("o_custkey").alias("customer"), F.date_format("o_orderdate", "yyyy-MM").alias("month"),
                  F.col("o_totalprice").cast("decimal(18,2)").alias("amount"))
    out = running_sum_by_period(df, "customer", "month", "amount")
    return out.select("customer", "month", F.col("period_sum").cast("decimal(28,2)").alias("month_total"),
                      F.col("running_sum").cast("decimal(38,2)").alias("running_total"))


CUSTOMER_MONTHLY_RUNNING_TOTALS_SQL = """
WITH m AS (SELECT o_custkey AS customer, strftime(o_orderdate, '%Y-%m') AS month,
                  sum(CAST(o_totalprice AS DECIMAL(18,2))) AS month_total
           FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY 1, 2)
SELECT customer, month, CAST(month_total AS DECIMAL(28,2)) AS month_total,
       CAST(sum(month_total) OVER (PARTITION BY customer ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS running_total
FROM m
"""


def event_props_fields(spark: SparkSession, base: str) -> DataFrame:
    """The ``k`` member of each event's property JSON, read three ways: by path (text), as a
    top-level field (text) and by typed parse (integer); malformed JSON gives nulls."""
    e = read_table(spark, base, "events", ["event_id", "event_type", "props"])
    return e.select("event_id", "event_type", json_path("props", "$.k").alias("k_path"),
                    json_fields("props", "k").alias("k_field"),
                    json_parse("props", "k int").getField("k").alias("k"))


EVENT_PROPS_FIELDS_SQL = """
SELECT event_id, event_type, json_extract_string(props, '$.k') AS k_path, json_extract_string(props, '$.k') AS k_field,
       TRY_CAST(json_extract(props, '$.k') AS INTEGER) AS k
FROM events
"""
