"""Jobs over the app's click log: typed fields from its nested JSON, visits, and the way to payment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.functions.json import is_json_object, json_parse
from trawl.operators.runs import gap_run_numbers, gap_runs
from trawl.session import checkpoint_root
from trawl.sources.files import read_table

CLICK = "curpage string, client_ip string, timestamp long, terminal string"
TERMINAL = "manufacture string, mode string, uid string"


def click_fields(clicks: DataFrame) -> DataFrame:
    """Page, address, time and terminal of each click: ``terminal`` as JSON text, and three of its members.

    What is absent or null in the JSON is null, and so is everything but the id for a log that isn't a
    complete JSON object.
    """
    whole = F.when(is_json_object("log"), F.col("log"))
    read = clicks.select("click_id", json_parse(whole, CLICK).alias("c"))
    return read.select("click_id", "c.*", json_parse("c.terminal", TERMINAL).alias("t")).select(
        "click_id", "curpage", "client_ip", F.timestamp_seconds("timestamp").alias("clicked_at"), "terminal", "t.*")


def click_log_json(spark: SparkSession, base: str) -> DataFrame:
    """Typed fields of every click."""
    return click_fields(read_table(spark, base, "click_log", ["click_id", "log"]))


CLICK_LOG_JSON_SQL = """
WITH j AS (SELECT click_id, CASE WHEN json_valid(log) AND json_type(log) = 'OBJECT' THEN log::JSON END AS log FROM click_log)
SELECT click_id, log->>'$.curpage' AS curpage, log->>'$.client_ip' AS client_ip,
       make_timestamp(CAST(log->>'$.timestamp' AS BIGINT) * 1000000) AS clicked_at, log->>'$.terminal' AS terminal,
       log->>'$.terminal.manufacture' AS manufacture, log->>'$.terminal.mode' AS mode, log->>'$.terminal.uid' AS uid
FROM j
"""


def terminal_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks with a time and a terminal: ``uid, clicked, curpage``, each once however often it was sent."""
    known = click_fields(clicks).where("clicked_at is not null and uid <> ''")
    return known.select("uid", F.unix_seconds("clicked_at").alias("clicked"), "curpage").distinct()


def visits(clicks: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Each terminal's clicks cut into visits at pauses of more than ``idle_minutes``.

    ``entry_page`` is the page at the visit's first second and ``exit_page`` that at its last; of several
    pages in that second, the least and the greatest as text.
    """
    rows = terminal_clicks(clicks).withColumns({
        "entry": F.when(F.col("curpage").isNotNull(), F.struct("clicked", "curpage")),
        "exit": F.when(F.col("curpage").isNotNull(), F.struct("clicked", "curpage"))})
    found = gap_runs(rows, ["uid"], "clicked", idle_minutes * 60, {
        "started": ("min", "clicked"), "ended": ("max", "clicked"), "clicks": ("count", "clicked"),
        "entry": ("min", "entry"), "exit": ("max", "exit")})
    return found.select("uid", *(F.timestamp_seconds(c).alias(c) for c in ("started", "ended")), "clicks",
                        F.when(F.col("entry.clicked") == F.col("started"), F.col("entry.curpage")).alias("entry_page"),
                        F.when(F.col("exit.clicked") == F.col("ended"), F.col("exit.curpage")).alias("exit_page"))


def click_visits(spark: SparkSession, base: str, idle_minutes: int = 30) -> DataFrame:
    """All visits of the click log, with their length and their entry and exit pages."""
    return visits(read_table(spark, base, "click_log", ["click_id", "log"]), idle_minutes)


VISIT_CLICKS_SQL = """
WITH j AS (SELECT try_cast(log AS JSON) AS log FROM click_log),
k AS (SELECT DISTINCT log->>'$.terminal.uid' AS uid, CAST(log->>'$.timestamp' AS BIGINT) AS t, log->>'$.curpage' AS page FROM j),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY uid ORDER BY t) <= 1800 THEN 0 ELSE 1 END AS new
      FROM k WHERE t IS NOT NULL AND uid <> ''),
v AS (SELECT *, sum(new) OVER (PARTITION BY uid ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM g)
"""
CLICK_VISITS_SQL = VISIT_CLICKS_SQL + """,
s AS (SELECT uid, visit, min(t) AS started, max(t) AS ended, count(*) AS clicks FROM v GROUP BY uid, visit)
SELECT s.uid, make_timestamp(started * 1000000) AS started, make_timestamp(ended * 1000000) AS ended, clicks,
       (SELECT min(page) FROM v WHERE v.uid = s.uid AND v.t = started) AS entry_page,
       (SELECT max(page) FROM v WHERE v.uid = s.uid AND v.t = ended) AS exit_page
FROM s
"""


SHOP_PAGES = ("app_search.html", "app_item.html", "app_cart.html", "app_pay.html")


def funnel(clicks: DataFrame, pages: Sequence[str], idle_minutes: int = 30) -> DataFrame:
    """How many of each day's visits click on ``pages`` one after the other: ``day, step, page, visits, rate``.

    Every step needs a later second than the one before; other clicks may lie between. ``rate`` is the
    share of the step before, at first of all visits, and null if there are none. Of each step only the
    earliest click that can follow is kept, a number for each visit, so a long visit is never gathered.
    """
    if not pages:
        raise ValueError("a funnel needs at least one page")
    checkpoint_root(clicks.sparkSession)
    visit, reached_at = ["uid", "seq"], [f"at_{n}" for n in range(len(pages) + 1)]
    labelled = gap_run_numbers(terminal_clicks(clicks), ["uid"], "clicked", idle_minutes * 60).checkpoint()
    steps = labelled.groupBy(*visit).agg(
        F.min("clicked").alias("at_0"), F.min(F.when(F.col("curpage") == pages[0], F.col("clicked"))).alias("at_1"))
    for n, page in enumerate(pages[1:], 2):
        later = labelled.where(F.col("curpage") == page).select(*(F.col(c).alias(f"next_{c}") for c in (*visit, "clicked")))
        follows = (F.col("uid") == F.col("next_uid")) & (F.col("seq") == F.col("next_seq")) & (
            F.col("next_clicked") > F.col(reached_at[n - 1]))
        steps = (steps.join(later, follows, "left").groupBy(*visit, *reached_at[:n])
                 .agg(F.min("next_clicked").alias(reached_at[n])))
    daily = (steps.groupBy(F.to_date(F.timestamp_seconds("at_0")).alias("day"))
             .agg(F.array(*(F.count(c) for c in reached_at)).alias("held")))
    rows = daily.select("day", "held", F.posexplode(F.array(*map(F.lit, pages))).alias("before", "page"))
    visits_here, visits_before = F.get("held", F.col("before") + 1), F.get("held", F.col("before"))
    return rows.select("day", (F.col("before") + 1).alias("step"), "page", visits_here.alias("visits"),
                       F.try_divide(visits_here, visits_before).alias("rate"))


def click_funnel(spark: SparkSession, base: str, pages: Sequence[str] = SHOP_PAGES) -> DataFrame:
    """Visits of each day that get from search to payment, and the page at which the others drop out."""
    return funnel(read_table(spark, base, "click_log", ["click_id", "log"]), pages)


CLICK_FUNNEL_SQL = VISIT_CLICKS_SQL + """,
s AS (SELECT uid, visit, min(t) AS started FROM v GROUP BY uid, visit),
a AS (SELECT uid, visit, min(t) AS hit FROM v WHERE page = 'app_search.html' GROUP BY uid, visit),
b AS (SELECT uid, visit, min(t) AS hit FROM v JOIN a USING (uid, visit) WHERE page = 'app_item.html' AND t > hit GROUP BY uid, visit),
c AS (SELECT uid, visit, min(t) AS hit FROM v JOIN b USING (uid, visit) WHERE page = 'app_cart.html' AND t > hit GROUP BY uid, visit),
d AS (SELECT uid, visit, min(t) AS hit FROM v JOIN c USING (uid, visit) WHERE page = 'app_pay.html' AND t > hit GROUP BY uid, visit),
n AS (SELECT CAST(make_timestamp(started * 1000000) AS DATE) AS day, count(*) AS n0, count(a.hit) AS n1, count(b.hit) AS n2,
             count(c.hit) AS n3, count(d.hit) AS n4
      FROM s LEFT JOIN a USING (uid, visit) LEFT JOIN b USING (uid, visit) LEFT JOIN c USING (uid, visit)
      LEFT JOIN d USING (uid, visit) GROUP BY ALL)
SELECT day, CAST(step AS INTEGER) AS step, page, visits, visits / nullif(before, 0) AS rate
FROM (SELECT day, 1 AS step, 'app_search.html' AS page, n1 AS visits, n0 AS before FROM n
      UNION ALL SELECT day, 2, 'app_item.html', n2, n1 FROM n UNION ALL SELECT day, 3, 'app_cart.html', n3, n2 FROM n
      UNION ALL SELECT day, 4, 'app_pay.html', n4, n3 FROM n)
"""
