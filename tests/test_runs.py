"""Runs, spreading and learned categories against plain Python, with chunks that cut through runs."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from trawl.operators.encoding import Categories
from trawl.operators.joins import as_of_join
from trawl.operators.runs import gap_run_numbers, gap_runs, value_runs
from trawl.operators.windows import lag_gap
from trawl.plans import clicks, traffic


def test_sessions_are_cut_at_gaps_only(spark):
    rng = random.Random(5)
    # Half of the rows have one key; a null key is one of the others.
    rows = [(rng.choice(["hot", "hot", "hot", "b", None]), rng.randrange(3000), rng.randrange(9)) for _ in range(1500)]
    df = spark.createDataFrame(rows, "k string, t long, size int").repartition(5)
    expected = []
    for key in {r[0] for r in rows}:
        run = []
        for _, t, size in [*sorted(r for r in rows if r[0] == key), (None, 10**9, 0)]:
            if run and t - run[-1][0] > 4:
                expected.append((key, len(run), sum(s for _, s in run), run[0][0], run[-1][0]))
                run = []
            run.append((t, size))
    for width in (3, 50, 10_000):
        found = gap_runs(df, ["k"], "t", 4, {"n": ("count", "t"), "size": ("sum", "size"), "a": ("min", "t"), "b": ("max", "t")}, width)
        assert sorted((tuple(r)[:1] + tuple(r)[2:] for r in found.collect()), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("width", [1, 2, 3, 100])
def test_a_value_that_comes_back_starts_a_new_period(spark, width):
    rows = list(enumerate(["a", "a", "b", "a", None, None, "b"]))
    df = spark.createDataFrame([("m", t, ip) for t, ip in rows], "mac string, t long, ip string")
    found = value_runs(df, ["mac"], ["t"], "ip", F.floor(F.col("t") / width), {"n": ("count", "t"), "first": ("min", "t")})
    assert sorted(tuple(r)[1:] for r in found.collect()) == [(1, "a", 2, 0), (2, "b", 1, 2), (3, "a", 1, 3), (4, None, 2, 4), (5, "b", 1, 6)]


def test_lag_gap_reaches_over_chunks(spark):
    df = spark.createDataFrame([("a", t) for t in (1, 4, 100, 101)] + [("b", 7)], "k string, t long")
    found = lag_gap(df, ["k"], ["t"], "t", F.floor(F.col("t") / 10), default=0).orderBy("k", "t").collect()
    assert [(r["prev_t"], r["gap"]) for r in found] == [(0, 1), (1, 3), (4, 96), (100, 1), (0, 7)]


def plain_reach(links, start):
    reached = {start: (-1, None)}
    for instant in sorted({t for _, _, t in links}):
        new = {}
        for a, b, t in links:
            if t == instant and a in reached and reached[a][0] < t and b not in reached:
                new[b] = min(new.get(b, (t, a)), (t, a))
        reached.update(new)
    return sorted((ip, t, via) for ip, (t, via) in reached.items() if ip != start)


def test_spreading_follows_time(spark):
    rng = random.Random(8)
    # A hub has a third of all links; instants repeat, so that ties and simultaneous links occur.
    links = [(rng.choice(["hub", "n0", f"n{rng.randrange(60)}"]), rng.choice(["hub", f"n{rng.randrange(60)}", f"n{rng.randrange(60)}"]),
              rng.randrange(150)) for _ in range(600)]
    df = spark.createDataFrame(links, "sip string, dip string, instant long")
    for start in ("n0", "n7", "hub"):
        assert sorted(map(tuple, traffic.spread_from(df, start).collect())) == plain_reach(links, start)
    assert traffic.spread_from(df, "nobody").count() == 0
    chain = spark.createDataFrame([(str(i), str(i + 1), i) for i in range(6)], "sip string, dip string, instant long")
    assert traffic.spread_from(chain, "0", max_rounds=7).count() == 6
    with pytest.raises(RuntimeError):
        traffic.spread_from(chain, "0", max_rounds=3)


def test_categories_learned_earlier(spark, workdir):
    learned = spark.createDataFrame([("b",), ("b",), ("a",), ("é",), (None,), ("é",), ("é",)], "v string")
    later = spark.createDataFrame([("a",), ("é",), ("new",), (None,)], "v string")
    orders = {"most_frequent": "éba", "least_frequent": "abé", "text": "abé", "text_descending": "éba"}
    for order, expected in orders.items():
        held = Categories.learn(learned, ["v"], f"{workdir}/{order}", order)
        found = {r["v"]: r["i"] for r in held.encode(later, {"v": "i"}).collect()}
        assert found == {"a": expected.index("a"), "é": expected.index("é"), "new": 3.0, None: 3.0}
    again = Categories.load(spark, f"{workdir}/text")
    assert sorted(r["v"] for r in again.encode(later, {"v": "i"}, "drop").collect()) == ["a", "é"]
    assert again.encode(later.where("v = 'a'"), {"v": "i"}, "fail").first()["i"] == 0.0
    with pytest.raises(PySparkException, match="not learned: new"):
        again.encode(later.where("v = 'new'"), {"v": "i"}, "fail").collect()
    vectors = again.encode(later, {"v": "i"}).select("v", again.one_hot("v", "i").alias("all"), again.one_hot("v", "i", drop_last=True).alias("most"),
                                                     again.one_hot("v", "i", invalid_slot=True).alias("more"))
    held = {r["v"]: (r["all"], r["most"], r["more"]) for r in vectors.collect()}
    assert held["é"] == ([0, 0, 1], [0, 0], [0, 0, 1, 0]) and held[None] == ([0, 0, 0], [0, 0], [0, 0, 0, 1])


def test_every_row_gets_the_number_of_its_session(spark):
    times = [1, 3, 4, 20, 21, 21, 60]
    df = spark.createDataFrame([(k, t) for k in ("a", None) for t in times], "k string, t long")
    for width in (2, 7, 1000):
        found = sorted(((r["k"] or "", r["t"], r["seq"]) for r in gap_run_numbers(df, ["k"], "t", 4, width).collect()))
        assert found == [(k, t, 1 if t < 20 else 2 if t < 60 else 3) for k in ("", "a") for t in times]


@pytest.mark.parametrize("width", [1, 10, 5000])
def test_rows_get_the_latest_state_until_their_time(spark, width):
    rng = random.Random(3)
    states = [(rng.choice(["hot", "b", None]), rng.randrange(-50, 1000), rng.choice(["x", "y", "z", None])) for _ in range(120)]
    rows = [(n, rng.choice(["hot", "hot", "b", "unseen", None]), rng.choice([rng.randrange(-60, 1100), None])) for n in range(400)]
    expected = []
    for n, key, t in rows:
        past = [(s, v) for k, s, v in states if None not in (k, v, t) and k == key and s <= t]
        latest = max((s for s, _ in past), default=None)
        expected.append((n, key, t, min((v for s, v in past if s == latest), default=None)))
    found = as_of_join(spark.createDataFrame(rows, "n long, k string, t long"),
                       spark.createDataFrame(states, "k string, t long, v string"), "k", "t", "v", width)
    assert sorted(map(tuple, found.collect())) == expected


def test_funnel_steps_need_later_seconds(spark):
    # Made-up clicks: (terminal, second, page).
    made_up = [("a", 10, "s"), ("a", 10, "i"), ("a", 12, "p"), ("a", 13, "i"), ("a", 14, "p"),  # s 10, i 13, p 14
               ("b", 10, "i"), ("b", 11, "s"), ("b", 5000, "i"),  # the pause starts a new visit
               ("c", 7, "s"), ("c", 8, "i"), ("c", 8, "p")]  # i and p in one second
    logs = [(n, f'{{"curpage":"{page}","timestamp":{t},"terminal":{{"uid":"{uid}"}}}}') for n, (uid, t, page) in enumerate(made_up)]
    found = clicks.funnel(spark.createDataFrame(logs, "click_id long, log string"), ["s", "i", "p"]).orderBy("step").collect()
    assert [(r["step"], r["page"], r["visits"], r["rate"]) for r in found] == [(1, "s", 3, 0.75), (2, "i", 2, 2 / 3), (3, "p", 1, 0.5)]


def test_links_stay_where_they_are_in_each_round(spark):
    links = spark.createDataFrame([("a", "b", 1), ("a", "c", 5), ("b", "c", 3)], "sip string, dip string, instant long")
    held = traffic.links_by_sender(links)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = traffic.links_from(held, spark.createDataFrame([("a", 2), ("b", 2)], "ip string, instant long"))
        assert sorted((r["sip"], r["dip"]) for r in found.collect()) == [("a", "c"), ("b", "c")]
        plan = found._jdf.queryExecution().executedPlan().toString()  # as it was run
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        held.unpersist()
    between = plan[plan.index("SortMergeJoin"):plan.index("InMemoryRelation")]
    assert "Exchange" not in between and "TableCacheQueryStage" in between, plan
