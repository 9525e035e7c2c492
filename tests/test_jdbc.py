"""JDBC exchange against an embedded in-memory database (no server, visible only to this process)."""

from trawl.plans import media


def test_keyed_scan_pushes_filter_and_columns(spark, sf_small):
    plan = media.viewer_keyed_scan(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(age), GreaterThanOrEqual(age,18)]" in plan
    assert "ReadSchema: struct<user_id:bigint,age:int,zip:string>" in plan


def test_keyed_scan_pushes_to_the_database(spark, sf_small):
    df = media.viewer_keyed_scan_in_database(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [*IsNotNull(age), *GreaterThanOrEqual(age,18)]" in plan
    assert "ReadSchema: struct<user_id:bigint,age:int,zip:string>" in plan
    want = media.viewer_keyed_scan(spark, sf_small)
    assert df.count() == want.count() and df.exceptAll(want).count() == 0
