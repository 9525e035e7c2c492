"""Physical plans: scans read only what they need, hot keys are windowed in chunks, no Python in native jobs."""

import re

from trawl.plans import capture, devices, media


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(capture.hourly_traffic(spark, sf_small))
    assert "ReadSchema: struct<time:bigint,pack_size:int>" in plan
    plan = _plan(capture.top_talkers(spark, sf_small))
    assert "ReadSchema: struct<pack_size:int,smac:string>" in plan


def test_flagship_plan(spark, sf_small):
    plan = _plan(capture.packet_intervals(spark, sf_small))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "app_protocol" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "EvalPython" not in plan


def test_ratings_reduced_before_joining_viewers(spark, sf_small):
    plan = _plan(media.viewer_rating_rollup(spark, sf_small))
    join = plan.index("Join")
    assert "HashAggregate(keys=[user_id" in plan[join:]


def test_native_jobs_have_no_python(spark, sf_small):
    for job in (capture.http_uri_params, capture.maintenance_window_traffic, media.rating_coordinate_matrix,
                devices.device_log_fields):
        assert "EvalPython" not in _plan(job(spark, sf_small))
