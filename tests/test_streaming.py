"""Streams over several micro-batches: state carries over, late rows drop, restarts do not double count."""

import datetime as dt
import os
import threading
import time


from trawl.plans import devices
from trawl.streaming import state

UTC = dt.timezone.utc


def _write_batches(spark, base, name, batches, schema):
    """Write each batch as its own file of table ``name`` under ``base`` (one file per micro-batch)."""
    folder = os.path.join(base, f"{name}.parquet")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    return folder


def _lines(start_id, texts):
    t0 = dt.datetime(2026, 3, 1, tzinfo=UTC)
    return [(start_id + i, t0 + dt.timedelta(seconds=start_id + i), "socket", t) for i, t in enumerate(texts)]


LINE_SCHEMA = "line_id long, arrival timestamp, channel string, line string"


def _at(sec):
    return (dt.datetime(2026, 3, 1) + dt.timedelta(seconds=sec)).strftime("%Y-%m-%d %H:%M:%S")


EDIT_SCHEMA = "edit_id long, arrival timestamp, user_name string, title string, byte_diff int"


def _edits(rows):
    t0 = dt.datetime(2026, 3, 1, tzinfo=UTC)
    return [(i, t0 + dt.timedelta(milliseconds=ms), u, "t", b) for i, ms, u, b in rows]


def test_group_means_and_bursts():
    import numpy as np
    means, c, s = state.group_means(np.array([3, 5, 7, 4, 2]), 0, 0.0, 2)
    assert list(means) == [4.0, 5.5] and (c, s) == (1, 2.0)
    assert list(state.burst_positions(np.array([0, 10, 30]), -5, 4, 10)) == [5, 6, 1]


ENV_SCHEMA = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
              "timestamp_type int")


def _records(topic, part, first_offset, values):
    """Made-up message envelopes for the test."""
    t0 = dt.datetime(2026, 3, 1, tzinfo=UTC)
    return [(None, v.encode(), topic, part, first_offset + i, t0 + dt.timedelta(seconds=first_offset + i), 0)
            for i, v in enumerate(values)]


def _value(t, smac, dmac, sip, dip):
    """A made-up device log record for the test."""
    return "\u0001".join([t, "dev", "conn", "v1", "1", smac, dmac, sip, dip, "10"])


def test_offset_ranges_and_inventory_over_batches(spark, workdir):
    b1 = _records("gateway-log", 0, 0, [_value("2026-03-01 00:00:01", "m1", "m2", "1.1.1.1", "2.2.2.2"),
                                         "short\u0001record"])
    b2 = _records("gateway-log", 0, 5, [_value("2026-03-01 00:00:09", "m1", "m3", "1.1.1.9", "3.3.3.3")]) + \
        _records("ap-log", 1, 0, [_value("2026-03-01 00:00:05", "m2", "m1", "2.2.2.5", "1.1.1.0")])
    _write_batches(spark, workdir, "device_log", [b1, b2], ENV_SCHEMA)
    ranges = devices.stream_offset_ranges(spark, workdir, root=f"{workdir}/ranges", max_files_per_trigger=1).collect()
    per = {}
    for r in ranges:
        per.setdefault((r["topic"], r["partition"]), []).append((r["batch_id"], r["from_offset"], r["until_offset"],
                                                                 r["records"]))
    gw = sorted(per[("gateway-log", 0)])
    assert gw[0][1] == 0 and gw[-1][2] == 6 and sum(x[3] for x in gw) == 3
    assert all(a[2] <= b[1] for a, b in zip(gw, gw[1:]))
    inv = {r["mac"]: r for r in devices.device_inventory(spark, workdir, root=f"{workdir}/inv").collect()}
    assert inv["m1"]["latest_ip"] == "1.1.1.9" and inv["m1"]["first_seen"].second == 1
    assert set(inv) == {"m1", "m2", "m3"}
    assert devices.short_record_count(spark, f"{workdir}/inv") == 1


def test_replay_from_offsets_and_distinct(spark, workdir):
    rows = _records("gateway-log", 0, 0, [_value("t", "a", "b", "1", "2")] * 3) + \
        _records("other", 0, 0, [_value("t", "a", "b", "1", "2")])
    _write_batches(spark, workdir, "device_log", [rows], ENV_SCHEMA)
    out = devices.device_log_replay(spark, workdir, starting={("gateway-log", 0): 1}, root=f"{workdir}/rp")
    assert sorted(r["offset"] for r in out.collect()) == [1, 2]
    d = devices.stream_distinct(spark, workdir, root=f"{workdir}/d").collect()
    assert sorted(tuple(r) for r in d) == [("t", "a", "1"), ("t", "b", "2")]
    opts = devices.sio.kafka_options("h:9092", pattern=".*-log", starting={("gateway-log", 0): 1},
                                     security={"security.protocol": "SASL_PLAINTEXT"})
    assert opts["subscribePattern"] == ".*-log" and opts["kafka.security.protocol"] == "SASL_PLAINTEXT"
    assert opts["startingOffsets"] == '{"gateway-log": {"0": 1}}'


def test_token_stream_and_inventory_restart_without_repeats(spark, workdir):
    b1 = _records("gateway-log", 0, 0, [_value("2026-03-01 00:00:01", "m1", "m2", "1.1.1.1", "2.2.2.2")])
    _write_batches(spark, workdir, "device_log", [b1], ENV_SCHEMA)
    tokens_root, inv_root = f"{workdir}/tok", f"{workdir}/inv"
    assert devices.stream_tokens(spark, workdir, root=tokens_root).count() == 10
    devices.device_inventory(spark, workdir, root=inv_root).collect()
    b2 = _records("gateway-log", 0, 1, [_value("2026-03-01 00:00:07", "m2", "m9", "2.2.2.7", "9.9.9.9")])
    _write_batches(spark, workdir, "device_log", [b2], ENV_SCHEMA)
    again = devices.stream_tokens(spark, workdir, root=tokens_root)
    assert again.count() == 20 and again.select("offset", "pos").distinct().count() == 20
    inv = {r["mac"]: r for r in devices.device_inventory(spark, workdir, root=inv_root).collect()}
    assert inv["m2"]["latest_ip"] == "2.2.2.7" and inv["m2"]["first_seen"].second == 1 and "m9" in inv


def _edits_from(first_id, rows):
    """Made-up edits of (second, user, bytes)."""
    t0 = dt.datetime(2026, 3, 1, tzinfo=UTC)
    return [(first_id + i, t0 + dt.timedelta(seconds=s), user, "t", size) for i, (s, user, size) in enumerate(rows)]
