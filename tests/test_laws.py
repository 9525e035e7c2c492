"""Jobs without a SQL statement, checked against brute-force versions on the small and odd tables."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import DATA_DIR
from trawl.plans import devices, flows, media

FOLDERS = ["sf0.001", "odd"]


def _pdf(spark, folder, name):
    return pd.read_parquet(os.path.join(DATA_DIR, folder, f"{name}.parquet"))


def _parsed_lines(folder):
    """Event time and words of every line, by the documented rules, in plain Python."""
    df = pd.read_parquet(os.path.join(DATA_DIR, folder, "word_lines.parquet")).sort_values("line_id")
    out = []
    for _, r in df.iterrows():
        line = r["line"]
        if "," in line:
            prefix, text = line.split(",", 1)
            if prefix.isdigit() and prefix.isascii():
                t = pd.Timestamp(int(prefix), unit="ms")
            else:
                t = pd.to_datetime(prefix, format="%Y-%m-%d %H:%M:%S", errors="coerce")
                t = None if pd.isna(t) else t
        else:
            t, text = None, line
        out.append((r["line_id"], t, [w for w in text.split(" ") if w]))
    return out


def _window_bounds(folder, size_s, slide_s, delay_s):
    """Per (window start, word): (non-late count, total count), with the stream's final watermark."""
    lines = [l for l in _parsed_lines(folder) if l[1] is not None]
    bounds, w_max = {}, None
    for _, t, ws in lines:
        late = w_max is not None and t < w_max - pd.Timedelta(seconds=delay_s)
        secs = int(t.value // 10**9)
        first = (secs // slide_s) * slide_s
        starts = [s for s in range(first - size_s + slide_s, first + 1, slide_s) if s <= secs < s + size_s]
        for s in starts:
            for w in ws:
                nl, tot = bounds.get((s, w), (0, 0))
                bounds[(s, w)] = (nl + (0 if late else 1), tot + 1)
        w_max = t if w_max is None or t > w_max else w_max
    return bounds, int(w_max.value // 10**9) - delay_s


@pytest.mark.parametrize("folder", FOLDERS)
def test_offset_ranges_laws(spark, folder):
    base = os.path.join(DATA_DIR, folder)
    env = _pdf(spark, folder, "device_log")
    ranges = devices.stream_offset_ranges(spark, base).toPandas()
    for (topic, part), g in env.groupby(["topic", "partition"]):
        r = ranges[(ranges.topic == topic) & (ranges.partition == part)].sort_values("batch_id")
        assert r.records.sum() == len(g)
        assert r.from_offset.min() == g.offset.min() and r.until_offset.max() == g.offset.max() + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_split_and_samples(spark, folder):
    base = os.path.join(DATA_DIR, folder)
    split = media.ratings_train_test_split(spark, base)
    ratings = media._ratings(spark, base)
    assert split.count() == ratings.count()
    assert split.select(*ratings.columns).exceptAll(ratings).count() == 0
    assert split.groupBy(*ratings.columns).agg(F.count_distinct("part").alias("p")).where("p > 1").count() == 0
    viewers = _pdf(spark, folder, "viewers")
    exact = media.viewer_stratified_sample_exact(spark, base).toPandas()
    assert exact.user_id.is_unique
    for occ, g in viewers.groupby(viewers.occupation.fillna("\u0000null")):
        f = 0.5 if occ == "student" else 0.1
        got = exact[exact.occupation.fillna("\u0000null") == occ]
        assert len(got) == math.ceil(f * len(g) - 1e-9)
    approx = media.viewer_stratified_sample(spark, base).toPandas()
    for occ, g in viewers.groupby(viewers.occupation.fillna("\u0000null")):
        f = 0.5 if occ == "student" else 0.1
        k = (approx.occupation.fillna("\u0000null") == occ).sum()
        assert abs(k - f * len(g)) <= 4 * math.sqrt(len(g) * f * (1 - f)) + 1


def _flow_frame(spark, folder):
    return flows.flow_features(spark, os.path.join(DATA_DIR, folder)).toPandas()


@pytest.mark.parametrize("folder", FOLDERS)
def test_flow_vector_transforms(spark, folder):
    base = os.path.join(DATA_DIR, folder)
    x = np.array(_flow_frame(spark, folder).features.tolist())
    sc = flows.flow_scaled_features(spark, base).toPandas()
    feats = np.array(sc.features.tolist())
    sd, lo, hi, ma = feats.std(0, ddof=1), feats.min(0), feats.max(0), np.abs(feats).max(0)
    want_std = np.where(sd == 0, 0.0, feats / np.where(sd == 0, 1, sd))
    want_mm = np.where(hi == lo, 0.5, (feats - lo) / np.where(hi == lo, 1, hi - lo))
    want_ma = np.where(ma == 0, 0.0, feats / np.where(ma == 0, 1, ma))
    assert np.allclose(np.array(sc.standard.tolist()), want_std)
    assert np.allclose(np.array(sc.minmax.tolist()), want_mm)
    assert np.allclose(np.array(sc.maxabs.tolist()), want_ma)
    un = flows.flow_unit_norm(spark, base).toPandas()
    w = np.array(un.weighted.tolist())
    norm = (np.abs(w) ** 3).sum(1) ** (1 / 3)
    assert np.allclose(np.array(un.normalized.tolist()), w / np.where(norm == 0, 1, norm)[:, None])
    vi = flows.flow_vector_index(spark, base).toPandas()
    cats = [d for d in range(x.shape[1]) if len(np.unique(x[:, d])) <= 4]
    assert all(list(c) == cats for c in vi.categorical)
    idx = np.array(vi.indexed.tolist())
    f2 = np.array(vi.features.tolist())
    for d in cats:
        vals = sorted(set(f2[:, d]))
        order = ([0.0] if 0.0 in vals else []) + [v for v in vals if v != 0.0]
        assert np.array_equal(idx[:, d], np.array([order.index(v) for v in f2[:, d]], dtype=float))


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantile_buckets_within_error(spark, folder):
    out = flows.flow_bytes_quantile_buckets(spark, os.path.join(DATA_DIR, folder)).toPandas()
    n = len(out)
    for b in range(3):
        k = (out.bucket == b).sum()
        ties = out.bytes.value_counts().max()
        assert abs(k - n / 3) <= 0.002 * n + ties + 1
    assert (out.sort_values("bytes").bucket.diff().fillna(0) >= 0).all()


def test_split_shares_at_larger_scale(spark):
    base = os.path.join(DATA_DIR, "sf0.1")
    parts = media.ratings_train_test_split(spark, base).groupBy("part").count().collect()
    total = sum(r["count"] for r in parts)
    assert total >= 10000
    share = {r["part"]: r["count"] / total for r in parts}
    assert abs(share[0] - 0.6) <= 0.02 and abs(share[1] - 0.4) <= 0.02


def _parsed_lines_from(df):
    out = []
    for _, r in df.iterrows():
        line = r["line"]
        if "," not in line:
            continue
        prefix, text = line.split(",", 1)
        if prefix.isdigit() and prefix.isascii():
            t = pd.Timestamp(int(prefix), unit="ms")
        else:
            t = pd.to_datetime(prefix, format="%Y-%m-%d %H:%M:%S", errors="coerce")
            if pd.isna(t):
                continue
        out.append((r["line_id"], t, [w for w in text.split(" ") if w]))
    return out


def _bounds_of(lines, size_s, slide_s, delay_s):
    bounds, w_max = {}, None
    for _, t, ws in lines:
        late = w_max is not None and t < w_max - pd.Timedelta(seconds=delay_s)
        secs = int(t.value // 10**9)
        first = (secs // slide_s) * slide_s
        for s in range(first - size_s + slide_s, first + 1, slide_s):
            if s <= secs < s + size_s:
                for w in ws:
                    nl, tot = bounds.get((s, w), (0, 0))
                    bounds[(s, w)] = (nl + (0 if late else 1), tot + 1)
        w_max = t if w_max is None or t > w_max else w_max
    return bounds, int(w_max.value // 10**9) - delay_s
