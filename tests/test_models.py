"""Model jobs meet their quality bars and laws on the sf0.01 tables (held-out rows only)."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from trawl.plans import  films, flow_models, flows, media


@pytest.fixture(scope="module")
def valid_flows(spark, sf_mid):
    return flows.flows(spark, sf_mid).count()


def test_flow_classify_quality(spark, sf_mid):
    rows = {r["model"]: r for r in flow_models.flow_classify(spark, sf_mid).collect()}
    data = flow_models.split_flows(flows.flows(spark, sf_mid))
    train = data.where("is_train")
    majority = train.groupBy("label").count().agg(F.max("count") / F.sum("count")).first()[0]
    assert rows["decision_tree"]["accuracy"] >= 0.80 and rows["random_forest"]["accuracy"] >= 0.80
    for m in ("logistic_regression", "linear_svm"):
        assert rows[m]["accuracy"] >= majority - 1e-9
    for r in rows.values():
        assert r["test_rows"] == round(r["accuracy"] * r["test_rows"]) + r["misclassified"]
        assert 0 <= r["weighted_f1"] <= 1 and r["target_hits"] <= r["test_rows"]


def test_tree_description_is_readable(spark, sf_small):
    data = flow_models.with_codes(flow_models.split_flows(flows.flows(spark, sf_small)))
    model = flow_models.fit_classifier(data.where("is_train"), "decision_tree")
    text = flow_models.tree_description(model)
    assert text.startswith("DecisionTreeClassificationModel") and "If (feature" in text


def test_boosted_trees_and_scoring(spark, sf_mid, workdir):
    row = flow_models.flow_boosted_trees(spark, sf_mid).first()
    assert row["accuracy"] >= 0.80 and row["auc"] >= 0.85
    scored = flow_models.flow_score_lines(spark, sf_mid, model_path=f"{workdir}/model")
    from pyspark.ml import PipelineModel
    assert PipelineModel.load(f"{workdir}/model") is not None
    data = flow_models.split_flows(flows.flows(spark, sf_mid))
    truth = data.select("mac", "src_ip", "dest_ip", "time", "is_train",
                        F.when(F.col("label") == 0, "target").otherwise("other").alias("truth")).distinct()
    joined = scored.join(truth, ["mac", "src_ip", "dest_ip", "time"]).where("NOT is_train")
    agree = joined.agg(F.avg((F.col("predicted_label") == F.col("truth")).cast("double"))).first()[0]
    assert agree >= 0.80
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_logistic_and_regression_laws(spark, sf_mid):
    lr = flow_models.flow_logistic_binary(spark, sf_mid).first()
    assert len(lr["coefficients"]) == 8 and 0 <= lr["mean_probability"] <= 1
    data = flow_models.split_flows(flows.flows(spark, sf_mid)).where("is_train")
    majority = data.groupBy("label").count().agg(F.max("count") / F.sum("count")).first()[0]
    assert lr["accuracy"] >= majority - 0.01
    reg = flow_models.flow_bytes_regression(spark, sf_mid).first()
    assert reg["r2"] >= 0.3 and len(reg["coefficients"]) == 3
    h = reg["objective_history"]
    assert all(b <= a * (1 + 1e-9) for a, b in zip(h, h[1:]))


def test_gaussian_mixture_beats_one_gaussian(spark, sf_mid):
    comps = flow_models.flow_gaussian_mixture(spark, sf_mid).collect()
    assert sum(c["weight"] for c in comps) == pytest.approx(1.0)
    x = np.array([[math.log1p(r["package_num"]), math.log1p(r["bytes"])]
                  for r in flows.flows(spark, sf_mid).select("package_num", "bytes").collect()])

    def logpdf(pts, mean, cov):
        d = pts - mean
        inv = np.linalg.inv(cov)
        return -0.5 * (np.einsum("ij,jk,ik->i", d, inv, d) + np.log(np.linalg.det(cov)) + 2 * np.log(2 * np.pi))

    mix = np.logaddexp.reduce([np.log(c["weight"]) + logpdf(x, np.array(c["mean"]), np.array(c["covariance"])
                                                            .reshape(2, 2)) for c in comps], axis=0).mean()
    one = logpdf(x, x.mean(0), np.cov(x.T, bias=True)).mean()
    assert mix >= one
    assert sum(c["rows"] for c in comps) == len(x)
    for c in comps:
        cov = np.array(c["covariance"]).reshape(2, 2)
        assert np.allclose(cov, cov.T) and np.linalg.eigvalsh(cov).min() >= -1e-12


def test_flow_cluster_is_a_local_optimum(spark, sf_mid, valid_flows):
    rows = flow_models.flow_cluster(spark, sf_mid).collect()
    assert sum(r["rows"] for r in rows) == valid_flows
    assert all(r["rows"] == r["target_rows"] + r["other_rows"] for r in rows)
    assert -1 <= rows[0]["silhouette"] <= 1
    centres = {r["cluster"]: np.array(r["center"]) for r in rows}
    feats = np.array([r["features"] for r in flows.flow_features(spark, sf_mid).select("features").collect()])
    unit = feats / np.linalg.norm(feats, axis=1, keepdims=True)
    ids = sorted(centres)
    d = np.stack([((unit - centres[c]) ** 2).sum(1) for c in ids], axis=1)
    nearest = np.array(ids)[d.argmin(1)]
    for c in ids:
        assert np.allclose(unit[nearest == c].mean(0), centres[c], rtol=1e-4, atol=1e-9)


def test_svd_projection_consistent(spark, sf_mid):
    svd = flow_models.flow_truncated_svd(spark, sf_mid).orderBy("c").collect()
    x = np.array([r["x"] for r in flow_models._flow_rows(spark, sf_mid).select("x").collect()])
    assert [r["singular_value"] for r in svd] == pytest.approx(np.linalg.svd(x, compute_uv=False)[:3], rel=1e-9)
    v = np.array([r["vector"] for r in svd]).T
    assert np.allclose(v.T @ v, np.eye(3), atol=1e-9)
    proj = flow_models.flow_svd_projection(spark, sf_mid).count()
    assert proj == len(x)


def test_recommended_films_are_the_best_unseen(spark, sf_small, workdir):
    from pyspark.ml.recommendation import ALSModel
    past = media._ratings(spark, sf_small).where(F.col("ts") < films.RECOMMEND_FROM)
    media.rating_model().fit(past).write().save(f"{workdir}/als")
    model = ALSModel.load(f"{workdir}/als")
    seen = {}
    for user, film in past.select("user_id", "movie_id").collect():
        seen.setdefault(user, set()).add(film)
    of_user, of_film = ({r["id"]: np.array(r["features"], float) for r in f.collect()} for f in (model.userFactors, model.itemFactors))
    best = films.best_unseen(model, past.select("user_id", "movie_id").distinct(), 3).collect()
    found = {user: [(r["movie_id"], r["score"]) for r in sorted(best, key=lambda r: r["rank"]) if r["user_id"] == user] for user in of_user}
    for user, factors in of_user.items():
        scores = sorted((-(factors @ f), film) for film, f in of_film.items() if film not in seen[user])[:3]
        assert np.allclose([s for _, s in found[user]], [-s for s, _ in scores])
        assert not seen[user] & {film for film, _ in found[user]}


def test_recommended_films_are_rated_higher(spark, sf_large):
    ratings = media._ratings(spark, sf_large)
    past, later = (ratings.where(c) for c in (F.col("ts") < films.RECOMMEND_FROM, F.col("ts") >= films.RECOMMEND_FROM))
    for keys in (["user_id"], ["movie_id"]):
        later = later.join(past.select(*keys).distinct(), keys, "left_semi")
    later = later.join(past, ["user_id", "movie_id"], "left_anti").persist()
    hits = later.join(films.film_recommendations(spark, sf_large), ["user_id", "movie_id"])
    assert hits.agg(F.avg("rating")).first()[0] > later.agg(F.avg("rating")).first()[0]


def test_ratings_with_long_ids(spark, workdir):
    near = [(u, m, (u * m) % 5 + 1, 1_772_400_000 + u) for u in range(30) for m in range(20) if (u + m) % 3]
    far = [(u + 10**13, m + 10**13, r, ts) for u, m, r, ts in near]
    got = {}
    for name, rows in (("near", near), ("far", far)):
        base = f"{workdir}/{name}"
        spark.createDataFrame(rows, "user_id long, movie_id long, rating int, ts long").write.parquet(f"{base}/ratings.parquet")
        spark.createDataFrame([(f"{m}|Film {m}",) for m in sorted({r[1] for r in rows})], "line string").write.parquet(f"{base}/movie_lines.parquet")
        shift = rows[0][0] - near[0][0]
        model = media.als_ratings(spark, base, model_path=f"{base}/als").first()
        pairs = spark.createDataFrame([r[:2] for r in rows] + [(-1, -1)], "user_id long, movie_id long")
        predicted = media.predict_ratings(pairs, f"{base}/als").collect()
        assert {(r["user_id"], r["movie_id"]) for r in predicted} == {r[:2] for r in rows} and 0 < model["rmse"] < 5
        best = films.film_recommendations(spark, base).collect()
        assert {r["user_id"] for r in best} == {r[0] for r in rows}
        assert all(r["title"] == f"Film {r['movie_id']}" for r in best)
        assert not {(r["user_id"], r["movie_id"]) for r in best} & {r[:2] for r in rows}
        gram = {(r["j"] - shift, r["k"] - shift, r["value"]) for r in media.movie_cooccurrence_gram(spark, base, 8).collect()}
        alike = {(r["movie_id"] - shift, r["rank"], r["similar_id"] - shift, round(r["similarity"], 9), r["common"])
                 for r in films.similar_films(spark, base).collect()}
        got[name] = gram, alike
    assert got["near"] == got["far"] and all(got["near"])


def test_words_of_one_subject_get_near_vectors(spark):
    from trawl.operators.word_vectors import mean_vectors, word_vectors
    rng = np.random.default_rng(5)
    rows = [(n, n // 2, [f"{'ab'[n % 2]}{w}" for w in rng.integers(0, 40, 60)]) for n in range(2000)]
    rows += [(2000, 7, []), (2001, 8, ["a1"] * 3), (2002, 8, ["once"])]
    docs = spark.createDataFrame(rows, "row long, doc_id long, tokens array<string>").repartition(3, "row").persist()
    table = word_vectors(docs, 3, 0, 11).persist()
    vectors = {r["word"]: np.array(r["vector"]) for r in table.collect()}
    assert vectors.keys() == {word for _, _, tokens in rows for word in tokens}
    assert set(vectors) - {r["word"] for r in word_vectors(docs, 3, 2, 11).collect()} == {"once"}
    unit = {s: np.array([v / np.linalg.norm(v) for w, v in sorted(vectors.items()) if w[0] == s]) for s in "ab"}
    assert (unit["a"] @ unit["a"].T).mean() > 0.8 > 0.3 > (unit["a"] @ unit["b"].T).mean()
    means = sorted((r["doc_id"], r["vector"]) for r in mean_vectors(docs, table, 3).collect())
    assert len(means) == len(rows) and (7, [0.0, 0.0, 0.0]) in means and (8, vectors["a1"].tolist()) in means
    expected = sorted((d, np.mean([vectors[t] for t in tokens] or [np.zeros(3)], 0).tolist()) for _, d, tokens in rows)
    assert [d for d, _ in means] == [d for d, _ in expected]
    assert np.allclose([v for _, v in means], [v for _, v in expected])
