"""What to watch next: films that viewers rated alike, and films recommended to each viewer."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trawl.operators import matrix
from trawl.plans import media
from trawl.plans.records import catalogue_fields
from trawl.sources.files import read_table


def film_similarities(ratings: DataFrame, min_common: int = 5, k: int = 10, block_size: int = 1024) -> DataFrame:
    """The ``k`` films whose ratings by the same viewers are most alike, for each film.

    Both the products of ratings and the numbers of common viewers are block matrix products, so a
    viewer with many ratings lists no pairs. Pairs are ranked within each task before any shuffle.
    """
    entries, shape, films = matrix.without_gaps(media.rating_entries(ratings).persist())
    if not shape[0]:
        return ratings.sparkSession.createDataFrame([], SIMILAR_FILMS)
    entries.persist()
    products = matrix.block_gram(entries, *shape, block_size)
    common = matrix.block_gram(entries.withColumn("value", F.lit(1.0)), *shape, block_size)
    norms = entries.groupBy("j").agg(F.sum(F.col("value") * F.col("value")).alias("norm"))
    pairs = (common.where((F.col("value") >= min_common) & (F.col("i") != F.col("j")))
             .withColumnRenamed("value", "common").join(products, ["i", "j"])
             .join(norms.select(F.col("j").alias("i"), F.col("norm").alias("norm_i")), "i").join(norms, "j"))
    likeness = F.col("value") / F.sqrt(F.col("norm_i") * F.col("norm"))
    best = Window.partitionBy("i").orderBy(F.round("similarity", 9).desc(), "j")
    ranked = pairs.select("i", "j", likeness.alias("similarity"), "common").withColumn("rank", F.row_number().over(best))
    return (matrix.original_columns(ranked.where(F.col("rank") <= k), films)
            .select(F.col("i").alias("movie_id"), "rank", F.col("j").alias("similar_id"), "similarity",
                    F.col("common").cast("long").alias("common")))


SIMILAR_FILMS = "movie_id long, rank int, similar_id long, similarity double, common long"


def similar_films(spark: SparkSession, base: str, min_common: int = 5) -> DataFrame:
    """For each film, the ten that viewers rated most alike."""
    return film_similarities(read_table(spark, base, "ratings"), min_common)


SIMILAR_FILMS_SQL = f"""
WITH e AS {media.RATING_ENTRIES_SQL}, n AS (SELECT j, sum(value * value) AS norm FROM e GROUP BY j),
p AS (SELECT a.j AS i, b.j AS j, sum(a.value * b.value) AS product, count(*) AS common
      FROM e a JOIN e b ON a.i = b.i AND a.j <> b.j GROUP BY 1, 2 HAVING count(*) >= 5),
s AS (SELECT p.i, p.j, product / sqrt(a.norm * b.norm) AS similarity, common
      FROM p JOIN n a ON p.i = a.j JOIN n b ON p.j = b.j),
r AS (SELECT *, row_number() OVER (PARTITION BY i ORDER BY round(similarity, 9) DESC, j) AS rank FROM s)
SELECT i AS movie_id, CAST(rank AS INTEGER) AS rank, j AS similar_id, similarity, common FROM r WHERE rank <= 10
"""


# Ratings from this moment on (2026-03-25 00:00 UTC) are not learned from.
RECOMMEND_FROM = 1_774_396_800
# Films whose factors are sent to every task at once.
FILMS_AT_ONCE = 1 << 18
# Predicted scores that a task holds at once.
SCORES_AT_ONCE = 1 << 22


def best_unseen(model: ALSModel, seen: DataFrame, k: int) -> DataFrame:
    """The ``k`` films with the highest predicted score for each user, without those in ``seen``.

    ``seen`` holds ``user_id, movie_id``. Films are scored in blocks of bounded size; a task keeps the best
    ``k`` of a user and block, and no table of all users and films is ever made.
    """
    films = model.itemFactors
    blocks = max(1, -(-films.count() // FILMS_AT_ONCE))
    users = (model.userFactors.join(seen.groupBy(F.col("user_id").alias("id")).agg(F.collect_set("movie_id").alias("seen")), "id")
             .select("id", "features", "seen"))
    found = None
    for block in range(blocks):
        held = films.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toPandas()
        ids = held["id"].to_numpy(np.int64)
        factors = users.sparkSession.sparkContext.broadcast((ids, np.array(held["features"].tolist(), np.float64).reshape(len(ids), -1)))

        def score(batches: Iterator[pd.DataFrame], factors: Broadcast = factors) -> Iterator[pd.DataFrame]:
            ids, table = factors.value
            step = max(1, SCORES_AT_ONCE // len(ids))
            for batch in batches:
                for low in range(0, len(batch), step):
                    part, rows = batch.iloc[low:low + step], []
                    scores = np.array(part["features"].tolist(), np.float64) @ table.T
                    for user, own, row in zip(part["id"], part["seen"], scores, strict=True):
                        row[np.searchsorted(ids, np.intersect1d(ids, own))] = -np.inf
                        # All that reach the k-th score are sorted, so that ties go to the smaller id.
                        least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                        at = np.flatnonzero((row >= least) & (row > -np.inf))
                        rows += [(user, ids[i], row[i]) for i in at[np.lexsort((ids[at], -row[at]))][:k]]
                    yield pd.DataFrame(rows, columns=["user_id", "movie_id", "score"])

        part = users.mapInPandas(score, "user_id long, movie_id long, score double")
        found = part if found is None else found.union(part)
    best = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "movie_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def film_recommendations(spark: SparkSession, base: str, recommend_from: int = RECOMMEND_FROM, k: int = 10) -> DataFrame:
    """For each viewer the ten unseen films that a factorisation of earlier ratings scores highest, with their titles."""
    past = read_table(spark, base, "ratings").where(F.col("ts") < recommend_from)
    keys = media.rating_keys(past)
    past = media.swap_ids(past, keys)
    best = best_unseen(media.rating_model().fit(past), past.select("user_id", "movie_id").distinct(), k)
    titles = catalogue_titles(read_table(spark, base, "movie_lines"))
    return (media.swap_ids(best, keys, "key", "id").join(titles, "movie_id", "left")
            .select("user_id", "rank", "movie_id", "title", "score"))


def catalogue_titles(lines: DataFrame) -> DataFrame:
    """``movie_id, title`` of catalogue lines; of several lines with one id, the least title."""
    fields = catalogue_fields(lines).where(F.col("movie_id").isNotNull())
    return fields.groupBy("movie_id").agg(F.min(F.get("f", F.lit(1))).alias("title"))
