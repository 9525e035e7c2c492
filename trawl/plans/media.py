"""Audience, rating and shop jobs: summaries, grouping sets, rating matrices, splits,
sampling, table maintenance (upsert, delete, update, refresh) and JDBC exchange.

Ratings are the large table; viewers and the catalogue are dimensions. Joins of
ratings to viewers first aggregate ratings per user (and whatever else the result
keeps), so a user with a heavy tail of ratings adds one row to the join, not millions.
"""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.operators import matrix, relational, stats
from trawl.operators.encoding import frequency_dictionary, number_values
from trawl.operators.features import impute
from trawl.operators.joins import pair_join
from trawl.operators.models import regression_metrics, sparse_entries, split_flag
from trawl.session import scratch_path
from trawl.sources import jdbc
from trawl.sources.files import read_table

SEED = 11


def _ratings(spark: SparkSession, base: str, cols=None) -> DataFrame:
    return read_table(spark, base, "ratings", cols)


def _viewers(spark: SparkSession, base: str, cols=None) -> DataFrame:
    return read_table(spark, base, "viewers", cols)


# ---------------------------------------------------------------- summaries

def rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, population standard deviation, highest and lowest rating."""
    r = F.col("rating")
    return _ratings(spark, base, ["rating"]).agg(
        F.count(F.lit(1)).alias("ratings"), F.avg(r).alias("mean_rating"), F.stddev_pop(r).alias("stddev_rating"),
        F.max(r).alias("max_rating"), F.min(r).alias("min_rating"))


RATING_STATS_SQL = """SELECT count(*) AS ratings, avg(rating) AS mean_rating, stddev_pop(rating) AS stddev_rating,
max(rating) AS max_rating, min(rating) AS min_rating FROM ratings"""


def viewer_profile(spark: SparkSession, base: str) -> DataFrame:
    """Distinct viewers, genders, occupations and postcodes in one aggregation."""
    return relational.count_distinct_cols(_viewers(spark, base), {
        "users": "user_id", "genders": "gender", "occupations": "occupation", "zips": "zip"})


VIEWER_PROFILE_SQL = """SELECT count(DISTINCT user_id) AS users, count(DISTINCT gender) AS genders,
count(DISTINCT occupation) AS occupations, count(DISTINCT zip) AS zips FROM viewers"""


def summarize_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases, distinct buyers, exact revenue, and the best seller (ties to the smallest name)."""
    totals = purchases.agg(F.count(F.lit(1)).alias("purchases"), F.count_distinct("user_name").alias("buyers"),
                           F.sum(F.col("price").cast("decimal(18,2)")).cast("decimal(18,2)").alias("revenue"))
    best = relational.top_k(purchases, "product", 1).select(F.col("product").alias("best_seller"),
                                                             F.col("count").alias("best_seller_count"))
    return totals.join(best, F.lit(True), "left")  # one row, and one at most


def purchase_summary(spark: SparkSession, base: str) -> DataFrame:
    return summarize_purchases(read_table(spark, base, "purchases"))


PURCHASE_SUMMARY_SQL = """
WITH t AS (SELECT count(*) AS purchases, count(DISTINCT user_name) AS buyers,
                  CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS revenue FROM purchases),
b AS (SELECT product AS best_seller, count(*) AS best_seller_count FROM purchases GROUP BY product
      ORDER BY best_seller_count DESC, product LIMIT 1)
SELECT * FROM t LEFT JOIN b ON true
"""


# ---------------------------------------------------------------- grouping sets over ratings x viewers

def _per_user(spark: SparkSession, base: str, extra: list[str]) -> DataFrame:
    """Ratings pre-aggregated per user (and ``extra`` columns), joined to their viewer."""
    r = _ratings(spark, base, ["user_id", "rating"]).groupBy("user_id", *extra) \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    return r.join(_viewers(spark, base, ["user_id", "occupation", "gender"]), "user_id")


def viewer_rating_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Ratings and rating sums by (occupation, gender), occupation subtotals and a grand total."""
    j = _per_user(spark, base, [])
    out = j.rollup("occupation", "gender").agg(F.grouping_id().cast("int").alias("gid"),
                                               F.sum("n").alias("ratings"), F.sum("s").cast("long").alias("rating_sum"))
    return out.select("occupation", "gender", "gid", F.col("ratings").cast("long"), "rating_sum")


_JOINED = "(SELECT v.occupation, v.gender, r.rating FROM ratings r JOIN viewers v ON r.user_id = v.user_id)"

VIEWER_RATING_ROLLUP_SQL = f"""SELECT occupation, gender, CAST(grouping(occupation, gender) AS INTEGER) AS gid,
count(*) AS ratings, CAST(sum(rating) AS BIGINT) AS rating_sum FROM {_JOINED} GROUP BY ROLLUP (occupation, gender)"""


def viewer_rating_cube(spark: SparkSession, base: str) -> DataFrame:
    j = _per_user(spark, base, [])
    out = j.cube("occupation", "gender").agg(F.grouping("occupation").cast("int").alias("g_occupation"),
                                             F.grouping("gender").cast("int").alias("g_gender"),
                                             F.sum("n").alias("ratings"), F.sum("s").cast("long").alias("rating_sum"))
    return out.select("occupation", "gender", "g_occupation", "g_gender", F.col("ratings").cast("long"), "rating_sum")


VIEWER_RATING_CUBE_SQL = f"""SELECT occupation, gender, CAST(grouping(occupation) AS INTEGER) AS g_occupation,
CAST(grouping(gender) AS INTEGER) AS g_gender, count(*) AS ratings, CAST(sum(rating) AS BIGINT) AS rating_sum
FROM {_JOINED} GROUP BY CUBE (occupation, gender)"""


def viewer_rating_grouping_sets(spark: SparkSession, base: str) -> DataFrame:
    """Counts for the single-column groupings occupation, gender and rating, in one result."""
    j = _per_user(spark, base, ["rating"])
    out = j.groupingSets([["occupation"], ["gender"], ["rating"]], "occupation", "gender", "rating") \
        .agg(F.grouping_id().alias("__g"), F.sum("n").alias("ratings"))
    # grouping_id bits (occupation, gender, rating): the set's own column is the 0 bit.
    name = F.when(F.col("__g") == 3, "occupation").when(F.col("__g") == 5, "gender").otherwise("rating")
    return out.select(name.alias("grouped_by"), "occupation", "gender", "rating", F.col("ratings").cast("long"))


VIEWER_RATING_GROUPING_SETS_SQL = f"""SELECT CASE grouping(occupation, gender, rating) WHEN 3 THEN 'occupation'
WHEN 5 THEN 'gender' ELSE 'rating' END AS grouped_by, occupation, gender, rating, count(*) AS ratings
FROM {_JOINED} GROUP BY GROUPING SETS ((occupation), (gender), (rating))"""


def gender_rating_chi2(spark: SparkSession, base: str) -> DataFrame:
    """Independence of viewer gender and rating value over all ratings (null genders left out)."""
    j = _per_user(spark, base, ["rating"]).where(F.col("gender").isNotNull())
    cells = j.groupBy(F.lit(1).alias("__one"), "gender", "rating").agg(F.sum("n").alias("o"))
    return stats.contingency_test(cells, ["__one"], "gender", "rating", "o").select("statistic", "dof", "p_value")


# ---------------------------------------------------------------- per-user lists and pairs

def user_rated_movies(spark: SparkSession, base: str) -> DataFrame:
    """Per viewer: ascending list of rated films (repeats kept) and the sum of ratings.

    The list is the output itself, so a user's list is assembled in one task.
    """
    r = _ratings(spark, base, ["user_id", "movie_id", "rating"])
    return r.groupBy("user_id").agg(F.sort_array(F.collect_list("movie_id")).alias("movies"),
                                    F.sum("rating").cast("long").alias("rating_sum"))


USER_RATED_MOVIES_SQL = """SELECT user_id, list_sort(list(movie_id)) AS movies, CAST(sum(rating) AS BIGINT) AS rating_sum
FROM ratings GROUP BY user_id"""


def rating_viewer_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Each rating beside the whole record of its viewer, as two nested records."""
    return pair_join(_ratings(spark, base), _viewers(spark, base), "user_id", "user_id", "rating", "viewer")


RATING_VIEWER_PAIRS_SQL = """SELECT {'user_id': r.user_id, 'movie_id': r.movie_id, 'rating': r.rating, 'ts': r.ts} AS rating,
{'user_id': v.user_id, 'age': v.age, 'gender': v.gender, 'occupation': v.occupation, 'zip': v.zip} AS viewer
FROM ratings r JOIN viewers v ON r.user_id = v.user_id"""


# ---------------------------------------------------------------- rating matrices

def rating_entries(ratings: DataFrame) -> DataFrame:
    """One entry per (user, film): the rating of the latest row, ties to the greater rating."""
    latest = ratings.groupBy("user_id", "movie_id").agg(F.max(F.struct("ts", "rating")).getField("rating").alias("v"))
    return matrix.coordinate_entries(latest, "user_id", "movie_id", F.col("v"))


def rating_coordinate_matrix(spark: SparkSession, base: str) -> DataFrame:
    return rating_entries(_ratings(spark, base))


RATING_ENTRIES_SQL = """(SELECT user_id AS i, movie_id AS j, CAST(max({'ts': ts, 'rating': rating}).rating AS DOUBLE) AS value
FROM ratings GROUP BY user_id, movie_id)"""

RATING_COORDINATE_MATRIX_SQL = f"""SELECT i, j, value, (SELECT max(i) + 1 FROM {RATING_ENTRIES_SQL}) AS n_rows,
(SELECT max(j) + 1 FROM {RATING_ENTRIES_SQL}) AS n_cols FROM {RATING_ENTRIES_SQL}"""


def rating_block_matrix(spark: SparkSession, base: str, rows_per_block: int = 1024,
                        cols_per_block: int = 1024) -> DataFrame:
    """The rating matrix tiled into blocks, validated against its shape; one row per non-empty block."""
    entries = rating_entries(_ratings(spark, base)).persist()
    shape = entries.select("n_rows", "n_cols").first()
    blocks = matrix.block_grid(entries, rows_per_block, cols_per_block).persist()
    if shape is not None:
        matrix.validate_blocks(blocks, shape["n_rows"], shape["n_cols"], rows_per_block, cols_per_block)
    return blocks


RATING_BLOCK_MATRIX_SQL = f"""SELECT i // 1024 AS block_i, j // 1024 AS block_j, count(*) AS nnz, sum(value) AS value_sum
FROM {RATING_ENTRIES_SQL} GROUP BY 1, 2"""


def movie_cooccurrence_gram(spark: SparkSession, base: str, block_size: int = 1024) -> DataFrame:
    """``AᵀA`` of the rating matrix (film by film), by block matrix multiplication.

    Entries are tiled into ``block_size`` blocks and multiplied block by block, so a
    user with many ratings contributes through dense block products, never by listing
    all pairs of their films. Entries enter and leave the block matrix as DataFrames,
    so no entry passes through Python.
    """
    entries = rating_entries(_ratings(spark, base, ["user_id", "movie_id", "rating", "ts"])).persist()
    dense, shape, films = matrix.without_gaps(entries)
    if not shape[0]:
        return spark.createDataFrame([], "j bigint, k bigint, value double")
    gram = matrix.block_gram(dense, *shape, block_size).where(F.col("value") != 0.0)
    return matrix.original_columns(gram, films).select(F.col("i").alias("j"), F.col("j").alias("k"), "value")


MOVIE_COOCCURRENCE_GRAM_SQL = f"""SELECT a.j AS j, b.j AS k, sum(a.value * b.value) AS value
FROM {RATING_ENTRIES_SQL} a JOIN {RATING_ENTRIES_SQL} b ON a.i = b.i GROUP BY a.j, b.j"""


# ---------------------------------------------------------------- splits, sampling, models

def ratings_train_test_split(spark: SparkSession, base: str, weights=(0.6, 0.4), seed: int = SEED) -> DataFrame:
    """Every rating tagged with a part drawn from a seeded hash of its values."""
    return stats.hash_split(_ratings(spark, base), list(weights), seed)


def rating_model(rank: int = 10, max_iter: int = 10, reg: float = 0.01, seed: int = SEED) -> ALS:
    """The factorisation of ratings into viewer and film factors."""
    return ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="user_id", itemCol="movie_id", ratingCol="rating",
               coldStartStrategy="drop", nonnegative=True, seed=seed)


KEYS = "name string, id long, key int"


def rating_keys(ratings: DataFrame) -> DataFrame:
    """``name, id, key``: ints that stand for user and film ids in a factorisation, which takes no longer ones.

    Only a column (``name``) with ids beyond the ints has rows; other ids stand for themselves. Keys are
    in the order of the ids.
    """
    keys = ratings.sparkSession.createDataFrame([], KEYS)
    for col in ("user_id", "movie_id"):
        low, high = ratings.agg(F.min(col), F.max(col)).first()
        if low is not None and (low < -(1 << 31) or high >= 1 << 31):
            numbered = number_values(ratings, col, "key")
            keys = keys.union(numbered.select(F.lit(col), F.col(col).cast("long"), F.col("key").cast("int")))
    return keys.persist()


def swap_ids(df: DataFrame, keys: DataFrame, given: str = "id", wanted: str = "key") -> DataFrame:
    """``df`` with the keys of ``rating_keys`` in place of ids, or the other way round; rows with unknown ones are dropped."""
    for row in keys.select("name").distinct().collect():
        held = keys.where(F.col("name") == row["name"]).select(F.col(given).alias(row["name"]), F.col(wanted).alias("__wanted"))
        df = df.join(held, row["name"]).withColumn(row["name"], F.col("__wanted")).drop("__wanted")
    return df


def predict_ratings(pairs: DataFrame, model_path: str) -> DataFrame:
    """``pairs`` (``user_id, movie_id``) with the ``prediction`` of a model that ``als_ratings`` saved, without unknown ones."""
    keys = pairs.sparkSession.read.schema(KEYS).parquet(f"{model_path}/keys")
    return swap_ids(ALSModel.load(model_path).transform(swap_ids(pairs, keys)), keys, "key", "id")


def als_ratings(spark: SparkSession, base: str, rank: int = 10, max_iter: int = 10, reg: float = 0.01,
                seed: int = SEED, model_path: str | None = None) -> DataFrame:
    """Explicit-feedback ALS fitted on 60% of ratings, scored on held-out pairs; the model is saved.

    ``predict_ratings`` scores new pairs with the saved model.

    Factors are constrained to be non-negative: ratings are positive, and with the light
    regularisation of 0.01 unconstrained factors over-fit films with few ratings.
    """
    r = _ratings(spark, base).withColumn("is_train", split_flag(["user_id", "movie_id", "ts"], 0.6, seed))
    keys, path = rating_keys(r), model_path or scratch_path(spark, "als-model")
    r = swap_ids(r, keys)
    train, test = r.where("is_train"), r.where("NOT is_train")
    model = rating_model(rank, max_iter, reg, seed).fit(train)
    model.write().save(path)
    keys.write.parquet(f"{path}/keys")
    scored = model.transform(test)
    m = regression_metrics(scored, "rating")
    counts = r.agg(F.count(F.when(F.col("is_train"), 1)).alias("train_rows"),
                   F.count(F.when(~F.col("is_train"), 1)).alias("test_rows"))
    return counts.crossJoin(m).select("train_rows", "test_rows", F.col("rows").alias("scored_rows"),
                                      "mse", "rmse", "r2")


# Sampling fractions per occupation; every other value (null included) uses the default.
SAMPLE_FRACTIONS = {"student": 0.5}
SAMPLE_DEFAULT = 0.1


def viewer_stratified_sample(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    v = _viewers(spark, base)
    return stats.stratified_sample(v, "occupation", SAMPLE_FRACTIONS, SAMPLE_DEFAULT, seed)


def viewer_stratified_sample_exact(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    v = _viewers(spark, base)
    return stats.stratified_sample_exact(v, "occupation", SAMPLE_FRACTIONS, SAMPLE_DEFAULT, seed, ["user_id"])


# ---------------------------------------------------------------- table maintenance

FIVE_DIGITS = "^[0-9]{5}$"


def forget_keys(spark: SparkSession, base: str) -> DataFrame:
    """Users to erase: viewers whose zip is not exactly five digits."""
    return _viewers(spark, base, ["user_id", "zip"]).where(~F.col("zip").rlike(FIVE_DIGITS)).select("user_id")


def ratings_forget_users(spark: SparkSession, base: str) -> DataFrame:
    """Ratings left after deleting every rating of the users to erase."""
    return relational.delete_matching(_ratings(spark, base), forget_keys(spark, base), ["user_id"])


RATINGS_FORGET_USERS_SQL = """SELECT * FROM ratings r WHERE NOT EXISTS
(SELECT 1 FROM viewers v WHERE NOT regexp_full_match(v.zip, '[0-9]{5}') AND v.user_id = r.user_id)"""


def forget_users_in_database(spark: SparkSession, base: str, url: str, table: str) -> int:
    """Delete the erased users' ratings from a database table; returns the number of rows deleted."""
    return jdbc.delete_matching(spark, url, table, forget_keys(spark, base), ["user_id"])


def viewer_update_where(spark: SparkSession, base: str) -> DataFrame:
    """Viewers with gender 'f' set to 'F', other rows unchanged."""
    return relational.update_where(_viewers(spark, base), F.col("gender") == "f", {"gender": "F"})


VIEWER_UPDATE_WHERE_SQL = """SELECT user_id, age, CASE WHEN gender = 'f' THEN 'F' ELSE gender END AS gender, occupation, zip
FROM viewers"""


def refreshed_purchases(purchases: DataFrame) -> DataFrame:
    """Rows with a price, followed by discounted copies (price x 0.9, to cents) of the best seller's rows."""
    kept = purchases.where(F.col("price").isNotNull())
    best = relational.top_k(purchases, "product", 1).select(F.col("product").alias("__best"))
    new = kept.join(F.broadcast(best), F.col("product") == F.col("__best")).select(  # one-row side
        "user_name", "product", F.round(F.col("price") * 0.9, 2).alias("price"))
    return kept.select("user_name", "product", "price").unionByName(new)


def purchase_table_refresh(spark: SparkSession, base: str, staged_path: str | None = None) -> DataFrame:
    """The refreshed purchases table, staged durably (ready to overwrite the source)."""
    target = staged_path or scratch_path(spark, "purchases-refresh")
    refreshed_purchases(read_table(spark, base, "purchases")).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def refresh_purchases_in_database(spark: SparkSession, url: str, table: str, staged_path: str) -> DataFrame:
    """Overwrite a database purchases table with its refreshed version, staging first."""
    current = jdbc.read_jdbc(spark, url, table)
    return jdbc.refresh_table(spark, url, table, staged_path, refreshed_purchases(current))


PURCHASE_TABLE_REFRESH_SQL = """
WITH b AS (SELECT product FROM purchases GROUP BY product ORDER BY count(*) DESC, product LIMIT 1)
SELECT user_name, product, price FROM purchases WHERE price IS NOT NULL
UNION ALL SELECT user_name, product, round(price * 0.9, 2) FROM purchases WHERE price IS NOT NULL
  AND product = (SELECT product FROM b)
"""


# ---------------------------------------------------------------- JDBC exchange and keyed scans

def load_viewers_into(spark: SparkSession, base: str, url: str, table: str = "VIEWERS") -> None:
    """Store the viewers table in a database (text columns keep the database's default text type)."""
    jdbc.jdbc_overwrite(_viewers(spark, base), url, table)


def viewer_jdbc_read(spark: SparkSession, base: str, url: str | None = None, table: str = "VIEWERS",
                     num_partitions: int = 4) -> DataFrame:
    """Viewers read from a database in parallel user-id ranges, with ``zip`` forced to text.

    Without ``url`` the table is first stored in an embedded in-memory database that only
    this process can see.
    """
    if url is None:
        url = jdbc.embedded_url()
        load_viewers_into(spark, base, url, table)
    df = jdbc.read_jdbc_ranges(spark, url, table, "user_id", num_partitions, custom_schema="zip STRING")
    return df.select("user_id", "age", "gender", "occupation", "zip")


VIEWER_JDBC_READ_SQL = "SELECT user_id, age, gender, occupation, zip FROM viewers"


def viewer_keyed_scan(spark: SparkSession, base: str) -> DataFrame:
    """Columns user_id, age, zip of adult viewers; the column list and predicate reach the scan."""
    return read_table(spark, base, "viewers").select("user_id", "age", "zip").where(F.col("age") >= 18)


VIEWER_KEYED_SCAN_SQL = "SELECT user_id, age, zip FROM viewers WHERE age >= 18"


def viewer_keyed_scan_in_database(spark: SparkSession, base: str, url: str | None = None,
                                  table: str = "VIEWERS") -> DataFrame:
    """The same scan against a database table; the filter and column list run in the database.

    Without ``url`` the viewers are first stored in an embedded in-memory database.
    """
    if url is None:
        url = jdbc.embedded_url()
        load_viewers_into(spark, base, url, table)
    return jdbc.keyed_scan(spark, url, table, ["user_id", "age", "zip"], F.col("age") >= 18)


def viewer_cell_scan(spark: SparkSession, base: str, start: str = "2", stop: str = "5") -> DataFrame:
    """Viewers as wide-column cells (family 'info') for the row-key range [start, stop)."""
    return relational.cell_range_scan(_viewers(spark, base), F.col("user_id").cast("string"), "info",
                                      ["age", "gender", "occupation", "zip"], start, stop)


VIEWER_CELL_SCAN_SQL = """
WITH v AS (SELECT CAST(user_id AS VARCHAR) AS row_key, CAST(age AS VARCHAR) AS age, gender, occupation, zip FROM viewers
           WHERE CAST(user_id AS VARCHAR) >= '2' AND CAST(user_id AS VARCHAR) < '5')
SELECT row_key, 'info' AS family, qualifier, value FROM (
  SELECT row_key, 'age' AS qualifier, age AS value FROM v UNION ALL SELECT row_key, 'gender', gender FROM v
  UNION ALL SELECT row_key, 'occupation', occupation FROM v UNION ALL SELECT row_key, 'zip', zip FROM v)
WHERE value IS NOT NULL
"""


# ---------------------------------------------------------------- encoders and imputation

def index_with_unseen(df: DataFrame, col: str, out: str) -> DataFrame:
    """Frequency-ranked index of ``col``; null and unseen values get ``n`` (the number of values).

    Also adds ``__n``, the dictionary size, and ``__value``, the text of a known index.
    """
    d = frequency_dictionary(df, col, out)
    n = d.agg(F.count(F.lit(1)).alias("__n"))
    joined = df.join(d.withColumnRenamed(col, "__value"), F.col(col) == F.col("__value"), "left") \
        .crossJoin(F.broadcast(n))  # one row
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("__n").cast("double")))


def occupation_index(spark: SparkSession, base: str) -> DataFrame:
    out = index_with_unseen(_viewers(spark, base, ["user_id", "occupation"]), "occupation", "occupation_index")
    return out.select("user_id", "occupation", "occupation_index", F.col("__value").alias("restored"))


OCCUPATION_INDEX_SQL = """
WITH d AS (SELECT occupation AS k, CAST(row_number() OVER (ORDER BY count(*) DESC, occupation) - 1 AS DOUBLE) AS idx
           FROM viewers WHERE occupation IS NOT NULL GROUP BY occupation)
SELECT user_id, occupation, coalesce(d.idx, (SELECT CAST(count(*) AS DOUBLE) FROM d)) AS occupation_index, d.k AS restored
FROM viewers LEFT JOIN d ON viewers.occupation = d.k
"""


def gender_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """Gender index one-hot encoded into n - 1 slots (the last category is all zeros)."""
    out = index_with_unseen(_viewers(spark, base, ["user_id", "gender"]), "gender", "gender_index")
    slots = F.when(F.col("__n") > 1, F.sequence(F.lit(0), F.col("__n").cast("int") - 2)) \
        .otherwise(F.array().cast("array<int>"))
    vec = F.transform(slots, lambda s: F.when(s.cast("double") == F.col("gender_index"), 1.0).otherwise(0.0))
    return out.select("user_id", "gender", "gender_index", vec.alias("vector"))


GENDER_ONE_HOT_SQL = """
WITH d AS (SELECT gender AS k, CAST(row_number() OVER (ORDER BY count(*) DESC, gender) - 1 AS DOUBLE) AS idx
           FROM viewers WHERE gender IS NOT NULL GROUP BY gender),
n AS (SELECT count(*) AS n FROM d)
SELECT user_id, gender, d.idx AS gender_index,
       list_transform(range(0, (SELECT n FROM n) - 1), lambda s: CASE WHEN s = d.idx THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS vector
FROM viewers JOIN d ON viewers.gender = d.k
"""


def viewer_age_impute(spark: SparkSession, base: str, strategy: str = "mean") -> DataFrame:
    """Missing ages (null or NaN) filled with the mean, or the lower median, of the known ages."""
    v = _viewers(spark, base, ["user_id", "age"])
    return impute(v, "age", strategy).select("user_id", "age", "age_filled")


VIEWER_AGE_IMPUTE_SQL = """SELECT user_id, age, CAST(coalesce(age, (SELECT avg(age) FROM viewers)) AS DOUBLE) AS age_filled
FROM viewers"""


def purchase_hash_features(spark: SparkSession, base: str, num_features: int = 20) -> DataFrame:
    """User, product and price hashed into one ``num_features`` vector (indices ascending, values aligned)."""
    p = read_table(spark, base, "purchases")
    hashed = FeatureHasher(numFeatures=num_features, inputCols=["user_name", "product", "price"],
                           outputCol="vec").transform(p)
    e = sparse_entries("vec")
    return hashed.select("user_name", "product", "price", e["indices"].alias("indices"), e["values"].alias("values"))
