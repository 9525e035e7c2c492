"""Models over flow features: classifiers for target-server flows, clustering, regression,
mixtures and spectral summaries.

Every fitted stage (indexers, projections, scalers, models) is fitted on training rows
only; the split is a seeded hash of the raw line and its occurrence number, so it is
reproducible and independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.ml.feature import (IndexToString, Normalizer, PCA, StandardScaler, StringIndexer, VectorAssembler)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.operators import matrix
from trawl.operators.encoding import Categories
from trawl.operators.models import classification_metrics, split_flag
from trawl.operators.windows import occurrence_number
from trawl.plans.flows import FEATURE_NAMES, NUMERIC_DIMS, TARGET_IP, flow_features, flows
from trawl.session import scratch_path

SEED = 11
TRAIN_FRACTION = 0.7
HOST_CODES = {"mac": "mac_index", "src_ip": "src_ip_index"}


def split_flows(valid: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED) -> DataFrame:
    """Add ``is_train``: a seeded hash of the raw line and its occurrence number among equal lines."""
    numbered = occurrence_number(valid, ["line"], "__occ")
    return numbered.withColumn("is_train", split_flag(["line", "__occ"], train_fraction, seed)) \
        .drop("__occ").withColumn("label", F.col("label").cast("double"))


def with_codes(data: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``mac_index`` and ``src_ip_index``, frequency ranks among the training rows.

    Hosts that training rows don't hold share the number after the last. The ranks are written to
    ``path``, by default a new folder in the checkpoint folder, so that later lines can be coded too.
    """
    path = path or scratch_path(data.sparkSession, "host-codes")
    codes = Categories.learn(data.where("is_train"), list(HOST_CODES), path)
    return codes.encode(data, HOST_CODES)


def _prep_stages(pca_k: int | None, normalize: bool = True, scale: bool = False) -> list:
    """Assembly of coded flows into 8 features, then optional projection and scaling."""
    stages = [VectorAssembler(inputCols=FEATURE_NAMES, outputCol="raw_features")]
    current = "raw_features"
    if pca_k:
        stages.append(PCA(k=min(pca_k, len(FEATURE_NAMES)), inputCol=current, outputCol="pca_features"))
        current = "pca_features"
    if scale:
        stages.append(StandardScaler(inputCol=current, outputCol="scaled_features", withMean=True, withStd=True))
        current = "scaled_features"
    if normalize:
        stages.append(Normalizer(p=2.0, inputCol=current, outputCol="features"))
    else:
        stages.append(VectorAssembler(inputCols=[current], outputCol="features"))
    return stages


CLASSIFIERS = {
    "decision_tree": (lambda: DecisionTreeClassifier(maxDepth=9, seed=SEED), 9),
    "random_forest": (lambda: RandomForestClassifier(numTrees=9, seed=SEED), 9),
    "logistic_regression": (lambda: LogisticRegression(maxIter=10), 9),
    "linear_svm": (lambda: LinearSVC(maxIter=10, regParam=0.3), 7),
}


def fit_classifier(train: DataFrame, name: str) -> PipelineModel:
    make, k = CLASSIFIERS[name]
    return Pipeline(stages=_prep_stages(k) + [make()]).fit(train)


def tree_description(model: PipelineModel) -> str:
    """Readable if-else form of a fitted tree pipeline's final model."""
    return model.stages[-1].toDebugString


def evaluate(model: PipelineModel, test: DataFrame) -> DataFrame:
    pred = model.transform(test)
    hits = pred.agg(F.count(F.when((F.col("label") == 0) & (F.col("prediction") == 0), 1)).alias("target_hits"))
    return classification_metrics(pred).crossJoin(hits)


def flow_classify(spark: SparkSession, base: str, target_ip: str = TARGET_IP) -> DataFrame:
    """Held-out quality of four classifiers telling target-server flows from other flows.

    Hosts are coded once and each projection size is fitted once, on training rows; the
    projected training rows are kept for the models that share them, and the four
    independent models are fitted concurrently (Spark runs their jobs side by side).
    """
    from concurrent.futures import ThreadPoolExecutor
    data = with_codes(split_flows(flows(spark, base, target_ip))).persist()
    assembled = _prep_stages(None, normalize=False)[0].transform(data)
    indexed_train, indexed_test = assembled.where("is_train"), assembled.where("NOT is_train")
    projections = {}
    for _, k in CLASSIFIERS.values():
        if k not in projections:
            proj = Pipeline(stages=[PCA(k=min(k, len(FEATURE_NAMES)), inputCol="raw_features", outputCol="pca"),
                                    Normalizer(p=2.0, inputCol="pca", outputCol="features")]).fit(indexed_train)
            projections[k] = (proj, proj.transform(indexed_train).persist())

    def fit(name: str):
        make, k = CLASSIFIERS[name]
        return name, make().fit(projections[k][1])

    with ThreadPoolExecutor(max_workers=len(CLASSIFIERS)) as pool:
        fitted = dict(pool.map(fit, CLASSIFIERS))
    results = []
    for name, (_, k) in CLASSIFIERS.items():
        pred = fitted[name].transform(projections[k][0].transform(indexed_test))
        hits = pred.agg(F.count(F.when((F.col("label") == 0) & (F.col("prediction") == 0), 1)).alias("target_hits"))
        results.append(classification_metrics(pred).crossJoin(hits).select(F.lit(name).alias("model"), "*"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("model", "test_rows", "accuracy", "weighted_recall", "weighted_f1",
                      F.col("target_hits").cast("long"), "misclassified")


# Text of the two classes, restored after prediction.
CLASS_TEXT = {0: "target", 1: "other"}


def flow_score_lines(spark: SparkSession, base: str, model_path: str | None = None,
                     target_ip: str = TARGET_IP) -> DataFrame:
    """Fit the decision-tree pipeline on training lines, save it, and score every valid line.

    The pipeline is saved under ``model_path`` and the host codes under the same path with ``-codes``.
    """
    path = model_path or scratch_path(spark, "flow-score-pipeline")
    data = with_codes(split_flows(flows(spark, base, target_ip)), f"{path}-codes")
    data = data.withColumn("class_text", F.when(F.col("label") == 0, CLASS_TEXT[0]).otherwise(CLASS_TEXT[1]))
    label_indexer = StringIndexer(inputCol="class_text", outputCol="class_index").fit(data.where("is_train"))
    stages = _prep_stages(9) + [
        label_indexer,
        DecisionTreeClassifier(maxDepth=9, seed=SEED, labelCol="class_index"),
        IndexToString(inputCol="prediction", outputCol="predicted_label", labels=label_indexer.labels)]
    model = Pipeline(stages=stages).fit(data.where("is_train"))
    model.write().save(path)
    scored = model.transform(data)
    prob = F.array_max(vector_to_array("probability"))
    return scored.select("mac", "src_ip", "dest_ip", "time", "predicted_label", prob.alias("probability"))


def flow_boosted_trees(spark: SparkSession, base: str, target_ip: str = TARGET_IP) -> DataFrame:
    """Gradient-boosted trees (10 iterations): held-out accuracy, weighted F1 and ROC area."""
    data = with_codes(split_flows(flows(spark, base, target_ip))).persist()
    train, test = data.where("is_train"), data.where("NOT is_train")
    model = Pipeline(stages=_prep_stages(9) + [GBTClassifier(maxIter=10, seed=SEED)]).fit(train)
    pred = model.transform(test).persist()
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", metricName="areaUnderROC").evaluate(pred)
    return classification_metrics(pred).select("test_rows", "accuracy", "weighted_f1",
                                               F.lit(float(auc)).alias("auc"))


def flow_logistic_binary(spark: SparkSession, base: str, target_ip: str = TARGET_IP) -> DataFrame:
    """Binary logistic regression on standardised features (regularisation 0.3, elastic-net mixing 0.8)."""
    data = with_codes(split_flows(flows(spark, base, target_ip)))
    train, test = data.where("is_train"), data.where("NOT is_train")
    lr = LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8, family="binomial")
    model = Pipeline(stages=_prep_stages(None, normalize=False, scale=True) + [lr]).fit(train)
    fitted = model.stages[-1]
    pred = model.transform(test)
    m = classification_metrics(pred).crossJoin(
        pred.agg(F.avg(vector_to_array("probability")[1]).alias("mean_probability")))
    coef = [float(c) for c in fitted.coefficients.toArray()]
    return m.select(F.array(*[F.lit(c) for c in coef]).alias("coefficients"),
                    F.lit(float(fitted.intercept)).alias("intercept"), "accuracy", "mean_probability")


def flow_bytes_regression(spark: SparkSession, base: str) -> DataFrame:
    """Linear regression of bytes on packet count, type and direction, with its training summary."""
    df = flows(spark, base).withColumn("bytes_d", F.col("bytes").cast("double"))
    assembled = VectorAssembler(inputCols=["package_num", "types", "direction"], outputCol="features").transform(df)
    model = LinearRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8, labelCol="bytes_d").fit(assembled)
    s = model.summary
    row = (list(map(float, model.coefficients.toArray())), float(model.intercept), float(s.rootMeanSquaredError),
           float(s.r2), int(s.totalIterations), [float(v) for v in s.objectiveHistory])
    schema = "coefficients array<double>, intercept double, rmse double, r2 double, iterations int, " \
             "objective_history array<double>"
    return spark.createDataFrame([row], schema)


def flow_gaussian_mixture(spark: SparkSession, base: str, k: int = 2, seed: int = SEED) -> DataFrame:
    """Two-component Gaussian mixture over log packet count and log bytes."""
    df = flows(spark, base).select(
        array_to_vector(F.array(F.log1p(F.col("package_num").cast("double")),
                                F.log1p(F.col("bytes").cast("double")))).alias("features")).persist()
    model = GaussianMixture(k=k, seed=seed, maxIter=200, tol=1e-6).fit(df)
    counts = model.transform(df).groupBy(F.col("prediction").cast("int").alias("component")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    params = []
    for c, (w, g) in enumerate(zip(model.weights, model.gaussians)):
        mean = [float(v) for v in g.mean.toArray()]
        cov = g.cov.toArray()
        cov = (cov + cov.T) / 2.0
        params.append((c, float(w), mean, [float(v) for v in cov.reshape(-1)]))
    comp = spark.createDataFrame(params, "component int, weight double, mean array<double>, "
                                         "covariance array<double>")
    return comp.join(counts, "component", "left").fillna(0, ["rows"]) \
        .select("component", "weight", "mean", "covariance", F.col("rows").cast("long"))


def _kmeans_local_optimum(df: DataFrame, k: int, seed: int, features: str = "features") -> tuple:
    """Lloyd iterations to a fixed point (tolerance 0), so centres are their members' means."""
    return KMeans(k=k, seed=seed, maxIter=300, tol=0.0, featuresCol=features).fit(df)


def flow_cluster(spark: SparkSession, base: str, k: int = 3, seed: int = SEED) -> DataFrame:
    """k-means over unit-length flow feature vectors: cluster sizes, class mix, silhouette, centres."""
    feats = flow_features(spark, base).select("label", array_to_vector("features").alias("v"))
    data = Normalizer(p=2.0, inputCol="v", outputCol="features").transform(feats).persist()
    model = _kmeans_local_optimum(data, k, seed)
    pred = model.transform(data).withColumn("prediction", F.col("prediction").cast("int"))
    sil = ClusteringEvaluator(distanceMeasure="squaredEuclidean").evaluate(pred)
    arr = vector_to_array("features")
    n = len(FEATURE_NAMES)
    per = pred.groupBy(F.col("prediction").alias("cluster")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("label") == 0, 1)).alias("target_rows"),
        F.count(F.when(F.col("label") == 1, 1)).alias("other_rows"),
        *[F.avg(arr[i]).alias(f"c{i}") for i in range(n)])
    return per.select(F.col("cluster").cast("int"), "rows", "target_rows", "other_rows",
                      F.lit(float(sil)).alias("silhouette"),
                      F.array(*[F.col(f"c{i}") for i in range(n)]).alias("center"))


# ---------------------------------------------------------------- spectral summaries

def _flow_rows(spark: SparkSession, base: str) -> DataFrame:
    return flows(spark, base).withColumn("x", F.array(*[F.col(c).cast("double") for c in NUMERIC_DIMS]))


def flow_truncated_svd(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Top ``k`` singular values and right singular vectors of the (not centred) flow matrix."""
    values, vectors = matrix.truncated_svd(_flow_rows(spark, base), "x", len(NUMERIC_DIMS), k)
    rows = [(c, float(values[c]), [float(v) for v in vectors[:, c]]) for c in range(k)]
    return spark.createDataFrame(rows, "c int, singular_value double, vector array<double>")


def flow_svd_projection(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Each flow row projected onto the top ``k`` right singular vectors."""
    rows = _flow_rows(spark, base)
    _, vectors = matrix.truncated_svd(rows, "x", len(NUMERIC_DIMS), k)
    return rows.select("mac", "src_ip", "dest_ip", "time", matrix.project(F.col("x"), vectors).alias("projected"))


def flow_pca(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Top ``k`` principal components of the feature vectors; raw (not centred) rows projected onto them."""
    df = flow_features(spark, base)
    cov = matrix.covariance(df, "features", len(FEATURE_NAMES))
    _, comps = matrix.top_eigen(cov, k)
    return df.select(F.col("label").cast("int"), matrix.project(F.col("features"), comps).alias("projected"))
