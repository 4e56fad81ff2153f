"""Machine-learning steps on Spark ML: feature hashing, label indexing, a
seeded split with an exact training share, classifiers, regression,
clustering and their evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, NaiveBayes, \
    RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.ml.feature import FeatureHasher, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bins of the seeded split's draw.
SPLIT_BINS = 10_000
#: Copies of a row that one task makes in a row.
COPIES_AT_ONCE = 100_000
#: Rounds after which k-means, or a logistic regression, counts as not settling.
KMEANS_ROUNDS, LOGISTIC_ROUNDS = 100_000, 10_000


def hash_features(df: DataFrame, columns: Sequence[str], size: int = 1024, out: str = "features") -> DataFrame:
    """Numeric and text columns hashed into one sparse vector.

    Numbers become values, text becomes ``column=value`` indicators and NULLs
    are skipped.
    """
    return FeatureHasher(inputCols=list(columns), outputCol=out, numFeatures=size).transform(df)


def assemble(df: DataFrame, columns: Sequence[str], out: str = "features") -> DataFrame:
    """Numeric columns as one dense vector; rows with a NULL are skipped."""
    return VectorAssembler(inputCols=list(columns), outputCol=out, handleInvalid="skip").transform(df)


def label_indexer(df: DataFrame, column: str, out: str = "label", invalid: str = "error"):
    """Fit a frequency-rank indexer (most frequent value 0.0, ties by text)."""
    return StringIndexer(inputCol=column, outputCol=out, stringOrderType="frequencyDesc",
                         handleInvalid=invalid).fit(df)


def seeded_split(df: DataFrame, train_share: float = 0.7, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and test sets with a fixed seed.

    Equal rows are counted, and of each kind of row the whole part of its share goes to
    training. One copy remains where the share is not whole. It joins if a hash of the
    seed and the row, over its fraction, is below a cut that makes the training share of
    all rows exact up to one of ``SPLIT_BINS`` bins. The split does not depend on
    partitioning or row order.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    share = F.col("_copies") * F.lit(train_share)
    draw = F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(SPLIT_BINS))
    fraction = share - F.floor(share)
    kinds = df.groupBy(*columns).agg(F.count("*").alias("_copies")).select(
        *columns, "_copies", F.floor(share).alias("_sure"),
        F.when(fraction > 1e-9, F.least(F.floor(draw / fraction), F.lit(1000 * SPLIT_BINS))).alias("_bin"))
    counts = kinds.groupBy("_bin").agg(F.count("*").alias("kinds"), F.sum("_copies").alias("copies"), F.sum("_sure").alias("sure")).collect()
    wanted, cut = round(train_share * sum(row.copies for row in counts)) - sum(row.sure for row in counts), 0
    for place, number in sorted((row._bin, row.kinds) for row in counts if row._bin is not None):
        if wanted < number / 2:
            break
        wanted, cut = wanted - number, place + 1
    trained = F.col("_sure") + F.coalesce((F.col("_bin") < cut).cast("bigint"), F.lit(0))
    return _repeated(kinds, trained, df.columns), _repeated(kinds, F.col("_copies") - trained, df.columns)


def _repeated(rows: DataFrame, times: Column, columns: Sequence[str]) -> DataFrame:
    """Every row as often as ``times`` says. Many copies are made in parts, which are
    dealt out to all tasks."""
    parts = F.sequence(F.lit(0), F.floor((F.col("_times") - 1) / COPIES_AT_ONCE))
    dealt = rows.withColumn("_times", times).where("_times > 0").withColumn("_part", F.explode(parts))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    here = F.least(F.lit(COPIES_AT_ONCE), F.col("_times") - F.col("_part") * COPIES_AT_ONCE).cast("int")
    return (dealt.repartition(tasks, "_part", *[f"`{c}`" for c in columns])
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), here))).select(*[f"`{c}`" for c in columns]))


def keyed_split(df: DataFrame, key: str | list[str], train_share: float = 0.7,
                seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Split by a hash of key columns: a row's side depends only on its key and
    the seed, never on partitioning or row order, so reruns agree exactly."""
    keys = [key] if isinstance(key, str) else list(key)
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(1_000_000))
    cut = int(round(train_share * 1_000_000))
    return df.filter(bucket < cut), df.filter(bucket >= cut)


def classifier(kind: str, seed: int = 42, trees: int = 1, depth: int = 5):
    """``naive_bayes`` (multinomial), ``decision_tree`` (Gini) or ``random_forest``."""
    if kind == "naive_bayes":
        return NaiveBayes(modelType="multinomial", smoothing=1.0)
    if kind == "decision_tree":
        return DecisionTreeClassifier(maxDepth=depth, impurity="gini", seed=seed)
    if kind == "random_forest":
        # A single tree has no others to average with, so it sees every training row.
        return RandomForestClassifier(numTrees=trees, maxDepth=depth, impurity="gini", seed=seed, bootstrap=trees > 1)
    raise ValueError(f"unknown classifier {kind!r}")


def positive_probability(predictions: DataFrame, out: str = "p1") -> DataFrame:
    """Add the predicted probability of label 1.0 as a double column."""
    return predictions.withColumn(out, F.get(vector_to_array("probability"), 1))


def auc(predictions: DataFrame, score: str = "p1", label: str = "label") -> float:
    """Area under the ROC curve of ``score`` (ties in score count half)."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(predictions))


def class_metrics(predictions: DataFrame, label: str = "label") -> dict[str, float]:
    """Accuracy and weighted precision, recall and F1, from one count of label and prediction pairs."""
    pairs = {(row[0], row[1]): row[2] for row in predictions.groupBy(label, "prediction").count().collect()}
    total, right = sum(pairs.values()), sum(number for (a, b), number in pairs.items() if a == b)
    out = {"accuracy": right / total, "weighted_precision": 0.0, "weighted_recall": 0.0, "weighted_f1": 0.0}
    for kind in {a for a, _ in pairs}:
        hit = pairs.get((kind, kind), 0)
        actual = sum(number for (a, _), number in pairs.items() if a == kind)
        predicted = sum(number for (_, b), number in pairs.items() if b == kind)
        for name, value in (("precision", hit / predicted if predicted else 0.0), ("recall", hit / actual),
                            ("f1", 2 * hit / (actual + predicted))):
            out[f"weighted_{name}"] += value * actual / total
    return out


def logistic_regression(train: DataFrame, label: str = "label"):
    """Multinomial logistic regression without regularisation, run until it settles."""
    model = LogisticRegression(family="multinomial", regParam=0.0, labelCol=label, maxIter=LOGISTIC_ROUNDS).fit(train)
    if model.summary.totalIterations >= LOGISTIC_ROUNDS:
        raise RuntimeError(f"coefficients still move after {LOGISTIC_ROUNDS} rounds")
    return model


def least_squares(df: DataFrame, label: str):
    """Ordinary least squares with an intercept: no regularisation, no scaling."""
    lr = LinearRegression(labelCol=label, solver="normal", regParam=0.0, elasticNetParam=0.0,
                          standardization=False, fitIntercept=True)
    return lr.fit(df)


def kmeans(df: DataFrame, k: int = 2, seed: int = 42):
    """k-means run to a fixed point (no centre moves), so centres are the means of
    their points and every point is nearest its own centre."""
    model = KMeans(k=k, seed=seed, maxIter=KMEANS_ROUNDS, tol=0.0).fit(df)
    if model.summary.numIter >= KMEANS_ROUNDS:
        raise RuntimeError(f"centres still move after {KMEANS_ROUNDS} rounds")
    return model


def silhouette(predictions: DataFrame) -> float:
    """Silhouette with squared Euclidean distance."""
    ev = ClusteringEvaluator(distanceMeasure="squaredEuclidean", predictionCol="prediction")
    return float(ev.evaluate(predictions))
