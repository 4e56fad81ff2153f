"""Nephritis classifiers over ``diagnosis``.

Features: temperature and the five symptom columns, hashed into one sparse
vector. Label: ``nephritis_dx`` indexed by frequency. All models share one
seeded split with a 70% training share.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import ml
from lakeshore.tables import read_table

FEATURES = ["temperature", "nausea", "lumbar_pain", "urine_pushing", "micturition_pains", "urethral_burning"]
INPUTS = FEATURES + ["nephritis_dx"]
MODELS = ["naive_bayes", "decision_tree", "random_forest"]


def prepared_split(spark: SparkSession, data_dir: str, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Hashed features, indexed label and the seeded training/test split."""
    d = read_table(spark, data_dir, "diagnosis").select(*INPUTS)
    indexed = ml.label_indexer(d, "nephritis_dx").transform(d)
    train, test = ml.seeded_split(indexed, 0.7, seed)
    return ml.hash_features(train, FEATURES, size=256), ml.hash_features(test, FEATURES, size=256)


def _predict(kind: str, train: DataFrame, test: DataFrame, seed: int, trees: int) -> DataFrame:
    model = ml.classifier(kind, seed=seed, trees=trees).fit(train)
    return ml.positive_probability(model.transform(test))


def predictions(spark: SparkSession, data_dir: str, kind: str, seed: int = 42, trees: int = 1) -> DataFrame:
    """Test rows with ``label``, ``prediction`` and ``probability`` of label 1.0. The
    area under the ROC curve of these predictions is logged."""
    train, test = prepared_split(spark, data_dir, seed)
    pred = _predict(kind, train, test, seed, trees)
    logging.getLogger(__name__).info("%s: area under the ROC curve %s", kind, ml.auc(pred))
    return pred.select(*INPUTS, "label", "prediction", F.col("p1").alias("probability"))


def naive_bayes(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Multinomial naive Bayes predictions on the held-out rows."""
    return predictions(spark, data_dir, "naive_bayes", seed)


def decision_tree(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Gini decision tree (depth at most 5) predictions on the held-out rows."""
    return predictions(spark, data_dir, "decision_tree", seed)


def random_forest(spark: SparkSession, data_dir: str, seed: int = 42, trees: int = 1) -> DataFrame:
    """Random forest (one tree by default) predictions on the held-out rows."""
    return predictions(spark, data_dir, "random_forest", seed, trees)


def test_auc(spark: SparkSession, data_dir: str, kind: str, seed: int = 42, trees: int = 1) -> DataFrame:
    """One classifier's area under the ROC curve and accuracy on its test rows."""
    train, test = prepared_split(spark, data_dir, seed)
    pred = _predict(kind, train, test, seed, trees)
    return spark.createDataFrame([(kind, ml.auc(pred), ml.class_metrics(pred)["accuracy"])],
                                 "model string, auc double, accuracy double")


def model_auc(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Area under the ROC curve and accuracy of the three classifiers on the same test rows."""
    train, test = prepared_split(spark, data_dir, seed)
    rows = []
    for kind in MODELS:
        pred = _predict(kind, train, test, seed, 1)
        rows.append((kind, ml.auc(pred), ml.class_metrics(pred)["accuracy"]))
    return spark.createDataFrame(rows, "model string, auc double, accuracy double")
