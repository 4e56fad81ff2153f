"""Car-specification models over ``automobiles``: risk-class logistic
regression, least-squares price fit, label indexing and k-means."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import ml
from lakeshore.tables import read_table

# Feature columns of the risk-class model: every column from make to price.
RISK_FEATURES = ["make", "fuel_type", "aspiration", "num_of_doors", "body_style", "drive_wheels",
                 "engine_location", "wheel_base", "length", "width", "height", "curb_weight", "engine_type",
                 "num_of_cylinders", "engine_size", "fuel_system", "bore", "stroke", "compression_ratio",
                 "horsepower", "peak_rpm", "city_mpg", "highway_mpg", "price"]

PRICE_TERMS = ["horsepower", "engine_size", "curb_weight", "city_mpg"]
CLUSTER_POINT = ["horsepower", "city_mpg", "price"]


def _cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "automobiles")


def symboling_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each risk class (as text) with its frequency-rank label and row count."""
    cars = _cars(spark, data_dir).select(F.col("symboling").cast("string").alias("symboling")).filter(
        F.col("symboling").isNotNull())
    model = ml.label_indexer(cars, "symboling")
    counts = cars.groupBy("symboling").agg(F.count(F.lit(1)).alias("count"))
    labels = spark.createDataFrame([(v, float(i)) for i, v in enumerate(model.labelsArray[0])],
                                   "symboling string, label double")
    return labels.join(counts, "symboling").select("symboling", "label", "count")


def symboling_logistic_regression(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Test metrics of a multinomial logistic regression of the risk class."""
    cars = _cars(spark, data_dir).withColumn("symboling_text", F.col("symboling").cast("string"))
    cars = cars.filter(F.col("symboling_text").isNotNull())
    indexed = ml.label_indexer(cars, "symboling_text").transform(cars)
    train, test = (ml.hash_features(part, RISK_FEATURES, size=4096) for part in ml.seeded_split(indexed, 0.7, seed))
    pred = ml.logistic_regression(train).transform(test)
    m = ml.class_metrics(pred)
    n_test = test.count()
    return spark.createDataFrame(
        [(n_test, m["accuracy"], m["weighted_precision"], m["weighted_recall"], m["weighted_f1"])],
        "n_test bigint, accuracy double, weighted_precision double, weighted_recall double, weighted_f1 double")


def _priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars with a price and all of its terms, and these as ``features``."""
    cars = _cars(spark, data_dir).select("make", *PRICE_TERMS, "price").dropna(subset=["price", *PRICE_TERMS])
    return ml.assemble(cars, PRICE_TERMS)


def _price_fit(spark: SparkSession, data_dir: str):
    return ml.least_squares(_priced(spark, data_dir).withColumn("price", F.col("price").cast("double")), "price")


def price_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of price on four specifications, with the intercept."""
    model = _price_fit(spark, data_dir)
    rows = [("intercept", float(model.intercept))] + [
        (t, float(c)) for t, c in zip(PRICE_TERMS, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def price_regression_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows used, RMSE and R squared of the price fit on its training rows."""
    s = _price_fit(spark, data_dir).summary
    return spark.createDataFrame([(int(s.numInstances), float(s.rootMeanSquaredError), float(s.r2))],
                                 "n_rows bigint, rmse double, r2 double")


def price_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted price and residual of every car in the price fit, to find cars priced far
    from their specifications. The fit's iterations and objective history are logged."""
    model = _price_fit(spark, data_dir)
    logging.getLogger(__name__).info("price fit: %d iterations, objective history %s",
                                     model.summary.totalIterations, list(model.summary.objectiveHistory))
    return model.setPredictionCol("predicted").transform(_priced(spark, data_dir)).select(
        "make", *PRICE_TERMS, "price", "predicted", (F.col("price") - F.col("predicted")).alias("residual"))


def car_kmeans(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 42) -> DataFrame:
    """k-means over (horsepower, city_mpg, price): per cluster its size, centre and
    the silhouette of the whole clustering."""
    pts = _cars(spark, data_dir).select(*[F.col(c).cast("double").alias(c) for c in CLUSTER_POINT]).dropna()
    feats = ml.assemble(pts, CLUSTER_POINT)
    pred = ml.kmeans(feats, k, seed).transform(feats)
    sil = ml.silhouette(pred)
    per = pred.groupBy("prediction").agg(F.count(F.lit(1)).alias("size"),
                                         *[F.avg(c).alias(c) for c in CLUSTER_POINT])
    return per.select(F.col("prediction").cast("int").alias("cluster"), "size",
                      F.array(*CLUSTER_POINT).alias("center"), F.lit(sil).alias("silhouette"))


SYMBOLING_LABEL_INDEX_SQL = """
SELECT symboling, CAST(row_number() OVER (ORDER BY count DESC, symboling) - 1 AS DOUBLE) AS label, count
FROM (SELECT CAST(symboling AS VARCHAR) AS symboling, COUNT(*) AS count FROM automobiles
      WHERE symboling IS NOT NULL GROUP BY 1)
"""

PRICE_SUMMARY_ROWS_SQL = """
SELECT COUNT(*) AS n_rows FROM automobiles WHERE price IS NOT NULL AND horsepower IS NOT NULL
  AND engine_size IS NOT NULL AND curb_weight IS NOT NULL AND city_mpg IS NOT NULL
"""
