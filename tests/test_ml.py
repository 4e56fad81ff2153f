import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from lakeshore.operators import ml


def test_seeded_split_share_is_exact_and_repeatable(spark):
    df = spark.range(1000).repartition(7)
    train, test = ml.seeded_split(df, 0.7, seed=3)
    n_train = train.count()
    assert abs(n_train - 700) <= 2 and n_train + test.count() == 1000
    assert train.join(test, "id").count() == 0


def test_label_indexer_frequency_then_text(spark):
    df = spark.createDataFrame([(x,) for x in ["b", "a", "c", "c", "b"]], "s string")
    assert ml.label_indexer(df, "s").labelsArray[0] == ["b", "c", "a"]


def test_hash_features_skip_nulls_and_mark_text(spark):
    df = spark.createDataFrame([(2.5, "yes"), (None, "no")], "t double, s string")
    rows = ml.hash_features(df, ["t", "s"], size=64).select(vector_to_array("features").alias("v")).collect()
    assert sorted(x for x in rows[0].v if x) == [1.0, 2.5]
    assert sorted(x for x in rows[1].v if x) == [1.0]


def test_least_squares_matches_numpy(spark):
    rnd = np.random.default_rng(0)
    x = rnd.normal(size=(200, 3))
    y = 4 + x @ np.array([1.5, -2.0, 0.5]) + rnd.normal(scale=0.1, size=200)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)],
                               "a double, b double, c double, y double")
    model = ml.least_squares(ml.assemble(df, ["a", "b", "c"]), "y")
    want = np.linalg.lstsq(np.c_[np.ones(200), x], y, rcond=None)[0]
    assert np.allclose([model.intercept, *model.coefficients.toArray()], want, atol=1e-6)


def test_kmeans_reaches_a_fixed_point(spark):
    rnd = np.random.default_rng(1)
    pts = np.r_[rnd.normal(0, 1, size=(50, 2)), rnd.normal(10, 1, size=(50, 2))]
    df = ml.assemble(spark.createDataFrame([tuple(map(float, p)) for p in pts], "x double, y double"), ["x", "y"])
    model = ml.kmeans(df, 2, seed=5)
    pred = model.transform(df)
    centers = {r.prediction: (r.x, r.y) for r in pred.groupBy("prediction").agg(F.avg("x").alias("x"),
                                                                                F.avg("y").alias("y")).collect()}
    for r in pred.select("x", "y", "prediction").collect():
        own = np.sum((np.array([r.x, r.y]) - centers[r.prediction]) ** 2)
        assert all(own <= np.sum((np.array([r.x, r.y]) - c) ** 2) + 1e-9 for c in centers.values())
    assert ml.silhouette(pred) > 0.8


def test_classifiers_beat_majority_on_separable_data(spark):
    rows = [(float(t), "yes" if t > 38 else "no", "1" if t > 38 else "0") for t in np.linspace(35, 41, 120)]
    df = spark.createDataFrame(rows, "temperature double, pain string, dx string")
    indexed = ml.label_indexer(df, "dx").transform(df)
    data = ml.hash_features(indexed, ["temperature", "pain"], size=64)
    train, test = ml.seeded_split(data, 0.7, 1)
    for kind in ["decision_tree", "random_forest"]:
        pred = ml.positive_probability(ml.classifier(kind).fit(train).transform(test))
        assert ml.class_metrics(pred)["accuracy"] >= 0.9
        assert ml.auc(pred) >= 0.9


def test_keyed_split_depends_only_on_the_key(spark):
    df = spark.range(2000).withColumn("k", F.col("id") % 500)
    a_train, a_test = ml.keyed_split(df.repartition(3), "k", 0.7, seed=9)
    b_train, b_test = ml.keyed_split(df.repartition(11).orderBy(F.rand()), "k", 0.7, seed=9)
    assert sorted(r.id for r in a_train.collect()) == sorted(r.id for r in b_train.collect())
    assert a_train.join(a_test, "k").count() == 0
    assert 0.6 < a_train.count() / 2000 < 0.8


def test_seeded_split_does_not_depend_on_partitioning(spark):
    rows = spark.range(1000).selectExpr("id % 400 AS a", "cast(id % 7 AS string) AS b")
    splits = [ml.seeded_split(rows.repartition(n), 0.7, 3)[0].groupBy("a", "b").count().collect() for n in (1, 7)]
    assert sorted(splits[0]) == sorted(splits[1]) and sum(r["count"] for r in splits[0]) in range(695, 706)


def test_seeded_split_counts_copies_instead_of_numbering_them(spark, monkeypatch):
    monkeypatch.setattr(ml, "COPIES_AT_ONCE", 100)
    rows = spark.range(3000).selectExpr("if(id < 2000, -1, id % 100) AS a", "if(id % 3 = 0 and id > 2000, null, 'x') AS b")
    train, test = ml.seeded_split(rows, 0.7, 3)
    assert train.union(test).exceptAll(rows).isEmpty() and train.count() + test.count() == 3000
    assert abs(train.count() - 2100) <= 2 and train.where("a = -1").count() in (1400, 1401)
    assert "Window" not in train._jdf.queryExecution().toString()
    assert [part.count() for part in ml.seeded_split(rows.where("false"))] == [0, 0]
