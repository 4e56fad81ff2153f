"""Jobs without a SQL statement, checked by the laws their results must obey."""

import os

import numpy as np
import pytest

from lakeshore.plans import cars, nephritis, stations


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.01")


def brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1.0]
    neg = [s for y, s in zip(labels, scores) if y == 0.0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("kind", ["naive_bayes", "decision_tree", "random_forest"])
def test_nephritis_predictions_obey_their_laws(spark, data, kind):
    rows = nephritis.predictions(spark, data, kind).collect()
    total = spark.read.parquet(f"{data}/diagnosis.parquet").count()
    assert abs(len(rows) / total - 0.3) <= 0.03
    for r in rows:
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0) or (kind == "naive_bayes" and
                                                                         abs(r.probability - 0.5) < 1e-12)
    acc = np.mean([r.label == r.prediction for r in rows])
    majority = max(np.mean([r.label for r in rows]), 1 - np.mean([r.label for r in rows]))
    assert acc >= (0.9 if kind != "naive_bayes" else majority)


def test_model_auc_equals_recomputed_value(spark, data):
    table = {r.model: r for r in nephritis.model_auc(spark, data).collect()}
    assert set(table) == {"naive_bayes", "decision_tree", "random_forest"}
    for kind, r in table.items():
        rows = nephritis.predictions(spark, data, kind).collect()
        assert abs(r.auc - brute_auc([x.label for x in rows], [x.probability for x in rows])) < 1e-9
        assert abs(r.accuracy - np.mean([x.label == x.prediction for x in rows])) < 1e-9
    assert table["decision_tree"].auc >= 0.9 and table["random_forest"].auc >= 0.9


def test_logistic_regression_metrics_are_consistent(spark, data):
    r = cars.symboling_logistic_regression(spark, data).first()
    for v in (r.accuracy, r.weighted_precision, r.weighted_recall, r.weighted_f1):
        assert 0.0 <= v <= 1.0
    assert abs(r.weighted_recall - r.accuracy) < 1e-9
    total = spark.read.parquet(f"{data}/automobiles.parquet").count()
    assert abs(r.n_test / total - 0.3) <= 0.03


def test_least_squares_matches_numpy_on_the_table(spark, data):
    pdf = spark.read.parquet(f"{data}/automobiles.parquet").select(
        "price", *cars.PRICE_TERMS).dropna().toPandas().astype(float)
    x = np.c_[np.ones(len(pdf)), pdf[cars.PRICE_TERMS].values]
    beta, *_ = np.linalg.lstsq(x, pdf.price.values, rcond=None)
    got = {r.term: r.coefficient for r in cars.price_least_squares(spark, data).collect()}
    assert np.allclose([got["intercept"]] + [got[t] for t in cars.PRICE_TERMS], beta, rtol=1e-6)
    resid = pdf.price.values - x @ beta
    s = cars.price_regression_summary(spark, data).first()
    assert s.n_rows == len(pdf)
    assert abs(s.rmse - np.sqrt(np.mean(resid ** 2))) < 1e-6 * s.rmse
    r2 = 1 - np.sum(resid ** 2) / np.sum((pdf.price.values - pdf.price.mean()) ** 2)
    assert abs(s.r2 - r2) < 1e-9


def test_kmeans_result_obeys_its_laws(spark, data):
    rows = cars.car_kmeans(spark, data).collect()
    pts = spark.read.parquet(f"{data}/automobiles.parquet").select(*cars.CLUSTER_POINT).dropna().toPandas()
    p = pts.values.astype(float)
    centers = {r.cluster: np.array(r.center) for r in rows}
    assert sum(r.size for r in rows) == len(p) and sorted(centers) == [0, 1]
    d = np.stack([((p - centers[k]) ** 2).sum(axis=1) for k in (0, 1)], axis=1)
    assign = d.argmin(axis=1)
    for k in (0, 1):
        assert np.allclose(p[assign == k].mean(axis=0), centers[k], rtol=1e-9)
        assert (assign == k).sum() == next(r.size for r in rows if r.cluster == k)
    full = ((p[:, None, :] - p[None, :, :]) ** 2).sum(axis=2)
    sil = []
    for i in range(len(p)):
        own = assign == assign[i]
        a = full[i, own].sum() / max(own.sum() - 1, 1)
        b = full[i, ~own].mean()
        sil.append(0.0 if own.sum() == 1 else (b - a) / max(a, b))
    assert abs(rows[0].silhouette - np.mean(sil)) < 0.05


def test_spanning_forest_on_the_station_graph(spark, data):
    rows = {r.id: r for r in stations.spanning_forest(spark, data).collect()}
    comps = {r.id: r.component for r in stations.components(spark, data).collect()}
    assert {k: r.component for k, r in rows.items()} == comps
    roots = [r for r in rows.values() if r.parent is None]
    assert all(r.id == r.component and r.depth == 0 for r in roots)
    assert len(roots) == len(set(comps.values()))
    for r in rows.values():
        if r.parent is not None:
            assert rows[r.parent].depth == r.depth - 1 and rows[r.parent].component == r.component


def test_single_model_auc_report_matches_the_comparison(spark, data):
    table = {r.model: r.auc for r in nephritis.model_auc(spark, data).collect()}
    one = nephritis.test_auc(spark, data, "decision_tree").first()
    assert one.model == "decision_tree" and abs(one.auc - table["decision_tree"]) < 1e-12


def test_price_residuals_sum_to_zero_and_agree_with_the_summary(spark, data_root, caplog):
    folder = os.path.join(data_root, "sf0.01")
    with caplog.at_level("INFO"):
        rows = cars.price_residuals(spark, folder).collect()
    summary = cars.price_regression_summary(spark, folder).first()
    assert len(rows) == summary.n_rows
    assert abs(sum(r.residual for r in rows)) < 1e-3
    assert abs((sum(r.residual ** 2 for r in rows) / len(rows)) ** 0.5 - summary.rmse) < 1e-6 * summary.rmse
    assert "objective history" in caplog.text


def test_auc_of_the_fitted_model_is_logged(spark, data, caplog):
    with caplog.at_level("INFO"):
        rows = nephritis.decision_tree(spark, data).collect()
    logged = float(caplog.text.split("decision_tree: area under the ROC curve ")[1].split()[0])
    assert abs(logged - brute_auc([r.label for r in rows], [r.probability for r in rows])) < 1e-9
