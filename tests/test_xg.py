"""xG pieces: geometry, metrics, AUC, calibration, folds and the model against a NumPy solver."""

import math
import random

import numpy as np
from pyspark.sql import functions as F
import pytest

from touchline.operators import evaluation as ev
from touchline.operators import model as md
from touchline.operators.shots import with_geometry
from touchline.schemas import XG_FEATURES


def test_geometry(spark):
    df = spark.createDataFrame([(108.0, 40.0), (120.0, 40.0), (120.0, 50.0), (None, 40.0)], "x double, y double")
    got = [(r["distance"], r["angle"]) for r in with_geometry(df).collect()]
    assert got[0][0] == pytest.approx(12) and got[0][1] == pytest.approx(0.643501, abs=1e-6)
    assert got[1][0] == 0 and got[1][1] == pytest.approx(math.pi)
    assert got[2][0] == pytest.approx(10) and got[2][1] == pytest.approx(0, abs=1e-12)
    assert got[3] == (None, None)


def test_probability_metrics_example(spark):
    df = spark.createDataFrame([(0.0, 0.1), (0.0, 0.4), (1.0, 0.4), (1.0, 0.8)], "label double, p double")
    r = ev.probability_metrics(df, "label", "p").collect()[0]
    assert (r["shots"], r["goals"]) == (4, 2)
    assert r["log_loss"] == pytest.approx(0.438905, abs=1e-6)
    assert r["brier"] == pytest.approx(0.1425)
    assert r["auc"] == pytest.approx(0.875)
    assert r["total_xg"] == pytest.approx(1.7)


def _brute_auc(rows):
    pos = [s for y, s in rows if y == 1.0]
    neg = [s for y, s in rows if y != 1.0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_exact_auc_matches_all_pairs_with_ties(spark):
    rnd = random.Random(7)
    rows = [(float(rnd.random() < 0.3), round(rnd.random(), 2)) for _ in range(600)]
    df = spark.createDataFrame(rows, "label double, p double").repartition(5)
    got = ev.exact_auc(df, "label", "p", buckets=16).collect()[0]["auc"]
    assert got == pytest.approx(_brute_auc(rows), abs=1e-12)
    approx = ev.binned_auc(df, "label", "p").collect()[0]
    assert abs(approx["auc"] - _brute_auc(rows)) < 0.005
    one_class = spark.createDataFrame([(0.0, 0.1), (0.0, 0.2)], "label double, p double")
    assert ev.exact_auc(one_class, "label", "p").collect()[0]["auc"] is None


def test_calibration_right_closed_and_merged_edges(spark):
    rows = [(0.0, 0.1)] * 6 + [(1.0, 0.5)] * 2 + [(0.0, 0.9)] * 2
    df = spark.createDataFrame(rows, "label double, p double")
    got = [(r["bin"], r["shots"]) for r in ev.calibration_table(df, "label", "p").collect()]
    # Edges 0.1 (x6), then 0.34, 0.5, 0.58, 0.9: the tied minimum sits in bin 1.
    assert sum(s for _, s in got) == 10 and got[0] == (1, 6)
    approx = ev.calibration_table_approx(df, "label", "p").collect()
    assert sum(r["shots"] for r in approx) == 10 and approx[0]["lower_edge"] == 0.1


def test_stratified_folds_balance_and_determinism(spark):
    rows = [(f"s{i}", float(i % 7 == 0)) for i in range(503)]
    df = spark.createDataFrame(rows, "id string, label double")
    a = {r["id"]: r["fold"] for r in md.stratified_folds(df, 5, 42, buckets=8).collect()}
    b = {r["id"]: r["fold"] for r in md.stratified_folds(df.repartition(7).orderBy("id"), 5, 42, buckets=8).collect()}
    assert a == b and len(a) == 503
    for lab in (0.0, 1.0):
        sizes = [sum(1 for i, y in rows if y == lab and a[i] == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    c = {r["id"]: r["fold"] for r in md.stratified_folds(df, 5, 43, buckets=8).collect()}
    assert c != a


def _newton(X, y, iters=50):
    """Minimize sum log loss + 0.5 * ||w||^2 with a free intercept (exact Newton steps)."""
    Xa = np.hstack([np.ones((X.shape[0], 1)), X])
    w = np.zeros(Xa.shape[1])
    reg = np.eye(Xa.shape[1])
    reg[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xa @ w))
        g = Xa.T @ (p - y) + reg @ w
        H = Xa.T @ (Xa * (p * (1 - p))[:, None]) + reg
        w -= np.linalg.solve(H, g)
    return w


def test_coefficients_match_newton_solver(spark):
    rng = np.random.default_rng(3)
    n = 400
    X = np.column_stack([rng.normal(20, 8, n), rng.uniform(0, 1.5, n)] + [rng.integers(0, 2, n) for _ in range(5)])
    logits = -1.5 - 0.1 * (X[:, 0] - 20) + 0.8 * X[:, 1] + 0.5 * X[:, 2]
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-logits))).astype(float)
    rows = [(f"s{i}", float(y[i]), *map(float, X[i])) for i in range(n)]
    df = spark.createDataFrame(rows, ["id", "label", *XG_FEATURES])
    got = {r["feature"]: r["coefficient"] for r in md.xg_coefficients(spark, df).collect()}
    Z = (X - X.mean(axis=0)) / X.std(axis=0)
    want = _newton(Z, y)[1:]
    for name, w in zip(XG_FEATURES, want):
        assert got[name] == pytest.approx(w, abs=1e-5)
    std = {r["id"]: r for r in md.standardize_features(df).collect()}
    assert std["s0"]["distance"] == pytest.approx(Z[0, 0])


def test_out_of_fold_scores_every_shot_once(spark):
    rng = np.random.default_rng(5)
    n = 300
    rows = [(f"s{i}", float(rng.uniform() < 0.2), *map(float, rng.normal(size=7))) for i in range(n)]
    df = spark.createDataFrame(rows, ["id", "label", *XG_FEATURES])
    folds = md.stratified_folds(df, 5)
    out = md.out_of_fold_xg(df, folds, 5).collect()
    assert len(out) == n and len({r["id"] for r in out}) == n
    assert all(0 < r["our_xg"] < 1 for r in out)
    # Refit fold 0's model by hand and compare its held-out predictions.
    fmap = {r["id"]: r["fold"] for r in folds.collect()}
    X = np.array([r[2:] for r in rows])
    y = np.array([r[1] for r in rows])
    train = np.array([fmap[r[0]] != 0 for r in rows])
    mu, sd = X[train].mean(axis=0), X[train].std(axis=0)
    w = _newton((X[train] - mu) / sd, y[train])
    p = 1 / (1 + np.exp(-(w[0] + ((X - mu) / sd) @ w[1:])))
    got = {r["id"]: r["our_xg"] for r in out}
    for i, r in enumerate(rows):
        if fmap[r[0]] == 0:
            assert got[r[0]] == pytest.approx(p[i], abs=1e-6)


def test_exact_quantiles_equal_spark_percentile(spark):
    rnd = random.Random(11)
    rows = [(round(rnd.random(), 3),) for _ in range(2000)] + [(0.5,)] * 700 + [(None,)] * 5
    df = spark.createDataFrame(rows, "p double").repartition(6)
    want = df.agg(F.percentile("p", [i / 10 for i in range(11)])).first()[0]
    got = ev.exact_quantiles(df, "p", 10, buckets=16)
    assert got == pytest.approx(want, abs=1e-12)


def test_a_score_on_a_decile_edge_falls_in_the_lower_bin(spark):
    df = spark.createDataFrame([(i / 1000, float(i % 2)) for i in range(91)], "p double, label double")
    shots = {r["bin"]: r["shots"] for r in ev.calibration_table(df, "label", "p").collect()}
    assert shots == {1: 10, **{b: 9 for b in range(2, 11)}}
