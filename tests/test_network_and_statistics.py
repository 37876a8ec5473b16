"""Checks against brute-force computations on small tables."""

import os

import duckdb
import numpy as np
from pyspark.sql import functions as F

from aerolith.plans import network, reports, statistics


def _tables(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_hub_rank_matches_linear_solve(spark):
    d = _tables("sf0.001")
    got = {r["airport"]: r["rank"] for r in network.airport_hub_rank_job(spark, d).collect()}
    f = f"'{d}/flight_rows.parquet'"
    con = duckdb.connect()
    nodes = [r[0] for r in con.execute(
        f"SELECT ORIGIN FROM {f} WHERE ORIGIN IS NOT NULL UNION SELECT DEST FROM {f} WHERE DEST IS NOT NULL").fetchall()]
    idx = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in con.execute(f"SELECT ORIGIN, DEST, count(*) FROM {f} WHERE ORIGIN IS NOT NULL AND DEST IS NOT NULL "
                               f"AND ORIGIN <> DEST GROUP BY ALL").fetchall():
        w[idx[a], idx[b]] += c
    out = w.sum(1)
    m = np.where(out[:, None] > 0, w / np.maximum(out[:, None], 1), 1.0 / n).T
    exact = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    assert set(got) == set(nodes)
    assert max(abs(got[c] - exact[idx[c]]) / exact[idx[c]] for c in nodes) < 1e-3


def test_approx_percentiles_within_rank_error(spark):
    d = _tables("sf0.001")
    approx = {r["OP_CARRIER"]: r for r in statistics.delay_percentiles_approx_job(spark, d).collect()}
    con = duckdb.connect()
    vals = {}
    sql = (f"SELECT OP_CARRIER, TRY_CAST(ARR_DELAY AS DOUBLE) FROM '{d}/flight_rows.parquet'")
    for c, v in con.execute(sql).fetchall():
        if v is not None and not np.isnan(v):
            vals.setdefault(c, []).append(v)
    for carrier, row in approx.items():
        v = np.array(sorted(vals.get(carrier, [])))
        assert row["n"] == len(v)
        for p, got in ((0.5, row["p50"]), (0.9, row["p90"])):
            if len(v) == 0:
                assert got is None
                continue
            below, at_most = (v < got).sum(), (v <= got).sum()
            assert below <= p * len(v) + 0.01 * len(v) and at_most >= p * len(v) - 0.01 * len(v)


def test_approx_routes_within_five_percent(spark):
    d = _tables("sf0.01")
    exact = {(r[0], r[1]): r[2] for r in reports.distinct_routes_per_carrier_job(spark, d).collect()}
    approx = {(r[0], r[1]): r[2] for r in reports.distinct_routes_approx_job(spark, d).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert (e == 0) == (a == 0)
        if e:
            assert abs(a - e) / e <= 0.10
    close = sum(1 for k, e in exact.items() if e == 0 or abs(approx[k] - e) / e <= 0.05)
    assert close >= 0.95 * len(exact)


def test_on_time_model_ranks_and_calibrates(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from aerolith.plans.models import predict_on_time_arrival_job
    scored = predict_on_time_arrival_job(spark, _tables("sf0.01")).cache()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_on_time", labelCol="y").evaluate(
        scored.withColumn("y", F.col("actual").cast("double")))
    means = scored.agg(F.avg("p_on_time"), F.avg("actual")).first()
    assert auc >= 0.85
    assert abs(means[0] - means[1]) <= 0.05


def test_long_chains_are_followed_to_their_end(spark):
    from aerolith.operators.graph import connected_components, hops_from
    ids = [f"A{i:03}" for i in range(40)]
    edges = spark.createDataFrame(list(zip(ids, ids[1:])) + [("X1", "X2")], "src string, dst string")
    nodes = spark.createDataFrame([(i,) for i in [*ids, "X1", "X2", "Z"]], "id string")
    found = {r["id"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert found == {**dict.fromkeys(ids, "A000"), "X1": "X1", "X2": "X1", "Z": "Z"}
    assert {r["id"]: r["hops"] for r in hops_from("A030", edges).collect()} == {f"A{30 + i:03}": i for i in range(10)}
