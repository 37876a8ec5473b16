"""Star schema, revision history, disruption, network and like-for-like jobs against SQL and brute force."""

import datetime as dt
import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from aerolith.operators.graph import cut_nodes
from aerolith.plans import disruptions, history, like_for_like, network, star_schema, summaries
from aerolith.plans.clean_flights import CLEAN_FLIGHTS_SQL
from tests.compare import assert_same, duck

PAIRS = {
    "star_schema": (star_schema.publish_star_schema_job, star_schema.STAR_FACTS_SQL),
    "revision_history": (history.gold_revision_history_job, history.REVISION_HISTORY_SQL),
    "late_spells": (disruptions.disruption_episodes_job, disruptions.LATE_SPELLS_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, name, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    job, sql = PAIRS[name]
    assert assert_same(job(spark, tables), sql, tables) > 0


def split_by_removal(edges: set) -> set:
    """(node, parts, cut_off) by taking each node away in turn."""
    near = defaultdict(set)
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    found = set()
    for gone in near:
        left, sizes = set(near[gone]), []
        while left:
            part, todo = set(), [left.pop()]
            while todo:
                at = todo.pop()
                if at not in part:
                    part.add(at)
                    todo += near[at] - part - {gone}
            left -= part
            sizes.append(len(part))
        if len(sizes) > 1:
            found.add((gone, len(sizes), sum(sizes) - max(sizes)))
    return found


def test_cut_nodes_equal_removal_of_each_node(spark):
    dice = random.Random(5)
    edges = set()
    for graph in range(12):
        size = dice.randint(2, 14)
        edges |= {(f"{graph}-{dice.randrange(size)}", f"{graph}-{dice.randrange(size)}") for _ in range(dice.randint(1, 2 * size))}
    got = {tuple(r) for r in cut_nodes(spark.createDataFrame(sorted(edges), "src string, dst string")).collect()}
    assert got == split_by_removal(edges) != set()


def test_critical_airports_equal_removal_of_each_airport(spark, sf0001):
    edges = set(duck(sf0001).execute(
        f"SELECT DISTINCT (year(flight_date), origin), (year(flight_date), dest) FROM ({CLEAN_FLIGHTS_SQL}) "
        "WHERE flight_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL").fetchall())
    got = {((r["year"], r["airport"]), r["parts"], r["cut_off"]) for r in network.critical_airports_job(spark, sf0001).collect()}
    assert got == split_by_removal(edges)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_carrier_effects_solve_the_full_least_squares(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    flights = duck(tables).execute(
        f"SELECT op_carrier, (origin, dest, year(flight_date), month(flight_date)), arr_delay FROM ({CLEAN_FLIGHTS_SQL}) WHERE "
        "flight_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND op_carrier IS NOT NULL AND arr_delay IS NOT NULL").fetchall()
    rows = like_for_like.carrier_delay_like_for_like_job(spark, tables).collect()
    effect = {r["op_carrier"]: r["effect"] for r in rows}
    assert set(effect) == {f[0] for f in flights}
    assert sum(r["flights"] for r in rows) == len(flights)
    # At the minimum, the errors of each cell and of each carrier add up to nothing.
    cells = defaultdict(list)
    for carrier, cell, delay in flights:
        cells[cell].append((carrier, delay - effect[carrier]))
    errors, largest = defaultdict(float), max(abs(f[2]) for f in flights)
    for members in cells.values():
        level = np.mean([d for _, d in members])
        for carrier, delay in members:
            errors[carrier] += delay - level
    assert max(map(abs, errors.values())) < 1e-6 * max(largest, 1)
    for linked in {r["linked_set"] for r in rows}:
        members = [r for r in rows if r["linked_set"] == linked]
        assert linked == min(r["op_carrier"] for r in members)
        assert abs(sum(r["effect"] * r["flights"] for r in members)) < 1e-6 * max(largest, 1) * len(flights)


def test_quantiles_stay_within_a_hundredth_of_the_rank(spark, sf001):
    delays = defaultdict(list)
    for carrier, month, delay in duck(sf001).execute(
            f"SELECT op_carrier, date_trunc('month', flight_date)::DATE, arr_delay FROM ({CLEAN_FLIGHTS_SQL}) "
            "WHERE flight_date IS NOT NULL AND op_carrier IS NOT NULL AND arr_delay IS NOT NULL").fetchall():
        delays[carrier, month].append(delay)
        delays[None, month].append(delay)
    rows = summaries.delay_quantiles_any_period_job(spark, sf001).collect()
    assert {(r["op_carrier"], r["last_month"]) for r in rows} == set(delays)
    for r in rows:
        last = r["last_month"]
        months = [dt.date(last.year - (last.month <= i), (last.month - i - 1) % 12 + 1, 1) for i in range(12)]
        period = np.array([d for m in months for d in delays.get((r["op_carrier"], m), [])])
        assert r["n"] == len(period)
        for name, q in summaries.QUANTILES.items():
            assert period.min() <= r[name] <= period.max()
            assert np.mean(period < r[name]) <= q + 0.01 and np.mean(period <= r[name]) >= q - 0.01


def cheapest_split(w, x, shortest=6):
    """Starts of the cheapest split among all there are."""
    n = len(x)
    noise = np.mean([(x[i + 1] - x[i]) ** 2 / (1 / w[i] + 1 / w[i + 1]) for i in range(n - 1)])
    best = None
    for spans in range(1, n // shortest + 1):
        for cuts in itertools.combinations(range(1, n), spans - 1):
            edges = [0, *cuts, n]
            if min(np.diff(edges)) < shortest:
                continue
            cost = 3 * noise * np.log(n) * (spans - 1)
            for a, b in itertools.pairwise(edges):
                cost += np.sum(w[a:b] * (x[a:b] - np.average(x[a:b], weights=w[a:b])) ** 2)
            if best is None or cost < best[0] - 1e-7:
                best = cost, edges[:-1]
    return best[1]


def test_spans_equal_the_cheapest_of_all_splits():
    dice = np.random.default_rng(3)
    split = 0
    for length in [12, 13, 18, 25, 26, 27] * 5:
        w = dice.integers(1, 50, length).astype(float)
        x = dice.normal(size=length) + np.repeat(dice.normal(scale=4, size=length // 6 + 1), 6)[:length]
        want = cheapest_split(w, x)
        assert disruptions.best_spans(w, x) == want
        split += len(want) > 1
    assert split > 5
    assert disruptions.best_spans(np.ones(30), np.full(30, 2.5)) == [0]
    assert disruptions.best_spans(np.ones(11), np.arange(11.0)) == [0]


def test_spans_cover_every_flight_once(spark, sf0001):
    rows = disruptions.punctuality_change_points_job(spark, sf0001).collect()
    flights = duck(sf0001).execute(f"SELECT count(*) FROM ({CLEAN_FLIGHTS_SQL}) WHERE flight_date IS NOT NULL "
                                   "AND op_carrier IS NOT NULL AND arr_delay IS NOT NULL").fetchone()[0]
    assert sum(r["flights"] for r in rows) == flights
    assert all(r["first_month"] <= r["last_month"] for r in rows)
