"""Estimates, clusters, model and round trip, checked against brute force."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from storewatch import schemas
from storewatch.operators import recurrence
from storewatch.plans import insights
from storewatch.plans.inputs import Inputs


def strip_upper(s):
    return s.strip().upper()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import os
    from tests.conftest import data_root
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def history_rows(spark, folder):
    return Inputs(spark, folder).table("lag_history").collect()


def test_approx_lagging_stores_within_bounds(spark, folder, history_rows):
    exact = defaultdict(set)
    for r in history_rows:
        if r["cut_off"] is not None:
            exact[(r["region"], strip_upper(r["feed"]), r["cut_off"].date())].add(r["store_code"])
    got = {(r["region"], r["feed"], r["day"]): r["stores_estimate"]
           for r in insights.approx_lagging_stores(spark, folder).collect()}
    assert set(got) == set(exact)
    errors = []
    for key, stores in exact.items():
        n = len(stores)
        if n <= 100:
            assert got[key] == n, key
        err = abs(got[key] - n) / n
        assert err <= 0.15
        errors.append(err)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_quantiles_rank_error(spark, folder, history_rows):
    groups = defaultdict(list)
    for r in history_rows:
        if r["cut_off"] is not None and r["lag_minutes"] is not None:
            groups[(strip_upper(r["feed"]), r["cut_off"].date())].append(r["lag_minutes"])
    got = {(r["feed"], r["day"]): r for r in insights.approx_lag_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[key][col]
            assert v in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters_bounds(spark, folder, history_rows):
    counts = Counter((strip_upper(r["feed"]), r["store_code"]) for r in history_rows)
    totals = Counter(strip_upper(r["feed"]) for r in history_rows)
    got = {(r["feed"], r["store_code"]): r["rows_estimate"]
           for r in insights.approx_heavy_hitter_stores(spark, folder).collect()}
    for (feed, store), c in counts.items():
        n = totals[feed]
        if c >= 0.01 * n:
            assert (feed, store) in got
        if c < 0.009 * n:
            assert (feed, store) not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.001 * totals[key[0]]


def test_components_match_union_find(spark, folder, history_rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in history_rows:
        s = ("s", r["store_code"].strip())
        find(s)
        w = r["warehouse_code"].strip()
        if w:
            parent[find(s)] = find(("w", w))
    members = defaultdict(list)
    for node in list(parent):
        if node[0] == "s":
            members[find(node)].append(node[1])
    want = {}
    for stores in members.values():
        for s in stores:
            want[s] = (min(stores), len(stores))
    got = {r["store_code"]: (r["component"], r["component_stores"])
           for r in insights.store_warehouse_components(spark, folder).collect()}
    assert got == want


def test_roundtrip_loses_no_cell(spark, folder):
    out = insights.grid_page_roundtrip(spark, folder)
    assert out.count() > 0
    assert out.where("not ok").count() == 0


def test_roundtrip_reports_cells_that_a_page_cannot_carry(spark, sf001):
    from storewatch.operators.render import grid_page_roundtrip
    inputs = Inputs(spark, sf001)
    at = dt.datetime(2026, 2, 2, 8)
    # Made-up rows: a padded store code, and a clean one without a cut-off.
    rows = spark.createDataFrame([(" T1\t", "G1", "MTRAN", at, at, 5, at, "R1"),
                                  ("T2", "G1", "MTRAN", at, at, 5, None, "R1")], schemas.LAG_HISTORY)
    got = {r["cut_off"]: (r["rows"], r["cells_changed"], r["ok"])
           for r in grid_page_roundtrip(rows, inputs.specs).collect()}
    assert got == {at: (1, 1, False), None: (1, 0, True)}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recurrence_model_beats_base_rate_on_held_out_snapshots(spark, scale):
    import os
    from tests.conftest import data_root
    history = Inputs(spark, os.path.join(data_root(), scale)).table("lag_history")
    obs = recurrence.lag_observations(history).where("label is not null").cache()
    early = F.col("seq") <= 0.7 * F.col("last_seq")
    scored = recurrence.score(obs.where(~early), recurrence.fit(obs.where(early))).collect()
    rate = obs.where(early).agg(F.avg("label")).first()[0]
    obs.unpersist()
    assert len(scored) > 50

    def right(chance):
        return sum((chance(r) >= 0.5) == (r["label"] == 1) for r in scored)

    def loss(chance):
        return -sum(math.log(chance(r) if r["label"] == 1 else 1 - chance(r)) for r in scored)

    assert right(lambda r: r["p_next"]) >= right(lambda r: rate)
    assert loss(lambda r: r["p_next"]) < loss(lambda r: rate)


def test_recurrence_scores_current_pairs(spark, sf001):
    out = insights.lag_recurrence_model(spark, sf001)
    staged = (Inputs(spark, sf001).table("lag_staging")
              .selectExpr("region", "upper(trim(feed)) as feed", "store_code")
              .where("true").distinct().count())
    assert out.count() == staged
    assert out.where("p_next < 0 or p_next > 1").count() == 0


def test_anomaly_flags_cover_every_snapshot(spark, sf001):
    out = insights.lag_anomaly_flags(spark, sf001)
    snaps = (Inputs(spark, sf001).table("lag_history").where("cut_off is not null")
             .selectExpr("region", "upper(trim(feed)) as feed", "cut_off").distinct().count())
    assert out.count() == snaps


def test_anomaly_flags_a_made_up_spike(spark):
    import datetime as dt
    from storewatch import schemas
    from storewatch.operators import anomaly
    # Made-up history: five lagging stores per hourly snapshot, then a spike of twenty.
    rows = []
    for h in range(12):
        n = 20 if h == 10 else 5 + (h % 2)
        cut = dt.datetime(2026, 1, 5, 7 + h)
        rows += [(f"T{i:03d}", "G1", " mtran", None, None, 30, cut, "R1") for i in range(n)]
    history = spark.createDataFrame(rows, schemas.LAG_HISTORY)
    out = {r["cut_off"].hour: r for r in anomaly.lag_anomalies(history).collect()}
    assert [h for h, r in out.items() if r["flagged"]] == [17]
    assert out[17]["stores"] == 20 and out[17]["baseline_n"] == 10
    assert not out[7]["flagged"] and out[7]["baseline_n"] == 0


def test_long_chain_of_links_takes_few_rounds(spark, monkeypatch):
    from storewatch.operators import graph

    rounds = []
    counted = graph._small_star
    monkeypatch.setattr(graph, "_small_star", lambda links: rounds.append(1) or counted(links))
    links = spark.range(300).selectExpr("id as a", "id + 1 as b")
    found = {r["node"]: r["component"] for r in graph.connected_components(links).collect()}
    assert found == {i: 0 for i in range(301)}
    assert len(rounds) <= 12
