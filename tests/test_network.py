"""Supply during outages and critical lines against plain graph searches.  The small grids are made up."""

import random
from collections import Counter, defaultdict

import pytest

from gridwise.operators import graph
from gridwise.operators.network import critical_lines, outage_supply_loss
from gridwise.sources.tables import TABLE_SCHEMAS, load_table


def search(starts, ways):
    seen, todo = set(starts), list(starts)
    while todo:
        for q in ways[todo.pop()]:
            if q not in seen:
                seen.add(q)
                todo.append(q)
    return seen


def plain_losses(sets, plants, edges):
    edges = list({e[0]: e for e in edges}.values())
    found = set()
    for outage, grid in {(o, g) for o, g, *_ in sets}:
        off = {p for o, _, p, _ in sets if o == outage}

        def supplied(off):
            dead = {(p[4], p[5]) for p in plants if p[1] == grid and p[0] in off}
            ways = defaultdict(set)
            for _, g, kind, _, a, b, c, d in edges:
                if g == grid and (a, b) not in dead and (kind == "feeder" or (c, d) not in dead):
                    ways[a, b].add((c, d))
                    if kind == "line":
                        ways[c, d].add((a, b))
            return search([(p[4], p[5]) for p in plants if p[1] == grid and p[0] not in off and None not in p[4:6]], ways)

        points = {q for e in edges if e[1] == grid for q in (e[4:6], e[6:8])}
        found |= {(outage, grid, *q) for q in points & (supplied(set()) - supplied(off))}
    return found


def plain_critical(edges, plants):
    lines = [e for e in {e[0]: e for e in edges}.values() if e[2] == "line"]
    capacity = Counter()
    for p in plants:
        if None not in p[4:6]:
            capacity[p[1], p[4], p[5]] += p[3]
    found = {}
    for grid in {e[1] for e in lines}:
        own = [e for e in lines if e[1] == grid]
        for gone in own:
            ways = defaultdict(set)
            for e in own:
                if e is not gone:
                    ways[e[4:6]].add(e[6:8])
                    ways[e[6:8]].add(e[4:6])
            one, other = search([gone[4:6]], ways), search([gone[6:8]], ways)
            if gone[6:8] not in one:
                found[gone[0]] = (grid, min(len(one), len(other)), min(sum(capacity[grid, *q] for q in side) for side in (one, other)))
    return found


def _made_up():
    rnd = random.Random(12)
    plants, edges, sets = [], [], []
    for grid in (1, 2, 3):
        spots = [(float(k), 0.5) for k in range(14)]
        plants += [(grid * 100 + k, grid, "p", 1.5 + k, *rnd.choice([*spots[:9], (None, 1.0)]), None) for k in range(6)]
        for k in range(22):
            edges.append((grid * 1000 + k, grid, rnd.choice(["line", "line", "feeder"]), None, *rnd.choice(spots), *rnd.choice(spots)))
        sets += [(grid * 10 + o, grid, grid * 100 + rnd.randrange(7), "x") for o in range(5) for _ in range(2)]
    edges += edges[:5] + [(9000 + k, 9, "line", None, float(k), 0.0, float(k + 1), 0.0) for k in range(40)]
    return plants, edges, sets + sets[:3]


def _check(spark, plants, edges, sets):
    tables = {name: spark.createDataFrame(rows, TABLE_SCHEMAS[name]) for name, rows in
              (("plants", plants), ("grid_edges", edges), ("outage_sets", sets))}
    lost = outage_supply_loss(tables["outage_sets"], tables["plants"], tables["grid_edges"]).collect()
    assert len(lost) == len(set(lost)) and {tuple(r) for r in lost} == plain_losses(sets, plants, edges)
    critical = critical_lines(tables["grid_edges"], tables["plants"]).collect()
    want = plain_critical(edges, plants)
    assert {r.edge_id: (r.grid_id, r.n_points, pytest.approx(r.stranded_mw)) for r in critical} == want and len(critical) == len(want)


def test_made_up_grids(spark):
    _check(spark, *_made_up())


def test_odd_tables(spark, data_root):
    _check(spark, *[[tuple(r) for r in load_table(spark, f"{data_root}/odd", name).collect()] for name in
                    ("plants", "grid_edges", "outage_sets")])


def test_empty_tables(spark):
    plants, edges, sets = (spark.createDataFrame([], TABLE_SCHEMAS[n]) for n in ("plants", "grid_edges", "outage_sets"))
    assert outage_supply_loss(sets, plants, edges).count() == 0 and critical_lines(edges, plants).count() == 0


def test_outages_do_not_copy_their_grid(spark, tmp_path):
    """200 outages in a made-up grid of 2,001 points store far less than the 400,000 pairs of them."""
    plants = [(k, 1, "p", 1.0, float(k), 1.0, None) for k in range(200)]
    edges = [(k, 1, "line", None, float(k), 1.0, -1.0, 0.0) for k in range(2000)]
    edges += [(5000 + k, 1, "feeder", None, float(k), 1.0, float(k), 2.0) for k in range(200)]
    sets = [(k, 1, k, "x") for k in range(200)]
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    try:
        lost = outage_supply_loss(*[spark.createDataFrame(rows, TABLE_SCHEMAS[name]) for name, rows in
                                    (("outage_sets", sets), ("plants", plants), ("grid_edges", edges))]).collect()
    finally:
        spark.sparkContext.setCheckpointDir(before or str(tmp_path))
    assert {tuple(r) for r in lost} == {(k, 1, float(k), float(y)) for k in range(200) for y in (1, 2)} and len(lost) == 400
    assert sum(f.stat().st_size for f in tmp_path.rglob("part-*")) < 4_000_000


def test_rounds_over_links_send_no_table_through_the_driver(spark, monkeypatch):
    plans, settle = [], graph.settle
    monkeypatch.setattr(graph, "settle", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or settle(df))
    graph.spanning_forest(spark.range(5).selectExpr("id link", "id a", "id + 1 b"))
    assert len(plans) > 3 and not any("Broadcast" in plan for plan in plans)
