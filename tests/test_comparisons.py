"""Fleet comparison, failure reasons, closest approach and joins of very long runs, against plain Python."""

from __future__ import annotations

import math
import random
from statistics import NormalDist, median

import pytest
from pyspark.sql import functions as F

from trackfold.functions.joins import spread_join
from trackfold.operators import causes, compare, prepare, spatial

K = ["scenario", "run_id"]


def test_fleet_comparison_equals_pairwise_counts(spark):
    rng = random.Random(3)
    # Made-up runs: "door" has moved in metric m, "hall" has only ties, "old only" has no counterpart.
    old = [("door", rng.gauss(0, 1), float(rng.randrange(4))) for _ in range(40)] + [("hall", 1.0, None)] * 3
    new = [("door", rng.gauss(2, 1), float(rng.randrange(4))) for _ in range(31)] + [("hall", 1.0, 2.0)] * 2
    tables = [spark.createDataFrame(rows, "category string, m double, k double")
              for rows in (old + [("old only", 1.0, 1.0)], new)]
    got = {(r["category"], r["metric"]): r for r in compare.compare_fleets(*tables, metrics=["m", "k"]).collect()}
    assert set(got) == {(c, m) for c in ("door", "hall") for m in ("m", "k")}
    tests = {}
    for (category, metric), row in got.items():
        a, b = ([r[1 + "mk".index(metric)] for r in rows if r[0] == category] for rows in (old, new))
        a, b = ([x for x in side if x is not None] for side in (a, b))
        assert (row["n_old"], row["n_new"]) == (len(a), len(b))
        assert (row["median_old"], row["median_new"]) == pytest.approx((median(a) if a else None, median(b)))
        higher = sum((y > x) + (y == x) / 2 for x in a for y in b)
        both, pairs = a + b, len(a) * len(b)
        spread = pairs / 12 * (len(both) + 1 - sum(both.count(x) ** 2 - 1 for x in both) / (len(both) * (len(both) - 1)))
        if not pairs or spread < 1e-9:
            assert row["z"] is None and not row["significant"]
            continue
        assert row["share_higher"] == pytest.approx(higher / pairs)
        assert row["z"] == pytest.approx((higher - pairs / 2) / math.sqrt(spread))
        tests[category, metric] = 2 * NormalDist().cdf(-abs(row["z"]))
    assert tests["door", "m"] < 0.001 and got["door", "m"]["significant"] and got["door", "m"]["z"] > 0
    assert got["door", "k"]["significant"] == (tests["door", "k"] < 0.05)
    swapped = {(r["category"], r["metric"]): r["z"] for r in compare.compare_fleets(*tables[::-1], metrics=["m", "k"]).collect()}
    assert swapped["door", "m"] == pytest.approx(-got["door", "m"]["z"])


def test_failure_reasons(spark):
    outcomes = spark.createDataFrame([("s", n, "failure") for n in range(6)] + [("s", 9, "success")],
                                     "scenario string, run_id int, outcome string")
    episodes = spark.createDataFrame(
        [("s", 0, "stuck", 5.0), ("s", 0, "stuck", 3.0), ("s", 0, "position_error_spike", 3.0),
         ("s", 1, "position_error_spike", 4.0), ("s", 2, "stuck", 8.0), ("s", 9, "stuck", 1.0)],
        "scenario string, run_id int, kind string, start_t double")
    plan = "nav2_compute_path_to_pose"
    events = [(1, 1, 9.0, plan, "FAILURE"), (2, 1, 1.0, plan, "FAILURE"), (2, 2, 2.0, plan, "SUCCESS"),
              (2, 3, None, plan, "FAILURE"), (2, 4, 7.0, plan, "FAILURE"), (2, 5, 6.5, "spin", "SUCCESS"),
              (3, 1, 1.0, plan, "FAILURE"), (3, 2, 2.0, plan, None), (4, 1, 1.0, "Compute_Path", "FAILURE"),
              (5, 1, None, plan, "FAILURE")]
    behaviors = spark.createDataFrame([("s", *e) for e in events], "scenario string, run_id int, seq long, t double, "
                                                                   "behavior_name string, status_name string")
    got = {r["run_id"]: tuple(r)[2:] for r in causes.classify_failures(outcomes, episodes, behaviors).collect()}
    assert got == {0: (3.0, 3.0, None, "stuck"), 1: (None, 4.0, 9.0, "localization_divergence"),
                   2: (8.0, None, 7.0, "planning_failure"), 3: (None, None, None, "unexplained"),
                   4: (None, None, None, "unexplained"), 5: (None, None, None, "unexplained")}


def test_closest_approach_equals_all_pairs(spark):
    rng = random.Random(8)
    path = [(f"s{n}", n, rng.uniform(-20, 20), rng.uniform(-9, 9)) for n in range(6) for _ in range(40)]
    things = [(f"s{n}", n, rng.uniform(-40, 90), rng.uniform(-30, 30)) for n in range(5) for _ in range(1 + 12 * n)]
    things += [("s1", 1, math.nan, 0.0), ("s5", 5, math.inf, 0.0), ("away", 1, 0.0, 0.0)]
    got = {r["run_id"]: r for r in spatial.passes_near_obstacle(
        spark.createDataFrame(path, "scenario string, run_id int, gt_x double, gt_y double"),
        spark.createDataFrame(things, "scenario string, run_id int, x double, y double"), 1.0).collect()}
    assert set(got) == set(range(6)) and got[5]["min_distance"] == math.inf
    for n in range(5):
        best = min(math.hypot(p[2] - o[2], p[3] - o[3]) for p in path for o in things
                   if p[1] == o[1] == n and o[0] != "away" and math.isfinite(o[2]))
        assert got[n]["min_distance"] == pytest.approx(best) and got[n]["passes_near"] == (best < 1.0)


def test_many_obstacles_make_no_table_of_all_pairs(spark):
    points = spark.range(10_000).selectExpr("'s' scenario", "1 run_id", "id % 100 * 0.5 px", "id div 100 * 0.5 py")
    sizes = (8.0, 1.0)
    away = points.withColumn("px", F.col("px") + 60.3)
    pairs = spatial.nearest_cells(spatial.cells(points, sizes, "a"), spatial.cells(away, sizes, "b"), sizes)
    assert 0 < pairs.count() < 2_500  # less than one for each cell, of 2,500 x 2,500 pairs


def test_rows_of_one_long_run_are_joined_in_many_tasks(spark):
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    old = {k: spark.conf.get(k) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        rows = spark.range(5000).selectExpr("'s' scenario", "cast(id = 0 as int) run_id", "cast(id as double) t")
        runs = spark.createDataFrame([("s", 0, "x")], "scenario string, run_id int, name string")
        got = spread_join(rows, runs, K, F.col("t"))
        assert got.columns == ["scenario", "run_id", "t", "name"] and got.count() == 4999
        assert got.select(F.spark_partition_id()).distinct().count() > 1
        assert spread_join(rows, runs, K, F.col("t"), "left_semi").count() == 4999
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_median_above_a_limit_equals_the_median(spark):
    groups = [[], [1.0], [3.0], [1.0, 3.0], [1.0, 2.5], [1.9, 2.0], [2.0, 2.0, 9.0], [0.0, 2.1, 9.0], [None, 4.0], [None],
              [1.0, 1.0, 2.9, 3.0], [-9.0, 1.5, 2.6, 3.0]]
    rows = [(n, v) for n, values in enumerate(groups) for v in values]
    got = {r[0]: r[1] for r in spark.createDataFrame(rows, "g int, v double").groupBy("g").agg(
        prepare.median_above(F.col("v"), 2.0)).collect()}
    known = [[v for v in values if v is not None] for values in groups]
    assert got == {n: bool(known[n]) and median(known[n]) > 2.0 for n, values in enumerate(groups) if values}
