"""Geometry joins against brute-force Python on made-up floor plans and points."""

from __future__ import annotations

import math
import random

from trackfold.operators import spatial
from trackfold.plans.fleet import Fleet
from trackfold.sources.floor_plans import floor_plan_edges, read_floor_plans

K = ["scenario", "run_id"]


def _seg_dist(px, py, x1, y1, x2, y2):
    dx, dy = x2 - x1, y2 - y1
    l2 = dx * dx + dy * dy
    t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((px - x1) * dx + (py - y1) * dy) / l2))
    return math.hypot(px - (x1 + t * dx), py - (y1 + t * dy))


def _inside(px, py, ring):
    n = len(ring)
    for i in range(n):
        (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
        if _seg_dist(px, py, x1, y1, x2, y2) == 0:
            return False
    c = False
    for i in range(n):
        (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
        if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
            c = not c
    return c


# Made-up floor plan: a corridor, two rooms (one overlapping the corridor), a triangle, a degenerate space.
SPACES = [
    ("corridor", [[-1.0, 5.0], [1.0, 5.0], [1.0, -5.0], [-1.0, -5.0]], None),
    ("1.01", [[1.0, 5.0], [4.0, 5.0], [4.0, 1.0], [1.0, 1.0]], [[1.0, 2.0], [1.0, 3.0]]),
    ("1.02", [[0.5, 1.0], [4.0, 1.0], [4.0, -3.0], [0.5, -3.0]], [[1.0, -1.0], [1.0, 0.2]]),
    ("tri", [[-4.0, -4.0], [-1.0, -4.0], [-2.5, -1.0]], [[-2.0, -4.0]]),
    ("line", [[5.0, 5.0], [6.0, 6.0]], [[5.0, 5.0], [5.0, 6.0]]),
]


def _plans(spark):
    rows = [("m", 0, "plans.json", [(n, c, d) for n, c, d in SPACES])]
    return spark.createDataFrame(
        rows, "map string, map_order int, source_file string, "
              "spaces array<struct<space_name:string,corners:array<array<double>>,door:array<array<double>>>>")


def test_wall_room_door_against_brute_force(spark):
    plans = _plans(spark)
    spaces = read_floor_plans(plans)
    edges = floor_plan_edges(spaces)
    rng = random.Random(11)
    pts = [(f"p{i}", i, "log", rng.uniform(-5, 6), rng.uniform(-6, 6)) for i in range(150)]
    pts += [("edge", 0, "log", 1.0, 4.0), ("corner", 0, "log", 4.0, 5.0)]
    points = spark.createDataFrame(pts, "scenario string, run_id int, kind string, px double, py double")
    run_maps = points.select(*K).distinct().selectExpr("*", "'m' AS map", "true AS map_matched")
    walls = {(r["scenario"], r["run_id"]): r["wall_distance"]
             for r in spatial.nearest_wall(points, run_maps, edges).collect()}
    rooms = {(r["scenario"], r["run_id"]): r["room"]
             for r in spatial.containing_room(points, run_maps, spaces, edges).collect()}
    doors = {(r["scenario"], r["run_id"]): (r["door_distance"], r["door_space"])
             for r in spatial.nearest_door(points, run_maps, spaces).collect()}
    rings = [(n, c) for n, c, _ in SPACES if len(c) >= 3]
    valid_doors = [(n, d) for n, _, d in SPACES if d is not None and len(d) == 2]
    for s, i, _, px, py in pts:
        best = min(_seg_dist(px, py, *c[j], *c[(j + 1) % len(c)]) for _, c in rings for j in range(len(c)))
        assert math.isclose(walls[(s, i)], best, abs_tol=1e-9)
        room = next((n for n, c in rings if _inside(px, py, c)), None)
        assert rooms[(s, i)] == room, (s, px, py)
        dd = [(math.hypot(px - (d[0][0] + d[1][0]) / 2, py - (d[0][1] + d[1][1]) / 2), n) for n, d in valid_doors]
        dist, name = min(dd, key=lambda x: x[0])
        assert math.isclose(doors[(s, i)][0], dist, abs_tol=1e-9) and doors[(s, i)][1] == name


def test_route_crosses_door_touching_counts(spark):
    spaces = read_floor_plans(_plans(spark))
    routes = spark.createDataFrame(
        [("through", 1, 0.0, 2.5, 3.0, 2.5), ("touch_end", 1, 0.0, 2.0, 1.0, 2.0), ("miss", 1, -3.0, 0.0, -2.0, 0.0),
         ("collinear", 1, 1.0, 1.5, 1.0, 2.5)],
        "scenario string, run_id int, sx double, sy double, gx double, gy double")
    run_maps = routes.select(*K).selectExpr("*", "'m' AS map")
    got = {r["scenario"]: r["goal_through_door"] for r in spatial.route_crosses_door(routes, run_maps, spaces).collect()}
    assert got == {"through": True, "touch_end": True, "miss": False, "collinear": True}


def test_floor_plan_validity_and_area(spark):
    got = {r["space_name"]: r for r in read_floor_plans(_plans(spark)).collect()}
    assert got["line"]["corners"] is None and got["line"]["area"] is None
    assert got["tri"]["door_x1"] is None and got["tri"]["door_width"] == 0.0
    assert math.isclose(got["tri"]["area"], 4.5)
    assert math.isclose(got["1.01"]["door_width"], 1.0) and math.isclose(got["1.01"]["door_cy"], 2.5)


def test_context_features_join_few_tables_in_one_stage(spark):
    """The sort buffers of all joins between two staged tables lie in one task's memory."""
    run = "/data/nav_runs/hall/1"
    config = "test_scenario: {start_pose: {position: {y: 2.5}}, goal_poses: [{position: {x: 3.0, y: 2.5}}]}"
    fleet = Fleet(spark, None, tables={
        "run_files": spark.createDataFrame([(f"{run}/scenario.config", 70)], "path string, size_bytes long"),
        "scenario_configs": spark.createDataFrame([(f"{run}/scenario.config", config)], "path string, text string"),
        "floor_plans": _plans(spark),
        "map_aliases": spark.createDataFrame([("m", "hall", 0)], "map_key string, scenario_pattern string, alias_order int"),
    })
    joins, stage = [], fleet._stage

    def counted(df):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return stage(df)

    fleet._stage = counted
    row = fleet.scenario_features.first()
    assert (row["goal_through_door"], row["has_static_obstacles"], row["in_corridor"]) == (True, False, False)
    assert max(joins) <= 8, joins
