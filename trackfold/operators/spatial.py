"""Spatial context of runs: map assignment, distances to walls, doors and obstacles, rooms.

Floor plans and alias rules are fixed reference tables (a few hundred rows at most).
They are broadcast only after their row count has been checked against
``BROADCAST_LIMIT``; above it the same joins run as shuffled equi-joins on ``map``.
Points (one or a few per run, or every trajectory sample) never need to move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfold.config import Settings
from trackfold.functions.geometry import on_edge, point_segment_distance, ray_crosses, segments_meet
from trackfold.functions.numeric import hypot, is_finite

K = ["scenario", "run_id"]
PK = ["scenario", "run_id", "kind"]
BROADCAST_LIMIT = 100_000


def small(df: DataFrame, limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Broadcast a reference table when its row count is within ``limit``; else leave it to the planner."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def assign_maps(runs: DataFrame, floor_plans: DataFrame, aliases: DataFrame) -> DataFrame:
    """First map (by ``map_order``) with an alias whose key is in the map name and pattern in the scenario.

    Map and alias pairs form a small fixed table; runs meet it in a broadcast
    condition join and keep the lowest ``map_order`` with ``min_by``.  Unmatched runs
    fall back to the first map.
    """
    maps = floor_plans.select("map", "map_order")
    pairs = maps.join(
        small(aliases.select("map_key", "scenario_pattern")),
        F.instr(F.lower(F.col("map")), F.col("map_key")) > 0,
    ).select("map", "map_order", "scenario_pattern")
    hits = (
        runs.select(*K)
        .join(small(pairs), F.instr(F.lower(F.col("scenario")), F.col("scenario_pattern")) > 0)
        .groupBy(*K)
        .agg(F.min_by("map", "map_order").alias("matched_map"))
    )
    first_map = maps.orderBy("map_order").limit(1).select(F.col("map").alias("first_map"))
    return (
        runs.select(*K)
        .join(hits, K, "left")
        .join(F.broadcast(first_map), how="left")
        .select(
            *K,
            F.coalesce(F.col("matched_map"), F.col("first_map")).alias("map"),
            F.col("matched_map").isNotNull().alias("map_matched"),
        )
    )


def map_summary(floor_plans: DataFrame, spaces: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Corridor width (shorter bounding-box side of the space named ``corridor``) and narrowest door per map.

    A map without spaces gets the default widths.
    """
    xs = F.transform("corners", lambda c: c["x"])
    ys = F.transform("corners", lambda c: c["y"])
    side = F.least(F.array_max(xs) - F.array_min(xs), F.array_max(ys) - F.array_min(ys))
    is_corridor = (F.col("space_name") == "corridor") & F.col("corners").isNotNull()
    agg = spaces.groupBy("map").agg(
        F.min_by(F.when(is_corridor, side), F.when(is_corridor, F.col("space_idx"))).alias("corridor"),
        F.min(F.when(F.col("door_x1").isNotNull() & (F.col("door_width") > 0), F.col("door_width"))).alias("min_door"),
    )
    return floor_plans.select("map").join(agg, "map", "left").select(
        "map",
        F.coalesce(F.col("corridor"), F.lit(settings.default_corridor_width)).alias("corridor_width"),
        F.coalesce(F.col("min_door"), F.lit(settings.default_min_door_width)).alias("min_door_width"),
    )


def probe_points(scenarios: DataFrame, trimmed: DataFrame | None, kinds=("log", "scenario", "goal")) -> DataFrame:
    """Probe points per run and kind.

    ``log``: mean true position over the trimmed samples; ``scenario``: midpoint of
    start and last goal, (0, 0) standing in for a missing goal; ``goal``: the last
    goal, or the ``log`` point without one; ``scenario_goal``: the last goal or (0, 0).
    ``log`` and ``goal`` exist only for runs in ``trimmed``.
    """
    gx = F.coalesce(F.col("goal_x"), F.lit(0.0))
    gy = F.coalesce(F.col("goal_y"), F.lit(0.0))
    sc = scenarios.select(*K, "start_x", "start_y", "goal_x", "goal_y")
    parts = []
    if "scenario" in kinds:
        parts.append(sc.select(*K, F.lit("scenario").alias("kind"), ((F.col("start_x") + gx) / 2).alias("px"),
                               ((F.col("start_y") + gy) / 2).alias("py")))
    if "scenario_goal" in kinds:
        parts.append(sc.select(*K, F.lit("scenario_goal").alias("kind"), gx.alias("px"), gy.alias("py")))
    if trimmed is not None and ("log" in kinds or "goal" in kinds):
        means = trimmed.groupBy(*K).agg(F.avg("gt_x").alias("mx"), F.avg("gt_y").alias("my"))
        both = sc.join(means, K)
        if "log" in kinds:
            parts.append(both.select(*K, F.lit("log").alias("kind"), F.col("mx").alias("px"), F.col("my").alias("py")))
        if "goal" in kinds:
            has_goal = F.col("goal_x").isNotNull()
            parts.append(
                both.select(
                    *K,
                    F.lit("goal").alias("kind"),
                    F.when(has_goal, F.col("goal_x")).otherwise(F.col("mx")).alias("px"),
                    F.when(has_goal, F.coalesce(F.col("goal_y"), F.lit(0.0))).otherwise(F.col("my")).alias("py"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def nearest_wall(points: DataFrame, run_maps: DataFrame, edges: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Least distance from each point to any wall edge of its run's map (doorways count as wall)."""
    pts = points.join(run_maps.select(*K, "map"), K)
    d = pts.join(small(edges), "map").select(
        *PK, point_segment_distance(F.col("px"), F.col("py"), F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")).alias("d")
    )
    best = d.groupBy(*PK).agg(F.min("d").alias("wall_distance"))
    return pts.select(*PK, "px", "py").join(best, PK, "left").select(
        *PK, "px", "py", F.coalesce(F.col("wall_distance"), F.lit(settings.default_wall_distance)).alias("wall_distance")
    )


def nearest_door(points: DataFrame, run_maps: DataFrame, spaces: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Nearest valid door centre, its space (lowest index on ties) and the local door width."""
    doors = spaces.filter(F.col("door_x1").isNotNull()).select("map", "space_idx", "space_name", "door_cx", "door_cy",
                                                               "door_width")
    pts = points.join(run_maps.select(*K, "map"), K)
    d = pts.join(small(doors), "map").select(
        *PK, F.struct(hypot(F.col("px") - F.col("door_cx"), F.col("py") - F.col("door_cy")).alias("d"),
                      F.col("space_idx"), F.col("space_name"), F.col("door_width")).alias("c")
    )
    best = d.groupBy(*PK).agg(F.min("c").alias("c"))
    dist = F.coalesce(F.col("c.d"), F.lit(settings.default_door_distance))
    return pts.select(*PK).join(best, PK, "left").select(
        *PK,
        dist.alias("door_distance"),
        F.col("c.space_name").alias("door_space"),
        F.when(F.col("c.d") < settings.local_door_radius, F.col("c.door_width"))
        .otherwise(F.lit(settings.default_door_width))
        .alias("local_door_width"),
    )


def containing_room(points: DataFrame, run_maps: DataFrame, spaces: DataFrame, edges: DataFrame,
                    settings: Settings = Settings()) -> DataFrame:
    """First valid space (by index) strictly containing each point: ray-crossing parity with an on-edge veto."""
    pts = points.join(run_maps.select(*K, "map"), K)
    tests = pts.join(small(edges), "map").select(
        *PK,
        "space_idx",
        ray_crosses(F.col("px"), F.col("py"), F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")).alias("cross"),
        on_edge(F.col("px"), F.col("py"), F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")).alias("touch"),
    )
    inside = (
        tests.groupBy(*PK, "space_idx")
        .agg(F.count_if("cross").alias("crossings"), F.max("touch").alias("touch"))
        .filter((F.col("crossings") % 2 == 1) & ~F.col("touch"))
    )
    first = inside.groupBy(*PK).agg(F.min("space_idx").alias("space_idx"))
    names = spaces.select("map", "space_idx", F.col("space_name").alias("room"), F.col("area").alias("area"))
    return (
        pts.select(*PK, "map")
        .join(first, PK, "left")
        .join(small(names), ["map", "space_idx"], "left")
        .select(*PK, "room", F.coalesce(F.col("area"), F.lit(settings.default_room_area)).alias("room_area"))
    )


def route_crosses_door(routes: DataFrame, run_maps: DataFrame, spaces: DataFrame) -> DataFrame:
    """Does the closed segment (sx, sy) -> (gx, gy) share a point with any valid door of the run's map."""
    doors = spaces.filter(F.col("door_x1").isNotNull()).select("map", "door_x1", "door_y1", "door_x2", "door_y2")
    r = routes.join(run_maps.select(*K, "map"), K)
    meets = r.join(small(doors), "map").select(
        *K,
        segments_meet(F.col("sx"), F.col("sy"), F.col("gx"), F.col("gy"), F.col("door_x1"), F.col("door_y1"),
                      F.col("door_x2"), F.col("door_y2")).alias("meets"),
    )
    hit = meets.groupBy(*K).agg(F.max("meets").alias("goal_through_door"))
    return r.select(*K).join(hit, K, "left").select(
        *K, F.coalesce(F.col("goal_through_door"), F.lit(False)).alias("goal_through_door")
    )


def nearest_obstacle(points: DataFrame, obstacles: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Distance from each point to the nearest obstacle centre of its run, and that distance / robot radius."""
    d = points.join(obstacles.select(*K, F.col("x").alias("ox"), F.col("y").alias("oy")), K).select(
        *PK, hypot(F.col("px") - F.col("ox"), F.col("py") - F.col("oy")).alias("d")
    )
    best = d.groupBy(*PK).agg(F.min("d").alias("d"))
    far = settings.default_obstacle_distance
    return points.select(*PK).join(best, PK, "left").select(
        *PK,
        F.coalesce(F.col("d"), F.lit(far)).alias("obstacle_distance"),
        F.coalesce(F.col("d") / F.lit(settings.robot_radius), F.lit(far)).alias("obstacle_clearance_ratio"),
    )


def cells(points: DataFrame, sizes: tuple[float, ...], prefix: str) -> DataFrame:
    """The occupied cells of each run's points (px, py): one row per finest cell with its extent.

    Columns ``<prefix>0``, ``<prefix>1``, ... number the enclosing cells, one per size, from large to small.
    """
    inside = [F.struct(F.floor(F.col("px") / s), F.floor(F.col("py") / s)).alias(f"{prefix}{k}") for k, s in enumerate(sizes)]
    return points.groupBy(*K, *inside).agg(*[f(c).alias(f"{prefix}_{f.__name__}_{c}") for f in (F.min, F.max) for c in ("px", "py")])


def nearest_cells(a: DataFrame, b: DataFrame, sizes: tuple[float, ...]) -> DataFrame:
    """Pairs of finest cells of ``a`` and ``b`` that may hold a run's closest two points.

    Pairs of large cells are ruled out first: a pair goes if its least possible distance
    exceeds the greatest possible one of another pair of the run.  Only cells inside the
    remaining pairs are paired next.
    """
    pairs = None
    for k in range(len(sizes)):
        sides = []
        for df, n in ((a, "a"), (b, "b")):
            extent = [f(f"{n}_{f.__name__}_{c}").alias(f"{n}_{f.__name__}_{c}") for f in (F.min, F.max) for c in ("px", "py")]
            sides.append(df.groupBy(*K, *[f"{n}{i}" for i in range(max(0, k - 1), k + 1)]).agg(*extent))
        if pairs is None:
            found = sides[0].join(sides[1], K)
        else:
            found = pairs.join(sides[0], [*K, f"a{k - 1}"]).join(sides[1], [*K, f"b{k - 1}"])

        def apart(c: str):
            return F.greatest(F.lit(0.0), F.col(f"a_min_{c}") - F.col(f"b_max_{c}"), F.col(f"b_min_{c}") - F.col(f"a_max_{c}"))

        def across(c: str):
            return F.greatest(F.col(f"a_max_{c}") - F.col(f"b_min_{c}"), F.col(f"b_max_{c}") - F.col(f"a_min_{c}"))

        found = found.select(*K, f"a{k}", f"b{k}", hypot(apart("px"), apart("py")).alias("least"),
                             hypot(across("px"), across("py")).alias("most"))
        bound = found.groupBy(*K).agg((F.min("most") * (1 + 1e-9)).alias("bound"))  # a margin for rounding
        pairs = found.join(bound, K).filter("least <= bound").select(*K, f"a{k}", f"b{k}")
    return pairs


def passes_near_obstacle(trimmed: DataFrame, obstacles: DataFrame, d: float = 0.5,
                         sizes: tuple[float, ...] = (8.0, 1.0)) -> DataFrame:
    """Runs whose true trajectory came within ``d`` of an obstacle centre, and the closest approach.

    Samples meet only the obstacles of cells that may hold the closest pair, found on grids
    of ``sizes`` metres, so a long run among many obstacles makes no table of all pairs.  A run
    whose obstacles all lie at infinite or undefined places gets that as its distance.
    """
    path = trimmed.select(*K, F.col("gt_x").alias("px"), F.col("gt_y").alias("py"))
    centres = obstacles.select(*K, F.col("x").alias("px"), F.col("y").alias("py"))
    known = is_finite(F.col("px")) & is_finite(F.col("py"))
    finest = len(sizes) - 1
    pairs = nearest_cells(cells(path.filter(known), sizes, "a"), cells(centres.filter(known), sizes, "b"), sizes)

    def inside(points: DataFrame, n: str) -> DataFrame:
        cell = F.struct(*[F.floor(F.col(c) / sizes[-1]) for c in ("px", "py")])
        return points.filter(known).select(*K, cell.alias(f"{n}{finest}"), F.col("px").alias(f"{n}x"), F.col("py").alias(f"{n}y"))

    dist = pairs.join(inside(centres, "b"), [*K, f"b{finest}"]).join(inside(path, "a"), [*K, f"a{finest}"])
    closest = dist.groupBy(*K).agg(F.min(hypot(F.col("ax") - F.col("bx"), F.col("ay") - F.col("by"))).alias("closest"))
    odd = centres.groupBy(*K).agg(F.min(F.when(~known, F.abs("px") + F.abs("py"))).alias("odd"))
    best = path.select(*K).distinct().join(odd, K).join(closest, K, "left").select(
        *K, F.coalesce("closest", "odd").alias("min_distance"))
    return best.select(*K, (F.col("min_distance") < d).alias("passes_near"), "min_distance")


def context_features(run_rows: DataFrame, probe: str, goal: str, measures: DataFrame, run_maps: DataFrame,
                     summary: DataFrame, scenarios: DataFrame, obstacle_counts: DataFrame, crossings: DataFrame,
                     settings: Settings = Settings()) -> DataFrame:
    """The 27 context features of each run from its probe and goal point measures.

    ``measures`` holds one row per run and point kind with every distance; the probe
    and goal rows are picked by kind with conditional aggregation (one pivot, no
    self-join).
    """
    f = settings.footprint
    pick = measures.filter(F.col("kind").isin(probe, goal)).groupBy(*K).agg(
        F.max(F.when(F.col("kind") == probe, F.col("wall_distance"))).alias("min_wall_distance"),
        F.max(F.when(F.col("kind") == probe, F.col("door_distance"))).alias("min_door_distance"),
        F.max(F.when(F.col("kind") == probe, F.col("local_door_width"))).alias("door_width"),
        F.max(F.when(F.col("kind") == probe, F.col("room_area"))).alias("room_area"),
        F.max(F.when(F.col("kind") == probe, F.col("room"))).alias("room"),
        F.max(F.when(F.col("kind") == probe, F.col("obstacle_distance"))).alias("min_obstacle_distance"),
        F.max(F.when(F.col("kind") == probe, F.col("obstacle_clearance_ratio"))).alias("obstacle_clearance_ratio"),
        F.max(F.when(F.col("kind") == goal, F.col("wall_distance"))).alias("goal_wall_distance"),
    )
    df = (
        run_rows.select(*K)
        .join(pick, K)
        .join(run_maps.select(*K, "map"), K, "left")
        .join(F.broadcast(summary), "map", "left")
        .join(scenarios.select(*K, F.col("noise").alias("noise_level")), K, "left")
        .join(obstacle_counts, K, "left")
        .join(crossings, K, "left")
    )
    wall = F.col("min_wall_distance")
    return df.select(
        *K,
        "min_wall_distance",
        "min_door_distance",
        "door_width",
        F.coalesce(F.col("corridor_width"), F.lit(settings.default_corridor_width)).alias("corridor_width"),
        "room_area",
        (wall / F.lit(settings.robot_radius)).alias("clearance_ratio"),
        "goal_wall_distance",
        "noise_level",
        "min_obstacle_distance",
        "obstacle_clearance_ratio",
        F.coalesce(F.col("num_obstacles"), F.lit(0)).cast("double").alias("num_obstacles"),
        F.coalesce(F.col("total_obstacle_area"), F.lit(0.0)).alias("total_obstacle_area"),
        (wall < 1.5 * f).alias("near_wall"),
        (F.col("min_door_distance") < settings.door_near).alias("at_door"),
        (F.col("door_width") < 1.8 * f).alias("door_too_narrow"),
        (F.coalesce(F.col("corridor_width"), F.lit(settings.default_corridor_width)) < 3 * f).alias("in_narrow_corridor"),
        (F.col("room").isNotNull() & (F.col("room_area") < settings.small_room_area)).alias("in_small_room"),
        (wall < 1.2 * f).alias("tight_clearance"),
        F.coalesce(F.col("room") == "corridor", F.lit(False)).alias("in_corridor"),
        (F.col("goal_wall_distance") < f).alias("goal_near_wall"),
        F.coalesce(F.col("goal_through_door"), F.lit(False)).alias("goal_through_door"),
        (F.col("goal_wall_distance") < 1.5 * f).alias("waypoint_in_tight_space"),
        F.coalesce(F.col("noise_level") > settings.high_noise, F.lit(False)).alias("high_noise"),
        (F.coalesce(F.col("min_door_width"), F.lit(settings.default_min_door_width)) < 1.8 * f).alias("min_door_narrow"),
        (F.col("min_obstacle_distance") < settings.near_obstacle).alias("near_static_obstacle"),
        (F.col("min_obstacle_distance") < 1.5 * f).alias("tight_obstacle_clearance"),
        (F.coalesce(F.col("num_obstacles"), F.lit(0)) > 0).alias("has_static_obstacles"),
    )
