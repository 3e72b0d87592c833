"""Floor plans: one row per space with polygon and door, and the wall edges of each polygon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfold.functions.numeric import hypot


def read_floor_plans(floor_plans: DataFrame) -> DataFrame:
    """Flatten maps into spaces: valid polygon (3+ corners), valid door (2 points), width, centre, area."""
    spaces = floor_plans.select("map", "map_order", F.posexplode("spaces").alias("space_idx", "s"))
    corners = F.transform(
        F.col("s.corners"),
        lambda c: F.struct(F.try_element_at(c, F.lit(1)).alias("x"), F.try_element_at(c, F.lit(2)).alias("y")),
    )
    valid_poly = F.coalesce(F.size("s.corners") >= 3, F.lit(False))
    valid_door = F.coalesce(F.size("s.door") == 2, F.lit(False))
    door = F.col("s.door")
    df = spaces.select(
        "map",
        "map_order",
        F.col("space_idx").cast("int").alias("space_idx"),
        F.col("s.space_name").alias("space_name"),
        F.when(valid_poly, corners).alias("corners"),
        F.when(valid_door, F.try_element_at(F.try_element_at(door, F.lit(1)), F.lit(1))).alias("door_x1"),
        F.when(valid_door, F.try_element_at(F.try_element_at(door, F.lit(1)), F.lit(2))).alias("door_y1"),
        F.when(valid_door, F.try_element_at(F.try_element_at(door, F.lit(2)), F.lit(1))).alias("door_x2"),
        F.when(valid_door, F.try_element_at(F.try_element_at(door, F.lit(2)), F.lit(2))).alias("door_y2"),
    )
    n = F.size("corners")
    shoelace = F.aggregate(
        F.sequence(F.lit(0), n - 1),
        F.lit(0.0),
        lambda acc, i: acc
        + F.element_at("corners", i + 1)["x"] * F.element_at("corners", ((i + 1) % n) + 1)["y"]
        - F.element_at("corners", ((i + 1) % n) + 1)["x"] * F.element_at("corners", i + 1)["y"],
    )
    return df.select(
        "*",
        F.when(F.col("door_x1").isNotNull(), hypot(F.col("door_x2") - F.col("door_x1"), F.col("door_y2") - F.col("door_y1")))
        .otherwise(F.lit(0.0))
        .alias("door_width"),
        ((F.col("door_x1") + F.col("door_x2")) / 2).alias("door_cx"),
        ((F.col("door_y1") + F.col("door_y2")) / 2).alias("door_cy"),
        F.when(F.col("corners").isNotNull(), F.abs(shoelace) / 2).alias("area"),
    )


def floor_plan_edges(spaces: DataFrame) -> DataFrame:
    """Every wall edge of every valid polygon, the ring closed from the last corner to the first."""
    df = spaces.filter(F.col("corners").isNotNull()).select("map", "space_idx", "corners")
    n = F.size("corners")
    df = df.select("map", "space_idx", "corners", F.explode(F.sequence(F.lit(0), n - 1)).alias("edge_idx"))
    n = F.size("corners")
    a = F.element_at("corners", F.col("edge_idx") + 1)
    b = F.element_at("corners", ((F.col("edge_idx") + 1) % n) + 1)
    return df.select(
        "map",
        "space_idx",
        F.col("edge_idx").cast("int").alias("edge_idx"),
        a["x"].alias("x1"),
        a["y"].alias("y1"),
        b["x"].alias("x2"),
        b["y"].alias("y2"),
    )
