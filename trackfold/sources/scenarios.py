"""Scenario configs: YAML parsed on the executors, then typed with Spark expressions.

Each ``scenario.config`` is a small YAML document.  Its parse is the only per-row
Python in this module: ``mapInPandas`` runs PyYAML over Arrow batches of config
texts and emits typed fields; obstacle size arguments are split and validated with
Spark expressions afterwards.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackfold.sources.localizer import NUMBER_TOKEN
from trackfold.sources.runs import run_file_rows

POSE = T.StructType([T.StructField(n, T.DoubleType()) for n in ("x", "y", "yaw")])
OBJECT = T.StructType(
    [
        T.StructField("obstacle_idx", T.IntegerType()),
        T.StructField("entity_name", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("yaw", T.DoubleType()),
        T.StructField("xacro", T.StringType()),
        T.StructField("pose_ok", T.BooleanType()),
    ]
)
PARSED = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("parsed", T.BooleanType()),
        T.StructField("error", T.StringType()),
        T.StructField("start_x", T.DoubleType()),
        T.StructField("start_y", T.DoubleType()),
        T.StructField("start_yaw", T.DoubleType()),
        T.StructField("goals", T.ArrayType(POSE)),
        T.StructField("noise", T.DoubleType()),
        T.StructField("drop_pct", T.DoubleType()),
        T.StructField("map_file", T.StringType()),
        T.StructField("objects", T.ArrayType(OBJECT)),
    ]
)


class ConfigError(ValueError):
    pass


def _number(value, default: float) -> float:
    """Python ``float()`` semantics for a present value; missing gives the default."""
    if value is None:
        raise ConfigError("null where a number is expected")
    try:
        return float(value)
    except (TypeError, ValueError) as exc:
        raise ConfigError(f"not a number: {value!r}") from exc


def _mapping(value) -> dict:
    if value is None:
        return {}
    if not isinstance(value, dict):
        raise ConfigError("expected a mapping")
    return value


def _pose(value) -> dict:
    pose = _mapping(value)
    pos = _mapping(pose.get("position"))
    ori = _mapping(pose.get("orientation"))
    return {
        "x": _number(pos["x"], 0.0) if "x" in pos else 0.0,
        "y": _number(pos["y"], 0.0) if "y" in pos else 0.0,
        "yaw": _number(ori["yaw"], 0.0) if "yaw" in ori else 0.0,
    }


def _objects(value) -> list:
    out = []
    if not isinstance(value, list):
        return out
    for idx, obj in enumerate(value):
        row = {"obstacle_idx": idx, "entity_name": "unknown", "x": 0.0, "y": 0.0, "yaw": 0.0,
               "xacro": "", "pose_ok": True}
        try:
            obj = _mapping(obj)
            name = obj.get("entity_name")
            row["entity_name"] = "unknown" if name is None else str(name)
            pose = _mapping(obj.get("spawn_pose"))
            pos = _mapping(pose.get("position"))
            ori = _mapping(pose.get("orientation"))
            row["x"] = float(pos.get("x", 0))
            row["y"] = float(pos.get("y", 0))
            float(pos.get("z", 0))
            row["yaw"] = float(ori.get("yaw", 0))
            xacro = obj.get("xacro_arguments", "")
            if xacro is None:
                xacro = ""
            if not isinstance(xacro, str):
                raise ConfigError("size arguments are not text")
            row["xacro"] = xacro
        except (ConfigError, TypeError, ValueError, AttributeError):
            row["pose_ok"] = False
        out.append(row)
    return out


def parse_config_text(text):
    """Parse one config text into the typed fields of :data:`PARSED` (``path`` excluded)."""
    import yaml

    try:
        if text is None or text.strip() == "":
            raise ConfigError("empty file")
        doc = yaml.safe_load(text)
        if not isinstance(doc, dict):
            raise ConfigError("not a YAML mapping")
        ts = _mapping(doc.get("test_scenario"))
        start = _pose(ts.get("start_pose"))
        goals_raw = ts.get("goal_poses")
        if goals_raw is None:
            goals_raw = []
        if not isinstance(goals_raw, list):
            raise ConfigError("goal_poses is not a list")
        goals = [_pose(g) for g in goals_raw]
        noise = _number(ts["laserscan_gaussian_noise_std_deviation"], 0.02) if (
            "laserscan_gaussian_noise_std_deviation" in ts) else 0.02
        drop = _number(ts["laserscan_random_drop_percentage"], 0.0) if (
            "laserscan_random_drop_percentage" in ts) else 0.0
        map_file = ts.get("map_file", "")
        map_file = "" if map_file is None else str(map_file)
        return {
            "parsed": True, "error": None, "start_x": start["x"], "start_y": start["y"],
            "start_yaw": start["yaw"], "goals": goals, "noise": noise, "drop_pct": drop,
            "map_file": map_file, "objects": _objects(ts.get("static_objects")),
        }
    except Exception as exc:  # any YAML or shape error makes the whole file fail
        return {"parsed": False, "error": f"{type(exc).__name__}: {exc}", "start_x": None, "start_y": None,
                "start_yaw": None, "goals": None, "noise": None, "drop_pct": None, "map_file": None,
                "objects": None}


def _parse_batches(batches):
    import pandas as pd

    for pdf in batches:
        rows = []
        for path, text in zip(pdf["path"], pdf["text"]):
            row = parse_config_text(text)
            row["path"] = path
            rows.append(row)
        yield pd.DataFrame(rows, columns=[f.name for f in PARSED.fields])


def parse_configs(configs_raw: DataFrame, root: str) -> DataFrame:
    """Every run config with its parse result, keyed by run.

    The texts are dealt out first: they are so short that one task would read, and parse, all of them.
    """
    keyed = run_file_rows(configs_raw.select("path", "text"), root, "scenario.config").filter(
        F.col("run_id").isNotNull()
    )
    texts = keyed.select("path", "text").repartition(2 * configs_raw.sparkSession.sparkContext.defaultParallelism)
    parsed = texts.mapInPandas(_parse_batches, PARSED)
    return parsed.join(keyed.select("path", "scenario", "run_id"), "path")


def read_scenarios(parsed: DataFrame) -> DataFrame:
    """Start pose, goals, noise, drop rate and map file of every parsed config."""
    ok = parsed.filter("parsed")
    last = F.try_element_at(F.col("goals"), F.lit(-1))
    return ok.select(
        "scenario",
        "run_id",
        "start_x",
        "start_y",
        "start_yaw",
        "goals",
        last["x"].alias("goal_x"),
        last["y"].alias("goal_y"),
        "noise",
        "drop_pct",
        "map_file",
    )


def failed_configs(parsed: DataFrame) -> DataFrame:
    """Configs that did not parse, with their path and the reason."""
    return parsed.filter(~F.col("parsed")).select("scenario", "run_id", "path", "error")


def extract_obstacles(parsed: DataFrame) -> DataFrame:
    """One row per valid static object with its position and box size.

    Size arguments ``k:=v`` are split and checked with Spark expressions: every value
    must be a number, a piece may hold one ``:=`` only, and later keys win.
    """
    objs = parsed.filter("parsed").select("scenario", "run_id", F.explode("objects").alias("o")).select(
        "scenario", "run_id", "o.*"
    )
    pieces = F.filter(F.split(F.col("xacro"), ","), lambda p: F.instr(p, ":=") > 0)
    kv = F.transform(pieces, lambda p: F.split(F.trim(p), ":=", -1))
    objs = objs.withColumn("kv", kv)
    well_formed = F.forall(
        "kv", lambda a: (F.size(a) == 2) & F.trim(F.element_at(a, 2)).rlike(NUMBER_TOKEN)
    )

    def size(name: str, default: float):
        hits = F.filter("kv", lambda a: F.trim(F.element_at(a, 1)) == name)
        value = F.trim(F.element_at(F.try_element_at(hits, F.lit(-1)), 2)).try_cast("double")
        return F.coalesce(value, F.lit(default))

    return objs.filter(F.col("pose_ok") & well_formed).select(
        "scenario",
        "run_id",
        "obstacle_idx",
        "entity_name",
        "x",
        "y",
        "yaw",
        size("width", 0.5).alias("width"),
        size("length", 0.5).alias("length"),
        size("height", 1.0).alias("height"),
    )


def obstacle_summary(scenarios: DataFrame, obstacles: DataFrame) -> DataFrame:
    """Obstacle count and total footprint area per run with a parsed config."""
    agg = obstacles.groupBy("scenario", "run_id").agg(
        F.count(F.lit(1)).alias("num_obstacles"), F.sum(F.col("width") * F.col("length")).alias("total_obstacle_area")
    )
    return scenarios.select("scenario", "run_id").join(agg, ["scenario", "run_id"], "left").select(
        "scenario",
        "run_id",
        F.coalesce(F.col("num_obstacles"), F.lit(0)).cast("bigint").alias("num_obstacles"),
        F.coalesce(F.col("total_obstacle_area"), F.lit(0.0)).alias("total_obstacle_area"),
    )


