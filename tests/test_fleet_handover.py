"""Fleet reports, judging by saved models and publishing, on small made-up rows and one fleet folder."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from trackfold.config import OUTLIER_METRICS
from trackfold.operators import detect, early, judge, reports, spatial
from trackfold.plans import publish
from trackfold.plans.fleet import Fleet
from trackfold.sources.poses import read_poses
from trackfold.sources.tables import read_table

SAMPLES = "scenario string, run_id int, t double, linear_vel double, pos_error double"


def test_directories_one_and_01_keep_their_own_lines(spark):
    rows = [(f"/r/s/{d}/poses.csv", line, "map", 1.0 * line, 0.0, 0.0, 0.0) for d in ("1", "01") for line in (1, 2, 2)]
    raw = spark.createDataFrame(rows, "path string, line long, frame string, timestamp double, position_x double, "
                                      "position_y double, orientation_yaw double")
    assert read_poses(raw, "/r").count() == 4


def test_map_without_spaces_has_default_widths(spark):
    plans = spark.createDataFrame([("bare",)], "map string")
    spaces = spark.createDataFrame([], "map string, space_idx int, space_name string, "
                                       "corners array<struct<x:double,y:double>>, door_x1 double, door_width double")
    assert [tuple(r) for r in spatial.map_summary(plans, spaces).collect()] == [("bare", 1.67, 1.0)]


def test_planned_features_need_no_pose_logs(spark, data_root):
    names = ("run_files", "scenario_configs", "floor_plans", "map_aliases")
    fleet = Fleet(spark, None, tables={n: read_table(spark, f"{data_root}/sf0.001", n) for n in names})
    assert fleet.scenario_features.count() == fleet.crossings("scenario_goal").count() == fleet.scenarios.count() > 0


def test_frames_of_unlisted_runs_are_kept(spark, data_root):
    folder = f"{data_root}/sf0.001"
    unlisted = Fleet(spark, folder, tables={"run_files": read_table(spark, folder, "run_files").limit(0)})
    assert unlisted.frames.count() == Fleet(spark, folder).frames.count() > 0


def test_episodes_have_bounds_numbers_and_lead_time(spark):
    speeds = [1, 0, 0, 1, 0, 1, 0, 0, 0, 1, 0]  # every 3 s: standstills of 6, 3 and 9 s, and an open one
    errors = [0, 0, 9, 8, 7, 0, 9, 9, 0, 5, 6]
    rows = [("s", 1, 3.0 * k, float(v), float(e)) for k, (v, e) in enumerate(zip(speeds, errors, strict=True))]
    samples = spark.createDataFrame([*rows, ("calm", 1, 0.0, 1.0, 0.0)], SAMPLES)
    baseline = spark.createDataFrame([(1.0, 1.0)], "mean_pos_error double, std_pos_error double")
    got = detect.anomaly_episodes(samples, baseline, samples.filter("t <= 6"))
    assert sorted(tuple(r)[2:] for r in got.collect()) == [
        ("position_error_spike", 1, 6.0, 12.0, 3, 9.0, 0.0),
        ("stuck", 1, 3.0, 9.0, 2, 9.0, -3.0),
        ("stuck", 2, 18.0, 27.0, 3, 9.0, 12.0),
    ]


def test_hotspots_equal_a_plain_sum(spark):
    points = [("a", 1, -0.1, 0.6, 1.0), ("a", 1, -0.4, 0.9, 3.0), ("b", 1, -0.2, 0.5, 5.0), ("b", 1, 0.0, 0.0, 2.0),
              ("elsewhere", 1, 0.0, 0.0, 9.0)]
    samples = spark.createDataFrame(
        [(*p, p[4] / 2) for p in points],
        "scenario string, run_id int, gt_x double, gt_y double, pos_error double, yaw_error double")
    maps = spark.createDataFrame([("a", 1, "m", True), ("b", 1, "m", True), ("elsewhere", 1, "m", False)],
                                 "scenario string, run_id int, map string, map_matched boolean")
    cells = defaultdict(list)
    for name, _, x, y, e in points[:4]:
        cells[math.floor(x / 0.5), math.floor(y / 0.5)].append((name, e))
    want = {("m", *c, len(v), len({n for n, _ in v}), sum(e for _, e in v) / len(v), max(e for _, e in v),
             sum(e for _, e in v) / len(v) / 2) for c, v in cells.items()}
    assert {tuple(r) for r in reports.error_hotspots(samples, maps).collect()} == want


def test_saved_forest_scores_equal_a_walk_through_its_nodes(spark, data_root):
    folder = f"{data_root}/sf0.01"
    trees = read_table(spark, folder, "saved_outlier_trees")
    numbers = {r["name"]: r["value"] for r in read_table(spark, folder, "saved_settings").collect()}
    nodes = {(r["tree"], r["node"]): r for r in trees.collect()}
    # Run 0 sits exactly on a threshold of the first tree, which sends it left.
    edge = nodes[0, 0]
    runs = [{m: (k - 2) * 0.7 for m in OUTLIER_METRICS} for k in range(5)]
    runs[0][edge["metric"]] = edge["threshold"]

    def c(n):
        return 0.0 if n <= 1 else 1.0 if n == 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n

    def height(tree, z):
        at, passed = nodes[tree, 0], 0
        while at["metric"] != "leaf":
            at, passed = nodes[tree, at["left_node"] if z[at["metric"]] <= at["threshold"] else at["right_node"]], passed + 1
        return passed + c(at["n_runs"])

    ids = {t for t, _ in nodes}
    want = [-2 ** (-sum(height(t, z) for t in ids) / len(ids) / c(256)) for z in runs]
    unit = {f"{m}.{part}": value for m in OUTLIER_METRICS for part, value in (("mean", 0.0), ("std", 1.0))}
    saved = spark.createDataFrame(list((unit | {"outlier_score.cutoff": numbers["outlier_score.cutoff"]}).items()),
                                  "name string, value double")
    metrics = spark.createDataFrame([("s", k, *z.values()) for k, z in enumerate(runs)],
                                    "scenario string, run_id int, " + ", ".join(f"{m} double" for m in OUTLIER_METRICS))
    labelled = metrics.select("scenario", "run_id", F.array(F.lit("stuck")).alias("labels"))
    got = judge.judge_runs(labelled, metrics, saved, trees).orderBy("run_id").collect()
    assert [r["outlier_score"] for r in got] == pytest.approx(want)
    cutoff = numbers["outlier_score.cutoff"]
    assert [r["labels"] for r in got] == [["stuck", judge.OUTLIER_LABEL] if w < cutoff else ["stuck"] for w in want]


def test_strongest_links_leave_out_insignificant_ones(spark):
    corr = spark.createDataFrame(
        [("f1", "a", 30, 0.5, 0.01, True), ("f2", "a", 30, -0.9, 0.0, True), ("f0", "b", 30, 0.5, 0.01, True),
         ("f3", "b", 3, 0.99, 0.2, False)],
        "feature string, label string, n long, r double, p double, significant boolean")
    got = [(r["rank"], r["feature"], r["direction"]) for r in early.top_significant_pairs(corr, 2).collect()]
    assert got == [(1, "f2", "Lower"), (2, "f0", "Higher")]


def test_publishing_again_replaces_what_readers_see(spark, data_root, tmp_path):
    fleet, folder = Fleet(spark, f"{data_root}/sf0.001"), str(tmp_path / "out")
    first = {tuple(r) for r in publish.publish(fleet, folder).collect()}
    old = publish.latest_version(spark, folder)
    assert {tuple(r) for r in publish.publish(fleet, folder).collect()} == first
    new = publish.latest_version(spark, folder)
    assert new != old
    assert dict(first) == {name: df.count() for name, df in publish.fleet_tables(fleet).items()}
    assert spark.read.parquet(f"{new}/run_labels").count() == dict(first)["run_labels"]
