"""The fleet: raw run tables and every derived table, built lazily and once.

A :class:`Fleet` holds one Spark plan per derived table.  Tables that feed many
jobs (``samples``, the run-level tables) are materialised once through
:func:`trackfold.plans.staging.stage`; everything else stays a lazy plan that
Catalyst optimises end to end.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.config import RULE_LABELS, Settings
from trackfold.functions.joins import spread_join
from trackfold.functions.sequences import SEG, WHOLE, by_run, cut_runs, in_steps, run_totals, together, whole_runs
from trackfold.operators import detect, metrics, prepare
from trackfold.plans.staging import stage
from trackfold.sources import behaviors as behaviors_src
from trackfold.sources import localizer as localizer_src
from trackfold.sources import poses as poses_src
from trackfold.sources import runs as runs_src
from trackfold.sources.tables import read_table

K = ["scenario", "run_id"]


class Fleet:
    """Derived tables of one fleet data folder (one Parquet dataset per raw table)."""

    def __init__(self, spark: SparkSession, data_dir: str | None, settings: Settings | None = None,
                 materialize: bool = True, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings or Settings()
        self.materialize = materialize
        self.tables = dict(tables or {})
        self._pinned: list[DataFrame] = []

    def raw(self, name: str) -> DataFrame:
        """A raw table: the one given at construction, else ``<data_dir>/<name>.parquet``."""
        if name in self.tables:
            return self.tables[name]
        return read_table(self.spark, self.data_dir, name)

    def _stage(self, df: DataFrame) -> DataFrame:
        return stage(df) if self.materialize else df

    def pin(self, df: DataFrame) -> DataFrame:
        """Fix a segmented table so every reader sees the same segments."""
        out = stage(df, reliable=self.materialize)
        self._pinned.append(out)
        return out

    def release(self) -> None:
        """Drop the cached copies of pinned tables once their results are written."""
        for df in self._pinned:
            df.unpersist()
        self._pinned.clear()

    # ---- sources -------------------------------------------------------------
    @cached_property
    def runs(self) -> DataFrame:
        s = self.settings
        return runs_src.discover_runs(self.raw("run_files"), s.root, s.max_scenarios)

    @cached_property
    def categories(self) -> DataFrame:
        return runs_src.categorize_runs(self.runs)

    def _chosen(self, rows: DataFrame) -> DataFrame:
        """Rows of the chosen scenarios if the settings limit them, else all rows, which then stay where they are."""
        if self.settings.max_scenarios <= 0:
            return rows
        return rows.join(F.broadcast(self.runs.select("scenario").distinct()), "scenario", "left_semi")

    @cached_property
    def pose_lines(self) -> DataFrame:
        return self._chosen(poses_src.keyed_pose_lines(self.raw("poses"), self.settings.root))

    @cached_property
    def poses(self) -> DataFrame:
        return poses_src.finite_poses(self.pose_lines)

    @cached_property
    def pose_files(self) -> DataFrame:
        """Path, run and number of rows ``n`` of every pose log, copies included."""
        return self.pin(self._chosen(runs_src.log_files(self.raw("poses"), self.settings.root, "poses.csv")))

    @cached_property
    def pose_sizes(self) -> DataFrame:
        """Number of pose rows ``n`` per run, copies included."""
        return self.pose_files.groupBy(*K).agg(F.sum("n").alias("n"))

    @cached_property
    def n_poses(self) -> int:
        """Number of pose rows of all runs, copies included."""
        return self.pose_files.agg(F.sum("n")).first()[0] or 0

    @cached_property
    def behaviors(self) -> DataFrame:
        return behaviors_src.read_behaviors(self.raw("behaviors"), self.settings.root)

    @cached_property
    def outcomes(self) -> DataFrame:
        return behaviors_src.run_outcomes(self.runs, self.behaviors)

    @cached_property
    def localizer(self) -> DataFrame:
        return localizer_src.read_localizer(self.raw("bag_messages"), self.settings.root)

    @cached_property
    def covariances(self) -> DataFrame:
        return localizer_src.clean_covariances(self.localizer, self.settings.covariance_default)

    @cached_property
    def beliefs(self) -> DataFrame:
        """Cleaned covariances with their times."""
        return localizer_src.clean_covariances(self.localizer, self.settings.covariance_default, keep=("t",))

    @cached_property
    def belief_sizes(self) -> DataFrame:
        """Number of localizer rows ``n`` per run."""
        bag = self.raw("bag_messages").filter(F.col("topic") == localizer_src.LOCALIZER_TOPIC)
        return runs_src.log_sizes(bag, self.settings.root, "rosbag2.csv")

    # ---- preparation ---------------------------------------------------------
    @cached_property
    def own_poses(self) -> DataFrame:
        """Finite poses of the truth and estimate frames.  Copies stay in: of equal times only one row is used."""
        return self._own_poses(self.raw("poses"))

    def _own_poses(self, raw: DataFrame) -> DataFrame:
        s = self.settings
        own = raw.filter(F.col("frame").isin(s.truth_frame, s.est_frame))
        return self._chosen(poses_src.finite_poses(poses_src.pose_rows(own, s.root)))

    @cached_property
    def frames(self) -> DataFrame:
        s = self.settings
        return prepare.split_pose_frames(self.own_poses, s.truth_frame, s.est_frame)

    def in_order(self, rows: DataFrame, order: list, sizes: DataFrame) -> DataFrame:
        """``rows`` dealt out by run for order-dependent work; ``sizes`` has their number ``n`` per run."""
        return by_run(rows, K, order, sizes, self.settings.whole_run_rows, pin=self.pin)

    @cached_property
    def has_long_runs(self) -> bool:
        """Whether any run is cut into segments."""
        return not self.pose_sizes.filter(F.col("n") > self.settings.whole_run_rows).isEmpty()

    def per_run(self, rows: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """``work(rows)`` for order-dependent work, of whole runs apart from those in segments, which alone need summaries."""
        # A fixed number of tasks: these rows compress so well that tasks merged by size would sort millions of them.
        whole = work(whole_runs(rows.filter(F.col(SEG) == WHOLE), K, self.n_poses))
        return whole.unionByName(work(rows.filter(F.col(SEG) > WHOLE))) if self.has_long_runs else whole

    @cached_property
    def ordered_frames(self) -> list[DataFrame]:
        """The frames of whole runs, then of runs in segments, dealt out before rows of equal times are reduced to one.

        The few long runs are found by the paths of their logs, so that no other row is looked at closely for them.
        """
        s = self.settings
        long = self.pose_files.join(self.pose_sizes.filter(F.col("n") > s.whole_run_rows).select(*K), K, "left_semi").collect()
        raw, paths = self.raw("poses"), [r["path"] for r in long]
        if long:
            cut = cut_runs(self._own_poses(raw.filter(F.col("path").isin(paths))), K,
                           ["t", F.col("frame") != s.truth_frame], sum(r["n"] for r in long), pin=self.pin)
            parts = [whole_runs(self._own_poses(raw.filter(~F.col("path").isin(paths))), K, self.n_poses), cut]
        else:
            parts = [whole_runs(self.own_poses, K, self.n_poses)]
        return in_steps(parts, K, [lambda rows: prepare.split_pose_frames(rows, s.truth_frame, s.est_frame)], self.pin)

    @cached_property
    def aligned_parts(self) -> list[DataFrame]:
        return in_steps(self.ordered_frames, K, [lambda rows: prepare.align_poses(rows, count_col="n_aligned")], self.pin)

    @cached_property
    def trimmed_parts(self) -> list[DataFrame]:
        s = self.settings
        return in_steps(self.aligned_parts, K,
                        [lambda rows: prepare.trim_idle(rows, s.idle_speed, s.zero_dt, keep=("n_aligned",))], self.pin)

    @cached_property
    def aligned(self) -> DataFrame:
        return together(self.aligned_parts).drop("n_aligned")

    @cached_property
    def trimmed(self) -> DataFrame:
        return together(self.trimmed_parts).drop("n_aligned")

    @cached_property
    def samples_all(self) -> DataFrame:
        """Trimmed samples of every aligned run with errors, speeds and the run's counts.

        The frame table is dealt out by run once; alignment, trimming and the per-sample
        values follow in the same tasks.  Each row knows whether its run is valid, so no
        later reader joins samples with runs.  The result is staged with its segment
        column, which metrics, detectors and the early window all reuse.
        """
        s = self.settings
        whole, *cut = in_steps(self.trimmed_parts, K, [
            lambda rows: metrics.samples(rows, s.zero_dt, keep=("n_aligned",)),
            lambda rows: run_totals(rows, K, {"n_trimmed": ("count", F.lit(1))}),
        ], self.pin)
        listed = self.runs.filter("has_poses").select(*K).distinct().withColumn("listed", F.lit(True))
        whole = whole.join(listed, K, "left")
        if not cut:
            return self._stage(whole.drop(SEG)).withColumn(SEG, F.lit(WHOLE))
        return self._stage(together([whole, *[spread_join(rows, listed, K, F.col("t"), "left") for rows in cut]]))

    @cached_property
    def validity(self) -> DataFrame:
        s = self.settings
        lines = self.pose_sizes.select(*K, F.col("n").alias("n_lines"))
        counts = self.samples_all.groupBy(*K).agg(
            F.max("n_aligned").alias("n_aligned"), F.count(F.lit(1)).alias("n_trimmed")
        )
        return self._stage(prepare.validate_from_counts(self.runs, lines, counts, s.min_aligned, s.min_trimmed))

    @cached_property
    def valid_runs(self) -> DataFrame:
        return self.validity.filter("valid").select(*K)

    @cached_property
    def samples(self) -> DataFrame:
        """Trimmed samples of valid runs with errors and speeds."""
        s = self.settings
        valid = F.col("listed") & (F.col("n_aligned") >= s.min_aligned) & (F.col("n_trimmed") >= s.min_trimmed)
        return self.samples_all.filter(valid).drop("n_aligned", "n_trimmed", "listed")

    # ---- metrics -------------------------------------------------------------
    @cached_property
    def uncertainty(self) -> DataFrame:
        return metrics.localizer_uncertainty(self.runs, self.covariances, self.settings.uncertainty_cap)

    @cached_property
    def run_metrics(self) -> DataFrame:
        return self._stage(metrics.run_metrics(self.samples, self.uncertainty))

    @cached_property
    def baseline(self) -> DataFrame:
        # staged: every reader takes its one row to the driver
        return self._stage(metrics.error_baseline(self.samples))

    # ---- detectors -----------------------------------------------------------
    @cached_property
    def valid_outcomes(self) -> DataFrame:
        return self.outcomes.join(self.valid_runs, K, "left_semi")

    @cached_property
    def spike(self) -> DataFrame:
        s = self.settings
        return self.per_run(self.samples,
                            lambda rows: detect.flag_error_spike(rows, self.baseline, s.spike_sigma, s.spike_k))

    @cached_property
    def stuck(self) -> DataFrame:
        s = self.settings
        return self.per_run(self.samples, lambda rows: detect.flag_stuck(rows, s.stuck_speed, s.stuck_secs))

    @cached_property
    def metric_flags(self) -> DataFrame:
        s = self.settings
        return detect.metric_flags(
            self.run_metrics, s.uncertainty_limit, s.yaw_error_limit, s.efficiency_limit, s.smoothness_limit
        )

    def labels_given(self, spike: DataFrame) -> DataFrame:
        """The label table with the given error-spike flags."""
        return detect.label_runs(
            self.valid_runs,
            detect.flag_goal_failure(self.valid_outcomes),
            detect.flag_no_initiation(self.valid_outcomes),
            spike,
            self.stuck,
            self.metric_flags,
            labels=RULE_LABELS,
        )

    @cached_property
    def labels(self) -> DataFrame:
        return self._stage(self.labels_given(self.spike))

    # ---- scenarios and floor plans --------------------------------------------
    @cached_property
    def parsed_configs(self) -> DataFrame:
        from trackfold.sources import scenarios as sc

        return self._stage(sc.parse_configs(self.raw("scenario_configs"), self.settings.root))

    @cached_property
    def scenarios(self) -> DataFrame:
        from trackfold.sources import scenarios as sc

        return sc.read_scenarios(self.parsed_configs)

    @cached_property
    def obstacles(self) -> DataFrame:
        from trackfold.sources import scenarios as sc

        return sc.extract_obstacles(self.parsed_configs)

    @cached_property
    def obstacle_counts(self) -> DataFrame:
        from trackfold.sources import scenarios as sc

        return self._stage(sc.obstacle_summary(self.scenarios, self.obstacles))

    @cached_property
    def spaces(self) -> DataFrame:
        from trackfold.sources import floor_plans as fp

        return fp.read_floor_plans(self.raw("floor_plans"))

    @cached_property
    def edges(self) -> DataFrame:
        from trackfold.sources import floor_plans as fp

        return fp.floor_plan_edges(self.spaces)

    @cached_property
    def run_maps(self) -> DataFrame:
        from trackfold.operators import spatial

        return self._stage(spatial.assign_maps(self.runs, self.raw("floor_plans"), self.raw("map_aliases")))

    @cached_property
    def map_summary(self) -> DataFrame:
        from trackfold.operators import spatial

        return spatial.map_summary(self.raw("floor_plans"), self.spaces, self.settings)

    @cached_property
    def trimmed_valid(self) -> DataFrame:
        return self.samples.select(*K, "t", "gt_x", "gt_y")

    @cached_property
    def planned_points(self) -> DataFrame:
        """Probe points known from the scenario alone; no pose logs are read."""
        from trackfold.operators import spatial

        return self._stage(spatial.probe_points(self.scenarios, None, kinds=("scenario", "scenario_goal")))

    @cached_property
    def logged_points(self) -> DataFrame:
        """Probe points of valid runs that need their trajectory."""
        from trackfold.operators import spatial

        return self._stage(spatial.probe_points(self.scenarios, self.trimmed_valid, kinds=("log", "goal")))

    def _measured(self, points: DataFrame) -> DataFrame:
        """Every distance of every probe point, one row per run and kind, materialised once.

        Each distance is materialised before they are joined: every join by run sorts both sides, and the
        buffers of all joins in one stage lie in the memory of one task at the same time.
        """
        from trackfold.operators import spatial

        s = self.settings
        pk = ["scenario", "run_id", "kind"]
        wall, door, room, obst = (self._stage(distances) for distances in (
            spatial.nearest_wall(points, self.run_maps, self.edges, s),
            spatial.nearest_door(points, self.run_maps, self.spaces, s),
            spatial.containing_room(points, self.run_maps, self.spaces, self.edges, s),
            spatial.nearest_obstacle(points, self.obstacles, s)))
        return self._stage(wall.join(door, pk, "left").join(room, pk, "left").join(obst, pk, "left"))

    @cached_property
    def planned_measures(self) -> DataFrame:
        return self._measured(self.planned_points)

    @cached_property
    def logged_measures(self) -> DataFrame:
        return self._measured(self.logged_points)

    @cached_property
    def measures(self) -> DataFrame:
        return self.logged_measures.unionByName(self.planned_measures)

    def routes(self, goal_kind: str) -> DataFrame:
        """Start-to-goal segment of each run, the goal taken from the given point kind."""
        points = self.planned_points if goal_kind == "scenario_goal" else self.logged_points
        goal = points.filter(F.col("kind") == goal_kind).select(*K, F.col("px").alias("gx"), F.col("py").alias("gy"))
        return self.scenarios.select(*K, F.col("start_x").alias("sx"), F.col("start_y").alias("sy")).join(goal, K)

    def crossings(self, goal_kind: str) -> DataFrame:
        from trackfold.operators import spatial

        return self._stage(spatial.route_crosses_door(self.routes(goal_kind), self.run_maps, self.spaces))

    @cached_property
    def log_features(self) -> DataFrame:
        from trackfold.operators import spatial

        rows = self.scenarios.select(*K).join(self.valid_runs, K, "left_semi")
        return self._stage(
            spatial.context_features(rows, "log", "goal", self.logged_measures, self.run_maps, self.map_summary,
                                     self.scenarios, self.obstacle_counts, self.crossings("goal"), self.settings)
        )

    @cached_property
    def scenario_features(self) -> DataFrame:
        from trackfold.operators import spatial

        rows = self.scenarios.select(*K)
        return self._stage(
            spatial.context_features(rows, "scenario", "scenario_goal", self.planned_measures, self.run_maps,
                                     self.map_summary, self.scenarios, self.obstacle_counts,
                                     self.crossings("scenario_goal"), self.settings)
        )

    # ---- early warning -------------------------------------------------------
    @cached_property
    def early_window(self) -> DataFrame:
        from trackfold.operators import early

        s = self.settings
        # staged: three feature passes read it, and each would otherwise re-derive it
        return self._stage(self.per_run(
            self.samples, lambda rows: early.early_window(rows, s.early_fraction, s.early_min_samples)))

    @cached_property
    def early_statistics(self) -> DataFrame:
        from trackfold.operators import early

        return self.per_run(self.early_window, early.early_statistics)

    @cached_property
    def early_dynamics(self) -> DataFrame:
        from trackfold.operators import early

        s = self.settings
        return self.per_run(self.early_window, lambda rows: early.early_dynamics(rows, s.zero_dt, s.stuck_speed))

    @cached_property
    def early_features(self) -> DataFrame:
        from trackfold.operators import early

        w = self.early_window
        table = early.early_features(
            self.early_statistics,
            early.early_trends(w),
            self.early_dynamics,
            early.early_uncertainty(w, self.beliefs, pin=self.pin),
            self.labels,
        )
        return self._stage(table)

    # ---- reports -------------------------------------------------------------
    @cached_property
    def summary(self) -> DataFrame:
        from trackfold.operators import reports

        return reports.run_summary(self.valid_runs, self.categories, self.outcomes, self.run_metrics, self.labels)
