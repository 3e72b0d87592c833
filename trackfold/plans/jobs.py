"""Runnable jobs: each takes a Spark session and a fleet data folder and returns a DataFrame.

These are the entry points a data team schedules.  Each builds a :class:`Fleet` over
the folder and selects the table it publishes with its documented columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.config import Settings
from trackfold.functions.sequences import SEG
from trackfold.operators import detect, metrics, prepare
from trackfold.plans.fleet import Fleet
from trackfold.sources import behaviors as behaviors_src
from trackfold.sources import localizer as localizer_src
from trackfold.sources import poses as poses_src
from trackfold.sources import runs as runs_src
from trackfold.sources.tables import read_table

K = ["scenario", "run_id"]


# One fleet (and one training) per session, folder and settings: the staged run-level
# tables and fitted models are shared by every job that asks for them.
_FLEETS: dict = {}
_TRAININGS: dict = {}


def _fleet(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> Fleet:
    key = (spark.sparkContext.applicationId, data_dir, settings or Settings())
    if key not in _FLEETS:
        _FLEETS[key] = Fleet(spark, data_dir, settings)
    return _FLEETS[key]


def _trial_fleet(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> Fleet:
    """The fleet of trial runs, whose run tables are named ``trial_...``; floor plans and aliases are shared."""
    key = (spark.sparkContext.applicationId, data_dir, settings or Settings(), "trial")
    if key not in _FLEETS:
        names = ("run_files", "poses", "bag_messages", "behaviors", "scenario_configs")
        _FLEETS[key] = Fleet(spark, data_dir, settings,
                             tables={n: read_table(spark, data_dir, f"trial_{n}") for n in names})
    return _FLEETS[key]


def _training(spark: SparkSession, data_dir: str, settings: Settings | None = None, outlier_label: bool = True):
    from trackfold.plans.training import Training

    key = (spark.sparkContext.applicationId, data_dir, settings or Settings(), outlier_label)
    if key not in _TRAININGS:
        _TRAININGS[key] = Training(_fleet(spark, data_dir, settings), with_outlier_label=outlier_label)
    return _TRAININGS[key]


def forget(spark: SparkSession | None = None) -> None:
    """Drop the shared fleets and trainings (of one session, or all) and what they hold in memory.

    Call it when files were added to a folder that this session has read before.
    """
    for store in (_FLEETS, _TRAININGS):
        for key in list(store):
            if spark is None or key[0] == spark.sparkContext.applicationId:
                held = store.pop(key)
                if isinstance(held, Fleet) and spark is not None:
                    held.release()


# ---- sources -----------------------------------------------------------------
def discover_runs(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Every run directory with its file count and which logs and config it holds."""
    return _fleet(spark, data_dir, settings).runs


def read_poses(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Typed pose rows of every run, copies removed and non-finite rows held back."""
    s = settings or Settings()
    return poses_src.read_poses(_fleet(spark, data_dir, s).raw("poses"), s.root)


def read_behaviors(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Navigator status events of every run in file order."""
    return _fleet(spark, data_dir, settings).behaviors


def read_localizer(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Localizer beliefs of every run with raw covariance text."""
    return _fleet(spark, data_dir, settings).localizer


def clean_covariances(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """36-number covariance per localizer row, unusable ones replaced by a default matrix."""
    return _fleet(spark, data_dir, settings).covariances


def localizer_headings(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Heading of every localizer belief from its quaternion."""
    return localizer_src.localizer_headings(_fleet(spark, data_dir, settings).localizer)


def categorize_runs(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Scenario category of every run."""
    return _fleet(spark, data_dir, settings).categories


def run_outcomes(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Navigation outcome of every run from its behaviour log."""
    return _fleet(spark, data_dir, settings).outcomes


def normalize_time_units(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Pose and localizer times brought to seconds by the per-series median rule."""
    fleet = _fleet(spark, data_dir, settings)
    poses = prepare.normalize_time_units(fleet.poses, [*K, "frame"], "t").select(
        F.lit("poses").alias("source"), *K, "seq", "t_s", "divided"
    )
    loc = prepare.normalize_time_units(
        fleet.localizer.select(*K, "seq", F.col("t_ns").cast("double").alias("t_raw")), K, "t_raw"
    ).select(F.lit("localizer").alias("source"), *K, "seq", "t_s", "divided")
    return poses.unionByName(loc)


# ---- preparation ---------------------------------------------------------------
def split_pose_frames(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Truth and estimate samples, one per run, role and timestamp."""
    return _fleet(spark, data_dir, settings).frames.select(*K, "role", "t", "seq", "x", "y", "yaw")


def align_poses(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Estimates paired with ground truth interpolated at their time."""
    return _fleet(spark, data_dir, settings).aligned.drop(SEG)


def trim_idle(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Aligned samples without the idle start and end of each run."""
    return _fleet(spark, data_dir, settings).trimmed.drop(SEG)


def validate_runs(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Validity verdict and first failing reason of every run."""
    return _fleet(spark, data_dir, settings).validity


# ---- metrics -------------------------------------------------------------------
def pose_errors(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Position and heading error of every trimmed sample of valid runs."""
    return _fleet(spark, data_dir, settings).samples.select(*K, "t", "pos_error", "yaw_error")


def kinematics(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Linear and angular speed of every trimmed sample of valid runs."""
    return _fleet(spark, data_dir, settings).samples.select(
        *K, "t", "dt", "linear_vel_raw", "angular_vel_raw", "linear_vel", "angular_vel"
    )


def path_efficiency(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Executed and true path length of each valid run and their ratio."""
    return metrics.path_efficiency(_fleet(spark, data_dir, settings).samples)


def trajectory_smoothness(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Mean change of turning rate per second of each valid run."""
    return metrics.trajectory_smoothness(_fleet(spark, data_dir, settings).samples)


def localizer_uncertainty(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Mean planar localizer uncertainty over each run's whole log."""
    return _fleet(spark, data_dir, settings).uncertainty


def run_metrics(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """The ten metrics of every valid run."""
    return _fleet(spark, data_dir, settings).run_metrics


def error_baseline(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Fleet-wide mean and spread of the position error."""
    return _fleet(spark, data_dir, settings).baseline


# ---- detectors -----------------------------------------------------------------
def flag_goal_failure(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Valid runs whose navigation ended in failure."""
    return detect.flag_goal_failure(_fleet(spark, data_dir, settings).valid_outcomes)


def flag_no_initiation(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Valid runs whose navigation never started."""
    return detect.flag_no_initiation(_fleet(spark, data_dir, settings).valid_outcomes)


def flag_error_spike(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Valid runs with a streak of position errors far above the fleet baseline."""
    return _fleet(spark, data_dir, settings).spike


def flag_stuck(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Valid runs that stood still too long mid-navigation."""
    return _fleet(spark, data_dir, settings).stuck


def _metric_flag(spark, data_dir, settings, name):
    return _fleet(spark, data_dir, settings).metric_flags.select(*K, name)


def flag_high_uncertainty(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Valid runs whose localizer was unsure on average."""
    return _metric_flag(spark, data_dir, settings, "high_amcl_uncertainty")


def flag_high_yaw_error(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Valid runs with a large mean heading error."""
    return _metric_flag(spark, data_dir, settings, "high_yaw_error")


def flag_path_inefficiency(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Valid runs whose executed path is much longer than the true one."""
    return _metric_flag(spark, data_dir, settings, "path_inefficiency")


def flag_oscillation(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Valid runs whose turning rate changes too abruptly."""
    return _metric_flag(spark, data_dir, settings, "oscillation")


def label_runs(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """All rule-detector flags of every valid run and its ordered label list."""
    return _fleet(spark, data_dir, settings).labels


def standardize_metrics(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Fleet-wide z-scores of nine run metrics."""
    return detect.standardize_metrics(_fleet(spark, data_dir, settings).run_metrics)


def runs_stuck_or_lost(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Valid runs that got stuck or lost their position, with their error sizes."""
    fleet = _fleet(spark, data_dir, settings)
    sizes = fleet.samples.groupBy(*K).agg(
        F.avg("pos_error").alias("mean_pos_error"),
        F.max("pos_error").alias("max_pos_error"),
        F.count(F.lit(1)).alias("n_samples"),
    )
    return (
        fleet.stuck.join(fleet.spike, K)
        .filter(F.col("stuck") | F.col("position_error_spike"))
        .join(sizes, K)
        .select(*K, "stuck", "position_error_spike", "mean_pos_error", "max_pos_error", "n_samples")
    )


# ---- quality and reports ---------------------------------------------------------
def pose_quality_report(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Defect counts of every run's pose log."""
    fleet = _fleet(spark, data_dir, settings)
    s = fleet.settings
    report = poses_src.pose_quality_report(fleet.raw("poses"), s.root, s.truth_frame, s.est_frame)
    return report.join(fleet.runs.select(*K), K, "left_semi")


def fleet_error_percentiles(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Approximate position-error percentiles per scenario category and overall."""
    from trackfold.operators import reports

    fleet = _fleet(spark, data_dir, settings)
    return reports.fleet_error_percentiles(fleet.samples, fleet.categories)


def run_summary(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """One summary row per valid run: category, outcome, metrics, labels."""
    return _fleet(spark, data_dir, settings).summary


def dataset_overview(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Run counts overall, by outcome and by category."""
    from trackfold.operators import reports

    f = _fleet(spark, data_dir, settings)
    return reports.dataset_overview(f.runs, f.localizer, f.validity, f.outcomes, f.categories)


def anomalies_by_category(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Zero-filled label counts per scenario category."""
    from trackfold.operators import reports

    f = _fleet(spark, data_dir, settings)
    return reports.anomalies_by_category(f.labels, f.categories)


def metric_histograms(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Equal-width histograms of eight metrics for successful and failed runs."""
    from trackfold.operators import reports

    f = _fleet(spark, data_dir, settings)
    return reports.metric_histograms(f.summary, f.settings.bins)


def label_correlation(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Pearson correlation between every pair of anomaly labels."""
    from trackfold.operators import reports

    return reports.label_correlation(_fleet(spark, data_dir, settings).labels)


def label_cooccurrence(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Jaccard co-occurrence of label pairs over runs with an opening window."""
    from trackfold.operators import reports

    f = _fleet(spark, data_dir, settings)
    runs = f.early_window.select(*K).distinct()
    return reports.label_cooccurrence(f.labels.join(runs, K, "left_semi"))


def sample_trajectories(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Trajectories of the first two successful and first two failed valid runs."""
    from trackfold.operators import reports

    f = _fleet(spark, data_dir, settings)
    return reports.sample_trajectories(f.samples, f.valid_outcomes)


def success_rates(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Success rate per scenario category and overall."""
    from trackfold.operators import reports

    f = _fleet(spark, data_dir, settings)
    return reports.success_rates(f.valid_runs, f.categories, f.outcomes)


# ---- scenarios, floor plans and spatial context -------------------------------------
def read_scenarios(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Start pose, goals, noise, drop rate and map file of every parsed config."""
    return _fleet(spark, data_dir, settings).scenarios


def extract_obstacles(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Static obstacles of every run's scenario with position and size."""
    return _fleet(spark, data_dir, settings).obstacles


def obstacle_summary(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Obstacle count and footprint area per run with a config."""
    return _fleet(spark, data_dir, settings).obstacle_counts


def read_floor_plans(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """One row per floor-plan space with polygon, door and area."""
    return _fleet(spark, data_dir, settings).spaces


def floor_plan_edges(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Every wall edge of every valid room polygon."""
    return _fleet(spark, data_dir, settings).edges


def assign_maps(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Floor plan of every run by ordered alias rules."""
    return _fleet(spark, data_dir, settings).run_maps


def map_summary(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Corridor width and narrowest door of every map."""
    return _fleet(spark, data_dir, settings).map_summary


def _valid_measures(f: Fleet) -> DataFrame:
    return f.measures.filter(F.col("kind").isin("log", "scenario", "goal")).join(f.valid_runs, K, "left_semi")


def nearest_wall(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Distance from each valid run's probe points to the nearest wall."""
    return _valid_measures(_fleet(spark, data_dir, settings)).select(*K, "kind", "px", "py", "wall_distance")


def nearest_door(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Nearest door centre of each valid run's probe points, its room and local width."""
    return _valid_measures(_fleet(spark, data_dir, settings)).select(
        *K, "kind", "door_distance", "door_space", "local_door_width"
    )


def containing_room(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Room containing each valid run's probe points and its area."""
    return _valid_measures(_fleet(spark, data_dir, settings)).select(*K, "kind", "room", "room_area")


def nearest_obstacle(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Distance from each valid run's probe points to the nearest obstacle."""
    return _valid_measures(_fleet(spark, data_dir, settings)).select(
        *K, "kind", "obstacle_distance", "obstacle_clearance_ratio"
    )


def route_crosses_door(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Whether the straight route from start to last goal passes a doorway."""
    return _fleet(spark, data_dir, settings).crossings("scenario_goal")


def passes_near_obstacle(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Valid runs whose true trajectory came close to a static obstacle."""
    from trackfold.operators import spatial

    f = _fleet(spark, data_dir, settings)
    return spatial.passes_near_obstacle(f.trimmed_valid, f.obstacles, f.settings.pass_near_distance)


def log_features(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """The 27 context features of every valid run at its mean true position."""
    return _fleet(spark, data_dir, settings).log_features


def scenario_features(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """The 27 context features of every planned scenario, before any run."""
    return _fleet(spark, data_dir, settings).scenario_features


# ---- early warning ---------------------------------------------------------------
def early_window(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """The opening share of every valid run's samples."""
    return _fleet(spark, data_dir, settings).early_window.drop(SEG)


def early_statistics(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Sixteen summaries of each run's opening window."""
    return _fleet(spark, data_dir, settings).early_statistics


def early_trends(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Drift of error and speed in each run's opening window."""
    from trackfold.operators import early

    return early.early_trends(_fleet(spark, data_dir, settings).early_window)


def early_dynamics(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Acceleration, jerk, stopping and oscillation in each run's opening window."""
    return _fleet(spark, data_dir, settings).early_dynamics


def early_uncertainty(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Localizer uncertainty during each run's opening window."""
    from trackfold.operators import early

    f = _fleet(spark, data_dir, settings)
    return early.early_uncertainty(f.early_window, f.beliefs, pin=f.pin)


def early_features(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """The 28 early-warning features with 0/1 label columns."""
    return _fleet(spark, data_dir, settings).early_features


def feature_label_correlation(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Pearson r and p-value of every early feature against every label."""
    from trackfold.operators import early

    f = _fleet(spark, data_dir, settings)
    return early.feature_label_correlation(f.early_features, f.settings.min_correlation_pairs)


def top_correlations(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """The five early features most linked to each label."""
    from trackfold.operators import early

    return early.top_correlations(feature_label_correlation(spark, data_dir, settings))


def feature_rank_quality(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """ROC-AUC and average precision of every early feature as a risk score per label."""
    from trackfold.operators import early

    return early.feature_rank_quality(_fleet(spark, data_dir, settings).early_features)


# ---- outlier forest ----------------------------------------------------------------
def fit_isolation_forest(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Node table of the isolation forest fitted on the standardised run metrics (empty below 10 runs)."""
    from trackfold.operators.forest import NODE_SCHEMA

    tr = _training(spark, data_dir, settings)
    fo = tr.forest
    if fo is None:
        return spark.createDataFrame([], NODE_SCHEMA)
    nodes = spark.createDataFrame(fo.nodes, NODE_SCHEMA)
    names = F.array(*[F.lit(c) for c in fo.columns])
    return nodes.withColumn("feature_name", F.when(F.col("feature") >= 0, F.try_element_at(names, F.col("feature") + 1))).withColumn(
        "cutoff", F.lit(fo.offset)).withColumn("sample_size", F.lit(fo.sample))


def score_outliers(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Isolation score of every valid run and whether it is among the most isolated share."""
    return _training(spark, data_dir, settings).outliers


# ---- training tables, thresholds and rules ------------------------------------------
def training_sets(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Labelled, class-weighted training rows per feature mode and label."""
    return _training(spark, data_dir, settings, outlier_label=False).training_sets


def stratified_folds(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Class-stratified cross-validation fold of every training row."""
    return _training(spark, data_dir, settings, outlier_label=False).folds


def mine_thresholds(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Best single-feature split per mode, label and feature over all 27 context features."""
    return _training(spark, data_dir, settings, outlier_label=False).all_thresholds


def describe_rules(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """First-order-logic and plain-language text of every mined one-condition rule."""
    from trackfold.operators import learn

    tr = _training(spark, data_dir, settings, outlier_label=False)
    rules = learn.threshold_rules(tr.all_thresholds)
    return learn.describe_rules(rules).select("mode", "label", "feature", "fol", "prose")


def rule_coverage(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Matches, confusion counts and scenario spread of every mined one-condition rule."""
    from trackfold.operators import learn

    tr = _training(spark, data_dir, settings, outlier_label=False)
    rules = learn.threshold_rules(tr.all_thresholds)
    return learn.rule_coverage(rules, learn.feature_map(tr.train_features))


# ---- models ------------------------------------------------------------------------
def fit_candidates(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Cross-validated F1 of decision tree, random forest and gradient boosting per mode and label."""
    return _training(spark, data_dir, settings).selection


def select_model(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """The chosen candidate per mode and label with its fold F1, refitted on all rows."""
    return _training(spark, data_dir, settings).selection.filter("chosen").drop("chosen")


def feature_importance(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Combined impurity and permutation importance of every feature of each chosen model."""
    return _training(spark, data_dir, settings).importance


def score_runs(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Predicted class and positive probability of every run under each chosen model."""
    return _training(spark, data_dir, settings).scores


def fit_surrogate(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """In-sample predictions of each depth-4 surrogate next to its teacher's and the true label."""
    return _training(spark, data_dir, settings).surrogate_scored


def surrogate_quality(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Fidelity, precision, recall, F1, accuracy and shape of each surrogate."""
    return _training(spark, data_dir, settings).quality


def extract_rules(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Ranked root-to-leaf rules of every surrogate leaf that predicts its label."""
    return _training(spark, data_dir, settings).rules


def top_rules(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """The first three rules per mode and label with logic text, confidence and support."""
    return _training(spark, data_dir, settings).top_rules


def surrogate_importance(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Feature-by-label impurity importance of the surrogates, zero-filled, ordered by row total."""
    from trackfold.config import OUTLIER_LABEL, TRAINED_LABELS
    from trackfold.operators import models

    labels = [*TRAINED_LABELS, OUTLIER_LABEL]
    long = models.impurity_importance(_training(spark, data_dir, settings).surrogate_nodes)
    wide = long.groupBy("mode", "feature").pivot("label", labels).agg(F.sum("impurity")).fillna(0.0, labels)
    total = sum((F.col(f"`{lb}`") for lb in labels), F.lit(0.0))
    return wide.withColumn("total", total).orderBy(F.col("mode"), F.col("total").desc(), F.col("feature"))


def model_scorecard(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Fidelity, accuracy, precision, recall and F1 for every mode and trained label, missing as 0."""
    from trackfold.operators import reports

    return reports.model_scorecard(surrogate_quality(spark, data_dir, settings))


def test_on_unseen_fleet(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """How well models fitted on the trial fleet predict the anomalies of the main fleet, which they never saw."""
    from trackfold.plans.training import Training
    from trackfold.plans.unseen import tested_on

    return tested_on(Training(_trial_fleet(spark, data_dir, settings)), _fleet(spark, data_dir, settings))


# ---- early-warning models ------------------------------------------------------------
def _early_models(spark, data_dir, settings):
    from trackfold.operators import early_models

    f = _fleet(spark, data_dir, settings)
    if not hasattr(f, "_early_models"):
        f._early_models = early_models.fit_early_models(f.early_features, min_class=f.settings.early_min_class)
    return f._early_models


def fit_early_models(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Standardised coefficients of each label's balanced logistic regression on the early features."""
    from trackfold.operators import early_models

    return early_models.coefficient_table(spark, _early_models(spark, data_dir, settings))


def evaluate_early_models(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Five-fold ROC-AUC and average precision of the early models, base rate and verdict."""
    from trackfold.operators import early_models

    f = _fleet(spark, data_dir, settings)
    return early_models.evaluate_early_models(f.early_features, k=f.settings.folds, seed=f.settings.seed,
                                              min_class=f.settings.early_min_class)


def rank_coefficients(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Top 15 early features by coefficient size, and the top 3 per label with sign."""
    from trackfold.operators import early_models

    coef = fit_early_models(spark, data_dir, settings)
    return early_models.rank_coefficients(coef)


# ---- model store and predictions -------------------------------------------------------
def model_store(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Save every model and table, read them back, and compare: artifact, path, rows, reload_identical."""
    from trackfold.operators import models
    from trackfold.plans.staging import shared_dir
    from trackfold.plans.store import ModelStore, save_models, tables_of

    tr = _training(spark, data_dir, settings)
    folder = shared_dir(spark, "model-store")
    save_models(tr, folder)
    store = ModelStore(spark, folder, own=True)
    pairs = {name: (table, read_table(spark, folder, name)) for name, table in tables_of(tr).items()}
    pairs["predictions"] = (tr.scores, models.score_with(store.nodes, tr.features_by_mode))
    rows = []
    for name, (fresh, saved) in pairs.items():
        same = fresh.exceptAll(saved).isEmpty() and saved.exceptAll(fresh).isEmpty()
        rows.append((name, f"{folder}/{name}.parquet" if name != "predictions" else None, saved.count(), same))
    return spark.createDataFrame(rows, "artifact string, path string, rows long, reload_identical boolean")


def predict_scenarios(spark: SparkSession, data_dir: str, settings: Settings | None = None,
                      models: str | None = None) -> DataFrame:
    """Forecast anomalies of every planned scenario with probabilities, rules and confidence.

    ``models`` is the folder of a model store, by default the saved models in ``data_dir``; nothing is
    fitted.  Labels without a scenario model use their log model.
    """
    from trackfold.plans import predict
    from trackfold.plans.store import ModelStore

    return predict.predict_scenarios(_fleet(spark, data_dir, settings), ModelStore(spark, models or data_dir))


def predict_logs(spark: SparkSession, data_dir: str, settings: Settings | None = None,
                 models: str | None = None) -> DataFrame:
    """Forecast anomalies of every recorded run: detector labels, then model labels with p >= 0.5.

    ``models`` is the folder of a model store, by default the saved models in ``data_dir``; nothing is
    fitted.  Invalid runs are returned with their reason and no labels.
    """
    from trackfold.plans import predict
    from trackfold.plans.store import ModelStore

    return predict.predict_logs(_fleet(spark, data_dir, settings), ModelStore(spark, models or data_dir))


def write_predictions(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Write both prediction sets as JSON records (nulls kept) and read the records back."""
    from trackfold.plans.staging import shared_dir
    from trackfold.sources.predictions import read_prediction_records, write_prediction_records

    out = shared_dir(spark, "predictions")
    logs = predict_logs(spark, data_dir, settings).drop("valid", "reason")
    scen = predict_scenarios(spark, data_dir, settings)
    write_prediction_records(logs.unionByName(scen), out)
    return read_prediction_records(spark, out)


def train_workflow(spark: SparkSession, data_dir: str, settings: Settings | None = None,
                   folder: str | None = None) -> DataFrame:
    """Run the whole training job, save it to ``folder`` (else a new shared one) and report what it produced."""
    from trackfold.plans.staging import shared_dir
    from trackfold.plans.store import save_models

    tr = _training(spark, data_dir, settings)
    f = tr.fleet
    folder = folder or shared_dir(spark, "model-store")
    save_models(tr, folder)
    counts = f.validity.agg(F.count(F.lit(1)).alias("runs"), F.count_if("valid").alias("valid")).first()
    rows = [
        ("runs", "all", float(counts["runs"]), None),
        ("runs", "valid", float(counts["valid"]), None),
        ("features", "log", float(f.log_features.count()), None),
        ("features", "scenario", float(f.scenario_features.count()), None),
        ("outlier_forest", "fitted", 1.0 if tr.forest is not None else 0.0, None),
        ("store", "folder", None, folder),
    ]
    schema = "item string, name string, value double, detail string"
    # One row per mode and label each.
    chosen = tr.selection.filter("chosen").select(
        F.concat(F.lit("model:"), "mode").alias("item"), F.col("label").alias("name"), F.col("mean_f1").alias("value"),
        F.col("candidate").alias("detail"))
    fidelity = tr.quality.select(F.concat(F.lit("surrogate_fidelity:"), "mode").alias("item"), F.col("label").alias("name"),
                                 F.col("fidelity").alias("value"), F.lit(None).cast("string").alias("detail"))
    return spark.createDataFrame(rows, schema).unionByName(chosen).unionByName(fidelity)


# ---- fleet reports and handover ------------------------------------------------------
def top_significant_pairs(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """The ten strongest significant links between an early feature and an anomaly, over the trial fleet."""
    from trackfold.operators import early

    f = _trial_fleet(spark, data_dir, settings)
    return early.top_significant_pairs(
        early.feature_label_correlation(f.early_features, f.settings.min_correlation_pairs))


def anomaly_episodes(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """When each standstill and error spike of the trial fleet began and ended, and the lead of an early warning."""
    f = _trial_fleet(spark, data_dir, settings)
    s = f.settings
    return detect.anomaly_episodes(f.samples, f.baseline, f.early_window, s.stuck_speed, s.stuck_secs, s.spike_sigma,
                                   s.spike_k)


def adjusted_causes(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """How much more often each anomaly occurs under each planned condition, within scenario categories."""
    from trackfold.config import PREDICATE_FEATURES, RULE_LABELS
    from trackfold.operators import causes

    f = _trial_fleet(spark, data_dir, settings)
    runs = f.scenario_features.select(*K, *PREDICATE_FEATURES).join(f.labels.select(*K, *RULE_LABELS), K)
    return causes.adjusted_causes(runs.withColumn("category", runs_src.category_of(F.col("scenario"))))


def classify_failures(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """What went wrong first in each failed run of the trial fleet."""
    from trackfold.operators import causes

    f = _trial_fleet(spark, data_dir, settings)
    return causes.classify_failures(f.valid_outcomes, anomaly_episodes(spark, data_dir, settings), f.behaviors)


def compare_fleets(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Every run metric of the main fleet against the trial fleet, per scenario category."""
    from trackfold.operators import compare

    old, new = (f.run_metrics.withColumn("category", runs_src.category_of(F.col("scenario")))
                for f in (_trial_fleet(spark, data_dir, settings), _fleet(spark, data_dir, settings)))
    return compare.compare_fleets(old, new)


def localizer_calibration(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """The localizer's stated uncertainty against its true error, per valid run."""
    from trackfold.operators import calibration

    f = _fleet(spark, data_dir, settings)
    beliefs = localizer_src.clean_covariances(f.localizer, f.settings.covariance_default, keep=("t", "x", "y"))
    sizes = f.pose_sizes.unionByName(f.belief_sizes).groupBy(*K).agg(F.sum("n").alias("n"))
    return calibration.localizer_calibration(f.frames, beliefs, f.valid_runs, pin=f.pin,
                                             deal=lambda rows: f.in_order(rows, ["t", "tie"], sizes))


def warn_early(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Warnings from each run's opening window, by early models fitted on the trial fleet and saved."""
    from trackfold.operators import early_models
    from trackfold.plans.staging import shared_dir

    trial, f = _trial_fleet(spark, data_dir, settings), _fleet(spark, data_dir, settings)
    models = early_models.fit_early_models(trial.early_features, min_class=trial.settings.early_min_class)
    store = shared_dir(spark, "early-models")
    early_models.saved_form(spark, models).write.parquet(store)
    ends = f.samples.groupBy(*K).agg(F.max("t").alias("end")).join(
        f.early_window.groupBy(*K).agg(F.max("t").alias("seen")), K)
    return early_models.warnings(f.early_features, spark.read.parquet(store)).join(ends, K).select(
        *K, "label", "probability", "warned", (F.col("end") - F.col("seen")).alias("seconds_left"))


def error_hotspots(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Localization error per half-metre cell of every floor plan."""
    from trackfold.operators import reports

    f = _fleet(spark, data_dir, settings)
    return reports.error_hotspots(f.samples, f.run_maps)


def judge_new_runs(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Labels and outlier score of every valid run by the saved baseline and forest, without its fleet."""
    from trackfold.operators import judge

    f = _fleet(spark, data_dir, settings)
    numbers = f.raw("saved_settings")
    spike = f.per_run(f.samples, lambda rows: detect.flag_error_spike(
        rows, judge.saved_baseline(numbers), f.settings.spike_sigma, f.settings.spike_k))
    return judge.judge_runs(f.labels_given(spike), f.run_metrics, numbers, f.raw("saved_outlier_trees"))


def publish_fleet_tables(spark: SparkSession, data_dir: str, settings: Settings | None = None,
                         folder: str | None = None) -> DataFrame:
    """Publish the fleet's tables to ``folder`` (else a new shared one) and count what can be read back."""
    from trackfold.plans.publish import publish
    from trackfold.plans.staging import shared_dir

    return publish(_fleet(spark, data_dir, settings), folder or shared_dir(spark, "published"))
