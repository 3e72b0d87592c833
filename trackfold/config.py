"""Thresholds, frame names and fixed vocabularies of the fleet analytics jobs.

Every job takes its thresholds from one frozen :class:`Settings` instance, so a
run of the whole workflow is reproducible from the settings alone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Key of one navigation attempt: scenario directory name and numeric run folder.
RUN_KEY = ("scenario", "run_id")

# Frame names in a run's pose log: simulator ground truth and the robot's estimate.
TRUTH_FRAME = "nav2_turtlebot4_base_link_gt"
ESTIMATE_FRAME = "base_link"

# Scenario categories, first match on the lower-cased scenario name wins.
# Each entry is (category, literal substrings that select it).
CATEGORY_PATTERNS = (
    ("door-width", ("door-width", "door-size")),
    ("room-size", ("room-size",)),
    ("hallway-window", ("hallway-window",)),
    ("everything-failure", ("everything-failure",)),
    ("floorplan-failure", ("floorplan-failure",)),
)
OTHER_CATEGORY = "other"

# Rule-detector labels, in the order a run's label list is written.
RULE_LABELS = (
    "goal_failure",
    "no_initiation",
    "position_error_spike",
    "stuck",
    "high_amcl_uncertainty",
    "high_yaw_error",
    "path_inefficiency",
    "oscillation",
)
# Label produced by the isolation forest.
OUTLIER_LABEL = "Isolation Forest"
# Labels that the supervised models learn (no_initiation and oscillation are left out).
TRAINED_LABELS = (
    "goal_failure",
    "position_error_spike",
    "stuck",
    "high_amcl_uncertainty",
    "high_yaw_error",
    "path_inefficiency",
)

# Run metrics in their table order.
METRIC_COLUMNS = (
    "mean_pos_error",
    "rmse_pos",
    "mean_yaw_error",
    "executed_path_length",
    "path_efficiency",
    "mean_linear_velocity",
    "mean_angular_velocity",
    "trajectory_smoothness",
    "duration",
    "mean_amcl_uncertainty",
)
# Metrics that the outlier detector standardises (angular velocity is left out).
OUTLIER_METRICS = tuple(c for c in METRIC_COLUMNS if c != "mean_angular_velocity")

# The 27 context features: 12 numeric measures followed by 15 predicates.
NUMERIC_FEATURES = (
    "min_wall_distance",
    "min_door_distance",
    "door_width",
    "corridor_width",
    "room_area",
    "clearance_ratio",
    "goal_wall_distance",
    "noise_level",
    "min_obstacle_distance",
    "obstacle_clearance_ratio",
    "num_obstacles",
    "total_obstacle_area",
)
PREDICATE_FEATURES = (
    "near_wall",
    "at_door",
    "door_too_narrow",
    "in_narrow_corridor",
    "in_small_room",
    "tight_clearance",
    "in_corridor",
    "goal_near_wall",
    "goal_through_door",
    "waypoint_in_tight_space",
    "high_noise",
    "min_door_narrow",
    "near_static_obstacle",
    "tight_obstacle_clearance",
    "has_static_obstacles",
)
CONTEXT_FEATURES = NUMERIC_FEATURES + PREDICATE_FEATURES

# The 28 early-warning features, in table order.
EARLY_FEATURES = (
    "early_mean_pos_error",
    "early_rmse_pos",
    "early_max_pos_error",
    "early_std_pos_error",
    "early_pos_error_cv",
    "early_mean_yaw_error",
    "early_max_yaw_error",
    "early_std_yaw_error",
    "early_path_length",
    "early_duration",
    "early_path_efficiency",
    "early_mean_velocity",
    "early_max_velocity",
    "early_std_velocity",
    "early_mean_angular_vel",
    "early_max_angular_vel",
    "early_pos_error_trend",
    "early_yaw_error_trend",
    "early_velocity_trend",
    "early_smoothness",
    "early_mean_lin_acc",
    "early_max_lin_acc",
    "early_stuck_ratio",
    "early_oscillation_freq",
    "early_amcl_mean",
    "early_amcl_max",
    "early_amcl_std",
    "early_amcl_median",
)


@dataclass(frozen=True)
class Settings:
    """Parameters of every job; defaults are the documented ones."""

    root: str = "/data/nav_runs"
    max_scenarios: int = 0
    truth_frame: str = TRUTH_FRAME
    est_frame: str = ESTIMATE_FRAME
    # preparation
    idle_speed: float = 0.01
    min_aligned: int = 10
    min_trimmed: int = 5
    zero_dt: float = 1e-6
    whole_run_rows: int = 500_000  # runs with more log rows than this are spread over several tasks
    # detectors
    spike_sigma: float = 3.0
    spike_k: int = 3
    stuck_speed: float = 0.01
    stuck_secs: float = 5.0
    uncertainty_limit: float = 0.5
    yaw_error_limit: float = 0.5
    efficiency_limit: float = 0.6
    smoothness_limit: float = 2.0
    uncertainty_cap: float = 100.0
    # outlier forest
    forest_trees: int = 100
    forest_contamination: float = 0.15
    forest_seed: int = 42
    forest_min_runs: int = 10
    forest_sample: int = 256
    # geometry
    footprint: float = 0.22
    default_corridor_width: float = 1.67
    default_min_door_width: float = 1.0
    default_wall_distance: float = 0.5
    default_door_distance: float = 10.0
    default_door_width: float = 1.0
    local_door_radius: float = 1.0
    default_room_area: float = 20.0
    default_obstacle_distance: float = 10.0
    small_room_area: float = 5.0
    high_noise: float = 0.05
    near_obstacle: float = 0.5
    door_near: float = 0.5
    pass_near_distance: float = 0.5
    # learning
    min_positives: int = 5
    folds: int = 5
    train_rows: int = 100_000  # runs per mode and label that models are fitted on, at most about
    seed: int = 42
    threshold_candidates: int = 50
    threshold_min_side: int = 3
    rule_min_share: float = 0.5
    rule_min_rows: int = 3
    top_rules: int = 3
    probability_cut: float = 0.5
    # early warning
    early_fraction: float = 0.3
    early_min_samples: int = 5
    min_correlation_pairs: int = 20
    early_min_class: int = 12
    covariance_default: float = 0.01
    bins: int = 30
    extra_labels: tuple = field(default_factory=tuple)

    @property
    def robot_radius(self) -> float:
        return self.footprint / 2
