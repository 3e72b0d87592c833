"""Localizer (AMCL) beliefs from the wide bag table, their covariances and headings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfold.functions.angles import quaternion_yaw
from trackfold.sources.runs import run_file_rows

LOCALIZER_TOPIC = "/amcl_pose"
# Row-major indices of the diagonal of a 6x6 covariance matrix.
DIAGONAL = (0, 7, 14, 21, 28, 35)
# A token of the covariance text that reads as a decimal number, nan or inf.
NUMBER_TOKEN = r"(?i)^[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)$"


def read_localizer(bag_raw: DataFrame, root: str, topic: str = LOCALIZER_TOPIC) -> DataFrame:
    """Localizer rows of every run; the topic filter is pushed into the Parquet scan."""
    rows = run_file_rows(
        bag_raw.filter(F.col("topic") == topic).select(
            "path",
            "line",
            "timestamp",
            "pose_pose_position_x",
            "pose_pose_position_y",
            "pose_pose_position_z",
            "pose_pose_orientation_w",
            "pose_pose_orientation_x",
            "pose_pose_orientation_y",
            "pose_pose_orientation_z",
            "pose_covariance",
        ),
        root,
        "rosbag2.csv",
    ).filter(F.col("run_id").isNotNull())
    return rows.dropDuplicates(["path", "line"]).select(
        "scenario",
        "run_id",
        F.col("line").alias("seq"),
        F.col("timestamp").alias("t_ns"),
        (F.col("timestamp") / F.lit(1e9)).alias("t"),
        F.col("pose_pose_position_x").alias("x"),
        F.col("pose_pose_position_y").alias("y"),
        F.coalesce(F.col("pose_pose_position_z"), F.lit(0.0)).alias("z"),
        F.col("pose_pose_orientation_w").alias("qw"),
        F.col("pose_pose_orientation_x").alias("qx"),
        F.col("pose_pose_orientation_y").alias("qy"),
        F.col("pose_pose_orientation_z").alias("qz"),
        F.col("pose_covariance").alias("cov_text"),
    )


def clean_covariances(localizer: DataFrame, default_variance: float = 0.01, keep: tuple = ()) -> DataFrame:
    """Parse each covariance text into 36 doubles; unusable matrices become ``default_variance * I``.

    Usable means exactly 36 numeric tokens with a finite, non-negative diagonal.
    Everything stays in Catalyst expressions (``split``, ``transform``, ``forall``).
    ``keep`` names further columns of ``localizer`` to return.
    """
    tokens = F.filter(
        F.split(F.regexp_replace(F.col("cov_text"), r"[\[\]]", ""), r"[,\s]+"), lambda s: s != ""
    )
    numbers = F.transform("tokens", lambda s: s.try_cast("double"))
    diag = F.array(*[F.lit(i) for i in DIAGONAL])
    usable = (
        F.col("cov_text").isNotNull()
        & (F.size("tokens") == 36)
        & F.forall("tokens", lambda s: s.rlike(NUMBER_TOKEN))
        & F.forall(
            diag,
            lambda i: F.element_at(F.col("numbers"), i + 1).isNotNull()
            & (F.abs(F.element_at(F.col("numbers"), i + 1)) < F.lit(float("inf")))
            & (F.element_at(F.col("numbers"), i + 1) >= 0),
        )
    )
    default = F.array(*[F.lit(default_variance if i in DIAGONAL else 0.0) for i in range(36)])
    return (
        localizer.select("scenario", "run_id", "seq", "cov_text", *keep)
        .withColumn("tokens", tokens)
        .withColumn("numbers", numbers)
        .withColumn("cov_valid", F.coalesce(usable, F.lit(False)))
        .select(
            "scenario",
            "run_id",
            "seq",
            F.when(F.col("cov_valid"), F.col("numbers")).otherwise(default).alias("cov"),
            "cov_valid",
            *keep,
        )
    )


def localizer_headings(localizer: DataFrame) -> DataFrame:
    """Heading of every localizer belief from its quaternion."""
    return localizer.select(
        "scenario",
        "run_id",
        "seq",
        "t",
        quaternion_yaw(F.col("qw"), F.col("qx"), F.col("qy"), F.col("qz")).alias("yaw"),
    )
