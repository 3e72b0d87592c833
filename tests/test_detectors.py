"""Hand-computed cases for the detectors, covariance cleaning and run metrics properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of
from trackfold.operators import detect, early
from trackfold.plans.fleet import Fleet
from trackfold.sources.localizer import clean_covariances

K = ["scenario", "run_id"]


def _samples(spark, series: dict):
    rows = [(name, 1, float(t), float(v)) for name, pts in series.items() for t, v in pts]
    return spark.createDataFrame(rows, "scenario string, run_id int, t double, value double")


def test_error_spike_needs_k_consecutive_samples(spark):
    # over/not patterns over a fleet limit of 1.0 (baseline mean 1.0, std 0)
    series = {"a": [1, 1, 0, 1, 1], "b": [0, 1, 1, 1], "c": [0, 0, 0]}
    df = _samples(spark, {k: [(i, 2.0 if h else 0.5) for i, h in enumerate(v)] for k, v in series.items()})
    df = df.withColumnRenamed("value", "pos_error")
    base = spark.createDataFrame([(1.0, 0.0, 3)], "mean_pos_error double, std_pos_error double, n_samples long")
    got = {r["scenario"]: r["position_error_spike"] for r in detect.flag_error_spike(df, base, 3.0, 3).collect()}
    assert got == {"a": False, "b": True, "c": False}


def test_stuck_boundary_and_open_episode(spark):
    slow, fast = 0.0, 1.0
    series = {
        "exactly_five": [(0, fast), (1, slow), (6, fast), (7, fast)],
        "over_five": [(0, fast), (1, slow), (3, slow), (6.5, fast)],
        "open_at_end": [(0, fast), (1, slow), (20, slow)],
    }
    df = _samples(spark, series).withColumnRenamed("value", "linear_vel")
    got = {r["scenario"]: r["stuck"] for r in detect.flag_stuck(df, 0.01, 5.0).collect()}
    assert got == {"exactly_five": False, "over_five": True, "open_at_end": False}


def test_clean_covariances_defaults(spark):
    good = "[" + ", ".join(str(0.5 if i % 7 == 0 else 0.1) for i in range(36)) + "]"
    multi = good.replace(", ", "\n ")
    short = "[" + " ".join("0.1" for _ in range(35)) + "]"
    negative = good.replace("[0.5", "[-0.5", 1)
    nan_diag = good.replace("[0.5", "[nan", 1)
    nan_off = good.replace(", 0.1", ", nan", 1)
    word = good.replace(", 0.1", ", abc", 1)
    texts = [good, multi, short, negative, nan_diag, nan_off, word, None]
    loc = spark.createDataFrame([("s", 1, i, t) for i, t in enumerate(texts)],
                                "scenario string, run_id int, seq long, cov_text string")
    got = {r["seq"]: (r["cov_valid"], r["cov"][0], r["cov"][1]) for r in clean_covariances(loc).collect()}
    assert got[0] == (True, 0.5, 0.1)
    assert got[1] == (True, 0.5, 0.1)
    for bad in (2, 3, 4, 6, 7):
        assert got[bad] == (False, 0.01, 0.0)
    assert got[5][0] is True


def test_run_metrics_ignore_translation_and_partitioning(spark, data_root):
    folder = f"{data_root}/sf0.001"
    names = ("poses", "behaviors", "bag_messages", "run_files", "scenario_configs", "floor_plans", "map_aliases")
    tables = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in names}
    base = Fleet(spark, None, materialize=False, tables=tables).run_metrics
    moved = dict(tables)
    moved["poses"] = tables["poses"].withColumn("position_x", F.col("position_x") + 123.0).withColumn(
        "position_y", F.col("position_y") - 45.0).repartition(7)
    shifted = Fleet(spark, None, materialize=False, tables=moved).run_metrics
    cols = ["scenario", "run_id", "mean_pos_error", "rmse_pos", "mean_yaw_error", "executed_path_length",
            "mean_linear_velocity", "duration", "mean_amcl_uncertainty"]
    assert rows_of(base.select(*cols).collect(), 5) == rows_of(shifted.select(*cols).collect(), 5)
    assert base.count() > 0


def test_early_uncertainty_reads_each_covariance_once(spark):
    """Mean and median take the one number they need from a pinned table, so covariance texts are parsed once."""
    window = spark.createDataFrame([("a", 1, 0.0), ("a", 1, 10.0), ("b", 1, 0.0), ("b", 1, 1.0)], "scenario string, run_id int, t double")
    # made-up covariance texts; the last is broken and counts as the default matrix
    texts = [" ".join(str(v) if i in (0, 7) else "0" for i in range(36)) for v in (0.5, 2.0, 4.5)] + ["broken"]
    rows = [("a", 1, i, float(i), text) for i, text in enumerate(texts)]
    beliefs = clean_covariances(
        spark.createDataFrame(rows, "scenario string, run_id int, seq long, t double, cov_text string"), keep=("t",))
    pinned = []

    def pin(df):
        pinned.append(df.persist())
        return pinned[-1]

    out = early.early_uncertainty(window, beliefs, pin=pin)
    got = {r["scenario"]: r for r in out.collect()}
    assert got["a"]["early_amcl_median"] == pytest.approx((1.0 + 2.0) / 2)
    assert got["a"]["early_amcl_max"] == pytest.approx(3.0)
    assert got["b"]["early_amcl_mean"] is None
    assert len(pinned) == 1 and pinned[0].columns == ["scenario", "run_id", "u"]
