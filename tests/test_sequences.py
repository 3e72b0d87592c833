"""Segmented order-dependent work: a run far larger than the others is spread over many
segments, and every carried value must equal a whole-run computation in pandas."""

from __future__ import annotations

import contextlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from trackfold.functions.sequences import (
    SEG,
    WHOLE,
    by_run,
    in_steps,
    parts_by_run,
    run_totals,
    segment,
    together,
    with_neighbours,
    with_running,
)
from trackfold.functions.stats import exact_median
from trackfold.plans.fleet import Fleet
from trackfold.sources.runs import log_sizes

K = ["scenario", "run_id"]


@contextlib.contextmanager
def many_segments(spark, partitions: int = 64):
    """Small range partitions that are not merged back, so large runs cross many segments."""
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    old = {k: spark.conf.get(k, None) for k in keys}
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.fixture(scope="module")
def series() -> pd.DataFrame:
    rng = np.random.default_rng(7)
    parts = []
    # one run holding most rows, a small run, a one-row run and a run with repeated values
    for scenario, run_id, n in (("hot", 1, 4000), ("small", 1, 6), ("single", 2, 1), ("flat", 3, 40)):
        t = np.sort(rng.choice(np.arange(10 * n + 10), size=n, replace=False)).astype(float) / 10.0
        v = rng.normal(size=n) if scenario != "flat" else np.round(rng.normal(size=n))
        parts.append(pd.DataFrame({"scenario": scenario, "run_id": run_id, "t": t, "v": v}))
    df = pd.concat(parts, ignore_index=True)
    df.loc[df.sample(frac=0.05, random_state=3).index, "v"] = np.nan
    return df


def _segmented(spark, pdf):
    sdf = spark.createDataFrame(pdf.astype({"run_id": "int32"})).withColumn(
        "v", F.when(~F.isnan("v"), F.col("v"))
    )
    return segment(sdf, K, ["t"]).persist()


def _expected(pdf: pd.DataFrame) -> pd.DataFrame:
    g = pdf.sort_values([*K, "t"]).groupby(K, group_keys=False)
    out = pdf.sort_values([*K, "t"]).copy()
    out["prev1_v"] = g["v"].shift(1)
    out["prev2_v"] = g["v"].shift(2)
    out["prev1_t"] = g["t"].shift(1)
    out["next1_t"] = g["t"].shift(-1)
    # a running max carries the earlier maximum through null values
    out["run_max"] = g["v"].cummax()
    out["run_max"] = out.groupby(K)["run_max"].ffill()
    out["rn"] = g.cumcount() + 1
    return out


def test_hot_run_spans_many_segments(spark, series):
    with many_segments(spark):
        seg = _segmented(spark, series)
        counts = {r["scenario"]: r["n"] for r in seg.groupBy("scenario").agg(F.countDistinct(SEG).alias("n")).collect()}
    assert counts["hot"] > 10
    assert counts["single"] == 1


def test_neighbours_equal_shifts(spark, series):
    with many_segments(spark):
        seg = _segmented(spark, series)
        got = with_neighbours(seg, K, "t", ["t", "v"], lags=2, leads=1).toPandas()
    exp = _expected(series)
    merged = exp.merge(got, on=[*K, "t"], suffixes=("", "_got"))
    assert len(merged) == len(series)
    for c in ("prev1_v", "prev2_v", "prev1_t", "next1_t"):
        a, b = merged[c].to_numpy(dtype=float), merged[f"{c}_got"].to_numpy(dtype=float)
        assert np.array_equal(np.isnan(a), np.isnan(b)), c
        assert np.allclose(a[~np.isnan(a)], b[~np.isnan(b)]), c


def test_running_and_totals_equal_whole_run(spark, series):
    with many_segments(spark):
        seg = _segmented(spark, series)
        got = with_running(seg, K, ["t"], "run_max", "max", F.col("v"))
        got = with_running(got, K, ["t"], "rn", "count", F.lit(1))
        got = run_totals(got, K, {"n": ("count", F.lit(1)), "v_sum": ("sum", F.col("v"))}).toPandas()
    exp = _expected(series)
    merged = exp.merge(got, on=[*K, "t"], suffixes=("", "_got"))
    a, b = merged["run_max"].to_numpy(dtype=float), merged["run_max_got"].to_numpy(dtype=float)
    assert np.array_equal(np.isnan(a), np.isnan(b))
    assert np.allclose(a[~np.isnan(a)], b[~np.isnan(b)])
    assert (merged["rn"] == merged["rn_got"]).all()
    sizes = series.groupby(K).size().rename("n_exp").reset_index()
    sums = series.groupby(K)["v"].sum().rename("sum_exp").reset_index()
    check = merged.merge(sizes, on=K).merge(sums, on=K)
    assert (check["n"] == check["n_exp"]).all()
    assert np.allclose(check["v_sum"], check["sum_exp"])


def test_exact_median_of_a_hot_group(spark, series):
    with many_segments(spark):
        sdf = spark.createDataFrame(series.astype({"run_id": "int32"})).withColumn(
            "v", F.when(~F.isnan("v"), F.col("v"))
        )
        got = {(r["scenario"], r["run_id"]): r["m"] for r in exact_median(sdf, K, "v", "m").collect()}
    exp = series.dropna().groupby(K)["v"].median()
    assert set(got) == set(exp.index)
    for key, m in exp.items():
        assert got[key] == pytest.approx(m)


def test_only_large_runs_are_cut(spark, series):
    """Small runs stay whole and need no join with a summary; a large one still gets its values across segments."""
    sdf = spark.createDataFrame(series.astype({"run_id": "int32"})).withColumn("v", F.when(~F.isnan("v"), F.col("v")))
    sizes = sdf.groupBy(*K).agg(F.count("t").alias("n"))
    with many_segments(spark):
        dealt = by_run(sdf, K, ["t"], sizes, whole_rows=1000)
        assert {r["scenario"] for r in dealt.filter(F.col(SEG) != WHOLE).select("scenario").distinct().collect()} == {"hot"}
        got = with_running(with_neighbours(dealt, K, "t", ["v"], lags=2), K, ["t"], "rn", "count", F.lit(1))
        got = run_totals(got, K, {"n": ("count", F.lit(1))}).toPandas()
        whole = run_totals(by_run(sdf, K, ["t"], sizes, whole_rows=10_000), K, {"n": ("count", F.lit(1))})
        assert "Join" not in whole._jdf.queryExecution().optimizedPlan().toString()
    merged = _expected(series).merge(got, on=[*K, "t"], suffixes=("", "_got"))
    assert len(merged) == len(series) and (merged["rn"] == merged["rn_got"]).all()
    assert np.array_equal(merged["prev2_v"], merged["prev2_v_got"].astype(float), equal_nan=True)
    assert (merged["n"] == merged.groupby(K)["t"].transform("size")).all()


def test_steps_over_large_runs_read_each_step_once(spark, series):
    """Steps that each join segments with their summaries don't repeat the steps before them."""
    sdf = spark.createDataFrame(series.astype({"run_id": "int32"})).withColumn("v", F.when(~F.isnan("v"), F.col("v")))
    sizes = sdf.groupBy(*K).agg(F.count("t").alias("n"))

    def step(i):
        return lambda df: run_totals(with_neighbours(df, K, "t", ["v"], prefix=f"s{i}_"), K, {f"n{i}": ("count", F.lit(1))})

    with many_segments(spark):
        parts = in_steps(parts_by_run(sdf, K, ["t"], sizes, whole_rows=1000), K, [step(i) for i in range(4)])
        # Whole runs only meet the list of large ones, to leave them out.
        assert parts[0]._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
        assert [p.is_cached for p in parts] == [False, True]
        got = together(parts).toPandas()
    merged = _expected(series).merge(got, on=[*K, "t"], suffixes=("", "_got"))
    assert len(merged) == len(series) and (merged["n3"] == merged.groupby(K)["t"].transform("size")).all()
    assert np.array_equal(merged["prev1_v"], merged["s3_prev1_v"].astype(float), equal_nan=True)


def test_paths_are_matched_once_per_file(spark):
    """Sizes of logs come from one look at each file's path, not at that of every row."""
    rows = [(f"/data/r/hall/{run}/poses.csv", line) for run in ("1", "01", "2", "x", "99999999999") for line in range(3)]
    log = spark.createDataFrame([*rows, ("/data/r/hall/1/other.csv", 0)], "path string, line long")
    sizes = log_sizes(log, "/data/r", "poses.csv")
    assert sorted(map(tuple, sizes.collect())) == [("hall", 1, 6), ("hall", 2, 3)]
    plan = sizes._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" in plan and "RLIKE" not in plan[plan.index("Aggregate [path"):]


def test_whole_runs_are_dealt_over_all_tasks(spark):
    """Work on whole runs keeps its number of tasks, however well the rows compress."""
    poses = spark.createDataFrame([("/data/nav_runs/hall/1/poses.csv", line) for line in range(9)], "path string, line long")
    rows = spark.range(9).selectExpr("concat('hall', id % 1) AS scenario", "int(1 + id % 1) AS run_id", "double(id) AS t", "-1 AS seg")
    dealt = Fleet(spark, None, tables={"poses": poses}).per_run(rows, lambda df: with_running(df, K, ["t"], "n", "count", F.lit(1)))
    assert dealt.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism > 1
    assert sorted(r["n"] for r in dealt.collect()) == list(range(1, 10))
