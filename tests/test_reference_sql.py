"""Every job with reference SQL returns exactly the rows of that SQL, on two fleets.

``sf0.01`` is a regular fleet; ``odd`` has nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import duckdb
import pytest

from tests.helpers import rows_of
from trackfold.config import Settings
from trackfold.plans import jobs
from trackfold.plans.reference_sql import reference_statements

TABLES = ("poses", "behaviors", "bag_messages", "run_files", "scenario_configs", "floor_plans", "map_aliases")
STATEMENTS = reference_statements()


def _duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def fleet_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, fleet_dir, name):
    job = getattr(jobs, name)
    got = job(spark, fleet_dir)
    res = _duck(fleet_dir).sql(STATEMENTS[name])
    assert list(got.columns) == list(res.columns)
    assert rows_of(got.collect()) == rows_of(res.fetchall())


SEQUENCE_JOBS = ("align_poses", "trim_idle", "kinematics", "run_metrics", "label_runs", "early_features",
                 "pose_quality_report", "sample_trajectories")


@pytest.fixture(scope="module")
def many_segments(spark):
    """Every run is cut into many small segments while this lasts; all jobs share one fleet built that way."""
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    old = {k: spark.conf.get(k, None) for k in keys}
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    jobs.forget(spark)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)
    jobs.forget(spark)


@pytest.mark.parametrize("name", SEQUENCE_JOBS)
def test_sequence_job_with_runs_cut_into_many_segments(spark, data_root, many_segments, name):
    """Order-dependent jobs give the same rows when every run is cut into many small segments."""
    folder = f"{data_root}/sf0.01"
    got = rows_of(getattr(jobs, name)(spark, folder, Settings(whole_run_rows=0)).collect())
    assert got == rows_of(_duck(folder).sql(STATEMENTS[name]).fetchall())
