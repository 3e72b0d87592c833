"""The streaming job that keeps the run metrics current."""

from __future__ import annotations

import pytest

from trackfold.config import Settings
from trackfold.streaming import run_metrics
from trackfold.streaming.run_metrics import SOURCES, IncrementalRunMetrics


def test_files_that_wait_are_taken_together(spark, data_root, tmp_path):
    """Every batch computes its runs anew, so a run whose rows lie in four files must not be computed four times."""
    landing = {s: str(tmp_path / s) for s in SOURCES}
    tables = {s: spark.read.parquet(f"{data_root}/sf0.001/{s}.parquet") for s in SOURCES}
    for source, table in tables.items():
        table.repartition(4).write.parquet(landing[source])
    job = IncrementalRunMetrics(spark, landing, {s: t.schema for s, t in tables.items()}, str(tmp_path / "store"),
                                str(tmp_path / "checkpoint"))
    job.start().awaitTermination()
    assert len(list((tmp_path / "store/metrics").glob("_committed_v=*"))) == 1


def test_touched_runs_are_found_once_per_batch(spark, tmp_path, monkeypatch):
    """Every table is narrowed to the touched runs, so they must not be sought in all arrived rows each time."""
    root = Settings().root.rstrip("/")
    files = spark.createDataFrame([(f"{root}/hall/{name}", 10) for name in ("1/poses.csv", "1/rosbag2.csv", "2/poses.csv", "notes.txt")],
                                  "path string, size_bytes long")
    job = IncrementalRunMetrics(spark, {}, {s: files.schema for s in SOURCES}, str(tmp_path / "store"), str(tmp_path / "checkpoint"))
    seen = []

    class Stop(Exception):
        pass

    def recompute(_spark, _tables, touched, _settings):
        seen.append((touched.storageLevel.useMemory, sorted(map(tuple, touched.collect()))))
        raise Stop

    monkeypatch.setattr(run_metrics, "recompute", recompute)
    with pytest.raises(Stop):
        job._process(run_metrics._payload_stream(files, "run_files", root), 0)
    assert seen == [(True, [("hall", 1), ("hall", 2)])]
