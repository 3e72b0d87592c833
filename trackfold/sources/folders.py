"""Real run folders read into the fleet's raw tables: CSV logs, YAML configs, a JSON file of floor plans.

A root folder holds ``<scenario>/<digits>/`` with a run's ``poses.csv``, ``behaviors.csv``,
``rosbag2.csv`` and ``scenario.config``.  Files are parsed on the executors, each by its own
header, so columns may stand in any order and be written with dots; line breaks inside quoted
fields split no row.  A broken file or row costs nothing but itself: what can be read is kept
and the reason goes to a table of errors.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.csv as pa_csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.functions.numeric import is_finite
from trackfold.sources.runs import discover_runs, with_run_key
from trackfold.sources.scenarios import parse_configs
from trackfold.sources.tables import read_table

#: Raw table, its file in a run folder, and the typed columns taken from that file.
LOGS = {
    "poses": ("poses.csv", "frame string, timestamp double, position_x double, position_y double, position_z double, "
                           "orientation_roll double, orientation_pitch double, orientation_yaw double"),
    "behaviors": ("behaviors.csv", "timestamp double, behavior_name string, status_name string, node_name string, "
                                   "message string"),
    "bag_messages": ("rosbag2.csv", "timestamp bigint, topic string, pose_pose_position_x double, "
                                    "pose_pose_position_y double, pose_pose_position_z double, "
                                    "pose_pose_orientation_w double, pose_pose_orientation_x double, "
                                    "pose_pose_orientation_y double, pose_pose_orientation_z double, "
                                    "pose_covariance string, twist_linear_x double, twist_angular_z double"),
}
CONFIG = "scenario.config"
SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
BLOCK_BYTES = 8 << 20


def plain_path(path: str) -> str:
    """A path without its scheme and host, as the tables keep it."""
    return re.sub(SCHEME, "", path).rstrip("/")


def _plain(path: Column) -> Column:
    return F.regexp_replace(path, SCHEME, "")


def _files(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    return (reader.option("pathGlobFilter", name) if name else reader).load(root)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``, as table ``run_files``.

    Spark's scans leave out files of zero bytes, so those come from its listing, which it
    keeps on the driver in any case; they have no time of modification.
    """
    files = _files(spark, root)
    found = files.select(_plain(F.col("path")).alias("path"), F.col("length").alias("size_bytes"),
                         F.col("modificationTime").alias("modified"))
    names = spark.createDataFrame([(plain_path(unquote(f)),) for f in files.inputFiles()], "path string")
    return names.join(found, "path", "left").select(
        F.xxhash64("path").alias("inode"), "path", F.coalesce("size_bytes", F.lit(0)).cast("long").alias("size_bytes"), "modified")


def csv_rows(content: bytes, columns: list[str], errors: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of one CSV file as text, in the given columns; absent ones and empty fields are null.

    Rows with too many or too few fields are left out and noted in ``errors``.
    """
    def refuse(row) -> str:
        errors.append(f"row {row.number or '?'}: {row.actual_columns} fields instead of {row.expected_columns}")
        return "skip"

    header = next(csv.reader(io.StringIO(content[: 1 << 16].decode("utf-8-sig", "replace"), newline="")), [])
    reader = pa_csv.open_csv(
        io.BytesIO(content), pa_csv.ReadOptions(use_threads=False, block_size=BLOCK_BYTES),
        pa_csv.ParseOptions(newlines_in_values=True, invalid_row_handler=refuse),
        pa_csv.ConvertOptions(column_types={name: pa.string() for name in header}, null_values=[""],
                              strings_can_be_null=True, quoted_strings_can_be_null=False))
    places = {name.strip().replace(".", "_"): k for k, name in enumerate(header)}
    for batch in reader:
        yield pa.RecordBatch.from_arrays(
            [batch.column(places[c]).cast(pa.string()) if c in places else pa.nulls(len(batch), pa.string()) for c in columns],
            names=columns)


def read_log_files(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """All rows of the files called ``name``: path, line (from 1), the columns of ``schema`` as text, and error.

    A file's errors are rows of their own, without a line.
    """
    columns = [c.split()[0] for c in schema.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                line, errors = 0, []
                try:
                    for rows in csv_rows(content.as_py(), columns, errors):
                        n = len(rows)
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(path, n), pa.array(range(line + 1, line + n + 1), pa.int64()), *rows.columns,
                             pa.nulls(n, pa.string())], names=["path", "line", *columns, "error"])
                        line += n
                except (pa.ArrowException, csv.Error) as reason:  # this file can't be read any further; the others can
                    errors.append(f"after row {line}: {reason}")
                if errors:
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(path, len(errors)), pa.nulls(len(errors), pa.int64()),
                         *[pa.nulls(len(errors), pa.string())] * len(columns), pa.array(errors)],
                        names=["path", "line", *columns, "error"])

    out = ", ".join(["path string", "line long", *[f"{c} string" for c in columns], "error string"])
    return _files(spark, root, name).select(_plain(F.col("path")).alias("path"), "content").mapInArrow(parse, out)


def read_plan_file(spark: SparkSession, path: str) -> DataFrame:
    """Table ``floor_plans`` from one JSON file: a list ``maps`` of maps with their spaces, in file order."""
    space = "struct<space_name:string,corners:array<array<double>>,door:array<array<double>>>"
    whole = spark.read.schema(f"maps array<struct<map:string,spaces:array<{space}>>>").json(path, multiLine=True)
    return whole.select(F.posexplode("maps").alias("map_order", "m")).select(
        "m.map", "map_order", F.lit(plain_path(path)).alias("source_file"), "m.spaces")


def ingest_folders(spark: SparkSession, root: str, plan_file: str, out: str) -> None:
    """Write the raw tables and ``file_errors`` (path, error) as ``<out>/<table>.parquet``.

    Other jobs can then read ``out`` with ``Settings(root=plain_path(root))``.
    """
    run_files = list_files(spark, root)
    run_files.write.parquet(f"{out}/run_files.parquet")
    errors = None
    for table, (name, schema) in LOGS.items():
        # Written once as text, so files are parsed a single time for rows and errors.
        read_log_files(spark, root, name, schema).write.parquet(f"{out}/as_read/{table}.parquet")
        rows = read_table(spark, f"{out}/as_read", table)
        typed = [F.expr(f"try_cast({c.split()[0]} as {c.split()[1]})").alias(c.split()[0]) for c in schema.split(", ")]
        rows.filter("line is not null").select("path", "line", *typed).write.parquet(f"{out}/{table}.parquet")
        bad = rows.filter("error is not null").select("path", "error")
        errors = bad if errors is None else errors.unionByName(bad)
    texts = _files(spark, root, CONFIG).select(
        _plain(F.col("path")).alias("path"), F.expr("coalesce(try_validate_utf8(string(content)), '')").alias("text"))
    empty = read_table(spark, out, "run_files").filter(F.col("path").endswith(f"/{CONFIG}") & (F.col("size_bytes") == 0))
    texts.unionByName(empty.select("path", F.lit("").alias("text"))).write.parquet(f"{out}/scenario_configs.parquet")
    configs = parse_configs(read_table(spark, out, "scenario_configs"), plain_path(root))
    errors.unionByName(configs.filter("not parsed").select("path", "error")).write.parquet(f"{out}/file_errors.parquet")
    read_plan_file(spark, plan_file).write.parquet(f"{out}/floor_plans.parquet")


def file_report(spark: SparkSession, tables: str, root: str) -> DataFrame:
    """What came of every expected file of every run: scenario, run_id, file, status, n_rows, first_t, last_t.

    ``tables`` is where ``ingest_folders`` wrote.  A file is missing, empty (no bytes or no rows),
    failed or ok; the times are the least and greatest finite ones of a log, as written.
    """
    root = plain_path(root)
    listing = read_table(spark, tables, "run_files")
    runs = discover_runs(listing, root).select("scenario", "run_dir", "run_id", F.explode(
        F.array(*[F.lit(f) for f in (*(name for name, _ in LOGS.values()), CONFIG)])).alias("file"))
    listed = with_run_key(listing, root).select("scenario", "run_dir", F.col("file_name").alias("file"), "path", "size_bytes")
    time = F.when(is_finite(F.col("timestamp").cast("double")), F.col("timestamp").cast("double"))
    read = None
    for table in LOGS:
        part = read_table(spark, tables, table).groupBy("path").agg(
            F.count(F.lit(1)).alias("n_rows"), F.min(time).alias("first_t"), F.max(time).alias("last_t"))
        read = part if read is None else read.unionByName(part)
    broken = read_table(spark, tables, "file_errors").select("path", F.lit(True).alias("broken")).distinct()
    is_config, rows = F.col("file") == CONFIG, F.coalesce("n_rows", F.lit(0))
    status = (F.when(F.col("path").isNull(), "missing").when(F.col("size_bytes") == 0, "empty")
              .when(F.col("broken") & (rows == 0), "failed").when(~is_config & (rows == 0), "empty").otherwise("ok"))
    return runs.join(listed, ["scenario", "run_dir", "file"], "left").join(read, "path", "left").join(
        broken, "path", "left").withColumn("status", status).select(
        "scenario", "run_id", "file", "status",
        F.when(is_config, (F.col("status") == "ok").cast("long")).otherwise(rows).alias("n_rows"), "first_t", "last_t")
