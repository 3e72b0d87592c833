"""Keep the run metrics table current while pose, bag and listing rows arrive as streams.

Design:

* The three raw streams (``poses``, ``bag_messages``, ``run_files``) are unioned into
  one stream of ``(source, scenario, run_id, payload)`` rows, so one micro-batch sees every
  arrival and one writer owns the metrics table.
* Each micro-batch first lands its rows in a raw store partitioned by table, scenario
  and batch id.  Landing overwrites exactly that batch's folders, so a batch replayed
  after a restart rewrites the same files: no loss, no duplicates.
* The runs touched by the batch are recomputed from everything landed so far (only
  the touched scenarios' partitions are read) with the same plan as the batch job.
* The metrics table is a series of snapshots ``v=<batch id>``: the previous snapshot
  without the touched runs, plus their fresh rows (runs that stopped being valid
  simply drop out).  A snapshot is committed by a marker file written after it, and
  readers take the newest committed one.

Streaming progress (offsets and commits) lives in the query's checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql import types as T

from trackfold.config import METRIC_COLUMNS, Settings
from trackfold.sources.runs import with_run_key

K = ["scenario", "run_id"]
SOURCES = ("poses", "bag_messages", "run_files")
# A batch takes all files that have arrived, up to this size: every batch computes its runs anew, however few their new rows.
BATCH_BYTES = 2 << 30
METRICS_SCHEMA = T.StructType(
    [T.StructField("scenario", T.StringType()), T.StructField("run_id", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in METRIC_COLUMNS]
)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def latest_snapshot(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """The newest committed snapshot of a metrics table (empty if none), optionally older than ``before``."""
    fs, root = _hadoop_fs(spark, table_dir)
    best = None
    if fs.exists(root):
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("_committed_v="):
                v = int(name.split("=", 1)[1])
                if before is not None and v >= before:
                    continue
                best = v if best is None or v > best else best
    if best is None:
        return spark.createDataFrame([], METRICS_SCHEMA)
    return spark.read.schema(METRICS_SCHEMA).parquet(f"{table_dir.rstrip('/')}/v={best}")


def commit_snapshot(spark: SparkSession, table: DataFrame, table_dir: str, version: int) -> None:
    """Write snapshot ``version`` and then its commit marker (a rewrite of the same version is allowed)."""
    out = f"{table_dir.rstrip('/')}/v={version}"
    table.select(*[f.name for f in METRICS_SCHEMA.fields]).write.mode("overwrite").parquet(out)
    fs, _ = _hadoop_fs(spark, table_dir)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/_committed_v={version}")
    fs.create(marker, True).close()


def merge_runs(previous: DataFrame, touched: DataFrame, fresh: DataFrame) -> DataFrame:
    """Previous rows of untouched runs, plus fresh rows of touched runs (absent ones deleted)."""
    keep = previous.join(touched.select(*K).distinct(), K, "left_anti")
    return keep.unionByName(fresh.select(*[f.name for f in METRICS_SCHEMA.fields]))


def recompute(spark: SparkSession, tables: dict[str, DataFrame], touched: DataFrame, settings: Settings):
    """The fleet of the touched runs, from the given raw tables (already narrowed to them).

    Its ``run_metrics`` are the fresh rows; call ``release`` once they are written.
    """
    from trackfold.plans.fleet import Fleet

    keyed = {}
    for name, df in tables.items():
        k = with_run_key(df, settings.root).join(touched.select(*K).distinct(), K, "left_semi")
        keyed[name] = k.drop("scenario", "run_dir", "file_name", "run_id")
    return Fleet(spark, None, settings, materialize=False, tables=keyed)


def _payload_stream(stream: DataFrame, source: str, root: str) -> DataFrame:
    keyed = with_run_key(stream, root)
    return keyed.select(
        F.lit(source).alias("source"),
        F.coalesce(F.col("scenario"), F.lit("")).alias("scenario"),
        "run_id",
        F.to_json(F.struct(*[F.col(c) for c in stream.columns])).alias("payload"),
    )


class IncrementalRunMetrics:
    """A restartable streaming job that maintains ``<store>/metrics`` from landing folders."""

    def __init__(self, spark: SparkSession, landing: dict[str, str], schemas: dict[str, T.StructType],
                 store: str, checkpoint: str, settings: Settings | None = None):
        self.spark = spark
        self.landing = landing
        self.schemas = schemas
        self.store = store.rstrip("/")
        self.checkpoint = checkpoint
        self.settings = settings or Settings()

    @property
    def metrics_dir(self) -> str:
        return f"{self.store}/metrics"

    def raw_dir(self, source: str) -> str:
        return f"{self.store}/raw/{source}"

    def _stream(self) -> DataFrame:
        parts = []
        for source in SOURCES:
            s = self.spark.readStream.schema(self.schemas[source]).option("maxBytesPerTrigger", BATCH_BYTES).parquet(
                self.landing[source])
            parts.append(_payload_stream(s, source, self.settings.root))
        return reduce(DataFrame.unionByName, parts)

    def _land(self, batch: DataFrame, batch_id: int) -> None:
        for source in SOURCES:
            rows = batch.filter(F.col("source") == source)
            parsed = rows.select("scenario", F.from_json("payload", self.schemas[source]).alias("r")).select(
                "scenario", "r.*")
            parsed.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic").partitionBy("scenario", "batch").parquet(self.raw_dir(source))

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        batch = batch.persist()
        self._land(batch, batch_id)
        scenarios = [r["scenario"] for r in batch.select("scenario").distinct().collect() if r["scenario"]]
        if scenarios:
            tables = {}
            for source in SOURCES:
                # With the known schema, a source that has had no rows yet reads as an empty table.
                schema = StructType([*self.schemas[source].fields, StructField("scenario", StringType()),
                                     StructField("batch", LongType())])
                df = spark.read.schema(schema).parquet(self.raw_dir(source)).filter(F.col("scenario").isin(scenarios))
                tables[source] = df.drop("scenario", "batch")
            # Kept, as every table of the touched runs is narrowed by it.
            touched = batch.filter((F.col("scenario") != "") & F.col("run_id").isNotNull()).select(*K).distinct().persist()
            fleet = recompute(spark, tables, touched, self.settings)
            merged = merge_runs(latest_snapshot(spark, self.metrics_dir, before=batch_id), touched,
                                fleet.run_metrics).persist()
            commit_snapshot(spark, merged, self.metrics_dir, batch_id)
            merged.unpersist()
            fleet.release()
            touched.unpersist()
        batch.unpersist()

    def start(self, available_now: bool = True):
        """Start (or resume from the checkpoint) the streaming query."""
        writer = self._stream().writeStream.foreachBatch(self._process).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def table(self) -> DataFrame:
        """The newest committed metrics table."""
        return latest_snapshot(self.spark, self.metrics_dir)
