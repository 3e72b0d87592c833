"""Prediction records as JSON: one object per run and mode, null fields written out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORD_COLUMNS = ("scenario_name", "run_id", "mode", "predicted_anomalies", "anomaly_probabilities",
                  "explanations", "fol_rules", "matched_rules", "metrics", "confidence")
RECORD_SCHEMA = (
    "scenario_name string, run_id int, mode string, predicted_anomalies array<string>, "
    "anomaly_probabilities map<string,double>, explanations map<string,string>, fol_rules map<string,string>, "
    "matched_rules map<string,string>, metrics struct<mean_pos_error:double,rmse_pos:double,"
    "mean_yaw_error:double,path_efficiency:double,duration:double,mean_amcl_uncertainty:double>, "
    "confidence double"
)


def write_prediction_records(predictions: DataFrame, path: str) -> None:
    """Write prediction rows as JSON lines, keeping null fields (``ignoreNullFields=false``)."""
    predictions.select(*RECORD_COLUMNS).write.mode("overwrite").option(
        "ignoreNullFields", "false").json(path)


def read_prediction_records(spark: SparkSession, path: str) -> DataFrame:
    """Read prediction records back with their declared schema."""
    return spark.read.schema(RECORD_SCHEMA).json(path)
