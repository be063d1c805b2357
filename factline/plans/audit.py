"""The run audit: one record per fact-job run, appended to its own table."""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("job_name", T.StringType()),
        T.StructField("correlation_id", T.StringType()),
        T.StructField("input_row_count", T.LongType()),
        T.StructField("output_row_count", T.LongType()),
        T.StructField("dropped_rows", T.LongType()),
        T.StructField("drop_percentage", T.DoubleType()),
        T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


@dataclass
class RunMetrics:
    """Counts and outcome of one run. Status goes from running to success or failed.

    ``dropped_rows`` is the summed input minus the output; the percentage is
    of the summed input, to 2 places, and 0.0 when there was no input.
    """

    job_name: str
    correlation_id: str
    input_row_count: int = 0
    output_row_count: int = 0
    status: str = "running"
    error: str | None = None
    started: float = field(default_factory=time.monotonic)
    duration_seconds: float = 0.0

    @property
    def dropped_rows(self) -> int:
        return self.input_row_count - self.output_row_count

    @property
    def drop_percentage(self) -> float:
        if self.input_row_count <= 0:
            return 0.0
        return round(self.dropped_rows / self.input_row_count * 100, 2)

    def _finish(self) -> None:
        self.duration_seconds = round(max(0.0, time.monotonic() - self.started), 2)

    def mark_success(self, output_rows: int) -> None:
        self.output_row_count = output_rows
        self.status = "success"
        self.error = None
        self._finish()

    def mark_failure(self, error: str) -> None:
        self.output_row_count = 0
        self.status = "failed"
        self.error = error
        self._finish()

    def row(self) -> tuple:
        return (
            self.job_name,
            self.correlation_id,
            int(self.input_row_count),
            int(self.output_row_count),
            int(self.dropped_rows),
            float(self.drop_percentage),
            float(self.duration_seconds),
            self.status,
            self.error,
        )


def metrics_frame(spark: SparkSession, metrics: RunMetrics) -> DataFrame:
    return spark.createDataFrame([metrics.row()], AUDIT_SCHEMA)


def append_audit(spark: SparkSession, audit_root: str, metrics: RunMetrics) -> None:
    """Append the run's record to the audit table (Parquet, append mode)."""
    metrics_frame(spark, metrics).coalesce(1).write.mode("append").parquet(audit_root)


def read_audit(spark: SparkSession, audit_root: str) -> DataFrame:
    return spark.read.schema(AUDIT_SCHEMA).parquet(audit_root)
