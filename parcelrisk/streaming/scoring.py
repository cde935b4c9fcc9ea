"""Streaming risk scoring, alerting and request quarantine.

Requests are read as a file stream in arrival order. Each request is scored on
its own (no state across rows): stream-static joins with the bundle's lookups
and the pipeline's row-wise transform, exactly as in batch scoring, so the
streamed scores equal the batch scores for the same rows. Each output is an
append-only Parquet table with its own checkpoint; the file sink commits a
batch together with its checkpoint entry, so a restart after a stop resumes
without lost or repeated rows.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelrisk.operators.scoring import REQUEST_KEYS, complete_requests, score
from parcelrisk.session import _is_local, _local_path
from parcelrisk.sources.bundle import Bundle
from parcelrisk.sources.requests import parse_requests, rejects, valid_requests
from parcelrisk.sources.tables import RAW_SCHEMAS, bind

ALERT_LEVELS = ["medium", "high"]


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a one-file glob."""
    if _is_local(path) and os.path.isfile(_local_path(path)):
        folder, name = os.path.split(path)
        return f"{folder}/[{name[0]}]{name[1:]}"
    return path


def request_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw requests arriving as Parquet files under ``path``, bound to the request schema."""
    schema = ", ".join(f"{c} {t}" for c, t in RAW_SCHEMAS["risk_requests"].items())
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return bind(reader.parquet(stream_source_path(path)), "risk_requests")


def scored_stream(requests: DataFrame, bundle: Bundle) -> DataFrame:
    """Scores of the valid requests of a request stream."""
    valid = valid_requests(parse_requests(requests))
    return score(complete_requests(valid, bundle.baseline, bundle.routes), bundle, REQUEST_KEYS)


def alert_stream(scores: DataFrame) -> DataFrame:
    """Medium and high risk scores."""
    return scores.where(F.col("risk_level").isin(ALERT_LEVELS))


def reject_stream(requests: DataFrame) -> DataFrame:
    """Invalid requests with payload and reason."""
    return rejects(parse_requests(requests))


@dataclass
class StreamOutputs:
    """Folders of the three append-only outputs and of their checkpoints."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}/data"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/{name}/checkpoint"


def start_scoring_streams(
    spark: SparkSession,
    requests_path: str,
    bundle: Bundle,
    outputs: StreamOutputs,
    available_now: bool = True,
    files_per_batch: int | None = None,
    processing_time: str = "10 seconds",
) -> list[StreamingQuery]:
    """Start the scores, alerts and rejects streams over the requests under ``requests_path``.

    With ``available_now`` the streams process what has arrived and stop;
    otherwise they keep running on a processing-time trigger. Alerts are read
    from the written scores, so each request is scored once.
    """
    requests = request_stream(spark, requests_path, files_per_batch)
    scores = scored_stream(requests, bundle)
    started = [
        start_stream(scores, "scores", outputs, available_now, processing_time),
        start_stream(reject_stream(requests), "rejects", outputs, available_now, processing_time),
    ]
    if available_now:
        run_until_caught_up(started)
    written_scores = spark.readStream.schema(scores.schema).parquet(outputs.table("scores"))
    return [*started, start_stream(alert_stream(written_scores), "alerts", outputs, available_now, processing_time)]


def start_stream(
    frame: DataFrame, name: str, outputs: StreamOutputs, available_now: bool = True, processing_time: str = "10 seconds"
) -> StreamingQuery:
    """Start appending one stream to its output table."""
    writer = (
        frame.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", outputs.checkpoint(name))
        .option("path", outputs.table(name))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for available-now streams to finish, raising the first failure."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")


def read_output(spark: SparkSession, outputs: StreamOutputs, name: str, schema: str) -> DataFrame:
    """The committed rows of one output (empty with ``schema`` before its first batch)."""
    from parcelrisk.session import path_exists

    path = outputs.table(name)
    if not path_exists(spark, f"{path}/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)
