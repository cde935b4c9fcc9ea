"""Streaming queries over a table folder: continuous scores, alerts and rejects of its requests.

The streams run with an available-now trigger into outputs kept under the work
folder, keyed by the request files and the bundle. Running a query again
resumes from the checkpoints: rows already written are neither lost nor repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelrisk.plans.training import ensure_bundle
from parcelrisk.session import derived_path, fingerprint
from parcelrisk.sources.bundle import load_bundle
from parcelrisk.sources.tables import table_path
from parcelrisk.streaming.scoring import (
    StreamOutputs,
    read_output,
    reject_stream,
    request_stream,
    run_until_caught_up,
    start_scoring_streams,
    start_stream,
)

SCORE_SCHEMA = "request_id bigint, received_at timestamp_ntz, delay_probability double, risk_level string, model string"
REJECT_SCHEMA = "request_id bigint, received_at timestamp_ntz, payload string, reject_reason string"


def _caught_up_outputs(spark: SparkSession, tables_dir: str) -> StreamOutputs:
    bundle_path = ensure_bundle(spark, tables_dir)
    requests_path = table_path(tables_dir, "risk_requests")
    outputs = StreamOutputs(derived_path(spark, "scored-requests", fingerprint(spark, [requests_path], bundle_path)))
    run_until_caught_up(start_scoring_streams(spark, requests_path, load_bundle(spark, bundle_path), outputs))
    return outputs


def stream_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every score the stream has appended: one per valid request, retries and late arrivals included."""
    return read_output(spark, _caught_up_outputs(spark, tables_dir), "scores", SCORE_SCHEMA)


def risk_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert the stream has appended: the medium and high risk scores."""
    return read_output(spark, _caught_up_outputs(spark, tables_dir), "alerts", SCORE_SCHEMA)


def stream_request_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quarantined request the stream has appended, with payload and reason; needs no model."""
    requests_path = table_path(tables_dir, "risk_requests")
    outputs = StreamOutputs(derived_path(spark, "rejects", fingerprint(spark, [requests_path])))
    run_until_caught_up([start_stream(reject_stream(request_stream(spark, requests_path)), "rejects", outputs)])
    return read_output(spark, outputs, "rejects", REJECT_SCHEMA)
