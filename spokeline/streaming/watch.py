"""Inspect a topic, either as typed trips on the console or as schemaless JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions.payloads import (
    compact_json,
    is_json_string,
    infer_json_type,
    get_json_field,
    payload_text,
    extract_top_level_json,
)
from spokeline.operators.records import evaluate_once
from spokeline.schemas import MESSAGE_POSITION
from spokeline.session import cached
from spokeline.sources.batches import BatchId
from spokeline.sources.topics import Topic
from spokeline.streaming.documents import store_trips
from spokeline.streaming.runs import BatchWriter, StreamRun

DEFAULT_DISPLAY_ROWS = 20


def console_writer(
    num_rows: int = DEFAULT_DISPLAY_ROWS, transcript: BatchWriter | None = None
) -> BatchWriter:
    """Return a writer that prints each batch's first rows untruncated and passes all rows to `transcript`, if set."""

    def show_batch(df: DataFrame, batch_id: BatchId) -> None:
        print(f"Batch {batch_id.number}")
        df.show(num_rows, truncate=False)

    def write_and_show_batch(df: DataFrame, batch_id: BatchId) -> None:
        with cached(df):
            transcript(df, batch_id)
            show_batch(df, batch_id)

    return write_and_show_batch if transcript else show_batch


def watch_trips(
    topic: Topic, run: StreamRun, display_writer: BatchWriter | None = None
) -> bool:
    """Decode every message of a trip topic and display each batch, by default on the console."""
    return store_trips(topic, display_writer or console_writer(), run)


def inspect_json(messages: DataFrame) -> DataFrame:
    """Return each message's JSON type (or "invalid") as `kind`, its single-line JSON and its "text" field."""
    text, json_type = F.col("_text"), F.col("kind")
    with_json_type = evaluate_once(
        evaluate_once(messages, "_text", payload_text("payload")),
        "kind",
        infer_json_type(text),
    )
    with_text_field = evaluate_once(
        with_json_type,
        "_note",
        F.when(
            json_type == "object",
            get_json_field(extract_top_level_json("payload"), "text"),
        ),
    )
    return with_text_field.select(
        *MESSAGE_POSITION,
        json_type,
        F.when(json_type != "invalid", compact_json(text)).alias("json_text"),
        F.when(is_json_string("_note"), F.col("_note").try_cast("string")).alias(
            "text_value"
        ),
    )
