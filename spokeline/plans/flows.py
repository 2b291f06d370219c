"""End-to-end flows that index daily winners from trips and ingest CSV files as trip documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from spokeline.jobs.convert import convert_csv_to_parquet
from spokeline.jobs.serving import export_to_index, publish_winners
from spokeline.plans.stages import RetryPolicy, Stage, get_pending_stages
from spokeline.sources import filesystem
from spokeline.sources.batches import AppendTable
from spokeline.sources.index import SearchIndex
from spokeline.sources.keyed import KeyedStore
from spokeline.sources.topics import FileTopic, Topic
from spokeline.sources.winners import rejects_table, winners_index, winners_table
from spokeline.streaming.documents import stream_trip_documents
from spokeline.streaming.ingest import stream_trip_file_payloads
from spokeline.streaming.runs import (
    SCHEDULED_RUN_SECONDS,
    BatchWriter,
    StreamRun,
    require_drained,
)
from spokeline.streaming.winners import upsert_winners


@dataclass(frozen=True)
class ServingConfig:
    """Endpoints of the winners serving flow, and run settings for its topic-to-table consumer."""

    topic: Topic
    table: KeyedStore
    index: SearchIndex
    rejects: AppendTable
    consumer: StreamRun

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        base_dir: str,
        time_limit: float | None = SCHEDULED_RUN_SECONDS,
    ) -> ServingConfig:
        """Create a config with file-backed endpoints in subdirectories of `base_dir`."""
        return cls(
            FileTopic(spark, f"{base_dir}/topic"),
            winners_table(spark, f"{base_dir}/table"),
            winners_index(spark, f"{base_dir}/index"),
            rejects_table(spark, f"{base_dir}/rejects"),
            StreamRun(f"{base_dir}/checkpoint", time_limit=time_limit),
        )


def _serving_stages(
    spark: SparkSession, archive_path: str, config: ServingConfig
) -> dict[str, Stage]:
    def store_winners() -> None:
        drained = upsert_winners(
            config.topic, config.table, config.rejects, config.consumer
        )
        require_drained(drained, "The winners consumer")

    return {
        "publish": lambda: publish_winners(spark, archive_path, config.topic),
        "store": store_winners,
        "index": lambda: export_to_index(config.table, config.index),
    }


def serve_archive(
    spark: SparkSession,
    archive_path: str,
    config: ServingConfig,
    retry_policy: RetryPolicy = RetryPolicy(),
) -> None:
    """Publish the archive's daily winners, upsert them into the keyed table and rebuild the index from it.

    Every stage is idempotent, so the flow can simply be rerun after a failure.
    """
    retry_policy.run(_serving_stages(spark, archive_path, config))


def serve_csv_files(
    spark: SparkSession,
    source_path: str,
    archive_path: str,
    config: ServingConfig,
    retry_policy: RetryPolicy = RetryPolicy(),
) -> None:
    """Convert CSV files to a new Parquet archive, then serve it like `serve_archive`.

    Completed stages write a success marker next to the archive, so a rerun resumes from the failed stage. Each
    batch of files needs its own `archive_path`.
    """
    marker_dir = filesystem.hidden_sibling_path(archive_path, "stages")
    if not filesystem.exists(spark, marker_dir):
        filesystem.require_path_absent(spark, archive_path)
        filesystem.make_folder(spark, marker_dir)

    def convert() -> None:
        # An existing archive is safe to reuse: it is written atomically, and the path was unused on the first run.
        if not filesystem.exists(spark, archive_path):
            convert_csv_to_parquet(spark, source_path, archive_path)

    retry_policy.run(
        get_pending_stages(
            spark,
            {"convert": convert} | _serving_stages(spark, archive_path, config),
            marker_dir,
        )
    )


def relay_trip_files(
    spark: SparkSession,
    input_dir: str,
    topic: Topic,
    write_batch: BatchWriter,
    run: StreamRun,
) -> bool:
    """Publish incoming CSV files to the topic and pass its trips to `write_batch`, such as a collection's writer.

    Each stream has its own checkpoint. In follow mode they run concurrently; in drain mode the consumer runs
    after the producer, so that it sees every published message.
    """
    producer = run.branch("producer")
    consumer = run.branch("consumer")
    documents = stream_trip_documents(topic, consumer)
    producer_query = producer.launch_batches(
        stream_trip_file_payloads(spark, input_dir, run), topic.publish
    )
    if run.follow:
        return run.finish(
            producer_query, consumer.launch_batches(documents, write_batch)
        )
    producer_drained = producer.finish(producer_query)
    return consumer.for_each_batch(documents, write_batch) and producer_drained
