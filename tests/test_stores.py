"""Tests for file-backed topics, keyed tables, append-only tables and indexes."""

import random
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from spokeline.errors import SchemaConflictError
from spokeline.schemas import TRIP_SCHEMA
from spokeline.sources import filesystem, keyed
from spokeline.sources.batches import AppendTable, BatchId, json_collection
from spokeline.sources.index import FileIndex
from spokeline.sources.keyed import KeyedTable
from spokeline.sources.topics import FileTopic
from tests.samples import (
    parse_utc,
    collect_multiset,
    make_df,
    make_trips_df,
    collect_tuples,
)

KEY_VALUE_SCHEMA = "key int, value string"


def test_append_is_idempotent_per_stream_and_batch(spark, folder):
    table = AppendTable(spark, f"{folder}/log", KEY_VALUE_SCHEMA)
    df = make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")])
    assert table.read().count() == 0
    for batch in (
        BatchId("one", 1),
        BatchId("one", 1),
        BatchId("one", 11),
        BatchId("other", 1),
        None,
        None,
    ):
        table.append(df, batch)
    assert table.read().count() == 5


def test_upsert_rejects_missing_column(spark, folder):
    with pytest.raises(SchemaConflictError, match="value"):
        KeyedTable(spark, folder, KEY_VALUE_SCHEMA, ["key"]).upsert(
            make_df(spark, "key int", [(1,)])
        )


def test_json_collection_round_trips_values(spark, folder):
    trips = make_trips_df(
        spark,
        [
            {},
            {
                "id": "",
                "duration": 0.1,
                "end_date": parse_utc("2024-03-10 02:30:00.000001"),
            },
        ],
    )
    collection = json_collection(spark, folder, TRIP_SCHEMA)
    collection.append(trips)
    assert collect_multiset(collection.read()) == collect_multiset(trips)


def test_offsets_increase_in_publish_order(spark, folder):
    topic = FileTopic(spark, folder)
    for payload in ("first", "second"):
        topic.publish(
            spark.range(0, 9, 1, 3).select(
                F.lit(payload).cast("binary").alias("payload")
            )
        )
    messages = topic.read()
    assert messages.select("partition_no", "offset_no").distinct().count() == 18
    ordered_payloads = collect_tuples(
        messages.filter("partition_no = 2").orderBy("offset_no").select("payload")
    )
    assert ordered_payloads == [(b"first",)] * 3 + [(b"second",)] * 3


def test_keyed_table_matches_dict_model_across_compactions(spark, folder):
    rng, expected = random.Random(5), {None: "base", 0: "base", 1: "base"}
    table = KeyedTable(spark, folder, KEY_VALUE_SCHEMA, ["key"])
    table.overwrite(make_df(spark, KEY_VALUE_SCHEMA, list(expected.items())))
    for step in range(20):
        changes = dict.fromkeys(rng.sample([None, *range(6)], 2), str(step))
        if step % 3:
            table.upsert(make_df(spark, KEY_VALUE_SCHEMA, list(changes.items())))
            expected |= changes
        else:
            table.delete(make_df(spark, KEY_VALUE_SCHEMA, list(changes.items())))
            expected = {
                key: value for key, value in expected.items() if key not in changes
            }
        assert collect_multiset(table.read()) == collect_multiset(
            list(expected.items())
        )
    assert len({Path(file).parent for file in table.read().inputFiles()}) < 8


@pytest.mark.parametrize("compacted", [False, True])
def test_upsert_keeps_highest_version_and_sums_counters(spark, folder, compacted):
    schema = "key int, version int, value string, n bigint"
    table = KeyedTable(
        spark,
        folder,
        schema,
        ["key"],
        version=["version"],
        counters=["n"],
        partition_by="key",
    )
    table.upsert(
        make_df(
            spark, schema, [(1, 5, None, 1), (1, 4, "older", 1), (2, 1, "other", 1)]
        ),
        BatchId("s", 0),
    )
    if compacted:
        table.compact()
    for batch_number in (0, 1, 1):
        table.upsert(
            make_df(spark, schema, [(1, 3, "replayed", 10)]), BatchId("s", batch_number)
        )
    assert collect_multiset(table.read()) == collect_multiset(
        [(1, 5, None, 12), (2, 1, "other", 1)]
    )


def test_large_initial_upsert_is_eventually_partitioned(spark, folder):
    table = KeyedTable(
        spark,
        f"{folder}/table",
        "id bigint, day bigint",
        ["id", "day"],
        partition_by="day",
    )
    for size in [200_000, *[1] * 15]:
        table.upsert(
            spark.range(size, numPartitions=1).withColumn("day", F.col("id") % 2)
        )
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "day=0",
        "day=1",
    }
    assert table.read().count() == 200_000


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, folder):
    table = KeyedTable(spark, folder, KEY_VALUE_SCHEMA, ["key"])
    table.overwrite(make_df(spark, KEY_VALUE_SCHEMA, [(1, "kept")]))
    failing_value = F.when(F.col("id") < 7, "partial").otherwise(
        F.raise_error("broken")
    )
    with pytest.raises(SparkRuntimeException):
        table.upsert(
            spark.range(8).select(
                F.col("id").alias("key"), failing_value.alias("value")
            ),
            BatchId("s", 0),
        )
    assert collect_multiset(table.read()) == collect_multiset([(1, "kept")])
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(2, "retried")]), BatchId("s", 0))
    assert collect_multiset(table.read()) == collect_multiset(
        [(1, "kept"), (2, "retried")]
    )


def test_index_overwrite_removes_all_existing_documents(spark, folder):
    index = FileIndex(spark, folder, KEY_VALUE_SCHEMA, ["key"])
    index.overwrite(
        make_df(spark, KEY_VALUE_SCHEMA, [(1, "stale"), (2, "stale"), (None, "stale")])
    )
    index.apply(
        make_df(spark, KEY_VALUE_SCHEMA, [(2, "stale too"), (3, "stale too")]),
        deleted=make_df(spark, KEY_VALUE_SCHEMA, [(1, None)]),
    )
    assert collect_multiset(index.read()) == collect_multiset(
        [(None, "stale"), (2, "stale too"), (3, "stale too")]
    )

    index.overwrite(make_df(spark, KEY_VALUE_SCHEMA, [(4, None)]))
    assert collect_multiset(index.read()) == collect_multiset([(4, None)])
    assert not any(
        b"stale" in file.read_bytes() for file in Path(folder).rglob("*.json")
    )


def test_failed_overwrite_leaves_index_unchanged(spark, folder):
    index = FileIndex(spark, f"{folder}/index", KEY_VALUE_SCHEMA, ["key"])
    index.overwrite(make_df(spark, KEY_VALUE_SCHEMA, [(1, "kept")]))
    with pytest.raises(SparkRuntimeException):
        index.overwrite(
            make_df(spark, KEY_VALUE_SCHEMA, [(2, "")]).withColumn(
                "value", F.raise_error("value").cast("string")
            )
        )
    assert collect_multiset(index.read()) == collect_multiset([(1, "kept")])


def test_compaction_rewrites_only_changed_partitions_and_cleans_up_change_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "_WRITES_BETWEEN_COMPACTIONS", 3)
    schema = "day int, n bigint"
    root = tmp_path / "table"
    table = KeyedTable(
        spark, str(root), schema, ["day"], counters=["n"], partition_by="day"
    )
    table.upsert(
        make_df(spark, schema, [(day, 1) for day in (1, 2, 3, None)]), BatchId("s", 0)
    )
    unchanged_files = set(root.rglob("day=1/part-*"))
    table.delete(table.read(F.col("day") == 3))
    for batch_number in (*range(1, 14), 13):
        table.upsert(
            make_df(spark, schema, [(2, 1), (None, 2)]), BatchId("s", batch_number)
        )
        assert len(list(root.glob("_changes/0*"))) <= 8
    assert collect_multiset(table.read()) == collect_multiset(
        [(1, 1), (2, 14), (None, 27)]
    )
    assert unchanged_files and set(root.rglob("day=1/part-*")) == unchanged_files


def test_overwrite_supersedes_but_does_not_delete_files_from_other_runs(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, ["key"])
    table.overwrite(make_df(spark, KEY_VALUE_SCHEMA, [(1, "base")]))
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(2, "change")]))
    previous_files = set(tmp_path.rglob("part-*"))
    monkeypatch.setattr(filesystem, "_made_in_this_run", set())
    table.overwrite(make_df(spark, KEY_VALUE_SCHEMA, [(3, "new")]))
    assert collect_multiset(table.read()) == collect_multiset(
        [(3, "new")]
    ) and previous_files < set(tmp_path.rglob("part-*"))
