"""Token files: a corpus stored as one entropy-coded stream of token ids in ascending `doc_id` order.

The stream is split at document boundaries into independently encoded blocks (see `rans`). A folder contains two
tables. Both are stored as Parquet, so Spark commits them atomically on any file system and can split them.

- `frequencies`: `token_id` and `frequency`, counted over the whole corpus and shared by all blocks.
- `blocks`, in stream order: `start` (the block's token offset), `first_doc_id` and `last_doc_id`, `docs` (each
  `doc_id` with its `n_tokens`), `checkpoints` and the encoded `words`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    packed,
    to_struct_array,
)
from spokeline.llm.corpus import id_sort_fields, storing, texts
from spokeline.llm.rans import WORD_DTYPE, Checkpoint, CorruptBlockError, FrequencyTable
from spokeline.llm.tasks import Batches, map_in_chunks, ship_library
from spokeline.llm.tokens import CHUNK_BYTES, Vocabulary
from spokeline.session import scratch_path, scratch_scope
from spokeline.sources.filesystem import require_path_absent

_DOCS_FIELD = "docs array<struct<doc_id long, n_tokens long>>"
_COUNTS_FIELD = "counts array<struct<token_id long, count long>>"
_RAW_BLOCK_SCHEMA = (
    f"part int, start long, {_DOCS_FIELD}, {_COUNTS_FIELD}, width long, ids binary"
)
_CHECKPOINTS_FIELD = "checkpoints array<struct<states binary, words_before long, n_tokens long, crc32 long>>"
_ENCODED_BLOCK_SCHEMA = (
    f"part int, start long, {_DOCS_FIELD}, {_CHECKPOINTS_FIELD}, words binary"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Rows are megabytes long, so the Parquet writer must check the row group size after every row.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_files(
    docs: DataFrame, path: str, vocabulary: Vocabulary, block_bytes: int = CHUNK_BYTES
) -> None:
    """Write all documents to a new folder, in blocks of about `block_bytes` of text. Fails if `path` exists.

    A null or empty text encodes to just the end id, and a very long one gets its own block. Every row is written:
    duplicate ids are ordered by text hash, and null ids sort last. Other columns are ignored. Empty input produces
    a valid folder with no blocks. The frequencies are written last, so a partially written folder can't be read.
    """
    spark = docs.sparkSession
    require_path_absent(spark, path)
    with scratch_scope(spark), storing(spark):
        staging_path = scratch_path(spark, "ids")
        _build_raw_blocks(docs, vocabulary, block_bytes).write.options(
            **_LARGE_ROW_PARQUET_OPTIONS
        ).parquet(staging_path)
        raw_blocks = spark.read.parquet(staging_path)
        counts = (
            raw_blocks.select(F.inline("counts"))
            .groupBy("token_id")
            .agg(F.sum("count"))
        )
        freq_table = FrequencyTable.from_counts(_to_dense_array(counts))
        partition_sizes = (
            raw_blocks.select("part", F.inline("docs"))
            .groupBy("part")
            .agg(F.sum("n_tokens"))
        )
        partition_offsets = lengths_to_offsets(_to_dense_array(partition_sizes))

        def encode(batches: Batches) -> Batches:
            return (
                _encode_block(block, freq_table, partition_offsets)
                for block in _iter_single_row_batches(batches)
            )

        encoded = raw_blocks.drop("counts").mapInArrow(encode, _ENCODED_BLOCK_SCHEMA)
        blocks = encoded.repartitionById(
            len(partition_offsets), "part"
        ).sortWithinPartitions("start")
        doc_range = {
            "first_doc_id": F.array_min("docs.doc_id"),
            "last_doc_id": F.array_max("docs.doc_id"),
        }
        writer = (
            blocks.drop("part")
            .withColumns(doc_range)
            .write.options(**_LARGE_ROW_PARQUET_OPTIONS)
        )
        writer.parquet(f"{path}/blocks", compression="none")
    (seen_ids,) = freq_table.frequencies.nonzero()
    frequencies = pa.table(
        {
            "token_id": seen_ids,
            "frequency": freq_table.frequencies[seen_ids].astype(np.int64),
        }
    )
    spark.createDataFrame(frequencies).coalesce(1).write.parquet(f"{path}/frequencies")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: range | None = None
) -> DataFrame:
    """Read each document's `doc_id`, stream offset `start`, `n_tokens` and `ids` (little-endian 32-bit integers).

    Given a range of `doc_ids`, only the blocks that contain them are read, and decoding starts at the nearest
    checkpoint. A corrupt block fails the job.
    """
    freq_table = FrequencyTable(
        _to_dense_array(spark.read.parquet(f"{path}/frequencies"))
    )
    blocks = spark.read.parquet(f"{path}/blocks")
    if doc_ids is not None:
        blocks = blocks.filter(
            (F.col("last_doc_id") >= doc_ids.start)
            & (F.col("first_doc_id") < doc_ids.stop)
        )

    def decode(batches: Batches) -> Batches:
        for block in _iter_single_row_batches(batches):
            yield from _decode_block(block, freq_table, doc_ids)

    ship_library(spark)
    return blocks.mapInArrow(decode, _DOCUMENT_SCHEMA)


def _build_raw_blocks(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int
) -> DataFrame:
    """Range-partition, sort and tokenize the documents. A block's `start` is relative to its partition."""

    def tokenize(chunks: Batches) -> Batches:
        start = 0
        for chunk in chunks:
            ids, offsets = vocabulary.encode(chunk["text"])
            counts = np.bincount(ids)
            (seen_ids,) = counts.nonzero()
            compact_ids = ids.astype("<u2") if len(counts) <= 1 << 16 else ids
            yield pa.record_batch(
                {
                    "part": chunk["part"][:1],
                    "start": [start],
                    "docs": to_list_array(
                        to_struct_array(
                            doc_id=chunk["doc_id"], n_tokens=np.diff(offsets)
                        ),
                        [0, len(chunk)],
                    ),
                    "counts": to_list_array(
                        to_struct_array(token_id=seen_ids, count=counts[seen_ids]),
                        [0, len(seen_ids)],
                    ),
                    "width": [compact_ids.itemsize],
                    "ids": packed(compact_ids, [0, len(ids)]),
                }
            )
            start += len(ids)

    keyed_docs = texts(docs).withColumn(
        "place", F.struct(*id_sort_fields(), F.xxhash64("text").alias("tie"))
    )
    sorted_docs = keyed_docs.repartitionByRange("place").sortWithinPartitions("place")
    partitioned_docs = sorted_docs.select(
        "doc_id", "text", F.spark_partition_id().alias("part")
    )
    return map_in_chunks(partitioned_docs, tokenize, _RAW_BLOCK_SCHEMA, block_bytes)


def _encode_block(
    block: pa.RecordBatch, freq_table: FrequencyTable, partition_offsets: np.ndarray
) -> pa.RecordBatch:
    words, checkpoints = freq_table.encode(
        np.frombuffer(block["ids"][0].as_buffer(), f"<u{block['width'][0]}")
    )
    fields = {
        name: pa.array(values)
        for name, values in zip(Checkpoint._fields, zip(*checkpoints))
    }
    return pa.record_batch(
        {
            "part": block["part"],
            "start": partition_offsets[block["part"].to_numpy()]
            + block["start"].to_numpy(),
            "docs": block["docs"],
            "checkpoints": to_list_array(
                to_struct_array(**fields), [0, len(checkpoints)]
            ),
            "words": packed(words, [0, len(words)]),
        }
    )


def _decode_block(
    block: pa.RecordBatch, freq_table: FrequencyTable, doc_ids: range | None
) -> Batches:
    block_doc_ids, n_tokens = block["docs"][0].values.flatten()
    is_selected = [
        doc_ids is None or (doc_id is not None and doc_id in doc_ids)
        for doc_id in block_doc_ids.to_pylist()
    ]
    selected = np.flatnonzero(is_selected)
    if not len(selected):
        return
    checkpoints = [Checkpoint(**fields) for fields in block["checkpoints"][0].as_py()]
    segment_offsets = list(
        accumulate((checkpoint.n_tokens for checkpoint in checkpoints), initial=0)
    )
    doc_offsets = lengths_to_offsets(n_tokens.to_numpy())
    if doc_offsets[-1] != segment_offsets[-1]:
        raise CorruptBlockError("A block's documents don't add up to its ids")

    span = doc_offsets[selected[0] : selected[-1] + 2]
    start = np.searchsorted(segment_offsets, span[0], "right") - 1
    stop = np.searchsorted(segment_offsets, span[-1])
    words = np.frombuffer(block["words"][0].as_buffer(), WORD_DTYPE)
    ids = np.concatenate(
        [freq_table.decode(words, checkpoint) for checkpoint in checkpoints[start:stop]]
    )
    yield pa.record_batch(
        {
            "doc_id": block_doc_ids.take(selected),
            "start": block["start"][0].as_py() + doc_offsets[selected],
            "n_tokens": n_tokens.take(selected),
            "ids": packed(ids, span - segment_offsets[start]).take(
                selected - selected[0]
            ),
        }
    )


def _iter_single_row_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (batch.take([row]) for batch in batches for row in range(batch.num_rows))


def _to_dense_array(pairs: DataFrame) -> np.ndarray:
    """Collect (index, value) rows into a dense array. Expects a small table: at most a row per token id or partition."""
    indexes, values = (column.to_numpy() for column in pairs.toArrow().columns)
    dense = np.zeros(indexes.max(initial=-1) + 1, np.int64)
    dense[indexes] = values
    return dense
