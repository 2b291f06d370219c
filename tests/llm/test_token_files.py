from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from spokeline.llm.rans import CorruptBlockError, FrequencyTable
from spokeline.llm.settings import archive_vocabulary
from spokeline.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    id_rank,
    edge_case_docs,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.llm.tokenising import reference_encode

DOCS = [
    *edge_case_docs(200_000),
    *((100 + n, generate_text(n, n % 50)) for n in range(300)),
]


def generate_skewed_ids(count, max_id):
    ids = np.minimum(np.random.default_rng(count).zipf(1.3, count), max_id).astype(
        np.uint32
    )
    return ids, FrequencyTable.from_counts(np.bincount(ids))


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "archive")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(
        with_conflicting_columns(table(session, DOCS)),
        path,
        archive_vocabulary(),
        block_bytes=3000,
    )
    return path


def test_round_trips_all_rows_in_id_order(spark, archive):
    rows = read_token_files(spark, archive).orderBy("start").collect()
    actual = Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in rows
    )
    assert actual == Counter(
        (doc_id, tuple(reference_encode(archive_vocabulary(), text)))
        for doc_id, text in DOCS
    )
    assert [row.doc_id for row in rows] == sorted(
        (doc_id for doc_id, _ in DOCS), key=id_rank
    )
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )

    files = sorted(Path(archive, "blocks").glob("*.parquet"))
    starts = [
        start for file in files for start in pq.read_table(file)["start"].to_pylist()
    ]
    assert len(starts) > len(files) > 1 and starts == sorted(starts)


def test_reads_only_requested_doc_id_range(spark, archive):
    doc_ids = range(150, 300, 7)
    expected_df = read_token_files(spark, archive).filter(f"doc_id IN {tuple(doc_ids)}")
    assert sorted(read_token_files(spark, archive, doc_ids).collect()) == sorted(
        expected_df.collect()
    )


def test_round_trips_empty_input_and_rejects_existing_directory(spark, folder):
    write_token_files(table(spark, []), f"{folder}/empty", archive_vocabulary())
    assert read_token_files(spark, f"{folder}/empty").collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            table(spark, DOCS[:3]), f"{folder}/empty", archive_vocabulary()
        )


@pytest.mark.parametrize(
    ("count", "vocabulary"),
    [(1, 5), (511, 1), (513, 2), (70_001, 300), (1_200_000, 200_000)],
)
def test_segments_decode_independently_and_encoded_size_is_near_entropy(
    count, vocabulary
):
    ids, frequencies = generate_skewed_ids(count, vocabulary)
    encoded, checkpoints = frequencies.encode(ids)
    reversed_segments = [
        frequencies.decode(encoded, checkpoint) for checkpoint in reversed(checkpoints)
    ]
    assert np.array_equal(np.concatenate(reversed_segments[::-1]), ids)
    assert 32 * len(encoded) <= 1.02 * -np.log2(np.bincount(ids)[ids] / count).sum()


def test_corruption_is_detected_and_isolated_to_its_segment():
    ids, frequencies = generate_skewed_ids(600_000, 300)
    encoded, (first_checkpoint, second_checkpoint) = frequencies.encode(ids)
    # Simulate corruption with a flipped bit and a truncated block.
    encoded[100] ^= 1 << 9
    for corrupted, checkpoint in (
        (encoded, first_checkpoint),
        (encoded[:-5], second_checkpoint),
    ):
        with pytest.raises(CorruptBlockError):
            frequencies.decode(corrupted, checkpoint)
    assert np.array_equal(
        frequencies.decode(encoded, second_checkpoint), ids[first_checkpoint.n_tokens :]
    )
