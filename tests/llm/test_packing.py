import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from spokeline.llm.packing import (
    DocumentPiece,
    SumOfSquaresPacker,
    split_into_powers_of_two,
    pack_sequences,
    explode_pieces,
)
from spokeline.llm.settings import packing_vocabulary
from tests.llm.corpora import (
    edge_case_docs,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.llm.tokenising import reference_encode


def test_each_token_is_packed_exactly_once_with_high_utilization(spark):
    docs = [
        *edge_case_docs(),
        *((100 + n, generate_text(n, n % 90)) for n in range(400)),
    ]
    sequences_df = pack_sequences(
        with_conflicting_columns(table(spark, docs)), packing_vocabulary(), capacity=256
    ).cache()
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + pos, token)
        for piece in explode_pieces(sequences_df).collect()
        for pos, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    )
    encoded = [
        (doc_id, reference_encode(packing_vocabulary(), text)) for doc_id, text in docs
    ]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )

    rows = sequences_df.collect()
    sequences_df.unpersist()
    for row in rows:
        *offsets, length = accumulate((piece.length for piece in row.pieces), initial=0)
        assert (
            offsets == [piece.offset for piece in row.pieces]
            and 0 < length == len(row.ids) // 4 <= 256
        )
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert packed_tokens.total() > 0.99 * 256 * len(rows)


def test_best_level_minimizes_sum_of_squares():
    rng = random.Random(0)
    packer = SumOfSquaresPacker(capacity=12, smallest_gap=1, max_open=99)

    def compute_sum_of_squares(level, size):
        counts = np.append(packer.counts, 0)
        counts[level] -= 1
        counts[level + size] += 1
        return (counts[1:-1] ** 2).sum()

    for _ in range(300):
        packer.counts[1:], size = [rng.randrange(4) for _ in range(11)], rng.randint(
            1, 11
        )
        candidate_levels = [
            level for level in range(13 - size) if level == 0 or packer.counts[level]
        ]
        assert packer.best_level(size) == min(
            reversed(candidate_levels),
            key=lambda level: compute_sum_of_squares(level, size),
        )


def test_documents_that_fit_together_are_not_split():
    documents = [
        DocumentPiece(n, size, 0, np.zeros(size))
        for n, size in enumerate([70, 60, 30, 100, 40])
    ]
    windows = SumOfSquaresPacker(capacity=100, smallest_gap=1, max_open=99).pack(
        documents
    )
    assert [[piece.doc_id for piece in window] for window in windows] == [
        [0, 2],
        [3],
        [1, 4],
    ]


def test_open_window_count_is_bounded_when_no_documents_fit_together():
    packer = SumOfSquaresPacker(capacity=100, smallest_gap=1, max_open=50)
    lengths = []
    for window in packer.pack(
        DocumentPiece(n, 61, 0, np.zeros(61)) for n in range(1000)
    ):
        assert packer.counts.sum() <= 50
        lengths.append(sum(len(piece.ids) for piece in window))
    assert sum(lengths) == 61_000 > 0.97 * 100 * len(lengths)


def test_split_into_powers_of_two_preserves_token_order():
    parts = list(
        split_into_powers_of_two(
            [
                DocumentPiece(n, size, 0, np.arange(size))
                for n, size in enumerate([70, 26, 5])
            ]
        )
    )
    spans = [
        [(piece.doc_id, piece.start, len(piece.ids)) for piece in part]
        for part in parts
    ]
    assert spans == [[(0, 0, 64)], [(0, 64, 6), (1, 0, 26)], [(2, 0, 4)], [(2, 4, 1)]]
    assert all(piece.ids[0] == piece.start for part in parts for piece in part)


def test_short_sequences_avoid_padding_in_small_partitions(spark):
    docs = [(n, generate_text(n, 30)) for n in range(12)]
    sequences_df = pack_sequences(
        table(spark, docs, partitions=4), packing_vocabulary(), short_sequences=True
    )
    lengths = [len(row.ids) // 4 for row in sequences_df.collect()]
    assert all(length.bit_count() == 1 for length in lengths)
    assert sum(lengths) == sum(
        len(reference_encode(packing_vocabulary(), text)) for _, text in docs
    )


def test_handles_empty_input_and_rejects_zero_capacity(spark):
    assert (
        explode_pieces(pack_sequences(table(spark, []), packing_vocabulary())).collect()
        == []
    )
    with pytest.raises(ValueError):
        pack_sequences(table(spark, []), packing_vocabulary(), capacity=0)
