from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from spokeline.llm.arrays import mix64
from spokeline.llm.census import REQUEST_SCHEMA, Census, ShardedCorpus
from spokeline.llm.corpus import texts
from spokeline.llm.substrings import remove_duplicate_substrings
from spokeline.llm.words import Words
from tests.llm.corpora import (
    row_multiset,
    final_plan,
    edge_case_docs,
    generate_text,
    table,
    split_words,
)


@pytest.mark.parametrize("fan_out", [1000, 2], ids=["direct", "relayed"])
def test_each_shard_receives_global_word_counts(spark, fan_out):
    docs = [
        *edge_case_docs(long_words=2000),
        *((100 + n, generate_text(n, 60, 700)) for n in range(80)),
    ]
    shards = ShardedCorpus(texts(table(spark, docs)), shard_bytes=3000)
    census = Census("words", shards.count, np.add, np.uint64, np.uint32, fan_out)

    def build_requests(shard):
        word_hashes = Words(shard["text"]).names()
        return census.questions(
            shard, word_hashes, word_hashes, np.ones(len(word_hashes), np.uint8)
        )

    def read_counts(shard, responses):
        words = Words(shard["text"])
        counts = census.read(responses, words.names()).astype(np.int64)
        return pa.table({"word": words.spellings().cast(pa.string()), "n": counts})

    counts_df = shards.apply_with(
        census.answers(shards.apply(build_requests, REQUEST_SCHEMA)),
        read_counts,
        "word string, n long",
    )
    expected = Counter(word for _, text in docs for word in split_words(text))
    assert row_multiset(counts_df, "word", "n") == {
        (word, n): n for word, n in expected.items()
    }
    assert final_plan(counts_df).count("FlatMapGroupsInArrow") == (
        2 if fan_out >= shards.count else 3
    )


def test_requests_batch_many_keys_per_row_with_millions_of_shards():
    keys = mix64(np.arange(600_000, dtype=np.uint64))
    census = Census("words", 25_000_000, np.add, np.uint32, np.uint8)
    requests = census.questions(
        pa.table({"shard": [7]}), keys, keys, np.ones(len(keys), np.uint8)
    )
    assert requests.num_rows == 5000 and requests.nbytes < 8 * len(keys)


def test_relaying_does_not_change_substring_deduplication(spark, monkeypatch):
    docs_df = table(
        spark,
        [
            *edge_case_docs(2000),
            *(
                (100 + n, f"{generate_text(n, 30)} {generate_text(n % 7, 70)}")
                for n in range(40)
            ),
        ],
    )
    direct_rows = row_multiset(
        remove_duplicate_substrings(docs_df, shard_bytes=4000),
        "doc_id",
        "text",
        "n_removed",
    )
    monkeypatch.setattr("spokeline.llm.substrings.Census", partial(Census, fan_out=2))
    assert (
        row_multiset(
            remove_duplicate_substrings(docs_df, shard_bytes=4000),
            "doc_id",
            "text",
            "n_removed",
        )
        == direct_rows
    )
    assert sum(n_removed > 0 for _, _, n_removed in direct_rows) > 30
