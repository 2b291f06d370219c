from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from spokeline.llm import tokens
from spokeline.llm.settings import archive_vocabulary, packing_vocabulary
from spokeline.llm.words import Words
from tests.llm.corpora import generate_text, split_words
from tests.llm.tokenising import reference_encode

EDGE_CASE_FRAGMENTS = [
    *"   \t\n\r\v\x00\x1c\x85\xa0 ᠎  　́aΣİ1.世😀",
    "'s",
    "longerword",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join), max_size=6
)


def encode_texts(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(["skipped", *texts])[1:])
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("vocabulary", [packing_vocabulary, archive_vocabulary])
@settings(deadline=None, max_examples=300)
@given(TEXTS_STRATEGY)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, texts):
    assert encode_texts(vocabulary(), texts) == [
        reference_encode(vocabulary(), text) for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_MOST_KNOWN_WORDS", 40)
    for text in (generate_text(seed, 100, vocabulary=200) for seed in range(5)):
        assert encode_texts(archive_vocabulary(), [text]) == [
            reference_encode(archive_vocabulary(), text)
        ]


def test_falls_back_to_full_text_encoding_when_tokens_span_spaces(folder):
    Tokenizer(models.BPE({"q": 0, " ": 1, "q ": 2}, [("q", " ")])).save(
        f"{folder}/across.json"
    )
    assert encode_texts(tokens.Vocabulary.named("across.json", 9, folder), ["q q"]) == [
        [2, 0, 9]
    ]


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_words_are_split_and_identified_by_byte_content(texts):
    words = Words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.spellings().to_pylist() == [word.encode() for word in expected]
    assert (
        len(set(zip(words.names(), expected)))
        == len(set(words.names()))
        == len(set(expected))
    )
