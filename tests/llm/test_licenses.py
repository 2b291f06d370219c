import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from spokeline.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES
from spokeline.llm.licenses import scan_licenses
from tests.llm.corpora import (
    ascii_lower,
    edge_case_docs,
    generate_text,
    table,
    with_conflicting_columns,
)


def split_license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force(doc_id, text, percent):
    words = split_license_words(text)
    stride = max(
        len(split_license_words(template)) for _, template in LICENSE_TEMPLATES
    )
    phrase_matches = {
        (start, label)
        for label, phrase in (
            (label, split_license_words(phrase_text))
            for label, phrase_text in LICENSE_PHRASES
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    }
    blocks = {
        start: set(pairwise(words[start : start + 2 * stride + 1]))
        for start in range(0, len(words), stride)
    }
    template_matches = {
        (start, label, len(block & bigrams) / len(bigrams))
        for label, bigrams in (
            (label, set(pairwise(split_license_words(template))))
            for label, template in LICENSE_TEMPLATES
        )
        for start, block in blocks.items()
        if 100 * len(block & bigrams) >= percent * len(bigrams)
    }
    return (
        doc_id,
        len(words),
        tuple(sorted(phrase_matches)),
        tuple(sorted(template_matches)),
    )


def generate_noisy_notices():
    # Synthetic documents with deliberately corrupted notices, so scores fall on both sides of the threshold.
    rng = random.Random(0)
    for doc_id in range(100, 400):
        notices = [rng.choice(LICENSE_TEMPLATES)[1].split() for _ in range(2)]
        corrupted = [
            " ".join(word if rng.random() > 0.08 else "zzz" for word in notice)
            for notice in notices
        ]
        yield doc_id, f"{generate_text(doc_id, rng.randrange(90))} {corrupted[0]}\n{generate_text(1, rng.randrange(40))} {corrupted[1]}"


@pytest.mark.parametrize("percent", [50, 80])
def test_license_scan_matches_brute_force(spark, percent):
    split_across_rows = [
        (20, "released under the"),
        (21, "MIT license, CC BY-NC cc by nc"),
        (22, "cc by ncé cc_by_nc"),
    ]
    docs = [*split_across_rows, *edge_case_docs(), *generate_noisy_notices()]
    rows = scan_licenses(
        with_conflicting_columns(table(spark, docs, partitions=1)), percent=percent
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, tuple(row.places), tuple(row.matches)) for row in rows
    )
    assert actual == Counter(brute_force(*doc, percent) for doc in docs)


def test_each_template_matches_only_its_own_label(spark):
    rows = scan_licenses(
        table(spark, enumerate(template for _, template in LICENSE_TEMPLATES))
    ).collect()
    assert all(
        {match.label for match in row.matches} == {LICENSE_TEMPLATES[row.doc_id][0]}
        for row in rows
    )


def test_handles_empty_input_and_rejects_single_word_template(spark):
    assert scan_licenses(table(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(table(spark, []), templates=[("short", "copyleft")])
