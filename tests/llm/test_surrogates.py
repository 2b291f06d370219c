"""All names, addresses, numbers and keys in these tests are synthetic."""

import hmac
import ipaddress
import re
from collections import Counter
from datetime import date, timedelta
from hashlib import sha512

import pytest
from pyspark.sql import functions as F

from spokeline.errors import BadInputError
from spokeline.llm import surrogates
from spokeline.llm.person_names import CYRILLIC, GREEK, LATIN
from spokeline.llm.surrogates import assign_surrogates, hmac_sha256, replace_entities
from tests.llm.corpora import (
    row_multiset,
    edge_case_docs,
    generate_text,
    uses_python_workers,
    table,
    with_conflicting_columns,
)

TEST_KEY = b"a key made up for the tests"
PII_DOCS = {
    100: "Write to jo.42@mail.example.com, or JO.42@MAIL.EXAMPLE.COM; not to éva@example.org or иван@пример.рф.",
    101: "Call +1 (017) 555-0113 or 017.555.0113 or +49 30 5550 1234!",
    102: "Cards 4000000000000002 = 4000-0000-0000-0002, id 000-12-3456, account DE00 1234 5678 9012 3456 78",
    103: 'From 192.0.2.7. token = "0123456789abcdef0123456789abcdef" and ghp_MadeUpMadeUpMadeUp1234, password=madeup1',
    104: "Maria Quillby met John Quillby. Later Mrs. Quillby left, and Maria's friend Dr Vantor stayed with Vantor.",
    105: "Ольга Зорькова и Иван Зорьков; Ελένη Βραδίνου και Νίκος Βραδίνος",
    106: f"{generate_text(0, 20_000)} jo.42@mail.example.com 192.0.2.7",
    107: "Hosts 2001:db8::a:7, 2001:0DB8:0:0:0:0:000A:0007 and fe80::1; cards 00:00:5e:00:53:af, 00-00-5E-00-53-AF.",
    108: "At 221 Old Quince Street, or 221 Old Quince St, not Quittenstraße 7.",
    109: "Born on 1980-02-25; DOB: 2/25/1980; geboren am 25.02.1980; born 26/02/1980; born 1980-02-31.",
}
PII_FREE_DOCS = [
    (200, "Version 1.2.3.4.5 of 2024-06-01 costs 1,299.00; pi is 3.1415926535897932."),
    (201, "The Apache License @home. The key: something Maria said."),
    (
        202,
        "At 12:30:45 face::add ran 3 times on Wall Street, a stubborn 1980-02-25 ratio of 2001:4.",
    ),
]


def shape(value):
    return re.sub(
        r"[^\W\d_]",
        lambda match: "A" if match[0].isupper() else "a",
        re.sub(r"\d", "0", value),
    )


@pytest.fixture(scope="module")
def replaced(spark):
    docs = [*PII_DOCS.items(), (None, PII_DOCS[101]), *PII_FREE_DOCS, *edge_case_docs()]
    return replace_entities(with_conflicting_columns(table(spark, docs)), TEST_KEY)


@pytest.fixture(scope="module")
def rows(replaced):
    return {row.doc_id: row for row in replaced.collect() if row.entities}


def values(row):
    return [entity.surrogate for entity in row.entities]


def test_pii_free_rows_and_other_columns_are_unchanged(replaced):
    assert row_multiset(
        replaced.filter(F.size("entities") == 0), "doc_id", "text"
    ) == Counter([*PII_FREE_DOCS, *edge_case_docs()])
    assert set(row_multiset(replaced, "gaps", "row_no", "kind")) == {
        ("mine", "mine", "mine")
    }
    assert not uses_python_workers(replaced)


@pytest.mark.parametrize("doc_id", [100, 101, 102])
def test_replaces_emails_and_numbers_preserving_format(rows, doc_id):
    assert shape(rows[doc_id].text) == shape(PII_DOCS[doc_id])
    assert not any(value in PII_DOCS[doc_id] for value in values(rows[doc_id]))


def test_surrogates_are_consistent_across_formats_and_documents(rows):
    email, uppercase_email, _, cyrillic_email = values(rows[100])
    assert uppercase_email == email.upper() and values(rows[106]) == [
        email,
        values(rows[103])[0],
    ]
    assert re.fullmatch("[а-я]+@[а-я]+.рф", cyrillic_email)
    international, national, _ = (
        re.sub(r"\D", "", number) for number in values(rows[101])
    )
    assert international == f"1{national}" and rows[None].text == rows[101].text


def test_surrogates_are_valid_for_their_type(rows):
    assert [entity.kind for entity in rows[102].entities] == [
        "card",
        "card",
        "ssn",
        "iban",
    ]
    card, grouped_card, _, iban = (
        re.sub("[ -]", "", value) for value in values(rows[102])
    )
    assert (
        card == grouped_card
        and sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(card[::-1]))
        % 10
        == 0
    )
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    address, token, github_token, password = values(rows[103])
    assert shape(password) == shape("madeup1")
    assert (
        ipaddress.ip_address(address)
        and re.fullmatch("[0-9a-f]{32}", token)
        and github_token.startswith("ghp_")
    )


def test_network_address_surrogates_are_consistent_across_notations(rows):
    assert [entity.kind for entity in rows[107].entities] == [
        "ipv6",
        "ipv6",
        "ipv6",
        "mac",
        "mac",
    ]
    compressed, expanded, link_local, mac, dashed_mac = values(rows[107])
    assert (
        ipaddress.ip_address(compressed)
        == ipaddress.ip_address(expanded)
        != ipaddress.ip_address("2001:db8::a:7")
    )
    assert (
        "::" in compressed
        and expanded == expanded.upper()
        and ipaddress.ip_address(link_local).is_link_local
    )
    assert re.fullmatch(
        "02(:[0-9a-f]{2}){5}", mac
    ) and dashed_mac == mac.upper().replace(":", "-")


def test_street_address_surrogates_preserve_street_suffix(rows):
    expected = r"At ([1-9]\d\d [A-Z][a-z]+ [A-Z][a-z]+) Street, or \1 St, not [A-Z][a-z]+straße [1-9]\."
    assert re.fullmatch(expected, rows[108].text) and "Qui" not in rows[108].text


def test_birth_dates_shift_by_same_offset_and_preserve_format(rows):
    iso, month_first, dotted, next_day, invalid_date = values(rows[109])
    shifted = date.fromisoformat(iso)
    assert timedelta(0) < date(1980, 2, 25) - shifted < timedelta(365)
    assert (month_first, dotted) == (
        f"{shifted.month}/{shifted.day}/{shifted.year}",
        f"{shifted:%d.%m.%Y}",
    )
    assert next_day == f"{shifted + timedelta(1):%d/%m/%Y}" and shape(
        invalid_date
    ) == shape(iso)


def test_consecutive_birth_dates_get_distinct_surrogates(spark):
    dates_df = spark.range(40_000).selectExpr(
        "'birth_date' AS kind", "string(date '1910-01-01' + int(id)) AS entity"
    )
    assert (
        assign_surrogates(dates_df, TEST_KEY)
        .filter("surrogate != entity")
        .select("surrogate")
        .distinct()
        .count()
        == 40_000
    )


def test_name_surrogates_preserve_gender_script_and_coreference(rows):
    female_name, surname, male_name, *_, doctor_name = values(rows[104])
    replacements = {
        "Maria": female_name,
        "Quillby": surname,
        "John": male_name,
        "Vantor": doctor_name,
    }
    expected = re.sub(
        "|".join(replacements), lambda match: replacements[match[0]], PII_DOCS[104]
    )
    assert (
        rows[104].text == expected
        and len(
            {female_name, surname, male_name, doctor_name}
            - set(re.findall(r"\w+", PII_DOCS[104]))
        )
        == 4
    )
    assert (
        female_name.lower() in LATIN.female.names
        and male_name.lower() in LATIN.male.names
    )

    names = [name.lower() for name in values(rows[105])]
    for name, name_pool in zip(
        names[::2],
        [CYRILLIC.female, CYRILLIC.male, GREEK.female, GREEK.male],
        strict=True,
    ):
        assert name in name_pool.names or name.endswith(name_pool.ending)
    assert re.fullmatch("[а-я]+ова [а-я]+ов [α-ω]+ου [α-ω]+ος", " ".join(names[1::2]))


def test_small_value_space_yields_distinct_key_dependent_surrogates(spark):
    entities_df = spark.range(120).select(
        F.lit("ssn").alias("kind"), F.format_string("%03d", "id").alias("entity")
    )
    baseline, with_duplicates, with_other_key = (
        {row.entity: row.surrogate for row in assign_surrogates(df, key).collect()}
        for df, key in (
            (entities_df, TEST_KEY),
            (entities_df.union(entities_df), TEST_KEY),
            (entities_df, b"another made-up key"),
        )
    )
    assert len(set(baseline.values()) - set(baseline)) == 120
    assert baseline == with_duplicates != with_other_key


def test_email_and_secret_surrogates_are_extended_when_value_space_is_exhausted(spark):
    originals = [
        *(("email", f"{digit}@-.org") for digit in range(10)),
        ("secret", "_" * 16),
    ]
    assigned = assign_surrogates(
        spark.sql(f"VALUES {str(originals)[1:-1]} AS made_up(kind, entity)"), TEST_KEY
    ).collect()
    assert len({(row.kind, row.surrogate) for row in assigned} - set(originals)) == len(
        originals
    )
    assert all(re.fullmatch(r"\d+@-\.org|_{16}\d+", row.surrogate) for row in assigned)


def test_raises_when_fixed_format_value_space_is_exhausted(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "_MOST_ATTEMPTS", 2)
    with pytest.raises(BadInputError):
        assign_surrogates(
            spark.range(10).select(
                F.lit("ssn").alias("kind"), F.expr("string(id) AS entity")
            ),
            TEST_KEY,
        )


def test_hmac_sha256_matches_standard_library(spark):
    (digest,) = spark.range(1).select(hmac_sha256(TEST_KEY, F.lit("méssage"))).first()
    assert (
        digest
        == hmac.new(sha512(TEST_KEY).digest(), "méssage".encode(), "sha256").hexdigest()
    )


def test_empty_input_returns_no_rows(spark):
    assert replace_entities(table(spark, []), TEST_KEY).collect() == []
