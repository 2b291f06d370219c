"""Column expressions that detect PII and secrets in text, using regular expressions and a list of given names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeline.llm.person_names import HONORIFICS, SCRIPTS

NUMBER_KINDS = ("iban", "card", "ssn", "phone")
NUMBER_CHAR_PATTERN = "[0-9A-Z]"

# API key prefixes used by well-known services.
KEY_PREFIX_PATTERN = r"AKIA|gh[pousr]_|xox[abp]-|[sp]k[_-](?:live_|test_)?"

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_KEY_CHAR_PATTERN = r"[\w+/-]"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++(?:[-']?\p{Lu}\p{Ll}++)?"
_HEXTET_PATTERN = r"\p{XDigit}{1,4}+"
_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:1[0-2]|0?[1-9])"
_DAY = r"(?:3[01]|[12]\d|0?[1-9])"

# English street types (separate words), German street name suffixes, and keywords that precede a date of birth.
_STREET_WORDS = "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane"
_STREET_SUFFIXES = "straße|strasse|gasse|allee"
_BIRTH_WORDS = "born|born on|birthday|date of birth|dob|geboren am|né le|née le"

# The parts of a mention that a surrogate replaces: non-zero IPv6 groups, and a street's house number and proper names.
IPV6_GROUP_PATTERN = r"0*+\p{XDigit}++"
STREET_PART_PATTERN = rf"\d++|\p{{Lu}}[\p{{L}}'-]*?(?=(?:{_STREET_SUFFIXES})? )"

# Order matters: the first matching pattern takes precedence.
_PATTERNS_BY_KIND = {
    "email": r"[\p{L}\p{N}][\p{L}\p{M}\p{N}._%+-]{0,127}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+){1,8}",
    "mac": r"\p{XDigit}{2}(?:(?::\p{XDigit}{2}){5}|(?:-\p{XDigit}{2}){5})",
    "ipv6": (
        r"(?i:[23]\p{XDigit}{3}|f[cd]\p{XDigit}{2}|fe80)"
        rf"(?:(?::{_HEXTET_PATTERN}){{7}}|(?!(?:::?{_HEXTET_PATTERN}){{7}})(?::{_HEXTET_PATTERN}){{0,5}}:(?::{_HEXTET_PATTERN}){{1,6}})"
    ),
    "iban": r"[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "card": r"(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "ip": rf"(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.\d)",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3,4}[ .-]\d{4}|\+\d(?:[ .-]?\d){7,14}",
    "street": (
        rf"\d{{1,5}}+ (?:{_CAPITALISED_WORD_PATTERN} ){{1,3}}(?:{_STREET_WORDS})"
        rf"|\p{{Lu}}\p{{Ll}}++(?= \d)(?<={_STREET_SUFFIXES}) \d{{1,4}}+"
    ),
}
_DATE_PATTERN = rf"{_YEAR}-{_MONTH}-{_DAY}|(?:{_MONTH}/{_DAY}/|{_DAY}/{_MONTH}/|{_DAY}\.{_MONTH}\.){_YEAR}"
_BIRTH_DATE_PATTERN = rf"(?=\d)(?<={_START}(?iu:{_BIRTH_WORDS}):? )(?:{_DATE_PATTERN})"
# A secret following a keyword must be long or contain a digit, to avoid false positives such as "key: something".
_SECRET_PATTERN = (
    rf"(?={_KEY_CHAR_PATTERN}{{6}})(?={_KEY_CHAR_PATTERN}{{16}}|[A-Za-z_+/-]*+\d)(?:(?:{KEY_PREFIX_PATTERN}){_KEY_CHAR_PATTERN}{{16,}}+"
    rf"""|(?<=(?i:token|secret|key|password)["']? ?[:=] ?["']?|Bearer ){_KEY_CHAR_PATTERN}++)"""
)
_GIVEN_NAME_PATTERN = "|".join(
    name.title()
    for script in SCRIPTS
    for name in script.female.names + script.male.names
)
_FULL_NAME_PATTERN = (
    rf"(?=\p{{Lu}})(?:(?:{'|'.join(HONORIFICS)})\.? |(?=(?:{_GIVEN_NAME_PATTERN}) {_CAPITALISED_WORD_PATTERN}))"
    rf"({_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN}){{0,2}})"
)
_STRUCTURED_ENTITY_PATTERN = "|".join(
    [*_PATTERNS_BY_KIND.values(), _BIRTH_DATE_PATTERN, _SECRET_PATTERN]
)


def has_entities(text: Column) -> Column:
    """Return whether a text mentions any entity, or false if it is null."""
    return F.coalesce(
        text.rlike(
            f"{_START}(?:{_STRUCTURED_ENTITY_PATTERN}|{_FULL_NAME_PATTERN}){_END}"
        ),
        F.lit(False),
    )


def build_mention_pattern(text: Column) -> Column:
    """Build a regular expression that matches all entity mentions in one text.

    A name is detected after an honorific, or where a listed given name precedes a capitalised word. Each word of the
    name then matches anywhere in that text, so a later standalone surname is also found.
    """
    full_names = F.regexp_extract_all(
        text, F.lit(f"{_START}{_FULL_NAME_PATTERN}{_END}")
    )
    name_words = F.array_distinct(
        F.flatten(F.transform(full_names, lambda name: F.split(name, " ")))
    )
    return F.concat(
        F.lit(f"{_START}(?:"),
        F.concat_ws("|", F.lit(_STRUCTURED_ENTITY_PATTERN), name_words),
        F.lit(f"){_END}"),
    )


def classify_mention(mention: Column) -> Column:
    """Classify a mention as email, mac, ipv6, iban, card, ssn, ip, phone, street, birth_date, name or secret."""
    patterns = {
        **_PATTERNS_BY_KIND,
        "birth_date": _DATE_PATTERN,
        "name": _CAPITALISED_WORD_PATTERN,
    }
    return F.coalesce(
        *(
            F.when(mention.rlike(f"^(?:{pattern})$"), kind)
            for kind, pattern in patterns.items()
        ),
        F.lit("secret"),
    )


def strip_number_formatting(mention: Column) -> Column:
    """Remove spaces and punctuation from a number."""
    return F.array_join(
        F.regexp_extract_all(mention, F.lit(NUMBER_CHAR_PATTERN), 0), ""
    )


def canonicalize_mention(mention: Column, kind: Column) -> Column:
    """Return an entity's canonical form, normalising formatting and case and dropping a phone number's country code."""
    return (
        F.when(kind == "phone", F.right(strip_number_formatting(mention), F.lit(10)))
        .when(kind.isin(*NUMBER_KINDS), strip_number_formatting(mention))
        .when(kind.isin("email", "name"), F.lower(mention))
        .when(kind == "mac", F.translate(F.lower(mention), "-", ":"))
        .when(kind == "ipv6", _expand_ipv6(F.lower(mention)))
        .when(
            kind == "street",
            F.lower(
                F.array_join(
                    F.regexp_extract_all(mention, F.lit(STREET_PART_PATTERN), 0), " "
                )
            ),
        )
        .when(kind == "birth_date", _to_iso_date(mention))
        .otherwise(mention)
    )


def infer_date_order(date: Column) -> Column:
    """Label each part of a date as year (0), month (1) or day (2). Ambiguous slash-separated dates are month-first."""
    return (
        F.when(date.contains("-"), F.lit([0, 1, 2]))
        .when(date.rlike(f"^{_MONTH}/"), F.lit([1, 2, 0]))
        .otherwise(F.lit([2, 1, 0]))
    )


def _to_iso_date(date: Column) -> Column:
    parts = F.zip_with(
        infer_date_order(date),
        F.split(date, r"\D"),
        lambda unit, part: F.struct(unit, part.alias("part")),
    )
    return F.regexp_replace(
        F.array_join(F.sort_array(parts)["part"], "-"), r"\b\d\b", "0$0"
    )


def _expand_ipv6(address: Column) -> Column:
    """Expand an IPv6 address to all eight groups and strip the leading zeros from each."""
    omitted_groups = F.repeat(F.lit(":0"), 9 - F.size(F.split(address, ":")))
    return F.regexp_replace(
        F.replace(address, F.lit("::"), F.concat(omitted_groups, F.lit(":"))),
        r"\b0+\B",
        "",
    )
