"""Column expressions that generate surrogate values with the same type, script, gender and format as the originals.

Generation is deterministic: the original sets the format, and all random choices are derived from a `seed` column.
"""

from __future__ import annotations

from collections.abc import Callable
from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeline.llm.entities import KEY_PREFIX_PATTERN
from spokeline.llm.person_names import GENDERED_SUFFIXES, LATIN, SCRIPTS, Script

_ATTEMPTS_WITH_REAL_NAMES = 2
_ATTEMPTS_PER_LENGTH = 3


def generate_surrogate(
    entity: Column, kind: Column, seed: Column, attempt: int, date_shift_days: int
) -> Column:
    """Generate a surrogate for `entity`, which must be in the form returned by `canonicalize_mention`.

    Later attempts use more names and longer emails and secrets, since a large corpus may contain every short value.
    All birth dates are shifted back by `date_shift_days`, which preserves their uniqueness and order.
    """
    extra_length = attempt // _ATTEMPTS_PER_LENGTH
    return (
        F.when(kind == "email", _generate_email(entity, seed, extra_length))
        .when(kind == "iban", _generate_iban(entity, seed))
        .when(kind == "card", _generate_card_number(entity, seed))
        .when(kind == "ip", _generate_ipv4_address(seed))
        .when(kind == "ipv6", _generate_ipv6_address(entity, seed))
        .when(kind == "mac", _generate_mac_address(seed))
        .when(kind == "street", _generate_street_address(entity, seed, attempt))
        .when(
            kind == "birth_date",
            _generate_birth_date(entity, seed, date_shift_days + attempt),
        )
        .when(kind == "name", _generate_name(entity, seed, attempt))
        .when(kind == "secret", _generate_secret(entity, seed, extra_length))
        .otherwise(_randomize_characters(entity, seed))
    )


def _random_index(seed: Column, position: Column, n_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, position), n_choices).cast("int")


def _random_letter(alphabet: Column, seed: Column, position: Column) -> Column:
    return F.substring(
        alphabet, _random_index(seed, position, F.length(alphabet)) + 1, 1
    )


def _get_script_letters(text: Column, get_letters: Callable[[Script], str]) -> Column:
    """Return the letters that `get_letters` selects for the script of `text`, falling back to Latin."""
    script_cases = (
        F.when(text.rlike(rf"\p{{Is{script.name}}}"), get_letters(script))
        for script in SCRIPTS
    )
    return F.coalesce(*script_cases, F.lit(get_letters(LATIN)))


def _randomize_characters(
    text: Column, seed: Column, is_hex: Column | None = None
) -> Column:
    """Replace digits with random digits and letters with random letters of the same script and case; keep the rest."""

    def randomize_character(character: Column, position: Column) -> Column:
        alphabet = _get_script_letters(
            character, lambda script: script.consonants + script.vowels
        )
        if is_hex is not None:
            alphabet = F.when(is_hex, "abcdef").otherwise(alphabet)
        letter = _random_letter(alphabet, seed, position)
        return (
            F.when(
                character.rlike(r"\p{N}"), _random_letter(F.lit(digits), seed, position)
            )
            .when(character.rlike(r"\p{Lu}"), F.upper(letter))
            .when(character.rlike(r"\p{L}"), letter)
            .otherwise(character)
        )

    return F.array_join(F.transform(F.split(text, ""), randomize_character), "")


def _generate_email(address: Column, seed: Column, extra_length: int) -> Column:
    tld = F.substring_index(address, ".", -1)
    prefix = F.left(address, F.length(address) - F.length(tld))
    return F.concat(
        _randomize_characters(
            F.concat(F.repeat(F.substring(prefix, 1, 1), extra_length), prefix), seed
        ),
        tld,
    )


def _generate_ipv4_address(seed: Column) -> Column:
    """Generate a random IPv4 address below the multicast range."""
    return F.concat_ws(
        ".",
        _random_index(seed, F.lit(0), 223) + 1,
        *(_random_index(seed, F.lit(octet), 256) for octet in (1, 2, 3)),
    )


def _generate_ipv6_address(address: Column, seed: Column) -> Column:
    """Randomize an IPv6 address, preserving the first group (the scope) and zero groups (for `::` compression)."""

    def randomize_group(group: Column, position: Column) -> Column:
        random_group = F.lower(F.hex(_random_index(seed, position, 0xFFFF) + 1))
        return F.when((position == 0) | (group == "0"), group).otherwise(random_group)

    return F.array_join(F.transform(F.split(address, ":"), randomize_group), ":")


def _generate_mac_address(seed: Column) -> Column:
    """Generate a locally administered MAC address, which can't collide with a vendor-assigned one."""
    return F.format_string(
        "02" + ":%02x" * 5,
        *(_random_index(seed, F.lit(octet), 256) for octet in range(5)),
    )


def _generate_street_address(address: Column, seed: Column, attempt: int) -> Column:
    """Replace the house number with one of the same length, and each proper name with a pseudoword."""

    def randomize_part(part: Column, position: Column) -> Column:
        house_number = F.concat(
            _random_letter(F.lit(digits[1:]), seed, F.lit(-1)),
            _randomize_characters(F.substr(part, F.lit(2)), seed),
        )
        return F.when(part.rlike(r"^\d"), house_number).otherwise(
            _generate_pseudoword(part, F.xxhash64(seed, position), attempt)
        )

    return F.array_join(F.transform(F.split(address, " "), randomize_part), " ")


def _generate_birth_date(date: Column, seed: Column, date_shift_days: int) -> Column:
    """Shift the date back by `date_shift_days`, or randomize its digits if it isn't a valid date."""
    return F.coalesce(
        F.date_sub(date.try_cast("date"), date_shift_days).cast("string"),
        _randomize_characters(date, seed),
    )


def _generate_secret(key: Column, seed: Column, extra_length: int) -> Column:
    prefix = F.regexp_extract(key, f"^(?:{KEY_PREFIX_PATTERN})", 0)
    body = F.concat(F.substr(key, F.length(prefix) + 1), F.lit("0" * extra_length))
    return F.concat(
        prefix, _randomize_characters(body, seed, key.rlike(r"^\p{XDigit}++$"))
    )


def _generate_card_number(number: Column, seed: Column) -> Column:
    """Generate a card number with the same first digit (the card network) and a valid Luhn check digit."""
    body = F.concat(
        F.substring(number, 1, 1),
        _randomize_characters(F.substring(number, 2, F.length(number) - 2), seed),
    )

    def to_luhn_value(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, F.translate(digit, digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(body), ""), to_luhn_value),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(body, F.pmod(-checksum, 10).cast("string"))


def _generate_iban(iban: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid mod-97 check digits."""
    country = F.substring(iban, 1, 2)
    account = _randomize_characters(F.substr(iban, F.lit(5)), seed)

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_remainder
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_pseudoword(name: Column, seed: Column, attempt: int) -> Column:
    """Generate a pronounceable word in the script of `name`. Later attempts produce longer words."""
    consonants, vowels = (
        _get_script_letters(name, get_letters)
        for get_letters in (lambda s: s.consonants, lambda s: s.vowels)
    )

    def pick_letter(position: Column) -> Column:
        return _random_letter(
            F.when(position % 2 == 0, consonants).otherwise(vowels), seed, position
        )

    positions = F.sequence(F.lit(0), F.lit(4 + 2 * (attempt // _ATTEMPTS_PER_LENGTH)))
    return F.array_join(F.transform(positions, pick_letter), "")


def _generate_name(name: Column, seed: Column, attempt: int) -> Column:
    """Replace a known given name with one of the same script and gender.

    Unknown names and later attempts fall back to a pseudoword with a suffix of the same gender.
    """
    stem = _generate_pseudoword(name, seed, attempt)
    cases = []
    for given_names in (
        given_names
        for script in SCRIPTS
        for given_names in (script.female, script.male)
    ):
        names = F.split(F.lit(" ".join(given_names.names)), " ")
        real_name = F.get(names, _random_index(seed, F.lit(0), len(given_names.names)))
        synthetic_name = F.concat(stem, F.lit(given_names.ending))
        cases.append(
            F.when(
                F.array_contains(names, name),
                real_name if attempt < _ATTEMPTS_WITH_REAL_NAMES else synthetic_name,
            )
        )
    return F.coalesce(
        *cases,
        F.concat(
            stem, F.regexp_extract(name, f"(?:{'|'.join(GENDERED_SUFFIXES)})$", 0)
        ),
    )
