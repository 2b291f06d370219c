"""Per-script reference data for detecting person names and generating realistic surrogates."""

from typing import NamedTuple

HONORIFICS = (
    "Mr",
    "Mrs",
    "Ms",
    "Miss",
    "Mx",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Mme",
    "Mlle",
    "Sr",
    "Sra",
    "Г-н",
    "Г-жа",
)

# Suffixes that mark a name's grammatical gender. Surrogates preserve them.
GENDERED_SUFFIXES = (
    *("ová", "ska", "ski", "a", "o"),
    *("ская", "ский", "ова", "ева", "ина", "ов", "ев", "ин", "а", "я"),
    *("ος", "ης", "ας", "ου", "α", "η"),
)


class GivenNames(NamedTuple):
    """Common lowercase given names for one gender, and the suffix used for generated names."""

    names: tuple[str, ...]
    ending: str


class Script(NamedTuple):
    """A writing system's Unicode script name, lowercase letters and common given names."""

    name: str
    consonants: str
    vowels: str
    female: GivenNames
    male: GivenNames


def _parse_given_names(names: str, ending: str) -> GivenNames:
    return GivenNames(tuple(names.split()), ending)


LATIN = Script(
    "Latin",
    consonants="bcdfghjklmnprstvwz",
    vowels="aeiou",
    female=_parse_given_names(
        "alice amélie anna barbara camille carmen claire elena elizabeth emily emma fatima hannah isabel jane "
        "jennifer julia laura linda lucía maria marie mary maría olivia patricia sarah sofia sophie susan",
        ending="ina",
    ),
    male=_parse_given_names(
        "ahmed andrew antonio carlos charles daniel david françois george hans jacques james javier john joseph "
        "josé juan klaus luis michael miguel paul peter pierre richard robert stefan thomas william wolfgang",
        ending="ert",
    ),
)
CYRILLIC = Script(
    "Cyrillic",
    consonants="бвгдзклмнпрстф",
    vowels="аеиоу",
    female=_parse_given_names(
        "анастасия анна дарья екатерина елена ирина мария наталья ольга светлана татьяна юлия",
        ending="ана",
    ),
    male=_parse_given_names(
        "александр алексей андрей борис владимир дмитрий иван максим михаил николай павел сергей",
        ending="ий",
    ),
)
GREEK = Script(
    "Greek",
    consonants="βγδζθκλμνπρστφ",
    vowels="αειο",
    female=_parse_given_names(
        "αικατερίνη βασιλική γεωργία δήμητρα ειρήνη ελένη μαρία σοφία", ending="ία"
    ),
    male=_parse_given_names(
        "γεώργιος γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος",
        ending="ιος",
    ),
)
SCRIPTS = (LATIN, CYRILLIC, GREEK)
