"""Detect person names in text and generate surrogate names of the same gender and script."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    array_size,
    array_union,
    coalesce,
    concat,
    floor,
    get,
    initcap,
    lit,
    map_concat,
    map_from_arrays,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)


class Gender(NamedTuple):
    """Common given names, given name suffixes and surname suffixes for one gender in one script."""

    given_names: str
    given_endings: str
    surname_endings: str


class Script(NamedTuple):
    """A Unicode script with its syllables for name generation and its female and male name data."""

    name: str
    syllables: str
    female: Gender
    male: Gender


SCRIPTS = (
    Script(
        "Latin",
        "ba ce da fe ga ha jo ka le ma ne pa ri sa te va",
        Gender(
            "Alice Anna Barbara Camille Carmen Claire Elizabeth Emily Emma Isabel Jane Jennifer Jessica Julia Laura"
            " Linda Lucía Maria Marie Mary María Monika Nathalie Olivia Patricia Sabine Sarah Sophie Susan Ursula",
            "lia na nette ra",
            "ford ler man son ton",
        ),
        Gender(
            "Andreas Antonio Carlos Charles Daniel David François George Hans Jacques James Javier John Joseph José"
            " Juan Jürgen Klaus Luis Michael Miguel Paul Peter Philippe Pierre Richard Robert Stefan Thomas William",
            "bert mund ro vin",
            "ford ler man son ton",
        ),
    ),
    Script(
        "Cyrillic",
        "бо ва го да за ки ле ми но по ра се ти фе",
        Gender(
            "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
            "лия на ра",
            "кина лова рева ская",
        ),
        Gender(
            "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
            "дим мир слав",
            "кин лов рев",
        ),
    ),
    Script(
        "Greek",
        "βα γε δη θε κα λε μα νι πα ρο σα τι φω χα",
        Gender(
            "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
            "λία νη ρα",
            "δου λάκη πούλου",
        ),
        Gender(
            "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
            "λης νος ρος",
            "δης λάκης πουλος",
        ),
    ),
)

GENDERS = ("female", "male")

_FEMALE_TITLE = r"(?:(?:Mme|Mrs|Ms|Sra)\.?|Frau|Madame|Miss|Señora|Госпожа|Κυρία)"
_MALE_TITLE = r"(?:(?:Mr|Sr)\.?|Herrn?|Monsieur|Señor|Господин|Κύριος)"
_NEUTRAL_TITLE = r"(?:Dr|Mx|Prof)\.?"
_TITLE = f"(?:{_FEMALE_TITLE}|{_MALE_TITLE}|{_NEUTRAL_TITLE})"
# Phrases that introduce a name, and particles that can prefix a surname.
_INTRODUCTION = r"(?<=(?iu:my name is|mein name ist|ich heiße|je m['’]appelle|me llamo|меня зовут|signed-off-by:) )"
_PARTICLE = r"(?:bin|da|de|del|di|du|ibn|van|von)(?: (?:den|der|la))?"
_GIVEN_NAMES = [
    name
    for script in SCRIPTS
    for gender in script[2:]
    for name in gender.given_names.split()
]
_GIVEN = f"(?:{'|'.join(_GIVEN_NAMES)})"

NAME_WORD = r"(?:Ma?c|O')?\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"

_NAME_PART = rf"(?:\p{{Lu}}\. )*+(?:{_PARTICLE} )?(?!{_TITLE} ){NAME_WORD}(?!\p{{L}})"
_LEAD = rf"(?:(?:{_TITLE} |{_GIVEN} ){{1,4}}|{_INTRODUCTION})"
_PERSON = rf"(?=\p{{Lu}}\p{{Ll}})(?<!\p{{L}}){_LEAD}{_NAME_PART}(?: (?!{_GIVEN} \p{{Lu}}){_NAME_PART})*+"
# Capture inside a lookahead so that pairs can overlap.
_ADJACENT_NAMES = rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?=({NAME_WORD} {_NAME_PART}))"

_FIRST_NAME = rf"(?:{_TITLE} )*+({NAME_WORD}) "
_LIKELY_FEMALE = rf"(?=(?:{_NEUTRAL_TITLE} )*+(?:{_FEMALE_TITLE}|\p{{L}}+[aаяαη]) )"


def find_people(text: Column) -> Column:
    """Extract full names, with titles, that follow a title or an introduction or start with a known given name."""
    return array_distinct(regexp_extract_all(text, lit(_PERSON), 0))


def name_words(full_names: Column) -> Column:
    """Return the distinct given names and surnames in `full_names`."""
    words = array_distinct(split(array_join(full_names, " "), " "))
    return F.filter(words, lambda word: word.rlike(f"^(?!{_TITLE}$){NAME_WORD}$"))


def name_pairs(full_name: Column) -> Column:
    """Return the word pairs that match a person across texts: adjacent names, and the first name with each other."""
    words = name_words(array(full_name))
    tail_words = F.slice(words, 2, array_size(words))
    adjacent_pairs = zip_with(
        words, tail_words, lambda word, next_word: concat(word, lit(" "), next_word)
    )
    first_names = array_repeat(get(words, 0), array_size(tail_words))
    first_name_pairs = zip_with(
        first_names, tail_words, lambda first, other: concat(first, lit(" "), other)
    )
    return array_compact(array_union(adjacent_pairs, first_name_pairs))


def capitalised_pairs(text: Column) -> Column:
    """Extract pairs of adjacent words that could be names, dropping any initials and particles between them."""
    matches = array_distinct(regexp_extract_all(text, lit(_ADJACENT_NAMES), 1))
    return transform(matches, lambda pair: regexp_replace(pair, " .* ", " "))


def first_name_genders(full_names: Column) -> Column:
    """Map each first name in `full_names` to a gender inferred from its title or suffix."""

    def extract_first_names(lookahead: str) -> Column:
        names = transform(
            full_names,
            lambda full_name: regexp_extract(
                full_name, f"^{lookahead}{_FIRST_NAME}", 1
            ),
        )
        return array_distinct(names)

    female_names = extract_first_names(_LIKELY_FEMALE)
    by_gender = zip(
        GENDERS, (female_names, array_except(extract_first_names(""), female_names))
    )
    maps = (
        map_from_arrays(names, array_repeat(lit(gender), array_size(names)))
        for gender, names in by_gender
    )
    return map_concat(*maps)


def draw(choices: Sequence[str], *seed: Column) -> Column:
    """Select one of `choices` deterministically by hashing `seed`."""
    return split(lit(" ".join(choices)), " ")[pmod(xxhash64(*seed), lit(len(choices)))]


def generate_name(
    name: Column, gender_hint: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a surrogate name with the same script and, where it can be inferred, the same gender.

    Return a given name if `name` is a known given name or has a `gender_hint`, and a surname otherwise. The first
    attempt at a given name picks a real one. Retries generate synthetic names with progressively more syllables.
    """
    known_cases, hinted_cases, surnames = [], [], []
    for script in SCRIPTS:
        stem = _generate_stem(script, seed, 2 + floor(attempt / 3))
        for label, gender in zip(GENDERS, (script.female, script.male)):
            known_names = gender.given_names.split()
            synthetic_name = concat(stem, draw(gender.given_endings.split(), seed))
            given_name = when(attempt == 0, draw(known_names, seed)).otherwise(
                synthetic_name
            )
            known_cases.append(when(name.isin(known_names), given_name))
            hinted_cases.append(
                when((gender_hint == label) & _matches_script(script, name), given_name)
            )
        female_endings, male_endings = (
            script.female.surname_endings.split(),
            script.male.surname_endings.split(),
        )
        is_female = right(name, lit(1)).isin([ending[-1] for ending in female_endings])
        surnames.append(
            concat(
                stem,
                when(is_female, draw(female_endings, seed)).otherwise(
                    draw(male_endings, seed)
                ),
            )
        )
    surname_cases = (
        when(_matches_script(script, name), surname)
        for script, surname in zip(SCRIPTS, surnames)
    )
    return coalesce(*known_cases, *hinted_cases, *surname_cases, surnames[0])


def _matches_script(script: Script, name: Column) -> Column:
    return name.rlike(rf"^\p{{Is{script.name}}}")


def _generate_stem(script: Script, seed: Column, length: Column) -> Column:
    syllables = transform(
        sequence(lit(1), length), lambda pos: draw(script.syllables.split(), seed, pos)
    )
    return initcap(array_join(syllables, ""))
