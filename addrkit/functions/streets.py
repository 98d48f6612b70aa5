"""Street names: the suffix as it is spelled, its short form, and a form to compare by."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Street suffixes and their short forms, and directions that may follow a suffix.
SUFFIXES = {
    "STREET": "ST", "AVENUE": "AVE", "ROAD": "RD", "DRIVE": "DR", "LANE": "LN", "BOULEVARD": "BLVD",
    "COURT": "CT", "PLACE": "PL", "HIGHWAY": "HWY", "CIRCLE": "CIR", "TERRACE": "TER", "WAY": "WAY",
}
DIRECTIONS = ("N", "S", "E", "W", "NE", "NW", "SE", "SW")


def _words(street: Column) -> Column:
    """The upper-case words before the first comma."""
    return F.filter(F.split(F.upper(F.split(street, ",")[0]), r"\s+"), lambda w: w != "")


def _suffix_place(words: Column) -> Column:
    """How far from the end the suffix stands: last, or before a closing direction."""
    return F.when(F.try_element_at(words, F.lit(-1)).isin(*DIRECTIONS) & (F.size(words) > 1), 2).otherwise(1)


def suffix_spelling(street: Column) -> Column:
    """The last word of a street before any comma, or the word before a closing direction."""
    words = _words(street)
    return F.try_element_at(words, -_suffix_place(words))


def standard_suffix(spelling: Column) -> Column:
    """The short form a spelling stands for, closing periods ignored; NULL where it is not known."""
    word = F.rtrim(spelling, F.lit("."))
    pairs = [F.lit(x) for full, short in SUFFIXES.items() for x in (full, short)]
    return F.when(word.isin(*SUFFIXES.values()), word).otherwise(F.try_element_at(F.create_map(*pairs), word))


def single_spaced(text: Column) -> Column:
    """Upper-case text without outer white space, inner runs as one space; NULL if blank."""
    return F.nullif(F.btrim(F.regexp_replace(F.upper(text), r"\s+", " ")), F.lit(""))


def comparable_street(street: Column) -> Column:
    """A street to compare by: single spaces, upper case, and the suffix in its short form."""
    plain = single_spaced(street)
    head = F.substring_index(plain, ",", 1)
    words = _words(plain)
    place = F.size(words) - _suffix_place(words)
    short = F.transform(words, lambda w, i: F.when(i == place, F.coalesce(standard_suffix(w), w)).otherwise(w))
    # Whether a space stands before the comma counts, like the rest of the street.
    gap = F.when(head.endswith(" "), " ").otherwise("")
    return F.when(F.size(words) > 0, F.concat(F.concat_ws(" ", short), gap, F.substring(plain, F.length(head) + 1, F.length(plain)))) \
        .otherwise(plain)
