"""String expressions that are Unicode-aware where Spark's built-ins only handle ASCII."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    element_at,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Characters that terminate a line. CRLF counts as a single terminator.
LINE_TERMINATORS = "\n\v\f\r\x1c\x1d\x1e\x85\u2028\u2029"
_LINE_BREAK = r"\r\n|[\n-\r\x1c-\x1e\x85\u2028\u2029]"

# Hangul syllables decompose arithmetically into a leading consonant, a vowel and an optional
# trailing consonant.
_HANGUL_SYLLABLES = range(0xAC00, 0xD7A4)
_HANGUL_LEADING_CONSONANTS = [chr(code) for code in range(0x1100, 0x1113)]
_HANGUL_VOWELS = [chr(code) for code in range(0x1161, 0x1176)]
_HANGUL_TRAILING_CONSONANTS = ["", *(chr(code) for code in range(0x11A8, 0x11C3))]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Return whether the text is neither null nor empty."""
    return null_to_empty(text) != ""


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def strip_nul(text: Column | str) -> Column:
    """Remove NUL characters (U+0000), which SQL databases reject."""
    return replace(text, lit("\x00"), lit(""))


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each maximal ill-formed sequence with one U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def mask_digits(text: Column | str) -> Column:
    """Replace each run of ASCII digits with a single '#'."""
    return regexp_replace(text, "[0-9]+", "#")


def parse_number(text: Column | str, pattern: str = "([0-9]+)") -> Column:
    """Parse the first group of `pattern` as a BIGINT; return null unless the whole text matches."""
    return empty_to_null(regexp_extract(text, rf"\A{pattern}\z", 1)).try_cast("bigint")


def split_list(text: Column | str) -> Column:
    """Split a comma-separated list into trimmed, non-blank items, in order. Return [] for null."""
    return array_remove(transform(split(null_to_empty(text), ","), strip), "")


def lines(text: Column | str) -> Column:
    """Split text into lines, including blank ones. A trailing terminator adds no extra line."""
    unterminated = regexp_replace(text, rf"(?:{_LINE_BREAK})\z", "")
    return when(is_non_empty(text), split(unterminated, _LINE_BREAK)).otherwise(array())


def non_blank_lines(text: Column | str) -> Column:
    """Trim the text as a whole, then return its non-blank lines."""
    return F.filter(
        split(strip(null_to_empty(text)), _LINE_BREAK), lambda line: strip(line) != ""
    )


def last_non_blank_line(text: Column | str) -> Column:
    """Return the last non-blank line, trimmed, or '' if there is none."""
    trimmed = btrim(null_to_empty(text), lit(WHITESPACE + LINE_TERMINATORS))
    return strip(element_at(split(trimmed, _LINE_BREAK), -1))


def head_lines(text_lines: Column | str, count: int) -> Column:
    """Join the first `count` lines of an array with LF."""
    return array_join(F.slice(text_lines, 1, count), "\n")


def tail_lines(text_lines: Column | str, count: int) -> Column:
    """Join the last `count` lines of an array with LF, or all of them if there are fewer."""
    return array_join(reverse(F.slice(reverse(text_lines), 1, count)), "\n")


def fold_case_and_accents(text: Column | str) -> Column:
    """Lowercase the text, apply canonical decomposition (NFD) and remove combining marks.

    Two texts fold to the same value if and only if they differ only in case and accents.
    """
    lowered = lower(text)
    unaccented = regexp_replace(translate(lowered, *_build_accent_map()), r"\p{M}", "")
    decomposed = array_join(
        transform(split(unaccented, ""), _decompose_hangul_syllable), ""
    )
    return when(octet_length(text) == length(text), lowered).otherwise(decomposed)


@cache
def _build_accent_map() -> tuple[str, str]:
    """Return `translate` arguments mapping characters to their NFD base letter, if they have just one."""
    base_letters = {}
    for letter in filter(
        unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))
    ):
        decomposed = unicodedata.normalize("NFD", letter)
        base = "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        )
        if len(base) == 1 and base != letter:
            base_letters[letter] = base
    return "".join(base_letters), "".join(base_letters.values())


def _decompose_hangul_syllable(letter: Column) -> Column:
    index = F.ascii(letter) - _HANGUL_SYLLABLES.start

    def get_jamo(jamo: list[str], stride: int) -> Column:
        return split(lit(",".join(jamo)), ",")[(index / stride).cast("int") % len(jamo)]

    decomposed = concat(
        get_jamo(
            _HANGUL_LEADING_CONSONANTS,
            len(_HANGUL_VOWELS) * len(_HANGUL_TRAILING_CONSONANTS),
        ),
        get_jamo(_HANGUL_VOWELS, len(_HANGUL_TRAILING_CONSONANTS)),
        get_jamo(_HANGUL_TRAILING_CONSONANTS, 1),
    )
    return when(index.between(0, len(_HANGUL_SYLLABLES) - 1), decomposed).otherwise(
        letter
    )
