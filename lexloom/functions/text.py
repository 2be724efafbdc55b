"""Spark SQL expressions for tokenizing and slicing text. Arguments and results are SQL strings.

Whitespace is ASCII only, and positions are 0-based code point offsets. The patterns are possessive, so
the JVM matches text of any length without backtracking or deep recursion.
"""

import re
from collections.abc import Sequence

from lexloom.functions.arrays import running_totals
from lexloom.functions.sql import let, literal

# A run of letters, marks and digits that may be joined by ' . or -, or any other single character.
TOKEN = r"[\p{L}\p{M}\p{N}]++(?:['.-][\p{L}\p{M}\p{N}]++)*+|\S"

# Words whose trailing period does not end a sentence.
ABBREVIATIONS = ("Mr.", "Mrs.", "Dr.", "Inc.", "Ltd.", "e.g.", "U.K.")

_BLOCK_CHARS = 1024


def sentence_pattern(abbreviations: Sequence[str] = ABBREVIATIONS) -> str:
    """Build a regex matching a trimmed line up to the first word-final . ! or ?, skipping abbreviations."""
    continuation = "|".join(
        [r"(?=\S)", *(rf"(?<=(?<!\S){re.escape(word)})" for word in abbreviations)]
    )
    return rf"(?=\S)(?:[^.!?\n]*+[.!?](?:{continuation}))*+(?:[^.!?\n]*[^\s.!?])?+(?:[^\S\n]*+[.!?])?"


def has_text(text: str) -> str:
    """Check that ``text`` is not null, empty or whitespace-only."""
    return rf"({text} IS NOT NULL AND {text} RLIKE '\\S')"


def matches(text: str, pattern: str) -> str:
    """Extract all matches of ``pattern`` from left to right. Null text yields an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {literal(pattern)}, 0)"


def tokens(text: str) -> str:
    """Tokenize ``text``, preserving case."""
    return matches(text, TOKEN)


def lowered(strings: str) -> str:
    """Lowercase every element of ``strings``."""
    return f"transform({strings}, _string -> lower(_string))"


def words(text: str) -> str:
    """Split ``text`` into lowercase tokens."""
    # Lowercasing the whole text is cheaper, and equivalent except for sigma, whose form depends on its neighbours.
    return f"if(contains({text}, 'Σ'), {lowered(tokens(text))}, {tokens(f'lower({text})')})"


def value_counts(strings: str) -> str:
    """Count each distinct element of ``strings``, returning (value, n) structs."""
    count_struct = "named_struct('value', _sorted[_end - 1], 'n', _end - coalesce(get(_ends, _run - 1), 0))"
    return let(
        f"transform(_ends, (_end, _run) -> {count_struct})",
        _sorted=f"sort_array({strings})",
        _ends="array_compact(transform(_sorted, (_value, _at) -> if(_value <=> get(_sorted, _at + 1), NULL, _at + 1)))",
    )


def matches_with_leading_space(text: str, pattern: str) -> str:
    """Extract each match with its leading whitespace. ``pattern`` must skip only whitespace."""
    return matches(text, rf"\G\s*+(?:{pattern})")


def match_ends(text: str, pattern: str, offset: str) -> str:
    """Return the inclusive end position of each match. ``pattern`` must skip only whitespace."""
    padded_matches = matches_with_leading_space(text, pattern)
    if pattern != TOKEN:
        return running_totals(
            f"transform({padded_matches}, _piece -> length(_piece))",
            start=f"{offset} - 1",
        )
    # Tokens are short, so a per-character countdown is cheaper than a running total of their lengths.
    countdown = f"flatten(transform({padded_matches}, _piece -> sequence(length(_piece), 1, -1)))"
    return f"array_remove(transform({countdown}, (_left, _at) -> if(_left = 1, {offset} + _at, -1)), -1)"


def matches_with_positions(text: str, pattern: str, offset: str) -> str:
    """Return (result, last) for each non-empty match of any pattern, deriving positions from gaps between matches."""
    # Without the guard, an empty match could split a UTF-16 surrogate pair.
    guarded_pattern = rf"(?:{pattern})(?![\x{{DC00}}-\x{{DFFF}}])"
    # split omits the gap before an empty match at position 0.
    gaps = "if(size(_gaps) > size(_found), _gaps, array_prepend(_gaps, ''))"
    increments = f"zip_with(slice({gaps}, 1, size(_found)), _found, (_gap, _match) -> length(_gap) + length(_match))"
    spans = f"""zip_with(_found, {running_totals(increments, start=f'{offset} - 1')},
        (_match, _last) -> named_struct('result', _match, 'last', _last))"""
    return let(
        f"filter({spans}, _span -> _span.result != '')",
        _found=matches(text, guarded_pattern),
        _gaps=f"if(size(_found) = 0, array(), split({text}, {literal(guarded_pattern)}))",
    )


def match_starts(substrings: str, ends: str) -> str:
    """Compute the start position of each substring from its inclusive end position."""
    return (
        f"zip_with({substrings}, {ends}, (_piece, _end) -> _end - length(_piece) + 1)"
    )


def cut(text: str, starts: str, ends: str) -> str:
    """Extract the substring of ``text`` for each pair of inclusive start and end positions.

    ``substring`` scans from the start of its input, so each substring is extracted from only the
    fixed-size blocks that it overlaps.
    """
    size = _BLOCK_CHARS
    blocks = f"array_join(slice(_text, _first DIV {size} + 1, _last DIV {size} - _first DIV {size} + 1), '')"
    substring = f"substring({blocks}, _first % {size} + 1, _last - _first + 1)"
    return let(
        f"zip_with({starts}, {ends}, (_first, _last) -> {substring})",
        _text=matches(text, f"(?s).{{1,{size}}}"),
    )


def copy_case(word: str, model: str) -> str:
    """Apply the casing of ``model`` (lowercase, uppercase or capitalized) to the lowercase ``word``."""
    return f"""CASE
        WHEN {model} = lower({model}) THEN {word}
        WHEN {model} = upper({model}) AND length({model}) > 1 THEN upper({word})
        ELSE concat(upper(substring({word}, 1, 1)), substring({word}, 2)) END"""
