"""The original Porter (1980) stemming algorithm, without later revisions."""

import re

# Suffix rules for steps 1a, 2, 3 and 4, as listed in the paper.
_PLURAL_SUFFIXES = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
_DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_RESIDUAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

_STEMMABLE = re.compile("[a-z]{3,}")


def stem(word: str) -> str:
    """Stem a word of three or more lowercase ASCII letters; return any other word unchanged."""
    if not _STEMMABLE.fullmatch(word):
        return word
    word = _strip_participle(_replace_suffix(word, _PLURAL_SUFFIXES, min_measure=0))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_suffix(word, _DOUBLE_SUFFIXES, min_measure=1)
    word = _replace_suffix(word, _DERIVATIONAL_SUFFIXES, min_measure=1)
    if not word.endswith("ion") or word.endswith(("sion", "tion")):
        word = _replace_suffix(word, _RESIDUAL_SUFFIXES, min_measure=2)
    if word.endswith("e") and _measure(word[:-1]) > 0 and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _consonant_vowel_pattern(word: str) -> str:
    """Map each consonant to ``c`` and each vowel to ``v``; y counts as a vowel after a consonant."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _is_short(word: str) -> bool:
    return (
        _measure(word) == 1
        and _consonant_vowel_pattern(word).endswith("cvc")
        and word[-1] not in "wxy"
    )


def _replace_suffix(word: str, rules: dict[str, str], min_measure: int) -> str:
    """Apply the rule with the longest matching suffix if the remaining stem's measure is at least ``min_measure``."""
    suffix = max(filter(word.endswith, rules), key=len, default=None)
    if suffix is None or _measure(word.removesuffix(suffix)) < min_measure:
        return word
    return word.removesuffix(suffix) + rules[suffix]


def _strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) > 0 else word
    base = word.removesuffix("ed" if word.endswith("ed") else "ing")
    if base == word or "v" not in _consonant_vowel_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base.endswith(base[-1] * 2) and _consonant_vowel_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if _is_short(base) else base
