"""Unoptimized pure-Python reference implementations that the tests compare the library against."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from statistics import mean

import regex

WHITESPACE = " \t\n\x0b\x0c\r"
ABBREVIATIONS = {"Mr.", "Mrs.", "Dr.", "Inc.", "Ltd.", "e.g.", "U.K."}

_TOKEN_PATTERN = regex.compile(
    rf"[\p{{L}}\p{{M}}\p{{N}}]+(?:['.-][\p{{L}}\p{{M}}\p{{N}}]+)*|[^{WHITESPACE}]"
)


def has_text(text: str | None) -> bool:
    return bool(text and text.strip(WHITESPACE))


def token_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (match[0], match.start(), match.end() - 1)
        for match in _TOKEN_PATTERN.finditer(text or "")
    ]


def tokens(text: str | None) -> list[str]:
    return _TOKEN_PATTERN.findall(text or "")


def words(text: str | None) -> list[str]:
    return [token.lower() for token in tokens(text)]


def terms(text: str | None, stop_words: set[str]) -> list[str]:
    normalized = ("".join(filter(str.isalpha, word)) for word in words(text))
    return [term for term in normalized if term and term not in stop_words]


def sentence_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Scan the text character by character and return (sentence, begin, inclusive end) for each sentence."""
    text = (text or "") + "\n"
    spans = []
    start = 0
    word = ""
    for position, character in enumerate(text):
        ends_sentence = (
            character in WHITESPACE
            and word.endswith((".", "!", "?"))
            and word not in ABBREVIATIONS
        )
        if character == "\n" or ends_sentence:
            if sentence := text[start:position].strip(WHITESPACE):
                begin = text.index(sentence, start)
                spans.append((sentence, begin, begin + len(sentence) - 1))
            start = position
        word = "" if character in WHITESPACE else word + character
    return spans


def chunks(tags: list[str]) -> list[tuple[int, int, str]]:
    """Decode BIO tags into (first token index, last token index, type) for each entity."""
    entities = []
    for position, tag in enumerate(tags):
        if (
            tag.startswith("I-")
            and entities
            and entities[-1][1:] == (position - 1, tag[2:])
        ):
            entities[-1] = (entities[-1][0], position, tag[2:])
        elif tag.startswith(("B-", "I-")):
            entities.append((position, position, tag[2:]))
    return entities


def chunk_texts(text: str | None, tags: list[str]) -> list[str]:
    spans = token_spans(text)
    return [
        text[spans[first][1] : spans[last][2] + 1] for first, last, _ in chunks(tags)
    ]


def has_valid_tags(row: dict, *columns: str) -> bool:
    n_tokens = len(tokens(row["text"]))
    return all(
        row[name] is not None and len(row[name]) == n_tokens and None not in row[name]
        for name in columns
    )


def bag_f1(predicted: Iterable, expected: Iterable) -> float:
    predicted = Counter(predicted)
    expected = Counter(expected)
    return 2 * (predicted & expected).total() / (predicted.total() + expected.total())


def macro_recall(pairs: Iterable[tuple[str, str]]) -> float:
    """Compute macro-averaged recall from (true label, predicted label) pairs."""
    hits = defaultdict(list)
    for label, predicted in pairs:
        hits[label].append(label == predicted)
    return mean(map(mean, hits.values()))


def followers(
    texts: Iterable[str | None],
) -> dict[tuple[str, ...], list[tuple[str, int]]]:
    """Map each context of up to two words to its (next word, count) pairs, most frequent first."""
    counts = defaultdict(Counter)
    for text in map(words, texts):
        for position, word in enumerate(text):
            for context_size in range(min(position, 2) + 1):
                counts[tuple(text[position - context_size : position])][word] += 1
    return {
        context: sorted(freqs.items(), key=lambda item: (-item[1], item[0]))
        for context, freqs in counts.items()
    }


def next_token_candidates(model: dict, history: list[str]) -> list[tuple[str, int]]:
    return (
        model.get(tuple(history[-2:]))
        or model.get(tuple(history[-1:]))
        or model.get((), [])
    )
