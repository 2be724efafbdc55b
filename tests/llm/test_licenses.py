import random
import re

import pytest

from lexloom.llm import queries
from lexloom.llm.licenses import PHRASES, scan_licenses
from tests.compare import assert_same_rows, read_table_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)

BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]


def reference_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda m: m[0].lower(), text or ""),
    )


def reference_base_matches(doc_id: int | None, text: str | None) -> tuple:
    words = reference_words(text)
    matches = [
        (n, label)
        for phrase, label in PHRASES.items()
        for n in range(len(words))
        if words[n : n + len(phrase.split())] == phrase.split()
    ]
    starts = [n for n, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_phrases_match_consecutive_words_at_any_position(spark):
    texts = [
        "CC BY",
        "cc. By cc-by_cc",
        "All\n\nrights. RESERVED! general public",
        "écc by, cc byé",
    ]
    texts += ["acc by cc  by cc"]
    rows = (
        list(enumerate(texts))
        + make_edge_case_rows()
        + [(9, f"{make_random_text(9, 30_000)} General Public License")]
    )
    result_df = scan_licenses(with_conflicting_columns(documents(spark, rows)))
    assert_same_rows(
        result_df.select(BASE_COLUMNS), [reference_base_matches(*row) for row in rows]
    )


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold, either_way):
    rng = random.Random(threshold)

    def make_sentence(n_words: int) -> str:
        return " ".join(f"t{int(rng.paretovariate(0.6)) % 25}" for _ in range(n_words))

    templates = [(f"label{n % 4}", make_sentence(n)) for n in range(3, 13)]
    doc_sentences = [
        [make_sentence(rng.randrange(1, 24)) for _ in range(4)] for _ in range(80)
    ]
    expected = []
    for doc_id, sentences in enumerate(doc_sentences):
        for block_id, sentence in enumerate(sentences):
            for template_id, (label, template) in enumerate(templates):
                containment = len(set(template.split()) & set(sentence.split())) / len(
                    set(template.split())
                )
                expected += [(doc_id, block_id, label, template_id, containment)] * (
                    containment >= threshold
                )
    result_df = scan_licenses(
        documents(spark, enumerate(map(". ".join, doc_sentences))),
        templates,
        threshold=threshold,
    )
    assert expected
    assert_same_rows(result_df.selectExpr("doc_id", "inline(matches)"), expected)


def test_detects_wrapped_and_reworded_notices_at_any_offset(spark):
    notice = "Permission is hereby granted, free of charge, to any\n * person getting a copy of this software"
    rows = [
        (n, f"{make_random_text(n, n)} {notice} {make_random_text(n, 60 - n)}")
        for n in range(60)
    ]
    scattered_row = (
        60,
        " ".join(f"{word} {make_random_text(0, 40)}" for word in notice.split()),
    )
    multi_label_row = (61, "Licensed under CC BY-NC 4.0. All rights reserved.")
    result_df = scan_licenses(
        documents(spark, [*rows, scattered_row, multi_label_row])
    ).select("doc_id", "labels", "score")
    expected = [(n, "mit", 14 / 15) for n in range(60)] + [
        (60, "", 0.0),
        (61, "cc-by,cc-by-nc,reserved", 1.0),
    ]
    assert_same_rows(result_df, expected)


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_query_on_documents_table(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    result_df = queries.license_findings(spark, data_dir)
    assert_same_rows(
        result_df.select(BASE_COLUMNS),
        [reference_base_matches(*row) for row in texts.items()],
    )
    for row in result_df.collect():
        assert ("mit" in row.labels) == ("MIT License" in texts[row.doc_id])
        assert ("apache" in row.labels) == (
            "Apache License, Version 2.0" in texts[row.doc_id]
        )
        assert not row.base_labels or set(row.base_labels.split(",")) <= set(
            row.labels.split(",")
        )
