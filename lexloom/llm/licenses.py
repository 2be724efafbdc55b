"""License detection by an exact set-similarity join of text blocks with notice templates, in pure Spark SQL.

A block matches a template if it contains a given fraction of the template's distinct words. Words are ordered by
corpus frequency, rarest first, and three lossless filters (Xiao et al. 2008) prune the candidate pairs: a length
filter (the block must be long enough), a prefix filter (the two prefixes must share a word) and a positional filter
(enough words must follow that word in both).

Blocks are sentences, which may span several lines. A long sentence is split into overlapping windows, so that
every template-length span lies within one block.
"""

import math
import re
import string
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from lexloom import storage
from lexloom.functions.sql import let, literal, inline_table
from lexloom.joins import choose_join_strategy
from lexloom.llm.corpus import Corpus

# Phrases that explicitly name a license, mapped to their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# (label, sentence) pairs from the standard notices of common licenses.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache", "Apache License, Version 2.0"),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("bsd", "Use of this source code is governed by a BSD-style license"),
    ("cc-by", "Licensed under a Creative Commons Attribution License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Licensed under CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    (
        "gpl",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "Under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "reserved",
        "No part of this publication may be reproduced in any form without prior written permission",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SENTENCE_END_PATTERN = r"[.!?]\s|\n[ \t\r]*+\n"
_MATCH_TYPE = (
    "ARRAY<STRUCT<block: INT, label: STRING, template: INT, containment: DOUBLE>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Detect license notices, returning one row per row of ``docs`` with the following columns.

    * ``doc_id``, ``n_words``.
    * ``n_base``: the number of word-for-word matches of ``phrases``; ``first_word`` and ``last_word``: the
      zero-based word offsets of the first and last match, or null; ``base_labels``: the matched phrases' labels.
    * ``labels``: the base labels plus those of templates whose containment in a block is at least ``threshold``.
      Labels are distinct, sorted and comma-separated.
    * ``score``: 1 if a phrase matches, else the highest containment of a matching template, else 0.
    * ``matches``: every (block, label, template, containment) found, where ``template`` indexes ``templates``.

    Words are runs of ASCII letters, digits and non-ASCII characters; matching is case-insensitive for ASCII only.
    A null or empty text has no words and no labels. Rows are scored independently, even with null or duplicate ids.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    tokenized = [(label, _tokenize(sentence)) for label, sentence in templates]
    if (
        not tokenized
        or not all(words for _, words in tokenized)
        or not all(map(_tokenize, phrases))
    ):
        raise ValueError(
            "There must be a template, and every template and phrase must have a word"
        )
    scanned = storage.materialize(
        _scan_texts(
            Corpus(docs, id_col, text_col).texts,
            [words for _, words in tokenized],
            phrases,
        )
    )
    blocks = scanned.selectExpr("row_id", "posexplode(blocks) AS (block, words)")
    matches = (
        _containment_join(blocks, tokenized, threshold)
        .groupBy("row_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(block, label, template, containment))) AS found"
            )
        )
    )
    return (
        scanned.join(matches, "row_id", "left")
        .selectExpr("*", f"coalesce(found, CAST(array() AS {_MATCH_TYPE})) AS matches")
        .selectExpr(
            "doc_id",
            "CAST(n_words AS BIGINT) AS n_words",
            "CAST(size(places) AS BIGINT) AS n_base",
            "CAST(array_min(places.word) AS BIGINT) AS first_word",
            "CAST(array_max(places.word) AS BIGINT) AS last_word",
            "array_join(sort_array(array_distinct(places.label)), ',') AS base_labels",
            "array_join(sort_array(array_union(places.label, matches.label)), ',') AS labels",
            "if(size(places) > 0, 1D, coalesce(array_max(matches.containment), 0D)) AS score",
            "matches",
        )
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _to_sql_list(words: Iterable[str]) -> str:
    return ", ".join(map(literal, words))


def _scan_texts(
    texts: DataFrame, templates: Sequence[list[str]], phrases: Mapping[str, str]
) -> DataFrame:
    """Extract (row_id, doc_id, n_words, places, blocks) from each text in a single pass.

    Blocks keep only words in the template vocabulary, since other words cannot contribute to an overlap.
    """
    lowercase_sql = (
        f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    stride = max(map(len, templates))
    vocabulary_sql = _to_sql_list(sorted(set().union(*templates)))
    blocks_sql = f"""flatten(transform(sentences, sentence -> transform(
        sequence(1, greatest(size(sentence) - {stride}, 1), {stride}),
        start -> array_distinct(filter(slice(sentence, start, {2 * stride}), word -> word IN ({vocabulary_sql}))))))"""
    match_exprs = ["CAST(array() AS ARRAY<STRUCT<word: INT, label: STRING>>)"]
    for phrase, label in phrases.items():
        predicate = " AND ".join(
            f"get(words, i + {n}) = {literal(word)}"
            for n, word in enumerate(_tokenize(phrase))
        )
        offsets_sql = f"filter(sequence(0, size(words) - 1), i -> {predicate})"
        matches_sql = f"transform({offsets_sql}, i -> named_struct('word', i, 'label', {literal(label)}))"
        match_exprs.append(
            f"if(array_contains(words, {literal(_tokenize(phrase)[0])}), {matches_sql}, array())"
        )
    summary_sql = let(
        f"named_struct('n_words', size(words), 'places', concat({', '.join(match_exprs)}), 'blocks', {blocks_sql})",
        sentences=f"transform(split({lowercase_sql}, r'{_SENTENCE_END_PATTERN}'), part -> regexp_extract_all(part, r'{_WORD_PATTERN}', 0))",
        words="flatten(sentences)",
    )
    return texts.selectExpr("doc_id", f"inline(array({summary_sql}))").withColumn(
        "row_id", monotonically_increasing_id()
    )


def _containment_join(
    blocks: DataFrame, templates: Sequence[tuple[str, list[str]]], threshold: float
) -> DataFrame:
    """Return (row_id, block, label, template, containment) for each block-template pair that meets the threshold."""
    # Safe to collect: there is at most one row per word in the template vocabulary.
    word_counts = dict(
        blocks.selectExpr("explode(words) AS word").groupBy("word").count().collect()
    )
    vocabulary = {word for _, words in templates for word in words}
    words_by_frequency = sorted(
        vocabulary, key=lambda word: (-word_counts.get(word, 0), word)
    )
    # Token ids are negated frequency ranks, so they sort rarest first while lookups find common words fastest.
    word_to_token = {word: -rank for rank, word in enumerate(words_by_frequency, 1)}

    prefix_rows = []
    for template_id, (label, words) in enumerate(templates):
        tokens = sorted({word_to_token[word] for word in words})
        required_overlap = max(1, math.ceil(round(threshold * len(tokens), 9)))
        prefix = tokens[: len(tokens) - required_overlap + 1]
        prefix_rows += [
            (token, template_id, label, tokens, required_overlap) for token in prefix
        ]
    prefix_index = blocks.sparkSession.sql(
        inline_table(
            prefix_rows,
            token="bigint",
            template="int",
            label="string",
            wanted="array<bigint>",
            needed="int",
        )
    )
    min_overlap = min(required_overlap for *_, required_overlap in prefix_rows)

    tokens = f"sort_array(transform(words, word -> -array_position(array({_to_sql_list(words_by_frequency)}), word)))"
    probes = (
        blocks.filter(f"size(words) >= {min_overlap}")
        .selectExpr("row_id", "block", f"{tokens} AS tokens")
        .selectExpr(
            "*",
            f"posexplode(slice(tokens, 1, size(tokens) - {min_overlap} + 1)) AS (position, token)",
        )
    )
    candidates = choose_join_strategy(prefix_index)(
        probes, prefix_index, ["token"], ["row_id", "block"], "inner"
    ).filter("size(tokens) >= needed AND size(tokens) - position >= needed")
    # Deduplicate pairs that share several prefix tokens by keeping only the match on the first shared token.
    verified = candidates.selectExpr(
        "*", "array_intersect(tokens, wanted) AS shared"
    ).filter("size(shared) >= needed AND array_min(shared) >= token")
    return verified.selectExpr(
        "row_id",
        "block",
        "label",
        "template",
        "size(shared) / size(wanted) AS containment",
    )
