"""Tests that approximate and randomized queries stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from lexloom.analytics import queries as analytics
from lexloom.sources.queries import saved_trial_table
from lexloom.sources.synthetic import trial_table
from tests import plain
from tests.compare import assert_same_rows, collect_rows, read_table_rows


def group_words_by_language(data_dir, table_name, text_col):
    grouped = defaultdict(list)
    for row in read_table_rows(data_dir, table_name):
        grouped[row["lang"] or "unknown"].append(plain.words(row[text_col]))
    return grouped


def test_vocabulary_sizes(spark, awkward_dir):
    expected = [
        (
            lang,
            len(texts),
            sum(map(len, texts)),
            pytest.approx(len({w for text in texts for w in text}), rel=0.03),
        )
        for lang, texts in sorted(
            group_words_by_language(awkward_dir, "documents", "text").items()
        )
    ]
    assert (
        sorted(
            map(
                tuple,
                analytics.estimated_vocabulary_sizes(spark, awkward_dir).collect(),
            )
        )
        == expected
    )


def test_frequent_terms(spark, data_dir):
    lexicon = read_table_rows(data_dir, "lexicon")
    stop_words = {
        row["form"].lower()
        for row in lexicon
        if (row["entry_kind"], row["lang"]) == ("stop", "en")
    }
    counts = Counter(
        term
        for row in read_table_rows(data_dir, "reviews")
        for term in plain.terms(row["content"], stop_words)
    )
    actual = collect_rows(analytics.estimated_frequent_terms(spark, data_dir))
    total = counts.total()
    assert {row["term"] for row in actual} >= {
        term for term, n in counts.items() if n >= 0.002 * total
    }
    for row in actual:
        assert row["total_terms"] == total and counts[row["term"]] >= 0.0015 * total
        assert abs(row["approx_count"] - counts[row["term"]]) <= 0.0005 * total


def test_length_quantiles(spark, awkward_dir):
    grouped = group_words_by_language(awkward_dir, "reviews", "content")
    actual = collect_rows(analytics.estimated_review_lengths(spark, awkward_dir))
    assert len(actual) == len(grouped)
    for row in actual:
        lengths = sorted(map(len, grouped[row["lang"]]))
        n = len(lengths)
        assert (row["n_rows"], row["max_tokens"], row["n_over_limit"]) == (
            n,
            lengths[-1],
            n - bisect_right(lengths, 512),
        )
        for col_name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = range(
                bisect_left(lengths, row[col_name]) + 1,
                bisect_right(lengths, row[col_name]) + 1,
            )
            assert any(abs(rank - quantile * n) <= 0.005 * n + 1 for rank in ranks)


def test_synthetic_table_has_expected_distributions(spark):
    n = 20_000
    pdf = trial_table(spark, n).toPandas()
    ranges = {
        "integer_column": (1, 1000),
        "float_column": (10.5, 99.9),
        "binary_column": (0, 1),
        "small_int_column": (0, 99),
        "probability_column": (0, 1),
    }
    for col_name, (min_value, max_value) in ranges.items():
        assert min_value <= pdf[col_name].min() and pdf[col_name].max() <= max_value
        assert (
            abs(pdf[col_name].mean() - (min_value + max_value) / 2)
            < 5 * pdf[col_name].sem()
        )
    assert abs(pdf.gaussian_column.mean() - 50) < 5 * 15 / math.sqrt(n)
    assert abs(pdf.gaussian_column.std() - 15) < 5 * 15 / math.sqrt(2 * n)
    correlations = pdf[[*ranges, "gaussian_column"]].corr().to_numpy()
    assert np.abs(correlations - np.eye(6)).max() < 5 / math.sqrt(n)
    for col_name, values in (("category1", "ABCD"), ("category2", "XYZ")):
        assert dict(pdf[col_name].value_counts(normalize=True)) == pytest.approx(
            dict.fromkeys(values, 1 / len(values)), abs=0.015
        )
    for col_name, word_counts in (
        ("text_column1", range(3, 8)),
        ("text_column2", range(4, 12)),
    ):
        assert set(pdf[col_name].str.split().str.len()) == set(word_counts)
        assert pdf[col_name].str.fullmatch(r"[A-Z][a-z ]+\.").all()


def test_synthetic_table_is_stable_across_partitioning_and_round_trip(spark, small_dir):
    n = len(read_table_rows(small_dir, "mixed_rows"))
    assert_same_rows(
        saved_trial_table(spark, small_dir),
        map(tuple, trial_table(spark, n, n_partitions=3).collect()),
    )
    assert trial_table(spark, 3, seed=1).collect() != trial_table(spark, 3).collect()
