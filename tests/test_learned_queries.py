"""Tests for queries that train a model, evaluated on the held-out test split."""

from collections import Counter, defaultdict
from itertools import pairwise
from statistics import mean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lexloom.analytics.queries import review_sentiment_scores
from lexloom.models import queries as models
from lexloom.models.training import Trainer
from lexloom.plans import preset_queries as presets
from lexloom.plans.stage_lists import Catalogue
from tests import plain
from tests.compare import assert_same_rows, collect_rows, read_table_rows
from tests.frames import texts


def held_out(data_dir, table_name):
    return [
        row
        for row in read_table_rows(data_dir, table_name)
        if row["data_split"] == "test"
    ]


def read_valid_tagged_rows(data_dir, *columns):
    return [
        row
        for row in held_out(data_dir, "tagged_texts")
        if plain.has_valid_tags(row, *columns)
    ]


def collect_by_key(df, *keys):
    return {
        row[keys[0]] if len(keys) == 1 else tuple(map(row.get, keys)): row
        for row in collect_rows(df)
    }


def pieces(joined):
    return joined.split("@") if joined else []


def load_static_vectors(data_dir):
    rows = read_table_rows(data_dir, "model_vectors")
    return {
        row["entry"]: np.array(row["weights"])
        for row in rows
        if row["model_name"] == "static_32"
    }


def translation_score(data_dir, lang, get_translation):
    pairs = [
        row
        for row in held_out(data_dir, "parallel_texts")
        if row["target_lang"] == lang
    ]
    for row in pairs:
        assert len(get_translation(row["pair_id"])) == len(
            plain.sentence_spans(row["source_text"])
        )
    return mean(
        plain.bag_f1(
            plain.words(" ".join(get_translation(row["pair_id"]))),
            plain.words(row["target_text"]),
        )
        for row in pairs
        if plain.has_text(row["source_text"]) and plain.has_text(row["target_text"])
    )


def sentiment_score(data_dir, get_label):
    reviews = [row for row in held_out(data_dir, "reviews") if row["lang"] == "en"]
    assert all(
        (get_label(row["review_id"]) == "") != plain.has_text(row["content"])
        for row in reviews
    )
    eval_rows = [
        row for row in reviews if row["polarity"] and plain.has_text(row["content"])
    ]
    return plain.macro_recall(
        (row["polarity"], get_label(row["review_id"])) for row in eval_rows
    )


@pytest.mark.parametrize(
    ("query", "lang"),
    [(presets.french_translations, "fr"), (presets.spanish_translations, "es")],
)
def test_translation_presets(spark, data_dir, query, lang):
    results = collect_by_key(query(spark, data_dir), "origin", "source_id")
    assert all(
        ("mixed_rows", row["row_id"]) in results
        for row in read_table_rows(data_dir, "mixed_rows")
    )
    output_col = f"translation_{lang}"
    assert (
        translation_score(
            data_dir,
            lang,
            lambda key: pieces(results["parallel_texts", key][output_col]),
        )
        > 0.7
    )


def test_translation_and_sentiment_in_one_run(spark, data_dir):
    results = collect_by_key(
        presets.translations_with_sentiment(spark, data_dir), "origin", "source_id"
    )
    assert (
        translation_score(
            data_dir,
            "es",
            lambda key: pieces(results["parallel_texts", key]["translation_es"]),
        )
        > 0.7
    )
    assert (
        sentiment_score(data_dir, lambda key: results["reviews", key]["sentiment"])
        > 0.8
    )


def test_translations_are_unchanged_after_model_reload(spark, data_dir):
    results = collect_by_key(
        models.translations_after_reload(spark, data_dir), "pair_id"
    )
    assert all(
        row["same_after_load"] and row["n_sentences"] == len(row["translated_text"])
        for row in results.values()
    )
    assert (
        translation_score(data_dir, "es", lambda key: results[key]["translated_text"])
        > 0.7
    )


def test_sentiment_preset(spark, data_dir):
    results = collect_by_key(
        presets.learned_review_sentiment(spark, data_dir), "review_id"
    )
    assert (
        sentiment_score(data_dir, lambda key: results[key]["finished_sentiment"]) > 0.8
    )


def test_classification_preset(spark, data_dir):
    results = collect_by_key(presets.statement_classes(spark, data_dir), "statement_id")
    rows = [
        row
        for row in held_out(data_dir, "statements")
        if row["identity_class"] and plain.has_text(row["text"])
    ]
    assert (
        mean(
            results[row["statement_id"]]["class"] == row["identity_class"]
            for row in rows
        )
        > 0.7
    )


@pytest.mark.parametrize(
    ("query", "name", "label"),
    [
        (presets.statement_classes, "statements", "identity_class"),
        (models.review_languages, "reviews", "lang"),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, small_dir, tmp_path, query, name, label
):
    rows = [
        row | {label: "leak"} if row["data_split"] == "test" else row
        for row in read_table_rows(small_dir, name)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    assert_same_rows(
        query(spark, str(tmp_path)), map(tuple, query(spark, small_dir).collect())
    )


def test_language_detector(spark, data_dir):
    results = collect_by_key(models.review_languages(spark, data_dir), "review_id")
    for row in read_table_rows(data_dir, "reviews"):
        result = results[row["review_id"]]
        assert (
            0 < result["confidence"] <= 1
            if plain.has_text(row["content"])
            else result["detected_lang"] is None
        )
    rows = [
        row
        for row in held_out(data_dir, "reviews")
        if row["lang"] and len((row["content"] or "").strip()) >= 40
    ]
    assert (
        plain.macro_recall(
            (row["lang"], results[row["review_id"]]["detected_lang"]) for row in rows
        )
        > 0.9
    )


def test_entities_from_static_vectors(spark, data_dir):
    results = collect_by_key(
        presets.entities_from_static_vectors(spark, data_dir), "text_id"
    )
    predicted, expected = [], []
    for row in read_valid_tagged_rows(data_dir, "entity_tags"):
        key, result, tags = row["text_id"], results[row["text_id"]], row["entity_tags"]
        assert result["finished_word_embeddings"] == "@".join(plain.tokens(row["text"]))
        entities = zip(
            pieces(result["finished_ner_chunk"]),
            pieces(result["finished_ner_chunk_metadata"]),
            strict=True,
        )
        predicted += [(key, *entity) for entity in entities]
        expected += [
            (key, text, chunk[2])
            for text, chunk in zip(
                plain.chunk_texts(row["text"], tags), plain.chunks(tags)
            )
        ]
    assert plain.bag_f1(predicted, expected) > 0.9


def test_entities_from_contextual_vectors(spark, data_dir):
    results = collect_by_key(
        presets.entities_from_contextual_vectors(spark, data_dir), "origin", "source_id"
    )
    for row in read_table_rows(data_dir, "reviews"):
        result = results["reviews", row["review_id"]]
        tags = pieces(result["finished_ner"])
        assert len(tags) == len(plain.tokens(row["content"]))
        assert all(
            prev_tag[2:] == tag[2:]
            for prev_tag, tag in pairwise(["O", *tags])
            if tag.startswith("I-")
        )
        assert result["finished_ner_chunk"] == "@".join(
            plain.chunk_texts(row["content"], tags)
        )
    predicted, expected = [], []
    for row in read_valid_tagged_rows(data_dir, "entity_tags"):
        key = row["text_id"]
        predicted += [
            (key, chunk)
            for chunk in plain.chunks(
                pieces(results["tagged_texts", key]["finished_ner"])
            )
        ]
        expected += [(key, chunk) for chunk in plain.chunks(row["entity_tags"])]
    assert plain.bag_f1(predicted, expected) > 0.9


def fine_label_score(data_dir, get_labelled_tokens):
    rows = read_valid_tagged_rows(data_dir, "entity_tags", "fine_tags")
    expected = [
        (r["text_id"], *pair)
        for r in rows
        for pair in zip(plain.tokens(r["text"]), r["fine_tags"])
        if pair[1] != "O"
    ]
    return plain.bag_f1(
        [
            (r["text_id"], *pair)
            for r in rows
            for pair in get_labelled_tokens(r["text_id"])
        ],
        expected,
    )


def test_entity_cascade(spark, data_dir):
    results = collect_by_key(
        presets.entities_with_fine_labels(spark, data_dir), "origin", "source_id"
    )

    def get_labelled_tokens(key):
        result = results["tagged_texts", key]
        tokens = [
            token
            for entity in pieces(result["finished_ner_chunk"])
            for token in plain.tokens(entity)
        ]
        return zip(tokens, pieces(result["finished_fine_labels"]), strict=True)

    assert fine_label_score(data_dir, get_labelled_tokens) > 0.9


@pytest.mark.parametrize(
    ("query", "position"),
    [(presets.entity_token_labels, "pos"), (models.learned_token_labels, "token_no")],
)
def test_token_label_rows(spark, data_dir, query, position):
    predictions = defaultdict(list)
    for row in sorted(
        collect_rows(query(spark, data_dir)), key=lambda row: row[position]
    ):
        assert row[position] == len(predictions[row["text_id"]])
        predictions[row["text_id"]].append((row["token"], row["label"]))
    assert (
        fine_label_score(
            data_dir, lambda key: [pair for pair in predictions[key] if pair[1] != "O"]
        )
        > 0.9
    )


def test_spelling_correction(spark, data_dir):
    results = collect_by_key(
        models.corrected_statements(spark, data_dir), "statement_id"
    )
    fixed, preserved = [], []
    for row in held_out(data_dir, "statements"):
        tokens = plain.tokens(row["text"])
        reference = plain.tokens(row["proofread"])
        corrected = results[row["statement_id"]]["corrected"]
        assert len(corrected) == len(tokens)
        for token, expected, actual in (
            zip(tokens, reference, corrected) if len(tokens) == len(reference) else ()
        ):
            (preserved if token == expected else fixed).append(actual == expected)
    assert mean(fixed) > 0.7 and mean(preserved) > 0.99


def test_question_answering(spark, data_dir):
    results = collect_by_key(models.extracted_answers(spark, data_dir), "qa_id")
    scores = []
    for row in read_table_rows(data_dir, "qa_pairs"):
        _, answer, begin, end = results[row["qa_id"]].values()
        if not (plain.has_text(row["question"]) and plain.has_text(row["context"])):
            assert answer is begin is end is None
            continue
        _, begins, ends = zip(*plain.token_spans(row["context"]))
        assert (
            answer == row["context"][begin : end + 1]
            and begin in begins
            and end in ends
        )
        if row["data_split"] == "test" and plain.has_text(row["marked_span"]):
            scores.append(
                plain.bag_f1(plain.words(answer), plain.words(row["marked_span"]))
            )
    assert mean(scores) > 0.75


def test_sentiment_weights_minimize_loss(spark, data_dir):
    vectors = load_static_vectors(data_dir)
    x = []
    y = []
    for row in {
        row["review_id"]: row for row in read_table_rows(data_dir, "reviews")
    }.values():
        embeddings = [
            vectors[word] for word in plain.words(row["content"]) if word in vectors
        ]
        if (
            embeddings
            and row["polarity"]
            and (row["data_split"], row["lang"]) == ("train", "en")
        ):
            x.append([*np.mean(embeddings, axis=0), 1])
            y.append(1 if row["polarity"] == "positive" else -1)
    signed_x = np.array(x) * np.array(y)[:, None]
    ridge = np.array([0.00005] * 32 + [0])

    def compute_loss(weights):
        return np.logaddexp(0, -signed_x @ weights).mean() + ridge @ weights**2

    optimum, velocity = np.zeros(33), np.zeros(33)
    for _ in range(5000):
        velocity = (
            0.98 * velocity
            + signed_x.T @ (1 / (1 + np.exp(signed_x @ optimum))) / len(y)
            - 2 * ridge * optimum
        )
        optimum += velocity

    rows = sorted(
        collect_rows(models.learned_sentiment_weights(spark, data_dir)),
        key=lambda row: row["weight_no"],
    )
    fitted_loss = compute_loss(np.array([row["weight"] for row in rows]))
    assert fitted_loss <= compute_loss(optimum) * 1.0001
    assert (rows[0]["loss"], rows[0]["n_reviews"]) == (
        pytest.approx(fitted_loss),
        len(y),
    )


def test_words_in_similar_contexts_have_similar_embeddings(spark, data_dir):
    corpus = [
        plain.words(row["content"])
        for row in read_table_rows(data_dir, "reviews")
        if row["lang"] == "en"
    ]
    counts = Counter(word for text in corpus for word in text)
    results = collect_by_key(models.learned_word_vectors(spark, data_dir), "word")
    assert {word: row["n_occurrences"] for word, row in results.items()} == {
        w: n for w, n in counts.items() if n >= 5
    }

    left = defaultdict(Counter)
    right = defaultdict(Counter)
    for first, second in (pair for text in corpus for pair in pairwise(text)):
        left[second][first] += 1
        right[first][second] += 1
    frequent = [word for word, n in counts.items() if n >= 20]
    contexts = np.array(
        [
            str(
                [
                    min(side[w], key=lambda n: (-side[w][n], n), default="")
                    for side in (left, right)
                ]
            )
            for w in frequent
        ]
    )
    vectors = np.array([results[word]["embedding"] for word in frequent])
    upper = np.triu_indices(len(frequent), 1)
    cosines = (vectors @ vectors.T)[upper]
    same_context = (contexts[:, None] == contexts)[upper]
    assert (
        vectors.shape[1] == 32
        and (cosines[same_context] > np.median(cosines)).mean() > 0.9
    )


def test_contextual_embeddings_vary_by_context_but_cluster_by_word(spark, small_dir):
    vocab = load_static_vectors(small_dir)
    by_word = defaultdict(dict)
    rows = sorted(
        collect_rows(models.contextual_token_vectors(spark, small_dir)),
        key=lambda r: (r["statement_id"], r["token_no"]),
    )
    assert {row["storage_ref"] for row in rows} == {"contextual_32"}
    for prev_row, row in pairwise(rows):
        prev_word, word = prev_row["token"].lower(), row["token"].lower()
        if (
            row["token_no"]
            and prev_word.isalpha()
            and prev_word in vocab
            and word in vocab
        ):
            by_word[word][prev_word] = tuple(row["embedding"])
    assert all(
        len(set(vectors.values())) == len(vectors) for vectors in by_word.values()
    )

    words, vectors = map(
        np.array,
        zip(*((word, vector) for word in by_word for vector in by_word[word].values())),
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    upper = np.triu_indices(len(words), 1)
    cosines = (vectors @ vectors.T)[upper]
    same_word = (words[:, None] == words)[upper]
    assert cosines[same_word].mean() > cosines[~same_word].mean() + 0.2


def test_all_presets_handle_partition_with_only_blank_text(spark, small_dir):
    trainer = Trainer.for_folder(spark, small_dir)
    catalogue = Catalogue.presets()
    trainer.learn(catalogue)
    blank_df = texts(spark, [" "]).selectExpr(
        "*", "text AS question", "text AS context"
    )
    for key in catalogue.declarations:
        (row,) = (
            catalogue[key]
            .run(blank_df, trainer.store)
            .drop(*blank_df.columns)
            .collect()
        )
        assert all(value in ("", []) for value in row)


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (models.review_languages, "reviews"),
        (models.corrected_statements, "statements"),
        (models.extracted_answers, "qa_pairs"),
        (presets.entities_from_static_vectors, "tagged_texts"),
    ],
)
def test_row_count_is_preserved_on_edge_cases(spark, awkward_dir, query, name):
    assert len(collect_rows(query(spark, awkward_dir))) == len(
        read_table_rows(awkward_dir, name)
    )


def test_entity_tagger_weights_minimize_loss(spark, small_dir):
    results = collect_rows(models.learned_tagger_weights(spark, small_dir))
    vectors = load_static_vectors(small_dir)
    x, tags = [], []
    for row in read_table_rows(small_dir, "tagged_texts"):
        if row["data_split"] == "train" and plain.has_valid_tags(row, "entity_tags"):
            padded = [
                vectors.get(word, np.zeros(32))
                for word in ["", *plain.words(row["text"]), ""]
            ]
            x += [
                np.concatenate([*window, [1]])
                for window in zip(padded, padded[1:], padded[2:])
            ]
            tags += row["entity_tags"]
    assert {row["tag"]: row["n_tokens"] for row in results} == Counter(tags)
    coefficients = np.array([[*row["weights"], row["bias"]] for row in results])
    ridge = np.append(np.full(96, 5e-5), 0)
    probs = np.exp(np.array(x) @ coefficients.T)
    probs /= probs.sum(axis=1, keepdims=True)
    one_hot = np.array(tags)[:, None] == [row["tag"] for row in results]
    assert results[0]["loss"] == pytest.approx(
        (ridge * coefficients**2).sum() - np.log(probs[one_hot]).mean()
    )
    assert (
        np.abs((probs - one_hot).T @ x / len(x) + 2 * ridge * coefficients).max() < 2e-5
    )


def test_translation_scores_match_reference_bleu(spark, data_dir):
    def count_ngrams(words, n):
        return Counter(zip(*(words[offset:] for offset in range(n))))

    results = collect_by_key(
        models.held_out_translation_scores(spark, data_dir), "pair_id"
    )
    pairs = held_out(data_dir, "parallel_texts")
    pairs = [
        pair
        for pair in pairs
        if plain.has_text(pair["source_text"]) and plain.has_text(pair["target_text"])
    ]
    assert results.keys() == {pair["pair_id"] for pair in pairs}
    for lang in ("es", "fr"):
        rows = [
            results[pair["pair_id"]] | pair
            for pair in pairs
            if pair["target_lang"] == lang
        ]
        samples = [
            (plain.words(row["translation"]), plain.words(row["target_text"]))
            for row in rows
        ]
        matches = [
            [(count_ngrams(hyp, n) & count_ngrams(ref, n)).total() for n in range(1, 5)]
            for hyp, ref in samples
        ]
        assert [row["matches"] for row in rows] == matches
        totals = [
            sum(count_ngrams(hyp, n).total() for hyp, _ in samples) for n in range(1, 5)
        ]
        brevity_penalty = min(
            1, np.exp(1 - sum(len(ref) for _, ref in samples) / totals[0])
        )
        bleu = brevity_penalty * (np.sum(matches, axis=0) / totals).prod() ** 0.25
        assert all(row["bleu"] == pytest.approx(bleu) for row in rows)
        assert (
            mean(
                2 * row["matches"][0] / (row["n_tokens"] + row["n_target_tokens"])
                for row in rows
            )
            >= 0.55
        )


def test_loaded_stages_match_reference_lemmas_and_sentiment(spark, awkward_dir):
    english = [
        row for row in read_table_rows(awkward_dir, "lexicon") if row["lang"] == "en"
    ]
    stop_words = {row["form"] for row in english if row["entry_kind"] == "stop"}
    pairs = [
        (row["form"].lower(), row["lemma"])
        for row in english
        if row["entry_kind"] == "lemma" and row["lemma"]
    ]
    lemmas = dict(sorted(pairs, reverse=True))
    sentiments = dict(
        review_sentiment_scores(spark, awkward_dir)
        .select("review_id", "sentiment")
        .collect()
    )
    expected = [
        (
            row["review_id"],
            [
                lemmas.get(token.lower(), token)
                for token in plain.tokens(row["content"])
                if token not in stop_words
            ],
            sentiments[row["review_id"]],
        )
        for row in read_table_rows(awkward_dir, "reviews")
    ]
    assert_same_rows(models.annotations_by_loaded_stages(spark, awkward_dir), expected)


def test_catalogue_trained_in_one_call_is_accurate_on_held_out_rows(spark, data_dir):
    rows = presets.results_of_trained_catalogue(spark, data_dir).collect()
    results = {(origin, source_id): result for origin, source_id, result in rows}
    reviews = [
        row
        for row in held_out(data_dir, "reviews")
        if row["lang"] and len(row["content"] or "") >= 40
    ]
    assert (
        plain.macro_recall(
            (row["lang"], results["reviews", row["review_id"]]) for row in reviews
        )
        >= 0.85
    )

    is_correct = defaultdict(list)
    for row in held_out(data_dir, "statements"):
        tokens = plain.tokens(row["text"])
        reference = plain.tokens(row["proofread"])
        result = results["statements", row["statement_id"]]
        assert (result is None) == (not tokens)
        if tokens and len(tokens) == len(reference):
            for token, expected, corrected in zip(
                tokens, reference, result.split(" "), strict=True
            ):
                is_correct[token != expected].append(corrected == expected)
    assert mean(is_correct[True]) >= 0.6 and mean(is_correct[False]) >= 0.97

    required_cols = "question", "context", "marked_span"
    qa_rows = [
        row
        for row in held_out(data_dir, "qa_pairs")
        if all(plain.has_text(row[col]) for col in required_cols)
    ]
    answers = [
        (results["qa_pairs", row["qa_id"]], row["marked_span"]) for row in qa_rows
    ]
    assert mean(plain.bag_f1(*map(plain.words, pair)) for pair in answers) >= 0.5
