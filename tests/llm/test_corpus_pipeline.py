from collections import Counter

import corpus_pipeline
from lexloom import storage
from lexloom.functions.batches import create_small_df
from tests.compare import read_table_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def collect_stage_results(spark, rows, tmp_path) -> dict[str, list]:
    create_small_df(spark, [], "doc_id bigint, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    input_df = docs_df = with_conflicting_columns(
        create_small_df(spark, rows, SCHEMA).repartition(3)
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = storage.materialize(stage(spark, docs_df, str(tmp_path)))
        results[name] = docs_df.collect()
    return results


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    original = make_random_text(100, 3000)
    # The insult is synthetic test data for the toxicity filter.
    known_cases = [
        (1, original),
        (2, original.replace(" ", "\n")),
        (3, f"{original} more"),
        (4, "You utter moron."),
    ]
    texts = (
        known_cases
        + make_edge_case_rows()
        + [(n, make_random_text(n, 50)) for n in range(10, 60)]
    )
    rows = [
        (n, text, None, ["a", "b", None][(n or 0) % 3], text and len(text) or None)
        for n, text in texts
    ]
    results = collect_stage_results(spark, rows, tmp_path)
    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }

    assert Counter(doc_id for doc_id, _ in texts) - id_counts["toxicity"] == {4: 1}
    assert [id_counts["exact_dedup"][n] for n in (1, 2, 3, 2000, 2003, 2004)] == [
        1,
        0,
        1,
        2,
        1,
        0,
    ]
    assert [id_counts["simhash_near_dedup"][n] for n in (1, 3, *range(10, 60))] == [
        1,
        0,
    ] + [1] * 50
    assert (
        id_counts["source_mixing"].keys() <= id_counts["simhash_near_dedup"].keys()
        and id_counts["source_mixing"][1] == 3
    )
    n_words_before, n_words_after = (
        sum(len((row.text or "").encode().split()) for row in results[name])
        for name in ("simhash_near_dedup", "source_mixing")
    )
    assert abs(n_words_before - n_words_after) <= 1
    assert (
        Counter(piece.doc_id for piece in results["packing"] if piece.start == 0)
        == id_counts["source_mixing"]
    )


def test_empty_input(spark, tmp_path):
    assert not any(collect_stage_results(spark, [], tmp_path).values())


def test_run_packs_filtered_deduplicated_documents(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    packed = [
        texts[row.doc_id]
        for row in corpus_pipeline.run(spark, small_dir)
        .select("doc_id")
        .distinct()
        .collect()
    ]
    assert len(set(packed)) == len(packed) > len(texts) / 2 and not any(
        " moron " in text for text in packed
    )
