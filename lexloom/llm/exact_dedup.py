"""Exact deduplication by a tree-merge of sorted digest runs, in pure Spark SQL.

Each partition aggregates its documents to one entry per digest and sorts the entries into runs. The runs are then
merged up a binomial tree, where each node combines duplicate entries and keeps the smallest id. The digest space
is hash-partitioned into slices with one tree each, so run size does not grow with the corpus, and a text takes a
single entry per run regardless of how many duplicates it has.

Equality is verified twice. At every level, entries with the same SHA-256 are merged only if an independent checksum
(``witness``, the XXH64 of the text and its length) also matches. At the root, the texts of each group are compared
byte for byte.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from lexloom import storage
from lexloom.functions.sql import let
from lexloom.llm.corpus import KEY, Corpus, original_id_sql
from lexloom.salting import salted_join, get_shuffle_partitions

# The pattern skips single spaces, which avoids nearly all regex matches.
_NORMALIZED_TEXT_SQL = r"regexp_replace(text, r'[\x20\x09-\x0D]{2,}|[\x09-\x0D]', ' ')"
_DIGEST = "unhex(sha2(normalized, 256))"
_WITNESS = "xxhash64(octet_length(normalized), normalized)"
_CONTENT_KEY = ["digest", "witness"]
_ENTRIES_PER_RUN = 4096


class DigestCollisionError(RuntimeError):
    """Raised when two different texts have the same digest and checksum."""


def exact_duplicates(
    docs: DataFrame,
    fan_in: int = 4,
    compare_texts: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are normalized by collapsing each run of ASCII whitespace to one space before hashing and comparison.
    Each duplicate group keeps exactly one row, the one with the smallest id, even if rows are fully identical.
    Null and empty texts form one group, and a null id is kept only if its group has no non-null id.

    ``fan_in`` is the number of runs each tree node merges: 2 gives a plain binomial tree, and 4 does two of its
    rounds in one shuffle. It does not affect the result. ``compare_texts`` enables the final check, which raises
    ``DigestCollisionError`` rather than drop a distinct text. It is the only step that shuffles text.
    """
    return _resolve_duplicates(
        Corpus(docs, id_col, text_col), fan_in, compare_texts
    ).selectExpr(
        f"{original_id_sql('own.id')} AS doc_id",
        f"{original_id_sql('keeper.id')} AS keep_id",
        "group_size",
        "own = keeper AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    fan_in: int = 4,
    compare_texts: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps, with all columns unchanged."""
    corpus = Corpus(docs, id_col, text_col)
    duplicates = _resolve_duplicates(corpus, fan_in, compare_texts).filter(
        "own.id != keeper.id OR own.variant != keeper.variant"
    )
    return corpus.without(duplicates.select("own.*"))


def _resolve_duplicates(corpus: Corpus, fan_in: int, compare_texts: bool) -> DataFrame:
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    digests = storage.materialize(
        corpus.rows.selectExpr(
            *KEY, f"{_NORMALIZED_TEXT_SQL} AS normalized"
        ).selectExpr(
            "struct(id, variant, monotonically_increasing_id() AS row_number) AS own",
            f"{_DIGEST} AS digest",
            f"{_WITNESS} AS witness",
        )
    )
    duplicate_groups = storage.materialize(
        _merge_tree(digests, fan_in).filter("count > 1")
    )
    resolved = salted_join(
        digests, duplicate_groups, _CONTENT_KEY, ["own"], counts=duplicate_groups
    ).selectExpr(
        "own",
        *_CONTENT_KEY,
        "coalesce(keeper, own) AS keeper",
        "coalesce(count, 1) AS group_size",
    )
    if compare_texts:
        _check_digest_collisions(
            corpus,
            resolved.filter("group_size > 1")
            .select("own.id", "own.variant", "keeper")
            .distinct(),
        )
    return resolved


def _merge_tree(digests: DataFrame, fan_in: int) -> DataFrame:
    """Return (digest, witness, keeper, count) for each distinct text."""
    stats_exprs = "count(*)", "coalesce(max(node), 0) + 1"
    n_rows, n_nodes = (
        digests.select(spark_partition_id().alias("node"))
        .selectExpr(*stats_exprs)
        .first()
    )
    n_slices = max(
        4 * get_shuffle_partitions(digests), math.ceil(n_rows / _ENTRIES_PER_RUN)
    )
    # The second scan has more partitions if executors were added since the first; the extra ones reuse leaf nodes.
    runs = (
        digests.withColumn("node", spark_partition_id() % n_nodes)
        .groupBy("node", *_CONTENT_KEY)
        .agg(expr("min(own) AS keeper"), expr("count(*) AS count"))
        .groupBy(expr(f"pmod(xxhash64(digest), {n_slices}) AS slice"), "node")
        .agg(
            expr(
                "sort_array(collect_list(struct(digest, witness, keeper, count))) AS run"
            )
        )
    )
    while n_nodes > 1:
        runs = _merge_round(runs, fan_in)
        n_nodes = math.ceil(n_nodes / fan_in)
    return runs.selectExpr("inline_outer(run)")


def _merge_round(runs: DataFrame, fan_in: int) -> DataFrame:
    """Merge the runs of every ``fan_in`` adjacent nodes into a single run for their parent.

    Spark sorts arrays of structs by natural merge sort, so sorting the concatenated runs performs a k-way merge.
    Duplicate entries end up adjacent, at most one from each run, with the smallest id first.
    """

    def build_key_match_sql(left: str, right: str) -> str:
        return " AND ".join(f"{left}.{name} = {right}.{name}" for name in _CONTENT_KEY)

    duplicates_sql = f"filter(slice(merged, i + 1, {fan_in}), entry -> {build_key_match_sql('entry', 'merged[i]')})"
    dedup_sql = f"""transform(
        filter(sequence(0, size(merged) - 1), i -> i = 0 OR NOT ({build_key_match_sql("merged[i]", "merged[i - 1]")})),
        i -> named_struct(
            'digest', merged[i].digest, 'witness', merged[i].witness, 'keeper', merged[i].keeper,
            'count', aggregate({duplicates_sql}, 0L, (total, entry) -> total + entry.count)))"""
    return (
        runs.groupBy("slice", expr(f"node DIV {fan_in} AS node"))
        .agg(expr("collect_list(run) AS received"))
        .selectExpr(
            "slice",
            "node",
            f"{let(dedup_sql, merged='sort_array(flatten(received))')} AS run",
        )
    )


def _check_digest_collisions(corpus: Corpus, group_members: DataFrame) -> None:
    distinct_texts = (
        corpus.rows.join(group_members, KEY)
        .selectExpr("keeper", f"{_NORMALIZED_TEXT_SQL} AS normalized")
        .distinct()
    )
    if (
        collision := distinct_texts.groupBy("keeper")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise DigestCollisionError(
            f"A text that differs from document {collision.keeper.id} has the same digest and witness"
        )
