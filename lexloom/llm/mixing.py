"""Weighted sampling of sources to exact word budgets.

Documents get pseudorandom hash keys and are range-sorted by them within each source. A distributed prefix sum of
their sizes then finds the cutoff for the source's budget. A budget larger than the source is filled with full epochs
first. The keys are uniform, so range boundaries need no sampling, and each source's number of ranges is proportional
to its row count.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    expr,
    least,
    length,
    lit,
    when,
)

from lexloom import storage
from lexloom.functions.batches import create_small_df
from lexloom.functions.sql import quoted
from lexloom.joins import choose_join_strategy
from lexloom.llm.corpus import KEY, Corpus, original_id_sql
from lexloom.llm.prefix_scan import exclusive_scan
from lexloom.salting import get_shuffle_partitions

_WORD_COUNT_SQL = r"CAST(regexp_count(text, r'\S+') AS BIGINT)"
_RANGES_PER_TASK = 8


def _source_key(source_sql: str) -> str:
    """Return SQL for a non-null join key that distinguishes a null source from every named source."""
    return f"coalesce(concat('=', CAST({source_sql} AS STRING)), '')"


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return (source, weight), assigning ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sort_order = asc_nulls_last("source")
    sources = docs.selectExpr(
        f"CAST({quoted(source_col)} AS STRING) AS source"
    ).distinct()
    partitioned = storage.materialize(
        sources.repartitionByRange(sort_order).selectExpr(
            "source",
            "source IS NULL AS is_null",
            "spark_partition_id() AS part",
            "1 AS sources",
        )
    )
    weights = lit([float(weight) for weight in cycle])
    ranked = exclusive_scan(
        partitioned, [], "part", ["is_null", "source"], sums=["sources"]
    )
    return ranked.select(
        "source", weights[col("sources_before") % len(cycle)].alias("weight")
    )


@dataclass(frozen=True)
class Mixture:
    """A weighted mixture of sources. A document's size is its word count, split on ASCII whitespace.

    ``weights`` maps sources to weights, as a dict or a (source, weight) DataFrame. Null is a valid source, and
    sources without a positive weight are excluded. The total budget is ``share`` times the corpus size. Each source
    is capped at ``max_epochs`` times its own size, and any excess is redistributed to the others by weight.
    Sampling is deterministic for a given ``seed``, regardless of partitioning.
    """

    weights: Mapping[str | None, float] | DataFrame
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, size, source_size, target, taken, source) for every row of ``docs``.

        ``taken`` is the number of words sampled from the row across all epochs; per source, it sums to the rounded
        ``target``. Null and empty texts have size 0. Duplicate rows are counted once per occurrence.
        """
        return (
            self._allotted(Corpus(docs, self.id_col, self.text_col))
            .selectExpr("*", "explode(sequence(0L, n_rows - 1)) AS repeat")
            .selectExpr(
                f"{original_id_sql('id')} AS doc_id",
                "size",
                "source_size",
                "target",
                "epochs * size + least(greatest(last_epoch - repeat * size, 0), size) AS taken",
                "if(source_key = '', NULL, substring(source_key, 2)) AS source",
            )
        )

    def apply(self, docs: DataFrame, length_col: str | None = None) -> DataFrame:
        """Return each row of ``docs`` as many times as ``plan`` samples it, with its id unchanged.

        In each source, the copy that crosses the budget is truncated after its last sampled word, and its
        ``length_col``, if given, is set to the new character count. Rows without words are dropped.
        """
        corpus = Corpus(docs, self.id_col, self.text_col)
        join_keys = [*KEY, "source_key"]
        allocations = self._allotted(corpus).selectExpr(
            *join_keys, "size", "epochs * words + last_epoch AS taken"
        )
        rows = self._sourced(corpus)
        sampled = (
            (rows if corpus.has_unique_ids else rows.dropDuplicates(join_keys))
            .join(allocations.filter("taken > 0"), join_keys)
            .selectExpr(
                "row", "size", "explode(sequence(taken, 1L, -size)) AS words_left"
            )
        )
        text_field = quoted(self.text_col)
        truncated_text = expr(
            rf"regexp_extract(row.{text_field}, concat(r'^(?:\s*+\S++){{', words_left, '}}+'), 0)"
        )
        truncated_row = col("row").withField(text_field, truncated_text)
        if length_col:
            truncated_row = truncated_row.withField(
                quoted(length_col),
                length(truncated_text).cast(docs.schema[length_col].dataType),
            )
        return sampled.select(
            when(expr("words_left < size"), truncated_row)
            .otherwise(col("row"))
            .alias("row")
        ).select("row.*")

    def _sourced(self, corpus: Corpus) -> DataFrame:
        return corpus.rows.selectExpr(
            "*", f"{_source_key(f'row.{quoted(self.source_col)}')} AS source_key"
        )

    def _allotted(self, corpus: Corpus) -> DataFrame:
        """Compute each document's ``words`` across its rows, its full ``epochs`` and its ``last_epoch`` word count."""
        doc_sizes = storage.materialize(
            self._sourced(corpus)
            .groupBy(*KEY, "source_key", expr(f"{_WORD_COUNT_SQL} AS size"))
            .agg(expr("count(*) AS n_rows"))
            .selectExpr("*", "size * n_rows AS words")
        )
        source_targets = self._targets(doc_sizes)
        bucketed = (
            choose_join_strategy(source_targets)(
                doc_sizes, source_targets, ["source_key"], KEY, "inner"
            )
            .selectExpr("*", f"xxhash64({self.seed}L, id, variant) AS draw")
            .selectExpr("*", "floor((draw / power(2, 64) + 0.5) * n_ranges) AS part")
        )
        return exclusive_scan(
            bucketed, ["source_key"], "part", ["draw", *KEY], sums=["words"]
        ).selectExpr(
            "*",
            "budget DIV greatest(source_size, 1) AS epochs",
            "least(greatest(budget % greatest(source_size, 1) - words_before, 0), words) AS last_epoch",
        )

    def _targets(self, doc_sizes: DataFrame) -> DataFrame:
        """Return (source_key, source_size, n_ranges, target, budget) for each source."""
        weights = self.weights
        if not isinstance(weights, DataFrame):
            weights = create_small_df(
                doc_sizes.sparkSession,
                list(weights.items()),
                "source string, weight double",
            )
        weights = weights.groupBy(expr(f"{_source_key('source')} AS source_key")).agg(
            expr("max(weight) AS weight")
        )
        sources = storage.materialize(
            doc_sizes.groupBy("source_key")
            .agg(expr("sum(words) AS source_size"), expr("count(*) AS n_documents"))
            .join(weights, "source_key", "left")
            .withColumn("weight", expr("greatest(CAST(weight AS DOUBLE), 0D)"))
            .withColumn("cap", col("source_size") * self.max_epochs)
        )
        n_words, n_documents = sources.selectExpr(
            "sum(source_size)", "sum(n_documents)"
        ).first()
        words_per_weight = _solve_words_per_weight(sources, self.share * (n_words or 0))
        ranges_per_document = (
            _RANGES_PER_TASK * get_shuffle_partitions(doc_sizes) / (n_documents or 1)
        )
        return sources.select(
            "source_key",
            "source_size",
            ceil(col("n_documents") * ranges_per_document).alias("n_ranges"),
            least(col("weight") * words_per_weight, "cap").alias("target"),
        ).selectExpr("*", "CAST(round(target) AS BIGINT) AS budget")


def _solve_words_per_weight(sources: DataFrame, total_budget: float) -> float:
    """Find the words per unit of weight by water-filling, until ``total_budget`` is met or all sources are capped."""
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight > col("cap")
        capped_words, uncapped_weight = sources.select(
            F.sum(when(is_capped, col("cap")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (total_budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = (total_budget - capped_words) / uncapped_weight
