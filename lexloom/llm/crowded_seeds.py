"""Split the occurrences of hot seeds into small groups to avoid an all-pairs comparison.

A passage shares many word triples with its source. Both therefore contain the rarest shared triple, and both have
enough triples of at least that frequency to form a passage (prefix filtering, Chaudhuri et al. 2006). An occurrence
is assigned to the group of each rare triple that meets this condition. It stays in its seed's group only if common
triples alone could form a passage, as those of a long line can.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from lexloom import storage
from lexloom.llm.corpus import KEY
from lexloom.llm.seed_shards import Shard, map_shards
from lexloom.llm.surroundings import PassagePrefilter

_OCCURRENCE_KEY = [*KEY, "start"]
_SHARED_TRIPLES_SCHEMA = (
    "id bigint, variant bigint, start int, place int, triple bigint, n_alike bigint"
)
_MEMBERSHIPS_SCHEMA = "id bigint, variant bigint, start int, seed bigint, is_open boolean, stays boolean, triple bigint"
_ROWS_PER_BATCH = 1024
_COMMON_SENTINEL = np.iinfo(np.int64).max


def regroup_hot_seeds(
    occurrences_df: DataFrame,
    n_occurrences: int,
    screen: PassagePrefilter,
    block_size: int,
    store: storage.Store,
) -> DataFrame:
    """Return one row per occurrence and group, with the group key as ``seed`` and the group's ``n_blocks``.

    A triple is rare if it appears in at most ``block_size`` of a seed's occurrences. A seed is left unchanged unless
    regrouping replicates fewer rows than pairing its blocks.
    """
    n_triples = n_occurrences * 2 * screen.reach
    shared_df = map_shards(
        occurrences_df,
        partial(_extract_triples, screen),
        n_triples,
        _shared_triples,
        _SHARED_TRIPLES_SCHEMA,
    )
    grouped_triples = shared_df.repartition(*_OCCURRENCE_KEY).groupBy(_OCCURRENCE_KEY)
    memberships_df = store(
        occurrences_df.select(*_OCCURRENCE_KEY, "seed", "is_open", "repeats")
        .join(
            grouped_triples.agg(
                expr("collect_list(struct(place, triple, n_alike)) AS triples")
            ),
            _OCCURRENCE_KEY,
        )
        .mapInArrow(partial(_assign_groups, screen, block_size), _MEMBERSHIPS_SCHEMA)
    )
    by_seed_df = memberships_df.filter("triple IS NULL")
    by_triple_df = memberships_df.filter("triple IS NOT NULL")
    has_pairs = "max(IF(is_open, struct(id, variant), NULL)) > min(struct(id, variant)) AND NOT min(stays) AS has_pairs"
    by_triple_df = by_triple_df.join(
        by_triple_df.groupBy("triple").agg(expr(has_pairs)).filter("has_pairs"),
        "triple",
        "left_semi",
    )
    block_counts_df = by_seed_df.groupBy("seed").agg(
        expr(f"CAST(ceil(count(*) / {block_size}) AS INT) AS group_blocks")
    )
    memberships_df = store(
        by_seed_df.join(broadcast(block_counts_df), "seed")
        .selectExpr(*_OCCURRENCE_KEY, "seed", "seed AS group_key", "group_blocks")
        .union(by_triple_df.selectExpr(*_OCCURRENCE_KEY, "seed", "triple", "1"))
    )
    savings_df = occurrences_df.selectExpr("seed", "n_blocks - 1 AS n").union(
        memberships_df.selectExpr("seed", "-greatest(group_blocks - 1, 1)")
    )
    split_seeds_df = broadcast(
        savings_df.groupBy("seed")
        .agg(expr("sum(n) AS n"))
        .filter("n > 0")
        .select("seed")
    )
    return (
        memberships_df.join(split_seeds_df, "seed", "left_semi")
        .selectExpr(*_OCCURRENCE_KEY, "group_key AS seed", "group_blocks AS n_blocks")
        .join(occurrences_df.drop("seed", "n_blocks"), _OCCURRENCE_KEY)
        .unionByName(occurrences_df.join(split_seeds_df, "seed", "left_anti"))
    )


def _extract_triples(
    screen: PassagePrefilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield (id, variant, start, is_open, seed, place) for each context triple, with the triple's key as ``seed``."""
    for batch in _split_batches(batches):
        words = np.frombuffer(
            b"".join(batch["context"].to_pylist()), np.uint16
        ).reshape(len(batch), -1)
        keys, in_bounds = screen.triples(words, batch["seed"].to_numpy())
        rows, positions = np.nonzero(in_bounds)
        occurrences = batch.select([*_OCCURRENCE_KEY, "is_open"]).take(rows)
        triple_columns = keys[in_bounds].view(np.int64), positions.astype(np.int32)
        yield pa.record_batch(
            [*occurrences.columns, *triple_columns],
            [*occurrences.column_names, "seed", "place"],
        )


def _shared_triples(shard: Shard) -> pa.Table:
    """Return the triples shared by an open occurrence and an earlier one, as ``_SHARED_TRIPLES_SCHEMA`` rows.

    Hot triples are always included and marked as common.
    """
    is_shared = shard.is_hot | shard.over_seed(
        np.logical_or, shard["is_open"] & shard.may_be_later
    )
    columns = [shard[name] for name in [*_OCCURRENCE_KEY, "place", "seed"]]
    frequencies = np.where(shard.is_hot, _COMMON_SENTINEL, shard.n_alike)
    return pa.table(
        [*columns, frequencies], [*_OCCURRENCE_KEY, "place", "triple", "n_alike"]
    ).filter(is_shared)


def _assign_groups(
    screen: PassagePrefilter, block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``_MEMBERSHIPS_SCHEMA`` rows. A null ``triple`` means the occurrence ``stays`` in its seed's group."""
    for batch in _split_batches(batches):
        rows = batch["triples"].value_parent_indices().to_numpy()
        repeats = batch["repeats"].to_numpy()
        positions, triples, frequencies = (
            field.to_numpy() for field in batch["triples"].flatten().flatten()
        )
        counts = np.zeros((len(batch), 2 * screen.reach - 2), np.int64)
        counts[rows, positions] = frequencies
        in_seed_group = screen.has_triples(counts > block_size, repeats)
        rare_indices = np.flatnonzero(
            (frequencies <= block_size) & screen.has_triples(counts > 0, repeats)[rows]
        )
        memberships = batch.select([*_OCCURRENCE_KEY, "seed", "is_open"]).append_column(
            "stays", pa.array(in_seed_group)
        )
        yield memberships.filter(in_seed_group).append_column(
            "triple", pa.nulls(in_seed_group.sum(), pa.int64())
        )
        is_member = np.zeros(len(rows), bool)
        for offset in range(0, len(rare_indices), _ROWS_PER_BATCH):
            chunk_rows = rows[chunk := rare_indices[offset : offset + _ROWS_PER_BATCH]]
            is_member[chunk] = screen.has_triples(
                counts[chunk_rows] >= frequencies[chunk, None],
                repeats[chunk_rows],
                positions[chunk],
            )
        yield memberships.take(rows[is_member]).append_column(
            "triple", pa.array(triples[is_member])
        )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[offset : offset + _ROWS_PER_BATCH]
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
