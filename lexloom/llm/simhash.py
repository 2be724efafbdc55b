"""Near-duplicate detection with SimHash (Charikar 2002) and pigeonhole blocks (Manku et al. 2007).

Fingerprints are split into blocks of bits. Two that differ in at most d bits differ in at most d blocks, so joining
on every combination of all but d blocks finds all candidate pairs, whose Hamming distance is then verified. The
number of blocks grows with the corpus, which keeps buckets small without changing the result. Identical fingerprints
are deduplicated first.

A large cluster of near-duplicates still produces oversized buckets. The pigeonhole principle also applies to the bits
that vary within such a bucket, so it is recursively split on blocks of those bits until the sub-buckets are small.
This bounds the comparisons per fingerprint in each task, and a task emits only a spanning forest of the edges it finds.
"""

import itertools
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr

from lexloom import storage
from lexloom.functions.sql import let
from lexloom.llm.components import connected_components, local_star_edges
from lexloom.llm.corpus import Corpus, original_id_sql
from lexloom.salting import salted_join

_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_EDGES_PER_BATCH = 1 << 20
_MEMBERS_PER_BATCH = 64


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents are connected if their fingerprints, returned as 16 hex digits, differ in at most ``max_distance`` bits.
    The component id is the smallest id in the connected component. Texts with no words, including nulls, have
    fingerprint 0 and are matched like any other. Duplicate rows get the same result, and a null id is used as the
    component id only if the component has no other id. Buckets with more than ``bucket_size`` fingerprints are split
    further, without losing any matches.
    """
    return _assign_components(
        Corpus(docs, id_col, text_col), shingle_words, max_distance, bucket_size
    ).selectExpr(
        f"{original_id_sql('own.id')} AS doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        f"{original_id_sql('keeper.id')} AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each ``near_duplicates`` component, with its columns unchanged."""
    corpus = Corpus(docs, id_col, text_col)
    components = _assign_components(corpus, shingle_words, max_distance, bucket_size)
    return corpus.without(components.filter("own != keeper").select("own.*"))


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text column.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle of ``shingle_words`` words, or the whole text
    if shorter, is joined with spaces and hashed with XXH64. A bit is set if it is set in more than half of the hashes.
    """

    def hash_text(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), np.uint64
        )
        bit_counts = np.zeros(_BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    def hash_batch(contents: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(hash_text(content.as_py() or b"") for content in contents),
                np.int64,
            )
        )

    return arrow_udf(hash_batch, "bigint")(text.cast("binary"))


def block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    Uses the fewest blocks for which a mask's key space is at least as large as the number of fingerprints.
    Blocks are at least four bits wide, unless ``max_distance`` requires narrower ones.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be between 0 and {_BITS - 1}")
    n_blocks = max_distance + 1
    while (
        n_blocks < _BITS // 4
        and 2 ** (_BITS * (1 - max_distance / n_blocks)) < n_fingerprints
    ):
        n_blocks += 1
    bounds = [_BITS * block // n_blocks for block in range(n_blocks + 1)]
    blocks = [(1 << end) - (1 << start) for start, end in itertools.pairwise(bounds)]
    masks = map(sum, itertools.combinations(blocks, n_blocks - max_distance))
    return np.fromiter(masks, np.uint64).view(np.int64).tolist()


def near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int, store: storage.Store
) -> DataFrame:
    """Return edges (a, b) between distinct fingerprints that preserve the near-duplicate graph's components."""
    candidates = build_candidate_buckets(fingerprints, max_distance, bucket_size, store)
    unverified = (
        candidates.filter("hub IS NULL")
        .groupBy("bucket")
        .agg(expr("collect_list(fingerprint) AS members"))
    )
    verified = unverified.select("members").mapInArrow(
        lambda batches: _verify_candidates(batches, max_distance), "a bigint, b bigint"
    )
    return verified.union(
        candidates.filter("hub IS NOT NULL").select("fingerprint", "hub")
    )


def build_candidate_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_size: int, store: storage.Store
) -> DataFrame:
    """Return (bucket, fingerprint, hub) rows such that any two fingerprints within ``max_distance`` share a bucket.

    If a bucket's members vary in at most ``max_distance`` bits, all pairs match and ``hub`` is the smallest member.
    Every other bucket has a null ``hub`` and at most ``bucket_size`` members.
    """
    masks = ", ".join(
        f"{mask}L" for mask in block_masks(fingerprints.count(), max_distance)
    )
    pending = fingerprints.selectExpr(
        "fingerprint", "0L AS bucket", f"array({masks}) AS masks"
    )
    finalized = []
    while not (finalized and pending.isEmpty()):
        entries = pending.selectExpr(
            "fingerprint", "bucket", "explode(masks) AS mask"
        ).selectExpr(
            "fingerprint", "xxhash64(bucket, mask, fingerprint & mask) AS bucket"
        )
        buckets = store(_summarize_buckets(entries, max_distance, bucket_size))
        assignments = store(
            salted_join(
                entries, buckets, ["bucket"], ["fingerprint"], "inner", counts=buckets
            )
        )
        finalized.append(
            assignments.filter("masks IS NULL").select("bucket", "fingerprint", "hub")
        )
        pending = assignments.filter("masks IS NOT NULL")
    return reduce(DataFrame.union, finalized)


def _summarize_buckets(
    entries: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return (bucket, count, hub, masks) for buckets that may contain a match. Only those to be split have ``masks``.

    Varying bits are assigned to the masks round-robin. Each gets at least one, so every sub-bucket is strictly smaller.
    """
    n_blocks = max_distance + 1
    all_match = f"bit_count(varying) <= {max_distance}"
    masks = let(
        f"""transform(sequence(0, {max_distance}), block -> aggregate(
            filter(bits, (bit, i) -> i % {n_blocks} = block), 0L, (mask, bit) -> mask | shiftleft(1L, bit)))""",
        bits=f"filter(sequence(0, {_BITS - 1}), bit -> getbit(varying, bit) = 1)",
    )
    aggs = (
        "count(*) AS count",
        "min(fingerprint) AS least",
        "bit_or(fingerprint) ^ bit_and(fingerprint) AS varying",
    )
    return (
        entries.groupBy("bucket")
        .agg(*map(expr, aggs))
        .filter(f"count > 2 OR count = 2 AND {all_match}")
        .selectExpr(
            "bucket",
            "count",
            f"if({all_match}, least, NULL) AS hub",
            f"if({all_match} OR count <= {bucket_size}, NULL, {masks}) AS masks",
        )
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    def build_spanning_forest() -> pa.RecordBatch:
        return pa.record_batch(
            list(local_star_edges(*map(np.concatenate, zip(*edges)))), ["a", "b"]
        )

    edges, n_edges = [], 0
    for members in itertools.chain.from_iterable(
        _to_numpy_arrays(batch["members"]) for batch in batches
    ):
        for start in range(0, len(members), _MEMBERS_PER_BATCH):
            chunk = members[start : start + _MEMBERS_PER_BATCH]
            candidates = members[start + 1 :]
            left, right = np.nonzero(
                np.bitwise_count((chunk[:, None] ^ candidates).view(np.uint64))
                <= max_distance
            )
            edges.append((chunk[left], candidates[right]))
            n_edges += len(left)
            if n_edges > _EDGES_PER_BATCH or len(edges) > math.isqrt(_EDGES_PER_BATCH):
                yield build_spanning_forest()
                edges, n_edges = [], 0
    if edges:
        yield build_spanning_forest()


def _to_numpy_arrays(column: pa.Array) -> list[np.ndarray]:
    offsets = column.offsets.to_numpy()
    return np.split(column.flatten().to_numpy(), offsets[1:-1] - offsets[0])


def _assign_components(
    corpus: Corpus, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each row's key (``own``), its ``fingerprint`` and the smallest key in its component (``keeper``)."""
    fingerprints = storage.materialize(
        corpus.rows.select(
            expr("struct(id, variant) AS own"),
            fingerprint(col("text"), shingle_words).alias("fingerprint"),
        )
    )
    with storage.steps(fingerprints.sparkSession) as store:
        distinct = store(
            fingerprints.groupBy("fingerprint").agg(
                expr("min(own) AS first"), expr("count(*) AS count")
            )
        )
        roots = connected_components(
            near_duplicate_edges(distinct, max_distance, bucket_size, store), store
        )
        members = store(
            distinct.join(
                roots.toDF("fingerprint", "root"), "fingerprint", "left"
            ).withColumn("root", coalesce("root", "fingerprint"))
        )
        components = members.groupBy("root").agg(
            expr("min(first) AS keeper"), expr("sum(count) AS size")
        )
        duplicates = storage.materialize(
            salted_join(
                members,
                components.filter("size > 1"),
                ["root"],
                ["fingerprint"],
                "inner",
            ).select("fingerprint", "keeper", "count")
        )
    return salted_join(
        fingerprints, duplicates, ["fingerprint"], ["own"], counts=duplicates
    ).selectExpr("own", "fingerprint", "coalesce(keeper, own) AS keeper")
