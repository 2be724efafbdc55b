"""Substring deduplication: remove passages that are exact or near duplicates of text in an earlier document.

1. Seeds are hashes of word k-mers. Winnowing (Schleimer et al. 2003) selects the minimizer of each window, which is
   joined only to its earliest occurrence, so a passage with a million copies produces a million matches. This fast
   search resolves most duplicates cheaply.
2. Each document is chained and aligned against the full text of every candidate source found through its seeds.
3. The earliest occurrences of a passage's seeds may all be in documents that contain only part of it. An exhaustive
   search therefore compares every uncovered k-mer, without winnowing, against all its earlier occurrences, and repeats
   step 2 wherever the two contexts could contain a passage. Occurrences that overlap too little with all the others
   combined are pruned before pairwise comparison, and a tandem repeat (a run of one word) is shuffled as a single
   occurrence. Occurrences of very frequent seeds are first partitioned by the rare words in their context.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, desc_nulls_first, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lexloom import storage
from lexloom.functions.batches import to_list_array
from lexloom.llm import chaining, crowded_seeds, surroundings
from lexloom.llm.corpus import KEY, NULL_ID, Corpus, original_id_sql
from lexloom.llm.seed_shards import Shard, document_hashes, map_shards
from lexloom.llm.words import (
    Words,
    mixed,
    split_batches,
    hash_spans,
    get_text_buffers,
    iter_text_slices,
)
from lexloom.salting import salted_join

_SOURCE_KEY = ["source_id", "source_variant"]
# A comparison group holds the occurrences from one pair of a seed's blocks.
_GROUP_KEY = ["seed", "low_block", "high_block"]
_ENCODED_SCHEMA = "id bigint, variant bigint, n_words bigint, n_thinned bigint, codes binary, thinned binary"
_EARLIEST_SCHEMA = """id bigint, variant bigint, n int, stutters boolean, source_id bigint, source_variant bigint,
    hot_seed bigint"""
_CANDIDATE_SEEDS_SCHEMA = """id bigint, variant bigint, start int, seed bigint, before int, is_open boolean, n_alike bigint,
    is_hot boolean"""
_OCCURRENCES_SCHEMA = """id bigint, variant bigint, seed bigint, before int, is_open boolean, start int, n_blocks int,
    repeats bigint, context binary"""
_PAIRS_SCHEMA = "id bigint, variant bigint, source_id bigint, source_variant bigint, starts array<int>"
_PASSAGES_TYPE = "ARRAY<STRUCT<start: INT, end: INT, source_id: BIGINT, source_start: INT, identity: DOUBLE>>"
_MARKED_SCHEMA = f"id bigint, variant bigint, codes binary, passages {_PASSAGES_TYPE}"
_ROWS_PER_BATCH = 256
_OCCURRENCES_PER_BATCH = 2048
_HASH_BYTES_PER_BATCH = 1 << 20
# Sources sharing fewer winnowed seeds are mostly chance matches and are deferred to the exhaustive search.
_LIKELY_SOURCE_SEEDS = 4
# Up to this many long tandem repeats of a word are deferred to the exhaustive search, which compares them pairwise.
_TANDEM_REPEAT_THRESHOLD = 8
# On a large corpus, the exhaustive search processes seeds one hash bucket at a time to reduce peak disk usage.
_WORDS_PER_SHARE = 1 << 24
_MAX_SHARES = 2
# Occurrences of a frequent seed are hashed into blocks of roughly this size, and a task compares two blocks.
_BLOCK_SIZE = 4096
# Seeds with more blocks are treated as skewed: their occurrences are first split into smaller groups.
_BLOCK_COUNT_THRESHOLD = 4
# Groups are compared in multiple passes. Approximate cap on the context bytes a pass shuffles per corpus word.
_PASS_BYTES_PER_WORD = 8


@dataclass(frozen=True)
class PassageDeduplicator:
    """Find passages of at least ``min_words`` words that also appear in a document with a smaller id.

    Text is tokenized on ASCII whitespace, and only A-Z are case-folded. A passage's identity (one minus its edits per
    word) is at least ``min_identity``. No exact run of ``min_words`` words is retained in two documents. An edited
    passage is detected through any ``seed_words`` consecutive unedited words, regardless of where else they occur.
    ``window`` only controls winnowing in the initial fast search. Text repeated only within one document is kept.

    Null and empty texts have no words. Null ids sort last, different texts with the same id are ordered
    deterministically, and rows with the same id and text are treated as one document and get the same result.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5
    window: int = 12
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self):
        if (
            min(self.seed_words, self.window) < 1
            or self.seed_words + self.window - 1 > self.min_words
        ):
            raise ValueError("A passage of min_words must hold a whole window of seeds")

    def passages(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, start, end, source_id, source_start, identity) for each duplicate passage.

        Passages may overlap. Positions are zero-based word offsets, and ``end`` is exclusive.
        """
        matches = self._passages(Corpus(docs, self.id_col, self.text_col))
        return matches.selectExpr(
            f"{original_id_sql('id')} AS doc_id", "inline(passages)"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, n_words, removed_words, passages, text) for every row of ``docs``.

        Duplicate passages and their trailing whitespace are removed; the rest of the text is unchanged.
        """
        corpus = Corpus(docs, self.id_col, self.text_col)
        marked = _join_details(corpus.rows, self._passages(corpus)).selectExpr(
            "doc_id",
            f"coalesce(passages, CAST(array() AS {_PASSAGES_TYPE})) AS passages",
            "text",
        )
        schema = f"doc_id bigint, n_words bigint, removed_words bigint, passages {_PASSAGES_TYPE}, text string"
        return marked.mapInArrow(
            lambda batches: map(_remove_passages, split_batches(batches)), schema
        )

    def _passages(self, corpus: Corpus) -> DataFrame:
        """Return (id, variant, passages) for documents with at least one duplicate passage."""
        texts = corpus.documents.select(*KEY, "text")
        with storage.steps(texts.sparkSession) as store:
            with storage.steps(texts.sparkSession) as store_temp:
                marked, n_words = self._searched_quickly(texts, store_temp)
                marked = store(
                    _join_details(marked, self._places(marked, n_words, store_temp))
                )
            pairs = store(self._possible_sources(marked, n_words, store))
            query_docs = store(
                _filter_by_keys(marked.drop("places"), pairs.select(KEY), store)
            )
            matches = self._aligned(
                query_docs, _join_source_codes(pairs, marked, store)
            ).select(*KEY, "passages")
            matches = matches.union(marked.select(*KEY, "passages")).where(
                "size(passages) > 0"
            )
            passages = expr("sort_array(flatten(collect_list(passages))) AS passages")
            return storage.materialize(matches.groupBy(KEY).agg(passages))

    def _searched_quickly(
        self, texts: DataFrame, store: storage.Store
    ) -> tuple[DataFrame, int]:
        """Run the fast search on winnowed seeds and return ``_MARKED_SCHEMA`` rows and the total word count."""
        with storage.steps(texts.sparkSession) as store_temp:
            encoded = store_temp(
                texts.mapInArrow(
                    lambda batches: map(self._coded, split_batches(batches)),
                    _ENCODED_SCHEMA,
                )
            )
            n_words, n_winnowed = encoded.selectExpr(
                "sum(n_words)", "sum(n_thinned)"
            ).first()
            candidates = store_temp(
                _find_likely_sources(
                    encoded.select(*KEY, "thinned"), n_winnowed or 0, store_temp
                )
            )
            pairs = _join_source_codes(candidates, encoded, store_temp)
            return (
                store(self._aligned(encoded.select(*KEY, "codes"), pairs)),
                n_words or 1,
            )

    def _coded(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Encode texts as ``_ENCODED_SCHEMA`` rows, with 32-bit word hashes and winnowed seeds packed as binary.

        A passage-length tandem repeat also produces a seed, which matches the earliest such repeat.
        Tandem repeat seeds are even; all other seeds are odd.
        """
        words = Words.of(batch["text"])
        hashes = words.hashes()
        rows, seeds = map(
            np.append,
            self._smallest_hashes(words, hashes),
            self._stuttered_words(words, hashes),
        )
        sizes = words.counts, np.bincount(rows, minlength=len(batch))
        packed = map(
            _to_binary_array,
            (hashes.astype(np.int32), seeds[np.argsort(rows, kind="stable")]),
            sizes,
        )
        names = [*KEY, "n_words", "n_thinned", "codes", "thinned"]
        return pa.record_batch([*batch.select(KEY).columns, *sizes, *packed], names)

    def _smallest_hashes(
        self, words: Words, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of each minimizer (the k-mer with the smallest hash in a window)."""
        padded = np.append(
            word_hashes, np.zeros(self.seed_words + self.window, np.uint64)
        )
        starts = np.arange(len(padded) - self.seed_words)
        hashes = hash_spans(padded, starts, starts + self.seed_words)
        rows, windows = words.runs(self.seed_words + self.window - 1)
        minimizers = (
            windows + sliding_window_view(hashes, self.window).argmin(axis=1)[windows]
        )
        is_new = np.diff(minimizers, prepend=-1) > 0
        return rows[is_new], hashes[minimizers[is_new]] | 1

    def _stuttered_words(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of each word in a run of at least ``min_words`` identical words."""
        is_run_start = np.append(hashes != np.roll(hashes, 1), True)
        is_run_start[words.bounds] = True
        run_lengths = np.diff(run_starts := np.flatnonzero(is_run_start))
        long_runs = np.flatnonzero(run_lengths >= self.min_words)
        positions = np.repeat(run_starts[long_runs], run_lengths[long_runs])
        return (
            np.searchsorted(words.bounds, positions, "right") - 1,
            hashes[positions] << 1,
        )

    def _aligned(self, documents: DataFrame, pairs: DataFrame) -> DataFrame:
        """Align documents with their candidate sources and return ``_MARKED_SCHEMA`` rows with the new passages.

        A task aligns one document with one source at a time, starting with the source that shares the most seeds.
        """
        alignment_input = (
            documents.unionByName(pairs, allowMissingColumns=True)
            .repartition(*KEY)
            .sortWithinPartitions(*KEY, desc_nulls_first("n_seeds"), *_SOURCE_KEY)
        )
        return _map_rows(alignment_input, self._align_documents, _MARKED_SCHEMA)

    def _align_documents(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, rows in itertools.groupby(_rows(batches), itemgetter(*KEY)):
            (words, is_removed), passages = (
                _word_codes_and_coverage(document := next(rows)),
                [],
            )
            for row in rows:
                source = np.frombuffer(row["codes"], np.int32)
                source_id = None if row["source_id"] == NULL_ID else row["source_id"]
                for match in self._new_passages(
                    words, source, is_removed, row.get("starts"), row["stutters"]
                ):
                    passages.append(
                        (
                            match.start,
                            match.end,
                            source_id,
                            match.source_start,
                            match.identity,
                        )
                    )
            yield *key, document["codes"], passages

    def _new_passages(
        self,
        words: np.ndarray,
        source: np.ndarray,
        is_removed: np.ndarray,
        starts: list[int] | None,
        has_repeats: bool,
    ) -> Iterator[chaining.Alignment]:
        """Yield passages from one source that include uncovered words, updating ``is_removed`` in place.

        The exhaustive search passes the ``starts`` of all candidate seeds; the fast search only tries long chains.
        If ``has_repeats`` is set, the document has a tandem repeat common to many documents, and the fast search
        defers short repeats to the exhaustive search.
        """
        is_target = (
            True
            if starts is None
            else _coverage_mask(
                len(words), np.array(starts), np.add(starts, self.seed_words)
            )
        )
        if not (is_target := is_target & ~is_removed).any():
            return

        def should_align(start: int, end: int) -> bool:
            return (starts is not None or end - start >= self.min_words) and is_target[
                start:end
            ].any()

        fragments = chaining.find_shared_fragments(
            words, source, self.seed_words, self.min_words, should_align, has_repeats
        )
        for chain in chaining.chain_fragments(fragments):
            if not should_align(chain[0].start, chain[-1].end):
                continue
            for match in chaining.align(
                words, source, chain, self.min_identity, self.min_words, should_align
            ):
                is_new = not is_removed[match.start : match.end].all()
                if (
                    is_new
                    and match.end - match.start >= self.min_words
                    and match.identity >= self.min_identity
                ):
                    (
                        is_removed[match.start : match.end],
                        is_target[match.start : match.end],
                    ) = (True, False)
                    yield match

    def _places(
        self, marked: DataFrame, n_words: int, store: storage.Store
    ) -> DataFrame:
        """Return (id, variant, places), listing (start, seed, n_blocks) for each exhaustive search candidate."""
        n_buckets = min(math.ceil(n_words / _WORDS_PER_SHARE), _MAX_SHARES)
        bucket_dfs = []
        for bucket in range(n_buckets):
            seed_fn = partial(self._all_seeds, bucket, n_buckets)
            bucket_dfs.append(
                store(
                    map_shards(
                        marked,
                        seed_fn,
                        n_words / n_buckets,
                        _candidate_seeds,
                        _CANDIDATE_SEEDS_SCHEMA,
                    )
                )
            )
        candidates = reduce(DataFrame.union, bucket_dfs)
        if not (hot_seeds := candidates.where("is_hot")).isEmpty():
            candidates = candidates.where("NOT is_hot").union(
                _candidate_hot_seeds(hot_seeds)
            )
        position_sql = f"struct(start, seed, CAST(ceil(n_alike / {_BLOCK_SIZE}) AS INT) AS n_blocks)"
        return (
            candidates.repartition(*KEY)
            .groupBy(KEY)
            .agg(expr(f"collect_list({position_sql}) AS places"))
        )

    def _possible_sources(
        self, marked: DataFrame, n_words: int, store: storage.Store
    ) -> DataFrame:
        """Pair each document with every earlier document that may share a passage around an uncovered seed."""
        positions = marked.selectExpr("inline(places)")
        n_shuffle_rows = _count_block_pair_rows(
            positions.where(f"n_blocks <= {_BLOCK_COUNT_THRESHOLD}")
        )
        if n_skewed := positions.where(f"n_blocks > {_BLOCK_COUNT_THRESHOLD}").count():
            with storage.steps(marked.sparkSession) as store_temp:
                skewed = store_temp(
                    self._occurrences_at(
                        marked, f"place.n_blocks > {_BLOCK_COUNT_THRESHOLD}"
                    )
                )
                skewed = store(
                    crowded_seeds.regroup_hot_seeds(
                        skewed, n_skewed, self._screen, _BLOCK_SIZE, store_temp
                    )
                )
            n_shuffle_rows += _count_block_pair_rows(skewed)
        n_bytes = n_shuffle_rows * 4 * self._screen.reach
        n_passes = (
            n_bytes // (_PASS_BYTES_PER_WORD * max(n_words, _WORDS_PER_SHARE)) + 1
        )
        pass_dfs = []
        for pass_index in range(n_passes):
            pass_filter = f"place.n_blocks <= {_BLOCK_COUNT_THRESHOLD} AND pmod(place.seed, {n_passes}) = {pass_index}"
            groups = _explode_block_pairs(self._occurrences_at(marked, pass_filter))
            if n_skewed:
                pass_filter = f"pmod(xxhash64({', '.join(_GROUP_KEY)}), {n_passes}) = {pass_index}"
                groups = groups.unionByName(
                    _explode_block_pairs(skewed).where(pass_filter)
                )
            groups = groups.repartition(*_GROUP_KEY).sortWithinPartitions(
                *_GROUP_KEY, *KEY
            )
            pass_dfs.append(store(_map_rows(groups, self._compared, _PAIRS_SCHEMA)))
        return (
            reduce(DataFrame.union, pass_dfs)
            .groupBy(*KEY, *_SOURCE_KEY)
            .agg(expr("array_distinct(flatten(collect_list(starts))) AS starts"))
            .selectExpr(
                "*", "CAST(size(starts) AS BIGINT) AS n_seeds", "false AS stutters"
            )
        )

    def _all_seeds(
        self, bucket: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_by_bytes("codes", batches):
            seeds = _Seeds(batch, self.seed_words)
            yield seeds.described(seeds.places_in(bucket, n_buckets))

    def _occurrences_at(self, marked: DataFrame, condition: str) -> DataFrame:
        """Return an ``_OCCURRENCES_SCHEMA`` row for each ``place`` that satisfies the SQL condition."""
        documents = marked.withColumn(
            "places", expr(f"filter(places, place -> {condition})")
        )
        return documents.where("size(places) > 0").mapInArrow(
            self._occurrences, _OCCURRENCES_SCHEMA
        )

    def _occurrences(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_by_bytes("codes", batches):
            seeds = _Seeds(batch, self.seed_words)
            rows = batch["places"].value_parent_indices().to_numpy()
            starts, n_blocks = (
                batch["places"].flatten().field(name).to_numpy()
                for name in ("start", "n_blocks")
            )
            texts = surroundings.HashedTexts(
                seeds.words, seeds.bounds, self._screen.reach
            )
            for offset in range(0, len(rows), _OCCURRENCES_PER_BATCH):
                chunk = slice(offset, offset + _OCCURRENCES_PER_BATCH)
                positions = seeds.bounds[rows[chunk]] + starts[chunk]
                records = seeds.described(positions)
                repeats = seeds.repeats(positions)
                words = texts.around(rows[chunk], positions, repeats)
                extra_cols = (
                    n_blocks[chunk],
                    repeats,
                    _to_binary_array(
                        words.ravel(), np.full(len(words), words.shape[1])
                    ),
                )
                yield pa.record_batch(
                    [*records.columns, *extra_cols],
                    [*records.column_names, "n_blocks", "repeats", "context"],
                )

    def _compared(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield ``_PAIRS_SCHEMA`` rows: a document, a candidate source, and the starts of matching uncovered seeds."""
        prefilter = self._screen
        names = [*KEY, "before", "is_open", "context", "start", "repeats"]
        for groups in _rebatch_by_group(batches):
            ids, variants, prev_words, is_open, contexts, starts, repeats = (
                groups[name].to_numpy() for name in names
            )
            ranks = np.append(0, np.cumsum(_key_change_mask(groups, KEY)))
            offsets = np.cumsum(repeats) - repeats
            group_indices = np.split(
                np.arange(len(ranks)),
                np.flatnonzero(_key_change_mask(groups, _GROUP_KEY)) + 1,
            )
            matches = prefilter.matches(
                contexts, ranks, prev_words, is_open, group_indices, repeats
            )
            for match_batch in itertools.batched(matches, _OCCURRENCES_PER_BATCH):
                queries, sources = zip(*match_batch)
                queries = np.repeat(queries, list(map(len, sources)))
                sources = offsets.searchsorted(np.concatenate(sources))
                rows = offsets.searchsorted(queries, "right") - 1
                columns = (
                    ids[rows],
                    variants[rows],
                    ids[sources],
                    variants[sources],
                    starts[rows] + queries - offsets[rows],
                )
                pairs = pa.table(list(columns), [*KEY, *_SOURCE_KEY, "start"]).group_by(
                    [*KEY, *_SOURCE_KEY], False
                )
                yield from zip(
                    *pairs.aggregate([("start", "list")]).to_pydict().values()
                )

    @property
    def _screen(self) -> surroundings.PassagePrefilter:
        return surroundings.PassagePrefilter(self.min_words, self.min_identity)


class _Seeds:
    """All k-mers in a batch of documents, indexed by start position in the flattened word array.

    Each k-mer has a hash, a preceding word, and an ``is_open`` flag that is set if any of its words is uncovered. If no
    uncovered seed precedes it, a document hash replaces the preceding word to force a search to start there. The same
    applies to a run of identical seeds, which is represented by its first occurrence.
    """

    def __init__(self, batch: pa.RecordBatch, seed_words: int):
        self._keys = batch.select(KEY)
        self._seed_words = seed_words
        self.words, self.bounds = _from_binary_array(batch["codes"], np.int32)
        self._hashes = chaining.seed_hashes(
            np.pad(self.words, (0, seed_words)), seed_words
        )
        is_uncovered = np.ones(len(self.words) + seed_words, bool)
        for start, end in zip(*_passage_spans(batch["passages"], self.bounds)):
            is_uncovered[start:end] = False
        self._is_open = reduce(
            np.logical_or, sliding_window_view(is_uncovered, seed_words).T
        )
        self._is_whole = np.ones(len(self._hashes), bool)
        self._is_whole[
            np.maximum(self.bounds[1:, None] - np.arange(1, seed_words), -1)
        ] = self._is_whole[-1] = False
        equals_next = (self._hashes[1:] == self._hashes[:-1]) & (
            self._is_open[1:] == self._is_open[:-1]
        )
        self._goes_on = np.append(
            equals_next & self._is_whole[1:] & self._is_whole[:-1], False
        )
        self._goes_on[self.bounds - 1] = False
        self._stutter_ends = np.append(
            np.flatnonzero(self._goes_on[:-1] & ~self._goes_on[1:]) + 1, len(self.words)
        )

    def places_in(self, bucket: int, n_buckets: int) -> np.ndarray:
        """Return the positions of the seeds in a hash bucket, keeping only the first of each run of identical seeds."""
        in_bucket = (self._hashes >> 32) * n_buckets >> 32 == bucket
        return np.flatnonzero(in_bucket & self._is_whole & ~np.roll(self._goes_on, 1))

    def repeats(self, positions: np.ndarray) -> np.ndarray:
        """Return the length of the run of identical seeds starting at each position."""
        run_ends = self._stutter_ends[self._stutter_ends.searchsorted(positions)]
        return np.where(self._goes_on[positions], run_ends - positions + 1, 1)

    def described(self, positions: np.ndarray) -> pa.RecordBatch:
        """Return (id, variant, seed, before, is_open, start) for the seeds at the given positions."""
        rows = np.searchsorted(self.bounds, positions, "right") - 1
        is_open = self._is_open[positions]
        starts = (positions - self.bounds[rows]).astype(np.int32)
        search_starts = np.flatnonzero(
            (starts == 0)
            | is_open & ~self._is_open[positions - 1]
            | self._goes_on[positions]
        )
        prev_words = self.words[positions - 1]
        prev_words[search_starts] = document_hashes(self._keys).astype(np.int32)[
            rows[search_starts]
        ]
        seed_cols = (
            mixed(self._hashes[positions]).view(np.int64),
            prev_words,
            is_open,
            starts,
        )
        return pa.record_batch(
            [*self._keys.take(rows).columns, *seed_cols],
            [*KEY, "seed", "before", "is_open", "start"],
        )


def _map_rows(
    df: DataFrame,
    row_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``row_fn`` to each partition's Arrow batches and return the rows it yields as a DataFrame."""
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in itertools.batched(row_fn(batches), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return df.mapInArrow(map_partition, schema)


def _join_details(documents: DataFrame, details: DataFrame) -> DataFrame:
    """Left join ``details`` to the documents with a shuffle hash join.

    The details grow with the corpus but are small relative to the texts, so avoid broadcasting them or sorting texts.
    """
    return documents.join(details.hint("shuffle_hash"), KEY, "left")


def _filter_by_keys(
    documents: DataFrame, keys: DataFrame, store: storage.Store
) -> DataFrame:
    """Semi join documents to ``keys``. Materializing the keys lets Spark broadcast them if they are small enough."""
    return documents.join(store(keys.toDF(*KEY).distinct()), KEY, "left_semi")


def _join_source_codes(
    pairs: DataFrame, documents: DataFrame, store: storage.Store
) -> DataFrame:
    """Join each pair to the ``codes`` of its source document."""
    sources = _filter_by_keys(
        documents.select(*KEY, "codes"), pairs.select(_SOURCE_KEY), store
    ).toDF(*_SOURCE_KEY, "codes")
    return store(salted_join(pairs, sources, _SOURCE_KEY, KEY, "inner"))


def _find_likely_sources(
    documents: DataFrame, n_seeds: int, store: storage.Store
) -> DataFrame:
    """Pair each document with the sources containing the earliest occurrence of several of its winnowed seeds.

    The ``n_seeds`` output column counts the matches. Seeds are shuffled once, and the earliest occurrence of a hot seed
    is the minimum across all shards.
    """
    shared = store(
        map_shards(documents, _thinned_seeds, n_seeds, _with_earliest, _EARLIEST_SCHEMA)
    )
    shared = shared.selectExpr(
        *KEY,
        "n",
        "stutters",
        "hot_seed",
        "struct(source_id, source_variant) AS earliest",
    )
    global_earliest = (
        shared.where("hot_seed IS NOT NULL")
        .groupBy("hot_seed")
        .agg(expr("min(earliest) AS overall"))
    )
    return (
        shared.join(broadcast(global_earliest), "hot_seed", "left")
        .withColumn("earliest", coalesce("overall", "earliest"))
        .select(*KEY, "n", "stutters", "earliest.*")
        .where("id != source_id OR variant != source_variant")
        .groupBy(*KEY, *_SOURCE_KEY)
        .agg(expr("sum(n) AS n_seeds"), expr("max(stutters) AS stutters"))
        .where(f"n_seeds >= {_LIKELY_SOURCE_SEEDS}")
        .withColumn("stutters", expr("max(stutters) OVER (PARTITION BY id, variant)"))
    )


def _thinned_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run-length encode each document's winnowed seeds as (id, variant, seed, n)."""
    for batch in _split_batches_by_bytes("thinned", batches):
        seeds, bounds = _from_binary_array(batch["thinned"], np.int64)
        is_run_start = np.append(seeds != np.roll(seeds, 1), True)
        is_run_start[bounds] = True
        run_starts = np.flatnonzero(is_run_start)
        keys = batch.select(KEY).take(
            np.searchsorted(bounds, run_starts[:-1], "right") - 1
        )
        counts = np.diff(run_starts).astype(np.int32)
        yield pa.record_batch(
            [*keys.columns, seeds[run_starts[:-1]], counts], [*KEY, "seed", "n"]
        )


def _with_earliest(shard: Shard) -> pa.Table:
    """Return ``_EARLIEST_SCHEMA`` rows, excluding occurrences known to be in their seed's earliest document."""
    ids, variants = shard["id"], shard["variant"]
    source_ids = shard.over_seed(np.minimum, ids)
    source_variants = shard.over_seed(
        np.minimum, np.where(ids == source_ids, variants, np.iinfo(np.int64).max)
    )
    is_tandem_repeat = shard["seed"] % 2 == 0
    columns = [
        ids,
        variants,
        shard["n"],
        is_tandem_repeat,
        source_ids,
        source_variants,
        shard.hot_seeds,
    ]
    is_eligible = ~is_tandem_repeat | (shard.n_alike > _TANDEM_REPEAT_THRESHOLD)
    keep_mask = shard.is_hot | is_eligible & (
        (ids != source_ids) | (variants != source_variants)
    )
    return pa.table(columns, [*KEY, "n", "stutters", *_SOURCE_KEY, "hot_seed"]).filter(
        keep_mask
    )


def _candidate_seeds(shard: Shard) -> pa.Table:
    """Return ``_CANDIDATE_SEEDS_SCHEMA`` rows: uncovered occurrences after a seed's first, and their candidate sources.

    Occurrences with the same preceding word are handled by the seed that starts at that word. A hot seed spans
    multiple shards, so all its occurrences are passed through to ``_candidate_hot_seeds``.
    """

    def min_max_by_seed(
        values: np.ndarray, mask: np.ndarray | bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        limits = np.iinfo(values.dtype)
        minima = shard.over_seed(np.minimum, np.where(mask, values, limits.max))
        return minima, shard.over_seed(np.maximum, np.where(mask, values, limits.min))

    ids, prev_words = shard["id"], shard["before"]
    is_query = (
        shard["is_open"]
        & shard.may_be_later
        & np.not_equal(*min_max_by_seed(prev_words))
    )
    min_prev, max_prev = min_max_by_seed(prev_words, is_query)
    is_source = (ids <= min_max_by_seed(ids, is_query)[1]) & (
        (min_prev < prev_words) | (prev_words < max_prev)
    )
    is_candidate = shard.is_hot | is_query | is_source
    names = [*KEY, "start", "seed", "before", "is_open"]
    columns = [
        *(shard[name] for name in names),
        shard.over_seed(np.add, is_candidate.astype(np.int64)),
        shard.is_hot,
    ]
    return pa.table(columns, [*names, "n_alike", "is_hot"]).filter(is_candidate)


def _candidate_hot_seeds(occurrences: DataFrame) -> DataFrame:
    """Apply the ``_candidate_seeds`` filters to hot seed occurrences, aggregating across all shards."""

    def with_seed_stats(df: DataFrame, *aggregates: str) -> DataFrame:
        return df.join(
            broadcast(df.groupBy("seed").agg(*map(expr, aggregates))), "seed"
        )

    variation_exprs = (
        "min(variant) < max(variant) AS has_variants",
        "min(before) < max(before) AS varies",
    )
    stats_df = with_seed_stats(
        occurrences.drop("n_alike"), "min(id) AS first_id", *variation_exprs
    )
    stats_df = with_seed_stats(
        stats_df.selectExpr(
            "*", "is_open AND (id > first_id OR has_variants) AND varies AS seeks"
        ),
        "min(before) FILTER (WHERE seeks) AS lowest",
        "max(before) FILTER (WHERE seeks) AS highest",
        "max(id) FILTER (WHERE seeks) AS last_id",
    )
    candidates = stats_df.where(
        "seeks OR id <= last_id AND (lowest < before OR before < highest)"
    )
    return with_seed_stats(candidates, "count(*) AS n_alike").select(
        occurrences.columns
    )


def _explode_block_pairs(occurrences: DataFrame) -> DataFrame:
    """Replicate each occurrence once per block pair (``_GROUP_KEY``) that includes its block."""
    return (
        occurrences.selectExpr("*", "pmod(hash(id, variant), n_blocks) AS own")
        .selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS other")
        .where("own != other OR n_blocks = 1")
        .selectExpr(
            "*", "least(own, other) AS low_block", "greatest(own, other) AS high_block"
        )
        .drop("n_blocks", "own", "other")
    )


def _count_block_pair_rows(occurrences: DataFrame) -> int:
    """Count the rows that ``_explode_block_pairs`` would produce for these occurrences."""
    return occurrences.selectExpr("sum(greatest(n_blocks - 1, 1))").first()[0] or 0


def _to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary array whose element i holds the next ``sizes[i]`` values."""
    offsets = (np.append(0, np.cumsum(sizes)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _from_binary_array(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into flat values and row offsets, including the final end offset."""
    data, offsets = get_text_buffers(column.cast(pa.binary()))
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _split_batches_by_bytes(
    column: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[rows]
            for rows in iter_text_slices(
                batch[column].cast(pa.binary()), _HASH_BYTES_PER_BATCH
            )
        )


def _key_change_mask(rows: pa.Table | pa.RecordBatch, names: list[str]) -> np.ndarray:
    """Return whether each row after the first differs from the previous row in the given columns."""
    return np.any([np.diff(rows[name].to_numpy()) != 0 for name in names], axis=0)


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``_GROUP_KEY`` into small tables without splitting any group."""
    pending = []
    for batch in batches:
        for offset in range(0, len(batch), _OCCURRENCES_PER_BATCH):
            rows = batch[offset : offset + _OCCURRENCES_PER_BATCH]
            if len(
                group_ends := np.flatnonzero(_key_change_mask(rows, _GROUP_KEY)) + 1
            ):
                yield pa.Table.from_batches([*pending, rows[: group_ends[-1]]])
                pending, rows = [], rows[group_ends[-1] :]
            pending.append(rows)
    if pending:
        yield pa.Table.from_batches(pending)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch[offset : offset + _ROWS_PER_BATCH].to_pylist()


def _word_codes_and_coverage(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return a document's word codes and a mask of the words covered by the passages found so far."""
    words = np.frombuffer(row["codes"], np.int32)
    is_removed = np.zeros(len(words), bool)
    for passage in row.get("passages") or []:
        is_removed[passage["start"] : passage["end"]] = True
    return words, is_removed


def _passage_spans(passages: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return passage starts and ends in the flattened word array, given the document offsets in ``bounds``."""
    doc_offsets = bounds[passages.value_parent_indices().to_numpy()]
    return tuple(
        doc_offsets + passages.flatten().field(name).to_numpy()
        for name in ("start", "end")
    )


def _coverage_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of size ``length`` marking the positions covered by at least one span."""
    n_starts, n_ends = (
        np.bincount(np.clip(pos, 0, length), minlength=length + 1)
        for pos in (starts, ends)
    )
    return np.cumsum(n_starts - n_ends)[:-1] > 0


def _remove_passages(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    offsets = get_text_buffers(batch["text"])[1]
    rows = batch["passages"].value_parent_indices().to_numpy()
    starts, ends = _passage_spans(batch["passages"], words.bounds)
    n_removed = np.append(
        0, np.cumsum(_coverage_mask(len(words.starts), starts, ends))
    )[words.bounds]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], offsets[rows + 1]
    )
    keep_mask = np.ones(len(words.data), bool)
    for start, end in zip(words.starts[starts], byte_ends):
        keep_mask[start:end] = False
    sizes = np.diff(offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets))
    retained = to_list_array(words.data[keep_mask], sizes)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "removed_words": np.diff(n_removed),
            "passages": batch["passages"],
            "text": pa.StringArray.from_buffers(
                len(batch), retained.buffers()[1], retained.values.buffers()[1]
            ),
        }
    )
