"""Vectorized decoding of an Arrow batch of prompts, using a full or partial model that fits in task memory."""

from collections.abc import Callable
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lexloom.decoding import draws
from lexloom.decoding.settings import Decoding
from lexloom.functions.batches import (
    BatchCall,
    to_list_array,
    list_lengths,
    concat_ranges,
    search_sorted,
)

# Split a batch of prompts if a single step would score more candidate extensions than this.
_MAX_OPTIONS = 1 << 21

# Called at every step with the prompt indices and the model entries selected for them.
_VisitCallback = Callable[[np.ndarray, np.ndarray], None]


def make_decoder(prompts: str, candidates: DataFrame, rules: Decoding) -> BatchCall:
    """Build a batch call that maps the ``prompts`` array of (words, state) to arrays of generated tokens.

    The caller must check that ``candidates`` is small enough to broadcast.
    """
    broadcast_model = candidates.sparkSession.sparkContext.broadcast(
        _index_candidates(candidates.toArrow(), rules)
    )

    def decode(prompt_lists: pa.Array) -> pa.Array:
        model, (words, states) = broadcast_model.value, prompt_lists.flatten().flatten()
        contexts = _find_context_ids(words, model.contexts, rules, search_sorted)
        if rules.has_one_path:
            return to_list_array(
                _decode_single_path(model, rules, contexts), list_lengths(prompt_lists)
            )
        new_tokens = _beam_search(
            model, rules, _encode_tokens(words, model), contexts, states.to_numpy()
        )
        return to_list_array(new_tokens, list_lengths(prompt_lists))

    return BatchCall(decode, (prompts,), "array<array<string>>")


def decode_with_partial_model(
    words: pa.Array,
    states: np.ndarray,
    part: pa.Table,
    asked: pa.Array,
    common_contexts: pa.Array,
    rules: Decoding,
) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """Decode using ``part``, which holds all candidates for ``common_contexts`` and the contexts in ``asked``.

    For each prompt, return the generated tokens, whether they are guaranteed to match the full model's output and,
    if not, the contexts it reached outside ``common_contexts``.
    """
    model = _index_candidates(part, rules)
    absent_contexts = asked.filter(pc.invert(pc.is_in(asked, model.contexts)))
    entry_counts = np.bincount(
        pc.index_in(part["context"].combine_chunks(), model.contexts).to_numpy()
    )
    entry_contexts = model.contexts.take(
        np.repeat(np.arange(len(entry_counts)), entry_counts)
    )
    # Compute the context suffix of each prompt, followed by the suffix that each model entry leads to.
    texts = words, _append_next_tokens(
        entry_contexts, model.vocabulary.take(model.tokens[:-1])
    )
    suffixes = backoffs = pa.concat_arrays(
        [_context_suffixes(lists, rules.context_size) for lists in texts]
    )
    for _ in range(rules.context_size):
        is_absent = pc.is_in(backoffs, absent_contexts)
        shorter_suffixes = pc.replace_substring_regex(
            backoffs.filter(is_absent), "^[^ ]* ?(.*)", r"\1"
        )
        backoffs = pc.replace_with_mask(backoffs, is_absent, shorter_suffixes)
    is_active = np.append(list_lengths(words) > 0, ~model.stops[:-1])
    is_unknown = is_active & ~np.asarray(
        pc.is_in(backoffs, pa.concat_arrays([model.contexts, absent_contexts]))
    )
    is_rare = is_active & ~np.asarray(pc.is_in(suffixes, common_contexts))
    n_prompts = len(words)
    is_exact, visits = np.ones(n_prompts, bool), []

    def record_suffixes(prompts: np.ndarray, suffix_ids: np.ndarray) -> None:
        is_exact[prompts[is_unknown[suffix_ids]]] = False
        visits.append((prompts << 32 | suffix_ids)[is_rare[suffix_ids]])

    def visit(prompts: np.ndarray, entries: np.ndarray) -> None:
        record_suffixes(prompts[entries >= 0], n_prompts + entries[entries >= 0])

    record_suffixes(np.arange(n_prompts), np.arange(n_prompts))
    model.next_contexts[:-1][is_unknown[n_prompts:]] = -1
    contexts = np.where(
        is_exact, _find_context_ids(words, model.contexts, rules, search_sorted), -1
    )
    if rules.has_one_path:
        new_tokens = _decode_single_path(model, rules, contexts, visit)
    else:
        new_tokens = _beam_search(
            model, rules, _encode_tokens(words, model), contexts, states, visit=visit
        )
    packed_visits = np.concatenate(visits)
    pending_prompts, seen_ids = np.divmod(
        np.unique(packed_visits[~is_exact[packed_visits >> 32]]), 1 << 32
    )
    requests = pa.concat_arrays([suffixes, backoffs]).take(
        np.column_stack([seen_ids, seen_ids + len(suffixes)]).ravel()
    )
    return (
        new_tokens,
        is_exact,
        to_list_array(requests, 2 * np.bincount(pending_prompts, minlength=n_prompts)),
    )


def _index_candidates(table: pa.Table, rules: Decoding) -> SimpleNamespace:
    """Convert the candidates to lookup arrays, assigning context and token IDs in alphabetical order.

    Each context maps to a range of pools, and each pool to a range of entries. Without pooling, each pool has one
    entry; in single-path decoding, so does each context. The ID-indexed arrays end with a sentinel element, so
    index -1 can mean "none". For greedy decoding, a context's entries are sorted best first.
    """
    contexts, next_tokens = (
        table[name].combine_chunks() for name in ("context", "next_token")
    )
    unique_contexts = contexts.unique().sort()
    vocabulary = next_tokens.unique().sort()
    context_ids = pc.index_in(contexts, unique_contexts).to_numpy()
    pools = table["pool"].to_numpy()
    members = table["member"].to_numpy() if rules.pools_ties else np.zeros(len(table))
    token_ids = pc.index_in(next_tokens, vocabulary).to_numpy()
    sort_keys = (
        [token_ids, -table["log_chance"].to_numpy()]
        if rules.is_greedy
        else [members, pools]
    )
    order = np.lexsort([*sort_keys, context_ids])
    ngrams = _append_next_tokens(contexts, next_tokens)

    def to_entry_array(values, sentinel) -> np.ndarray:
        return np.append(np.asarray(values)[order], sentinel)

    model = SimpleNamespace(
        vocabulary=vocabulary,
        contexts=unique_contexts,
        tokens=to_entry_array(token_ids, -1).astype(np.int32),
        next_contexts=to_entry_array(
            _find_context_ids(ngrams, unique_contexts, rules, pc.index_in), -1
        ).astype(np.int32),
        stops=to_entry_array(
            pc.is_in(next_tokens, pa.array(rules.stop_tokens, pa.string())), False
        ),
    )
    if rules.has_one_path:
        return model
    first_entries = np.flatnonzero(members[order] == 0)
    n_pools = np.bincount(context_ids[order[first_entries]])
    return SimpleNamespace(
        **vars(model),
        first_pools=np.append(np.cumsum(n_pools) - n_pools, 0).astype(np.int32),
        n_pools=np.append(n_pools, 0).astype(np.int32),
        pool_keys=np.append(pools[order[first_entries]], 0),
        first_entries=np.append(first_entries, -1).astype(np.int32),
        pool_sizes=np.append(np.diff(first_entries, append=len(table)), 1).astype(
            np.int32
        ),
        log_chances=to_entry_array(table["log_chance"], 0),
    )


def _append_next_tokens(contexts: pa.Array, next_tokens: pa.Array) -> pa.Array:
    """Return the words of each context with its next token appended."""
    return pc.ascii_split_whitespace(
        pc.ascii_ltrim(pc.binary_join_element_wise(contexts, next_tokens, " "), " ")
    )


def _context_suffixes(texts: pa.Array, size: int) -> pa.Array:
    """Join the last ``size`` words of each list into a context string."""
    n_words = list_lengths(texts)
    sizes = np.minimum(n_words, size)
    return pc.binary_join(
        to_list_array(
            texts.flatten().take(concat_ranges(np.cumsum(n_words) - sizes, sizes)),
            sizes,
        ),
        " ",
    )


def _encode_tokens(words: pa.Array, model: SimpleNamespace) -> pa.Array:
    """Map words to token IDs. Each distinct out-of-vocabulary word gets its own ID above the vocabulary range."""
    return to_list_array(
        pc.index_in(
            words.flatten(), pa.chunked_array([model.vocabulary, words.flatten()])
        ),
        list_lengths(words),
    )


def _find_context_ids(
    texts: pa.Array,
    contexts: pa.Array,
    rules: Decoding,
    lookup: Callable[..., pa.Array],
) -> np.ndarray:
    """Return the index in ``contexts`` of each word list's longest matching suffix, or -1 if empty or unmatched."""
    context_ids = np.full(len(texts), -1)
    for size in range(rules.context_size + 1):
        matched_ids = (
            lookup(_context_suffixes(texts, size), contexts).fill_null(-1).to_numpy()
        )
        context_ids = np.where(matched_ids < 0, context_ids, matched_ids)
    return np.where(list_lengths(texts) > 0, context_ids, -1)


def _decode_single_path(
    model: SimpleNamespace,
    rules: Decoding,
    contexts: np.ndarray,
    visit: _VisitCallback | None = None,
) -> pa.Array:
    """Generate tokens from each of ``contexts`` when the context alone determines the next token."""
    paths = np.empty((len(contexts), rules.max_length), np.int32)
    for step in range(rules.max_length):
        paths[:, step] = model.tokens[contexts]
        if visit:
            visit(np.arange(len(contexts)), contexts)
        contexts = np.where(model.stops[contexts], -1, model.next_contexts[contexts])
    return _paths_to_tokens(model, paths)


def _paths_to_tokens(model: SimpleNamespace, paths: np.ndarray) -> pa.Array:
    return to_list_array(
        model.vocabulary.take(paths[paths >= 0]), (paths >= 0).sum(axis=1)
    )


def _beam_search(
    model: SimpleNamespace,
    rules: Decoding,
    *start,
    visit: _VisitCallback | None = None,
    first: int = 0
) -> pa.Array:
    """Generate tokens by beam search. ``start`` holds the prompts' token IDs, context IDs and random states.

    The working arrays have one element per beam, and ``prompt_ids`` maps each beam to its prompt.
    Prompt indices passed to ``visit`` are offset by ``first``.
    """
    prompts, contexts, states = start
    prompt_ids = np.arange(len(prompts))
    scores = np.zeros(len(prompts))
    new_tokens = np.zeros((len(prompts), 0), dtype=int)
    while new_tokens.shape[1] < rules.max_length and (contexts >= 0).any():
        if model.n_pools[contexts].sum() > _MAX_OPTIONS and len(prompts) > 1:
            halves = slice(0, len(prompts) // 2), slice(len(prompts) // 2, None)
            results = [
                _beam_search(
                    model,
                    rules,
                    *(array[half] for array in start),
                    visit=visit,
                    first=first + half.start,
                )
                for half in halves
            ]
            return pa.concat_arrays(results)
        parents, pools = _expand_beams(
            model, rules, contexts, prompts.take(prompt_ids), new_tokens
        )
        entries = model.first_entries[pools]
        scores = scores[parents] + model.log_chances[entries]
        states = np.where(
            entries < 0,
            states[parents],
            draws.mix(states[parents], model.pool_keys[pools]),
        )
        ranking_scores = (
            scores + np.log(model.pool_sizes[pools]) + draws.gumbel(states)
            if rules.sample
            else scores
        )
        selected = _top_k_indices(
            prompt_ids[parents],
            rules.beam_size,
            ranking_scores,
            model.tokens[entries],
            states,
        )
        parents = parents[selected]
        entries = entries[selected]
        scores = scores[selected]
        states = states[selected]
        entries += draws.mix(states, 1) % model.pool_sizes[pools[selected]]
        prompt_ids = prompt_ids[parents]
        new_tokens = np.column_stack([new_tokens[parents], model.tokens[entries]])
        if visit:
            visit(first + prompt_ids, entries)
        contexts = np.where(model.stops[entries], -1, model.next_contexts[entries])

    best_paths = new_tokens[
        _top_k_indices(
            prompt_ids, 1, scores / np.maximum((new_tokens >= 0).sum(axis=1), 1), states
        )
    ]
    return _paths_to_tokens(model, best_paths)


def _expand_beams(
    model: SimpleNamespace,
    rules: Decoding,
    contexts: np.ndarray,
    prompts: pa.Array,
    new_tokens: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each beam with each of its allowed pools, or with -1 if it has none.

    Greedy decoding only needs the most likely candidates: one more than the number that could be rejected.
    """
    n_pools = model.n_pools[contexts]
    ngram_size = rules.no_repeat_size
    beams, banned_tokens = (
        _find_repeated_ngrams(prompts, new_tokens, ngram_size)
        if ngram_size
        else np.zeros((2, 0), int)
    )
    if rules.is_greedy:
        n_pools = np.minimum(
            n_pools,
            np.bincount(beams, minlength=len(contexts)) + len(rules.stop_tokens) + 1,
        )
    parents = np.repeat(np.arange(len(contexts)), n_pools)
    pools = concat_ranges(model.first_pools[contexts], n_pools)
    entries = model.first_entries[pools]
    allowed = ~(model.stops[entries] & (new_tokens.shape[1] + 1 < rules.min_length))
    if ngram_size:
        allowed &= ~np.isin(
            model.tokens[entries].astype(int) * len(contexts) + parents,
            banned_tokens * len(contexts) + beams,
        )
    finished_beams = np.flatnonzero(
        np.bincount(parents[allowed], minlength=len(contexts)) == 0
    )
    return np.append(parents[allowed], finished_beams), np.append(
        pools[allowed], np.full(len(finished_beams), -1)
    )


def _find_repeated_ngrams(
    prompts: pa.Array, new_tokens: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the beam indices and next tokens that would repeat an n-gram of length ``size`` already in the text."""
    n_new = new_tokens.shape[1]
    n_tokens = list_lengths(prompts) + new_tokens.shape[1]
    tokens = np.insert(
        prompts.flatten().to_numpy(),
        np.repeat(np.cumsum(list_lengths(prompts)), n_new),
        new_tokens.ravel(),
    )
    end_offsets = np.cumsum(n_tokens)
    n_ngrams = np.maximum(n_tokens - size + 1, 0)
    beams = np.repeat(np.arange(len(end_offsets)), n_ngrams)
    ngram_ends = concat_ranges(end_offsets - n_ngrams, n_ngrams)
    for lag in range(1, size):
        is_match = tokens[ngram_ends - lag] == tokens[end_offsets[beams] - lag]
        beams = beams[is_match]
        ngram_ends = ngram_ends[is_match]
    return beams, tokens[ngram_ends].astype(int)


def _top_k_indices(
    group_ids: np.ndarray, k: int, merits: np.ndarray, *tie_breakers: np.ndarray
) -> np.ndarray:
    """Return the indices of the ``k`` highest scores in ``merits`` for each group, ordered by group."""
    indices = np.arange(len(group_ids))
    if k == 1:
        max_scores = np.full(len(group_ids), -np.inf)
        np.maximum.at(max_scores, group_ids, merits)
        indices = indices[merits == max_scores[group_ids]]
    ranked = indices[
        np.lexsort(
            [key[indices] for key in (*reversed(tie_breakers), -merits, group_ids)]
        )
    ]
    return ranked[
        np.arange(len(ranked)) - np.searchsorted(group_ids[ranked], group_ids[ranked])
        < k
    ]
