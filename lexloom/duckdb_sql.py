"""DuckDB SQL fragments for the reference implementations of the built-in queries.

The ``*_SQL`` constants defined next to the queries are built from these fragments and expect one view per
table. Tests compare each query with its reference SQL. The library itself never runs this SQL.
"""

SPACE = r"[ \t\n\x0B\f\r]"
NON_SPACE = r"[^ \t\n\x0B\f\r]"
TOKEN = r"[\p{L}\p{M}\p{N}]+(?:[''.-][\p{L}\p{M}\p{N}]+)*|" + NON_SPACE
SENTENCE = rf"(?:(?:{NON_SPACE}*[^ \t\n\x0B\f\r.!?]|Mr\.|Mrs\.|Dr\.|Inc\.|Ltd\.|e\.g\.|U\.K\.)[ \t\x0B\f\r]+)*{NON_SPACE}+"

# Single-row subquery of the English stop words, in original and lower case, to cross join in a FROM clause.
STOP_LISTS = """(
    SELECT coalesce(list(form), []) AS stop_forms, coalesce(list(lower(form)), []) AS stop_words
    FROM lexicon WHERE entry_kind = 'stop' AND lang = 'en')"""
LEMMAS = """(
    SELECT lower(form) AS word, min(lemma) AS lemma FROM lexicon
    WHERE entry_kind = 'lemma' AND lang = 'en' AND lemma IS NOT NULL GROUP BY 1)"""
SHARD_LINES = rf"""(
    SELECT shard_path, raw_line, record IS NOT NULL AS is_record, record ->> 'id' AS id, record ->> 'revid' AS revid,
        record ->> 'url' AS url, record ->> 'title' AS title, record ->> 'text' AS text
    FROM (
        SELECT *, CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{{') THEN raw_line END AS record
        FROM wiki_lines
        WHERE regexp_matches(shard_path, '(^|/)wiki_[^/]*$') AND regexp_matches(raw_line, '{NON_SPACE}')))"""


def has_text(text: str) -> str:
    return f"coalesce(regexp_matches({text}, '{NON_SPACE}'), false)"


def tokens(text: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '{TOKEN}')"


def words(text: str) -> str:
    return f"[lower(token) FOR token IN {tokens(text)}]"


def sentences(text: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '{SENTENCE}')"


def letter_words(text: str) -> str:
    stripped = (
        rf"[regexp_replace(word, '[^\p{{L}}]', '', 'g') FOR word IN {words(text)}]"
    )
    return f"[letters FOR letters IN {stripped} IF letters <> '']"


def terms(text: str) -> str:
    """Return SQL for the normalized words of ``text`` minus stop words. Requires ``STOP_LISTS`` in the FROM clause."""
    return f"[term FOR term IN {letter_words(text)} IF NOT list_contains(stop_words, term)]"


def joined(strings: str, separator: str = "@") -> str:
    return f"coalesce(array_to_string({strings}, '{separator}'), '')"


def with_row_number(table: str) -> str:
    """Add a ``row_no`` column to distinguish duplicate rows."""
    return f"(SELECT row_number() OVER () AS row_no, * FROM {table})"


def match_spans(table: str, text: str, pattern: str, *passthrough_cols: str) -> str:
    """Select one row per match of ``pattern``, with ``piece_no``, ``piece``, ``begin_pos`` and ``end_pos``."""
    columns = ", ".join(["row_no", *passthrough_cols])
    return f"""(
        SELECT {columns}, CAST(n - 1 AS INT) AS piece_no, regexp_replace(padded, '^{SPACE}+', '') AS piece,
            CAST(sum(length(padded)) OVER (PARTITION BY row_no ORDER BY n) - 1 AS INT) AS end_pos,
            CAST(end_pos - length(piece) + 1 AS INT) AS begin_pos
        FROM (
            SELECT {columns}, unnest(found) AS padded, generate_subscripts(found, 1) AS n
            FROM (SELECT *, regexp_extract_all({text}, '{SPACE}*(?:{pattern})') AS found FROM {with_row_number(table)})))"""


def model(name: str) -> str:
    return f"""(
        SELECT entry, CAST(weights AS DOUBLE[]) AS weights, coalesce(bias, 0) AS bias
        FROM model_vectors WHERE model_name = '{name}')"""


def mean_vectors(occurrences: str, keys: str, vectors: str) -> str:
    """Group ``word`` occurrences by ``keys`` and select the count (``n_known``) and mean ``vector`` of known words."""
    return f"""(
        SELECT {keys}, CAST(any_value(n) AS INT) AS n_known, list(mean ORDER BY i) AS vector
        FROM (
            SELECT {keys}, i, count(*) AS n, avg(value) AS mean
            FROM (
                SELECT {keys}, unnest(weights) AS value, generate_subscripts(weights, 1) AS i
                FROM {occurrences} JOIN {vectors} ON word = entry)
            GROUP BY ALL)
        GROUP BY ALL)"""


def predictions(vectors: str, key: str, classifier: str) -> str:
    """Score each ``vector`` with a linear classifier and select the top ``label`` and its ``confidence`` per ``key``."""
    return f"""(
        SELECT {key}, first(entry ORDER BY score DESC, entry) AS label, 1 / sum(exp(score - best)) AS confidence
        FROM (
            SELECT {key}, entry, list_dot_product(vector, weights) + bias AS score,
                max(score) OVER (PARTITION BY {key}) AS best
            FROM {vectors}, {model(classifier)})
        GROUP BY ALL)"""


def entities(table: str, text: str, *passthrough_cols: str) -> str:
    """Select one row per entity found by the saved tagger, with its type, name and span."""
    word_labels = predictions(
        f"(SELECT entry AS word, weights AS vector FROM {model('static_32')})",
        "word",
        "entity_linear",
    )
    columns = ", ".join(["row_no", *passthrough_cols])
    return f"""(
        SELECT {columns}, label AS entity, string_agg(word, ' ' ORDER BY piece_no) AS name,
            min(begin_pos) AS begin_pos, max(end_pos) AS end_pos
        FROM (
            SELECT *, piece_no - row_number() OVER (PARTITION BY row_no, label ORDER BY piece_no) AS run
            FROM {match_spans(table, text, TOKEN, *passthrough_cols)} JOIN {word_labels} ON word = lower(piece)
            WHERE label <> 'O')
        GROUP BY {columns}, label, run)"""


REVIEW_VECTORS = mean_vectors(
    f"(SELECT review_id, unnest({words('content')}) AS word FROM (SELECT DISTINCT * FROM reviews))",
    "review_id",
    model("static_32"),
)
SCORED_REVIEWS = f"""(
    SELECT reviews.*, label AS sentiment, confidence, coalesce(n_known, 0) AS n_known
    FROM reviews LEFT JOIN {predictions(REVIEW_VECTORS, 'review_id, n_known', 'sentiment_linear')} USING (review_id))"""
RANKED_FOLLOWERS = f"""(
    SELECT context, next_token, count(*) AS n_occurrences,
        CAST(row_number() OVER (PARTITION BY context ORDER BY n_occurrences DESC, next_token) AS INT) AS follower_rank,
        n_occurrences / sum(n_occurrences) OVER (PARTITION BY context) AS probability
    FROM (
        SELECT unnest(['', last, before_last || ' ' || last]) AS context, next_token
        FROM (
            SELECT next_token, lag(next_token, 1) OVER text AS last, lag(next_token, 2) OVER text AS before_last
            FROM (
                SELECT row_no, unnest(words) AS next_token, generate_subscripts(words, 1) AS i
                FROM (SELECT row_no, {words('content')} AS words FROM {with_row_number('reviews')} WHERE lang = 'en'))
            WINDOW text AS (PARTITION BY row_no ORDER BY i)))
    WHERE context IS NOT NULL
    GROUP BY context, next_token)"""
TAGGED_CHUNKS = f"""(
    SELECT text_id, CAST(chunk_no - 1 AS INT) AS chunk_no, entity, min(begin_pos) AS first, max(end_pos) AS last,
        any_value(text)[first + 1 : last + 1] AS chunk,
        list(piece ORDER BY piece_no) AS tokens, list(begin_pos ORDER BY piece_no) AS begins
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY text_id ORDER BY piece_no) AS chunk_no
        FROM (
            SELECT *, entity_tags[piece_no + 1] AS tag, if(regexp_matches(tag, '(?s)^[BI]-.'), tag[3:], NULL) AS entity,
                entity IS NOT NULL AND (tag LIKE 'B-%'
                    OR entity IS DISTINCT FROM lag(entity) OVER (PARTITION BY text_id ORDER BY piece_no)) AS opens
            FROM {match_spans('tagged_texts', 'text', TOKEN, 'text_id', 'text', 'entity_tags')}))
    WHERE entity IS NOT NULL
    GROUP BY text_id, chunk_no, entity)"""
