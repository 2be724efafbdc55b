"""Example queries for each text stage and row operation, run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lexloom import duckdb_sql as duck
from lexloom import tables
from lexloom.annotations import AnnotationFrame
from lexloom.models.lexicon import LEXICON, LemmaDictionary, StopWords
from lexloom.operators.base import Stage, annotate
from lexloom.operators.chunks import Chunk2Doc, NerConverter, TagAssembler
from lexloom.operators.documents import (
    DocumentAssembler,
    DocumentNormalizer,
    MultiDocumentAssembler,
    SentenceDetector,
)
from lexloom.operators.finishers import Finisher, explode_annotations
from lexloom.operators.tokens import (
    Lemmatizer,
    Normalizer,
    Stemmer,
    StopWordsCleaner,
    Tokenizer,
    group_by_document,
    tokenize_text,
)

MARKUP_PATTERNS = (
    r"(?is)<script.*?</script>",
    r"(?is)<style.*?</style>",
    r"(?s)<!--.*?-->",
    r"<[^>]*>",
    r"\s+",
)
PRICE_PATTERN = r"\$[0-9]+(?:\.[0-9]{2})?"
LINK_PATTERN = r"https?://[^\s<]+"


def review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each review to a document annotation, the starting point for all other stages."""
    documents_df = DocumentAssembler("content", "document").transform(
        tables.scan(spark, data_dir, "reviews")
    )
    return documents_df.selectExpr(
        "review_id", "size(document) AS n_documents", "get(document, 0) AS first"
    ).selectExpr(
        "review_id",
        "n_documents",
        "first.annotatorType AS annotator_type",
        "first.result",
        "first.begin AS begin_pos",
        "first.end AS end_pos",
    )


REVIEW_DOCUMENTS_SQL = f"""
    SELECT review_id, CAST(filled AS INT) AS n_documents, if(filled, 'document', NULL) AS annotator_type,
        if(filled, content, NULL) AS result, if(filled, 0, NULL) AS begin_pos,
        if(filled, CAST(length(content) - 1 AS INT), NULL) AS end_pos
    FROM (SELECT *, {duck.has_text('content')} AS filled FROM reviews)"""


def question_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each question and its context to two documents in a single stage."""
    assembler = MultiDocumentAssembler(["question", "context"], ["asked", "given"])
    return assembler.transform(tables.scan(spark, data_dir, "qa_pairs")).selectExpr(
        "qa_id",
        "get(asked, 0).result AS document_question",
        "get(asked, 0).end AS question_end",
        "get(given, 0).result AS document_context",
        "get(given, 0).end AS context_end",
    )


QUESTION_DOCUMENTS_SQL = f"""
    SELECT qa_id,
        if({duck.has_text('question')}, question, NULL) AS document_question,
        CAST(length(document_question) - 1 AS INT) AS question_end,
        if({duck.has_text('context')}, context, NULL) AS document_context,
        CAST(length(document_context) - 1 AS INT) AS context_end
    FROM qa_pairs"""


def review_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per review sentence, with its span."""
    stages = [
        DocumentAssembler("content", "document"),
        SentenceDetector("document", "sentence"),
    ]
    frame = annotate(tables.load(spark, data_dir, "reviews"), stages)
    return explode_annotations(frame, "sentence", ["review_id"]).selectExpr(
        "review_id",
        "position AS sentence_no",
        "result AS sentence",
        "begin_pos",
        "end_pos",
    )


REVIEW_SENTENCES_SQL = f"""
    SELECT review_id, piece_no AS sentence_no, piece AS sentence, begin_pos, end_pos
    FROM {duck.match_spans('reviews', 'content', duck.SENTENCE, 'review_id')}"""


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per review token, with its sentence index and its span in the review."""
    frame = tokenize_text(
        tables.load(spark, data_dir, "reviews"), "content", by_sentence=True
    )
    return explode_annotations(frame, "token", ["review_id"]).selectExpr(
        "review_id",
        "position AS token_no",
        "sentence AS sentence_no",
        "result AS token",
        "begin_pos",
        "end_pos",
    )


REVIEW_TOKENS_SQL = f"""
    SELECT t.review_id, t.piece_no AS token_no, s.sentence_no, t.piece AS token, t.begin_pos, t.end_pos
    FROM {duck.match_spans('reviews', 'content', duck.TOKEN, 'review_id')} t
    ASOF JOIN (SELECT DISTINCT * FROM ({REVIEW_SENTENCES_SQL})) s
        ON t.review_id = s.review_id AND t.begin_pos >= s.begin_pos"""


def _tokenize_reviews(
    spark: SparkSession, data_dir: str, *stages: Stage
) -> AnnotationFrame:
    return tokenize_text(tables.load(spark, data_dir, "reviews"), "content", *stages)


def normalized_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's lowercased tokens, plus its tokens stripped to alphanumerics with their source offsets."""
    frame = _tokenize_reviews(
        spark,
        data_dir,
        Normalizer("token", "lowered"),
        Normalizer(
            "token", "cleaned", lowercase=False, cleanup_patterns=[r"[^\p{L}\p{N}]"]
        ),
    )
    cleaned = frame.layer("cleaned")
    return frame.select(
        "review_id",
        default_tokens=frame.layer("lowered").result,
        clean_tokens=cleaned.result,
        clean_begins=cleaned.begin,
    )


NORMALIZED_TOKENS_SQL = rf"""
    SELECT review_id, {duck.words('content')} AS default_tokens,
        coalesce(clean_tokens, []) AS clean_tokens, coalesce(clean_begins, []) AS clean_begins
    FROM reviews LEFT JOIN (
        SELECT review_id, list(clean ORDER BY piece_no) AS clean_tokens,
            list(begin_pos ORDER BY piece_no) AS clean_begins
        FROM (
            SELECT *, regexp_replace(piece, '[^\p{{L}}\p{{N}}]', '', 'g') AS clean
            FROM {duck.match_spans('(SELECT DISTINCT * FROM reviews)', 'content', duck.TOKEN, 'review_id')})
        WHERE clean <> '' GROUP BY review_id) USING (review_id)"""


def tokens_without_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's tokens without English stop words, in case-insensitive and case-sensitive variants."""
    stop_words = tables.open_model_store(spark, data_dir).load(StopWords, LEXICON)
    frame = _tokenize_reviews(
        spark,
        data_dir,
        StopWordsCleaner("token", "kept_tokens", stop_words),
        StopWordsCleaner(
            "token", "kept_case_sensitive", stop_words, case_sensitive=True
        ),
        Finisher(["kept_tokens", "kept_case_sensitive"], output_as_array=True),
    )
    return frame.select("review_id", "kept_tokens", "kept_case_sensitive")


TOKENS_WITHOUT_STOP_WORDS_SQL = f"""
    SELECT review_id,
        [t FOR t IN {duck.tokens('content')} IF NOT list_contains(stop_words, lower(t))] AS kept_tokens,
        [t FOR t IN {duck.tokens('content')} IF NOT list_contains(stop_forms, t)] AS kept_case_sensitive
    FROM reviews, {duck.STOP_LISTS}"""


def review_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's stemmed tokens."""
    frame = _tokenize_reviews(
        spark,
        data_dir,
        Stemmer("token", "stems"),
        Finisher("stems", output_as_array=True),
    )
    return frame.select("review_id", "stems")


def review_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's lemmatized tokens and the number of dictionary matches."""
    dictionary = tables.open_model_store(spark, data_dir).load(LemmaDictionary, LEXICON)
    frame = _tokenize_reviews(spark, data_dir, Lemmatizer("token", "lemma", dictionary))
    lemmas = frame.layer("lemma")
    return frame.select(
        "review_id",
        lemmas=lemmas.result,
        n_matched=f"size(array_remove({lemmas.metadata['matched']}, false))",
    )


REVIEW_LEMMAS_SQL = f"""
    SELECT review_id, coalesce(lemmas, []) AS lemmas, CAST(coalesce(n_matched, 0) AS INT) AS n_matched
    FROM reviews LEFT JOIN (
        SELECT review_id, list(coalesce(lemma, piece) ORDER BY piece_no) AS lemmas, count(lemma) AS n_matched
        FROM {duck.match_spans('(SELECT DISTINCT * FROM reviews)', 'content', duck.TOKEN, 'review_id')}
        LEFT JOIN {duck.LEMMAS} ON word = lower(piece)
        GROUP BY review_id) USING (review_id)"""


def pages_without_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's text and token count after removing scripts, styles, comments and tags."""
    stages = [
        DocumentAssembler("html", "document"),
        DocumentNormalizer("document", "clean", patterns=MARKUP_PATTERNS),
        Tokenizer("clean", "token"),
    ]
    frame = annotate(tables.load(spark, data_dir, "pages"), stages)
    return frame.select(
        "page_id",
        clean_text=f"get({frame.layer('clean').result}, 0)",
        n_tokens=f"size({frame.layer('token').result})",
    )


PAGES_WITHOUT_MARKUP_SQL = f"""
    SELECT page_id, clean_text, CAST(len({duck.tokens('clean_text')}) AS INT) AS n_tokens
    FROM (
        SELECT page_id, nullif(trim(html
            .regexp_replace('(?is)<script.*?</script>', ' ', 'g')
            .regexp_replace('(?is)<style.*?</style>', ' ', 'g')
            .regexp_replace('(?s)<!--.*?-->', ' ', 'g')
            .regexp_replace('<[^>]*>', ' ', 'g')
            .regexp_replace('{duck.SPACE}+', ' ', 'g'), ' '), '') AS clean_text
        FROM pages)"""


def prices_and_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per price (pattern 0) or link (pattern 1) extracted from a review."""
    stages = [
        DocumentAssembler("content", "document"),
        DocumentNormalizer(
            "document",
            "found",
            action="extract",
            patterns=[PRICE_PATTERN, LINK_PATTERN],
        ),
    ]
    frame = annotate(tables.load(spark, data_dir, "reviews"), stages)
    return explode_annotations(frame, "found", ["review_id"]).selectExpr(
        "review_id", "pattern AS pattern_no", "match AS match_no", "result", "begin_pos"
    )


PRICES_AND_LINKS_SQL = " UNION ALL ".join(
    f"""
    SELECT review_id, {pattern_idx} AS pattern_no, CAST(n - 1 AS INT) AS match_no, result,
        CAST(sum(length(stretch)) OVER (PARTITION BY row_no ORDER BY n) - length(result) AS INT) AS begin_pos
    FROM (
        SELECT row_no, review_id, unnest(regexp_extract_all(content, '{pattern}')) AS result,
            unnest(regexp_extract_all(content, '(?s).*?{pattern}')) AS stretch,
            generate_subscripts(regexp_extract_all(content, '{pattern}'), 1) AS n
        FROM {duck.with_row_number('reviews')})"""
    for pattern_idx, pattern in enumerate(
        [PRICE_PATTERN, r"https?://[^ \t\n\x0B\f\r<]+"]
    )
)


def finished_sentences_and_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's sentences and tokens in the ``Finisher`` string and array output formats."""
    frame = tokenize_text(
        tables.load(spark, data_dir, "reviews"),
        "content",
        Finisher(
            "token",
            "token_array",
            output_as_array=True,
            include_metadata=True,
            clean_annotations=False,
        ),
        Finisher(["sentence", "token"]),
        by_sentence=True,
    )
    return frame.select(
        "review_id",
        "sentence",
        "token",
        "token_array",
        token_sentences=frame.column("token_array_metadata"),
    )


FINISHED_SENTENCES_AND_TOKENS_SQL = f"""
    SELECT review_id, {duck.joined(duck.sentences('content'))} AS sentence,
        {duck.joined(duck.tokens('content'))} AS token, {duck.tokens('content')} AS token_array,
        flatten([[CAST(i - 1 AS INT) FOR t IN {duck.tokens('s')}] FOR s, i IN {duck.sentences('content')}])
            AS token_sentences
    FROM reviews"""


def _hand_tagged_entities(
    spark: SparkSession, data_dir: str, *stages: Stage
) -> AnnotationFrame:
    return tokenize_text(
        tables.load(spark, data_dir, "tagged_texts"),
        "text",
        TagAssembler(["token", "entity_tags"], "tag"),
        NerConverter(["document", "token", "tag"], "entities"),
        *stages,
    )


def tagged_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hand-tagged entity, with its type and span."""
    return explode_annotations(
        _hand_tagged_entities(spark, data_dir), "entities", ["text_id"]
    ).selectExpr(
        "text_id",
        "position AS chunk_no",
        "entity",
        "result AS chunk",
        "begin_pos",
        "end_pos",
    )


TAGGED_ENTITIES_SQL = f"""
    SELECT text_id, chunk_no, entity, chunk, first AS begin_pos, last AS end_pos FROM {duck.TAGGED_CHUNKS}"""


def entity_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hand-tagged entity, converted to a document and re-tokenized for a second pass."""
    frame = _hand_tagged_entities(
        spark,
        data_dir,
        Chunk2Doc("entities", "inner"),
        Tokenizer("inner", "inner_token"),
    )
    documents = frame.layer("inner")
    tokens = frame.layer("inner_token")
    grouped_cols = {
        "chunk_tokens": group_by_document(documents, tokens, tokens.result),
        "token_begins": group_by_document(documents, tokens, tokens.begin),
    }
    return explode_annotations(frame, "inner", ["text_id"], **grouped_cols).selectExpr(
        "text_id",
        "position AS chunk_no",
        "annotator_type",
        "result AS chunk_doc",
        *grouped_cols,
    )


ENTITY_DOCUMENTS_SQL = f"""
    SELECT text_id, chunk_no, 'document' AS annotator_type, chunk AS chunk_doc,
        tokens AS chunk_tokens, begins AS token_begins
    FROM {duck.TAGGED_CHUNKS}"""


TOKEN_LABEL_PAIRS_SQL = f"""
    SELECT text_id, CAST(i AS INT) AS pos, token, label
    FROM (
        SELECT text_id, unnest(tokens) AS token, unnest(fine_tags) AS label,
            unnest(range(greatest(len(tokens), len(fine_tags)))) AS i
        FROM (SELECT *, {duck.tokens('text')} AS tokens FROM tagged_texts))"""


REVIEW_PREVIEWS_SQL = f"""
    SELECT side, place, review_id, content, if(side = 'output', {duck.joined(duck.tokens('content'))}, NULL) AS tokens
    FROM (SELECT CAST(row_number() OVER (ORDER BY review_id) AS INT) AS place, * FROM reviews)
    JOIN (VALUES ('input', 10), ('output', 8)) AS sides (side, n_rows) ON place <= n_rows"""
