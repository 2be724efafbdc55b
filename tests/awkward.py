"""Synthetic edge-case test data."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    " ",
    "x",
    ".",
    "@",
    "the The THE",
    "  Outer spaces stay.  ",
    "No end",
    "Dr. Who met Mr. X at Acme Inc. in the U.K. today. (Dr. No) left! Really?! e.g. this. dr. small",
    "Ends with Inc.",
    "Inc. \nNext line",
    "Wait... what?\r\nNew line.\rLone return.\x0bVertical tab.\x0cForm feed",
    "a.b-c'd e--f g.-h 3.14 it's 'quoted' -dash- end-",
    "Emoji 😀👍 and 𝐀𝐁 count once. 箱 小 灯。 Лампа тут.",
    "café naïve ́alone ÉCOLE Straße",
    'He said "hi", \\ then | left; a\\"b\\',
    '"',
    "#not a comment, =1+1 <b>&amp;</b> _x000D_ ${spark.app.name}",
    "Pay $5, $12.50 or $3.5 at http://a.example/$7<br> or https://b.example\x0bnow",
    "good good excellent. Lebovia Inc.\nLebovia Rohovik bad",
    "one\n\n\ntwo \n three",
    "Loose . ends Inc.  \n ! e.g. ?x ... Dr. ",
    "-".join(["ab"] * 3000),
    "The lamp in Rohovik is really good. " * 400,
]

_TEXT_COLUMNS = {
    "reviews": ["title", "content"],
    "documents": ["text"],
    "pages": ["html"],
    "statements": ["text"],
    "prompts": ["text"],
    "tagged_texts": ["text"],
    "qa_pairs": ["context", "question"],
    "mixed_rows": ["text_column1", "text_column2"],
}
_EDGE_CASE_TAGS = [
    None,
    [],
    ["I-PER", "I-PER", "I-LOC", "B-LOC", "B-LOC", None, "I-LOC", "B-", "X", "I-A-B"],
    ["B-ORG"] * 900,
]
_EDGE_CASE_VECTORS = [
    None,
    [],
    [1.0] * 63,
    [None] * 64,
    [float("nan")] * 64,
    [float("inf")] + [0.0] * 63,
    [1e30] * 64,
]
_EDGE_CASE_LINES = [
    "[1]",
    "null",
    '"text"',
    "{}",
    '{"id": "1"} x',
    '{"id": "1"}{"id": "2"}',
    "{'id': '1'}",
    " \t",
    '{"id": "7"',
]


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    """Copy the tables in ``source_dir`` to ``target_dir``, appending edge-case rows."""
    for path in Path(source_dir).glob("*.parquet"):
        table, name = pq.read_table(path), path.stem
        key_col, base_row = table.column_names[0], table.slice(0, 1).to_pylist()[0]
        overrides = []
        if name in _TEXT_COLUMNS:
            overrides = [
                {
                    column: EDGE_CASE_TEXTS[(i + 5 * shift) % len(EDGE_CASE_TEXTS)]
                    for shift, column in enumerate(_TEXT_COLUMNS[name])
                }
                for i in range(len(EDGE_CASE_TEXTS))
            ]
        if name == "tagged_texts":
            overrides = [
                override | {"entity_tags": tags, "fine_tags": tags}
                for override in overrides
                for tags in _EDGE_CASE_TAGS
            ]
        if name in ("reviews", "documents"):
            overrides = [
                override | {"lang": lang}
                for override in overrides
                for lang in ("en", None, "unknown")
            ]
        if name == "embeddings":
            overrides = [{"embedding": vector} for vector in _EDGE_CASE_VECTORS]
        rows = [
            base_row | override | {key_col: -i}
            for i, override in enumerate(overrides, start=1)
        ]
        if name == "wiki_lines":
            rows = [
                {"shard_path": "a b+c/wiki_9", "line_no": n, "raw_line": line}
                for n, line in enumerate(_EDGE_CASE_LINES, 1)
            ]
        if name == "reviews":
            rows += (
                rows[:40]
                + [
                    base_row
                    | {
                        key_col: -1000,
                        "product_id": None,
                        "created_at": None,
                        "polarity": None,
                    }
                ]
                * 50
            )
        if name == "stage_log":
            rows = [
                dict.fromkeys(base_row)
                | {"run_tag": "empty", "job_id": 0, "stage_id": 0}
            ] * 2
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            target_dir / path.name,
        )
