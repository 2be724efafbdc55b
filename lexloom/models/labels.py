"""Helpers for selecting fully labelled training rows and collecting the label set, which must fit in memory."""

from pyspark.sql import DataFrame, Row

from lexloom.functions.sql import quoted

MAX_LABELS = 1000


class NoExamplesError(ValueError):
    def __init__(self) -> None:
        super().__init__("There are no labelled examples to learn from")


def collect_labels(labels_df: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per ``label``, sorted by label in code point order."""
    rows = labels_df.limit(MAX_LABELS + 1).collect()
    if len(rows) > MAX_LABELS:
        raise ValueError(f"A classifier can have at most {MAX_LABELS} labels")
    return sorted(rows, key=lambda row: row.label)


def filter_fully_tagged(df: DataFrame, *tag_cols: str) -> DataFrame:
    """Keep rows whose tag arrays have equal lengths and contain no nulls."""
    columns = list(map(quoted, tag_cols))
    return df.filter(
        " AND ".join(
            f"array_compact({tags}) = {tags} AND size({tags}) = size({columns[0]})"
            for tags in columns
        )
    )
