"""Loosely typed records for inputs whose schema varies between files.

A record consists of the string arrays ``names`` and ``cells``. ``is_text`` optionally flags cells that
the source file marks as text, so that "007" is not inferred as a number.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructType,
)

from lexloom.functions.arrays import unnest
from lexloom.functions.sql import let, literal, quoted

RECORD_COLUMNS = "names array<string>, cells array<string>, is_text array<boolean>"
MAX_COLUMNS = 16384

_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"

# Candidate types for schema inference, narrowest first, with the regex their values must match.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|Infinity)|NaN",
    "boolean": r"(?i)true|false",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d.*",
}


def parse_json_object(line: str, value_type: str = "string") -> str:
    """Return SQL that parses ``line`` into a map, or null unless it is exactly one complete JSON object.

    Spark's parser stops after the first value on a line. Wrapping the line in an array that must
    end with a sentinel also detects trailing content after the object.
    """
    wrapped = f"""concat('[', {line}, ',{{"end of line":0}}]')"""
    return let(
        "if(size(_parsed) = 2 AND map_contains_key(get(_parsed, 1), 'end of line'), get(_parsed, 0), NULL)",
        _parsed=f"from_json({wrapped}, 'array<map<string, {value_type}>>', {_STRICT_JSON})",
    )


def record_columns(df: DataFrame) -> list[str]:
    """Return SQL expressions that convert the rows of a typed DataFrame to loosely typed records."""
    return [
        f"array({', '.join(map(literal, df.columns))}) AS names",
        f"array({', '.join(f'CAST({quoted(name)} AS STRING)' for name in df.columns)}) AS cells",
        f"array({', '.join(str(sql_type == 'string') for _, sql_type in df.dtypes)}) AS is_text",
    ]


def infer_schema(records_df: DataFrame) -> StructType:
    """Infer a schema covering every column in the records, each with the narrowest type that fits all its values."""
    is_inferable = "is_text IS NOT TRUE OR cell IN ('NaN', 'Infinity', '-Infinity')"
    type_checks = [
        expr(
            f"""bool_and(if(cell IS NULL, NULL, ({is_inferable})
            AND cell RLIKE {literal(f'^(?:{pattern})$')} AND try_cast(cell AS {dtype}) IS NOT NULL)) AS {dtype}"""
        )
        for dtype, pattern in _TYPE_PATTERNS.items()
    ]
    columns = (
        unnest(
            records_df,
            [],
            "place",
            name="names",
            cell="cells",
            is_text="coalesce(is_text, array())",
        )
        .filter("name IS NOT NULL")
        .groupBy("name")
        .agg(expr("avg(place) AS place"), *type_checks)
        .orderBy("place", "name")
        .take(MAX_COLUMNS + 1)
    )
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"The files have more than {MAX_COLUMNS} different columns; give a schema"
        )
    ddl_fields = [
        f"{quoted(row.name)} {next((dtype for dtype in _TYPE_PATTERNS if row[dtype]), 'string')}"
        for row in columns
    ]
    return StructType.fromDDL(", ".join(ddl_fields)) if ddl_fields else StructType()


def as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def apply_schema(
    records_df: DataFrame,
    schema: StructType | str | None,
    leading_columns: Sequence[str] = (),
    trailing_columns: Sequence[str] = (),
    strict: str = "false",
) -> DataFrame:
    """Project the records onto ``schema``, matching columns by name. Missing or uncastable values become null.

    Where the SQL predicate ``strict`` is true, string columns accept only text cells and numeric columns reject them.
    """

    def build_field_expr(name: str, data_type: DataType) -> str:
        index_expr = f"CAST(array_position(names, {literal(name)}) AS INT) - 1"
        cast_expr = _cast(f"get(cells, {index_expr})", data_type)
        if not isinstance(data_type, (StringType, NumericType)):
            return cast_expr
        return f"if({strict} AND get(is_text, {index_expr}) != {isinstance(data_type, StringType)}, NULL, {cast_expr})"

    schema = infer_schema(records_df) if schema is None else as_struct(schema)
    columns = [
        f"{build_field_expr(field.name, field.dataType)} AS {quoted(field.name)}"
        for field in schema
    ]
    return records_df.selectExpr(
        *map(quoted, leading_columns), *columns, *map(quoted, trailing_columns)
    )


def cast_string_columns(df: DataFrame, schema: StructType | str | None) -> DataFrame:
    """Cast string columns to the types in ``schema``, or to inferred types. Uncastable values become null."""
    if schema is None and df.columns:
        schema = infer_schema(
            df.selectExpr(*record_columns(df)[:2], "array(false) AS is_text")
        )
    column_types = {
        field.name: field.dataType for field in as_struct(schema or StructType())
    }
    return df.selectExpr(
        *(
            f"{_cast(quoted(name), column_types.get(name, StringType()))} AS {quoted(name)}"
            for name in df.columns
        )
    )


def _cast(cell: str, data_type: DataType) -> str:
    if isinstance(data_type, (DoubleType, FloatType)):
        # A plain cast would also accept Java floating-point literals such as 3d, 1f and 0x1p3.
        cell = f"""regexp_substr({cell}, {literal(rf"^\s*(?:{_TYPE_PATTERNS['double']})\s*$")})"""
    return f"try_cast({cell} AS {data_type.simpleString()})"
