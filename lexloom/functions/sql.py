"""Helpers for composing Spark SQL expressions as strings.

This library's array expressions nest several lambdas. They are more readable as SQL than as
``Column`` objects, and take one JVM call to build instead of hundreds.
"""

import json
from collections.abc import Iterable, Sequence


def literal(value: str) -> str:
    """Return ``value`` as an escaped SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    # Prevent Spark's variable substitution from replacing ${name} with a session config value.
    return "'" + escaped.replace("${", "$\\u007B") + "'"


def inline_table(rows: Iterable[Sequence], **column_types: str) -> str:
    """Build a query that returns a few ``rows`` of numbers, strings and lists, with the given column names and types."""
    records = json.dumps([dict(zip(column_types, row)) for row in rows])
    columns = ", ".join(
        f"{name}: {sql_type}" for name, sql_type in column_types.items()
    )
    return f"SELECT inline(from_json({literal(records)}, 'array<struct<{columns}>>'))"


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def let(body: str, **values: str) -> str:
    """Bind named values in ``body`` so each is evaluated once per row. A value may reference earlier ones.

    Spark inlines a column that is referenced only once, even into a lambda, where it is then
    re-evaluated for every element. Binding it here keeps the cost linear in the text length.
    """
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def utc_date(timestamp: str) -> str:
    """Return the UTC date of ``timestamp``, regardless of the session time zone."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"
