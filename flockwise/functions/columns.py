"""General helpers for building SQL expressions."""

from __future__ import annotations

import json
import math
from collections.abc import Container, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, since CSV headers can contain arbitrary characters."""
    return "`" + name.replace("`", "``") + "`"


def string(text: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float | None) -> str:
    """Return a full-precision SQL double literal, or a typed null for ``None``."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def timestamp(value: date) -> str:
    """Return a ``TIMESTAMP_NTZ`` literal. A date is interpreted as midnight."""
    return f"TIMESTAMP_NTZ '{value.isoformat()}'"


def literal(value: Any, data_type: str) -> str:
    """Build a constant of a nested type. Catalyst folds it into a single literal regardless of its size."""
    return f"from_json({string(json.dumps(value))}, {string(data_type)})"


def columns_except(df: DataFrame, excluded: Container[str]) -> list[str]:
    """Return the quoted names of all columns not in ``excluded``."""
    return [quote(name) for name in df.columns if name not in excluded]


def compute_once(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns while preventing their expensive expressions from being re-evaluated.

    Catalyst inlines a projected expression into every filter that references it, but not through a
    generator. Filters on other columns are still pushed down to the scan.
    """
    other_cols = columns_except(df, expressions)
    computed_df = df.selectExpr(
        *other_cols, *[f"{sql} AS {quote(name)}" for name, sql in expressions.items()]
    )
    return computed_df.selectExpr(
        *other_cols, f"inline(array(struct({', '.join(map(quote, expressions))})))"
    )


def unpivot_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot per-feature struct columns into rows with the other columns, ``feature`` and the struct fields."""
    # Avoid ``unpivot``: it takes field nullability from the first struct and reads nulls in the others as 0.
    structs = ", ".join(
        f"struct({string(name)} AS feature, {quote(name)}.*)" for name in features
    )
    return df.selectExpr(*columns_except(df, features), f"inline(array({structs}))")


def uniform(*keys: str | int) -> str:
    """Hash the keys to a deterministic uniform value in [0, 1), independent of row order, partitioning and retries."""
    digest = f"xxhash64({', '.join(f'bigint({key})' for key in keys)})"
    return f"(shiftrightunsigned({digest}, 11) * {double(2.0**-53)})"


def period_start(timestamp_expr: str, period: str = "month") -> str:
    """Truncate a timestamp to the first day of its month or quarter. No time zone is applied to ``TIMESTAMP_NTZ``."""
    return f"trunc(date({timestamp_expr}), {string(period)})"
