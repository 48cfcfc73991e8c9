"""SQL expressions for strict numeric parsing.

A plain cast is too lenient for feature values: it accepts ``NaN``, ``inf``, ``1d``, ``0x1p3`` and control
characters as padding, and converts ``1e999`` to infinity.
"""

from __future__ import annotations

from collections.abc import Iterable

# Decimal or scientific notation with optional surrounding whitespace. In Java regexes, \s and \d are ASCII only.
# Possessive quantifiers prevent backtracking, so matching stays linear on malformed input.
_NUMBER = r"\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+"

# Distances and means below this threshold are treated as floating-point rounding error.
ZERO_TOLERANCE = 1e-9


def safe_to_cast(fields: Iterable[str]) -> str:
    """Check that fields contain only characters for which a plain cast accepts nothing but well-formed numbers."""
    return rf"concat({', '.join(fields)}) RLIKE r'\A[\d\s.eE+-]*+\z'"


def parse_number(field: str, is_safe: str = "FALSE") -> str:
    """Parse a field as a finite double, or null if it is invalid.

    The regex match costs as much as reading and casting the field, so it is skipped when ``is_safe`` is true.
    Pass a single ``safe_to_cast`` expression that covers the whole row.
    """
    value = rf"CASE WHEN {is_safe} OR {field} RLIKE r'\A{_NUMBER}\z' THEN try_cast({field} AS DOUBLE) END"
    # Infinity minus itself is NaN. Using the value twice in the condition also triggers Spark's subexpression
    # elimination, so it is evaluated only once.
    return f"CASE WHEN {value} - {value} = 0 THEN {value} END"


def parse_vector(text: str) -> str:
    """Parse comma-separated numbers as an array of finite doubles, or null if any field is invalid."""
    all_numeric = rf"{text} RLIKE r'\A{_NUMBER}(?:,{_NUMBER})*+\z'"
    values = f"CASE WHEN {all_numeric} THEN try_cast(split({text}, ',') AS ARRAY<DOUBLE>) END"
    return f"CASE WHEN greatest(array_max({values}), -array_min({values})) < double('inf') THEN {values} END"


def parse_count(field: str) -> str:
    """Parse ASCII digits with optional surrounding spaces as a positive 32-bit integer, or null if invalid."""
    return rf"CASE WHEN {field} RLIKE r'\A *+0*+[1-9]\d*+ *+\z' THEN try_cast({field} AS INT) END"


def is_missing(field: str) -> str:
    """Check whether a field is null, blank or ``NA``."""
    return rf"({field} IS NULL OR {field} RLIKE r'\A\s*+(?:NA)?+\s*+\z')"


def is_finite(value: str) -> str:
    """Check that a value is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return f"({value} IS NOT NULL AND abs({value}) < double('inf'))"


def snap_to_zero(value: str) -> str:
    """Replace a value with zero if its magnitude is below ``ZERO_TOLERANCE``."""
    return f"if(abs({value}) < {ZERO_TOLERANCE}D, 0D, {value})"
