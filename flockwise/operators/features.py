"""Convert raw string columns to points: select, parse and validate the features, and assemble them into vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flockwise.functions.columns import (
    columns_except,
    compute_once,
    quote,
    unpivot_features,
    string,
)
from flockwise.functions.numbers import (
    is_finite,
    is_missing,
    parse_number,
    parse_vector,
    safe_to_cast,
)
from flockwise.functions.vectors import pack


def select_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` then ``features``, matching names case-insensitively. A missing column raises ``ValueError``."""
    available = {column.lower(): column for column in df.columns}
    required = [*keep, *features]
    if missing := [name for name in required if name.lower() not in available]:
        raise ValueError(f"the input has no column {', '.join(missing)}")
    return df.selectExpr(
        *[f"{quote(available[name.lower()])} AS {quote(name)}" for name in required]
    )


def parse_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Parse the feature columns as doubles. Values that are not finite numbers become null."""
    return _parse_into(df, features, features)


def _parse_into(
    df: DataFrame, features: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    flagged_df = df.selectExpr("*", f"{safe_to_cast(map(quote, features))} AS _is_safe")
    exprs = {
        target: parse_number(quote(name), "_is_safe")
        for name, target in zip(features, targets, strict=True)
    }
    return compute_once(flagged_df, exprs).drop("_is_safe")


def _first_invalid_feature(features: Sequence[str]) -> str:
    return f"CASE {' '.join(f'WHEN {quote(name)} IS NULL THEN {string(name)}' for name in features)} END"


def cast_features(
    df: DataFrame, features: Sequence[str], *, strict: bool = False
) -> DataFrame:
    """Parse the features, adding each row's invalid value count (``n_bad``) and first invalid column (``first_bad``).

    With ``strict``, an invalid value raises ``ValueError`` with the name of its column.
    """
    n_bad = " + ".join(f"int({quote(name)} IS NULL)" for name in features)
    parsed_df = parse_features(df, features).selectExpr(
        "*", f"{n_bad} AS n_bad", f"{_first_invalid_feature(features)} AS first_bad"
    )
    if strict and (
        invalid_row := parsed_df.filter("n_bad > 0").select("first_bad").first()
    ):
        raise ValueError(
            f"column {invalid_row.first_bad} holds a cell that is not a finite number"
        )
    return parsed_df


def validate_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Parse the features, recording ``first_bad`` and the raw ``cells`` of invalid rows so they can be quarantined."""
    parsed_df = parse_features(
        df.selectExpr("*", f"{pack(map(quote, features))} AS _cells"), features
    )
    return parsed_df.selectExpr(
        *columns_except(parsed_df, ["_cells"]),
        f"{_first_invalid_feature(features)} AS first_bad",
        f"if({_first_invalid_feature(features)} IS NULL, NULL, _cells) AS cells",
    )


def filter_valid_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Parse the features as doubles and drop rows with any invalid feature."""
    return parse_features(df, features).dropna(subset=list(map(quote, features)))


def all_finite(features: Sequence[str]) -> str:
    """Build a SQL predicate that checks that all parsed feature columns are finite."""
    return f"({' AND '.join(is_finite(quote(name)) for name in features)})"


def assemble(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the feature columns into the vector column ``features``."""
    vector = pack(f"double({quote(name)})" for name in features)
    return df.selectExpr(*columns_except(df, features), f"{vector} AS features")


def finite_points(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble points from a batch or streaming DataFrame of doubles, keeping rows whose features are all finite."""
    return assemble(df.filter(all_finite(features)), features)


def assemble_lines(lines: DataFrame) -> DataFrame:
    """Parse the comma-separated ``line`` into a ``features`` vector of any length, or null if any value is invalid."""
    return compute_once(lines, {"features": parse_vector("line")})


def quality_report(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Profile each raw feature column: counts of numeric, missing and malformed values, plus min, max and mean."""
    parsed_cols = [f"_number{index}" for index in range(len(features))]

    def build_profile_expr(raw_col: str, parsed_col: str) -> str:
        n_missing = f"count_if({parsed_col} IS NULL AND {is_missing(raw_col)})"
        return f"""struct(
            count(*) AS n_rows, count({parsed_col}) AS n_number, {n_missing} AS n_missing,
            count(*) - count({parsed_col}) - {n_missing} AS n_malformed,
            min({parsed_col}) AS min_value, max({parsed_col}) AS max_value, avg({parsed_col}) AS mean_value) AS {raw_col}"""

    profiles = _parse_into(df, features, parsed_cols).selectExpr(
        *map(build_profile_expr, map(quote, features), parsed_cols)
    )
    return unpivot_features(profiles, features)
