"""SQL expressions over ``array<double>`` vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, explode

from flockwise.functions.columns import quote
from flockwise.functions.geometry import as_lists, as_matrix
from flockwise.functions.numbers import is_finite

# Unroll distance expressions up to this width, where the generated method is still small enough to JIT-compile.
_MAX_UNROLLED_WIDTH = 24


def is_vector(vector: str, width: int) -> str:
    """Check that an array has exactly ``width`` elements, all of them finite."""
    min_max_finite = (
        f"{is_finite(f'array_min({vector})')} AND {is_finite(f'array_max({vector})')}"
    )
    # ``array_contains`` returns null instead of false when the value is absent and the array contains a null.
    has_no_null = f"array_contains({vector}, double('inf')) IS NOT NULL"
    return f"(size({vector}) = {width:d} AND {min_max_finite} AND {has_no_null})"


def distance(left: str, right: str, dims: int, *, skip_missing: bool = False) -> str:
    """Build a Euclidean distance expression over the first ``dims`` dimensions.

    With ``skip_missing``, dimensions where ``left`` is not finite are ignored.
    """

    def diff_sql(a: str, b: str) -> str:
        return f"if({is_finite(a)}, {a} - {b}, 0D)" if skip_missing else f"{a} - {b}"

    if dims <= _MAX_UNROLLED_WIDTH:
        squares = [
            f"pow({diff_sql(f'{left}[{dim}]', f'{right}[{dim}]')}, 2D)"
            for dim in range(dims)
        ]
        return f"sqrt({' + '.join(squares)})"
    diffs = f"zip_with(slice({left}, 1, {dims}), slice({right}, 1, {dims}), (a, b) -> {diff_sql('a', 'b')})"
    return f"sqrt(aggregate({diffs}, 0D, (total, gap) -> total + gap * gap))"


def pack(values: Iterable[str]) -> str:
    """Combine expressions into a single array expression."""
    return f"array({', '.join(values)})"


def unpack(vector: str, names: Sequence[str]) -> list[str]:
    """Extract the elements of a vector as named columns."""
    return [f"{vector}[{dim}] AS {quote(name)}" for dim, name in enumerate(names)]


def with_labels(
    df: DataFrame,
    func: Callable[[np.ndarray], list[np.ndarray]],
    width: int,
    max_label: int,
) -> DataFrame:
    """Add a ``_labels`` array column by applying ``func`` to the ``features`` column.

    ``func`` takes one Arrow batch as a matrix and returns one vector of labels per element of the output array.
    Labels must be integers no greater than ``max_label``.
    """
    element_type, dtype = (
        ("tinyint", np.int8)
        if max_label <= np.iinfo(np.int8).max
        else ("int", np.int32)
    )

    def label_batch(vectors: pa.Array) -> pa.Array:
        labels = func(as_matrix(vectors, width))
        return as_lists(np.array(labels, dtype).T.ravel(), len(vectors), len(labels))

    labels = arrow_udf(label_batch, f"array<{element_type}>")("features")
    # Wrap the UDF in a generator so that Catalyst cannot duplicate the call in an inferred filter.
    return df.select("*", explode(array(labels)).alias("_labels"))
