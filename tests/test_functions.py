"""Tests for the SQL expression builders and the nearest-center kernel."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from flockwise.functions import columns, geometry, numbers, vectors, words
from flockwise.session import local_table
from tests import brute_force
from tests.awkward_tables import INVALID_NUMBERS, VALID_NUMBERS


def evaluate(spark, expression, values, data_type="string"):
    df = local_table(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    parsed = evaluate(spark, numbers.parse_number("x"), VALID_NUMBERS + INVALID_NUMBERS)
    assert parsed == [float(text) for text in VALID_NUMBERS] + [None] * len(
        INVALID_NUMBERS
    )


def test_parse_vector_requires_all_elements_to_be_numeric(spark):
    long_line = ",".join(["1.5"] * 50_000)
    parsed = evaluate(
        spark,
        numbers.parse_vector("x"),
        ["1, 2e0 ,-.5", long_line, "1,", ",1", "", None, "1,-1e999"],
    )
    assert parsed == [[1.0, 2.0, -0.5], [1.5] * 50_000, None, None, None, None, None]


def test_parse_count_accepts_only_positive_32_bit_integers(spark):
    values = [
        " 5 ",
        "0" * 30 + "3",
        "2147483647",
        "2147483648",
        "0",
        "-4",
        "+4",
        "2.5",
        "6 7",
        "5\n",
        "５",
        "",
        None,
    ]
    assert (
        evaluate(spark, numbers.parse_count("x"), values)
        == [5, 3, 2147483647] + [None] * 10
    )


def test_is_missing_distinguishes_missing_from_malformed_values(spark):
    values = [None, "", " \t", " NA\n", "na", "NAN", "N A", "\u00a0"]
    assert evaluate(spark, numbers.is_missing("x"), values) == [True] * 4 + [False] * 4


def test_is_vector_requires_expected_dimension_and_finite_values(spark):
    candidates = [[1.0, -2.0], [1.0], [1.0, 2.0, 3.0], [1.0, None]]
    candidates += [[math.nan, 1.0], [-math.inf, 1.0], [math.inf, 1.0], None]
    is_valid = evaluate(spark, vectors.is_vector("x", 2), candidates, "array<double>")
    assert list(map(bool, is_valid)) == [True] + [False] * 7


def test_only_trailing_empty_tokens_are_dropped(spark):
    tokens = evaluate(
        spark,
        words.split_tokens("x"),
        ["a b", "a  b", " a", "a  ", "", "  ", "a\t", None],
    )
    assert tokens == [
        ["a", "b"],
        ["a", "", "b"],
        ["", "a"],
        ["a"],
        [""],
        None,
        ["a\t"],
        None,
    ]


def test_trailing_newline_does_not_add_empty_line(spark):
    lines = evaluate(
        spark, words.split_lines("x"), ["a\r\nb\rc\n", "a\n\n", "\r\n", "a", "", None]
    )
    assert lines == [["a", "b", "c"], ["a", ""], [""], ["a"], None, None]


def test_literals_and_identifiers_round_trip_through_sql(spark):
    doubles = [0.1, -1e-320, 1.7976931348623157e308, math.inf, None]
    text = "it's a \\n `b`.c"
    df = spark.range(1).toDF(text)
    row = df.selectExpr(
        *map(columns.double, doubles), columns.string(text), columns.quote(text)
    ).first()
    assert list(row) == [*doubles, text, 0]


@pytest.mark.parametrize("width", [1, 13, 64])
def test_sql_expression_and_kernel_return_identical_distances(spark, width):
    pairs = np.random.default_rng(width).normal(size=(50, 2, width))
    sql_distances = evaluate(
        spark,
        vectors.distance("x[0]", "x[1]", width),
        pairs.tolist(),
        "array<array<double>>",
    )
    assert sql_distances == geometry.distances(pairs[:, 0], pairs[:, 1]).tolist()


def grid_points(row_counts):
    return arrays(
        np.int64, st.tuples(row_counts, st.just(3)), elements=st.integers(-3, 3)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    grid_points(st.integers(0, 40)),
    grid_points(st.integers(1, 8)),
    st.sampled_from([1e-170, 1e-9, 0.1, 1 / 3, 1e9, 1e160]),
    st.sampled_from([0.0, 0.7, 1e8]),
)
def test_nearest_centers_match_brute_force_with_ties_and_extreme_scales(
    points, centers, scale, offset
):
    points = points * scale + offset
    centers = centers * scale + offset
    with np.errstate(over="ignore"):
        expected = brute_force.pairwise_distances(points, centers).argmin(axis=1)
    assert geometry.find_nearest_centers(points, centers).tolist() == expected.tolist()


@settings(deadline=None, database=None)
@given(
    grid_points(st.just(60)),
    grid_points(st.just(4)),
    grid_points(st.just(4)),
    st.sampled_from([0.0, 0.1, 0.5]),
)
def test_boundary_mask_includes_all_reassigned_points(
    points, centers, directions, step
):
    points, centers, new_centers = (
        points / 3,
        centers / 3,
        (centers + directions * step) / 3,
    )
    reassigned = geometry.find_nearest_centers(
        points, centers
    ) != geometry.find_nearest_centers(points, new_centers)
    assert geometry.boundary_point_mask(
        points, centers, geometry.distances(new_centers, centers)
    )[reassigned].all()


@pytest.mark.parametrize("k", [3, 700])
def test_labels_and_sums_match_brute_force_for_small_and_large_k(k):
    rng = np.random.default_rng(k)
    points = rng.random((2_000, 5))
    centers = rng.random((k, 5))
    labels = geometry.find_nearest_centers(points, centers)
    assert (
        labels.tolist()
        == brute_force.pairwise_distances(points, centers).argmin(axis=1).tolist()
    )
    expected = [points[labels == label].sum(axis=0) for label in range(k)]
    np.testing.assert_allclose(geometry.sums_by_label(labels, points, k), expected)


@pytest.mark.parametrize("ragged", [[[1.0], [1.0, 2.0, 3.0]], [[1.0, 2.0], None]])
def test_as_matrix_rejects_dimension_mismatch(ragged):
    with pytest.raises(ValueError, match="2 values"):
        geometry.as_matrix(pa.array(ragged), 2)
