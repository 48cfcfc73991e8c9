import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flockwise.llm import queries
from tests.comparing import assert_matches_sql, get_reference_sql
from tests.llm.corpora import replace_random_words, random_text

EXACT_REPORTS = (
    queries.repeated_passages,
    queries.exact_copies,
    queries.contamination,
    queries.near_copies,
)


@pytest.fixture(scope="module")
def borderline_data(tmp_path_factory) -> str:
    """Write a synthetic corpus with texts on both sides of each rule's boundary and return its directory."""
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "a b",
        "A\vB",
        "ab",
        "a\u00a0b",
        "É é",
        "é é",
        "😀 x",
        "😀x  ",
    ]
    texts += [
        f"{random_text(length, length)} end{i}" for length in (34, 35) for i in range(2)
    ]
    texts += [random_text(1, length) for length in (19, 20, 23)] + [
        "again " * 36,
        "twice " * 35,
    ]
    texts += [f"Short, ITEM! {random_text(length, length)}" for length in (38, 39)]
    texts += [
        random_text(2, 12),
        random_text(2, 13),
        random_text(2, 40),
        replace_random_words(random_text(2, 40), 0, 1),
    ]
    items = [
        (9, random_text(2, 20)),
        (10, random_text(2, 14)),
        (10, "short item"),
        (None, "é"),
        (11, None),
        (12, "?!"),
    ]

    data_dir = tmp_path_factory.mktemp("borderline")
    pq.write_table(
        pa.table({"doc_id": range(len(texts), 0, -1), "text": texts}),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table(list(map(list, zip(*items))), ["item_id", "text"]),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize("data", ["small_data", "borderline_data"])
@pytest.mark.parametrize("report", EXACT_REPORTS)
def test_report_matches_reference_sql(spark, request, report, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(report(spark, data_dir), get_reference_sql(report), data_dir)
