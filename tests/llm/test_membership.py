from collections import Counter

import pytest

from flockwise.llm import membership
from flockwise.session import local_table


@pytest.mark.parametrize(("capacity", "n_scans"), [(4, 2), (3, 1)])
def test_anti_join_scans_documents_once_when_ids_exceed_filter_capacity(
    spark, odd_docs, monkeypatch, capsys, capacity, n_scans
):
    monkeypatch.setattr(membership, "FILTER_CAPACITY", capacity)
    unmatched_df = membership.anti_join_ids(
        odd_docs, local_table(spark, [(10,), (10,), (100,), (None,)], "doc_id bigint")
    )
    assert unmatched_df.dtypes == odd_docs.dtypes
    expected = (row for row in odd_docs.collect() if row.doc_id not in (10, 100))
    assert Counter(map(repr, unmatched_df.collect())) == Counter(map(repr, expected))
    unmatched_df.select("text").explain()
    assert capsys.readouterr().out.count("FileScan") == n_scans
