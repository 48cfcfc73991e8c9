"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document. Each Parquet row is a *segment* holding the positional postings lists for a few
megabytes of whole documents. Postings for even the most frequent terms are spread across segments, and neither
building nor searching segments requires a shuffle. Terms are runs of digits, letters a-z (A-Z is lowercased) and
non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from flockwise.llm.arrays import (
    binary_column,
    flat_bytes,
    lengths_to_offsets,
    parent_indices,
    chunk_by_size,
    ranges,
)
from flockwise.llm.corpus import (
    Columns,
    iter_rows,
    map_batches,
    map_slices,
    deduplicate_by_id,
    broadcast_by_value,
    select_texts,
)
from flockwise.llm.scratch import LARGE_ROW_WRITE_OPTIONS, materialize
from flockwise.llm.words import ALPHANUMERIC, Words, sequence_hashes
from flockwise.session import collect_bounded

SEGMENT_BYTES = 4 << 20
QUERY_BLOCK_BYTES = 8 << 20

_SEGMENTS = "doc_ids array<bigint>, doc_words array<bigint>, terms binary, term_bytes binary, frequencies binary, gaps binary"
_MATCHES = "doc_id bigint, query_id string, start bigint, end bigint"
_QUERY_ROW_BYTES = 32
_CANDIDATE_BATCH_SIZE = 1 << 20


def build_index(
    docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index every word of every document, write the index to a new ``path`` and return it.

    Null text has no words. Rows with a null ID are dropped, and duplicate IDs are deduplicated by keeping the
    maximum text value. Other columns are ignored, and empty input produces an index with no segments.
    """
    return materialize(
        map_slices(
            deduplicate_by_id(select_texts(docs)),
            _build_segment,
            _SEGMENTS,
            segment_bytes,
        ),
        path,
        **LARGE_ROW_WRITE_OPTIONS,
    )


def open_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an index written by ``build_index``."""
    return spark.read.schema(_SEGMENTS).parquet(path)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``n_words`` for each indexed document without reading any postings."""
    return index.select(inline(arrays_zip("doc_ids", "doc_words"))).toDF(
        "doc_id", "n_words"
    )


def find_phrases(
    index: DataFrame,
    queries: DataFrame,
    slop: int = 0,
    window_words: int | None = None,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``query_id``, ``start`` and ``end`` for each match of ``queries`` (``query_id``, ``text``).

    A phrase matches at a position if its words appear in order, with at most ``slop`` intervening words in total.
    Positions are zero-based word offsets within the document; ``end`` is exclusive and the earliest possible. Each
    query is one phrase unless ``window_words`` is set, in which case each sliding window of that many words is a
    phrase; a shorter query is still one phrase. A query with no words matches nothing.

    Queries are sized up front and broadcast in blocks of about ``block_bytes`` of text. The index is scanned once
    per block.
    """
    if slop < 0 or window_words is not None and window_words < 1:
        raise ValueError(
            "slop must not be negative, and window_words must be at least 1"
        )

    def search_block(block: pa.Table) -> DataFrame:
        phrases = broadcast_by_value(
            index.sparkSession, _Phrases.of(block, window_words)
        )
        return map_batches(
            index, lambda batches: _search(batches, phrases.value, slop), _MATCHES
        )

    queries = queries.select(
        col("query_id").cast("string"), coalesce("text", lit("")).alias("text")
    )
    return reduce(
        DataFrame.union, map(search_block, _iter_query_blocks(queries, block_bytes))
    )


def _iter_query_blocks(queries: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Hash queries into small buckets, compute bucket sizes, and collect them in blocks of about ``block_bytes``."""
    size = F.sum(
        octet_length(concat_ws("", "query_id", "text")) + _QUERY_ROW_BYTES
    ).alias("size")
    n_buckets = 1 + 16 * (queries.agg(size).first()[0] or 0) // block_bytes
    queries = queries.withColumn(
        "bucket", pmod(xxhash64("query_id", "text"), lit(n_buckets))
    ).distinct()
    stats = collect_bounded(queries.groupBy("bucket").agg(size), "query buckets")
    sizes = np.zeros(n_buckets, int)
    sizes[stats["bucket"].to_numpy()] = stats["size"].to_numpy()
    for buckets in chunk_by_size(sizes, block_bytes):
        yield collect_bounded(
            queries.filter(col("bucket").between(buckets.start, buckets.stop - 1)),
            "queries",
        )


def _pack(values: np.ndarray) -> bytes:
    """Compress 32-bit integers as separate byte planes, so the mostly zero high bytes take almost no space."""
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.stack(list(planes), axis=1).ravel().view("<u4")


def _build_segment(batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"], ALPHANUMERIC, fold_case=True)
    term_ids, terms = words.numbered()
    frequencies = np.bincount(term_ids)
    positions = (
        np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))) & 0xFFFFFFFF
    )
    gaps = np.diff(positions, prepend=0)
    postings_starts = lengths_to_offsets(frequencies)[:-1]
    gaps[postings_starts] = positions[postings_starts]
    term_data, term_offsets = flat_bytes(terms)
    packed = (
        zstandard.compress(term_data, 1),
        _pack(np.diff(term_offsets)),
        _pack(frequencies),
        _pack(gaps),
    )
    return [[value] for value in (batch["doc_id"].to_numpy(), words.counts, *packed)]


@dataclass(frozen=True)
class _Phrases:
    """Tokenized query phrases in columnar form.

    Phrase ``i`` is ``words[starts[i]:][:lengths[i]]`` of query ``queries[i]``. ``words`` holds indices into ``terms``.
    """

    query_ids: pa.Array
    terms: pa.Array
    words: np.ndarray
    queries: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window_words: int | None) -> _Phrases:
        words = Words.of(block["text"].combine_chunks(), ALPHANUMERIC, fold_case=True)
        lengths = words.counts.clip(max=window_words)
        n_phrases = np.where(lengths > 0, words.counts - lengths + 1, 0)
        query_idx = parent_indices(n_phrases)
        starts = ranges(words.offsets[:-1], n_phrases)
        dedup_keys = (
            sequence_hashes(words.hashes(), starts, lengths[query_idx]).view(np.int64)
            + query_idx
        )
        _, unique_idx = np.unique(dedup_keys, return_index=True)
        term_ids, terms = words.numbered()
        columns = (
            column[unique_idx].astype(np.int32)
            for column in (query_idx, starts, lengths[query_idx])
        )
        return cls(block["query_id"].combine_chunks(), terms, term_ids, *columns)


class _Postings:
    """A segment's postings lists for the given terms, stored as one sorted array of ``term_id << 32 | position``."""

    def __init__(self, segment: dict, terms: pa.Array) -> None:
        segment_terms = binary_column(
            zstandard.decompress(segment["terms"]),
            lengths_to_offsets(_unpack(segment["term_bytes"])),
        )
        segment_term_ids = (
            pc.index_in(terms, segment_terms).fill_null(len(segment_terms)).to_numpy()
        )
        segment_freqs = np.append(_unpack(segment["frequencies"]), 0)
        self.frequencies = segment_freqs[segment_term_ids]
        self._offsets = lengths_to_offsets(self.frequencies)
        prefix_sums = lengths_to_offsets(
            _unpack(segment["gaps"])[
                ranges(
                    lengths_to_offsets(segment_freqs)[segment_term_ids],
                    self.frequencies,
                )
            ]
        )
        bases = (np.arange(len(terms)) << 32) - prefix_sums[self._offsets[:-1]]
        self._keys = np.append(
            prefix_sums[1:] + np.repeat(bases, self.frequencies), len(terms) << 32
        )

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated postings lists of the given terms."""
        return (
            self._keys[ranges(self._offsets[term_ids], self.frequencies[term_ids])]
            & 0xFFFFFFFF
        )

    def next_position(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position, or an out-of-range value if none."""
        bases = term_ids.astype(np.int64) << 32
        return (
            self._keys[np.searchsorted(self._keys, bases + positions.clip(max=1 << 32))]
            - bases
        )


def _search(
    batches: Iterator[pa.RecordBatch], phrases: _Phrases, slop: int
) -> Iterator[Columns]:
    for segment in iter_rows(batches):
        postings = _Postings(segment, phrases.terms)
        doc_offsets = lengths_to_offsets(segment["doc_words"])
        missing_cumsum = lengths_to_offsets(postings.frequencies[phrases.words] == 0)
        candidates = np.flatnonzero(
            missing_cumsum[phrases.starts + phrases.lengths]
            == missing_cumsum[phrases.starts]
        )
        for length in np.unique(phrases.lengths[candidates]).tolist():
            same_length = candidates[phrases.lengths[candidates] == length]
            for chunk in np.array_split(
                same_length, 1 + len(same_length) * length // _CANDIDATE_BATCH_SIZE
            ):
                term_ids = phrases.words[
                    phrases.starts[chunk, None] + np.arange(length)
                ]
                for rows, starts, ends in _intersect(postings, term_ids, slop):
                    doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
                    in_doc = ends <= doc_offsets[doc_idx + 1]
                    doc_idx = doc_idx[in_doc]
                    query_ids = phrases.query_ids.take(
                        phrases.queries[chunk[rows[in_doc]]]
                    )
                    starts = starts[in_doc] - doc_offsets[doc_idx]
                    ends = ends[in_doc] - doc_offsets[doc_idx]
                    yield np.take(segment["doc_ids"], doc_idx), query_ids, starts, ends


def _intersect(
    postings: _Postings, term_ids: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices, starts and ends of matches, where each row of ``term_ids`` is one phrase.

    Candidate starts are the positions of a phrase's rarest term minus its offset in the phrase. The remaining
    postings lists are checked rarest first, pruning candidates with no occurrence within ``slop`` of the expected
    position.
    """
    by_rarity = np.argsort(postings.frequencies[term_ids], axis=1)
    rarest_terms = term_ids[np.arange(len(term_ids)), by_rarity[:, 0]]
    for chunk in chunk_by_size(
        postings.frequencies[rarest_terms] * (slop + 1), _CANDIDATE_BATCH_SIZE
    ):
        rows = chunk.start + parent_indices(postings.frequencies[rarest_terms[chunk]])
        starts = (postings.positions(rarest_terms[chunk]) - by_rarity[rows, 0])[
            :, None
        ] - np.arange(slop + 1)
        rows, starts = np.divmod(
            np.unique((rows[:, None] << 32 | starts)[starts >= 0]), 1 << 32
        )
        for offsets in by_rarity.T[1:]:
            expected = starts + offsets[rows]
            distances = (
                postings.next_position(term_ids[rows, offsets[rows]], expected)
                - expected
            )
            within_slop = distances <= np.where(offsets[rows] > 0, slop, 0)
            rows = rows[within_slop]
            starts = starts[within_slop]
        if slop:
            yield _filter_ordered_matches(postings, term_ids, rows, starts, slop)
        else:
            yield rows, starts, starts + term_ids.shape[1]


def _filter_ordered_matches(
    postings: _Postings,
    term_ids: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, ...]:
    """Keep candidates whose terms appear in order within ``slop``, greedily taking each term's earliest occurrence."""
    ends = starts
    for column in term_ids.T:
        ends = postings.next_position(column[rows], ends) + 1
    valid = (postings.next_position(term_ids[rows, 0], starts) == starts) & (
        ends - starts <= term_ids.shape[1] + slop
    )
    return rows[valid], starts[valid], ends[valid]
