import pyarrow as pa

from flockwise.llm import segment_index
from flockwise.llm.shingle_sets import Partitioning, ShingleSets
from flockwise.session import local_table, sql_setting
from tests.llm.corpora import documents, replace_random_words, random_text


def test_candidate_ids_are_unchanged_with_multiple_buckets_per_task(spark, monkeypatch):
    texts = [
        replace_random_words(random_text(seed // 2, 200), seed, 1) for seed in range(20)
    ]
    texts += [random_text(seed, 200) for seed in range(100, 160)]
    partitioning = Partitioning(0.85)
    sizes = ShingleSets.of_texts(pa.array(texts), 4).sizes
    tolerances = zip(
        *(
            partitioning.tolerances(sizes, as_guest).tolist()
            for as_guest in (False, True)
        )
    )
    profiles = local_table(
        spark, enumerate(tolerances), "doc_id bigint, tolerances array<int>"
    )

    def collect_candidate_ids() -> set[int]:
        ids = segment_index.find_candidate_ids(
            documents(spark, texts), profiles, int(sizes.sum()), 4, partitioning
        )
        return {row.doc_id for row in ids.collect()}

    ids_with_one_bucket_per_task = collect_candidate_ids()
    monkeypatch.setattr(segment_index, "_KEYS_PER_BUCKET", 100)
    monkeypatch.setattr(segment_index, "_MAX_TASKS", 3)
    with sql_setting(spark, "execution.arrow.maxBytesPerBatch", "1000"):
        assert collect_candidate_ids() == ids_with_one_bucket_per_task == set(range(20))
