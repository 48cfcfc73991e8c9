"""DuckDB reference queries for the exact plans in ``exports``, computed without text file I/O."""

from flockwise.plans.assignment_sql import ORDER_CENTERS
from flockwise.plans.common_sql import (
    ASSIGNED,
    MEANS,
    POINTS,
    SWEEP_CENTERS,
    for_each_feature,
)
from flockwise.plans.words_sql import DOCUMENT_WORD_COUNT

MODEL_TEXT_ROUNDTRIP = f"""
WITH {SWEEP_CENTERS}
SELECT layout, config_id, (row_number() OVER (PARTITION BY layout, config_id ORDER BY cluster_id) - 1)::INT AS pos,
       k, {for_each_feature("{f}")}
FROM centers JOIN configs USING (config_id), (VALUES ('seeds'), ('sweep'), ('centers')) AS layouts(layout)"""

CENTERS_WRITE = f"SELECT * EXCLUDE (cluster_id) FROM ({ORDER_CENTERS})"

SWEEP_WRITE = f"""
WITH {POINTS}, {SWEEP_CENTERS}, {ASSIGNED}, {MEANS}
SELECT config_id, (row_number() OVER (PARTITION BY config_id ORDER BY cluster_id) - 1)::INT AS pos,
       (count(*) OVER (PARTITION BY config_id))::INT AS k, {for_each_feature("{f}")}
FROM means"""

PAIRS_WRITE = DOCUMENT_WORD_COUNT
