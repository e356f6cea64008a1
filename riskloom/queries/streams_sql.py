"""DuckDB reference SQL for the final output of the exam streams.

The monitoring streams produce the same final tables as the batch queries in ``monitoring_sql``.
"""

from riskloom.queries.shared_sql import (
    LABELLED_EXAMS,
    TYPED_LINES,
    unpivot_sql,
    snap_zero_sql,
)
from riskloom.schema import FEATURES

LATEST_DOWNLOADS = f"""
WITH {TYPED_LINES}
FROM typed
WHERE fetched_at = (SELECT max(fetched_at) FROM exam_lines WHERE file_id = typed.file_id)"""

CLASS_PROFILES = f"""
WITH {LABELLED_EXAMS}
SELECT feature, label, count(v) AS n, count(*) - count(v) AS missing, {snap_zero_sql("avg(v)")} AS mean,
    {snap_zero_sql("stddev_samp(v)")} AS std, {snap_zero_sql("min(v)")} AS min_value,
    {snap_zero_sql("max(v)")} AS max_value
FROM {unpivot_sql("labelled", FEATURES, "label,")} GROUP BY feature, label"""
