"""Independent DuckDB SQL for the de-duplicated and the validated feed, used to test the Spark jobs in ``clean``."""

from __future__ import annotations

# The latest received version of each delivery (match_id, innings, ball_seq);
# rows equal in key and received_at are equal, so DISTINCT keeps one.
UPSERT_DELIVERIES_SQL = """
SELECT DISTINCT d.*
FROM deliveries d
WHERE d.received_at = (SELECT max(x.received_at) FROM deliveries x
                       WHERE x.match_id = d.match_id AND x.innings = d.innings AND x.ball_seq = d.ball_seq)
"""

# Every feed row with the sorted codes of the rules it breaks, empty when valid.
QUARANTINE_DELIVERIES_SQL = """
SELECT d.*, list_sort(list_filter([
    CASE WHEN floor("over") NOT BETWEEN 0 AND 19
              OR round(10 * ("over" - floor("over"))) NOT BETWEEN 1 AND 6 THEN 'bad_label' END,
    CASE WHEN innings NOT BETWEEN 1 AND 4 THEN 'bad_innings' END,
    CASE WHEN wides IS NULL OR noballs IS NULL OR byes IS NULL OR legbyes IS NULL THEN 'missing_extras_part' END,
    CASE WHEN extras <> wides + noballs + byes + legbyes THEN 'extras_mismatch' END,
    CASE WHEN runs_of_bat < 0 OR extras < 0 THEN 'negative_runs' END,
    CASE WHEN final_or_needed_score IS NULL THEN 'missing_score' END], lambda x: x IS NOT NULL)) AS reasons
FROM deliveries d
"""
