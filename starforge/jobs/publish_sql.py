"""Reference SQL (DuckDB dialect) stating what the publishing jobs return."""

from starforge.jobs.event_star_sql import EVENT_STAR_BACKFILL_SQL, STAGED_EVENTS_CTE


FACT_STAGING_LOAD_SQL = """
SELECT member_id, event_type_id, date_id, time_id, study_id, event_timestamp, fact_event_id FROM fact_staging
"""

# Stored rows without a matching staged row, plus every staged row.
FACT_EVENT_MERGE_SQL = """
SELECT t.* FROM event_fact t
WHERE NOT EXISTS (SELECT 1 FROM fact_staging s
                  WHERE s.event_timestamp = t.event_timestamp AND s.fact_event_id = t.fact_event_id)
UNION ALL
SELECT member_id, event_type_id, date_id, time_id, study_id, event_timestamp, fact_event_id FROM fact_staging
"""

# The batch is merged only when no staged row has a NULL and its key is unique;
# otherwise the published fact stays as it was.
EVENT_FACT_PUBLISH_SQL = """
WITH checks AS (
    SELECT NOT EXISTS (SELECT 1 FROM fact_staging
                       WHERE member_id IS NULL OR event_type_id IS NULL OR date_id IS NULL OR time_id IS NULL
                          OR study_id IS NULL OR event_timestamp IS NULL OR fact_event_id IS NULL)
       AND NOT EXISTS (SELECT 1 FROM fact_staging GROUP BY event_timestamp, fact_event_id HAVING count(*) > 1)
       AS pass
),
merged AS (""" + FACT_EVENT_MERGE_SQL + """)
SELECT * FROM merged WHERE (SELECT pass FROM checks)
UNION ALL
SELECT member_id, event_type_id, date_id, time_id, study_id, event_timestamp, fact_event_id FROM event_fact
WHERE NOT (SELECT pass FROM checks)
"""

FACT_EVENT_DAY_RESTATE_SQL = """
SELECT t.* FROM event_fact t
WHERE CAST(t.event_timestamp AT TIME ZONE 'UTC' AS DATE) NOT IN
      (SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) FROM fact_staging)
UNION ALL
SELECT member_id, event_type_id, date_id, time_id, study_id, event_timestamp, fact_event_id FROM fact_staging
"""

FACT_NOT_NULL_AUDIT_SQL = """
SELECT column_name, null_rows, (SELECT count(*) FROM fact_staging) AS rows FROM (
    SELECT 'member_id' AS column_name, count(*) FILTER (WHERE member_id IS NULL) AS null_rows FROM fact_staging
    UNION ALL SELECT 'event_type_id', count(*) FILTER (WHERE event_type_id IS NULL) FROM fact_staging
    UNION ALL SELECT 'date_id', count(*) FILTER (WHERE date_id IS NULL) FROM fact_staging
    UNION ALL SELECT 'time_id', count(*) FILTER (WHERE time_id IS NULL) FROM fact_staging
    UNION ALL SELECT 'study_id', count(*) FILTER (WHERE study_id IS NULL) FROM fact_staging
    UNION ALL SELECT 'event_timestamp', count(*) FILTER (WHERE event_timestamp IS NULL) FROM fact_staging
    UNION ALL SELECT 'fact_event_id', count(*) FILTER (WHERE fact_event_id IS NULL) FROM fact_staging
)
"""

MERGE_CHANGE_SUMMARY_SQL = """
WITH src AS (
    SELECT s.*, CAST(s.event_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date,
           EXISTS (SELECT 1 FROM event_fact t WHERE t.event_timestamp = s.event_timestamp
                                               AND t.fact_event_id = s.fact_event_id) AS hit,
           EXISTS (SELECT 1 FROM event_fact t WHERE t.fact_event_id = s.fact_event_id) AS id_known
    FROM fact_staging s
),
tgt AS (
    SELECT CAST(t.event_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date,
           EXISTS (SELECT 1 FROM fact_staging s WHERE t.event_timestamp = s.event_timestamp
                                                 AND t.fact_event_id = s.fact_event_id) AS hit
    FROM event_fact t
),
s AS (SELECT event_date, count(*) FILTER (WHERE hit) AS updated, count(*) FILTER (WHERE NOT hit) AS inserted,
             count(*) FILTER (WHERE NOT hit AND id_known) AS reused_ids FROM src GROUP BY event_date),
t AS (SELECT event_date, count(*) FILTER (WHERE NOT hit) AS untouched FROM tgt GROUP BY event_date)
SELECT coalesce(s.event_date, t.event_date) AS event_date, coalesce(updated, 0) AS updated,
       coalesce(inserted, 0) AS inserted, coalesce(untouched, 0) AS untouched, coalesce(reused_ids, 0) AS reused_ids
FROM s FULL OUTER JOIN t ON s.event_date = t.event_date
"""

FACT_EVENT_ID_COLLISIONS_SQL = "WITH merged AS (" + FACT_EVENT_MERGE_SQL + """)
SELECT fact_event_id, count(*) AS copies, min(event_timestamp) AS first_timestamp,
       max(event_timestamp) AS last_timestamp,
       bool_or(substr(fact_event_id, 1, 8) <> strftime(event_timestamp AT TIME ZONE 'UTC', '%Y%m%d')) AS date_mismatch
FROM merged GROUP BY fact_event_id HAVING count(*) >= 2
"""


def _check(fact: str, column: str, dim: str) -> str:
    return f"""
    SELECT '{fact}.{column}' AS check_name, count(*) AS rows,
           count(*) FILTER (WHERE f.{column} IS NULL) AS null_ids,
           count(*) FILTER (WHERE f.{column} IS NOT NULL AND d.{column} IS NULL) AS orphans,
           count(DISTINCT f.{column}) FILTER (WHERE f.{column} IS NOT NULL AND d.{column} IS NULL) AS distinct_orphans
    FROM {fact} f LEFT JOIN (SELECT DISTINCT {column} FROM {dim}) d ON f.{column} = d.{column}"""


FACT_REFERENTIAL_INTEGRITY_SQL = " UNION ALL ".join(
    [
        _check("event_fact", "member_id", "member_dim"),
        _check("event_fact", "event_type_id", "event_type_dim"),
        _check("event_fact", "study_id", "study_dim"),
        _check("event_fact", "date_id", "date_dim"),
        _check("event_fact", "time_id", "time_dim"),
        _check("order_fact", "customer_id", "customer_dim"),
        _check("order_fact", "product_id", "product_dim"),
    ]
)

EVENT_FACT_DENORMALIZED_SQL = """
SELECT f.fact_event_id, f.event_timestamp, m.dl_member_id, e.event, s.dl_study_id, d.date, t.time
FROM event_fact f
LEFT JOIN member_dim m ON f.member_id = m.member_id
LEFT JOIN event_type_dim e ON f.event_type_id = e.event_type_id
LEFT JOIN study_dim s ON f.study_id = s.study_id
LEFT JOIN date_dim d ON f.date_id = d.date_id
LEFT JOIN time_dim t ON f.time_id = t.time_id
"""

EVENT_FACT_DAILY_ROLLUP_SQL = """
SELECT d.date, e.event, count(*) AS events, count(DISTINCT f.member_id) AS members,
       count(DISTINCT f.study_id) FILTER (WHERE f.study_id <> 1) AS studies
FROM event_fact f
LEFT JOIN date_dim d ON f.date_id = d.date_id
LEFT JOIN event_type_dim e ON f.event_type_id = e.event_type_id
GROUP BY d.date, e.event
"""

# Of several receive days that hold the same key, the last one counts.
EVENT_WAREHOUSE_DAILY_LOAD_SQL = f"""
WITH batches AS ({EVENT_STAR_BACKFILL_SQL}),
last AS (
    SELECT * EXCLUDE (k) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_timestamp, fact_event_id ORDER BY receive_date DESC) AS k FROM batches
    ) WHERE k = 1
)
SELECT member_id, event_type_id, date_id, time_id, study_id, event_timestamp, fact_event_id FROM last
UNION ALL
SELECT member_id, event_type_id, date_id, time_id, study_id, event_timestamp, fact_event_id FROM event_fact f
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.event_timestamp = f.event_timestamp AND l.fact_event_id = f.fact_event_id)
"""

FACT_EVENT_LATE_RESTATEMENT_SQL = STAGED_EVENTS_CTE + """,
published AS (
    SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date, event_timestamp, fact_event_id FROM event_fact
),
late AS (
    SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date, event_timestamp FROM staged
),
together AS (
    SELECT event_date, event_timestamp, fact_event_id, 0 AS is_late FROM published
    WHERE event_date IN (SELECT event_date FROM late)
    UNION ALL
    SELECT event_date, event_timestamp, NULL, 1 FROM late WHERE event_date IN (SELECT event_date FROM published)
),
numbered AS (
    SELECT *, strftime(event_date, '%Y%m%d') || '_' || printf('%04d', row_number() OVER (
        PARTITION BY event_date ORDER BY event_timestamp, is_late, length(fact_event_id), fact_event_id)) AS new_fact_event_id
    FROM together
)
SELECT event_date, event_timestamp, fact_event_id, new_fact_event_id FROM numbered
WHERE is_late = 0 AND new_fact_event_id <> fact_event_id
"""

DELETED_MEMBER_ERASURE_SQL = STAGED_EVENTS_CTE + """,
erased AS (
    SELECT dl_member_id FROM staged s WHERE dl_member_id IS NOT NULL AND event = 'member_delete' AND NOT EXISTS (
        SELECT 1 FROM staged j WHERE j.dl_member_id = s.dl_member_id AND j.event = 'member_join'
        AND j.event_timestamp > (SELECT max(event_timestamp) FROM staged d
                                 WHERE d.dl_member_id = s.dl_member_id AND d.event = 'member_delete'))
)
SELECT log_file, line_no,
       CASE WHEN dl_attendee_id NOT IN (SELECT dl_member_id FROM erased) THEN dl_attendee_id END AS dl_attendee_id,
       dl_cancel_reason, dl_login_method,
       CASE WHEN dl_matched_with NOT IN (SELECT dl_member_id FROM erased) THEN dl_matched_with END AS dl_matched_with,
       dl_matching_type, dl_member_id, dl_study_id, event, timestamp, received_at
FROM lines WHERE dl_member_id IS NULL OR dl_member_id NOT IN (SELECT dl_member_id FROM erased)
"""

EVENT_FACT_COMPACTION_SQL = """
SELECT member_id, event_type_id, date_id, time_id, study_id, event_timestamp, fact_event_id FROM event_fact
"""
