"""Reference SQL (DuckDB dialect) stating what the event star jobs return.

Tests run these over the same input tables and compare them with the Spark
jobs. They restate each result in plain SQL with global windows, which is fine
for test-sized inputs and says nothing about how the jobs run.
"""

# Distinct lines with a valid event time, plus the UTC instant, date and time keys.
STAGED_EVENTS_CTE = r"""
WITH lines AS (
    SELECT * EXCLUDE (_copy) FROM (
        SELECT *, row_number() OVER (PARTITION BY log_file, line_no) AS _copy FROM activity_log
    ) WHERE _copy = 1
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp,
                     '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                THEN TRY_CAST(timestamp AS TIMESTAMPTZ) END AS event_timestamp
    FROM lines
),
staged AS (
    SELECT *,
           strftime(event_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d') AS date,
           CASE WHEN epoch_us(event_timestamp) % 1000000 <> 0
                THEN strftime(event_timestamp AT TIME ZONE 'UTC', '%H:%M:%S.%f')
                ELSE strftime(event_timestamp AT TIME ZONE 'UTC', '%H:%M:%S') END AS time,
           row_number() OVER (ORDER BY log_file, line_no) AS arrival
    FROM parsed WHERE event_timestamp IS NOT NULL
)
"""

STAGE_EVENT_LOG_SQL = STAGED_EVENTS_CTE + """
SELECT log_file, line_no, dl_attendee_id, dl_cancel_reason, dl_login_method, dl_matched_with,
       dl_matching_type, dl_member_id, dl_study_id, event, timestamp, received_at,
       event_timestamp, date, time
FROM staged
"""

INVALID_TIMESTAMP_QUARANTINE_SQL = STAGED_EVENTS_CTE + """
SELECT log_file, line_no, timestamp AS raw_timestamp,
       CASE WHEN timestamp IS NULL THEN 'missing' ELSE 'unparseable' END AS reason
FROM parsed WHERE event_timestamp IS NULL
"""

EVENT_TIME_ORDER_SQL = STAGED_EVENTS_CTE + """
SELECT log_file, line_no, event_timestamp,
       row_number() OVER (ORDER BY event_timestamp, log_file, line_no) AS position
FROM staged
"""

# Dimensions from scratch: ids 1..n by each key's first staged line.
INITIAL_DIMENSIONS_CTE = """,
first_member AS (SELECT dl_member_id, min(arrival) AS f FROM staged GROUP BY dl_member_id),
dim_member AS (SELECT dl_member_id, row_number() OVER (ORDER BY f) AS member_id FROM first_member),
first_event AS (SELECT event, min(arrival) AS f FROM staged GROUP BY event),
dim_event_type AS (SELECT event, row_number() OVER (ORDER BY f) AS event_type_id FROM first_event),
first_study AS (SELECT dl_study_id, min(arrival) AS f FROM staged GROUP BY dl_study_id),
dim_study AS (SELECT dl_study_id, row_number() OVER (ORDER BY f) AS study_id FROM first_study),
first_date AS (SELECT date, min(arrival) AS f FROM staged GROUP BY date),
dim_date AS (SELECT date, row_number() OVER (ORDER BY f) AS date_id FROM first_date),
first_time AS (SELECT time, min(arrival) AS f FROM staged GROUP BY time),
dim_time AS (SELECT time, row_number() OVER (ORDER BY f) AS time_id FROM first_time)
"""

EVENT_STAR_INITIAL_LOAD_SQL = STAGED_EVENTS_CTE + INITIAL_DIMENSIONS_CTE + """
SELECT m.member_id, e.event_type_id, d.date_id, t.time_id, st.study_id, s.event_timestamp,
       strftime(s.event_timestamp AT TIME ZONE 'UTC', '%Y%m%d') || '_' ||
       printf('%04d', row_number() OVER (ORDER BY s.event_timestamp, s.log_file, s.line_no)) AS fact_event_id
FROM staged s
LEFT JOIN dim_member m ON s.dl_member_id IS NOT DISTINCT FROM m.dl_member_id
LEFT JOIN dim_event_type e ON s.event IS NOT DISTINCT FROM e.event
LEFT JOIN dim_study st ON s.dl_study_id IS NOT DISTINCT FROM st.dl_study_id
LEFT JOIN dim_date d ON s.date IS NOT DISTINCT FROM d.date
LEFT JOIN dim_time t ON s.time IS NOT DISTINCT FROM t.time
"""


def _grown(dim: str, stored: str, key: str, id_col: str) -> str:
    # Stored rows plus the missing keys, numbered after the largest stored id.
    return f""",
{dim}_new AS (
    SELECT {key}, min(arrival) AS f FROM staged s
    WHERE NOT EXISTS (SELECT 1 FROM {stored} d WHERE d.{key} IS NOT DISTINCT FROM s.{key})
    GROUP BY {key}
),
{dim} AS (
    SELECT {id_col}, {key} FROM {stored}
    UNION ALL
    SELECT (SELECT coalesce(max({id_col}), 0) FROM {stored}) + row_number() OVER (ORDER BY f), {key}
    FROM {dim}_new
),
{dim}_lookup AS (SELECT {key}, min({id_col}) AS {id_col} FROM {dim} GROUP BY {key})
"""


GROWN_DIMENSIONS_CTE = (
    _grown("dim_member", "member_dim", "dl_member_id", "member_id")
    + _grown("dim_event_type", "event_type_dim", "event", "event_type_id")
    + _grown("dim_study", "study_dim", "dl_study_id", "study_id")
    + _grown("dim_date", "date_dim", "date", "date_id")
    + _grown("dim_time", "time_dim", "time", "time_id")
)

DIM_MEMBER_UPDATE_SQL = STAGED_EVENTS_CTE + GROWN_DIMENSIONS_CTE + "SELECT member_id, dl_member_id FROM dim_member"
DIM_EVENT_TYPE_UPDATE_SQL = STAGED_EVENTS_CTE + GROWN_DIMENSIONS_CTE + "SELECT event_type_id, event FROM dim_event_type"
DIM_STUDY_UPDATE_SQL = STAGED_EVENTS_CTE + GROWN_DIMENSIONS_CTE + "SELECT study_id, dl_study_id FROM dim_study"
DIM_DATE_UPDATE_SQL = STAGED_EVENTS_CTE + GROWN_DIMENSIONS_CTE + "SELECT date_id, date FROM dim_date"
DIM_TIME_UPDATE_SQL = STAGED_EVENTS_CTE + GROWN_DIMENSIONS_CTE + "SELECT time_id, time FROM dim_time"

# A stored dimension may repeat a key; its smallest id is the one looked up.
_RESOLVED = """
FROM staged s
LEFT JOIN dim_member_lookup m ON s.dl_member_id IS NOT DISTINCT FROM m.dl_member_id
LEFT JOIN dim_event_type_lookup e ON s.event IS NOT DISTINCT FROM e.event
LEFT JOIN dim_study_lookup st ON s.dl_study_id IS NOT DISTINCT FROM st.dl_study_id
LEFT JOIN dim_date_lookup d ON s.date IS NOT DISTINCT FROM d.date
LEFT JOIN dim_time_lookup t ON s.time IS NOT DISTINCT FROM t.time
"""

FACT_EVENT_BUILD_SQL = STAGED_EVENTS_CTE + GROWN_DIMENSIONS_CTE + """
SELECT m.member_id, e.event_type_id, d.date_id, t.time_id, st.study_id, s.event_timestamp,
       strftime(s.event_timestamp AT TIME ZONE 'UTC', '%Y%m%d') || '_' ||
       printf('%04d', row_number() OVER (ORDER BY s.event_timestamp, s.log_file, s.line_no)) AS fact_event_id
""" + _RESOLVED

# Each receive day (the YYYYMMDD in log_file) numbers its own events.
EVENT_STAR_BACKFILL_SQL = STAGED_EVENTS_CTE + GROWN_DIMENSIONS_CTE + """
SELECT m.member_id, e.event_type_id, d.date_id, t.time_id, st.study_id, s.event_timestamp,
       strftime(s.event_timestamp AT TIME ZONE 'UTC', '%Y%m%d') || '_' ||
       printf('%04d', row_number() OVER (PARTITION BY regexp_extract(s.log_file, '_(\\d{8})', 1)
                                         ORDER BY s.event_timestamp, s.log_file, s.line_no)) AS fact_event_id,
       strftime(strptime(regexp_extract(s.log_file, '_(\\d{8})', 1), '%Y%m%d'), '%Y-%m-%d') AS receive_date
""" + _RESOLVED

EVENT_STAR_REPLAY_SQL = EVENT_STAR_BACKFILL_SQL

# Rows the folder publish appends: the keys each stored dimension lacks.
DIMENSION_FOLDER_PUBLISH_SQL = STAGED_EVENTS_CTE + GROWN_DIMENSIONS_CTE + """
SELECT 'dim_member' AS dimension, member_id AS surrogate_id, dl_member_id AS natural_key FROM dim_member
WHERE NOT EXISTS (SELECT 1 FROM member_dim d WHERE d.dl_member_id IS NOT DISTINCT FROM dim_member.dl_member_id)
UNION ALL
SELECT 'dim_event_type', event_type_id, event FROM dim_event_type
WHERE NOT EXISTS (SELECT 1 FROM event_type_dim d WHERE d.event IS NOT DISTINCT FROM dim_event_type.event)
UNION ALL
SELECT 'dim_study', study_id, dl_study_id FROM dim_study
WHERE NOT EXISTS (SELECT 1 FROM study_dim d WHERE d.dl_study_id IS NOT DISTINCT FROM dim_study.dl_study_id)
UNION ALL
SELECT 'dim_date', date_id, date FROM dim_date
WHERE NOT EXISTS (SELECT 1 FROM date_dim d WHERE d.date IS NOT DISTINCT FROM dim_date.date)
UNION ALL
SELECT 'dim_time', time_id, time FROM dim_time
WHERE NOT EXISTS (SELECT 1 FROM time_dim d WHERE d.time IS NOT DISTINCT FROM dim_time.time)
"""
