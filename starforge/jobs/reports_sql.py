"""Reference SQL (DuckDB dialect) stating what the report jobs return."""

from starforge.jobs.event_star_sql import STAGED_EVENTS_CTE

# Staged rows with their UTC event date as a DATE.
_S = STAGED_EVENTS_CTE + """, s AS (SELECT *, CAST(date AS DATE) AS d FROM staged)
"""

DAILY_ACTIVE_MEMBERS_SQL = _S + """
SELECT d AS event_date, count(*) AS events, count(DISTINCT dl_member_id) AS active_members FROM s GROUP BY d
"""

WEEKLY_ACTIVE_MEMBERS_SQL = _S + """
SELECT CAST(date_trunc('week', d) AS DATE) AS week_start, count(DISTINCT dl_member_id) AS active_members,
       count(*) AS events, count(*) FILTER (WHERE event = 'member_join') AS new_joins
FROM s GROUP BY 1
"""

EVENT_TYPE_DAILY_COUNTS_SQL = _S + """
SELECT d AS event_date, event, count(*) AS events, count(DISTINCT dl_member_id) AS members FROM s GROUP BY d, event
"""

HOURLY_ACTIVITY_PROFILE_SQL = _S + """
SELECT CAST(hour(event_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour, event, count(*) AS events,
       count(DISTINCT d) AS days, count(*) / count(DISTINCT d) AS per_day
FROM s GROUP BY 1, 2
"""

LOGIN_METHOD_SHARE_SQL = _S + """
SELECT event_date, login_method, logins, logins / sum(logins) OVER (PARTITION BY event_date) AS share FROM (
    SELECT d AS event_date, lower(regexp_replace(dl_login_method, '^\\s+|\\s+$', '', 'g')) AS login_method,
           count(*) AS logins
    FROM s WHERE event = 'member_login' GROUP BY 1, 2
)
"""

CANCEL_REASON_COUNTS_SQL = _S + """
SELECT reason, count(*) AS cancels, count(DISTINCT dl_member_id) AS members, CAST(length(reason) AS INTEGER) AS chars
FROM (
    SELECT nullif(regexp_replace(nfc_normalize(dl_cancel_reason), '^\\s+|\\s+$', '', 'g'), '') AS reason, dl_member_id
    FROM s WHERE event = 'study_cancel'
) GROUP BY reason
"""

MATCHING_TYPE_DAILY_SQL = _S + """
SELECT d AS event_date, upper(regexp_replace(dl_matching_type, '^\\s+|\\s+$', '', 'g')) AS matching_type,
       count(*) AS matchings, count(*) FILTER (WHERE dl_matched_with = dl_member_id) AS self_matches
FROM s WHERE event = 'study_matching' GROUP BY 1, 2
"""

STUDY_FUNNEL_SQL = _S + """
SELECT dl_study_id, count(*) FILTER (WHERE event = 'study_matching') AS matchings,
       count(*) FILTER (WHERE event = 'study_cancel') AS cancels,
       count(*) FILTER (WHERE event = 'study_complete') AS completes,
       count(DISTINCT dl_member_id) AS members,
       CASE WHEN count(*) FILTER (WHERE event IN ('study_complete', 'study_cancel')) > 0
            THEN count(*) FILTER (WHERE event = 'study_complete')
                 / count(*) FILTER (WHERE event IN ('study_complete', 'study_cancel')) END AS completion_rate
FROM s WHERE dl_study_id IS NOT NULL AND event IN ('study_matching', 'study_cancel', 'study_complete')
GROUP BY dl_study_id
"""

TOP_STUDIES_BY_COMPLETION_SQL = _S + """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, dl_study_id) AS INTEGER) AS rank, dl_study_id,
           count(*) AS completes, count(DISTINCT dl_attendee_id) AS attendees
    FROM s WHERE event = 'study_complete' AND dl_study_id IS NOT NULL GROUP BY dl_study_id
) WHERE rank <= 10
"""

MEMBER_ACTIVITY_SUMMARY_SQL = _S + """
SELECT dl_member_id, min(event_timestamp) AS first_event, max(event_timestamp) AS last_event, count(*) AS events,
       count(DISTINCT d) AS active_days, count(*) FILTER (WHERE event = 'member_login') AS logins,
       count(*) FILTER (WHERE event = 'study_complete') AS completes
FROM s WHERE dl_member_id IS NOT NULL GROUP BY dl_member_id
"""

STUDY_COMPLETION_RATE_DAILY_SQL = _S + """
SELECT d AS event_date, count(*) FILTER (WHERE event = 'study_complete') AS completes,
       count(*) FILTER (WHERE event = 'study_cancel') AS cancels,
       count(*) FILTER (WHERE event = 'study_complete') / count(*) AS completion_rate,
       count(DISTINCT dl_study_id) AS studies
FROM s WHERE event IN ('study_complete', 'study_cancel') GROUP BY d
"""

LATE_EVENT_REPORT_SQL = _S + """
SELECT strftime(r, '%Y-%m-%d') AS receive_date, count(*) AS lines, count(*) FILTER (WHERE d < r) AS late_lines,
       strftime(min(d), '%Y-%m-%d') AS earliest_event_date,
       CAST(CASE WHEN count(*) FILTER (WHERE d < r) > 0 THEN date_diff('day', min(d), r) ELSE 0 END AS INTEGER)
           AS max_days_late
FROM (SELECT *, CAST(strptime(regexp_extract(log_file, '_(\\d{8})', 1), '%Y%m%d') AS DATE) AS r FROM s)
GROUP BY r
"""

DUPLICATE_EVENT_REPORT_SQL = STAGED_EVENTS_CTE + """
SELECT first_log_file, first_line_no, dl_member_id, event, timestamp, copies FROM (
    SELECT dl_attendee_id, dl_cancel_reason, dl_login_method, dl_matched_with, dl_matching_type, dl_member_id,
           dl_study_id, event, timestamp, count(*) AS copies,
           min(struct_pack(f := log_file, l := line_no)).f AS first_log_file,
           min(struct_pack(f := log_file, l := line_no)).l AS first_line_no
    FROM lines
    GROUP BY ALL
) WHERE copies >= 2
"""


def _unresolved(name: str, key: str, dim: str) -> str:
    return f"""
    SELECT '{name}' AS dimension, count(*) AS missing_keys, coalesce(sum(n), 0) AS rows FROM (
        SELECT {key}, count(*) AS n FROM s x
        WHERE NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} IS NOT DISTINCT FROM x.{key})
        GROUP BY {key}
    )"""


UNRESOLVED_KEY_AUDIT_SQL = _S + " UNION ALL ".join(
    [
        _unresolved("member", "dl_member_id", "member_dim"),
        _unresolved("event_type", "event", "event_type_dim"),
        _unresolved("study", "dl_study_id", "study_dim"),
        _unresolved("date", "date", "date_dim"),
        _unresolved("time", "time", "time_dim"),
    ]
)

KEY_VARIANT_AUDIT_SQL = STAGED_EVENTS_CTE + """,
spell AS (
    SELECT dl_member_id, lower(regexp_replace(dl_member_id, '^\\s+|\\s+$', '', 'g')) AS canon, count(*) AS n
    FROM lines WHERE dl_member_id IS NOT NULL GROUP BY dl_member_id
)
SELECT canon AS canonical_member_id, count(*) AS spellings, sum(n) AS lines,
       min(struct_pack(n := n, m := dl_member_id)).m AS rarest_spelling
FROM spell GROUP BY canon HAVING count(*) >= 2
"""

EVENT_TYPE_CONFORMANCE_SQL = _S + """
SELECT event, count(*) AS rows,
       CASE WHEN lower(regexp_replace(event, '^\\s+|\\s+$', '', 'g')) IN ('member_login', 'member_logout',
            'member_join', 'member_delete', 'study_matching', 'study_cancel', 'study_complete')
            THEN lower(regexp_replace(event, '^\\s+|\\s+$', '', 'g')) END AS close_match
FROM s
WHERE event IS NULL OR event NOT IN ('member_login', 'member_logout', 'member_join', 'member_delete',
                                     'study_matching', 'study_cancel', 'study_complete')
GROUP BY event
"""

MEMBER_SESSIONS_SQL = _S + """,
g AS (
    SELECT dl_member_id, event_timestamp, event,
           CASE WHEN lag(event_timestamp) OVER w IS NULL
                  OR event_timestamp - lag(event_timestamp) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
    FROM s WHERE dl_member_id IS NOT NULL
    WINDOW w AS (PARTITION BY dl_member_id ORDER BY event_timestamp)
),
n AS (SELECT *, sum(starts) OVER (PARTITION BY dl_member_id ORDER BY event_timestamp
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM g)
SELECT dl_member_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(*) AS events,
       CAST(floor((epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 1000000) AS BIGINT) AS seconds,
       count(*) FILTER (WHERE event = 'member_login') AS logins
FROM n GROUP BY dl_member_id, k
"""

MEMBER_RETENTION_COHORTS_SQL = _S + """,
cohort AS (SELECT dl_member_id, CAST(min(event_timestamp) AT TIME ZONE 'UTC' AS DATE) AS cohort_date
           FROM s WHERE event = 'member_join' AND dl_member_id IS NOT NULL GROUP BY dl_member_id),
active AS (SELECT DISTINCT dl_member_id, d FROM s WHERE dl_member_id IS NOT NULL)
SELECT cohort_date, count(*) AS members,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM active a WHERE a.dl_member_id = c.dl_member_id
                                      AND a.d = c.cohort_date + 1)) AS retained_d1,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM active a WHERE a.dl_member_id = c.dl_member_id
                                      AND a.d = c.cohort_date + 7)) AS retained_d7
FROM cohort c GROUP BY cohort_date
"""

MATCHING_TO_OUTCOME_SQL = _S + """,
m AS (SELECT * FROM s WHERE event = 'study_matching' AND dl_member_id IS NOT NULL AND dl_study_id IS NOT NULL),
o AS (SELECT * FROM s WHERE event IN ('study_complete', 'study_cancel')),
pick AS (
    SELECT m.log_file, m.line_no, m.dl_member_id, m.dl_study_id, m.event_timestamp AS matched_at,
           o.event AS outcome, o.event_timestamp AS out_ts,
           row_number() OVER (PARTITION BY m.log_file, m.line_no
                              ORDER BY o.event_timestamp, o.log_file, o.line_no) AS k
    FROM m LEFT JOIN o ON o.dl_member_id = m.dl_member_id AND o.dl_study_id = m.dl_study_id
                      AND o.event_timestamp >= m.event_timestamp
)
SELECT log_file, line_no, dl_member_id, dl_study_id, matched_at, outcome,
       (epoch_us(out_ts) - epoch_us(matched_at)) / 3600000000.0 AS hours_to_outcome
FROM pick WHERE k = 1
"""

INACTIVE_MEMBERS_SQL = _S + """
SELECT member_id, dl_member_id,
       (SELECT count(*) FROM s WHERE s.event = 'study_matching' AND s.dl_matched_with = md.dl_member_id)
           AS matched_by_others
FROM member_dim md
WHERE dl_member_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.dl_member_id = md.dl_member_id)
"""

DELETED_MEMBER_ACTIVITY_SQL = _S + """,
del AS (SELECT dl_member_id, min(event_timestamp) AS deleted_at, count(*) AS deletes
        FROM s WHERE event = 'member_delete' AND dl_member_id IS NOT NULL GROUP BY dl_member_id)
SELECT del.dl_member_id, deleted_at, deletes,
       count(s.event_timestamp) AS events_after, coalesce(bool_or(s.event = 'member_join'), false) AS rejoined
FROM del LEFT JOIN s ON s.dl_member_id = del.dl_member_id AND s.event_timestamp > del.deleted_at
GROUP BY del.dl_member_id, deleted_at, deletes
"""

MATCHING_PAIR_COUNTS_SQL = _S + """
SELECT least(dl_member_id, dl_matched_with) AS member_a, greatest(dl_member_id, dl_matched_with) AS member_b,
       count(*) AS matchings, count(DISTINCT dl_study_id) AS studies, max(event_timestamp) AS last_matched
FROM s
WHERE event = 'study_matching' AND dl_member_id IS NOT NULL AND dl_matched_with IS NOT NULL
  AND dl_member_id <> dl_matched_with
GROUP BY 1, 2
"""

STREAMING_EVENT_COUNTS_WATERMARK_SQL = _S + """
SELECT w AS window_start, event,
       count(*) FILTER (WHERE received_at <= w + INTERVAL 25 HOUR) AS events,
       count(*) FILTER (WHERE received_at > w + INTERVAL 25 HOUR) AS dropped_late
FROM (SELECT *, date_trunc('hour', event_timestamp) AS w FROM s)
GROUP BY w, event
"""

STREAMING_NEW_MEMBERS_SQL = _S + """,
r AS (SELECT *, strftime(strptime(regexp_extract(log_file, '_(\\d{8})', 1), '%Y%m%d'), '%Y-%m-%d') AS receive_date
      FROM s),
firsts AS (SELECT dl_member_id, min(struct_pack(f := log_file, l := line_no, d := receive_date)).d AS receive_date
           FROM r GROUP BY dl_member_id),
new AS (SELECT * FROM firsts f
        WHERE NOT EXISTS (SELECT 1 FROM member_dim m WHERE m.dl_member_id IS NOT DISTINCT FROM f.dl_member_id))
SELECT l.receive_date, coalesce(n.new_members, 0) AS new_members, l.lines
FROM (SELECT receive_date, count(*) AS lines FROM r GROUP BY receive_date) l
LEFT JOIN (SELECT receive_date, count(*) AS new_members FROM new GROUP BY receive_date) n
       ON l.receive_date = n.receive_date
"""

# Per event day: lines written and the sorted raw fields present that day.
EVENT_LOG_DAILY_EXPORT_SQL = _S + """
SELECT strftime(d, '%Y%m%d') AS event_day, count(*) AS rows,
       concat_ws(',',
           CASE WHEN count(dl_attendee_id) > 0 THEN 'dl_attendee_id' END,
           CASE WHEN count(dl_cancel_reason) > 0 THEN 'dl_cancel_reason' END,
           CASE WHEN count(dl_login_method) > 0 THEN 'dl_login_method' END,
           CASE WHEN count(dl_matched_with) > 0 THEN 'dl_matched_with' END,
           CASE WHEN count(dl_matching_type) > 0 THEN 'dl_matching_type' END,
           CASE WHEN count(dl_member_id) > 0 THEN 'dl_member_id' END,
           CASE WHEN count(dl_study_id) > 0 THEN 'dl_study_id' END,
           CASE WHEN count(event) > 0 THEN 'event' END,
           CASE WHEN count(timestamp) > 0 THEN 'timestamp' END) AS columns
FROM s GROUP BY d
"""


def _growth(name: str, key: str, dim: str) -> str:
    return f"""
    SELECT receive_date, '{name}' AS dimension, count(*) AS new_keys, sum(n) AS rows FROM (
        SELECT {key}, receive_date, n, min(receive_date) OVER (PARTITION BY {key}) AS first_day FROM (
            SELECT {key}, receive_date, count(*) AS n FROM r x
            WHERE NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} IS NOT DISTINCT FROM x.{key})
            GROUP BY {key}, receive_date
        )
    ) WHERE receive_date = first_day
    GROUP BY receive_date"""


DIMENSION_GROWTH_BY_DAY_SQL = _S + """,
r AS (SELECT *, strftime(strptime(regexp_extract(log_file, '_(\\d{8})', 1), '%Y%m%d'), '%Y-%m-%d') AS receive_date
      FROM s)
""" + " UNION ALL ".join(
    [
        _growth("member", "dl_member_id", "member_dim"),
        _growth("event_type", "event", "event_type_dim"),
        _growth("study", "dl_study_id", "study_dim"),
        _growth("date", "date", "date_dim"),
        _growth("time", "time", "time_dim"),
    ]
)
