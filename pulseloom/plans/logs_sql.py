"""The log queries in plain SQL."""

from pulseloom.plans.common_sql import UTC_TS, iso_ns

NUMBER_PATTERN = r"([+-]?(?:\d+(?:\.\d+)?|\.\d+))"
ENTRY_PATTERN = rf"(\w+) {NUMBER_PATTERN} {NUMBER_PATTERN}, {NUMBER_PATTERN}:{NUMBER_PATTERN}:{NUMBER_PATTERN} : monitoring-(\w+)-(\w+) : {NUMBER_PATTERN}"

LOG_FILE_LINES = (
    "(SELECT DISTINCT * FROM ingest_log_lines WHERE ends_with(log_path, '-json.log'))"
)

SHIPPED_EVENTS = f"""(
    SELECT *, concat_ws('-', coalesce(beat, 'unknown'), coalesce(beat_version, 'unknown'),
        strftime({UTC_TS}, '%Y.%m.%d')) AS index_name
    FROM beat_events WHERE coalesce(event_type, 'docker_containers_logs') = 'docker_containers_logs'
)"""


def parse_messages_sql(messages: str) -> str:
    """Build a subquery that parses each message's monitoring entry into columns."""
    return rf"""(
        SELECT * EXCLUDE (e), coalesce(e.mon <> '', false) AS parse_ok,
            try_strptime(
                concat_ws(' ', e.mon, e.d, e.y, e.h, e.m, split_part(e.s, '.', 1)),
                ['%b %d %Y %H %M %S', '%B %d %Y %H %M %S']
            ) + to_milliseconds(rpad(split_part(e.s, '.', 2), 3, '0')::INT) AS ts,
            nullif(e.kind, '') AS data_type, nullif(e.way, '') AS direction,
            if(contains(e.n, '.'), NULL, try_cast(e.n AS BIGINT)) AS n_points
        FROM (
            SELECT *, regexp_extract(message, '{ENTRY_PATTERN}', ['mon', 'd', 'y', 'h', 'm', 's', 'kind', 'way', 'n']) AS e
            FROM {messages})
    )"""


PARSE_INGEST_LOGS = (
    f"SELECT * EXCLUDE (read_at) FROM {parse_messages_sql(LOG_FILE_LINES)}"
)

INGEST_VOLUME = f"""
SELECT date_trunc('hour', ts) AS hour_start, data_type,
    try_cast(sum(if(direction = 'input', n_points, 0)) AS BIGINT) AS n_input,
    try_cast(sum(if(direction = 'output', n_points, 0)) AS BIGINT) AS n_output, n_input - n_output AS n_missing
FROM {parse_messages_sql(LOG_FILE_LINES)} WHERE ts IS NOT NULL AND n_points IS NOT NULL AND direction IN ('input', 'output')
GROUP BY hour_start, data_type
"""

STREAM_UNCONFIRMED_INPUTS = f"""
WITH entries AS (FROM {parse_messages_sql(LOG_FILE_LINES)} WHERE ts IS NOT NULL AND n_points IS NOT NULL)
SELECT host, log_path, line_no, ts, data_type, n_points FROM entries i
WHERE direction = 'input' AND NOT EXISTS (
    FROM entries o
    WHERE o.direction = 'output' AND o.host = i.host AND o.data_type = i.data_type AND o.n_points = i.n_points
        AND o.ts BETWEEN i.ts AND i.ts + INTERVAL 60 SECOND)
"""

STREAM_LOGS = f"""
WITH own_logs AS (
    SELECT read_at, message FROM {LOG_FILE_LINES}
    UNION ALL SELECT ts, message FROM beat_events WHERE event_type = 'personal_logs'
),
indexed AS (
    SELECT strftime(make_timestamp(epoch_us(read_at)), 'logstash-%Y.%m.%d') AS index_name, parse_ok, n_points
    FROM {parse_messages_sql("own_logs")}
    UNION ALL SELECT index_name, false, NULL FROM {SHIPPED_EVENTS}
)
SELECT index_name, count(*) AS n_events, count(*) FILTER (parse_ok) AS n_parsed,
    try_cast(sum(n_points) AS BIGINT) AS n_points
FROM indexed GROUP BY ALL
"""

DAILY_INDEX_ROUTING = f"""
SELECT index_name, count(*) AS n_events, count(message) AS n_messages,
    min({UTC_TS}) AS first_ts, max({UTC_TS}) AS last_ts
FROM {SHIPPED_EVENTS} GROUP BY ALL
"""

SHIP_CONTAINER_LOGS = rf"""
WITH records AS (
    SELECT DISTINCT *,
        CASE WHEN json_valid(raw_line) THEN CASE WHEN json_type(raw_line) = 'OBJECT' THEN raw_line END END AS doc
    FROM container_log_lines
),
opened AS (SELECT *, doc ->> 'time' AS stated, nullif(string_split(log_path, '/')[-2], '') AS container_id FROM records)
SELECT opened.host, log_path, line_no, container_id, doc IS NOT NULL AS parse_ok,
    make_timestamp(({iso_ns("stated")} // 1000)::BIGINT) AS ts, doc ->> 'stream' AS stream_name,
    if(doc IS NULL, raw_line, regexp_replace(doc ->> 'log', '\n$', '')) AS message,
    container_name, image, container_labels['stage'] AS stage
FROM opened LEFT JOIN containers USING (container_id)
"""

CONTAINER_ERROR_RATES = f"""
SELECT coalesce(image, 'unknown') AS image, date_trunc('hour', ts) AS hour_start, count(*) AS n_lines,
    count(DISTINCT container_id) AS n_containers, count(*) FILTER (stream_name = 'stderr') AS n_errors,
    n_errors / n_lines AS error_share
FROM ({SHIP_CONTAINER_LOGS}) WHERE ts IS NOT NULL GROUP BY 1, 2
"""

CONTAINER_INCIDENTS = f"""
WITH checks AS (
    SELECT container_id, {UTC_TS} AS checked, max(metrics['failing_streak']) > 0 AS failing FROM beat_events
    WHERE metricset = 'healthcheck' AND container_id IS NOT NULL AND NOT isnan(metrics['failing_streak']) GROUP BY ALL
),
counted AS (
    SELECT *, count(*) FILTER (NOT failing) OVER w AS n_passed, lead(checked) OVER w AS next_check
    FROM checks WINDOW w AS (PARTITION BY container_id ORDER BY checked)
),
incidents AS (
    SELECT container_id, min(checked) AS start_ts, max(checked) AS end_ts,
        last(next_check ORDER BY checked) AS recovered_ts, count(*) AS n_checks
    FROM counted WHERE failing GROUP BY container_id, n_passed
)
SELECT i.container_id, start_ts, end_ts, recovered_ts, c.container_name, n_checks, count(e.ts) AS n_errors,
    first(message ORDER BY e.ts, message) FILTER (message IS NOT NULL) AS first_error
FROM incidents i
LEFT JOIN containers c USING (container_id)
LEFT JOIN (FROM ({SHIP_CONTAINER_LOGS}) WHERE stream_name = 'stderr') e
    ON e.container_id = i.container_id AND e.ts BETWEEN start_ts - INTERVAL 60 SECOND AND end_ts
GROUP BY ALL
"""
