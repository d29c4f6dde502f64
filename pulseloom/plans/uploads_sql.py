"""Plain SQL implementations of the upload queries."""

from pulseloom.plans.common_sql import iso_ns

ENVELOPES = """documents_sent AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
    FROM uploads
),
envelopes AS (
    SELECT file_name, received_at, strlen(body) AS n_bytes, doc IS NOT NULL AS readable,
        doc ->> 'type' AS signal_type, doc ->> 'user' AS user_id, doc ->> 'device_address' AS device_address,
        CASE WHEN json_type(doc, '$.data') = 'ARRAY' THEN doc ->> '$.data[*]' END AS lines,
        CASE signal_type WHEN 'MotionAccelerometer' THEN 5 WHEN 'MotionGyroscope' THEN 4 WHEN 'RrInterval' THEN 2
        END AS width
    FROM documents_sent
)"""

RUN_HOUR = "date_trunc('hour', make_timestamp(epoch_us(received_at)))"

SAMPLES = rf"""{ENVELOPES},
sample_lines AS (
    SELECT file_name, width, (generate_subscripts(lines, 1) - 1)::INT AS pos, string_split(unnest(lines), ' ') AS tokens
    FROM envelopes
),
typed_lines AS (
    SELECT file_name, pos, len(tokens) AS n_tokens, tokens[5] AS sensibility,
        try_cast({iso_ns("tokens[1]")} AS BIGINT) AS raw_ts_ns,
        try_cast(nullif(tokens[2], 'NaN') AS DOUBLE) AS x,
        try_cast(nullif(tokens[3], 'NaN') AS DOUBLE) AS y,
        try_cast(nullif(tokens[4], 'NaN') AS DOUBLE) AS z,
        raw_ts_ns IS NULL OR (width = 2 AND x IS NULL) OR len([
            token FOR token IN tokens[2:4] IF NOT regexp_full_match(token, 'NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        ]) > 0 AS bad
    FROM sample_lines
),
ledger AS (
    SELECT file_name, signal_type, user_id, device_address,
        {RUN_HOUR} AS run_hour,
        CASE WHEN signal_type IS NULL OR user_id IS NULL OR device_address IS NULL THEN 'open_error'
            WHEN width IS NULL THEN 'unknown_type'
            WHEN lines IS NULL OR any_bad OR widest <> width THEN 'convert_error' END AS reason,
        if(reason IS NULL, len(lines), 0) AS n_samples
    FROM envelopes
    LEFT JOIN (SELECT file_name, bool_or(bad) AS any_bad, max(n_tokens) AS widest FROM typed_lines GROUP BY ALL)
    USING (file_name)
),
samples AS (FROM typed_lines JOIN ledger USING (file_name) WHERE reason IS NULL),
beats AS (SELECT * EXCLUDE (x, y, z), x AS rr_ms FROM samples WHERE signal_type = 'RrInterval'),
motion AS (
    SELECT *, if(signal_type = 'MotionGyroscope', 'gyro', 'acm') AS signal,
        shifts + max(raw_ts_ns - shifts) OVER (PARTITION BY file_name, phase ORDER BY shifts) AS ts_ns
    FROM (
        SELECT *, (raw_ts_ns % 123456 + 123456) % 123456 AS phase,
            123456 * row_number() OVER (PARTITION BY file_name, phase ORDER BY raw_ts_ns, pos) AS shifts
        FROM samples WHERE signal_type <> 'RrInterval')
)"""

_DAY_NS = 86_400 * 10**9
LENIENT_BREAK = (
    f"(gap % {_DAY_NS} + {_DAY_NS}) % {_DAY_NS} >= 3000000000 AND NOT is_last"
)
STRICT_BREAK = "gap < 0 OR gap >= 3000000000"


def build_time_repair_sql(
    partition_keys: str, break_condition: str = LENIENT_BREAK
) -> str:
    """Build the CTEs that correct beat timestamps. The final CTE is named ``repaired``."""
    return f"""gaps AS (
        SELECT *, raw_ts_ns - lag(raw_ts_ns) OVER w AS gap, lead(pos) OVER w IS NULL AS is_last
        FROM beats WINDOW w AS (PARTITION BY {partition_keys} ORDER BY file_name, pos)
    ),
    segmented AS (
        SELECT *, gap IS NULL OR ({break_condition}) AS starts,
            sum(starts::INT) OVER (PARTITION BY {partition_keys} ORDER BY file_name, pos)::BIGINT AS segment_no
        FROM gaps
    ),
    first_devices AS (
        SELECT {partition_keys}, arg_min(device_address, file_name) AS first_device
        FROM ledger WHERE reason IS NULL AND signal_type = 'RrInterval' GROUP BY ALL
    ),
    repaired AS (
        SELECT *, sum(if(starts, 0, round(rr_ms * 1000)::BIGINT)) OVER w AS elapsed_us,
            (first_value(raw_ts_ns) OVER w + 1000 * elapsed_us)::BIGINT AS ts_ns
        FROM segmented JOIN first_devices USING ({partition_keys})
        WINDOW w AS (PARTITION BY {partition_keys}, segment_no ORDER BY file_name, pos)
    )"""


SCAN_ENVELOPES = f"""
WITH {ENVELOPES}
SELECT file_name, n_bytes, readable, signal_type, user_id, device_address, len(lines) AS n_lines FROM envelopes
"""

FILES_BY_USER = """
SELECT split_part(file_name, '_', 1) AS user_prefix, count(*) AS n_files,
    list(file_name ORDER BY file_name) AS file_names
FROM uploads WHERE contains(file_name, 'RrInterval') GROUP BY ALL
"""

HEARTBEAT_FILE_ORDER = f"""
SELECT user_prefix, generate_subscripts(file_names, 1) AS file_no, n_files, unnest(file_names) AS file_name
FROM ({FILES_BY_USER})
"""

RESENT_UPLOADS = """
SELECT file_name, first_value(file_name) OVER w AS original_file,
    (epoch_us(received_at) - epoch_us(first_value(received_at) OVER w)) // 1000 AS delay_ms
FROM uploads WHERE body <> ''
WINDOW w AS (PARTITION BY body ORDER BY received_at, file_name)
QUALIFY row_number() OVER w > 1
"""

ROUTE_BY_TYPE = f"""
WITH {SAMPLES}
SELECT signal_type,
    CASE WHEN reason IS NOT NULL THEN 'quarantine' WHEN signal_type = 'RrInterval' THEN 'rri_points'
        WHEN signal_type = 'MotionGyroscope' THEN 'gyro_points' ELSE 'acm_points' END AS destination,
    reason, count(*) AS n_files, sum(n_samples)::BIGINT AS n_samples
FROM ledger GROUP BY ALL
"""

BAD_UPLOAD_LINES = f"""
WITH {SAMPLES}
SELECT file_name, signal_type, device_address, len(lines) AS n_lines, pos, lines[pos + 1] AS line,
    CASE WHEN lines IS NULL THEN 'no_data_array' WHEN bad OR n_tokens > width THEN 'bad_line'
        WHEN max(n_tokens) OVER (PARTITION BY file_name) < width THEN 'all_lines_short' END AS problem
FROM envelopes LEFT JOIN typed_lines USING (file_name)
SEMI JOIN (FROM ledger WHERE reason = 'convert_error') USING (file_name)
QUALIFY problem IS NOT NULL
"""

MISNAMED_UPLOADS = rf"""
WITH {ENVELOPES}
SELECT file_name, user_id, signal_type, NOT starts_with(file_name, user_id || '_') AS wrong_user,
    NOT regexp_matches(
        if(wrong_user IS FALSE, file_name[length(user_id) + 2:], file_name[strpos(file_name, '_') + 1:]),
        '^' || regexp_escape(signal_type) || '(_|(\.json)?$)'
    ) AS wrong_type
FROM envelopes WHERE wrong_user OR wrong_type
"""

INGEST_RUN_STATS = f"""
WITH {SAMPLES},
chunks AS (
    SELECT run_hour, user_id, ceil(count(*) / 5000) AS n FROM beats GROUP BY ALL
)
SELECT run_hour, count(*) AS n_files, count(reason) AS n_failed, sum(n_samples)::BIGINT AS n_samples,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM chunks WHERE chunks.run_hour = ledger.run_hour) AS n_rri_chunks
FROM ledger GROUP BY run_hour
"""

DECODE_ACM = f"""
WITH {SAMPLES}
SELECT file_name, pos, user_id, device_address, make_timestamp(raw_ts_ns // 1000) AS ts, raw_ts_ns AS ts_ns,
    x AS x_acm, y AS y_acm, z AS z_acm, sensibility
FROM samples WHERE signal_type = 'MotionAccelerometer'
"""

DECODE_GYRO = f"""
WITH {SAMPLES}
SELECT file_name, pos, user_id, device_address, make_timestamp(raw_ts_ns // 1000) AS ts, raw_ts_ns AS ts_ns,
    x AS x_gyro, y AS y_gyro, z AS z_gyro
FROM samples WHERE signal_type = 'MotionGyroscope'
"""

DECODE_RRI = f"""
WITH {SAMPLES}
SELECT file_name, pos, user_id, device_address,
    row_number() OVER (PARTITION BY user_id ORDER BY file_name, pos) AS beat_no, raw_ts_ns, rr_ms
FROM beats
"""

DUPLICATE_TIMESTAMPS = f"""
WITH {SAMPLES}
SELECT file_name, raw_ts_ns, count(*) AS n_samples, min(pos) AS first_pos FROM motion GROUP BY ALL HAVING count(*) > 1
"""

UNIQUE_TIMESTAMPS = (
    f"WITH {SAMPLES} SELECT file_name, pos, raw_ts_ns, ts_ns FROM motion"
)

RRI_CORRECTED = f"""
WITH {SAMPLES}, {build_time_repair_sql("user_id")}
SELECT file_name, pos, user_id, rr_ms, raw_ts_ns, ts_ns FROM repaired
"""

RRI_CORRECTED_STRICT = f"""
WITH {SAMPLES}, {build_time_repair_sql("user_id, device_address", STRICT_BREAK)}
SELECT file_name, pos, user_id, device_address, rr_ms, raw_ts_ns, ts_ns FROM repaired
"""

RRI_SEGMENTS = f"""
WITH {SAMPLES}, {build_time_repair_sql("user_id")}
SELECT user_id, segment_no, min(file_name) AS first_file, count(*) AS n_beats,
    first(ts_ns ORDER BY file_name, pos) AS start_ns, last(ts_ns ORDER BY file_name, pos) AS end_ns,
    max(abs(ts_ns - raw_ts_ns)) AS max_drift_ns
FROM repaired GROUP BY ALL
"""
