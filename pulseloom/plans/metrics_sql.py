"""The service and container dashboard queries in plain SQL."""

from pulseloom.plans.common_sql import UTC_MINUTE, UTC_TS

METRICS = """metric_entries AS (
    SELECT host, container_id, ts, metricset, unnest(map_keys(metrics)) AS metric,
        nullif(unnest(map_values(metrics)), 'NaN'::DOUBLE) AS reading
    FROM beat_events WHERE metricset IS NOT NULL
),
usable AS (SELECT *, metricset || '.' || metric AS name FROM metric_entries WHERE reading IS NOT NULL),
of_database AS (FROM usable SEMI JOIN (FROM containers WHERE container_name = 'influxdb') USING (container_id))"""


def build_rate_sql(table: str, partition_keys: str, counter: str, alias: str) -> str:
    """Build a query for a counter's per-second rate of change between consecutive readings."""
    return f"""
    SELECT {partition_keys}, {UTC_TS} AS ts,
        ({counter} - lag({counter}) OVER w) / ((epoch_us(ts) - lag(epoch_us(ts)) OVER w) / 1e6) AS {alias}
    FROM {table} WHERE {counter} IS NOT NULL
    WINDOW w AS (PARTITION BY {partition_keys} ORDER BY ts)
    QUALIFY row_number() OVER w > 1
    """


WRITE_RATE = build_rate_sql("write_stats", "host", "point_req", "points_per_second")

GC_PAUSE_RATE = build_rate_sql(
    "runtime_stats", "host", "pause_total_ns", "pause_ns_per_second"
)

RUNTIME_MEMORY = f"""
SELECT host, {UTC_TS} AS ts, heap_alloc, heap_sys, heap_in_use - heap_alloc AS fragmentation, frees, sys
FROM runtime_stats WHERE coalesce(heap_alloc, heap_sys, frees, sys) IS NOT NULL
"""

WRITE_ERROR_SUM = """
SELECT sum(write_error)::BIGINT AS error_sum, coalesce(error_sum::VARCHAR, 'N/A') AS shown FROM write_stats
"""

SERVICE_RESTARTS = f"""
WITH marked AS (
    SELECT *, coalesce(point_req < lag(point_req) OVER (PARTITION BY host ORDER BY ts), true) AS starts
    FROM write_stats WHERE point_req IS NOT NULL
),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY host ORDER BY ts)::BIGINT AS life_no FROM marked)
SELECT host, life_no, min({UTC_TS}) AS first_ts, max({UTC_TS}) AS last_ts, count(*) AS n_readings,
    max(point_req) - min(point_req) AS n_points, max(write_error) - min(write_error) AS n_errors
FROM numbered GROUP BY ALL
"""

SCAN_CONTAINER_METRICS = f"""
WITH {METRICS}
SELECT host, container_id, {UTC_TS} AS ts, metricset, metric, reading FROM metric_entries
WHERE metricset IN ('container', 'cpu', 'diskio', 'healthcheck', 'info', 'image', 'memory', 'network')
"""

CONTAINER_USAGE = f"""
WITH {METRICS}
SELECT container_id, {UTC_MINUTE} AS minute_start, container_name,
    avg(reading) FILTER (metricset = 'cpu') AS avg_cpu_pct, max(reading) FILTER (metricset = 'cpu') AS max_cpu_pct,
    avg(reading) FILTER (metricset = 'memory') AS avg_memory_bytes,
    max(reading) FILTER (metricset = 'memory') AS max_memory_bytes
FROM usable LEFT JOIN containers USING (container_id)
WHERE container_id IS NOT NULL AND name IN ('cpu.total_pct', 'memory.usage_bytes') GROUP BY ALL
"""

CONTAINER_COUNT = f"""
SELECT host, {UTC_MINUTE} AS minute_start, count(DISTINCT container_id) AS n_containers
FROM beat_events WHERE metricset IS NOT NULL GROUP BY ALL
"""

CONTAINER_IO_RATES = f"""
WITH {METRICS},
counters AS (
    SELECT container_id, metric, ts, max(reading) AS total FROM usable
    WHERE container_id IS NOT NULL
        AND name IN ('diskio.read_bytes', 'diskio.write_bytes', 'network.in_bytes', 'network.out_bytes')
    GROUP BY ALL
)
SELECT container_id, metric, ts, if(speed < 0, NULL, speed) AS bytes_per_second
FROM ({build_rate_sql("counters", "container_id, metric", "total", "speed")})
"""

DATABASE_CONTAINER_USAGE = f"""
WITH {METRICS}
SELECT host, {UTC_MINUTE} AS minute_start, metricset, metric, count(*) AS n_readings, avg(reading) AS avg_value,
    max(reading) AS max_value
FROM of_database GROUP BY ALL
"""

DATABASE_LOAD_PROFILE = f"""
WITH {METRICS},
rates AS (
    SELECT host, {UTC_MINUTE} AS minute_start, avg(points_per_second) AS avg_points_per_second
    FROM ({WRITE_RATE}) WHERE points_per_second >= 0 GROUP BY ALL
),
heaps AS (
    SELECT host, {UTC_MINUTE} AS minute_start, max(heap_alloc) AS max_heap_alloc
    FROM runtime_stats WHERE heap_alloc IS NOT NULL GROUP BY ALL
),
loads AS (
    SELECT host, {UTC_MINUTE} AS minute_start, avg(reading) AS avg_cpu_pct
    FROM of_database WHERE name = 'cpu.total_pct' GROUP BY ALL
)
SELECT * FROM rates FULL JOIN heaps USING (host, minute_start) FULL JOIN loads USING (host, minute_start)
"""

STREAM_CONTAINER_USAGE = f"""
WITH {METRICS},
once AS (
    SELECT DISTINCT container_id, ts, reading FROM usable WHERE name = 'cpu.total_pct' AND container_id IS NOT NULL
),
windowed AS (SELECT *, {UTC_MINUTE} + to_minutes(unnest([1, 2, 3, 4, 5])) AS window_end FROM once)
SELECT container_id, window_end, count(*) AS n_readings, avg(reading) AS avg_cpu_pct, max(reading) AS max_cpu_pct
FROM windowed GROUP BY ALL
"""
