"""Explicit schemas for the input tables. Schema inference is never used."""

from pulseloom.signals import ACM, SIGNALS, Signal

LINE_KEY = ("host", "log_path", "line_no")
LOG_LINE = "host string, log_path string, line_no bigint"
SENSOR_TAGS = "user_id string, device_address string"


def point_schema(signal: Signal) -> str:
    field_defs = [f"{name} double" for name in signal.fields] + [
        f"{name} string" for name in signal.text_fields
    ]
    return f"{SENSOR_TAGS}, ts timestamp, ts_ns bigint, {', '.join(field_defs)}, written_at timestamp"


SCHEMAS = {
    "uploads": "file_name string, received_at timestamp, body string",
    **{signal.table: point_schema(signal) for signal in SIGNALS},
    "acm_writes": f"write_seq bigint, {point_schema(ACM)}",
    "write_stats": "host string, ts timestamp, point_req bigint, write_error bigint",
    "runtime_stats": (
        "host string, ts timestamp, heap_alloc bigint, heap_sys bigint, heap_in_use bigint, "
        "pause_total_ns bigint, frees bigint, sys bigint"
    ),
    "ingest_log_lines": f"{LOG_LINE}, read_at timestamp, message string",
    "container_log_lines": f"{LOG_LINE}, raw_line string",
    "beat_events": (
        "ts timestamp, host string, event_type string, beat string, beat_version string, "
        "container_id string, message string, metricset string, metrics map<string,double>"
    ),
    "containers": (
        "container_id string, host string, container_name string, image string, "
        "container_labels map<string,string>"
    ),
}
