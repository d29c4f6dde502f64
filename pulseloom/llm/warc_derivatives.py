"""Derive metadata (WAT) and plain-text (WET) records from WARC response records.

Each derived record references its source response, and the metadata record also references the conversion
record. Record ids are derived deterministically from the response, so task retries are idempotent.
No shuffle is required.
"""

import base64
import hashlib
import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pulseloom.llm.arrays import slice_batches_by_bytes
from pulseloom.llm.corpus import map_batches
from pulseloom.llm.warc import field, read_records, with_headers, write_records
from pulseloom.llm.web_pages import (
    MAX_DECOMPRESSED_BYTES,
    parse_fields,
    parse_response,
    read_page,
)

_DERIVATIVE_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "concurrent_to": pa.string(),
        "block": pa.binary(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "source_block_digest": pa.string(),
        "source_payload_digest": pa.string(),
        "source_intact": pa.bool_(),
        "problem": pa.string(),
    }
)
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def derive_records(
    records: DataFrame, max_unpacked_bytes: int = MAX_DECOMPRESSED_BYTES
) -> DataFrame:
    """Return a ``metadata`` record per response, plus a ``conversion`` record if its payload is readable as text.

    The metadata is JSON containing all WARC and HTTP headers of the response, its digests, and the page's
    title, links and meta elements. In addition to ``headers`` and ``block``, each row has ``record_type``,
    ``record_id``, ``concurrent_to`` and these columns describing the response: ``refers_to``, ``target_uri``,
    ``date``, its block and payload digests (computed if not declared), ``source_intact`` (whether the declared
    digests match, null if none can be verified), and ``problem`` if the conversion is missing or incomplete.

    Corrupt input is never silently dropped. Any row the reader flagged with ``damage`` gets a metadata record
    with that value as its ``problem``, and truncated pages are partially converted. A payload that would
    decompress to more than ``max_unpacked_bytes`` is reported as ``compression_bomb``.

    Valid non-response records and rows with null headers are skipped. A null block is treated as empty, an empty
    page produces an empty conversion, and long pages are converted in full. A response without an id is referenced
    by its digest. Duplicate responses produce duplicate output records. Other columns are ignored.
    """

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, columns=("headers", "block")):
            sources = zip(
                *(column.to_numpy(False) for column in batch.columns), strict=True
            )
            derived = [
                record
                for source in sources
                for record in _generate_derivatives(*source, max_unpacked_bytes)
            ]
            yield pa.record_batch(
                list(zip(*derived, strict=True)), schema=_DERIVATIVE_SCHEMA
            )

    is_from_reader = {"path", "damage"} <= set(records.columns)
    sources = records.select(
        "headers",
        F.coalesce("block", F.lit(b"")).alias("block"),
        *(
            (F.col(name) if is_from_reader else F.lit(None)).cast("string").alias(name)
            for name in ("path", "damage")
        ),
    ).where(
        (field("WARC-Type") == "response")
        | F.expr("headers IS NOT NULL AND damage IS NOT NULL")
    )
    is_metadata = F.col("record_type") == "metadata"
    return with_headers(
        map_batches(sources, derive_batches, from_arrow_schema(_DERIVATIVE_SCHEMA)),
        {
            "WARC-Type": F.col("record_type"),
            "WARC-Record-ID": F.col("record_id"),
            "WARC-Date": F.coalesce("date", F.lit(_UNKNOWN_DATE)),
            "WARC-Target-URI": F.col("target_uri"),
            "WARC-Refers-To": F.col("refers_to"),
            "WARC-Concurrent-To": F.col("concurrent_to"),
            "WARC-Source-Block-Digest": F.col("source_block_digest"),
            "WARC-Source-Payload-Digest": F.col("source_payload_digest"),
            "Content-Type": F.when(is_metadata, "application/json").otherwise(
                "text/plain; charset=utf-8"
            ),
        },
    )


def derive_archive(
    spark: SparkSession, input_folder: str, output_folder: str, compress: bool = True
) -> None:
    """Read the WARC files in ``input_folder`` and write their derived records to a new ``output_folder``."""
    write_records(
        derive_records(read_records(spark, input_folder)), output_folder, compress
    )


def _generate_derivatives(
    headers: str, block: bytes, path: str | None, damage: str | None, max_bytes: int
) -> Iterator[tuple]:
    warc_fields = parse_fields(headers)
    response = parse_response(block)
    header_map = {name.lower(): value for name, value in reversed(warc_fields)}
    block_digest, block_valid = _check_digest(
        header_map.get("warc-block-digest"), block
    )
    payload_digest, payload_valid = _check_digest(
        header_map.get("warc-payload-digest"), response.payload
    )
    digests_valid = min(
        (valid for valid in (block_valid, payload_valid) if valid is not None),
        default=None,
    )
    try:
        page, problem = read_page(response, max_bytes) if headers else None, damage
    except ValueError as error:
        page, problem = None, damage or str(error)

    refers_to = (
        header_map.get("warc-record-id")
        or f"<urn:{_check_digest(None, f'{headers or path}'.encode() + block)[0]}>"
    )
    conversion_id = page and _derive_record_id("conversion", refers_to)
    target_uri = header_map.get("warc-target-uri")
    date = header_map.get("warc-date")
    source_values = (
        refers_to,
        target_uri,
        date,
        block_digest,
        payload_digest,
        digests_valid,
        problem,
    )
    http_metadata = {
        "Response-Message": {"Status": response.status},
        "Headers": _group_fields_by_name(response.fields),
        "Entity-Length": len(response.payload),
        "Entity-Digest": payload_digest,
        "HTML-Metadata": page
        and {"Head": {"Title": page.title, "Metas": page.metas}, "Links": page.links},
    }
    payload_metadata = {
        "Actual-Content-Length": len(block),
        "Block-Digest": block_digest,
        "Digests-Hold": digests_valid,
        "Conversion-Problem": problem,
        "HTTP-Response-Metadata": http_metadata,
    }
    envelope = {
        "Format": "WARC",
        "WARC-Header-Metadata": _group_fields_by_name(warc_fields),
        "Payload-Metadata": payload_metadata,
    }
    metadata = json.dumps(
        {"Envelope": envelope} | ({"Container": {"Filename": path}} if damage else {})
    ).encode()
    yield "metadata", _derive_record_id(
        "metadata", refers_to
    ), conversion_id, metadata, *source_values
    if page:
        yield "conversion", conversion_id, None, page.text.encode(), *source_values


def _derive_record_id(record_type: str, refers_to: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to}#{record_type}').urn}>"


def _check_digest(declared: str | None, content: bytes) -> tuple[str, bool | None]:
    """Verify a declared base32 or hex digest against the content and return ``(digest, is_valid)``.

    If no digest is declared, a SHA-1 digest is computed. ``is_valid`` is None if verification isn't possible.
    """
    if not declared:
        return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}", None
    algorithm, _, value = declared.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return declared, None
    digest = hashlib.new(algorithm, content).digest()
    return declared, value.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )


def _group_fields_by_name(fields: list[tuple[str, str]]) -> dict[str, str | list[str]]:
    """Map each field name to its value, or to a list of values if the field is repeated."""
    grouped: dict[str, list[str]] = {}
    for name, value in fields:
        grouped.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in grouped.items()
    }
