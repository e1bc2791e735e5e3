"""Derive metadata and plain-text records from the response records in web archives (WARC).

Each row holds one complete record in the binary column ``record``. None of these operations require a shuffle.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, substring

from imagetune import session
from imagetune.llm import html_text, texts, warc_format
from imagetune.llm.warc_format import Message

MAX_DECOMPRESSED_BYTES = 256 << 20
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_DERIVED_SCHEMA = (
    "warc_type string, record_id string, refers_to string, target_uri string, source_digest string, "
    "digests_match boolean, problem string, block_start int, record binary"
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all uncompressed or gzip-compressed archives under ``path`` into ``path, number, record`` rows.

    Each file must fit in a single row (under 2 GB) and is decompressed one record at a time. Invalid data between
    records and the point where a corrupt file becomes unreadable also produce rows, which :func:`derive_records`
    reports.
    """

    def iter_records(path: str, content: pa.Buffer) -> Iterator[dict]:
        stream = io.BufferedReader(pa.BufferReader(content))
        index = -1
        try:
            is_gzip = stream.peek(2).startswith(b"\x1f\x8b")
            for index, record in enumerate(
                warc_format.split_records(gzip.open(stream) if is_gzip else stream)
            ):
                yield {"path": path, "number": index, "record": record}
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield {"path": path, "number": index + 1}

    def split_archives(batch: pa.RecordBatch) -> Iterator[dict]:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            yield from _batch_rows(
                iter_records(path, content.as_buffer()), ("path", "number", "record")
            )

    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return texts.map_batches(
        files_df.select("path", "content"),
        split_archives,
        "path string, number long, record binary",
    )


def derive_records(records: DataFrame, *, record: str = "record") -> DataFrame:
    """Derive a ``metadata`` record for each response and a plain-text ``conversion`` record for each page.

    Both reference the response in ``WARC-Refers-To`` and each other in ``WARC-Concurrent-To``, and inherit its target
    URI, date and digests. The metadata is JSON containing all of the response's WARC and HTTP headers, in order, and
    the page's title, links and meta tags. Ids are derived from the response, so they are deterministic across reruns
    and task retries, and duplicate rows produce duplicate records.

    Output columns: ``warc_type``, ``record_id``, ``refers_to``, ``target_uri``; ``source_digest``, the payload digest;
    ``digests_match``, whether the response's declared digests are valid (null if it declares none); ``problem``; the
    full ``record``; and its content block as ``content``.

    Pages are converted in full, and an empty page produces empty text. Non-response records are skipped. A null or
    malformed record produces one row with only ``problem`` set. To keep a decompression bomb from failing the job,
    content that cannot be decompressed or expands beyond :data:`MAX_DECOMPRESSED_BYTES` produces a metadata record
    with ``problem`` set. Other input columns are ignored, and empty input produces empty output.
    """
    column_names = session.arrow_schema(_DERIVED_SCHEMA).names

    def derive_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        return _batch_rows(
            (
                row
                for source in batch["record"]
                for row in _derive_from_record(source.as_py() or b"")
            ),
            column_names,
        )

    derived_df = texts.map_batches(
        records.select(col(record).cast("binary").alias("record")),
        derive_batch,
        _DERIVED_SCHEMA,
    )
    block_length = length("record") - col("block_start") - len(warc_format.RECORD_END)
    content = substring("record", col("block_start") + 1, block_length).cast("string")
    return derived_df.withColumn("content", content).drop("block_start")


def write_archives(derived_df: DataFrame, path: str) -> None:
    """Write records to a new directory as gzip-compressed WARC files, partitioned by ``warc_type``."""
    unterminated_record = substring("record", 1, length("record") - 1).cast("string")
    lines_df = derived_df.filter(col("record").isNotNull()).select(
        "warc_type", unterminated_record
    )
    lines_df.write.partitionBy("warc_type").text(path, compression="gzip", lineSep="\n")


def _batch_rows(rows: Iterable[dict], column_names: Iterable[str]) -> Iterator[dict]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("record", b""))
        if buffered_bytes >= texts.BATCH_BYTES:
            yield {
                name: [buffered_row.get(name) for buffered_row in buffer]
                for name in column_names
            }
            buffer, buffered_bytes = [], 0
    yield {
        name: [buffered_row.get(name) for buffered_row in buffer]
        for name in column_names
    }


def _derive_from_record(raw_record: bytes) -> Iterator[dict]:
    try:
        source = warc_format.parse_record(raw_record)
    except ValueError as error:
        yield {"problem": str(error)}
        return
    if (source.get("WARC-Type") or "").lower() != "response":
        return

    is_http = source.body.startswith(b"HTTP/")
    response = (
        warc_format.parse_message(source.body)
        if is_http
        else Message("", [], source.body)
    )
    payload = warc_format.decode_chunked_body(response)
    digest_checks = {
        warc_format.digest_matches(source.get("WARC-Block-Digest"), source.body),
        warc_format.digest_matches(
            source.get("WARC-Payload-Digest"), payload, response.body
        ),
    } - {None}
    source_info = {
        "refers_to": source.get("WARC-Record-ID"),
        "target_uri": source.get("WARC-Target-URI"),
        "source_digest": source.get("WARC-Payload-Digest")
        or warc_format.digest(payload),
        "digests_match": all(digest_checks) if digest_checks else None,
    }
    try:
        page = _parse_payload(
            payload,
            response.get("Content-Encoding"),
            (response if is_http else source).get("Content-Type"),
        )
    except ValueError as error:
        page, source_info["problem"] = None, str(error)

    blocks = {
        "metadata": (
            "application/json",
            _build_metadata_json(source, response, page, source_info),
        )
    }
    if page:
        blocks["conversion"] = ("text/plain; charset=utf-8", page.text)
    record_digest = warc_format.digest(raw_record)
    record_ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_digest}#{warc_type}').urn}>"
        for warc_type in blocks
    }
    inherited_headers = [
        ("WARC-Date", source.get("WARC-Date")),
        ("WARC-Target-URI", source_info["target_uri"]),
        ("WARC-Refers-To", source_info["refers_to"]),
        ("WARC-Truncated", source.get("WARC-Truncated")),
        ("WARC-Source-Block-Digest", source.get("WARC-Block-Digest")),
        ("WARC-Source-Payload-Digest", source_info["source_digest"]),
    ]
    for warc_type, (content_type, text) in blocks.items():
        concurrent_headers = [
            ("WARC-Concurrent-To", other_id)
            for other_id in record_ids.values()
            if other_id != record_ids[warc_type]
        ]
        id_headers = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", record_ids[warc_type]),
        ]
        headers = [
            *id_headers,
            *inherited_headers,
            *concurrent_headers,
            ("Content-Type", content_type),
        ]
        record = warc_format.serialize_record(headers, block := text.encode())
        block_start = len(record) - len(block) - len(warc_format.RECORD_END)
        yield {
            "warc_type": warc_type,
            "record_id": record_ids[warc_type],
            "block_start": block_start,
            "record": record,
            **source_info,
        }


def _parse_payload(
    payload: bytes, content_encoding: str | None, content_type: str | None
) -> html_text.Page | None:
    """Parse an HTML or plain-text payload, or return None for other content.

    A payload with no content type is parsed as HTML if it starts with markup.
    """
    media_type = (content_type or "").partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain", ""):
        return None
    text = html_text.decode(
        warc_format.decompress(payload, content_encoding, MAX_DECOMPRESSED_BYTES),
        content_type or "",
    )
    if media_type == "text/plain":
        return html_text.Page(text, None, [], [])
    return (
        html_text.parse_html(text)
        if media_type or text.lstrip().startswith("<")
        else None
    )


def _build_metadata_json(
    source: Message, response: Message, page: html_text.Page | None, source_info: dict
) -> str:
    metadata = {
        "warc": {"version": source.first_line, "headers": source.fields},
        "http": {"status_line": response.first_line, "headers": response.fields},
        "payload": {
            "length": len(response.body),
            **{name: source_info[name] for name in ("source_digest", "digests_match")},
        },
        "page": page
        and {"title": page.title, "links": page.links, "metas": page.metas},
    }
    return json.dumps(metadata, ensure_ascii=False, separators=(",", ":"))
