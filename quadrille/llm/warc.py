"""Write and read web pages as WARC 1.1 archives, with the file I/O done on executors.

Each record is a separate gzip member, which allows random access by offset. Payloads are deduplicated: a shared
payload is stored once in a response record, and the other pages become revisit records that reference it. Page IDs
are stored in the extension fields ``Page-ID`` and ``Refers-To-Page-ID``.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from itertools import batched, chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.llm.addresses import addressed, store_annotations
from quadrille.llm.frames import AliasedFrame, add_computed_columns
from quadrille.llm.manifests import ManifestFolder
from quadrille.operators.joins import join_aggregated
from quadrille.operators.payloads import map_batches
from quadrille.workspace import materialize, scratch_scope

# Standard WARC profile URI for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_EPOCH = datetime.fromtimestamp(0, UTC)
_GZIP_WBITS = 31

CAPTURE_COLUMNS = (
    "page_id bigint, url string, captured_at timestamp, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, archive string, offset bigint, length bigint"
)


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_record(fields: dict, block: bytes, gzip_level: int) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return zlib.compress(
        b"".join([header.encode(), block, b"\r\n\r\n"]), gzip_level, _GZIP_WBITS
    )


def _record_identity(capture: dict, digest: str) -> tuple[str, str, str]:
    """Derive the record ID, target URI and date deterministically, so a revisit can reference its response record."""
    url = (capture["url"] or b"about:blank").decode(errors="replace")
    target_uri = re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
    date = (
        (_EPOCH + timedelta(microseconds=capture["micros"]))
        .isoformat()
        .replace("+00:00", "Z")
    )
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {date} {capture['page_id']} {digest}').urn}>",
        target_uri,
        date,
    )


def _encode_page_record(page: dict, gzip_level: int) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = _payload_digest(page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        **dict(
            zip(
                ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"),
                _record_identity(page["capture"], digest),
            )
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["capture"]["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        refers_to_fields = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        fields |= dict(zip(refers_to_fields, _record_identity(original, digest)))
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return _encode_record(
        fields, http_header.encode() + (b"" if original else payload), gzip_level
    )


def _encode_warcinfo_record(name: str, gzip_level: int) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return _encode_record(
        fields, b"software: quadrille\r\nformat: WARC File Format 1.1\r\n", gzip_level
    )


@scratch_scope()
def write_archives(
    pages: DataFrame,
    folder: str,
    min_shared_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    gzip_level: int = 6,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    captured_at: str | None = None,
) -> None:
    """Write one record per page, with its UTF-8 HTML as the payload. Archives roll over at ``archive_bytes``.

    Payloads of at least ``min_shared_bytes`` are deduplicated by SHA-256, and the page with the largest ID becomes the
    response record. Payloads are never shuffled: each revisit looks up its response by row address. A task holds a few
    megabytes of pages in memory at a time, or one entire page if it is larger.

    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and spaces and control characters
    in URLs are percent-encoded. Pages with no ``captured_at`` value are dated to the Unix epoch. Null IDs sort lowest.
    Duplicate rows each get a record, and if one is a response, all of them are. Empty input produces an empty
    manifest. Other columns are ignored. Fails if the folder already has a manifest.
    """
    target = ManifestFolder(pages.sparkSession, folder)
    micros = F.unix_micros(
        (F.col(captured_at) if captured_at else F.lit(None)).cast("timestamp")
    )
    capture = F.struct(
        F.col(page_id).cast("bigint").alias("page_id"),
        F.zeroifnull(micros).alias("micros"),
        F.col(url).cast("binary").alias("url"),
    )
    rows = pages.select(
        capture.alias("capture"),
        F.coalesce(F.col(html).cast("binary"), F.lit(b"")).alias("payload"),
    )
    rows = addressed(rows)
    revisits = store_annotations(
        _find_revisits(rows.filter(F.length("payload") >= min_shared_bytes))
    )

    def attach_originals(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk, row_indices, annotations in revisits.beside(batches, "payload"):
            originals = dict(zip(row_indices.tolist(), annotations.to_pylist()))
            yield from (
                page | {"original": originals.get(i)}
                for i, page in enumerate(chunk.to_pylist())
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        page_iter = attach_originals(batches)
        for file_index, first_page in enumerate(page_iter):
            with target.create(file_index, ".warc.gz") as (name, stream):
                bytes_written = stream.write(_encode_warcinfo_record(name, gzip_level))
                for n_records, page in enumerate(chain([first_page], page_iter), 1):
                    bytes_written += stream.write(_encode_page_record(page, gzip_level))
                    if bytes_written >= archive_bytes:
                        break
            yield [[name], [n_records], [bytes_written]]

    target.commit(
        map_batches(
            rows, "file string, n_records bigint, n_bytes bigint", write_partition
        )
    )


def _find_revisits(rows: DataFrame) -> DataFrame:
    """Return the ``address`` of each duplicate page, with the capture fields of the page that stores its payload."""
    hashed = materialize(
        rows.select(
            "address", "capture", F.unhex(F.sha2("payload", 256)).alias("content")
        )
    )
    originals = hashed.groupBy("content").agg(
        F.max("capture").alias("original"), F.count("*").alias("copies")
    )
    joined = join_aggregated(hashed, originals.filter(F.col("copies") > 1), ["content"])
    return joined.filter(F.col("original") != F.col("capture")).select(
        "address", "original.*"
    )


def _iter_gzip_members(file: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    stream = pa.BufferedInputStream(file, 1 << 20)
    offset = 0
    buffer = b""
    while buffer := buffer or stream.read(1 << 14):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            data = buffer or stream.read(1 << 14)
            if not data:
                raise ValueError(f"the archive ends inside the record at byte {offset}")
            parts.append(decompressor.decompress(data))
            buffer = decompressor.unused_data
            length += len(data) - len(buffer)
        yield offset, length, b"".join(parts)
        offset += length


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record or HTTP response into headers keyed by lowercase name and a possibly truncated body."""
    header, _, body = message.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    fields = {name.lower(): value.strip(" ") for name, _, value in lines}
    return fields, body[: int(fields["content-length"])]


def _iter_captures(
    source: ManifestFolder, archive: str, n_records: int
) -> Iterator[tuple]:
    with source.open(archive) as file:
        for offset, length, record in _iter_gzip_members(file):
            fields, block = _parse_message(record)
            if (record_type := fields["warc-type"]) not in ("response", "revisit"):
                continue
            (http_headers, payload), digest = _parse_message(block), fields[
                "warc-payload-digest"
            ].removeprefix("sha1:")
            if record_type == "response" and _payload_digest(payload) != digest:
                raise ValueError(
                    f"the payload at byte {offset} of {archive} does not match its digest"
                )
            page_id, refers_to = (
                int(fields[name]) if name in fields else None
                for name in ("page-id", "refers-to-page-id")
            )
            url, captured_at = fields["warc-target-uri"], datetime.fromisoformat(
                fields["warc-date"]
            )
            yield page_id, url, captured_at, record_type, refers_to, int(
                http_headers["content-length"]
            ), digest, archive, offset, length
            n_records -= 1
    if n_records:
        raise ValueError(
            f"{archive} does not have the number of records that its manifest states"
        )


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives, one per task, returning a `CAPTURE_COLUMNS` row for each response and revisit record.

    The size and digest (Base32 SHA-1) describe the full payload, even for revisits. A corrupt or truncated archive
    raises an error.
    """
    source = ManifestFolder(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for captures in batched(
                _iter_captures(source, entry["file"], entry["n_records"]), 10_000
            ):
                yield list(zip(*captures))

    return map_batches(
        source.file_per_task(source.manifest(spark)), CAPTURE_COLUMNS, read_partition
    )


def fetch_payloads(requested: DataFrame, captures: DataFrame, folder: str) -> DataFrame:
    """Add ``payload`` to ``requested``, a subset of ``captures``, by reading one response record per row by offset."""
    source = ManifestFolder(requested.sparkSession, folder)
    aliased = AliasedFrame(requested, ["payload"])

    def read_payload(location: dict) -> bytes:
        with source.open(location["archive"]) as file:
            record = zlib.decompress(
                file.read_at(location["length"], location["offset"]), _GZIP_WBITS
            )
        return _parse_message(_parse_message(record)[1])[1]

    digest_col = aliased["payload_digest"]
    location = F.array(F.min(F.struct("archive", "offset", "length"))).alias("place")
    responses = (
        captures.filter("record_type = 'response'")
        .groupBy(F.col("payload_digest").alias(digest_col))
        .agg(location)
    )
    joined = join_aggregated(aliased.rows, responses, [digest_col])
    fetched = add_computed_columns(
        joined,
        "place",
        "payload binary",
        lambda locations: [[*map(read_payload, locations.flatten().to_pylist())]],
        chunk_size=64,
    )
    return aliased.restore(fetched, "payload")
