"""Web pages as WARC archives with an index of byte ranges, and back.

Archives are written by tasks through ``pyarrow.fs``, which reaches local,
HDFS, S3 and GCS folders alike, so the folder must be one that all executors
share. Each task writes a file of its own name; the index that Spark commits
names the files of the tasks that count, so a task run twice does no harm.
Every record is a gzip member of its own, so each can be read by itself and
the archives take a fraction of the pages' room.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverclimate.llm.tables import stored
from riverclimate.session import checkpoint_dir

RECORD_ID = "urn:x-page:"
INDEX = "page_id bigint, url string, record_type string, payload_digest string, archive string, offset bigint, length bigint"
#: Records closer than GAP bytes are read together, up to RUN bytes at once.
GAP, RUN = 64 << 10, 16 << 20
#: Pages shrink little more at higher levels, which take several times as long.
GZIP, LEVEL = 16 + zlib.MAX_WBITS, 1


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC payload digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _file_system(path: str):
    from pyarrow import fs

    system, inner = fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))
    return system, inner


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record: a response, or a revisit that holds the HTTP headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
             "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest}",
             f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{RECORD_ID}{refers_to}>"]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def compressed(raw: bytes) -> bytes:
    """A record as a gzip member, as ``.warc.gz`` archives hold it."""
    packer = zlib.compressobj(LEVEL, wbits=GZIP)
    return packer.compress(raw) + packer.flush()


def parse_record(raw: bytes) -> dict:
    """Fields of a record made by ``record``; a payload that does not match its digest raises."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    if kind == "response" and (payload_digest(body) != digest or len(body) != size):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(x) if (x := fields.get(name, "").removeprefix(f"<{RECORD_ID}").rstrip(">")) else None
    return {"page_id": number("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest, "record_type": kind,
            "refers_to": number("WARC-Refers-To"), "payload": body if kind == "response" else None}


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write every page as a WARC record and return the stored index of all records.

    ``pages`` has ``page_id, url, html``; other columns are ignored. Of pages
    with equal payloads of ``min_revisit_bytes`` or more, the one with the
    largest id is a response and the others revisit it. A NULL html is an
    empty payload, a NULL url leaves the field out; pages without an id are
    always responses, as are repeated rows of the largest id.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    copied = (rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("sha1")
              .agg(F.max("page_id").alias("kept"), F.min("page_id").alias("least")).where("kept > least").drop("least"))
    rows = rows.join(copied, "sha1", "left")
    refers = F.when(F.col("kept") != F.col("page_id"), F.col("kept"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, inner = _file_system(folder)
        name, at, out = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                out = out or system.open_output_stream(f"{inner}/{name}", compression=None)
                index = []
                for page, url, payload, refers_to in batch.itertuples(index=False):
                    page, refers_to = (None if pd.isna(x) else int(x) for x in (page, refers_to))
                    digest = payload_digest(payload)
                    raw = compressed(record(page, url, payload, digest, refers_to))
                    out.write(raw)
                    index.append((page, url, "response" if refers_to is None else "revisit", digest, name, at, len(raw)))
                    at += len(raw)
                frame = pd.DataFrame(index, columns=[c.split()[0] for c in INDEX.split(", ")], dtype=object)
                yield frame.astype({"page_id": "Int64", "offset": "int64", "length": "int64"})
        finally:
            if out:
                out.close()

    system, inner = _file_system(folder)
    system.create_dir(inner, recursive=True)
    # Ids travel as nullable integers: a float would round large ones.
    narrow = rows.select(F.col("page_id").cast("string"), "url", "payload", refers.cast("string").alias("refers_to"))
    return stored(narrow.mapInPandas(write, INDEX))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` selects, neighbours in an archive together.

    The index is sorted by archive and offset over all tasks. A task joins
    ranges that lie close to one another and reads each run with one request.
    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to,
    payload`` (NULL for revisits).
    """
    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"

    def frame(records: list[dict]) -> pd.DataFrame:
        return pd.DataFrame(records, dtype=object).astype({"page_id": "Int64", "payload_bytes": "int64", "refers_to": "Int64"})

    def read_run(system, inner: str, run: list[tuple[str, int, int]]) -> Iterator[pd.DataFrame]:
        """The records of a run, as many at a time as unpack to about ``RUN`` bytes."""
        first = run[0][1]
        with system.open_input_file(f"{inner}/{run[0][0]}") as file:
            data = file.read_at(run[-1][1] + run[-1][2] - first, first)
        records, size = [], 0
        for _, at, n in run:
            raw = zlib.decompress(data[at - first:at - first + n], GZIP)
            records.append(parse_record(raw))
            size += len(raw)
            if size > RUN:
                yield frame(records)
                records, size = [], 0
        if records:
            yield frame(records)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, inner = _file_system(folder)
        run: list[tuple[str, int, int]] = []
        for batch in batches:
            for archive, at, n in batch.itertuples(index=False):
                if run and (archive != run[0][0] or at - run[-1][1] - run[-1][2] > GAP or at + n - run[0][1] > RUN):
                    yield from read_run(system, inner, run)
                    run = []
                run.append((archive, at, n))
        if run:
            yield from read_run(system, inner, run)

    ranges = index.select("archive", "offset", "length")
    return (ranges.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
            .mapInPandas(read, schema))


def archived_pages(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 0) -> DataFrame:
    """Write all pages to WARC archives and return what reading them back gives.

    Without a ``folder``, a new one in the shared checkpoint folder is taken.
    An empty table gives an empty result.
    """
    folder = folder or f"{checkpoint_dir(pages.sparkSession).rstrip('/')}/warc-{uuid.uuid4().hex}"
    return read_records(write_archives(pages, folder, min_revisit_bytes), folder)
