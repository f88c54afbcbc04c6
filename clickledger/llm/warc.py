"""Write web pages as WARC archives with an index, and read selected records back by byte range.

Each record is a gzip member of its own, so a reader can start at any record. The index holds one
row per record: file, offset, length, page, URL, payload digest and type. Reads sort the selected
records by offset and fetch neighbours with one request.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.session import fresh_dir
from clickledger.sources.tables import save_table

# Equal payloads of at least this many bytes are stored once.
REVISIT_BYTES = 1_000
# A task starts a new archive at this size, and a reader takes ranges of about RANGE_BYTES.
ARCHIVE_BYTES, RANGE_BYTES = 1 << 30, 16 << 20
# Records this close together are fetched with one request.
GAP_BYTES = 64 << 10
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = ("file string, offset long, length long, page_id long, url string, payload_digest string, "
         "record_type string")


def record_uri(page_id: int | None) -> str:
    """The record id of a page; a page without an id gets a random one."""
    return f"urn:uuid:{uuid.uuid4() if page_id is None else uuid.UUID(int=page_id % (1 << 64))}"


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record of a page: a revisit of ``refers_to`` if given, else a response."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_uri(page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": None if refers_to is None else f"<{record_uri(refers_to)}>",
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return {k.decode(): v.decode() for k, _, v in (line.partition(b": ") for line in head.split(b"\r\n")[1:])}


def parse_record(record: bytes) -> dict[str, object]:
    """What a record says of its page; the payload of a response is checked against its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    refers_to = fields.get("WARC-Refers-To")
    if refers_to is None and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    page = None if refers_to is None else uuid.UUID(refers_to.strip("<>").removeprefix("urn:uuid:")).int
    return {"payload_bytes": int(_fields(http)["Content-Length"]), "payload_digest": digest,
            "record_type": fields["WARC-Type"],
            "refers_to": page if page is None or page < 1 << 63 else page - (1 << 64),
            "payload": payload if refers_to is None else None}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) and return the index.

    Of equal payloads of at least 1000 bytes the page with the largest id keeps the payload and the
    others revisit it. Smaller ones are all stored. A null html is an empty payload; a record without
    a URL has no target header. A repeated id is stored again for each row, and a row without an id
    neither revisits nor is revisited. Archives of lost tasks stay unused: only the index names files.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    large = (F.octet_length("html") >= REVISIT_BYTES) & F.col("page_id").isNotNull()
    keyed = pages.withColumn("digest", F.when(large, F.sha1(F.encode("html", "utf-8"))))
    stored = save_table(keyed.where("digest is not null").groupBy("digest")
                        .agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
                        .where("n > 1").drop("n"), "stored_pages")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        out = path = None
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    path, out = f"{folder}/{name}", files.open_output_stream(f"{root}/{name}", compression=None)
                payload = page["html"].encode()
                refers_to = page["stored"] if page["stored"] != page["page_id"] else None
                record = gzip.compress(build_record(page["page_id"], page["url"], payload, refers_to, date), 6, mtime=0)
                rows.append((path, out.tell(), len(record), page["page_id"], page["url"],
                             hashlib.sha1(payload).hexdigest(), "response" if refers_to is None else "revisit"))
                out.write(record)
            names = [field.split()[0] for field in INDEX.split(", ")]
            types = [pa.int64() if field.endswith(" long") else pa.string() for field in INDEX.split(", ")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 7, types)], names)
        if out is not None:
            out.close()

    return save_table(keyed.join(stored, "digest", "left").drop("digest").mapInArrow(write, INDEX), "warc_index")


def _ranges(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Runs of sorted records that one request fetches."""
    ends = rows["offset"] + rows["length"]
    apart = (rows["offset"] - ends.shift(fill_value=0) > GAP_BYTES).cumsum()
    yield from (part for _, part in rows.groupby(apart))


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the records that ``index`` selects (any rows of an index of :func:`write_archives`).

    Returns per record: ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1 in hex),
    ``record_type``, ``refers_to`` (page that holds a revisit's payload) and ``payload`` (null for
    revisits, or if it isn't wanted).
    """
    def read(rows: pd.DataFrame) -> pd.DataFrame:
        files, path = fs.FileSystem.from_uri(rows["file"].iloc[0])
        found = []
        with files.open_input_file(path) as source:
            for part in _ranges(rows.sort_values("offset")):
                start = int(part["offset"].iloc[0])
                source.seek(start)
                data = source.read(int(part["offset"].iloc[-1] + part["length"].iloc[-1]) - start)
                for offset, length, page_id in zip(part["offset"], part["length"], part["page_id"]):
                    record = parse_record(gzip.decompress(data[offset - start:offset - start + length]))
                    found.append({"page_id": page_id and int(page_id), **record})
        out = pd.DataFrame(found, dtype=object)
        return out if with_payload else out.assign(payload=None)

    # Ids travel as text: pandas would turn a column of integers and nulls into floating point.
    return (index.withColumn("page_id", F.col("page_id").cast("string"))
            .withColumn("range", F.floor(F.col("offset") / RANGE_BYTES)).groupBy("file", "range")
            .applyInPandas(read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                 "refers_to long, payload binary"))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to new archives in the shared folder and read every record back."""
    folder = fresh_dir(pages.sparkSession, "warc")
    return read_records(write_archives(pages, folder), with_payload=False).drop("payload")
