"""Web archives: write captures of pages, read records back, join them to captures.

A capture is three records: the request, the response and the metadata, the first
and last naming the response in ``WARC-Concurrent-To``. Of pages with the same
payload only one is stored as a response; the others are revisits that refer to it.
Every record is a gzip member of its own.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.blocks import BLOCK_BYTES, text_blocks
from shopflow.llm.files import new_name, one_per_task, open_file, open_folder, stored_list

# Shorter payloads are stored each time: a revisit record would save nothing.
MIN_REVISIT_BYTES = 1000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_FIELDS = ("capture string, type string, target_uri string, digest string, "
                 "payload_bytes long, page_id string, refers_to string, block binary, "
                 "payload binary")


def _record_id(page: str, digest: str, copy: int, kind: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page} {digest} {copy} {kind}')}>"


def _record(kind: str, headers: dict[str, str | None], block: bytes) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}"]
    lines += [f"{name}: {value}" for name, value in headers.items() if value is not None]
    lines += [f"Content-Length: {len(block)}", "", ""]
    machine = zlib.compressobj(5, wbits=31)
    return machine.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + machine.flush()


def _host_and_path(url: str) -> tuple[str, str]:
    """What a request for an address says; an address that can't be split has no host."""
    try:
        target = urlsplit(url)
    except ValueError:
        return "", "/"
    return target.netloc, target.path or "/"


def capture_records(row: dict, date: str) -> bytes:
    """The three records of one page. White space in its address is escaped."""
    page, url = row["page"], row["url"] and quote(row["url"], safe="!#$%&'()*+,/:;=?@[]~")
    payload, digest = (row["html"] or "").encode(), row["digest"]
    main = _record_id(page, digest, row["copy"], "response")
    shared = {"WARC-Target-URI": url, "WARC-Date": date}
    sha1 = "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    response = {"WARC-Record-ID": main, **shared, "WARC-Payload-Digest": sha1,
                "Content-Type": "application/http;msgtype=response"}
    keeper = row["keeper"]
    if keeper is not None:
        response |= {"WARC-Refers-To": _record_id(keeper, digest, 1, "response"),
                     "WARC-Profile": SAME_PAYLOAD}
    host, path = _host_and_path(url or "")
    request = f"GET {path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    fields = {"page-id": page, "refers-to-page-id": keeper}
    metadata = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None).encode()

    def beside(kind: str, content: str) -> dict:
        return {"WARC-Record-ID": _record_id(page, digest, row["copy"], kind), **shared,
                "WARC-Concurrent-To": main, "Content-Type": content}

    return b"".join([
        _record("request", beside("request", "application/http;msgtype=request"), request),
        _record("response" if keeper is None else "revisit", response,
                http + payload if keeper is None else http),
        _record("metadata", beside("metadata", "application/warc-fields"), metadata)])


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url",
                   html: str = "html", date: str = "1970-01-01T00:00:00Z",
                   min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write one capture per row under ``folder``; ``path, captures`` of each file.

    Of rows with equal payloads of ``min_bytes`` or more, those with the largest
    key are responses and the others revisits. A null page is an empty payload, a
    null address is left out, and repeated rows are captures of their own. Other
    columns play no part.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"),
                        F.coalesce(F.col(html), F.lit("")).alias("html")) \
        .withColumn("digest", F.sha1("html"))
    facts = rows.where(F.octet_length("html") >= min_bytes).select("key", "digest")
    keepers = facts.groupBy("digest").agg(F.max("key").alias("keeper"), F.min("key").alias("least")) \
        .where("least < keeper").select(F.col("digest").alias("same"), "keeper")
    revisits = facts.join(keepers, (F.col("digest") == F.col("same")) & (F.col("key") < F.col("keeper"))) \
        .select(F.col("key").alias("again"), "same", "keeper").distinct()
    one_page = Window.partitionBy("key", "digest").orderBy("url")
    planned = rows.join(revisits, (F.col("key") == F.col("again")) & (F.col("digest") == F.col("same")),
                        "left") \
        .select(F.col("key").cast("string").alias("page"), "url", "html", "digest",
                F.col("keeper").cast("string").alias("keeper"),
                F.row_number().over(one_page).alias("copy"))

    def run(batches):
        system, path = open_folder(folder)
        name, sink, count = new_name(path, ".warc.gz"), None, 0
        for block in text_blocks(batches, "html"):
            sink = sink or system.open_output_stream(name, compression=None)
            for row in block.to_pylist():
                sink.write(capture_records(row, date))
            count += block.num_rows
        if sink:
            sink.close()
            yield pa.record_batch({"path": [folder.rstrip("/") + name[len(path):]],
                                   "captures": pa.array([count], pa.int64())})

    return stored_list(planned.mapInArrow(run, "path string, captures long"), folder)


def _members(data: pa.NativeFile) -> Iterator[bytes]:
    """The gzip members of a file, each unpacked whole."""
    machine, parts, rest = zlib.decompressobj(31), [], b""
    while some := rest or data.read(1 << 20):
        parts.append(machine.decompress(some))
        rest = machine.unused_data
        if machine.eof:
            yield b"".join(parts)
            machine, parts = zlib.decompressobj(31), []


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n"))
    return {name.lower(): value.strip() for name, colon, value in pairs if colon}


def parsed_record(member: bytes) -> dict:
    """A record as a row of ``RECORD_FIELDS``."""
    head, _, block = member.partition(b"\r\n\r\n")
    headers = _fields(head)
    block, kind = block[:int(headers["content-length"])], headers["warc-type"]
    row = {"capture": headers.get("warc-concurrent-to", headers.get("warc-record-id")),
           "type": kind, "target_uri": headers.get("warc-target-uri"), "block": block}
    if kind in ("response", "revisit"):
        http, _, payload = block.partition(b"\r\n\r\n")
        row |= {"block": http}
        if kind == "response":
            row |= {"payload": payload, "payload_bytes": len(payload),
                    "digest": hashlib.sha1(payload).hexdigest()}
        else:
            # A revisit has no payload; its headers tell of the one it repeats.
            sha1 = headers.get("warc-payload-digest", "").partition(":")[2]
            row |= {"payload_bytes": int(_fields(http).get("content-length", 0)),
                    "digest": base64.b32decode(sha1).hex()}
    elif kind == "metadata":
        fields = _fields(block)
        row |= {"page_id": fields.get("page-id"), "refers_to": fields.get("refers-to-page-id")}
    return row


def read_records(files: DataFrame) -> DataFrame:
    """All records of the archives in column ``path``, one row each."""
    names = [field.split()[0] for field in RECORD_FIELDS.split(", ")]
    kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, kinds[field.split()[1]])
                        for name, field in zip(names, RECORD_FIELDS.split(", "))])

    def run(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with open_file(path) as data:
                    rows, held = [], 0
                    for member in _members(data):
                        rows.append(parsed_record(member))
                        held += len(member)
                        if held > BLOCK_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return one_per_task(files.select("path")).mapInArrow(run, RECORD_FIELDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture, request, response, metadata``.

    Records meet through the response they are concurrent to; a part that the
    archives lack is a struct of nulls. What isn't selected isn't shuffled.
    """
    def part(kind, **columns):
        return F.struct(*[F.first(F.when(kind, F.col(c)), ignorenulls=True).alias(name)
                          for name, c in columns.items()])

    main = F.col("type").isin("response", "revisit")
    return records.groupBy("capture").agg(
        part(F.col("type") == "request", target_uri="target_uri", head="block").alias("request"),
        part(main, type="type", head="block", payload="payload", payload_bytes="payload_bytes",
             digest="digest").alias("response"),
        part(F.col("type") == "metadata", page_id="page_id", refers_to="refers_to")
        .alias("metadata"))
