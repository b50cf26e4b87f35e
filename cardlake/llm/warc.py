"""Web archives: write pages as WARC records, normalise whole-file gzip streams, read records by offset.

A crawler may compress a whole archive as one gzip stream, which can only be
read from the start. The normaliser inflates such a stream once, writes every
record as a gzip member of its own and lists each member's place in a sidecar
index (one JSON line per record). Readers then fetch any record alone.

Archives lie in the session's shared folder. A task writes under a name of its
own and returns it; only returned names are read, so the files of a lost or
repeated task are never mixed in.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import join_few, stored, text_or_empty
from cardlake.session import work_dir

LEVEL = 1
READ_BYTES = 1 << 20
INDEX_SCHEMA = "archive string, offset long, length long, record_id string"
RECORD_SCHEMA = (
    "page_id long, record_type string, refers_to long, target_uri string, payload_bytes long, payload_digest string, payload binary"
)


def mark_revisits(pages: DataFrame, id_column: str = "page_id", html_column: str = "html", least_bytes: int = 100) -> DataFrame:
    """(page_id, refers_to) of the pages whose payload equals that of a page with a smaller id.

    Payloads under ``least_bytes`` bytes are never marked.
    """
    html = text_or_empty(pages, html_column)
    facts = stored(
        pages.where(F.octet_length(html) >= least_bytes).select(pages[id_column].alias("page_id"), F.sha2(html, 256).alias("digest")),
        "warc-digests",
    )
    first = facts.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies"))
    return stored(
        facts.join(first.where("copies > 1").drop("copies"), "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct(),
        "warc-revisits",
    )


def write_archives(
    pages: DataFrame, revisits: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per page and return the (archive) paths, each one gzip stream.

    A page listed in ``revisits`` becomes a revisit record without payload. A
    NULL html is an empty payload; a NULL url gives a record without target, a
    NULL id one whose name has no number.
    """
    folder = work_dir(pages.sparkSession, "warc-streams")
    rows = pages.select(
        pages[id_column].alias("page_id"), pages[url_column].cast("string").alias("url"), text_or_empty(pages, html_column).alias("html")
    )
    # Numbers travel as text: pandas would turn a column of them with NULLs into floats.
    records = join_few(rows, revisits, "page_id", "left").select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_id"), "url", "html", F.col("refers_to").cast("string")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, packer = f"{folder}/{uuid.uuid4().hex}.warc.gz", zlib.compressobj(LEVEL, wbits=31)
        store, name = _file(path)
        store.create_dir(name.rpartition("/")[0])
        with store.open_output_stream(name, compression=None) as out:
            for batch in batches:
                for page_id, url, html, refers_to in batch[["page_id", "url", "html", "refers_to"]].itertuples(index=False):
                    out.write(packer.compress(page_record(page_id, url, html.encode(), refers_to, date)))
            out.write(packer.flush())
        yield pd.DataFrame({"archive": [path]})

    return stored(records.mapInPandas(write, "archive string"), "warc-manifest")


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Rewrite each archive with one gzip member per record; returns the (index) paths of the sidecars."""
    folder = work_dir(archives.sparkSession, "warc-records")

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"index": [normalise(path, f"{folder}/{uuid.uuid4().hex}") for path in batch["archive"]]})

    spread = archives.repartition(max(1, archives.count()))
    return stored(spread.mapInPandas(rewrite, "index string"), "warc-indexes")


def read_archives(indexes: DataFrame) -> DataFrame:
    """The records that the sidecar indexes list, each read by its offset, payloads included.

    A revisit record has an empty payload; its size and digest are those of the
    full payload it refers to.
    """
    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["index"]:
                store, name = _file(path)
                with store.open_input_stream(name, compression=None) as lines:
                    found = [json.loads(line) for line in lines.read().splitlines()]
                if found:
                    yield pd.DataFrame(found)

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, members in batch.groupby("archive"):
                store, name = _file(path)
                with store.open_input_file(name) as archive:
                    rows, held = [], 0
                    for offset, length in zip(members["offset"], members["length"]):
                        rows.append(_parsed(zlib.decompress(archive.read_at(length, offset), wbits=31)))
                        held += rows[-1][4]
                        if held > READ_BYTES << 4:
                            yield _frame(rows)
                            rows, held = [], 0
                    yield _frame(rows)

    listed = indexes.repartition(max(1, indexes.count())).mapInPandas(places, INDEX_SCHEMA)
    return listed.mapInPandas(records, RECORD_SCHEMA)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["page_id", "record_type", "refers_to", "target_uri", "payload_bytes", "payload_digest", "payload"])
    return frame.astype({"page_id": "Int64", "refers_to": "Int64"})


def _file(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the name in it of a path or URI; Hadoop writes local ones as ``file:/``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def page_record(page_id: int | str, url: str | None, payload: bytes, refers_to: int | str | None, date: str) -> bytes:
    """A WARC/1.1 response record, or a revisit record that keeps the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]")),
        ("WARC-Payload-Digest", f"sha256:{hashlib.sha256(payload).hexdigest()}"),
        ("WARC-Refers-To", None if refers_to is None else f"<urn:page:{refers_to}>"),
        ("WARC-Profile", None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name; the first line, without a colon pair, is skipped."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines) if name}


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    number = lambda name: fields.get(name, "").strip("<>").rpartition(":")[2]
    page = lambda name: int(number(name)) if number(name) else None
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    if fields["warc-type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['warc-record-id']} does not match its digest")
    size = int(_fields(http)["content-length"])
    return page("warc-record-id"), fields["warc-type"], page("warc-refers-to"), fields.get("warc-target-uri"), size, digest, payload


def records_of(stream: Iterator[bytes]) -> Iterator[bytes]:
    """Cut an inflated archive into records, holding no more than one record and one read."""
    held = bytearray()
    for data in stream:
        held += data
        while (end := held.find(b"\r\n\r\n")) >= 0:
            length = end + 8 + int(_fields(bytes(held[:end]))["content-length"])
            if len(held) < length:
                break
            yield bytes(held[:length])
            del held[:length]
    if held:
        raise ValueError(f"the archive ends within a record: {len(held)} bytes are left")


def inflated(source) -> Iterator[bytes]:
    """The bytes of a gzip stream of one or more members, in reads of bounded size."""
    opened = zlib.decompressobj(wbits=31)
    while data := source.read(READ_BYTES):
        while data:
            yield opened.decompress(data, READ_BYTES * 8)
            data = opened.unconsumed_tail
            if opened.eof:
                data = opened.unused_data
                opened = zlib.decompressobj(wbits=31)
    yield opened.flush()


def normalise(path: str, target: str) -> str:
    """Rewrite one archive as ``target``.warc.gz with its index ``target``.jsonl; returns the index path."""
    store, name = _file(path)
    archive = f"{target}.warc.gz"
    out_store, out_name = _file(archive)
    out_store.create_dir(out_name.rpartition("/")[0])
    index = f"{target}.jsonl"
    offset = 0
    with (
        store.open_input_stream(name, compression=None) as source,
        out_store.open_output_stream(out_name, compression=None) as out,
        out_store.open_output_stream(_file(index)[1], compression=None) as lines,
    ):
        for record in records_of(inflated(source)):
            packer = zlib.compressobj(LEVEL, wbits=31)
            member = packer.compress(record) + packer.flush()
            out.write(member)
            record_id = _fields(record[: record.find(b"\r\n\r\n")])["warc-record-id"]
            lines.write(json.dumps({"archive": archive, "offset": offset, "length": len(member), "record_id": record_id}).encode() + b"\n")
            offset += len(member)
    return index
