"""Web archives (WARC 1.1): writing pages without repeated payloads, and reading damaged files."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbank.llm.shared_files import open_storage
from tillbank.llm.tables import materialize
from tillbank.session import scratch_path

#: Payloads from this size on are stored once; later records refer to the first.
LEAST_SHARED_BYTES = 100
RECORD_DATE = "2000-01-01T00:00:00Z"
#: Where a record can start: a gzip member or a version line.
STARTS = re.compile(rb"\x1f\x8b\x08|WARC/\d\.\d{1,2}\r\n")
START_BYTES = 11
READ_BYTES = 1 << 20
FEED_BYTES = 1 << 14
#: A gzip member that unpacks to more is read twice instead of held: for its checksum, then for its records.
HELD_BYTES = 1 << 23


class Damaged(Exception):
    """A record that fails a check."""


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit with the payload's size and digest."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {RECORD_DATE}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) to archives in ``folder``, one file per task.

    Of equal payloads of at least ``LEAST_SHARED_BYTES`` the smallest page_id is the response and the others
    revisit it; rows that share that smallest id are responses. A null html is an empty payload. Returns
    ``file`` and ``records``. A task that runs again replaces its own file as a whole.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    known = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    known = known.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload"))
    first = known.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    other = (F.col("size") >= LEAST_SHARED_BYTES) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    refers_to = F.when(other, F.col("first_id"))
    records = known.join(first, "digest").select(
        "page_id", "url", F.when(refers_to.isNull(), F.col("payload")).alias("payload"), "digest", "size", refers_to.alias("refers_to")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, path = open_storage(folder)
        if isinstance(storage, fs.LocalFileSystem):
            storage.create_dir(path)
        name = f"{path}/pages-{TaskContext.get().partitionId():05d}.warc.gz"
        part, count = f"{name}.{uuid.uuid4().hex}", 0
        with storage.open_output_stream(part, compression=None) as out:
            for batch in batches:
                for page_id, url, payload, digest, size, refers in batch.itertuples(index=False):
                    ids = [None if pd.isna(n) else int(n) for n in (page_id, refers)]
                    out.write(record_bytes(ids[0], url, payload or b"", digest, size, ids[1]))
                    count += 1
        storage.move(part, name)
        yield pd.DataFrame({"file": [f"{folder}/{name.rpartition('/')[2]}"], "records": [count]})

    return materialize(records.mapInPandas(write, "file string, records long"), "archives")


class Window:
    """A forward-moving view of a file that holds only the bytes around the current place."""

    def __init__(self, file, size: int):
        self.file, self.size, self.start, self.data = file, size, 0, b""

    def at(self, place: int, count: int) -> bytes:
        """Up to ``count`` bytes from ``place``; fewer at the end of the file."""
        offset = place - self.start
        if offset < 0 or offset + count > len(self.data):
            self.start, offset = place, 0
            self.data = self.file.read_at(min(max(count, READ_BYTES), max(0, self.size - place)), place)
        return self.data[offset : offset + count]


def unpack(window: Window, place: int) -> Iterator[tuple[bytes, int]]:
    """The gzip member at ``place`` in pieces, each with the place up to which the file was read."""
    unpacker = zlib.decompressobj(31)
    while not unpacker.eof:
        data = window.at(place, FEED_BYTES)
        if not data:
            raise Damaged("the file ends within a member")
        try:
            piece = unpacker.decompress(data)
        except zlib.error as error:
            raise Damaged(str(error)) from error
        place += len(data) - len(unpacker.unused_data)
        yield piece, place


def cut_records(pieces: Iterable[bytes]) -> Iterator[dict]:
    """The records that stand one after the other in the pieces, at least one; one is held at a time."""
    data, needed, count = bytearray(), 1, 0
    for piece in pieces:
        data += piece
        while len(data) >= needed:
            total = record_size(data)
            if total is None or total > len(data):
                needed = total or len(data) + 1
                break
            yield parse_record(bytes(data[:total]))
            del data[:total]
            needed, count = 1, count + 1
    if data or not count:
        raise Damaged("the length is wrong")


def read_member(window: Window, place: int) -> Iterator[dict]:
    """The records of the gzip member at ``place``, most often one, each with the member's start and length.

    Of a member that fails its checksum, only the records before the failure whose own digest is right are given,
    with length 0 and the failure as reason; then the failure is raised.
    """
    held, size, end, failure = [], 0, place, None
    try:
        for piece, end in unpack(window, place):
            size += len(piece)
            held.append(piece)
            if size > HELD_BYTES:
                held.clear()
    except Damaged as error:
        failure = error
    try:
        for record in cut_records(held if size <= HELD_BYTES else (piece for piece, _ in unpack(window, place))):
            if failure is None:
                yield record | {"start": place, "length": end - place}
            elif record["verified"]:
                yield record | {"start": place, "length": 0, "reason": str(failure)}
    except Damaged as error:
        failure = failure or error
    if failure:
        raise failure


def record_size(data: bytes | bytearray) -> int | None:
    """How long the record at the start of ``data`` is by its header, or None if the header goes on."""
    end = data.find(b"\r\n\r\n")
    if end < 0:
        if len(data) > READ_BYTES:
            raise Damaged("the header does not end")
        return None
    length = re.search(rb"\r\nContent-Length: *(\d{1,18})\r\n", data[: end + 2], re.IGNORECASE)
    if not length:
        raise Damaged("the header has no length")
    return end + 8 + int(length[1])


def read_plain(window: Window, place: int) -> Iterator[dict]:
    """The uncompressed record at ``place``, as long as its header says."""
    size, total = 4096, None
    while total is None:
        head = window.at(place, size)
        total = record_size(head)
        if total is None and len(head) < size:
            raise Damaged("the header does not end")
        size *= 2
    if place + total > window.size:
        raise Damaged("the file ends within a record")
    yield parse_record(window.at(place, total)) | {"start": place, "length": total}


def parse_record(data: bytes) -> dict:
    """The fields and payload of one record; its length, end and payload digest are checked."""
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
    if not lines[0].startswith("WARC/") or not fields.get("content-length", "").isdigit():
        raise Damaged("it is not a record")
    body = rest[: int(fields["content-length"])]
    if rest[len(body) :] != b"\r\n\r\n" or len(body) != int(fields["content-length"]):
        raise Damaged("the length is wrong")
    http, _, payload = body.partition(b"\r\n\r\n") if "application/http" in fields.get("content-type", "") else (b"", b"", body)
    digest, kind = fields.get("warc-payload-digest", "").removeprefix("sha256:"), fields.get("warc-type")
    verified = kind == "response" and len(digest) == 64
    if verified and hashlib.sha256(payload).hexdigest() != digest.lower():
        raise Damaged("the payload's digest is wrong")
    size = re.search(rb"\r\nContent-Length: *(\d{1,18})", http, re.IGNORECASE)
    return {
        "record_type": kind,
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest or None,
        "payload_bytes": int(size[1]) if kind == "revisit" and size else len(payload),
        "payload": payload,
        "verified": verified,
    }


def salvage(window: Window) -> Iterator[dict]:
    """Every record that passes its checks, and a row of type ``gap`` for each stretch that belongs to none.

    After a failed check the search goes on one byte further, for the next gzip member or version line that
    is a valid record; what lies between is quarantined with the reason of the first failure.
    """
    place, gap, reason = 0, None, None
    while place < window.size:
        try:
            if not STARTS.match(window.at(place, START_BYTES)):
                raise Damaged("no record starts here")
            for record in (read_member if window.at(place, 2) == b"\x1f\x8b" else read_plain)(window, place):
                if gap is not None:
                    yield {"record_type": "gap", "start": gap, "length": place - gap, "reason": reason}
                    gap = None
                yield record
                end = place + record["length"]
        except Damaged as failure:
            if gap is None:
                gap, reason = place, str(failure)
            place = next_start(window, place + 1)
            continue
        place = end
    if gap is not None:
        yield {"record_type": "gap", "start": gap, "length": window.size - gap, "reason": reason}


def next_start(window: Window, place: int) -> int:
    """The next place where a record could start, or the end of the file."""
    while place < window.size:
        data = window.at(place, FEED_BYTES)
        if found := STARTS.search(data):
            return place + found.start()
        place += max(1, len(data) - START_BYTES + 1) if place + len(data) < window.size else len(data)
    return window.size


RECORD_COLUMNS = (
    "file string, start long, length long, record_type string, record_id string, url string, refers_to string, "
    "payload_digest string, payload_bytes long, reason string"
)


def read_archives(files: DataFrame, *, payloads: bool = False) -> DataFrame:
    """The records and gaps of the archives named in column ``file``, compressed or not; one file per task.

    Each file is read forwards in small pieces, and one record or a small member is held at a time. Records of one
    gzip member share its start and length. ``payloads``
    adds the column ``payload``. An empty file gives no row; a null name is left out.
    """
    names = [column.split()[0] for column in RECORD_COLUMNS.split(", ")] + ["payload"] * payloads

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for uri in (uri for batch in batches for uri in batch["file"]):
            storage, path = open_storage(uri)
            with storage.open_input_file(path) as file:
                rows, held = [], 0
                for record in salvage(Window(file, file.size())):
                    rows.append({name: record.get(name) for name in names} | {"file": uri})
                    held += len(record.get("payload") or b"") if payloads else 100
                    if held > READ_BYTES:
                        yield to_frame(rows, names)
                        rows, held = [], 0
                yield to_frame(rows, names)

    named = files.where("file is not null").select("file")
    return named.repartition(max(1, named.count())).mapInPandas(read, RECORD_COLUMNS + ", payload binary" * payloads)


def to_frame(rows: list[dict], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})


def _page_number(column: str) -> Column:
    return F.regexp_extract(column, r"^<urn:page:(\d+)>$", 1).try_cast("long")


def archive_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in the shared folder and list what a reader finds there, one row per page.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to, and the record's file, start
    and length. Stretches that cannot be read would be listed with type ``gap``.
    """
    archives = write_archives(pages, scratch_path(spark, "archive"))
    return read_archives(archives).select(
        _page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        _page_number("refers_to").alias("refers_to"), "file", "start", "length",
    )
