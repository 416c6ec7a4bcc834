"""Web archives: WARC records in Zstandard frames that share a dictionary.

An archive starts with a skippable frame that holds the dictionary; every
record follows in a frame of its own, so a reader can start at any record and
a damaged one spoils no other. Pages with the same payload are stored once:
one record is the response, the others revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterymap.session import new_work_path

DICTIONARY_FRAME = 0x184D2A5D  # magic number of the skippable frame
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_BYTES = 64 << 20  # an archive is closed once it holds this much
READ_BYTES = 1 << 20
PAGE_URN = "urn:page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _page_urn(page_id) -> str:
    return f"<{PAGE_URN}{'' if pd.isna(page_id) else int(page_id)}>"


def _page_of(urn: str) -> int | None:
    number = urn.strip("<>").removeprefix(PAGE_URN)
    return int(number) if number else None


def record_bytes(
    page_id, url: str | None, payload: bytes, refers_to, revisit: bool, date: str
) -> bytes:
    """One WARC record. A revisit keeps the HTTP header but not the payload."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _page_urn(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if url:
        fields["WARC-Target-URI"] = quote(url, safe=":/?#[]@!$&'()*+,;=%~")
    if revisit:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _page_urn(refers_to)}
    block = http if revisit else http + payload
    fields["Content-Length"] = str(len(block))
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _headers(text: bytes) -> dict[str, str]:
    lines = text.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}


def parse_record(data: bytes) -> dict:
    """The page row of one record; raises ValueError where header or length is wrong."""
    head, found, rest = data.partition(b"\r\n\r\n")
    fields = _headers(head)
    if not found or not head.startswith(b"WARC/1."):
        raise ValueError("not a WARC record")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing or not fields["content-length"].isdigit():
        raise ValueError(f"WARC header without {sorted(missing) or 'a valid length'}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"WARC record holds {len(rest) - 4} bytes, its header says {length}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(_headers(http)["content-length"])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError("the payload differs from its length or digest")
    return {
        "page_id": _page_of(fields["warc-record-id"]),
        "url": fields.get("warc-target-uri"),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["warc-type"],
        "refers_to": _page_of(fields["warc-refers-to"]) if revisit else None,
        "payload": None if revisit else payload,
    }


def read_archive(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """The records of an archive that arrives in chunks, one frame each."""
    source, data = iter(chunks), b""

    def need(size: int) -> bool:
        nonlocal data
        while len(data) < size:
            more = next(source, b"")
            if not more:
                return False
            data += more
        return True

    plain = zstandard.ZstdDecompressor()
    frames = plain
    at = 0  # where the next frame starts in data
    while need(at + 8) or len(data) > at:
        if at > READ_BYTES:
            data, at = data[at:], 0
        if len(data) - at < 8:
            raise ValueError("the archive ends inside a frame")
        magic, size = struct.unpack_from("<II", data, at)
        if magic in SKIPPABLE:
            if not need(at + 8 + size):
                raise ValueError("the archive ends inside a skippable frame")
            if magic == DICTIONARY_FRAME:
                content = data[at + 8 : at + 8 + size]
                if content[:4] == zstandard.FRAME_HEADER:  # it may be compressed itself
                    content = plain.decompressobj().decompress(content)
                frames = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))
            at += 8 + size
            continue
        frame, record = frames.decompressobj(), []
        while not frame.eof:
            if len(data) == at and not need(at + 1):
                raise ValueError("the archive ends inside a record")
            part = data[at : at + 8192]
            record.append(frame.decompress(part))
            at += len(part) - len(frame.unused_data)
        yield b"".join(record)


def train_dictionary(pages: DataFrame, samples: int = 400, size: int = 32 << 10) -> bytes:
    """A dictionary of at most ``size`` bytes from the starts of a few pages.

    Only compression depends on the sample. Too few or too short pages give no
    dictionary, and the archives are written without one.
    """
    rows = pages.where("html is not null").select(F.substring("html", 1, 8000)).limit(samples).collect()
    try:
        return zstandard.train_dictionary(size, [r[0].encode("utf-8", "replace") for r in rows]).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives below ``folder``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest page_id is the response and the others revisit it; rows that
    repeat its id are responses too. A null html is an empty payload; payloads
    of pages without an id are always responses. Returns the list of archives
    (path, records), kept in ``folder`` as well: a task that runs twice leaves
    two archives, of which the list names one. ``folder`` may be on any file
    system that pyarrow can open. Other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    kept = (
        keyed.where(F.octet_length("html") >= min_bytes)
        .groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("pages"))
        .where("pages > 1").drop("pages")
    )
    dictionary = train_dictionary(pages)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        frames = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True)
        out, name, records = None, "", 0
        for batch in batches:
            for page_id, url, text, ref in zip(*(batch[c] for c in ("page_id", "url", "html", "kept"))):
                if out is None:
                    name, records = f"{uuid.uuid4().hex}.warc.zst", 0
                    out = files.open_output_stream(f"{base}/{name}")
                    if dictionary:
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                revisit = not pd.isna(page_id) and not pd.isna(ref) and page_id != ref
                payload = text.encode("utf-8", "replace")
                out.write(frames.compress(record_bytes(page_id, url, payload, ref, revisit, date)))
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [records]})
                    out = None
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [records]})

    listed = keyed.join(kept, "digest", "left").select("page_id", "url", "html", "kept")
    listed.mapInPandas(write, "path string, records long").write.parquet(f"{folder}/archives")
    return pages.sparkSession.read.schema("path string, records long").parquet(f"{folder}/archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """The page rows of all records of the listed archives (path), payloads included.

    Every header, length and digest is checked; a damaged archive fails the job.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                files, name = FileSystem.from_uri(path)
                with files.open_input_stream(name) as stream:
                    rows, size = [], 0
                    for data in read_archive(iter(lambda: stream.read(READ_BYTES), b"")):
                        rows.append(parse_record(data))
                        size += len(data)
                        if size > 4 * READ_BYTES:
                            yield _page_rows(rows)
                            rows, size = [], 0
                    if rows:
                        yield _page_rows(rows)

    return archives.select("path").mapInPandas(
        read,
        "page_id long, url string, payload_bytes long, payload_digest string,"
        " record_type string, refers_to long, payload binary",
    )


def _page_rows(rows: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(rows)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64"})


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives below the shared one.

    The address is full: a path without a scheme lies in Spark's default file
    system, which need not be the disk of the machine that writes.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(new_work_path(spark, "archives"))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = files.makeQualified(path).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}"
