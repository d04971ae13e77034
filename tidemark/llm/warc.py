"""Web archives (WARC 1.1) whose records share a Zstandard dictionary.

Each archive opens with a skippable frame that holds a dictionary made from the archive's own
records; every record after it is a frame of its own, so that one can be read without the others.
A page whose payload another page has too becomes a revisit record, which holds no payload.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import sized_broadcast
from tidemark.session import cut_lineage, fresh_folder

#: Marks the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: Bytes of a dictionary, and how many times as much of an archive's records it is made from.
DICTIONARY_BYTES, SAMPLE_TIMES = 112_640, 100
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVES = "path string, records long, bytes long"
RECORDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def without_repeats(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages with ``payload``, its SHA-1 ``digest`` and the page that the payload is kept with.

    Of pages with equal payloads of at least ``least_bytes`` that with the greatest id keeps it;
    the others have its id and address as ``kept_id`` and ``kept_url``. Only digests and addresses
    are grouped, never payloads.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    repeated = rows.where(F.length("payload") >= least_bytes).groupBy("digest").agg(
        F.max(F.struct("page_id", "url")).alias("kept"), F.count("*").alias("copies")).where("copies > 1")
    kept = sized_broadcast(cut_lineage(repeated.select("digest", F.col("kept.page_id").alias("kept_id"), F.col("kept.url").alias("kept_url")), "payloads"))
    other = ~F.col("kept_id").eqNullSafe(F.col("page_id"))
    return rows.join(kept, "digest", "left").select(
        "page_id", "url", "payload", "digest", *[F.when(other, F.col(name)).alias(name) for name in ("kept_id", "kept_url")])


def _address(page_id: int | None, url: str | None) -> str:
    """The page's address without what would break a header line; one made of its id if it has none."""
    return re.sub(r"[\x00-\x20\x7f]", lambda odd: f"%{ord(odd[0]):02X}", url) if url else f"urn:page:{'' if page_id is None else page_id}"


def warc_record(page: dict, date: str) -> bytes:
    """One response or, if another page keeps the payload, one revisit record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}\r\n\r\n".encode()
    revisit = page["kept_id"] is not None
    block = http if revisit else http + page["payload"]
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": uuid.uuid4().urn.join("<>"),
        "WARC-Date": date,
        "WARC-Target-URI": _address(page["page_id"], page["url"]),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(page["digest"]).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["page_id"] is not None:
        fields["Page-ID"] = page["page_id"]
    if revisit:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To-Target-URI": _address(page["kept_id"], page["kept_url"]),
                   "WARC-Refers-To-Date": date, "Refers-To-Page-ID": page["kept_id"]}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def make_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from records spread evenly over the archive; none if they are too few or too short."""
    step = max(1, sum(map(len, records)) // (DICTIONARY_BYTES * SAMPLE_TIMES))
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records[::step], k=512, d=8)
    except zstandard.ZstdError:
        return None


def compress_archive(records: list[bytes]) -> Iterator[bytes]:
    """The frames of one archive: its dictionary, then every record."""
    shared = make_dictionary(records)
    if shared:
        yield struct.pack("<II", DICTIONARY_FRAME, len(shared.as_bytes())) + shared.as_bytes()
    compress = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True).compress
    yield from map(compress, records)


def write_archives(pages: DataFrame, folder: str | None = None, least_bytes: int = 0, archive_bytes: int = 1 << 25,
                   date: datetime.datetime | None = None) -> DataFrame:
    """Write a record for each page (page_id, url, html) and return the stored list of archives.

    Each task fills archives of about ``archive_bytes`` of records, which is all it holds at a
    time. A task that is run again writes new files, so read the archives listed, not the folder.
    ``folder`` (default: a new one in the shared scratch folder) is any path that pyarrow can write.
    ``date`` is when the pages were captured (default: now).

    A null html is an empty payload. Repeated rows have a record each; those with the greatest id of
    their payload all keep it. Pages without an id refer to others, never others to them, and keep the
    payload if none of its pages has an id. Further columns are not archived.
    """
    folder = (folder or fresh_folder(pages.sparkSession, "archives")).rstrip("/")
    stamp = (date or datetime.datetime.now(datetime.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        waiting: list[bytes] = []
        size = 0

        def flush() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{base}/{name}", compression=None) as file:
                for frame in compress_archive(waiting):
                    file.write(frame)
                written = file.tell()
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(waiting)], "bytes": [written]})

        for batch in batches:
            for i in range(batch.num_rows):
                waiting.append(warc_record({name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns)}, stamp))
                size += len(waiting[-1])
                if size >= archive_bytes:
                    yield flush()
                    waiting, size = [], 0
        if waiting:
            yield flush()

    return cut_lineage(without_repeats(pages, least_bytes).mapInArrow(write, ARCHIVES), "archive-list")


def read_records(file: io.RawIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an archive."""
    start = file.read(8)
    shared = None
    if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_FRAME:
        shared = zstandard.ZstdCompressionDict(file.read(struct.unpack("<II", start)[1]))
    else:
        file.seek(0)
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=shared).stream_reader(file, read_across_frames=True), 1 << 17)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if len(block) != int(fields["content-length"]) or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields['warc-record-id']} is cut off")
        yield fields, block


def page_of(fields: dict[str, str], block: bytes, with_payload: bool) -> tuple:
    """A record's row; the payload of a response must have the digest that the header gives."""
    head, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    whole = fields["warc-type"] == "response"
    if whole and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"record {fields['warc-record-id']} is damaged")
    number = [int(fields[name]) if name in fields else None for name in ("page-id", "refers-to-page-id")]
    size = int(re.search(rb"(?i)\ncontent-length: *(\d+)", head)[1])
    return number[0], fields["warc-target-uri"], fields["warc-type"], size, digest, number[1], payload if whole and with_payload else None


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row for each record of the archives listed in ``path``; revisits have no payload."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in RECORDS.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, place = pyarrow.fs.FileSystem.from_uri(path)
                with store.open_input_file(place) as file:
                    rows: list[tuple] = []
                    size = 0
                    for fields, block in read_records(file):
                        rows.append(page_of(fields, block, with_payload))
                        size += len(rows[-1][-1] or b"") + 200
                        if size > 1 << 24:
                            yield batch_of(rows)
                            rows, size = [], 0
                    if rows:
                        yield batch_of(rows)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, RECORDS)
