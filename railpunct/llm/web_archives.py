"""Web pages as WARC archives: the same pages always give the same files.

Pages are sorted by id and divided into shards whose bounds follow from the ids
alone. Each shard is written by one task as a row of files, a new one begun
once a file has reached its compressed size. A file has a temporary name until
it is complete. The manifest of the finished files is written last, and readers
open only files that it names, so a stopped or repeated task leaves no trace.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpunct.session import materialize, scratch_folder

FILE_BYTES = 1 << 30
"""Compressed size from which a file is closed."""
SHARD_BYTES = 1 << 30
"""Payload that a shard holds on average."""
LEAST_SHARDS = 48
IDS_PER_SHARD = 64
"""Sampled ids that place one shard's bound."""
LEAST_REVISITED = 1000
"""Payloads of fewer bytes are stored again rather than referred to."""
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_NAMES = uuid.uuid5(uuid.NAMESPACE_URL, "urn:railpunct:web-archives")

MANIFEST_SCHEMA = "file string, shard int, records long, bytes long, file_sha256 string, first_page_id long, last_page_id long"
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder as Spark names it."""
    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def _base32(sha1_hex: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(RECORD_NAMES, f'{page_id}:{digest}').urn}>"


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    fields |= {"WARC-Block-Digest": _base32(hashlib.sha1(block).hexdigest()), "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit without payload if ``refers_to`` names the page that holds it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    return _record(
        {
            "WARC-Type": "revisit" if revisit else "response",
            "WARC-Record-ID": _record_id(page_id, digest),
            "WARC-Date": date,
            "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
            "WARC-Payload-Digest": _base32(digest),
            "WARC-Profile": REVISIT_PROFILE if revisit else None,
            "WARC-Refers-To": _record_id(refers_to, digest) if revisit else None,
            "Content-Type": "application/http;msgtype=response",
            "Page-ID": page_id,
            "Refers-To-Page-ID": refers_to,
        },
        http if revisit else http + payload,
    )


class _File:
    """An archive under its temporary name, until it is closed."""

    def __init__(self, store: fs.FileSystem, folder: str, name: str, date: str):
        self.store, self.name, self.path = store, name, f"{folder}/{name}"
        self.temporary = f"{self.path}.{uuid.uuid4().hex}.part"
        self.out = store.open_output_stream(self.temporary, compression=None)
        self.sha256, self.bytes, self.page_ids = hashlib.sha256(), 0, []
        self.first = self.last = None
        self.records = 0
        self._write(_record({
            "WARC-Type": "warcinfo", "WARC-Record-ID": f"<{uuid.uuid5(RECORD_NAMES, name).urn}>", "WARC-Date": date,
            "WARC-Filename": name, "Content-Type": "application/warc-fields",
        }, b"format: WARC File Format 1.1\r\n"))

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.sha256.update(data)
        self.bytes += len(data)

    def add(self, page_id: int | None, data: bytes) -> None:
        self._write(data)
        self.first = page_id if self.records == 0 else self.first
        self.last = page_id
        self.records += 1

    def close(self, shard: int) -> tuple:
        """Give the file its name; returns its row of the manifest."""
        self.out.close()
        self.store.move(self.temporary, self.path)
        return self.name, shard, self.records, self.bytes, self.sha256.hexdigest(), self.first, self.last

    def discard(self) -> None:
        self.out.close()
        self.store.delete_file(self.temporary)


def _write_shards(folder: str, file_bytes: int, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open_folder(folder)
        file, shard, number, done = None, None, 0, []
        try:
            for batch in batches:
                for row_shard, page_id, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    if file and (row_shard != shard or file.bytes >= file_bytes):
                        done.append(file.close(shard))
                        file = None
                    if row_shard != shard:
                        shard, number = row_shard, 0
                    if file is None:
                        file = _File(store, path, f"pages-{shard:06d}-{number:04d}.warc.gz", date)
                        number += 1
                    file.add(page_id, page_record(page_id, url, payload, digest, refers_to, date))
            if file:
                done.append(file.close(shard))
                file = None
        finally:
            if file:
                file.discard()
        types = (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64())
        names = ("file", "shard", "records", "bytes", "file_sha256", "first_page_id", "last_page_id")
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done) if done else [()] * 7, types)], names)

    return write


def _shard_bounds(pages: DataFrame, shards: int) -> np.ndarray:
    """The first id of every shard but the first, from the ids with the smallest hashes."""
    ids = pages.select("page_id").where("page_id is not null").distinct()
    sample = ids.orderBy(F.xxhash64("page_id"), "page_id").limit(shards * IDS_PER_SHARD).toPandas()["page_id"]
    sample = np.sort(sample.to_numpy(np.int64))
    return np.unique(sample[np.arange(1, shards) * len(sample) // shards]) if len(sample) else sample


def write_archives(pages: DataFrame, folder: str, date: str, file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES, least_shards: int = LEAST_SHARDS) -> DataFrame:
    """Write a record per row of ``page_id, url, html`` to the new folder ``folder``; returns the manifest.

    The payload is the html in UTF-8, empty if null. Of pages with equal
    payloads of at least LEAST_REVISITED bytes, that with the largest id is
    stored as a response and the others refer to it. ``date`` is the date of
    all records (``YYYY-MM-DDThh:mm:ssZ``).

    Rows that repeat a page with its id are the same record, written again.
    Rows without id come first, and one without url has no target. Other
    columns are ignored. An empty table gives an empty manifest.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b"")).alias("payload"))
    shards = max(least_shards, -(-(pages.agg(F.sum(F.octet_length("payload"))).first()[0] or 0) // shard_bytes))
    bounds = _shard_bounds(pages, shards)

    @F.pandas_udf("int")
    def shard(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, page_id.to_numpy(np.int64), "right").astype(np.int32))

    pages = pages.withColumn("digest", F.sha1("payload"))
    # Written first, so that its size is known and Spark broadcasts it only if it is small.
    copies = materialize(
        pages.where(F.octet_length("payload") >= LEAST_REVISITED).groupBy("digest")
        .agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    store, path = _open_folder(folder)
    store.create_dir(f"{path}/files")
    (
        pages.join(copies, "digest", "left")
        .select(
            shard(F.coalesce("page_id", F.lit(-(1 << 63)))).alias("shard"), "page_id", "url", "payload", "digest",
            F.when(~F.col("response").eqNullSafe(F.col("page_id")), F.col("response")).alias("refers_to"),
        )
        .repartitionById(shards, "shard").sortWithinPartitions("shard", "page_id", "digest", "url")
        .mapInArrow(_write_shards(f"{folder}/files", file_bytes, date), MANIFEST_SCHEMA)
        .write.parquet(f"{folder}/manifest")
    )
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def archive_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields, block) of every record of an archive, read one by one."""
    with gzip.GzipFile(fileobj=stream) as archive:
        while line := archive.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"a record should begin here, not {line[:40]!r}")
            fields = {}
            while (line := archive.readline()) not in (b"\r\n", b""):
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            block = archive.read(int(fields["content-length"]))
            if archive.read(4) != b"\r\n\r\n" or _base32(hashlib.sha1(block).hexdigest()) != fields["warc-block-digest"]:
                raise ValueError(f"record {fields['warc-record-id']} is damaged")
            yield fields, block


def _page_of(fields: dict[str, str], block: bytes) -> tuple:
    """A record as a row of RECORD_SCHEMA; a revisit tells length and digest of the payload it leaves out."""
    head, _, payload = block.partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["warc-payload-digest"].partition(":")[2]).hex()
    n_bytes = int(head.lower().partition(b"content-length:")[2].split()[0])
    if fields["warc-type"] == "revisit":
        payload = None
    elif len(payload) != n_bytes or hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of record {fields['warc-record-id']} is damaged")
    page_id, refers_to = (int(fields[name]) if name in fields else None for name in ("page-id", "refers-to-page-id"))
    return page_id, fields.get("warc-target-uri"), fields["warc-type"], refers_to, n_bytes, digest, payload


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The pages in the archives that ``write_archives`` wrote to ``folder``, one row per record.

    ``payload_bytes`` and ``payload_digest`` (SHA-1) are those of the whole
    payload, also where ``payload`` is null because the record refers to the
    page ``refers_to``. A damaged record fails the read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
        store, path = _open_folder(f"{folder}/files")
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{path}/{name}", compression=None, buffer_size=1 << 20) as stream:
                    for fields, block in archive_records(stream):
                        if fields["warc-type"] in ("response", "revisit"):
                            rows.append(_page_of(fields, block))
                            size += len(block)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest.select("file").repartition(max(1, manifest.count())).mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and list each page's record."""
    folder = scratch_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), folder, date="2026-01-01T00:00:00Z")
    return read_archives(spark, folder).drop("url", "payload")
