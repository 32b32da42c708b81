"""Writing pages as WARC archives, the same files on every run.

Records are sorted by page id and cut into shards at fixed ids, so that a shard
holds about ``SHARD_BYTES`` of payload. Each shard is written by one task, which
starts a new file whenever the compressed size reaches ``FILE_BYTES``. Shards,
files and every header follow from the data alone: a rerun, or a task repeated
after a lost executor, writes the same bytes.

A task writes under a temporary name of its own attempt and then moves the
complete file into place. The manifest, which lists the files with their record
counts and sizes, is committed when all tasks have ended. Readers go by it, so an
unfinished run has no readable archive.

Payloads of at least ``least_bytes`` that are equal are stored once: the record
with the largest page id is the response, the others are ``revisit`` records that
refer to it and keep only headers. Repeated rows of that id are revisits too.

Each record is a gzip member of its own. ``Page-ID`` and ``Refers-To-Page-ID`` are
extension fields that carry the table's ids. A NULL page stands for an empty
payload; a NULL URL is written as an empty target, a NULL id as an empty field.
"""

from __future__ import annotations

import gzip
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.session import reliable_checkpoint

SHARD_BYTES = 128 << 20
FILE_BYTES = 32 << 20
# Records handed from a reading task to Spark at a time.
BATCH_BYTES = 8 << 20
DATE = "2024-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WRITTEN = "name string, records long, bytes long"
RECORD = ("page_id long, payload_bytes long, payload_digest string, "
          "record_type string, refers_to long, url string")


def _record_id(page_id, digest: str, repeat: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest} {repeat}')}>"


def _record(page_id, url, payload: bytes, digest: str, repeat: int, refers_to, date: str) -> bytes:
    """One record, from its regenerated headers to the closing blank lines."""
    revisit = refers_to is not None
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Content-Length: %d\r\n\r\n" % len(payload)) + (b"" if revisit else payload)
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _record_id(page_id, digest, repeat)),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url or "", safe="%/:=&?~#+!$,;'@()*[]")),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Block-Digest", f"sha1:{b32encode(sha1(block).digest()).decode()}"),
        ("Page-ID", "" if page_id is None else str(page_id)),
    ]
    if revisit:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", _record_id(refers_to, digest, 0)),
                   ("Refers-To-Page-ID", str(refers_to))]
    fields += [("Content-Type", "application/http; msgtype=response"),
               ("Content-Length", str(len(block)))]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _storage(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of ``folder``. Spark names object stores by the connector
    (``s3a://``, ``s3n://``), Arrow by the store alone (``s3://``)."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", folder))


class _Files:
    """Rolling output files of one shard, moved into place when complete."""

    def __init__(self, folder: str, shard: int, most: int):
        self.store, self.root = _storage(folder)
        self.shard, self.most, self.number, self.out = shard, most, 0, None
        self.written: list[tuple[str, int, int]] = []

    def write(self, record: bytes) -> None:
        data = gzip.compress(record, 6, mtime=0)
        if self.out and self.size + len(data) > self.most:
            self.close()
        if not self.out:
            self.name = f"{self.shard:07d}-{self.number:04d}.warc.gz"
            self.temporary = f"{self.root}/_temporary/{self.name}.{TaskContext.get().taskAttemptId()}"
            self.store.create_dir(f"{self.root}/_temporary")
            self.out, self.size, self.records = self.store.open_output_stream(
                self.temporary, compression=None), 0, 0
        self.out.write(data)
        self.size += len(data)
        self.records += 1

    def close(self) -> None:
        self.out.close()
        final = f"{self.root}/{self.name}"
        if self.store.get_file_info(final).type == fs.FileType.NotFound:
            self.store.move(self.temporary, final)
        else:  # an earlier attempt of this task got as far and wrote the same bytes
            self.store.delete_file(self.temporary)
        self.written.append((self.name, self.records, self.size))
        self.out, self.number = None, self.number + 1


def _whole(value) -> int | None:
    return None if pd.isna(value) else int(value)


def _writer(folder: str, file_bytes: int, date: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, written, decided, last, repeat = None, [], None, None, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                page_id, digest = _whole(row.page_id), b32encode(bytes(row.digest)).decode()
                if row.decides:
                    decided = (page_id, digest, _whole(row.kept))
                    continue
                if files is None or files.shard != row.shard:
                    if files:
                        files.close()
                        written += files.written
                    files = _Files(folder, row.shard, file_bytes)
                repeat = repeat + 1 if last == (page_id, digest) else 0
                last = (page_id, digest)
                refers_to = decided[2] if decided and decided[:2] == last else None
                if refers_to == page_id and not repeat:
                    refers_to = None
                payload = (row.html or "").encode("utf-8", "surrogatepass")
                files.write(_record(page_id, row.url, payload, digest, repeat, refers_to, date))
        if files:
            files.close()
            written += files.written
        yield pd.DataFrame(written, columns=["name", "records", "bytes"])
    return write


def shard_starts(sizes: DataFrame, shard_bytes: int) -> np.ndarray:
    """First page id of every shard but the first.

    The running sum of payload bytes in id order is computed per range of ids and
    raised by the sums of the ranges before it, so it is the same however the ids
    fall into ranges. One id per shard reaches the driver.
    """
    by_id = (sizes.where("page_id IS NOT NULL").groupBy("page_id")
             .agg(F.sum("payload_bytes").alias("b")))
    parts = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = reliable_checkpoint(
        by_id.repartitionByRange(parts, "page_id").withColumn("part", F.spark_partition_id()))
    before, offsets = 0, []
    for part, size in sorted(ranged.groupBy("part").agg(F.sum("b")).collect()):
        offsets.append((part, before))
        before += size
    if before <= shard_bytes:
        return np.empty(0, np.int64)
    offsets = sizes.sparkSession.createDataFrame(offsets, "part int, before long")
    earlier = F.sum("b").over(Window.partitionBy("part").orderBy("page_id")) - F.col("b")
    firsts = (ranged.withColumn("earlier", earlier).join(F.broadcast(offsets), "part")
              .groupBy(F.floor((F.col("earlier") + F.col("before")) / shard_bytes).alias("shard"))
              .agg(F.min("page_id").alias("first")))
    return np.sort(np.array([r["first"] for r in firsts.collect()], np.int64))[1:]


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0,
                  shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES,
                  date: str = DATE) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives into ``folder``.

    ``folder`` is a new folder on storage that all executors share. Returns the
    manifest: ``name``, ``records`` and ``bytes`` of every file. Columns beyond
    the three are not archived.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html", F.unhex(F.sha1(payload)).alias("digest"))
    sizes = reliable_checkpoint(pages.select(
        "page_id", "digest", F.coalesce(F.octet_length("html"), F.lit(0)).alias("payload_bytes")))
    stored = (sizes.where(F.col("payload_bytes") >= least_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    copies = (sizes.groupBy("page_id", "digest").count().join(stored, "digest")
              .select("page_id", "digest", "kept", F.lit(True).alias("decides")))
    starts = shard_starts(sizes, shard_bytes)

    @F.pandas_udf("int")
    def shard_of(page_ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, page_ids.to_numpy(), "right"))

    # NULL ids go last. A decision comes right before the pages that it is about.
    both = (pages.withColumn("decides", F.lit(False))
            .unionByName(copies, allowMissingColumns=True)
            .withColumn("shard", shard_of(F.coalesce("page_id", F.lit((1 << 63) - 1))))
            .repartitionById(len(starts) + 1, "shard")
            .sortWithinPartitions("shard", F.col("page_id").asc_nulls_last(), "digest",
                                  F.col("decides").desc(), "url"))
    manifest = f"{folder}/manifest"
    both.mapInPandas(_writer(folder, file_bytes, date), WRITTEN).write.json(manifest)
    return pages.sparkSession.read.schema(WRITTEN).json(manifest)


def _headers(stream) -> dict[str, str]:
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def _records(stream) -> Iterator[tuple]:
    """The records of one archive, each checked against its digests."""
    while stream.readline():
        head = _headers(stream)
        block = stream.read(int(head["content-length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        if b32encode(sha1(block).digest()).decode() != head["warc-block-digest"][5:]:
            raise ValueError(f"damaged record {head['warc-record-id']}")
        if head["warc-type"] == "response" and (
                len(payload) != size or b32encode(sha1(payload).digest()).decode() != digest):
            raise ValueError(f"damaged payload in {head['warc-record-id']}")
        number = lambda name: int(head[name]) if head.get(name) else None
        yield (number("page-id"), size, digest, head["warc-type"], number("refers-to-page-id"),
               head["warc-target-uri"], payload.decode("utf-8", "surrogatepass"))


def read_archive(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """Every record of the archives that the manifest in ``folder`` lists.

    Files are read as streams, a few records at a time. A record whose digest does
    not match raises an error. ``payloads`` adds the text (empty for revisits).
    """
    columns = [c.split()[0] for c in RECORD.split(", ")] + ["html"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _storage(folder)
        for name in (name for batch in batches for name in batch["name"]):
            with gzip.open(store.open_input_file(f"{root}/{name}")) as stream:
                rows, size = [], 0
                for record in _records(stream):
                    rows.append(record if payloads else record[:-1])
                    size += record[1] if payloads else 100
                    if size > BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=columns[:len(rows[0])])
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=columns[:len(rows[0])])

    files = spark.read.schema(WRITTEN).json(f"{folder}/manifest").select("name")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(parts, "name").mapInPandas(
        read, RECORD + (", html string" if payloads else ""))
