"""Web pages as WARC archives: a deterministic sharded writer, and a reader.

Pages are sorted by id and cut into shards of about equal size. Each shard is written by one task,
as files that end when their compressed size is reached. Names, headers and digests follow from the
data alone, so a task that runs again writes the same files. A file is written under a temporary
name and renamed when it is complete; the manifest, written last, lists the files of the archive, and
only those are read back.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.frames import stage, tasks_for, utf8

MANIFEST = "file string, records long, bytes long, sha256 string"
READ_BYTES = 16_384
READ_PER_TASK = 64_000_000  # compressed
PRINTABLE = "!#$%&'()*+,/:;=?@[]~"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}:{digest}')}>"


def warc_record(page: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One gzip member with a response, or with a revisit of page ``first`` if that is given."""
    digest = payload_digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if first is None else b"")
    headers = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}",
               f"WARC-Record-ID: {record_id(page, digest)}", f"WARC-Date: {date}",
               f"WARC-Target-URI: {quote(url or 'about:blank', safe=PRINTABLE)}",
               "Content-Type: application/http; msgtype=response",
               f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{payload_digest(block)}"]
    if page is not None:
        headers.append(f"X-Page-ID: {page}")
    if first is not None:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    f"WARC-Refers-To: {record_id(first, digest)}", f"X-Refers-To-Page-ID: {first}"]
    headers.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


class RollingFile:
    """Writes records to numbered files of about ``size`` bytes each."""

    def __init__(self, folder: str, shard: int, size: int) -> None:
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.shard, self.size, self.number, self.out = shard, size, 0, None
        self.done: list[dict] = []

    def write(self, record: bytes) -> None:
        if self.out is None:
            self.name = f"pages-{self.shard:06d}-{self.number:05d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            # The archive is compressed already, whatever its name says.
            self.out = self.store.open_output_stream(self.temporary, compression=None)
            self.records, self.bytes, self.digest = 0, 0, hashlib.sha256()
        self.out.write(record)
        self.digest.update(record)
        self.records += 1
        self.bytes += len(record)
        if self.bytes >= self.size:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.store.move(self.temporary, f"{self.folder}/{self.name}")
            self.done.append({"file": self.name, "records": self.records, "bytes": self.bytes, "sha256": self.digest.hexdigest()})
            self.number, self.out = self.number + 1, None


def shard_starts(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """The first ``page_id`` of every shard but the first: shards are neighbouring pages of about ``shard_bytes``.

    Sizes are added up in the order of ids, by task for a range of ids each, so the result doesn't depend on how ids
    are spread. It holds one number for each ``shard_bytes`` of pages, 24 MB for 100 TB in shards of 32 MB.
    """
    tasks = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = stage(pages.where("page_id is not null").groupBy("page_id").agg(F.sum("size").alias("size"))
                  .repartitionByRange(tasks, "page_id").withColumn("part", F.spark_partition_id()), "page-sizes")
    earlier = sizes.groupBy("part").agg(F.sum("size").alias("whole")).select(
        "part", (F.sum("whole").over(Window.orderBy("part")) - F.col("whole")).alias("earlier"))
    before = F.col("earlier") + F.sum("size").over(Window.partitionBy("part").orderBy("page_id")) - F.col("size")
    starts = (sizes.join(F.broadcast(earlier), "part").withColumn("shard", F.floor(before / shard_bytes))
              .groupBy("shard").agg(F.min("page_id").alias("start")))
    return np.sort(starts.select("start").toArrow()["start"].to_numpy())[1:]


def write_warc(pages: DataFrame, folder: str, file_bytes: int = 16_000_000, shard_bytes: int = 32_000_000,
               date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages(page_id, url, html)`` to ``folder`` and return the manifest.

    Of pages with equal html (null counts as empty), the one with the smallest ``page_id`` is
    stored as a response and the others as revisits of it; rows without an id, and rows that
    repeat the smallest id, are responses too. ``folder`` must be shared by all executors and
    new; ``file_bytes`` is compressed, ``shard_bytes`` is not. An empty table gives no files.
    The manifest has ``file``, ``records``, ``bytes`` and ``sha256``, and is kept in
    ``folder/manifest``.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), utf8("html").alias("html"))
    known = stage(pages.select("page_id", F.octet_length("html").alias("size"), F.sha1("html").alias("digest")), "page-digests")
    firsts = stage(known.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
                   .where("first < last").drop("last"), "first-pages")
    revisits = known.join(firsts, "digest").where("page_id > first").select("page_id", "digest", "first").distinct()

    total = known.agg(F.sum("size")).first()[0]
    starts = shard_starts(known, shard_bytes)

    @F.pandas_udf("int")
    def shard(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, ids, side="right"))

    # What a page revisits is sent along with the pages, ahead of the page itself.
    rows = (pages.select("page_id", F.lit(1).alias("kind"), "url", "html", F.lit(None).cast("string").alias("digest"), F.lit(None).cast("long").alias("first"))
            .union(revisits.select("page_id", F.lit(0), F.lit(None), F.lit(None), "digest", "first"))
            .withColumn("shard", shard(F.coalesce("page_id", F.lit(-2**63)))))
    tasks = tasks_for(spark, total or 0, shard_bytes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, page, seen = None, None, {}
        names = ("shard", "page_id", "kind", "url", "html", "digest", "first")
        for batch in batches:
            for row in zip(*(batch.column(batch.schema.get_field_index(c)) for c in names), strict=True):
                shard, number, kind, url, html, digest, first = (x.as_py() for x in row)
                if out is None or out.shard != shard:
                    if out:
                        out.close()
                        yield pa.RecordBatch.from_pylist(out.done, manifest)
                    out = RollingFile(folder, shard, file_bytes)
                if number != page:
                    page, seen = number, {}
                if kind == 0:
                    seen[digest] = first
                else:
                    first = seen.get(hashlib.sha1(html).hexdigest()) if seen else None
                    out.write(warc_record(number, url, html, first, date))
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist(out.done, manifest)

    manifest = pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())])
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    order = [F.col("shard"), F.col("page_id"), F.col("kind"), F.col("url"), F.col("html")]
    (rows.repartition(tasks, "shard").sortWithinPartitions(*order)
     .mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest"))
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each gzip member."""
    at, content = 0, memoryview(content)
    while at < len(content):
        reader, parts = zlib.decompressobj(31), []
        while not reader.eof and at < len(content):
            part = content[at:at + READ_BYTES]
            parts.append(reader.decompress(part))
            at += len(part) - len(reader.unused_data)
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, rest[:int(headers["Content-Length"])]


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of an archive written by :func:`write_warc`, one row per page.

    ``page_id``, ``url``, ``record_type``, ``payload_bytes`` and ``payload_digest`` (of the full
    page, also for revisits), ``refers_to`` (a page id, for revisits) and ``html`` (null for
    revisits). Only files that the manifest lists are read. An archive without a complete manifest, whose
    writer was interrupted, is refused. A file that is missing or has another length than listed stops the
    read, as does a record whose content does not fit its digest.
    """
    store, path = fs.FileSystem.from_uri(folder)
    if store.get_file_info(f"{path}/manifest/_SUCCESS").type == fs.FileType.NotFound:
        raise FileNotFoundError(f"{folder} holds no complete archive")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, size in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with store.open_input_file(f"{path}/{name}") as file:
                    content = file.read()
                if len(content) != size:
                    raise ValueError(f"{name} has {len(content)} bytes, not {size}")
                rows = []
                for headers, block in parse_warc(content):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    response, digest = headers["WARC-Type"] == "response", headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    if headers["WARC-Block-Digest"] != f"sha1:{payload_digest(block)}" or response and payload_digest(payload) != digest:
                        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
                    page, first = headers.get("X-Page-ID"), headers.get("X-Refers-To-Page-ID")
                    rows.append({"page_id": page and int(page), "url": headers["WARC-Target-URI"], "record_type": headers["WARC-Type"],
                                 "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload_digest": digest,
                                 "refers_to": first and int(first), "html": payload.decode() if response else None})
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("html", pa.string())])
    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file", "bytes")
    tasks = tasks_for(spark, files.agg(F.sum("bytes")).first()[0] or 0, READ_PER_TASK)
    return files.repartition(tasks).mapInArrow(read, """page_id long, url string, record_type string, payload_bytes long,
                            payload_digest string, refers_to long, html string""")
