"""WARC archives as a Spark data source, and storing pages in them.

``spark.read.format("warc")`` and ``df.write.format("warc")`` see an archive as a
table of chunks (``CHUNKS``): a record whose payload is longer than a chunk has
several rows, numbered from 0.  Each row carries the length and the SHA-1 of the
payload up to its end, so the ``last`` chunk has those of the whole payload, and
reading and writing never hold a whole one.

Files are gzip files with one member for each record, as crawlers write them.
A finished write lists its files; reads ignore what a lost task left behind.
Folders without such a list, from elsewhere, are read whole.  Folders may lie
in any store that pyarrow reaches (shared folders, HDFS, S3, Google Cloud).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from claimflow.llm.storage import stored

#: The rows of the data source.  ``refers_to`` is the record that holds a revisit's payload.
CHUNKS = "record_id string, chunk int, last boolean, type string, uri string, refers_to string, payload_bytes long, payload_digest string, data binary"
_ARROW = pa.schema(
    [("record_id", pa.string()), ("chunk", pa.int32()), ("last", pa.bool_()), ("type", pa.string()), ("uri", pa.string()), ("refers_to", pa.string())]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("data", pa.binary())]
)
#: Bytes in a chunk, and bytes after which a file is closed.
CHUNK, FILE = 1 << 20, 1 << 28
#: Bytes and rows that a read hands on at once.
_BATCH, _ROWS = 4 << 20, 4096
_LIST, _FILES = "_complete-", ".warc.gz"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_pages(pages: DataFrame, folder: str, key: str = "page_id", uri: str = "url", payload: str = "html", smallest: int = 0, chunk: int = CHUNK) -> None:
    """Store each page in ``folder`` as a record named ``page:<key>``.

    Of the pages with equal payloads of at least ``smallest`` bytes, that of the
    largest key is a response, and the others are revisits that refer to it.
    Text is stored in UTF-8; a null payload counts as empty.  Rows without a
    key are named ``page:``, and are responses only where no equal page has a
    key.  Rows with the key and payload of a response are responses, too.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col(uri).cast("string").alias("uri"), body.alias("body"))
    rows = rows.select("*", F.octet_length("body").cast("long").alias("payload_bytes"), _base32_sha1(F.col("body")).alias("payload_digest"))
    # Only digests are grouped. A payload moves once, dealt by key, so that a group of copies isn't in one task.
    content = ["payload_bytes", "payload_digest"]
    digests = stored(rows.where(F.col("payload_bytes") >= smallest).select("key", *content), "payload-digests")
    kept = digests.groupBy(*content).agg(F.max("key").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = digests.join(kept, content).where(~F.col("key").eqNullSafe(F.col("kept")))
    refers = revisits.select(F.col("key").alias("of"), F.col("payload_digest").alias("its"), _name(F.col("kept")).alias("refers_to")).distinct()
    named = rows.join(refers.hint("merge"), F.col("key").eqNullSafe(F.col("of")) & (F.col("payload_digest") == F.col("its")), "left")
    count = F.when(F.col("refers_to").isNull(), F.ceil(F.col("payload_bytes") / chunk)).otherwise(0)
    pieces = F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), lambda i: F.substring("body", ((i - 1) * chunk + 1).cast("int"), F.lit(chunk)))
    chunks = named.select(
        _name(F.col("key")).alias("record_id"),
        F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("type"),
        *["uri", "refers_to", *content],
        count.alias("count"),
        F.posexplode(F.when(F.col("refers_to").isNull(), pieces).otherwise(F.array(F.lit(b"")))).alias("chunk", "data"),
    ).withColumn("last", F.col("chunk") + 1 >= F.col("count"))
    pages.sparkSession.dataSource.register(WarcSource)
    chunks.select(*_ARROW.names).write.format("warc").mode("append").save(folder)


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each record of an archive, with the length and digest of its whole payload, but without the payload."""
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("data", "false").load(folder).where("last").drop("chunk", "last", "data")


def _name(key: Column) -> Column:
    return F.concat(F.lit("page:"), F.coalesce(key.cast("string"), F.lit("")))


def _base32_sha1(data: Column) -> Column:
    """Five bytes at a time are eight digits of base 32, here with the letters of RFC 4648."""
    groups = [F.lpad(F.conv(F.substring(F.sha1(data), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


class WarcSource(DataSource):
    """The data source ``warc``. With the option ``data`` set to ``false``, payloads are read but not returned."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return CHUNKS

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to: write with mode 'append'")
        return _Writer(self.options["path"])


@dataclass
class _Files(WriterCommitMessage):
    names: list[str]


class _Writer(DataSourceArrowWriter):
    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Files:
        """Writes chunk after chunk. Those of a record follow each other."""
        store, root = _opened(self.folder)
        names, out, member = [], None, None
        for batch in iterator:
            for row in batch.to_pylist():
                if row["chunk"] == 0:
                    if out is None or out.tell() >= FILE:
                        if out:
                            out.close()
                        names.append(uuid.uuid4().hex + _FILES)
                        out = store.open_output_stream(f"{root}/{names[-1]}", compression=None)
                    member = zlib.compressobj(wbits=31)
                    out.write(member.compress(_head(row)))
                out.write(member.compress(row["data"] or b""))
                if row["last"]:
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
        if out:
            out.close()
        return _Files(names)

    def commit(self, messages: list[_Files | None]) -> None:
        store, root = _opened(self.folder)
        with store.open_output_stream(f"{root}/{_LIST}{uuid.uuid4().hex}") as out:
            out.write("".join(f"{name}\n" for files in messages if files for name in files.names).encode())


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    return store, root


def _head(row: dict) -> bytes:
    """The header of a record, and that of the HTTP answer which its payload came in."""
    revisit = row["type"] == "revisit"
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    fields = {
        "WARC-Type": row["type"],
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": quote(row["uri"] or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        **({"WARC-Refers-To": f"<{row['refers_to']}>", "WARC-Profile": _REVISIT} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(answer) + (0 if revisit else row["payload_bytes"]),
    }
    return ("WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n" + answer).encode()


class _Reader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.folder, self.data = options["path"], options.get("data", "true") == "true"

    def partitions(self) -> list[InputPartition]:
        store, root = _opened(self.folder)
        found = [file.base_name for file in store.get_file_info(fs.FileSelector(root)) if file.is_file]
        lists = [name for name in found if name.startswith(_LIST)]
        if lists:
            found = [name for at in lists for name in store.open_input_stream(f"{root}/{at}").read().decode().split()]
        return [InputPartition(name) for name in found if name.endswith(_FILES)]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # how Spark reads an archive without files
            return
        store, root = _opened(self.folder)
        rows, size = [], 0
        with store.open_input_stream(f"{root}/{partition.value}", compression=None) as packed, gzip.GzipFile(fileobj=packed) as file:
            for *row, data in read_chunks(file):
                rows.append((*row, data if self.data else None))
                size += len(data) if self.data else 0
                if size >= _BATCH or len(rows) >= _ROWS:
                    yield _batch(rows)
                    rows, size = [], 0
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(_ARROW)
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(columns, _ARROW, strict=True)], schema=_ARROW)


def read_chunks(file: BinaryIO, chunk: int = CHUNK) -> Iterator[tuple]:
    """The rows of ``CHUNKS`` for all records of an unpacked archive. Payloads of HTTP answers begin after their header."""
    while version := file.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {version[:40]!r}")
        fields, _ = _fields(file)
        left, answer = int(fields["content-length"]), {}
        if fields.get("content-type", "").startswith("application/http") and left:
            status = file.readline()
            answer, size = _fields(file)
            left -= len(status) + size
        known = fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-target-uri"), fields.get("warc-refers-to", "").strip("<>") or None
        if known[1] == "revisit":
            file.read(left)
            stated = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
            yield known[0], 0, True, *known[1:], int(answer["content-length"]) if "content-length" in answer else None, stated, b""
            continue
        digest, done, number = hashlib.sha1(), 0, 0
        while left or not number:
            data = file.read(min(chunk, left))
            if left and not data:
                raise ValueError(f"record {known[0]} ends early")
            digest.update(data)
            left, done = left - len(data), done + len(data)
            yield known[0], number, not left, *known[1:], done, base64.b32encode(digest.digest()).decode(), data
            number += 1


def _fields(file: BinaryIO) -> tuple[dict[str, str], int]:
    """The fields of a header, with names in lower case, and its length."""
    fields, size = {}, 0
    while line := file.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, size
