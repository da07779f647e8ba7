"""Write pages to WARC archives and read archives as a table of chunks.

Payloads are written and read in pieces, so no step holds more than one piece
of a record beside the row that Spark hands over.  Archives are compressed
record by record (``.warc.gz``) and go to any store that pyarrow can open.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.session import shared_dir
from relata.sources.tables import read_back, write_table

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PIECE = 1 << 20

CHUNKS = ("record_id string, record_type string, refers_to string, target_uri string, chunk_no long, "
          "data binary, bytes_so_far long, digest_so_far string, is_last boolean")


def record_id(key: Column) -> Column:
    """The record id of a page key; a NULL key gives an id without a number."""
    return F.concat(F.lit("<urn:page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))


def page_key(identifier: Column) -> Column:
    """The page key of a record id made by :func:`record_id`."""
    return F.regexp_extract(identifier, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def write_archives(pages: DataFrame, folder: str, key_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_revisit_bytes: int = 0) -> DataFrame:
    """Write one record per row of ``pages``; return ``(path, records)`` of the archives.

    Of rows with equal payloads of ``min_revisit_bytes`` or more, the one
    with the smallest key becomes a response record and the others revisit
    records that refer to it.  Rows that share that smallest key are all
    responses, and so is a group without any key.  A NULL payload is empty.

    Every task attempt writes files of its own, and only files of attempts
    that succeeded are listed, so lost executors leave no half archive in the
    result.  Rows are dealt by payload digest; revisits carry no payload.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    named = pages.select(F.col(key_col).alias("key"), F.col(url_col).alias("url"), payload.alias("payload"),
                         F.sha1(payload).alias("digest"))
    firsts = (named.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
              .agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    repeats = F.col("first").isNotNull() & ~F.col("key").eqNullSafe(F.col("first"))
    ready = named.join(firsts, "digest", "left").select(
        record_id(F.col("key")).alias("id"), "url", "digest", F.when(repeats, record_id(F.col("first"))).alias("refers_to"),
        F.when(~repeats, F.col("payload")).alias("payload"))
    written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, n, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if out is None:
                store, name = _open(path)
                store.create_dir(name.rpartition("/")[0])
                out = store.open_output_stream(name, compression=None)
            for i in range(len(batch)):
                row = {c: batch[c][i] for c in batch.schema.names}
                _write_record(out, row, written_at)
            n += len(batch)
        if out is not None:
            out.close()
            yield pa.record_batch([pa.array([path]), pa.array([n], pa.int64())], ["path", "records"])

    listing = f"{folder}/listing.parquet"
    write_table(ready.mapInArrow(write, "path string, records long"), listing)
    return read_back(pages.sparkSession, listing)


def _write_record(out: BinaryIO, row: dict[str, pa.Scalar], written_at: str) -> None:
    refers, url = row["refers_to"].as_py(), row["url"].as_py()
    body = row["payload"].as_buffer() if row["payload"].is_valid else b""
    digest = b32encode(bytes.fromhex(row["digest"].as_py())).decode()
    fields = {"WARC-Type": "revisit" if refers else "response", "WARC-Record-ID": row["id"].as_py(),
              "WARC-Date": written_at, "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(_HTTP) + len(body)}
    if url:
        fields["WARC-Target-URI"] = "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    if refers:
        fields |= {"WARC-Refers-To": refers, "WARC-Profile": _SAME_PAYLOAD}
    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=3, mtime=0) as record:
        record.write(("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode())
        record.write(_HTTP)
        whole = memoryview(body)
        for at in range(0, len(body), _PIECE):
            record.write(whole[at:at + _PIECE])
        record.write(b"\r\n\r\n")


def _header(stream: BinaryIO) -> dict[str, str]:
    """The named fields up to the next empty line, names in lower case."""
    fields = {}
    while (line := stream.readline().strip()):
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """The chunk rows of every record of one archive, in order."""
    while (line := stream.readline()):
        if not line.startswith(b"WARC/"):
            continue  # the empty lines after a record
        fields = _header(stream)
        left = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            while left > 0:  # the HTTP header is no part of the payload
                line = stream.readline(left)
                left -= len(line)
                if line in (b"\r\n", b"\n", b""):
                    break
        kind, digest, n, size = fields["warc-type"], hashlib.sha1(), 0, 0
        about = fields["warc-record-id"], kind, fields.get("warc-refers-to"), fields.get("warc-target-uri")
        while True:
            data = stream.read(min(chunk_bytes, left))
            if left and not data:
                raise EOFError(f"record {about[0]} ends early")
            left, size = left - len(data), size + len(data)
            digest.update(data)
            so_far = b32encode(digest.digest()).decode()
            if kind == "revisit":
                so_far = fields["warc-payload-digest"].removeprefix("sha1:")
            yield *about, n, data, size, so_far, left == 0
            n += 1
            if not left:
                break


def read_chunks(archives: DataFrame, chunk_bytes: int = 4 << 20, with_data: bool = True) -> DataFrame:
    """The chunk table of the archives named in column ``path``.

    Each record has one row per ``chunk_bytes`` of payload, numbered from 0,
    and at least one.  ``bytes_so_far`` and ``digest_so_far`` (SHA-1 in
    base32) cover the payload up to the end of the chunk, so a record's last
    row describes it whole.  A revisit has one empty chunk with the digest of
    the payload it refers to.  ``with_data=False`` leaves ``data`` NULL.
    """
    names = [part.split()[0] for part in CHUNKS.split(", ")]
    types = [pa.string()] * 4 + [pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for b in batches for p in b["path"]):
            store, name = _open(path)
            rows, held = [], 0
            with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for row in _chunks(stream, chunk_bytes):
                    rows.append(row if with_data else (*row[:5], None, *row[6:]))
                    held += len(row[5]) * with_data + 200
                    if held >= chunk_bytes:
                        yield batch(rows)
                        rows, held = [], 0
            if rows:
                yield batch(rows)
    spread = archives.select("path").repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(read, CHUNKS)


def records(chunks: DataFrame) -> DataFrame:
    """One row per record with the size and digest of its full payload.

    The archives are read once; these rows are kept in the shared folder.  A
    revisit takes its size from the response it refers to, or NULL if the
    table lacks that record.
    """
    shared_dir(chunks.sparkSession)
    ends = chunks.where("is_last").select("record_id", "record_type", "refers_to", "target_uri",
                                          F.col("bytes_so_far").alias("payload_bytes"),
                                          F.col("digest_so_far").alias("payload_digest")).checkpoint()
    sizes = ends.where("record_type != 'revisit'").groupBy(F.col("record_id").alias("_id"), F.col("payload_digest").alias("_d")) \
        .agg(F.max("payload_bytes").alias("_bytes"))
    repeats = ends.where("record_type = 'revisit'")
    # Sizes are estimated from the short list of archives, so a broadcast is ruled out.
    resolved = repeats.join(sizes.hint("merge"), (F.col("refers_to") == F.col("_id")) & (F.col("payload_digest") == F.col("_d")), "left") \
        .withColumn("payload_bytes", F.col("_bytes")).select(*ends.columns)
    return ends.where("record_type != 'revisit'").union(resolved)
