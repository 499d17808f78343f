"""Write web pages to WARC archives and read archives back as a table of chunks.

Payloads go through in chunks, so a very large one is never copied whole: the
writer stores them in HTTP's chunked transfer coding, and the reader turns a
record into rows of record id and chunk number that each carry the digest
of the payload so far.  Spark's text source does the file work, with WARC's own
line ends, so archives may lie wherever Spark can write.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqdex.llm.rows import pieces
from seqdex.operators.joins import skew_safe_join
from seqdex.session import checkpoint_base

CHUNK_BYTES = 1 << 20
#: Shorter payloads are stored again rather than referred to.
REVISIT_BYTES = 100
LINE_END = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A page without a date of its own gets this one, so that writing again gives the same archive.
NO_DATE = "1970-01-01T00:00:00Z"


def _record_uri(key: str, copy: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{key}/{copy}')}>"


def _record_lines(key: str, copy: int, source: str | None, url: str | None, payload: memoryview, digest: str,
                  first: str | None, chunk: int) -> Iterator[bytes]:
    """The lines of one record, without their line ends; ``first`` is the key of the page with the same payload, if not this one."""
    size, sizes = len(payload), []
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if first is None:
        http += b"Transfer-Encoding: chunked\r\n"
        sizes = [min(chunk, size - at) for at in range(0, size, chunk)] + [0]
    length = len(http) + 2 + sum(len(f"{n:x}") + n + 4 for n in sizes)
    # A URL may hold anything; line ends in it would end the header.
    url = "".join(c for c in url or "" if c > " ")
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: {_record_uri(key, copy)}",
            f"WARC-Date: {NO_DATE}", *([f"WARC-Target-URI: {url}"] if url else []), f"WARC-Payload-Digest: sha256:{digest}"]
    if first is not None:
        head += [f"WARC-Refers-To: {_record_uri(first, 1)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    if source is not None:
        head.append(f"Source-ID: {source}")
    yield "\r\n".join([*head, "Content-Type: application/http;msgtype=response", f"Content-Length: {length}", ""]).encode()
    yield http
    at = 0
    for n in sizes:
        yield f"{n:x}".encode()
        yield bytes(payload[at:at + n])
        at += n
    yield b""
    yield b""


def _keyed(pages: DataFrame, id_col: str, url_col: str, payload_col: str) -> DataFrame:
    """Pages with their payload's bytes and digest, and a ``_key`` that only equal rows share."""
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    return (pages.select(F.col(id_col).alias("_id"), F.col(url_col).cast("string").alias("_url"), payload.alias("_payload"))
            .withColumn("_digest", F.sha2("_payload", 256))
            .withColumn("_key", F.sha2(F.to_json(F.struct("_id", "_url", "_digest")).cast("binary"), 256)))


def write_warc(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
               chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write one record per row of ``pages`` to gzipped WARC files in ``folder``, which must be new.

    Of rows with equal payloads of at least :data:`REVISIT_BYTES`, the one with the smallest id (null last; then by
    URL) becomes a response, the others revisit it and hold no payload.  Shorter ones
    are all responses.  A null payload is an empty one; a null URL or id is left out of the
    record.  Repeated rows are records of their own.  Other columns are ignored.
    """
    checkpoint_base(pages.sparkSession)
    keyed = _keyed(pages, id_col, url_col, payload_col)
    long = keyed.where(F.octet_length("_payload") >= REVISIT_BYTES)
    # Only ids and digests are compared; payloads move once, to the task that writes them.
    smallest = F.min(F.struct(F.col("_id").isNull(), "_id", "_url", "_key"))["_key"]
    alike = (long.groupBy("_digest").agg(F.count(F.lit(1)).alias("_n"), smallest.alias("_first"))
             .where("_n > 1").drop("_n").checkpoint())
    others = skew_safe_join(long.select("_digest", "_key").distinct(), alike, ["_digest"]).select("_key", "_first")

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, copy, held, size = None, 0, [], 0
        for batch in batches:
            for piece in pieces(batch):
                keys, ids, urls, digests, firsts = (piece.column(c).to_pylist() for c in ("_key", "_id", "_url", "_digest", "_first"))
                for i, key in enumerate(keys):
                    copy = copy + 1 if key == last else 1
                    last = key
                    first = None if firsts[i] == key and copy == 1 else firsts[i]
                    payload = memoryview(piece.column("_payload")[i].as_buffer())
                    for line in _record_lines(key, copy, ids[i], urls[i], payload, digests[i], first, chunk_bytes):
                        held.append(line)
                        size += len(line)
                        if size >= chunk_bytes:
                            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["value"])
                            held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["value"])

    (keyed.withColumn("_id", F.col("_id").cast("string")).repartition("_key").join(others, "_key", "left").sortWithinPartitions("_key")
     .select("_key", "_id", "_url", "_payload", "_digest", "_first")
     .mapInArrow(lines, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", LINE_END).option("compression", "gzip").text(folder))


class _Reader:
    """Follows the lines of WARC files and makes a row of each chunk of payload."""

    def __init__(self, with_data: bool):
        self.with_data, self.state = with_data, "between"

    def line(self, line: bytes) -> Iterator[tuple]:
        if self.state == "data":
            self._add(line)
            self.left -= len(line)
            if self.left:
                # The line end belongs to the payload.
                self._add(b"\r\n")
                self.left -= 2
            else:
                self.state = "size"
                if self.with_data:
                    yield self._row(False)
        elif self.state == "size":
            self.left = int(line.split(b";")[0], 16)
            self.state = "data" if self.left else "between"
            if not self.left:
                yield self._row(True)
        elif self.state == "between":
            if line.startswith(b"WARC/"):
                self.head, self.state = {}, "head"
        elif line:
            name, _, value = line.partition(b":")
            self.head[name.strip().lower().decode()] = value.strip().decode("utf-8", "replace")
        elif self.state == "head":
            self.state = "http" if self.head.get("warc-type") in ("response", "revisit") else "between"
        else:
            self.sum, self.size, self.chunk, self.data = hashlib.sha256(), 0, 0, []
            self.state = "size" if self.head.get("transfer-encoding") == "chunked" else "between"
            if self.state == "between":
                yield self._row(True)

    def _add(self, data: bytes) -> None:
        self.sum.update(data)
        self.size += len(data)
        if self.with_data:
            self.data.append(data)

    def _row(self, is_last: bool) -> tuple:
        head, data = self.head, b"".join(self.data)
        self.chunk, self.data = self.chunk + 1, []
        return (head.get("warc-record-id"), head["warc-type"], head.get("source-id"), head.get("warc-target-uri"),
                head.get("warc-refers-to"), self.chunk, data, self.size, self.sum.hexdigest(), is_last)


def read_warc(spark: SparkSession, folder: str, with_data: bool = True) -> DataFrame:
    """The chunks of all records that :func:`write_warc` wrote to ``folder``.

    One row per chunk: ``record_id``, ``record_type``, ``source_id``, ``url``,
    ``refers_to`` (the id of the record with the payload), ``chunk`` (from 1), its ``data``, and
    ``payload_bytes`` and ``payload_digest`` (SHA-256) of the payload up to its end.  A record's last row
    has ``is_last`` and no data.  With ``with_data=False`` there are only those, and no payload is kept.
    Each gzipped file is read by one task from start to end.
    """
    schema = pa.schema([(n, t) for n, t in zip(
        ("record_id", "record_type", "source_id", "url", "refers_to", "chunk", "data", "payload_bytes", "payload_digest", "is_last"),
        (*[pa.string()] * 5, pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_()), strict=True)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(with_data)
        for batch in batches:
            for piece in pieces(batch):
                rows = [row for line in piece.column(0).to_pylist() for row in reader.line(line)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    lines = spark.read.option("lineSep", LINE_END).text(folder).select(F.col("value").cast("binary"))
    return lines.mapInArrow(read, "record_id string, record_type string, source_id string, url string, refers_to string, chunk long, "
                                  "data binary, payload_bytes long, payload_digest string, is_last boolean")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record, with the size and digest of its payload; a revisit has those of the record it refers to.

    ``refers_to_source`` is the ``source_id`` of that record.
    """
    checkpoint_base(spark)
    records = read_warc(spark, folder, with_data=False).drop("chunk", "data", "is_last").checkpoint()
    revisits = records.where("refers_to IS NOT NULL").drop("payload_bytes", "payload_digest")
    held = (records.where("refers_to IS NULL").join(revisits.select(F.col("refers_to").alias("record_id")).distinct(), "record_id", "left_semi")
            .select(F.col("record_id").alias("refers_to"), F.col("source_id").alias("refers_to_source"), "payload_bytes", "payload_digest"))
    return (records.where("refers_to IS NULL").withColumn("refers_to_source", F.lit(None).cast("string"))
            .unionByName(skew_safe_join(revisits, held, ["refers_to"])))
