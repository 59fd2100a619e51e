"""WARC archives of crawled pages with a two-level capture index.

Pages with equal payloads are stored once: the smallest page id is the response, the others are
revisits that refer to it.  Spark's text writer puts the records into archive files, with the
record separator as its line separator, so archives can lie in any store that Spark writes to.
The capture index is sorted by URL key (host reversed) and packed into compressed blocks; a
sparse directory holds each block's first key.  A lookup searches the directory, then a block,
and then reads the captures' byte ranges; no archive file is ever loaded whole.
"""

from __future__ import annotations

import base64
import io
import json
import zlib
from bisect import bisect_left, bisect_right
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cadence.llm.batches import PIECE_BYTES, rows, small_batches
from cadence.llm.components import stored
from cadence.operators.joins import bounded_broadcast

SEPARATOR = "\r\n\r\n"
BLOCK_LINES = 3000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = pa.schema([("key", pa.string()), ("url", pa.string()), ("page_id", pa.int64()), ("digest", pa.string()), ("record_type", pa.string()),
                     ("refers_to", pa.int64()), ("file", pa.string()), ("start", pa.int64()), ("length", pa.int64())])


def url_key(url: str | None) -> str:
    """A sortable key: reversed host, then path and query, e.g. ``com,example)/a?b=1``; '' for none."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return url or ""
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}" if url else ""


def _record(page_id, url, payload: bytes, digest: str, refers_to, revisit: bool, date: str) -> bytes:
    """A record without its closing separator."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http;msgtype=response"),
              ("Content-Length", str(len(block)))]
    if url is not None:
        fields.insert(2, ("WARC-Target-URI", "".join(c for c in url if c >= " ")))
    if revisit:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block


def _headers(head: bytes) -> dict[str, str]:
    return {k: v for k, _, v in (line.partition(": ") for line in head.decode().split("\r\n")[1:])}


def _page_id(urn: str | None) -> int | None:
    text = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(text) if text else None


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   date: str = "1970-01-01T00:00:00Z", revisit_bytes: int = 0,
                   file_pages: int = 4000) -> None:
    """Write a record for every page to WARC files in the new folder ``path``.

    A null payload is empty.  Payloads of at least ``revisit_bytes`` are stored once.  Repeated
    rows of the smallest id are all responses; a page without id can only be a revisit if
    another page has one.  Other columns are ignored.  An archive holds ``file_pages`` pages at most.
    """
    spark = pages.sparkSession
    small_batches(spark)
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                         F.encode(F.coalesce(html_col, F.lit("")), "utf-8").alias("payload"))
    pages = pages.withColumn("sha", F.unhex(F.sha1("payload")))
    # only digests that occur more than once need a look at other pages
    shared = pages.groupBy("sha").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # stored and small, they go to the pages; the pages stay where they are
    pages = pages.join(bounded_broadcast(stored(shared, spark, "shared-digests")), "sha", "left")

    def render(batches):
        for batch in batches:
            out = []
            for sha, page_id, url, payload, first in zip(*(c.to_pylist() for c in batch.columns)):
                revisit = first is not None and page_id != first and len(payload) >= revisit_bytes
                out.append(_record(page_id, url, payload, base64.b32encode(sha).decode(), first, revisit, date))
            yield rows(value=pa.array(out, pa.binary()).cast(pa.string()))

    pages.select("sha", "page_id", "url", "payload", "first").mapInArrow(render, "value string")\
        .write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", file_pages).text(path)


def _archives(spark: SparkSession, path: str) -> DataFrame:
    """Names of the archive files; their content isn't read."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(path).select("path")


def _open(path: str) -> io.BufferedReader:
    """An archive file in any store that Arrow knows, for reading from any position."""
    scheme, _, rest = path.partition(":")
    system, name = fs.FileSystem.from_uri(f"{scheme}://{rest}" if rest[:1] == "/" != rest[1:2] else path)
    return io.BufferedReader(system.open_input_file(name), 1 << 16)


def _records(path: str):
    """Headers, start and length of each record of an archive; only the headers are looked at."""
    with _open(path) as file:
        at = 0
        while head := file.readline():
            lines = [head]
            while (line := file.readline()) != b"\r\n":
                lines.append(line)
            headers = _headers(b"".join(lines).removesuffix(b"\r\n"))
            length = sum(map(len, lines)) + 2 + int(headers["Content-Length"])
            yield headers, at, length
            at += length + len(SEPARATOR)
            file.seek(at)


def build_index(spark: SparkSession, archives: str, index: str) -> None:
    """Index all captures in ``archives``: sorted, compressed ``blocks`` in the new folder ``index``.

    A block holds up to 3000 captures as JSON lines.  The ``directory`` beside the blocks has only each
    block's number, first and last key.
    """
    def scan(batches):
        for batch in batches:
            for file in batch.column(0).to_pylist():
                found = []
                for head, at, length in _records(file):
                    url = head.get("WARC-Target-URI")
                    found.append((url_key(url), url, _page_id(head["WARC-Record-ID"]), head["WARC-Payload-Digest"][5:],
                                  head["WARC-Type"], _page_id(head.get("WARC-Refers-To")), file, at, length))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), CAPTURE.types)], schema=CAPTURE)

    def pack(batches):
        for batch in batches:
            for at in range(0, len(batch), BLOCK_LINES):
                part = batch.slice(at, BLOCK_LINES)
                lines = "\n".join(json.dumps(list(r.values()), ensure_ascii=False) for r in part.to_pylist())
                yield rows(first=part.column(0)[:1], last=part.column(0)[len(part) - 1:],
                           lines=pa.array([zlib.compress(lines.encode())], pa.binary()))

    captures = stored(_archives(spark, archives).mapInArrow(scan, from_arrow_schema(CAPTURE)), spark, "captures").sort("key", "page_id", "file", "start")
    blocks = captures.mapInArrow(pack, "first string, last string, lines binary").withColumn("block", F.monotonically_increasing_id())
    blocks.write.parquet(f"{index}/blocks")
    spark.read.parquet(f"{index}/blocks").select("block", "first", "last").write.parquet(f"{index}/directory")


def _captures(blocks: DataFrame, keys: list[str] | None = None) -> DataFrame:
    def unpack(batches):
        for batch in batches:
            for data in batch.column(0).to_pylist():
                lines = [json.loads(line) for line in zlib.decompress(data).decode().split("\n")]
                if keys is not None:
                    lines = [x for k in keys for x in lines[bisect_left(lines, k, key=lambda x: x[0]):bisect_right(lines, k, key=lambda x: x[0])]]
                if lines:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*lines), CAPTURE.types)], schema=CAPTURE)

    return blocks.select("lines").mapInArrow(unpack, from_arrow_schema(CAPTURE))


def find_captures(spark: SparkSession, index: str, urls: list[str]) -> DataFrame:
    """Captures of the given URLs: the directory names the blocks, and only those are searched."""
    keys = sorted({url_key(u) for u in urls})
    hit = F.lit(False)
    for key in keys:
        hit = hit | ((F.col("first") <= key) & (F.col("last") >= key))
    wanted = [r["block"] for r in spark.read.parquet(f"{index}/directory").where(hit).select("block").collect()]
    return _captures(spark.read.parquet(f"{index}/blocks").where(F.col("block").isin(wanted)), keys)


def all_captures(spark: SparkSession, index: str) -> DataFrame:
    """Every capture of an index, in the columns of ``CAPTURE``."""
    return _captures(spark.read.parquet(f"{index}/blocks"))


def read_payloads(captures: DataFrame, tasks: int | None = None) -> DataFrame:
    """Read the captures' byte ranges: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``digest`` and ``payload``.

    Each task opens its archive files and reads the ranges in their order; ``tasks`` defaults to
    the session's shuffle partitions.  A revisit's payload is empty here; it is that of the response with
    the same digest.
    """
    spark = captures.sparkSession
    small_batches(spark)
    names = ["page_id", "url", "record_type", "refers_to", "digest"]

    def read(batches):
        name, file = None, None
        for batch in batches:
            found, held, first = [], 0, 0
            for row, (path, start, length) in enumerate(zip(*(batch.column(i).to_pylist() for i in range(3)))):
                if path != name:
                    if file:
                        file.close()
                    name, file = path, _open(path)
                file.seek(start)
                found.append(file.read(length).split(b"\r\n\r\n", 2)[2])
                held += len(found[-1])
                if held > PIECE_BYTES or row == len(batch) - 1:
                    part = batch.slice(first, len(found))
                    yield rows(**{c: part.column(3 + i) for i, c in enumerate(names)}, payload=pa.array(found, pa.binary()))
                    found, held, first = [], 0, row + 1
        if file:
            file.close()

    dealt = captures.select("file", "start", "length", *names).repartition(tasks or int(spark.conf.get("spark.sql.shuffle.partitions")), "file")
    return dealt.sortWithinPartitions("file", "start").mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, digest string, payload binary")
