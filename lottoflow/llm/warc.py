"""Web archives: write pages as WARC files, read them back, and merge their indexes into capture histories.

Archives are written with Spark's text writer: a record ends with two line
breaks, which is the writer's separator, so the files are plain WARC 1.1, gzipped.
Each archive is sorted by URL key and time. The index merge deals entries out by
key range and merges what came from each archive with a loser tree.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = b"\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
ENTRY = ("url_key string, captured_at timestamp, page_id long, record_type string, refers_to long, "
         "payload_bytes long, payload_digest string, archive string")
ORDER = ("url_key", "captured_at", "page_id")


def url_key(url: str = "url") -> Column:
    """Sort key of a URL: host labels from the last to the first, then the rest; null counts as empty."""
    text = F.coalesce(F.col(url), F.lit(""))
    host, rest = F.regexp_extract(text, r"(?s)^(?:.*?://)?([^/?#]*)(.*)$", 1), F.regexp_extract(text, r"(?s)^(?:.*?://)?([^/?#]*)(.*)$", 2)
    return F.concat(F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ","), F.lit(")"), rest)


def record_id(page_id: int) -> str:
    """The page's number as a URN."""
    return f"<urn:uuid:{uuid.UUID(int=page_id % (1 << 64))}>"


def page_of(urn: str) -> int:
    """The inverse of :func:`record_id`."""
    number = uuid.UUID(urn[10:-1]).int
    return number - (1 << 64) if number >> 63 else number


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(page_id: int, url: str | None, captured_at, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record without its closing line breaks, dated in UTC. A revisit holds the HTTP head alone, and its payload's size."""
    revisit = refers_to is not None
    block = HTTP_HEAD + (b"" if revisit else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id)}",
            f"WARC-Date: {captured_at.astimezone(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            f"X-Payload-Length: {len(payload)}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if url:
        head.append("WARC-Target-URI: " + " ".join(url.split()))
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {record_id(refers_to)}"]
    return "\r\n".join(head).encode() + END + block


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, records_per_file: int = 50_000) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html, captured_at).

    Among equal payloads of at least ``min_revisit_bytes`` bytes the smallest page_id is
    the response and the others revisit it. A null html is the empty payload, a null
    time the start of 1970. Rows with a null page_id are left out.
    """
    pages = pages.where("page_id is not null").select(
        "page_id", "url", F.coalesce("captured_at", F.timestamp_seconds(F.lit(0))).alias("captured_at"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"), url_key().alias("url_key"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    # Only payloads that occur twice matter; this list carries no payloads.
    copies = (pages.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers_to = F.when(F.length("payload") >= min_revisit_bytes, F.nullif("original", "page_id"))
    pages = (pages.join(copies, "digest", "left").withColumn("refers_to", refers_to)
             .select("page_id", "url", "captured_at", "payload", "refers_to", "url_key").sortWithinPartitions(*ORDER))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256).to_pylist()
                records = [build_record(*(row[c] for c in ("page_id", "url", "captured_at", "payload", "refers_to"))) for row in rows]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    (pages.mapInArrow(build, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", END.decode()).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path))


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, content block) of each record of an uncompressed archive."""
    at = 0
    while at < len(data):
        end = data.index(END, at)
        lines = data[at:end].decode().split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        start = end + len(END)
        at = start + int(headers["Content-Length"])
        yield headers, data[start:at]
        at += len(END)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One index entry per record. Payloads are checked against their digests; a mismatch raises an error."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in ENTRY.split(", ")]
        kinds = [pa.string(), pa.timestamp("us", "UTC"), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        for batch in batches:
            for archive, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = []
                for headers, block in parse_archive(gzip.decompress(content.as_buffer())):
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    refers_to = headers.get("WARC-Refers-To")
                    if refers_to is None and payload_digest(block[len(HTTP_HEAD):]) != digest:
                        raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {archive}")
                    rows.append((headers.get("WARC-Target-URI", ""), dt.datetime.fromisoformat(headers["WARC-Date"]),
                                 page_of(headers["WARC-Record-ID"]), headers["WARC-Type"], refers_to and page_of(refers_to),
                                 int(headers["X-Payload-Length"]), digest, archive))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 8, kinds)], names=names)

    files = spark.read.format("binaryFile").load(path, pathGlobFilter="*.gz").select("path", "content")
    return files.mapInArrow(index, ENTRY).withColumn("url_key", url_key("url_key"))


def merge_sorted(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path of matches from a leaf to the root."""
    done = (True,)
    heads = [iter(run) for run in runs]
    keys = [next(((False, row) for row in head), done) for head in heads]
    size = len(runs)
    losers = [-1] * size  # losers[0] holds the winner
    for leaf in range(size):
        winner, node = leaf, (leaf + size) // 2
        while node and losers[node] >= 0:
            if keys[losers[node]] < keys[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[node] = winner
    while size and keys[losers[0]] != done:
        winner = losers[0]
        yield keys[winner][1]
        keys[winner] = next(((False, row) for row in heads[winner]), done)
        node = (winner + size) // 2
        while node:
            if keys[losers[node]] < keys[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[0] = winner


def merge_indexes(entries: DataFrame) -> DataFrame:
    """All index entries in one global order of URL key, time and page, partition after partition.

    Ranges are cut by the whole sort key, so a URL with very many captures spreads over
    several. In a range, rows arrive in stretches that are already sorted, one or more
    per archive; these are the runs that the loser tree merges.
    """
    names = entries.columns
    key = [names.index(name) for name in ORDER]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None:
            return
        runs, last = [[]], None
        for row, item in enumerate(zip(*(table.column(k).to_pylist() for k in key))):
            if last is not None and item < last:
                runs.append([])
            runs[-1].append((*item, row))
            last = item
        order = pa.array([item[-1] for item in merge_sorted(runs)], pa.int64())
        yield from table.take(order).combine_chunks().to_batches()

    return entries.repartitionByRange(*ORDER).mapInArrow(merge, entries.schema)
