"""Web captures as WARC 1.1 archives, with an index in order of url and time.

Archives are written by Spark's text writer, whose line end is the record end of the format, so
any storage that Spark can write to will do, and tasks of lost executors are repeated safely. A
payload is stored once: later captures of equal payloads are ``revisit`` records that refer to it.

Each archive is read whole by one task, which lists its captures by url key and time: a sorted
run. The runs are split into key ranges, and the task of a range merges its parts with a
tournament of losers.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.tables import written

#: Size of an archive file, which one task reads at once.
ARCHIVE_BYTES = 16 << 20
#: Captures that one task merges.
CAPTURES_PER_TASK = 250_000
#: Parts that captures of one repeated payload are dealt into.
SALTS = 16
END = "\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ENTRIES = ("capture_id long, url string, captured_at timestamp, record_type string, payload_bytes long, "
            "payload_digest string, refers_to long, archive string, offset long, length long")
_ARROW = pa.schema([("capture_id", pa.int64()), ("url", pa.string()), ("captured_at", pa.timestamp("us", "UTC")),
                    ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("refers_to", pa.int64()), ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def sha1_base32(text: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base 32."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(text), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: Column) -> Column:
    """A url with its host turned round, so that a site and its subdomains stand together."""
    bare = F.lower(F.regexp_replace(url, r"^[^:/?#]*://|#.*$", ""))
    host = F.regexp_extract(bare, r"^[^/?]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.substring(bare, F.length(host) + 1, F.length(bare)))


def _deduplicated(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Adds ``first``: the smallest id of all captures with an equal payload, where several have it."""
    sized = F.octet_length("payload") >= least_bytes
    repeated = (pages.filter(sized).groupBy("digest").agg(F.min("capture_id").alias("first"), F.count("*").alias("n"))
                .filter("n > 1").select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    salted = pages.withColumn("salt", F.when(sized, F.pmod(F.xxhash64("capture_id"), F.lit(SALTS)).cast("int")))
    return salted.join(written(repeated, "repeated-payloads"), ["digest", "salt"], "left")


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   time_col: str | None = None, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one WARC record for each row to archives in the new folder ``path``.

    Of captures with equal payloads of at least ``least_bytes``, the one with the smallest id is a
    ``response`` record and the others are ``revisit`` records; rows that repeat the smallest id are
    all responses. Ids are whole numbers. Null payloads are empty. A null url has no header, and line
    ends in urls are percent-encoded. Null times, or no ``time_col``, give the time of writing. Other
    columns are ignored. An empty table gives archives without records.
    """
    time = F.current_timestamp() if time_col is None else F.coalesce(F.col(time_col), F.current_timestamp())
    payload = F.coalesce(payload_col, F.lit(""))
    pages = pages.select(F.col(id_col).cast("long").alias("capture_id"), F.col(url_col).alias("url"), payload.alias("payload"),
                         sha1_base32(payload).alias("digest"), F.to_utc_timestamp(time, F.current_timezone()).alias("time"))

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def name(capture: str) -> Column:
        return F.concat(F.lit("<urn:capture:"), F.coalesce(F.col(capture).cast("string"), F.lit("")), F.lit(">"))

    revisit = F.coalesce(F.col("first") != F.col("capture_id"), F.col("first").isNotNull())
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                     F.octet_length("payload").cast("string"), F.lit(END), F.when(revisit, "").otherwise(F.col("payload")))
    records = _deduplicated(pages, least_bytes).withColumn("block", block).select(F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", name("capture_id")), header("WARC-Date", F.date_format("time", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("WARC-Refers-To", F.when(revisit, name("first"))), header("WARC-Profile", F.when(revisit, REVISIT)),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block").cast("string"),
        F.lit(END), F.col("block")))
    rows, volume = pages.agg(F.count("*"), F.sum(F.octet_length("payload") + 1000)).first()
    each = max(1, archive_bytes * rows // volume) if rows else 1
    records.write.option("lineSep", END).option("maxRecordsPerFile", each).text(path)


def parse_archive(content: bytes) -> Iterator[dict]:
    """Each record of an archive: headers, payload facts and place. A damaged payload is an error."""
    at = 0
    while at < len(content):
        head = content.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in content[at:head].decode().split("\r\n")[1:])
        start = head + 4
        end = start + int(fields["Content-Length"])
        body = content.index(b"\r\n\r\n", start, end) + 4
        http = dict(line.split(": ", 1) for line in content[start:body - 4].decode().split("\r\n")[1:])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        size = int(http["Content-Length"])
        if fields["WARC-Type"] == "response":
            payload = content[body:end]
            if len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
        yield {"fields": fields, "payload_bytes": size, "payload_digest": digest, "offset": at, "length": end + 4 - at}
        at = end + 4


def _capture(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:capture:").removesuffix(">")
    return int(number) if number else None


def _list_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            rows = list(parse_archive(memoryview(content.as_buffer()).tobytes()))
            times = np.array([r["fields"]["WARC-Date"][:-1] for r in rows], "datetime64[us]")
            columns = [[_capture(r["fields"]["WARC-Record-ID"]) for r in rows], [r["fields"].get("WARC-Target-URI") for r in rows],
                       times, [r["fields"]["WARC-Type"] for r in rows], [r["payload_bytes"] for r in rows],
                       [r["payload_digest"] for r in rows], [_capture(r["fields"].get("WARC-Refers-To")) for r in rows],
                       [path] * len(rows), [r["offset"] for r in rows], [r["length"] for r in rows]]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)


class LoserTree:
    """The smallest head of several sorted runs. Each inner place keeps the loser of its match, so
    a new head plays once on each level. None is the head of a finished run."""

    def __init__(self, heads: list):
        self.heads, k = heads, len(heads)
        self.losers, winners = [0] * k, [0] * k + list(range(k))
        for place in range(k - 1, 0, -1):
            a, b = winners[2 * place], winners[2 * place + 1]
            winners[place], self.losers[place] = (a, b) if self.beats(a, b) else (b, a)
        self.winner = winners[1] if k > 1 else 0

    def beats(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return x is not None and (y is None or (x, a) < (y, b))

    def replace(self, head) -> None:
        """Put the next entry of the winning run in its place."""
        run = self.winner
        self.heads[run] = head
        place = (run + len(self.heads)) // 2
        while place:
            if self.beats(self.losers[place], run):
                self.losers[place], run = run, self.losers[place]
            place //= 2
        self.winner = run


def merge_runs(keys: list) -> list[int]:
    """Positions of ``keys`` in ascending order. The runs to merge are the stretches that already ascend."""
    starts = [0] + [i for i in range(1, len(keys)) if keys[i] < keys[i - 1]]
    ends = starts[1:] + [len(keys)]
    tree, at, order = LoserTree([keys[s] for s in starts]), list(starts), []
    for _ in keys:
        run = tree.winner
        order.append(at[run])
        at[run] += 1
        tree.replace(keys[at[run]] if at[run] < ends[run] else None)
    return order


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = [b for b in batches if b.num_rows]
    if batches:
        table = pa.Table.from_batches(batches)
        ids = table.column("capture_id").to_pylist()
        keys = list(zip((k or "" for k in table.column("url_key").to_pylist()), table.column("captured_at").cast(pa.int64()).to_pylist(),
                        (i is not None for i in ids), (i or 0 for i in ids)))
        yield from table.take(pa.array(merge_runs(keys), pa.int64())).combine_chunks().to_batches()


def read_captures(spark: SparkSession, path: str, captures_per_task: int = CAPTURES_PER_TASK) -> DataFrame:
    """The capture history of all urls in the archives under ``path``.

    Returns position (ascending in order of url key, time and id, null first; with gaps), url_key,
    capture_id, url, captured_at, record_type, payload_bytes and payload_digest (of the full payload,
    also for revisits), refers_to (the capture that holds the payload of a revisit), and the
    archive, offset and length where the record stands.
    """
    order = ["url_key", "captured_at", "capture_id"]
    found = (spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(_list_captures, _ENTRIES)
             .withColumn("url_key", url_key(F.col("url"))))
    runs = written(found.sortWithinPartitions(*order), "capture-runs")
    ranges = 1 + runs.count() // captures_per_task
    merged = runs.repartitionByRange(ranges, *order).mapInArrow(_merge, runs.schema)
    return written(merged.select(F.monotonically_increasing_id().alias("position"), "url_key", *runs.drop("url_key").columns), "captures")
