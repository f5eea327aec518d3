"""WARC archives of web captures and one ordered index over all of them.

Archives are written by Spark's text writer: a record is one row, and the two line
breaks that end a record are the row separator.  So any store that Spark writes to
will do.  Reading an archive gives a run of captures that is sorted by URL key and
time; the runs of all archives are then merged, range by range, into one history.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import io
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.session import stored

#: Payloads of fewer bytes are always stored in full.
LEAST_REVISIT = 100

#: Records in one archive at most.
ARCHIVE_RECORDS = 4096

#: Captures whose keys set the limits between ranges of the index, those with the
#: smallest hashes, and the captures that a range has on average.
SAMPLED_KEYS, RANGE_CAPTURES = 4096, 200_000

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"

CAPTURE_TYPE = (
    "url_key string, captured_at string, record_id bigint, url string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, archive string, offset bigint"
)


def _line(name: str, value: Column) -> Column:
    """A header line; nothing if the value is null.  Line breaks are percent-encoded."""
    clean = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def _urn(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:capture:"), record_id.cast("string"), F.lit(">"))


def write_warc(captures: DataFrame, path: str, least: int = LEAST_REVISIT, archive_records: int = ARCHIVE_RECORDS) -> None:
    """Write a record for each row of ``captures`` to gzipped archives under ``path``.

    Columns: ``record_id`` (long), ``url``, ``captured_at`` (timestamp), ``payload``
    (null is empty).  Of the records with equal payloads of at least ``least`` bytes,
    that with the smallest id is a ``response`` and the others are ``revisit`` records
    that refer to it; rows that repeat that id are responses too.  A record without an
    id or URL lacks those header lines; one without an id is always a response.
    """
    payload = F.coalesce("payload", F.lit(""))
    rows = captures.select("record_id", "url", "captured_at", payload.alias("payload")).withColumns(
        {"size": F.octet_length("payload"), "digest": F.sha2(F.encode("payload", "UTF-8"), 256)}
    )
    # Only digests that occur again, stored: the planner then knows their size, and
    # sends them to the payloads if they are few.
    known = rows.where(F.col("size") >= least).groupBy("digest").agg(F.min("record_id").alias("first"), F.count("*").alias("n"))
    known = stored(known.where("n > 1 and first is not null").select("digest", "first"), "payload-digests")
    again = (F.col("size") >= least) & (F.col("first") != F.col("record_id"))
    rows = rows.join(known, "digest", "left").withColumn("again", F.coalesce(again, F.lit(False)))
    block = F.when(F.col("again"), F.lit("")).otherwise(F.concat(F.lit(HTTP_HEAD), "payload"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(F.col("again"), "revisit").otherwise("response")),
        _line("WARC-Record-ID", _urn(F.col("record_id"))),
        _line("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Refers-To", F.when(F.col("again"), _urn(F.col("first")))),
        _line("WARC-Profile", F.when(F.col("again"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _line("WARC-Payload-Length", F.col("size")),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        _line("Content-Length", F.when(F.col("again"), 0).otherwise(F.col("size") + len(HTTP_HEAD))),
        F.lit("\r\n"),
    )
    written = rows.select(F.concat(head, block).alias("value")).write.option("maxRecordsPerFile", archive_records)
    written.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def read_records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset in the unpacked archive, headers and block of each record."""
    with gzip.open(io.BytesIO(archive)) as lines:
        while True:
            offset = lines.tell()
            if not (version := lines.readline()):
                return
            if not version.startswith(b"WARC/"):
                raise ValueError(f"no WARC record at offset {offset}: {version[:40]!r}")
            headers = {}
            while (line := lines.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            block = lines.read(int(headers["Content-Length"]))
            if lines.read(4) != b"\r\n\r\n":
                raise ValueError(f"the record at offset {offset} does not end where its length says")
            yield offset, headers, block


def url_key(url: str | None) -> str:
    """The key that brings a host's captures together: ``com,example,shop)/path?query``."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return (url or "").lower()
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def _id(urn: str | None) -> int | None:
    return int(urn.rpartition(":")[2].rstrip(">")) if urn else None


def _capture(name: str, offset: int, headers: dict[str, str], block: bytes) -> dict:
    size, digest = int(headers["WARC-Payload-Length"]), headers["WARC-Payload-Digest"].removeprefix("sha256:")
    if headers["WARC-Type"] == "response":
        payload = block.partition(b"\r\n\r\n")[2]
        size, found = len(payload), hashlib.sha256(payload).hexdigest()
        if found != digest:
            raise ValueError(f"{name}, offset {offset}: the payload does not have the digest {digest}")
    return {
        "url_key": url_key(headers.get("WARC-Target-URI")),
        "captured_at": headers.get("WARC-Date"),
        "record_id": _id(headers.get("WARC-Record-ID")),
        "url": headers.get("WARC-Target-URI"),
        "record_type": headers["WARC-Type"],
        "refers_to": _id(headers.get("WARC-Refers-To")),
        "payload_bytes": size,
        "payload_digest": digest,
        "archive": name,
        "offset": offset,
    }


def _order(capture: dict) -> tuple:
    own = capture["record_id"]
    return capture["url_key"], capture["captured_at"] or "", own is not None, own or 0, capture["archive"], capture["offset"]


def capture_runs(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the archives under ``path``, sorted within each archive.

    Payloads are checked against their digests."""
    schema = spark.createDataFrame([], CAPTURE_TYPE).schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                own = [_capture(name.as_py().rpartition("/")[2], *record) for record in read_records(content.as_py())]
                columns = {f.name: [c[f.name] for c in own] for f in schema} if (own := sorted(own, key=_order)) else {}
                if own:
                    yield pa.RecordBatch.from_pydict(columns, _ARROW)

    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content").mapInArrow(read, schema)


_ARROW = pa.schema(
    [
        (name, pa.int64() if kind == "bigint" else pa.string())
        for name, kind in (part.split() for part in CAPTURE_TYPE.split(", "))
    ]
)


class LoserTree:
    """Merges sorted runs: each inner node keeps the run that lost there, so that the
    next smallest entry takes one comparison a level."""

    def __init__(self, runs: list[list], key: Callable):
        self.runs, self.key = runs, key
        self.at = [0] * len(runs)
        self.heads = [self._head(k) for k in range(len(runs))]
        self.losers = [0] * len(runs)
        self.winner = self._build(1) if runs else 0

    def _head(self, run: int) -> tuple:
        at = self.at[run]
        return (0, self.key(self.runs[run][at])) if at < len(self.runs[run]) else (1,)

    def _build(self, node: int) -> int:
        if node >= len(self.runs):
            return node - len(self.runs)
        a, b = self._build(2 * node), self._build(2 * node + 1)
        if self.heads[b] < self.heads[a]:
            a, b = b, a
        self.losers[node] = b
        return a

    def __iter__(self) -> Iterator:
        while self.runs and self.heads[self.winner][0] == 0:
            run = self.winner
            yield self.runs[run][self.at[run]]
            self.at[run] += 1
            self.heads[run] = self._head(run)
            node = (run + len(self.runs)) // 2
            while node:
                if self.heads[self.losers[node]] < self.heads[run]:
                    self.losers[node], run = run, self.losers[node]
                node //= 2
            self.winner = run


def merge_captures(runs: DataFrame, range_captures: int = RANGE_CAPTURES, sampled: int = SAMPLED_KEYS) -> DataFrame:
    """One history of all captures by URL key, time and id.

    Adds ``part`` and ``place``: rows are in order by these two.  Each part is a range
    of keys that one task merges with a :class:`LoserTree`.  Limits between ranges
    hold the time and id too, so that a URL with very many captures takes several."""
    parts = max(1, -(-runs.count() // range_captures))
    keys = runs.select(*runs.columns[:3], "archive", "offset").orderBy(F.xxhash64("archive", "offset"), "archive", "offset").limit(sampled)
    keys = sorted(_order(r.asDict()) for r in keys.collect()) if parts > 1 else []
    limits = [keys[len(keys) * k // parts] for k in range(1, parts)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = [bisect.bisect_right(limits, _order(c)) for c in batch.to_pylist()]
            yield batch.append_column("part", pa.array(part, pa.int32()))

    def merge(captures: pa.Table) -> pa.Table:
        own: dict[str, list[dict]] = {}
        for capture in captures.to_pylist():
            own.setdefault(capture["archive"], []).append(capture)
        # A shuffle may deliver a run in pieces; sorting what is sorted is one pass.
        merged = list(LoserTree([sorted(run, key=_order) for run in own.values()], _order))
        table = pa.Table.from_pylist(merged, captures.schema)
        return table.append_column("place", pa.array(range(len(merged)), pa.int64()))

    dealt = runs.mapInArrow(deal, f"{CAPTURE_TYPE}, part int")
    return dealt.groupBy("part").applyInArrow(merge, f"{CAPTURE_TYPE}, part int, place bigint")
