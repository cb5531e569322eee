"""Write web pages to WARC archives, read archives, and merge their captures into one index.

Equal payloads are stored once: the first page holds the response, the others are
``revisit`` records that refer to it.  Archives are gzip files that Spark's text
writer makes, so any store that Spark writes to will do, and reading follows each
record's ``Content-Length``, whatever a payload contains.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.batches import map_batches, settle

END = b"\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = {
    "url_key": "string",
    "captured_at": "string",
    "page_id": "bigint",
    "payload_bytes": "bigint",
    "payload_digest": "string",
    "record_type": "string",
    "refers_to": "bigint",
}


def write_archives(pages: DataFrame, folder: str, captured_at: Column, least_shared: int = 100) -> None:
    """One WARC record per row of ``page_id``, ``url``, ``html``, in gzip files under ``folder``.

    Of pages with equal payloads of at least ``least_shared`` bytes, the one with the
    smallest id is the response.  A null payload is empty; a null URL leaves the
    header out; a repeated row gives a repeated record.
    """
    html = F.coalesce("html", F.lit(""))
    digest, size = F.sha2(html.cast("binary"), 256), F.octet_length(html)
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", html.alias("html"), captured_at.alias("at"))
    rows = rows.withColumns({"digest": digest, "size": size})
    # Only payloads found twice or more need a partner, and only their ids and digests are shuffled for it.
    shared = rows.where(F.col("size") >= least_shared).groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    rows = rows.join(shared.where(F.col("first") < F.col("last")).select("digest", "first"), "digest", "left")
    revisit = (F.col("page_id") > F.col("first")) & (F.col("size") >= least_shared)
    line = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), "page_id", F.lit(">"))),
        line("WARC-Date", F.date_format("at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), "first", F.lit(">"))), line("WARC-Profile", F.lit(REVISIT)))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response"),
        line("Content-Length", F.octet_length(block)),
        F.lit("\r\n\r\n"),
        block,
    )
    rows.select(record.alias("value")).write.option("lineSep", END.decode()).option("compression", "gzip").text(folder)


def records(parts: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record in a stream that was cut at blank lines."""
    held, needed = bytearray(), 0
    for part in parts:
        held += part + END
        while len(held) >= needed:
            start = len(held) - len(held.lstrip(b"\r\n"))
            head = held.find(END, start)
            if head < 0:
                break
            fields = dict(line.split(": ", 1) for line in held[start:head].decode("utf-8", "replace").split("\r\n")[1:])
            fields = {name.lower(): value for name, value in fields.items()}
            needed = head + len(END) + int(fields["content-length"])
            if len(held) < needed:
                break
            yield fields, bytes(held[head + len(END) : needed])
            del held[:needed]
            needed = 0


def url_key(url: str) -> str:
    """Sortable form of a URL: host parts reversed and without ``www``, then path and query."""
    try:
        parts = urlsplit(url.strip().lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives: key, time, page, payload and what a revisit refers to.

    Digest and length are computed from a response's payload and read from a revisit's headers.
    """
    lines = spark.read.option("lineSep", END.decode()).text(folder).select(F.col("value").cast("binary").alias("value"))

    def run(batches: Iterable[dict]) -> Iterator[dict]:
        rows = []
        for fields, block in records(part for batch in batches for part in batch["value"]):
            http, _, payload = block.partition(END)
            kind = fields["warc-type"]
            refers = fields.get("warc-refers-to")
            size = int(http.rpartition(b": ")[2]) if kind == "revisit" else len(payload)
            digest = fields["warc-payload-digest"].removeprefix("sha256:")
            if kind == "response" and sha256(payload).hexdigest() != digest:
                raise ValueError(f"damaged payload in record {fields['warc-record-id']}")
            page = int(fields["warc-record-id"][10:-1])
            rows.append((url_key(fields.get("warc-target-uri", "")), fields["warc-date"], page, size, digest, kind, refers and int(refers[10:-1])))
            if len(rows) == 10_000:
                yield dict(zip(CAPTURE, zip(*rows)))
                rows = []
        yield dict(zip(CAPTURE, zip(*rows) if rows else [()] * len(CAPTURE)))

    return map_batches(lines, run, CAPTURE)


class LoserTree:
    """Merge sorted runs: inner nodes keep the loser of each match, so a new row replays one path."""

    def __init__(self, runs: list[Iterable[tuple]]):
        self.runs = [iter(run) for run in runs]
        self.size = len(self.runs)
        self.heads = [next(run, None) for run in self.runs]
        self.losers = [-1] * self.size
        for run in range(self.size):
            self._replay(run)

    def _before(self, a: int, b: int) -> bool:
        """Does run ``a`` come before ``b``?  Ended runs come last, equal rows by run."""
        x, y = self.heads[a], self.heads[b]
        return y is None and (x is not None or a < b) or x is not None and y is not None and (x, a) < (y, b)

    def _replay(self, run: int) -> None:
        node = (run + self.size) // 2
        while node:
            other = self.losers[node]
            if other < 0:  # the first to arrive waits for an opponent
                self.losers[node] = run
                return
            if self._before(other, run):
                self.losers[node], run = run, other
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator[tuple]:
        while self.size and self.heads[winner := self.losers[0]] is not None:
            yield self.heads[winner]
            self.heads[winner] = next(self.runs[winner], None)
            self._replay(winner)


def merged_index(captures: DataFrame) -> DataFrame:
    """All captures in order of URL key, time and page, over partitions as within them.

    Every archive's captures are sorted where they were read.  Ranges of the whole
    order are then dealt out, and each task merges the sorted runs that reach it.
    """
    order = list(CAPTURE)[:3]
    local = settle(captures.sortWithinPartitions(*order))
    dealt = local.withColumn("run", F.spark_partition_id()).repartitionByRange(*order).select("run", *CAPTURE)

    def run(batches: Iterable[dict]) -> Iterator[dict]:
        runs: list[list[tuple]] = []
        before: tuple = ()
        for batch in batches:
            for number, *row in zip(*batch.values()):
                now = (number, *row[:3])
                if not runs or number != before[0] or now < before:
                    runs.append([])
                runs[-1].append((*row[:6], -1 if row[6] is None else row[6]))
                before = now
        rows = list(LoserTree(runs))
        for start in range(0, len(rows), 10_000):
            out = dict(zip(CAPTURE, zip(*rows[start : start + 10_000])))
            yield out | {"refers_to": [None if page < 0 else page for page in out["refers_to"]]}

    return map_batches(dealt, run, CAPTURE)
