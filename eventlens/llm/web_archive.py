"""Web archive files of captured pages, and their capture history in URL order.

Every page becomes a gzip-compressed record. Of pages with equal payloads the
one with the smallest ``page_id`` is written whole (``response``), the others
point to it (``revisit``). Tasks write archives next to each other in a shared
folder; reading one back gives a run of captures sorted by URL key and time.
The runs are then merged into one history: captures are dealt out by ranges of
(URL key, time, page), and each range merges the pieces of all runs with a loser
tree, so the parts together are in global order and a URL that was captured
very often spreads over several of them. There are as many ranges as it takes
for each to hold about ``RANGE_ROWS`` captures, so larger tables need no larger tasks.

Null pages have an empty payload, null URLs an empty one. Rows that repeat a
``page_id`` are each written. An empty table gives no rows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.rows import join_hot, kept_on_disk, read_table
from eventlens.llm.shared_files import new_file, new_folder, open_file

FIRST_CAPTURE = datetime(2026, 1, 1, tzinfo=timezone.utc)  # a page's capture time is this plus page_id seconds
RANGE_ROWS = 50_000
CAPTURE = ("url_key string, captured string, page_id bigint, record_type string, payload_digest string, payload_bytes bigint, "
           "refers_to bigint, file string, at bigint, run int, place bigint")


def url_key(url: str) -> str:
    """The URL with its host reversed (``com,example)/path``), so that hosts of a domain sort together."""
    host, _, path = re.sub(r"^[a-z][a-z0-9+.-]*://", "", url.strip().lower()).partition("/")
    name, _, port = host.partition(":")
    return ",".join(reversed(name.removeprefix("www.").split("."))) + (f":{port}" if port else "") + ")/" + path


def record(page_id: int | None, url: str, payload: bytes, digest: str, first: int | None) -> bytes:
    """One record; ``first`` is the page that already holds an equal payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if first is not None else http + payload
    when = (FIRST_CAPTURE + timedelta(seconds=(page_id or 0) % 10**9)).strftime("%Y-%m-%dT%H:%M:%SZ")
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {when}", "WARC-Target-URI: " + re.sub(r"\s", "%20", url), f"WARC-Payload-Digest: sha1:{digest}"]
    if first is not None:
        head += [f"WARC-Refers-To: <urn:page:{first}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", compresslevel=4, mtime=0)


def records(stream) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, header fields and body of every record of an archive."""
    at, data = 0, b""
    while True:
        unzip, out = zlib.decompressobj(31), []
        size = 0
        while not unzip.eof:
            data = data or stream.read(1 << 20)
            if not data:
                return
            out.append(unzip.decompress(data))
            size += len(data) - len(unzip.unused_data)
            data = unzip.unused_data
        head, _, body = b"".join(out).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield at, fields, body[:int(fields["Content-Length"])]
        at += size


def page_number(address: str | None) -> int | None:
    found = re.search(r"<urn:page:(-?\d+)>", address or "")
    return int(found[1]) if found else None


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages below ``folder``; ``file, run, n`` of each archive."""
    pages = pages.select(F.col("page_id").cast("bigint"), F.coalesce("url", F.lit("")).alias("url"),
                         F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    first = pages.groupBy("digest").agg(F.min("page_id").alias("first"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, n = TaskContext.get().partitionId(), 0
        name = f"pages-{number:06d}.warc.gz"
        with new_file(folder, name) as out:
            for rows in batches:
                for page_id, url, payload, digest, whole, of in zip(*(rows[c] for c in ("page_id", "url", "payload", "digest", "whole", "first"))):
                    digest = base64.b32encode(bytes.fromhex(digest)).decode()
                    out.write(record(None if pd.isna(page_id) else int(page_id), url, bytes(payload), digest, None if whole else int(of)))
                    n += 1
        yield pd.DataFrame({"file": [name], "run": [number], "n": [n]})

    placed = join_hot(pages, first, ["digest"]).withColumn("whole", F.col("first").isNull() | F.col("page_id").eqNullSafe(F.col("first")))
    return kept_on_disk(placed.mapInPandas(run, "file string, run int, n bigint").where("n > 0"))


def capture_runs(archives: DataFrame, folder: str) -> DataFrame:
    """The captures of every archive, read back and sorted by URL key, time and page within it."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for name, number in zip(files["file"], files["run"]):
                rows = []
                with open_file(folder, name) as stream:
                    for at, head, body in records(stream):
                        http, _, payload = body.partition(b"\r\n\r\n")
                        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                        if head["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"{name}: the record at {at} doesn't have its digest")
                        rows.append((url_key(head["WARC-Target-URI"]), head["WARC-Date"], page_number(head["WARC-Record-ID"]), head["WARC-Type"],
                                     digest, int(re.search(rb"Content-Length: (\d+)", http)[1]), page_number(head.get("WARC-Refers-To")), name, at))
                rows.sort(key=order)
                out = pd.DataFrame([(*r, number, k) for k, r in enumerate(rows)], columns=[c.split()[0] for c in CAPTURE.split(", ")])
                yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    return archives.repartition(max(1, archives.count())).mapInPandas(run, CAPTURE)


def order(row: tuple) -> tuple:
    """URL key, time and page; a page without an id comes first."""
    return row[0], row[1], -1 if row[2] is None or pd.isna(row[2]) else row[2]


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path of matches.

    Inner nodes keep the run that lost there; node 0 keeps the overall winner.
    """
    k = len(runs)
    heads = [iter(r) for r in runs]
    now = [next(h, None) for h in heads]
    key = [(r is None, order(r) if r is not None else ()) for r in now]
    losers = [-1] * k
    for start in range(k - 1, -1, -1):
        winner, node = start, (start + k) // 2
        while node and losers[node] >= 0:
            if key[losers[node]] < key[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[node] = winner
    while k and now[losers[0]] is not None:
        winner = losers[0]
        yield now[winner]
        now[winner] = next(heads[winner], None)
        key[winner] = (now[winner] is None, order(now[winner]) if now[winner] is not None else ())
        node = (winner + k) // 2
        while node:
            if key[losers[node]] < key[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[0] = winner


def capture_history(runs: DataFrame) -> DataFrame:
    """All captures in global order of URL key, time and page, over the partitions one after the other."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces: dict[int, list[tuple]] = {}
        columns = None
        for rows in batches:
            columns = list(rows.columns)
            for row in rows.itertuples(index=False, name=None):
                pieces.setdefault(row[-2], []).append(row)
        if columns:
            for piece in pieces.values():  # blocks of a run may arrive in any order
                piece.sort(key=lambda r: r[-1])
            merged = list(merge_runs(list(pieces.values())))
            yield pd.DataFrame(merged, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    ranges = runs.count() // RANGE_ROWS + 1
    return runs.repartitionByRange(ranges, "url_key", "captured", "page_id").mapInPandas(run, CAPTURE)


def archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and list their captures from what was read back."""
    folder = new_folder(spark, "archives")
    archives = write_archives(read_table(spark, data_dir, "pages"), folder)
    history = capture_history(kept_on_disk(capture_runs(archives, folder)))
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "file", "at")
