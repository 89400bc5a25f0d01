"""Text files of several feeds as one stream, by hand-worked files."""

from __future__ import annotations

import os

from eventlens.sources.text import stream_feed_files
from eventlens.streaming.ingest import OUTPUTS, start_feed_ingest
from eventlens.streaming.sinks import read_batches

# Files made up for the test, with damaged lines: a byte-order mark, carriage returns, empty lines, a missing last line feed.
FILES = [
    ("login/1.txt", b"\xef\xbb\xbf7,10.0.0.1,fail,100\n7,10.0.0.1,fail,100\r\n\n8, 10.0.0.2 ,success,200"),
    ("order/1.txt", b"1,create,,100\n1,pay,tx1,160\n1,pay\rtx,1,160\n"),
    ("login/2.txt", b"7,10.0.0.1,fail,100\n\n"),
    ("order/2.txt", b""),
    ("receipt/1.txt", b"tx1,bank,99999999999999999\ntx1,bank,161\n"),
    ("other/1.txt", b"x,1\n"),
]


def test_every_line_once_over_restarts(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    for name, content in FILES:
        os.makedirs(os.path.dirname(f"{source}/{name}"), exist_ok=True)
        with open(f"{source}/{name}", "wb") as f:
            f.write(content)
        start_feed_ingest(stream_feed_files(spark, source, 1), out, checkpoint).awaitTermination()

    def rows(name):
        return sorted(tuple(r)[:-1] for r in read_batches(spark, f"{out}/{name}").collect())

    lines = rows("lines")
    want = [(name.split("/")[0], line) for name, content in FILES for line in content.decode().removesuffix("\n").split("\n") if content]
    assert [r[:2] for r in lines] == sorted(want)
    assert [r[:2] for r in lines if r[2]] == [
        ("login", "7,10.0.0.1,fail,100"), ("login", "7,10.0.0.1,fail,100\r"), ("login", "8, 10.0.0.2 ,success,200"),
        ("order", "1,create,,100"), ("order", "1,pay\rtx,1,160"), ("order", "1,pay,tx1,160"), ("receipt", "tx1,bank,161")]
    assert {r[:2] for r in rows("quarantine")} == {r[:2] for r in lines if not r[2]}
    assert {name: len(rows(name)) for name in OUTPUTS} == {"behavior": 0, "ad_click": 0, "login": 3, "order": 3, "receipt": 1, "quarantine": 5, "lines": 12}
    assert ("other", "x,1", "unknown feed") in rows("quarantine") and all(r[3] is not None for r in lines if r[2])
