"""Archives against their pages, and recovery from deliberately damaged archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import tempfile

import pytest

from ledgerwatch.llm import warc


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("limit", [0, 1 << 24])
def test_round_trip(spark, monkeypatch, limit):
    monkeypatch.setattr(warc, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(warc, "FILE_BYTES", limit or 5000)
    pick = random.Random(1)
    bodies = [None, "", "WARC/1.1\r\n\r\n", "<p>é\r\n\r\n</p>", "x" * 300_000, *(f"<p>{k}</p>\n" for k in range(40))]
    pages = [(k, f"http://a.example/{k}\n", pick.choice(bodies), k) for k in range(300)] + [(300, None, "only", 1)]
    path = tempfile.mkdtemp(prefix="warc-") + "/archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, size int").repartition(5), path)
    got = warc.read_archives(spark, path, with_payload=True).collect()
    assert len(got) == len(pages) and all(r.problem is None for r in got)
    last = {}
    for k, _, html, _ in pages:
        last[html or ""] = k
    by_id = {r.record_id: r for r in got}
    for k, _, html, _ in pages:
        r, keeper = by_id[f"<urn:page:{k}>"], last[html or ""]
        assert (r.payload_bytes, r.payload_digest) == (len((html or "").encode()), digest(html))
        assert (r.record_type, r.refers_to) == (("response", None) if k == keeper else ("revisit", f"<urn:page:{keeper}>"))
        assert r.payload == ((html or "").encode() if k == keeper else None)


def record(k, body):
    block = b"HTTP/1.1 200 OK\r\n\r\n" + body
    return (f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <{k}>\r\nContent-Type: application/http\r\n"
            f"WARC-Payload-Digest: sha1:{digest(body.decode())}\r\nContent-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("packed", [False, True])
def test_salvage(packed):
    # Damage made up for the test: one record is changed, cut short or removed at a time.
    parts = [record(k, f"page {k} WARC/1. ".encode() * 20) for k in range(6)]
    parts = [gzip.compress(p) for p in parts] if packed else parts
    whole = list(warc.read_records(b"".join(parts)))
    assert [r.problem for r in whole] == [None] * 6
    for k in range(6):
        for broken in (parts[k][:len(parts[k]) // 2], parts[k][:-12] + b"#" + parts[k][-11:], b"noise", parts[k][4:]):
            got = list(warc.read_records(b"".join([*parts[:k], broken, *parts[k + 1:]])))
            good = [r.headers["warc-record-id"] for r in got if r.problem is None]
            assert good == [f"<{i}>" for i in range(6) if i != k]
            gap, = (r for r in got if r.problem)
            assert (gap.start, gap.end) == (sum(map(len, parts[:k])), sum(map(len, parts[:k])) + len(broken))
    assert list(warc.read_records(b"")) == []


def test_large_gzip_members():
    bodies = [random.Random(k).randbytes(n).hex().encode() for k, n in enumerate([200_000, 10, 32_768, 32_700])]
    parts = [gzip.compress(record(k, body)) for k, body in enumerate(bodies)]
    got = list(warc.read_records(b"".join(parts)))
    assert [r.payload for r in got] == bodies
    assert [r.end - r.start for r in got] == list(map(len, parts))


def test_digests_of_other_kinds():
    body = b"some page"
    sha256, stated = hashlib.sha256(body), f"sha1:{digest(body.decode())}".encode()
    fitting = ["sha256:" + sha256.hexdigest(), "SHA-256:" + base64.b32encode(sha256.digest()).decode(), "md5:" + hashlib.md5(body).hexdigest(),
               "sha1:" + hashlib.sha1(body).hexdigest(), digest(body.decode()), "blake3:0123"]
    for value in fitting:
        got, = warc.read_records(record(1, body).replace(stated, value.encode()))
        assert (got.problem, got.payload) == (None, body), value
        # Damage made up for the test: a letter of the page is changed.
        got, = warc.read_records(record(1, body).replace(stated, value.encode()).replace(body, b"same page"))
        assert (got.problem is None) == value.startswith("blake3"), value


def test_empty_table(spark):
    path = tempfile.mkdtemp(prefix="warc-") + "/archives"
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).collect() == []
