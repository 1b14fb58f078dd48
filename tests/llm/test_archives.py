"""Old web archives, made up for these tests, converted and read back."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from tessera.llm import archives

V1 = "URL IP-address Archive-date Content-type Archive-length"
V2 = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"


def page_number():
    return F.regexp_extract(F.col("head").cast("string"), r"X-Page: (\d+)", 1).try_cast("bigint")


def arc(version: int, records: list[tuple[str, str, bytes]]) -> bytes:
    opening = f"{version} 0 Example\n{V1 if version == 1 else V2}\n".encode()
    rest = "200 - - 0 a.arc " if version == 2 else ""
    out = f"filedesc://a.arc 0.0.0.0 20010203040506 text/plain {rest}{len(opening)}\n".encode() + opening
    for address, kind, block in records:
        out += f"\n{address} 192.0.2.1 20010203040506 {kind} {rest}{len(block)}\n".encode() + block
    return out + b"\n"


def page(number: int, body: bytes) -> tuple[str, str, bytes]:
    return f"http://a.example/{number}", "text/html", b"HTTP/1.0 200 OK\r\nX-Page: %d\r\n\r\n" % number + body


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize("size", [1, 2, 7, 10_000])
@pytest.mark.parametrize("version", [1, 2])
def test_header_lines_and_declared_lengths(version, size):
    bodies = [b"", b"\n\n\r\n", b"http://b.example/ 192.0.2.1 20010203040506 text/html 3\nabc", bytes(range(256))]
    content = arc(version, [page(i, b) for i, b in enumerate(bodies)] + [("http://a.example/with space", "text/plain", b"plain"), ("dns:a.example", "text/dns", b"x")])
    content += b"stray\n\nlines\n" + arc(version, [page(9, b"last")]).split(b"\n\n", 1)[1][:-3]
    chunks = (content[i:i + size] for i in range(0, len(content), size))
    found = list(archives.arc_records(archives.ByteStream(chunks), "a"))
    assert [r["record_type"] for r in found] == ["warcinfo", *["response"] * 4, "resource", "resource", "metadata", "response"]
    assert [r["payload"] for r in found[1:5]] == bodies and found[5]["target_uri"] == "http://a.example/with space"
    assert [r["problem"] for r in found[-3:]] == [None, "unreadable", "truncated"] and found[-1]["payload"] == b"la"
    assert {r["date"] for r in found} == {"2001-02-03T04:05:06Z", "1970-01-01T00:00:00Z"} and len({r["record_id"] for r in found}) == len(found)


def test_dates():
    assert [archives.warc_date(s) for s in ("2001", "20010203", "200102030405", "200", "x")] == \
        ["2001-01-01T00:00:00Z", "2001-02-03T00:00:00Z", "2001-02-03T04:05:00Z", None, None]


@pytest.mark.parametrize("broadcast", [archives.MAX_BROADCAST_ROWS, 0])
def test_conversion_keeps_every_payload_once(spark, tmp_path, monkeypatch, broadcast):
    monkeypatch.setattr(archives, "MAX_BROADCAST_ROWS", broadcast)
    bodies = {i: (b"same" if i % 3 == 0 else b"" if i % 7 == 0 else f"page {i} é\n\r\n\n".encode()) for i in range(60)}
    bodies[100] = b"word " * 400_000 + b"\n" * 30_000  # very long, over many lines
    source = tmp_path / "arc"
    source.mkdir()
    for version in (1, 2):
        own = [page(i, b) for i, b in bodies.items() if i % 2 == version - 1]
        (source / f"{version}.arc.gz").write_bytes(gzip.compress(arc(version, own)))
    archives.convert_arc(spark, str(source), str(tmp_path / "warc"), prefer=page_number())
    stored = archives.read_warc(spark, str(tmp_path / "warc"))
    rows = {r["page"]: r for r in stored.where("record_type in ('response', 'revisit')").withColumn("page", page_number()).collect()}
    last = {body: max(i for i, b in bodies.items() if b == body) for body in bodies.values()}
    assert {i: r["payload"] for i, r in rows.items()} == {i: b if last[b] == i else None for i, b in bodies.items()}
    assert not stored.where("problem is not null").count() and stored.where("record_type = 'warcinfo'").count() == 2
    expected = {(i, len(b), sha1(b), "response" if last[b] == i else "revisit", None if last[b] == i else last[b]) for i, b in bodies.items()}
    assert set(map(tuple, archives.resolve_revisits(stored, page_number()).collect())) == expected


def test_the_earliest_copy_stays_and_small_ones_all(spark, tmp_path):
    blocks = [page(1, b"abcdef"), page(2, b"abcdef"), page(3, b"x"), page(4, b"x")]
    content = arc(1, blocks).replace(b"/2 192.0.2.1 2001", b"/2 192.0.2.1 1999")
    (tmp_path / "a.arc").write_bytes(content)
    marked = archives.mark_revisits(archives.read_arc(spark, str(tmp_path)), min_bytes=2)
    assert {(r["page"], r["record_type"]) for r in marked.withColumn("page", page_number()).where("page is not null").collect()} == \
        {(1, "revisit"), (2, "response"), (3, "response"), (4, "response")}


def test_empty_and_damaged_archives(spark, tmp_path):
    (tmp_path / "empty.arc").write_bytes(b"")
    assert archives.read_arc(spark, str(tmp_path)).count() == 0
    archives.convert_arc(spark, str(tmp_path), str(tmp_path / "warc"))
    assert archives.resolve_revisits(archives.read_warc(spark, str(tmp_path / "warc")), page_number()).count() == 0
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha1:" + sha1(b"abc").encode() + b"\r\nContent-Length: 3\r\n\r\nabX\r\n\r\n"
    found = list(archives.warc_records(archives.ByteStream(iter([record, record[:-6]])), "a"))
    assert [r["problem"] for r in found] == ["damaged", "truncated"]
    with pytest.raises(ValueError, match="not with a description"):
        list(archives.arc_records(archives.ByteStream(iter([b"something else\n"])), "a"))
