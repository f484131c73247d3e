"""Records of ARC files are found although header lines are odd or damaged.

All archives in this file are made up for the tests.
"""

from __future__ import annotations

import zlib

import pytest

from incimart.llm.archives import arc_records, convert_archives, read_warc

EXTRA = {1: "", 2: " 200 - http://a/new place 12345678 x.arc"}


def _record(url, body, version, kind="text/html", length=None):
    return f"{url} 192.0.2.1 20010203040506 {kind}{EXTRA[version]} {len(body) if length is None else length}\n{body}\n"


def _archive(version, *records):
    about = f"{version} 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
    return (f"filedesc://x.arc 0.0.0.0 20010203040506 text/plain{' - - - 0 -' if version == 2 else ''} {len(about)}\n{about}\n" + "".join(records)).encode()


@pytest.mark.parametrize("version", [1, 2])
def test_spaces_in_header_lines(version):
    data = _archive(version, _record("http://a/b c d", "one", version), _record("http://a/2", "two", version, "text/html; charset=utf-8"), _record("dns:a", "three", version))
    got = [(r["url"], r["content_type"], r["payload"]) for r in arc_records(data)]
    assert got[0][:2] == ("filedesc://x.arc", "text/plain")
    assert got[1:] == [("http://a/b c d", "text/html", b"one"), ("http://a/2", "text/html; charset=utf-8", b"two"), ("dns:a", "text/html", b"three")]


@pytest.mark.parametrize("version", [1, 2])
def test_wrong_lengths_lose_no_record(version):
    data = _archive(version, _record("http://a/1", "first one", version, length=3), _record("http://a/2", "two", version, length=9999), _record("http://a/3", "three", version))
    assert [(r["url"], r["payload"].strip()) for r in arc_records(data)][1:] == [("http://a/1", b"first one"), ("http://a/2", b"two"), ("http://a/3", b"three")]


def test_conversion_goes_on_after_a_damaged_header(spark, tmp_path):
    damaged = "http://a/lost no date\nits text: 1\n"
    data = _archive(1, _record("http://a/1", "one", 1), damaged, _record("http://a/2", "two", 1))
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/x.arc").write_bytes(data)
    skipped = convert_archives(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    assert {r.url for r in read_warc(spark, str(tmp_path / "warc")).collect()} == {"filedesc://x.arc", "http://a/1", "http://a/2"}
    assert [(r.offset, r.length) for r in skipped.collect()] == [(data.index(damaged.encode()), len(damaged))]


def test_each_record_is_a_gzip_member_with_all_fields(spark, tmp_path):
    big = "0123456789abcdef" * (17 << 16)  # over 16 MB
    records = [_record("http://a/1", "one", 1), _record("http://a/2", "zwei ä", 1, length=7).replace("20010203040506", "200102030405"), _record("http://a/3", big, 1)]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/x.arc").write_bytes(_archive(1, *records))
    convert_archives(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    found = []
    for file in (tmp_path / "warc").glob("part-*"):
        data = file.read_bytes()
        while data:
            member = zlib.decompressobj(31)
            found.append(member.decompress(data))
            assert member.eof
            data = member.unused_data
    found = [m for m in found if m]
    assert len(found) == 4 and all(m.startswith(b"WARC/1.0\r\n") and m.endswith(b"\r\n\r\n") for m in found)
    second = next(m for m in found if b"http://a/2" in m)
    assert b"WARC-Date: 2001-02-03T04:05:00Z\r\n" in second and b"WARC-IP-Address: 192.0.2.1\r\n" in second
    got = {r.url: bytes(r.payload) for r in read_warc(spark, str(tmp_path / "warc")).collect()}
    assert got["http://a/3"] == big.encode() and got["http://a/2"] == "zwei ä".encode()


def test_empty_archive(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/x.arc").write_bytes(b"")
    assert convert_archives(spark, str(tmp_path / "arc"), str(tmp_path / "warc")).count() == 0
    assert read_warc(spark, str(tmp_path / "warc")).count() == 0
