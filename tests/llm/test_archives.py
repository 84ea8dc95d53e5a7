"""ARC archives written by hand for these tests, converted to WARC and read again."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

from triagelake.llm import archives

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
FIRST = b"1 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n"
SECOND = b"2 0 made-up\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def arc(version: bytes, records: list[tuple[bytes, bytes]]) -> bytes:
    opening = b"filedesc://made-up.arc 0.0.0.0 19990102030405 text/plain %d\n%b" % (len(version), version)
    return opening + b"".join(b"\n%b %d\n%b" % (line, len(block), block) for line, block in records) + b"\n"


def converted(spark, folder: str, files: dict[str, bytes], **options):
    os.makedirs(os.path.join(folder, "arc"))
    for name, content in files.items():
        with gzip.open(os.path.join(folder, "arc", f"{name}.arc.gz"), "wb") as file:
            file.write(content)
    archives.convert(spark, os.path.join(folder, "arc"), os.path.join(folder, "warc"), **options)
    return {r.url: r for r in archives.read_warc(spark, os.path.join(folder, "warc")).collect()}


def test_both_versions_keep_payloads_exactly(spark, scratch_dir):
    tricky = b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nhttp://x 1.1.1.1 20000101000000 text/html 5\n\xff\x00" * 3
    pages = {
        "old": arc(FIRST, [(b"http://a/ 1.2.3.4 20010203040506 text/html", HTTP + tricky), (b"dns:a 1.2.3.4 200102030405 text/dns", b"a. 1.2.3.4"),
                           (b"http://b c/ 1.2.3.4 20010203040507 text/html", HTTP)]),
        "new": arc(SECOND, [(b"http://d/ 1.2.3.4 20020203040506 text/html 200 - - 17 made-up.arc", HTTP + b"x" * 3_000_000),
                            (b"http://e/ 1.2.3.4 20020203040506 text/html 404 - - 99 made-up.arc", HTTP + tricky + b".")]),
    }
    got = converted(spark, scratch_dir, pages)
    assert {u: bytes(r.payload) for u, r in got.items()} == {"http://a/": tricky, "dns:a": b"a. 1.2.3.4", "http://b c/": b"",
                                                             "http://d/": b"x" * 3_000_000, "http://e/": tricky + b"."}
    assert {u: (r.type, r.date) for u, r in got.items() if u[0] == "d" or u == "http://a/"} == {
        "dns:a": ("resource", "2001-02-03T04:05:00Z"), "http://a/": ("response", "2001-02-03T04:05:06Z")}
    assert bytes(got["http://d/"].http) == HTTP and len({r.record_id for r in got.values()}) == 5


def test_equal_payloads_become_revisits_of_the_first(spark, scratch_dir):
    line = lambda url, date: b"http://%b/ 1.2.3.4 %d text/html" % (url, date)
    pages = {"a": arc(FIRST, [(line(b"late", 20020101000000), HTTP + b"same"), (line(b"short", 20000101000000), HTTP + b"s")]),
             "b": arc(SECOND, [(line(b"early", 20010101000000) + b" 200 - - 0 b.arc", HTTP + b"same"),
                               (line(b"brief", 20010101000000) + b" 200 - - 0 b.arc", HTTP + b"s")])}
    got = converted(spark, scratch_dir, pages, least_bytes=2)
    late, early = got["http://late/"], got["http://early/"]
    assert (late.type, late.refers_to, bytes(late.payload), late.payload_bytes) == ("revisit", early.record_id, b"", 4)
    assert late.payload_digest == early.payload_digest == base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    assert {got[f"http://{u}/"].type for u in ("early", "short", "brief")} == {"response"}


def test_damaged_and_empty_archives(spark, scratch_dir):
    whole = arc(FIRST, [(b"http://a/ 1.2.3.4 2001 text/html", b"no head"), (b"http://b/ 1.2.3.4 - text/html", HTTP + b"cut off here")])
    noisy = whole[:-9].replace(b"\nhttp://a/", b"\nnot a header line\nhttp://a/")
    got = converted(spark, scratch_dir, {"cut": noisy, "empty": b""})
    assert {u: (bytes(r.payload).rstrip(b"\n"), r.date) for u, r in got.items()} == {
        "http://a/": (b"no head", "2001-01-01T00:00:00Z"), "http://b/": (b"cut ", "0001-01-01T00:00:00Z")}


def test_a_record_across_many_pieces():
    content = arc(FIRST, [(b"http://a/ 1.2.3.4 20010203040506 text/html", HTTP + b"a\nb" * 50)])
    for size in (1, 7, 1000):
        pieces = (content[i:i + size] for i in range(0, len(content), size))
        assert [r[7] for r in archives.arc_records(archives.Stream(pieces))][1] == b"a\nb" * 50
