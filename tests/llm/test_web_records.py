"""Text of stored web responses: encodings, other media, and pages made to be slow."""

from __future__ import annotations

import gzip
import time
import zlib

import pytest

from tickwise.llm import warc_derivatives as wd


def texts(body, *headers):
    """The plain text of an invented response, in a list that is empty if it has none."""
    reply = "\r\n".join(["HTTP/1.1 200 OK", *headers]).encode() + b"\r\n\r\n" + body
    record = f"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: {len(reply)}\r\n\r\n".encode() + reply + b"\r\n\r\n"
    found = wd.derivatives(record)
    assert found[0]["warc_type"] == "metadata"
    return [x["record"].split(b"\r\n\r\n", 1)[1][:-4].decode() for x in found[1:]]


def test_bodies_are_unpacked_before_they_are_read():
    page, html = b"<p>One &amp; two</p>", "Content-Type: text/html"
    chunks = b"5;x=1\r\n" + page[:5] + b"\r\nF\r\n" + page[5:] + b"\r\n0\r\n\r\n"
    assert texts(page, html) == texts(chunks, html, "Transfer-Encoding: chunked") == ["One & two"]
    assert texts(page, html, "Transfer-Encoding: chunked") == ["One & two"]
    raw = zlib.compressobj(wbits=-15)
    for packed, name in ((gzip.compress(page), "gzip"), (zlib.compress(page), "deflate"), (raw.compress(page) + raw.flush(), "deflate"), (page, "gzip")):
        assert texts(packed, html, f"Content-Encoding: {name}") == ["One & two"]


def test_only_texts_have_a_conversion_record():
    assert texts(b"\x89PNG\r\n", "Content-Type: image/png") == texts(b"abc", "Content-Type: text/html", "Content-Encoding: br") == []
    assert texts(b'{"a": "<b>"}', "Content-Type: application/json") == ['{"a": "<b>"}'] and texts(b"") == [""]


@pytest.mark.parametrize("part", ["<!-- ", "<script>", "<a ", "<p", "</script", "&", "<!-- --", "< "])
def test_pages_that_never_close_are_read_in_linear_time(part):
    began = time.process_time()
    wd.page_text(part * (1_000_000 // len(part)))
    assert time.process_time() - began < 5


def test_unseen_parts_go_and_open_ones_stay():
    assert wd.page_text("a<!-- x -->b<SCRIPT>y</script >c<style>d <!-- e --> f") == "a b cd f"
