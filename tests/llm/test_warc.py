import glob
import gzip
import hashlib
import os
from collections import Counter, defaultdict

import pytest

from seqdex.llm.warc import read_records, read_warc, write_warc

SCHEMA = "page_id long, url string, html string, record_type string"
LONG = "<p>ü漢\r\n\r\r\n🙂 WARC/1.1\r\n</p>" * 5


def invented_pages():
    """Made-up pages: equal, empty and very long ones, and payloads that look like parts of an archive."""
    texts = ["", None, "short", "short", LONG, LONG, LONG + "!", "\r\n" * 60, "0\r\n\r\n" * 40, "x" * 99, "x" * 99, "x" * 100, "x" * 100,
             "é" * 200_000, "a\r" * 80, "\n" * 150]
    rows = [(50 - i, f"http://h/{i}", t, "clashing") for i, t in enumerate(texts)]
    return [*rows, (None, None, LONG, None), (3, "http://h/\r\nX: 1", LONG, None), *[(7, "http://h/7", LONG, None)] * 3, *[(8, "u", "tiny", None)] * 2]


@pytest.mark.parametrize("chunk", [7, 1 << 20])
def test_archives_give_back_all_payloads(spark, scratch, chunk):
    rows = invented_pages()
    write_warc(spark.createDataFrame(rows, SCHEMA).repartition(4), f"{scratch}/warc", chunk_bytes=chunk)
    by_payload = defaultdict(list)
    for page, _, text, _ in rows:
        by_payload[(text or "").encode()].append(page)
    want = Counter()
    for data, pages in by_payload.items():
        pages.sort(key=lambda p: (p is None, p))
        for i, page in enumerate(pages):
            revisit = len(data) >= 100 and i > 0
            want[page and str(page), "revisit" if revisit else "response", str(pages[0]) if revisit else None,
                 len(data), hashlib.sha256(data).hexdigest()] += 1
    got = read_records(spark, f"{scratch}/warc").collect()
    assert Counter((r.source_id, r.record_type, r.refers_to_source, r.payload_bytes, r.payload_digest) for r in got) == want
    assert len({r.record_id for r in got}) == len(rows)

    chunks = defaultdict(list)
    for r in read_warc(spark, f"{scratch}/warc").where("record_type = 'response'").collect():
        chunks[r.record_id].append((r.chunk, bytes(r.data), r.payload_digest))
        assert len(r.data) <= chunk
    payloads = Counter()
    for parts in chunks.values():
        parts.sort()
        data = b"".join(p for _, p, _ in parts)
        so_far = b""
        for _, part, digest in parts[:50]:
            so_far += part
            assert digest == hashlib.sha256(so_far).hexdigest()
        payloads[data] += 1
    assert payloads == Counter({data: 1 if len(data) >= 100 else len(pages) for data, pages in by_payload.items()})


def test_records_have_the_stated_length(spark, scratch):
    """Walk the bytes of the archives by Content-Length alone, as other readers do."""
    write_warc(spark.createDataFrame(invented_pages(), SCHEMA), f"{scratch}/warc", chunk_bytes=50)
    n = 0
    for path in glob.glob(os.path.join(scratch, "warc", "*.gz")):
        data = gzip.open(path).read()
        at = 0
        while at < len(data):
            end = data.index(b"\r\n\r\n", at)
            head = dict(line.split(b": ", 1) for line in data[at:end].split(b"\r\n")[1:])
            assert data.startswith(b"WARC/1.1\r\n", at)
            at = end + 4 + int(head[b"Content-Length"])
            assert data[at:at + 4] == b"\r\n\r\n"
            at, n = at + 4, n + 1
    assert n == len(invented_pages())


def test_no_pages(spark, scratch):
    write_warc(spark.createDataFrame([], SCHEMA), f"{scratch}/warc")
    assert read_records(spark, f"{scratch}/warc").count() == 0
