"""URL filters, WARC packages and embeddings against hand-worked or brute-force results."""

from __future__ import annotations

import base64
import hashlib
import io
import zipfile
from datetime import datetime

import numpy as np

from duoscore.llm import embedding_pairs, url_filters, warc_zip
from duoscore.sources.paths import fresh_dir

day = lambda n: datetime(2024, 1, n)


def test_captures_are_judged_at_their_fetch_time(spark):
    entries = [
        ("example.com", "block", day(3)), ("example.com", "block", day(3)), ("example.com", "lift", day(10)),
        ("Good.example.com ", "allow", day(1)), ("other.org/bad", "block", day(5)), ("twice.org", "allow", day(5)),
        ("twice.org", "block", day(5)), (None, "block", day(1)),
    ]
    captures = [
        (1, "https://example.com/x", day(2)), (2, "https://www.Example.com:80/x?q=1", day(3)), (3, "http://example.com", day(10)),
        (4, "http://good.example.com/a", day(4)), (5, "http://other.org/bad/page#top", day(6)), (6, "http://other.org/badge", day(6)),
        (7, "http://twice.org", day(7)), (8, None, day(7)), (9, "http://example.com", None), (10, "not a url", day(5)), (11, "", day(5)),
        (12, "http://notexample.com/example.com", day(5)),
    ]
    entries = spark.createDataFrame(entries, "pattern string, action string, listed_at timestamp")
    table = spark.createDataFrame([(*c, "own") for c in captures], "page_id long, url string, fetched_at timestamp, action string")
    found = {r.page_id: (r.blocked, r.pattern) for r in url_filters.filter_captures(table, entries).collect()}
    rules = {2: (True, "example.com"), 4: (False, "good.example.com"), 5: (True, "other.org/bad"), 7: (True, "twice.org")}
    assert found == {c[0]: rules.get(c[0], (False, None)) for c in captures}
    assert url_filters.filter_captures(table, entries.limit(0)).where("blocked").count() == 0
    assert url_filters.filter_captures(table.limit(0), entries).count() == 0


def test_warc_packages_round_trip(spark):
    html = ["<p>é</p>", None, "", "<p>é</p>", "\r\n\r\nx", "y" * 300_000, "<p>é</p>"]
    pages = spark.createDataFrame([(i, f"http://a.b/{i}\n" if i else None, h, 7) for i, h in enumerate(html)], "page_id long, url string, html string, refers_to int")
    for least in (0, 1):
        folder = fresh_dir(spark, "warc")
        found = warc_zip.read_packages(warc_zip.write_packages(pages, folder, least), folder).collect()
        want = set()
        for i, h in enumerate(html):
            data = (h or "").encode()
            last = max(j for j, x in enumerate(html) if (x or "").encode() == data) if len(data) >= least else i
            digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
            want.add((i, len(data), digest, *(("response", None) if i == last else ("revisit", last))))
        assert {tuple(r) for r in found} == want and len(found) == len(html)
    assert warc_zip.write_packages(pages.limit(0), fresh_dir(spark, "warc")).count() == 0


def test_zip64_directories_are_read(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as package:
        package.comment = b"a comment"
        for name in ("one.txt", "two.txt"):
            package.writestr(name, name * 20)
    found = warc_zip.members(packed, len(packed.getvalue()))
    assert b"PK\6\6" in packed.getvalue()
    for name, member in found.items():
        assert packed.getvalue()[member.offset : member.offset + member.size].decode() == name * 20
    assert list(found) == ["one.txt", "two.txt"]


def test_near_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_pairs, "SLICE", 40)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    vectors = [(c + rng.normal(scale=s, size=8)) * rng.uniform(0.1, 9) for c in centres for s in np.linspace(0, 0.5, 15)]
    vectors += [vectors[3]] * 5 + [vectors[3] * 2, vectors[9] * 1e-30, vectors[9] * 1e30]
    rows = [(i, [float(np.float32(x)) for x in v], i % 2 if i < 170 else 1) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[3][1], None), (2001, rows[3][1], None)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, node int")
    unit = {r[0]: np.array(r[1]) / np.linalg.norm(r[1]) for r in rows if r[0] < 1000}
    label = {r[0]: r[2] for r in rows}
    near = {a: {b for b in unit if b != a and label[a] == label[b] and unit[a] @ unit[b] >= 0.93} for a in unit}
    want = set()
    for i in label:
        seen, queue = {i}, [i]
        while queue:
            fresh = near.get(queue.pop(), set()) - seen
            seen |= fresh
            queue += fresh
        want.add((i, len(near.get(i, ())), min(seen), i == min(seen)))
    assert {tuple(r) for r in embedding_pairs.near_duplicate_vectors(table).collect()} == want
    assert embedding_pairs.near_duplicate_vectors(table.limit(0)).count() == 0


def test_dense_vectors_are_compared_together():
    """Every close pair is found, in few steps where many vectors are close to each other."""
    rng = np.random.default_rng(5)
    dense, spread = 1 + rng.normal(scale=0.15, size=(300, 16)), rng.normal(size=(500, 16))
    one, other = np.concatenate([dense, spread]), np.concatenate([spread[:200] * 2 + 0.1, dense[:250] + 0.01])
    one, other = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (one, other))
    for a, b in ((one, one), (one, other), (other, one)):
        steps = list(embedding_pairs.close_pairs(a, b, 0.93))
        found = [pair for i, j in steps for pair in zip(i.tolist(), j.tolist())]
        want = {tuple(pair) for pair in np.argwhere(a @ b.T >= 0.93).tolist()}
        assert len(found) == len(want) and set(found) == want
        assert len(steps) <= len(a) + len(b)
