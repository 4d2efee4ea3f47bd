"""Document operators against brute-force versions, on made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from duoscore.llm import byte_bpe, exact_dedup, language_id, packing, queries, simhash, suffix_dedup, token_files, tokens
from duoscore.sources.paths import fresh_dir

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def made_up_texts() -> list[tuple[int, str | None]]:
    """Invented prose with copies, near copies, shared passages, white space and rare characters."""
    rnd = random.Random(11)
    word = lambda: "".join(rnd.choice(["la", "re", "mo", "tin", "é", "ß", "sh"]) for _ in range(rnd.randint(1, 4)))
    prose = lambda n: " ".join(word() + rnd.choice(["", "", ",", ".", ".\n"]) for _ in range(n))
    passage, base = prose(40), prose(200)
    texts = [prose(rnd.randint(0, 120)) for _ in range(60)]
    texts += [base.replace(" ", "  ", 1), base + " end", base, base, passage, passage + prose(9), prose(9) + passage]
    texts += [None, None, "", "", " ", "\n \n x", "a", "日本語のテキスト" * 80, "😀" * 9, "x" * 9000, "<|endoftext|> it's", "A\tB  c "]
    return list(enumerate(texts))


TEXTS = made_up_texts()
#: Names that the operators use inside; they must not clash with a table's own columns.
CLASHING = ["lang", "rank", "length", "size", "fingerprint", "keep_id", "spans", "first", "kept", "text_sha256", "n_chars"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, *[f"own {c}" for c in CLASHING[:-1]], len(t or "")) for i, t in TEXTS]
    kinds = ", ".join(f"{c} string" for c in CLASHING[:-1])
    return spark.createDataFrame(rows, f"doc_id long, text string, {kinds}, n_chars long").repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def components(nodes, links) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_exact_copies(docs, empty):
    groups = defaultdict(list)
    for i, t in TEXTS:
        groups[t or ""].append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_dedup.duplicate_groups(docs).collect()} == want
    stay = exact_dedup.drop_exact_copies(docs)
    assert stay.columns == docs.columns and {r.doc_id for r in stay.collect()} == {r[1] for r in want}
    assert exact_dedup.duplicate_groups(empty).count() == 0


def test_chunks_give_the_text_back(docs):
    joined = F.array_join(exact_dedup.chunks(F.col("text")), "")
    assert docs.where(joined != F.col("text")).count() == 0


def test_simhash_groups(docs, empty):
    def fingerprint(text: str) -> int:
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t or "") for i, t in TEXTS}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    of = components(prints, links)
    want = {(i, f"{p:016x}", of[i]) for i, p in prints.items()}
    assert {tuple(r) for r in simhash.near_duplicates(docs).collect()} == want
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("max_bits", [0, 3, 7])
def test_close_fingerprints_are_connected(spark, max_bits):
    rnd = random.Random(max_bits)
    values = {rnd.getrandbits(64) for _ in range(60)}
    for v in list(values):  # chains of close values, and some just too far
        for _ in range(6):
            for b in rnd.sample(range(64), max_bits + rnd.randint(0, 1)):
                v ^= 1 << b
            values.add(v)
    signed = sorted(np.array(list(values), np.uint64).view(np.int64).tolist())
    bits = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    want = components(signed, [(a, b) for a in signed for b in signed if a < b and bits(a, b) <= max_bits])
    found = simhash.close_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits).collect()
    assert all(bits(*r) <= max_bits for r in found) and components(signed, found) == want


def cut_by_brute_force(texts: dict[int, bytes], size: int) -> set:
    starts = Counter(t[i : i + size] for t in texts.values() for i in range(len(t) - size + 1))
    want = set()
    for i, text in texts.items():
        gone = bytearray(len(text))
        for at in range(len(text) - size + 1):
            if starts[text[at : at + size]] > 1:
                gone[at : at + size] = b"\1" * size
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        want.add((i, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return want


@pytest.mark.parametrize("size", [1, 10, 17, 50])
def test_repeated_passages(docs, empty, size):
    want = cut_by_brute_force({i: (t or "").encode() for i, t in TEXTS}, size)
    got = suffix_dedup.remove_repeats(docs, size).collect()
    assert {(*r[:4], bytes(r[4])) for r in got} == want and len(got) == len(want)
    assert suffix_dedup.remove_repeats(empty, size).count() == 0


@pytest.mark.parametrize("size", [50, 400])
def test_long_texts_lose_only_what_repeats(spark, size):
    rnd, block = random.Random(size), suffix_dedup.BLOCK
    letters = lambda n: "".join(rnd.choices("abcdefgh ", k=n))
    passage = letters(3 * size)
    across = letters(2 * block - size) + passage + letters(block)
    rows = [(1, letters(4 * block)), (2, across), (3, "." + passage), (4, letters(block + size))]
    got = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), size).collect()
    want = cut_by_brute_force({i: t.encode() for i, t in rows}, size)
    assert {r[0]: r[2] for r in want} == {1: 0, 2: 3 * size, 3: 3 * size, 4: 0}
    assert sorted(tuple(r[:4]) for r in got) == sorted(r[:4] for r in want)
    assert {(r.doc_id, bytes(r.kept)) for r in got} == {(r[0], r[4]) for r in want}


def test_edges_of_a_partition_are_marked_whatever_the_batches():
    names = ["doc_id", "anchor", "first", "last", "near", "far"]
    rows = [(1, 0, 0, 0, 5, 5), (2, 0, 0, 0, 6, 6), (3, 0, 0, 0, 7, 7), (4, 0, 0, 0, 7, 7), (5, 0, 0, 0, 9, 9)]
    for sizes in ((5,), (1, 4), (4, 1), (1, 1, 1, 1, 1), (1,)):
        at, batches = 0, []
        for n in sizes:
            columns = zip(*rows[at : at + n])
            batches.append(pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names))
            at += n
        marked = {r["doc_id"]: r["edge"] for b in suffix_dedup._compared(iter(batches)) for r in b.to_pylist()}
        assert marked == ({1: True} if at == 1 else {1: True, 3: False, 4: False, 5: True})


def test_words_are_encoded_alike_after_some_are_forgotten(monkeypatch):
    monkeypatch.setattr(tokens, "HELD_WORDS", 20)
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    small, tokenizer = tokens.WordEncoder(path), Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    for _, text in TEXTS * 2:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert small.encode(text or "") == np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_known_words_with_other_signs_need_no_tokenizer(name):
    words = tokens.WordEncoder(f"{TOKENIZERS}/{name}")
    text = "One three, two. four"
    want = np.array(words.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    words.encode("One two, three four.")
    words.tokenizer = None
    assert words.encode(text) == want


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_encoded_together_equal_whole_ones(name, monkeypatch):
    monkeypatch.setattr(tokens, "BLOCK_CHARS", 3000)
    words, rnd = tokens.WordEncoder(f"{TOKENIZERS}/{name}"), random.Random(3)
    parts = [*"aé1²語😀=,(_<\n\n\t\0\x1c\xa0\x85\u0301\u0338ßΣİя'", " ", " ", " ", "The", "'s", "'ll", "...", "\r\n", "<|endoftext|>"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 14))) for _ in range(6000)]
    for text, ids in zip(texts, words.encode_all(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_cut_texts_keep_whole_characters_and_other_columns(spark):
    rows = [(1, "xé" + "éñ" * 9 + "1", 40), (2, "yé" + "éñ" * 9 + "2", 40), (3, None, None), (4, "ok", 2)]
    cut = suffix_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), 15)
    assert sorted(map(tuple, cut.collect())) == [(1, "x1", 2), (2, "y2", 2), (3, None, None), (4, "ok", 2)]


def test_passages_are_cut_by_one_python_process_per_core(docs):
    plan = suffix_dedup.without_repeats(docs, 40)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan


def test_language_of_odd_texts(spark, docs, empty):
    rows = [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, None, "de"), (4, "the", None), (5, "12 !", "en")]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language_id.train(labelled)
    assert list(profiles) == ["de", "en"]
    found = {r.doc_id: r.lang_pred for r in language_id.identify(labelled, profiles).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "en", 5: "und"}
    scores = [r.score for r in language_id.identify(docs, profiles).collect()]
    assert len(scores) == len(TEXTS) and all(0 <= s <= 1 for s in scores)
    assert language_id.train(empty) == {} and {r.lang_pred for r in language_id.identify(labelled, {}).collect()} == {"und"}


@pytest.mark.parametrize("label", [None, "en"])
def test_texts_with_letters_stay_without_labelled_ones(spark, label):
    rows = [(1, "the cat", None), (2, "日本語", None), (3, None, "en"), (4, "", None), (5, "12 !", label), (6, "1 é", None)]
    unlabelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    stay = corpus_pipeline.identified(spark, unlabelled, "")
    assert sorted(map(tuple, stay.collect())) == [rows[0], rows[1], rows[5]]


def test_language_of_held_out_documents(spark, sf01):
    found = queries.document_languages(spark, sf01).where("held_out").join(queries.documents(spark, sf01), "doc_id")
    right = found.where("lang_pred = lang").count() / found.where("lang is not null").count()
    assert right > 0.97


def test_token_files_round_trip(spark, docs, empty):
    path, folder = f"{TOKENIZERS}/word_bpe_49k.json", fresh_dir(spark, "tokens")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    want, start = [], 0
    for i, text in TEXTS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    parts = token_files.write_token_files(docs, folder, path, end_id=1)
    assert sorted(map(tuple, token_files.read_token_files(parts, folder).collect())) == want
    assert token_files.write_token_files(empty, folder, path, end_id=1).count() == 0


def test_token_files_hold_about_as_much_where_long_texts_are_neighbours(spark):
    number, first = "spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}
    held = {k: spark.conf.get(k) for k in [number, *sizes]}
    words = F.expr("transform(sequence(1, if(id between 400 and 499, 800, 40)), i -> substr(sha2(concat(id, '-', i), 256), 1, 8))")
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text"))
    for k, v in ({number: "8"} | sizes).items():
        spark.conf.set(k, v)
    try:
        parts = token_files.write_token_files(docs, fresh_dir(spark, "tokens"), f"{TOKENIZERS}/word_bpe_49k.json", end_id=1)
        rows = parts.orderBy("first_doc").collect()
        assert spark.conf.get(first, None) is None
    finally:
        for k, v in held.items():
            spark.conf.set(k, v)
    n_ids = [row["n_ids"] for row in rows]
    assert sum(row["n_docs"] for row in rows) == 1000
    assert max(n_ids) < sum(n_ids) / 5, n_ids


def test_packed_pieces(docs, empty):
    path, capacity = f"{TOKENIZERS}/byte_bpe_50k.json", 64
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = packing.pack(docs, path, end_id=2, capacity=capacity).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in TEXTS:
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for n, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (n, at, zlib.crc32(ids[at : at + r.length]))
            assert n == 0 or r.length == capacity
            at += r.length
        assert at == len(ids) and len(pieces[i]) == -(-len(ids) // capacity)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    assert packing.pack(empty, path, end_id=2, capacity=capacity).count() == 0


@pytest.mark.parametrize("capacity, smallest, most", [(1, 1, 1.0), (10, 1, 1.05), (1024, 1, 1.01)])
def test_plans_leave_little_room(capacity, smallest, most):
    rnd = random.Random(capacity)
    counts = Counter(rnd.randint(smallest, capacity) for _ in range(30000))
    places = packing.plan(dict(counts), capacity)
    placed = Counter()
    for p in places:
        assert p.first == placed[p.length]
        placed[p.length] += p.items
    assert placed == counts
    sequences = max(p.sequence + -(-p.items // p.each) for p in places)
    assert sequences <= most * sum(n * c for n, c in counts.items()) / capacity + 1


def test_byte_bpe_equals_merging_by_rank(docs, empty):
    path = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    peer = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    want = set()
    for i, text in TEXTS:
        ids = peer.encode_ordinary(text or "")
        digests = (np.array(ids, "<u4").tobytes(), (text or "").encode())
        want.add((i, len(ids), *(hashlib.sha256(d).hexdigest() for d in digests)))
    assert {tuple(r) for r in byte_bpe.round_trip(docs, path).collect()} == want
    assert byte_bpe.round_trip(empty, path).count() == 0
    bpe, rnd = byte_bpe.byte_bpe(path), random.Random(2)
    for _ in range(3000):
        text = "".join(rnd.choice(["th", "er", "a", "é", " ", "\n", "'s", "1", "語", "😀", "=", "ing"]) for _ in range(rnd.randint(0, 24)))
        ids = np.frombuffer(bpe.encode(text), "<u4").tolist()
        assert ids == peer.encode_ordinary(text)
        assert "".join(bpe.decode_stream([i] for i in ids)) == text


def test_pipeline_stages(spark, docs, empty):
    for start in (docs, empty):
        held = start
        for _, stage in corpus_pipeline.STAGES[:-1]:
            held = stage(spark, held, "")
            assert held.columns == docs.columns
        ids = {r.doc_id for r in held.collect()}
        packed = corpus_pipeline.STAGES[-1][1](spark, held, "")
        assert {r.doc_id for r in packed.collect()} == ids
