"""Conversations, archives and vector search against brute-force versions.  All rows are made up for the tests."""

import random
from hashlib import sha256

import zstandard
from pyspark.sql import functions as F

from moodwave.llm import archives, conversations, metric_search

TURNS = "conv_id long, turn long, role string, text string, copies int"


def test_only_maximal_conversations_are_rendered(spark):
    said = [("user", "hi"), ("assistant", None), (None, "bye"), ("user", "")]
    logs = {1: said[:1], 2: said[:2], 3: said, 4: said, 5: said[1:], 6: [("user", "hi"), ("assistant", "")], 7: said[:2]}
    rows = [(c, i, role, text, 0) for c, turns in logs.items() for i, (role, text) in enumerate(turns)]
    rows += [rows[0], (None, 0, "user", "lost", 0), (8, None, "user", "untimed", 0)]
    found = {r.conv_id: r for r in conversations.render_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert set(found) == {3, 5, 6, 8} and found[3].copies == 2 and found[3].n_turns == 4
    assert found[3].text == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
                             "<|im_start|>unknown\nbye<|im_end|>\n<|im_start|>user\n<|im_end|>\n")
    assert conversations.render_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(archives, "FRAME_BYTES", 500)
    long, short = "é" * 80 + "\r\n\r\nWARC/1.1", "short"
    htmls = [None, "", short, short, long, long, "x" * 3000, long, "x" * 3000]
    pages = spark.createDataFrame([(i, None if i % 2 else f"http://a/{i}\n", h, "clash") for i, h in enumerate(htmls)],
                                  "page_id long, url string, html string, digest string")
    index = archives.write_archives(pages, archives.archive_folder(spark))
    rows = {r.page_id: r for r in archives.read_archives(index).collect()}
    first = {4: None, 5: 4, 6: None, 7: 4, 8: 6}
    for i, html in enumerate(htmls):
        payload = (html or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(payload), sha256(payload).hexdigest())
        assert rows[i].refers_to == first.get(i) and rows[i].record_type == ("revisit" if first.get(i) is not None else "response")
        assert rows[i].payload == (None if first.get(i) is not None else payload)
    assert [r.payload for r in archives.read_records(index.where("page_id = 6")).collect()] == [htmls[6].encode()]
    bundle = index.first().bundle.removeprefix("file:")
    with open(bundle, "rb") as file:
        whole = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert whole.startswith(b"WARC/1.1\r\n") and archives.read_archives(index.limit(0)).count() == 0


def brute_products(vectors, queries, k):
    out = []
    for q in queries:
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scored[:k])]
    return out


def test_greatest_products_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(metric_search, "BLOCK", 40)
    monkeypatch.setattr(metric_search, "PAGE", 8)
    monkeypatch.setattr(metric_search, "QUERIES", 10)
    draw = random.Random(2)
    centres = [[draw.randint(-60, 60) for _ in range(6)] for _ in range(5)]
    vectors = {i: [x + draw.randint(-5, 5) for x in draw.choice(centres)] for i in range(300)}
    vectors |= {300 + i: [7, 7, 7, 7, 7, 7] for i in range(60)} | {400: [], 401: [900], 402: [0] * 6}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    found = metric_search.greatest_products(table, table.where("vec_id % 20 = 0"), 7).collect()
    assert sorted(map(tuple, found)) == brute_products(vectors, [i for i in sorted(vectors) if i % 20 == 0], 7)
    few = metric_search.greatest_products(table.where("vec_id < 3"), table.where("vec_id = 0"), 7)
    assert few.count() == 2 and metric_search.greatest_products(table.limit(0), table, 7).count() == 0


def test_repeated_turn_numbers_keep_all_turns(spark):
    rows = [(1, 0, "user", "a", 0), (1, 0, "user", "b", 0)]
    text = conversations.render_conversations(spark.createDataFrame(rows, TURNS)).select(F.length("text")).first()[0]
    assert text == 2 * len("<|im_start|>user\na<|im_end|>\n")
