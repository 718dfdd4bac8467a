"""Packing, source divergence and clustering against brute-force versions.  All rows are made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from moodwave.llm import centroids, divergence, packing, queries

SCHEMA = "doc_id long, text string, lang string, source string, item string, ids string, `group` long"


def saved(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def letters(seed, n, alphabet="abcdé"):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(alphabet, k=draw.randint(1, 3))) for _ in range(n))


def odd_documents():
    """Nulls, empty and very long texts, repeated rows and repeated ids, with columns whose names the operators use."""
    texts = [None, "", " \t\r\n", "..?!", "Don't STOP\x00now \x00 ok <|endoftext|> 1234", "ΑΣ Σ ﬁn é x y", "x" * 5000, letters(1, 60_000)]
    texts += [letters(i, 40 * i % 900) for i in range(60)]
    rows = [(i if i % 9 else None, t, ["en", "fr", None, "a\nb"][i % 4], ["s1", "s2", None, "S1", "é"][i % 5], "x", "y", 7) for i, t in enumerate(texts)]
    return rows + rows[3:9] + [(3, "another text", "en", "s1", None, None, None)]


def test_packing_is_an_exact_round_trip(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_BYTES", 50_000)
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    tokenizer, rows = Tokenizer.from_str(definition), odd_documents()
    found = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), definition, end=1, length=512).collect()
    ids = lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    pieces = Counter((r[0], s, len(own), np.array(own[s:s + 512], "<u4").tobytes()) for r in rows for own in [ids(r[1])] for s in range(0, len(own), 512))
    assert Counter((r.doc_id, r.start, r.doc_tokens, bytes(r.ids)) for r in found) == pieces
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= 512
    tokens, groups = sum(len(r.ids) // 4 for r in found), len({s >> 32 for s in sequences})
    assert groups > 3 and len(sequences) <= tokens / 512 * 1.02 + groups


def test_packed_documents_of_a_folder(spark, tmp_path):
    rows = odd_documents()
    found = queries.packed_documents(spark, saved(spark, tmp_path, "documents", rows, SCHEMA)).collect()
    tokenizer = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    whole = lambda text: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
    expected = Counter((r[0], s, len(own[s:s + 2048]), crc32(own[s:s + 2048].tobytes()), len(own)) for r in rows for own in [whole(r[1])] for s in range(0, len(own), 2048))
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in found) == expected


def test_first_fit_decreasing():
    draw = random.Random(1)
    sizes = [draw.randint(1, 100) for _ in range(500)]
    room, expected = [], {}
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        b = next((b for b, r in enumerate(room) if r >= sizes[i]), len(room))
        room += [100] * (b == len(room))
        expected[i] = (b, 100 - room[b])
        room[b] -= sizes[i]
    bins, offsets = packing.first_fit_decreasing(np.array(sizes), 100)
    assert {i: x for i, x in enumerate(zip(bins, offsets))} == expected


def brute_divergence(rows, least_docs, most_terms=50):
    docs = [(r[2] or "", r[3] or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or ""))) for r in rows]
    out = []
    for lang in {d[0] for d in docs}:
        holders = Counter(t for d in docs if d[0] == lang for t in set(d[2]))
        kept = [t for t, n in holders.items() if n >= least_docs]
        counts = {s: Counter(t for d in docs if d[:2] == (lang, s) for t in d[2]) for s in {d[1] for d in docs if d[0] == lang}}
        total = sum(counts.values(), Counter())
        price = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[x] for x in kept) + 5 * len(kept)) for t in kept}
        p, q = {s: price(c) for s, c in counts.items()}, price(total)
        for s in counts:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in counts if o != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part, items in ("pair", sorted(pairs)), ("term", sorted(terms)[:most_terms]):
                out += [(lang, s, part, i.decode(), -v, k + 1) for k, (v, i) in enumerate(items)]
    return Counter(out)


@pytest.mark.parametrize("strip, band, leaf_terms", [(4096, 256, 64), (20, 2, 4)])
def test_divergence_of_sources(spark, monkeypatch, strip, band, leaf_terms):
    for name, value in {"STRIP": strip, "BAND": band, "LEAF_TERMS": leaf_terms, "LEAF_ROWS": min(band, 16), "COUNTED_BYTES": strip * 100}.items():
        monkeypatch.setattr(divergence, name, value)
    rows = odd_documents() + [(900, None, "none", "only", None, None, None), (901, "1", "none", "two", None, None, None)]
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), least_docs=4).collect()
    assert Counter(map(tuple, found)) == brute_divergence(rows, 4)


def test_shares_of_very_large_counts(spark):
    rows = [(10**15, 10**15 + 7, 3), (0, 9 * 10**15, 10**6), (7 * 10**11, 16 * 10**12, 10**7)]
    found = spark.createDataFrame(rows, "n long, size long, terms long")
    found = found.select(divergence.share(found.n, found.size, found.terms)).collect()
    assert [r[0] for r in found] == [1 + 10**9 * (n + 5) // (size + 5 * terms) for n, size, terms in rows]


def brute_clusters(vectors, k=40, rounds=5):
    """Clusters of (id, float components) by plain integer arithmetic."""
    kept = [(i, [int(np.floor(256 * float(x))) for x in v]) for i, v in vectors
            if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    digest = lambda i: "~" if i is None else sha256(f"2:{i}".encode()).hexdigest()
    centres = [v for _, v in sorted(kept, key=lambda r: (digest(r[0]), r[1]))[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for turn in range(rounds + 1):
        nearest = [min((apart(v, c), j) for j, c in enumerate(centres)) for _, v in kept]
        if turn < rounds:
            members = [[v for (_, v), n in zip(kept, nearest) if n[1] == j] for j in range(len(centres))]
            centres = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centres)]
    inertia = Counter()
    for d, j in nearest:
        inertia[j] += d
    return Counter((i, j, d, inertia[j], sum(inertia.values()), sha256(",".join(map(str, centres[j])).encode()).hexdigest())
                   for (i, _), (d, j) in zip(kept, nearest))


def test_clusters_of_a_folder(spark, tmp_path):
    draw = np.random.default_rng(3)
    middles = draw.normal(size=(12, 64))
    vectors = [(i, (middles[i % 12] + draw.normal(size=64) * 0.2).astype(np.float32).tolist()) for i in range(300)]
    vectors += [(None, vectors[0][1]), (5, vectors[5][1]), (5, vectors[6][1]), (900, None), (901, []), (902, [1.0] * 63), (903, [1.0] * 65),
                (904, [None] + [1.0] * 63), (905, [float("nan")] * 64), (906, [float("-inf")] * 64), (907, [0.0] * 64), (908, [-0.001] * 64)]
    root = saved(spark, tmp_path, "embeddings", [(*v, 1, "x") for v in vectors], "vec_id long, embedding array<float>, cluster int, pivots string")
    assert Counter(map(tuple, queries.embedding_clusters(spark, root).collect())) == brute_clusters(vectors)


def test_pivots_spare_most_distances():
    draw = np.random.default_rng(3)
    middles = draw.integers(-5000, 5000, (30, 8))
    vectors = middles[np.arange(3000) % 30] + draw.integers(-50, 50, (3000, 8))
    pivots = centroids.far_apart(vectors[:500], 12)
    cluster, distance, computed = centroids.nearest_centroids(vectors, centroids.to_pivots(vectors, pivots), middles, pivots)
    assert (cluster == np.arange(3000) % 30).all() and (distance == ((vectors - middles[cluster]) ** 2).sum(axis=1)).all()
    assert computed < 1.2 * len(vectors)


def test_empty_folders(spark, tmp_path):
    root = saved(spark, tmp_path, "documents", [], SCHEMA)
    saved(spark, tmp_path, "embeddings", [(1, None)], "vec_id long, embedding array<float>")
    assert queries.packed_documents(spark, root).count() == 0
    assert queries.diverging_sources(spark, root).count() == 0
    assert queries.embedding_clusters(spark, root).count() == 0
