"""Operators on documents against brute-force versions.  All texts are made up for the tests."""

import math
import random
from hashlib import sha256
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from moodwave.llm import decontamination, languages, masked_lm, mixing, near_duplicates, repeated_passages, sharding
from moodwave.operators import graphs

SCHEMA = "doc_id long, text string, lang string, source string, size string"
EMPTY_CASES = [None, "", " \t\n", "...", "one"]


def prose(seed, n, vocabulary=400):
    draw = random.Random(seed)
    return " ".join(f"w{int(draw.paretovariate(0.7)) % vocabulary}x" for _ in range(n))


def documents(spark, texts, sources=("b", "a", None)):
    """Documents with an additional column whose name an operator uses for its own."""
    return spark.createDataFrame([(i, t, None, sources[i % len(sources)], "clash") for i, t in enumerate(texts)], SCHEMA)


def edited(text, every):
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split()))


def test_languages_of_held_out_texts(spark):
    kinds = {"aa": "tion ing the wh", "bb": "sch keit ung ein", "cc": "ción que los ez", "dd": "eau les ment oi"}
    rows = [(i, " ".join(random.Random(i).choices(s.split(), k=5 + i % 40)), lang, None, None)
            for i, (lang, s) in enumerate(list(kinds.items()) * 30)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = languages.train_language_model(docs.where("doc_id % 5 > 0"))
    wrong = languages.identify_languages(docs, model).join(docs, "doc_id").where("lang_pred <> lang or not score between 0 and 1")
    assert model.languages == sorted(kinds) and wrong.count() == 0
    odd = languages.identify_languages(documents(spark, [None, "", "12 !?", "the"]), model).collect()
    assert [r.lang_pred for r in odd] == ["und", "und", "und", "aa"]


def test_no_or_one_known_language(spark):
    docs = documents(spark, ["hello", None])
    none = languages.identify_languages(docs, languages.train_language_model(docs))
    assert {r.lang_pred for r in none.collect()} == {"und"}
    one = languages.train_language_model(docs.withColumn("lang", F.lit("xx")))
    assert [r.lang_pred for r in languages.identify_languages(docs, one).collect()] == ["xx", "und"]


@pytest.mark.parametrize("n", [2, 4, 6, 20])
def test_codewords_differ(n):
    codes = languages.codewords(n)
    assert min((a != b).sum() for a, b in combinations(codes, 2)) >= codes.shape[1] // 4


def brute_components(prints, max_bits):
    component = {d: d for d, _ in prints}
    changed = True
    while changed:
        changed = False
        for (a, x), (b, y) in combinations(prints, 2):
            if ((x ^ y) & (1 << 64) - 1).bit_count() <= max_bits and component[a] != component[b]:
                component[a] = component[b] = min(component[a], component[b])
                changed = True
    return component


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 3])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates.in_blocks, "__defaults__", (block,))
    base = [prose(i, 300) for i in range(12)]
    texts = base + [edited(t, 60 + 10 * i) for i, t in enumerate(base)] + base[:3] + EMPTY_CASES
    rows = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    prints = [(r.doc_id, r.fingerprint) for r in rows]
    assert {r.doc_id: r.component_id for r in rows} == brute_components(prints, 4)
    assert {r.fingerprint for r in rows if r.doc_id in (27, 28, 29)} == {0}


def test_anchors_bring_all_close_fingerprints_together(spark):
    draw = random.Random(5)
    prints = [draw.getrandbits(64) for _ in range(20)]
    prints += [x ^ sum(1 << b for b in draw.sample(range(64), draw.choice([3, 4, 5]))) for x in prints for _ in range(5)]
    signed = [(i, x - (x >> 63 << 64)) for i, x in enumerate(prints)]
    table = spark.createDataFrame([(x,) for _, x in signed], "fingerprint long")
    found = {r.node: r.component for r in graphs.components(near_duplicates.linked_fingerprints(table, 4)).collect()}
    expected = brute_components(signed, 4)
    for (a, x), (b, y) in combinations(signed, 2):
        assert (expected[a] == expected[b]) == (found.get(x, x) == found.get(y, y))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in graphs.components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_benchmark_leaks(spark):
    items = [prose(100 + i, 40, 3000) for i in range(5)]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (None, "x y z"), (10, "")], "item_id long, text string")
    clean = [prose(i, 500, 3000) for i in range(10)]
    leaks = [f"{clean[0]} {items[0].upper()}!", f"{items[1]}\n{clean[1]} {items[2]}", f"{clean[2]} {edited(items[3], 7)} end"]
    found = decontamination.benchmark_leaks(documents(spark, clean + leaks + EMPTY_CASES), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(10, 0), (11, 1), (11, 2), (12, 3)}
    assert all((r.score == 1) == (r.item_id != 3) for r in found)


def test_items_with_null_and_repeated_ids_are_all_searched(spark):
    items = [prose(300 + i, 30, 3000) for i in range(4)]
    benchmark = spark.createDataFrame([(1, items[0]), (1, items[1]), (None, items[2]), (None, items[3]), (2, items[3]), (2, items[3])], "item_id long, text string")
    found = decontamination.benchmark_leaks(documents(spark, [f"{prose(i, 60)} {t}" for i, t in enumerate(items)]), benchmark).collect()
    assert sorted((r.doc_id, r.item_id or 0) for r in found) == [(0, 1), (1, 1), (2, 0), (3, 0), (3, 2)]


def test_every_edited_copy_that_scores_enough_is_found(spark):
    items = [prose(200 + i, n, 3000).split() for i, n in enumerate([3, 4, 5, 7, 12, 20, 40, 100])]
    edits = [lambda w: w, *(lambda w, k=k: edited(" ".join(w), k).split() for k in (3, 4, 5)),
             lambda w: [x for i, a in enumerate(w) for x in ([a, f"added{i}"] if i % 2 else [a])],
             lambda w: [a for i, a in enumerate(w) if i % 4]]
    texts = [" ".join(prose(i, 60, 3000).split() + edit(w) + prose(50 + i, 60, 3000).split()) for i, w in enumerate(items) for edit in edits]
    found = decontamination.benchmark_leaks(
        documents(spark, texts), spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")).collect()
    scores = {(d, i): decontamination.align(w, t.split()) / (2 * len(w)) for d, t in enumerate(texts) for i, w in enumerate(items)}
    assert {(r.doc_id, r.item_id): r.score for r in found} == {
        (d, i): s for (d, i), s in scores.items() if s >= (0.6 if len(items[i]) > 3 else 1)}
    assert all(scores[len(edits) * i + k, i] >= 0.6 for i in (5, 6, 7) for k in (0, 2, 3, 4))


def test_alignment_scores():
    assert decontamination.align(list("abcde"), list("xxabcdexx")) == 10
    assert decontamination.align(list("abcde"), list("abxcde")) == 9
    assert decontamination.align(list("abcde"), list("abxde")) == 7
    assert decontamination.align(list("abc"), list("xyz")) == 0


def brute_targets(sizes, weights=(3, 1, 2)):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, left, free = {}, 1.5 * sum(sizes.values()), set(order)
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] >= 2 * sizes[s]}
        if not full:
            return target | {s: share * weight[s] for s in free}
        target |= {s: 2 * sizes[s] for s in full}
        left, free = 1.5 * sum(sizes.values()) - sum(target.values()), free - full
    return target


def brute_sample(docs, rest):
    """The documents that a sample of ``rest`` words takes, from (doc_id, size, draw): chances by bisection, then ranks in order."""
    chance = lambda factor, size: min(1.0, factor * 2.0 ** size.bit_length())
    low, high = 0.0, 1.0
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if sum(chance(middle, n) * n for _, n, _ in docs) < rest else (low, middle)
    odds = lambda p: p / (1 - p)
    sure = {i for i, n, _ in docs if n and chance(high, n) > 1 - 1e-9}
    ranks = sorted((odds(draw) / odds(chance(high, max(n, 1))), i, n) for i, n, draw in docs if i not in sure)
    words, taken = sum(n for i, n, _ in docs if i in sure), set(sure)
    for _, i, n in ranks:
        if words + n / 2 > rest:
            break
        words += n
        taken.add(i)
    return taken


def test_mix_takes_the_documents_of_least_rank(spark):
    texts = [prose(i, 2 + i * i % 300) for i in range(150)] + [prose(1, 3000), prose(2, 2500)]
    docs = documents(spark, texts, ["a"])
    draws = {r.doc_id: r.draw for r in docs.select("doc_id", mixing.random_draw(F.col("doc_id"), 1).alias("draw")).collect()}
    sizes = [len(t.split()) for t in texts]
    for share in (0.05, 0.4, 0.9, 1.3):
        copies = {r.doc_id: r.copies for r in mixing.mix_sources(docs, share=share).select("row.doc_id", "copies").collect()}
        expected = brute_sample([(i, n, draws[i]) for i, n in enumerate(sizes)], (share % 1) * sum(sizes))
        assert {i for i, c in copies.items() if c > int(share)} == expected
        assert set(copies.values()) == {int(share), int(share) + 1}


def test_mix_meets_its_targets(spark):
    texts = [prose(i, 5 + i * 7 % 90) for i in range(400)] + EMPTY_CASES
    docs = documents(spark, texts, ["b", "a", "a", None, "é", "a", "Z"])
    rows = mixing.mix_sources(docs).select("row.*", F.col("size").alias("words"), "source_size", "target", "copies").drop("size").collect()
    sizes, taken = {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.words
        taken[r.source] = taken.get(r.source, 0) + r.words * r.copies
    expected = brute_targets(sizes)
    assert len(rows) == len(texts) and all(0 <= r.copies <= 2 and r.source_size == sizes[r.source] for r in rows)
    assert all(r.target == pytest.approx(expected[r.source]) for r in rows)
    assert all(abs(taken[s] - expected[s]) <= 50 for s in sizes)
    again = mixing.mix_sources(docs.repartition(5)).select("row.doc_id", "copies").collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in rows}


@pytest.mark.parametrize("n", [0, 1, 2, 7, 97, 1000])
def test_shards_are_even_and_gapless(spark, n):
    rows = spark.range(n).select(F.when(F.col("id") % 10 > 0, F.col("id")).alias("key"), F.lit(1).alias("shard"))
    placed = sharding.assign_shards(rows, "key", shards=6).select("row.key", "shard", "slot").collect()
    assert sorted(r.slot * 6 + r.shard for r in placed) == list(range(n))


@pytest.mark.parametrize("n", [1, 2, 3, 12, 1001])
def test_permutation_is_a_shuffle(spark, n):
    places = [r.p for r in spark.range(n).select(sharding.permute(F.col("id"), n, 3).alias("p")).collect()]
    assert sorted(places) == list(range(n)) and (n < 10 or places != sorted(places))


def brute_removal(texts):
    first, words = {}, [(t or "").split() for t in texts]
    for i, w in enumerate(words):
        for s in range(len(w) - 49):
            first.setdefault(tuple(w[s:s + 50]), i)
    out = []
    for i, w in enumerate(words):
        gone = {s + k for s in range(len(w) - 49) if first[tuple(w[s:s + 50])] < i for k in range(50)}
        out.append((i, len(w), len(gone), sha256(" ".join(x for k, x in enumerate(w) if k not in gone).encode()).hexdigest()))
    return out


@pytest.mark.parametrize("crowd", [repeated_passages.CROWD, 0])
def test_repeated_passages_match_all_windows(spark, crowd):
    shared = [prose(i, n) for i, n in enumerate([49, 50, 51, 130])]
    texts = [f"{prose(20 + i, 30 * (i % 4))} {shared[i % 4]} {prose(40 + i, 25)}" for i in range(16)]
    texts += [texts[3], texts[3], "same " * 120, "same " * 70, f"{shared[3]} {shared[3]}", *EMPTY_CASES]
    found = repeated_passages.remove_repeats(documents(spark, texts), crowd).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in found) == brute_removal(texts)


@pytest.mark.parametrize("crowd", [repeated_passages.CROWD, 0])
def test_passages_of_documents_with_negative_ids(spark, crowd):
    texts = [f"{prose(i, 20)} {prose(9, 60)}" for i in range(4)]
    docs = documents(spark, texts).withColumn("doc_id", F.col("doc_id") - 3)
    found = repeated_passages.remove_repeats(docs, crowd).collect()
    assert sorted((r.doc_id + 3, r.n_words, r.n_removed, r.kept_sha256) for r in found) == brute_removal(texts)


def test_word_order_raises_the_likelihood(spark):
    draw = random.Random(1)
    sentences = ["the cat sat on a mat", "my dog ran to his house", "we eat red apples every day"]
    texts = [" ".join(draw.choices(sentences, k=40)) for _ in range(2000)]
    mixed = [" ".join(draw.sample(t.split(), len(t.split()))) for t in texts[:10]]
    rows = {r.doc_id: r for r in masked_lm.score_documents(documents(spark, texts + mixed + EMPTY_CASES)).collect()}
    assert max(rows[2000 + i].per_word for i in range(10)) < min(rows[i].per_word for i in range(10)) - 1
    assert [rows[2010 + i].per_word for i in range(4)] == [None] * 4 and rows[2010].log_likelihood == 0


def test_training_predicts_every_word_once():
    places = [i for turn in range(masked_lm.ROUNDS) for some in masked_lm.masked_words(turn, 5003) for i in some]
    assert sorted(places) == list(range(5003))


def test_rare_words_count_by_their_own_frequency(spark):
    common = [f"{a}{b}{c}" for a in "abcdefghij" for b in "klmnopqrst" for c in "uvwxyzabcd"] * 40
    random.Random(2).shuffle(common)
    texts = [" ".join(common[i:i + 100]) for i in range(0, len(common), 100)] + ["mabcm " * 29]
    pair = ["aku bku mabcm cku dku", "aku bku mzqxm cku dku"]
    known, unknown = sorted((r for r in masked_lm.score_documents(documents(spark, texts + pair)).collect() if r.doc_id > len(texts) - 1),
                            key=lambda r: r.doc_id)
    assert known.log_likelihood - unknown.log_likelihood == pytest.approx(math.log(30))


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert languages.identify_languages(none, languages.train_language_model(none)).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert decontamination.benchmark_leaks(none, benchmark).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    assert masked_lm.score_documents(none).count() == 0
