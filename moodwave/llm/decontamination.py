"""Finding benchmark items inside training documents, edited copies included.

A copy is found by the Smith-Waterman algorithm, which scores changed, added and missing
words.  Only places where the score can reach its limit are aligned: an alignment with
few enough errors shares a known number of word pairs with the item.  The rarer pairs of
each item are its seeds.  The most frequent ones are left out, but never so many that a
copy could do without the seeds.  Rarity is counted over all documents.

The benchmark is the query set: it is taken in blocks of bounded size, each of
which scans all documents without a shuffle of their text.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwave.llm.text import WORDS_ONLY

MATCH, MISMATCH, GAP = 2, -1, -1
#: Items of so few words count only in full.
SHORT = 3
#: Bytes of benchmark text that one scan of the documents looks for.
BLOCK_BYTES = 32 << 20


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORDS_ONLY).split()


def numbered(words: list[bytes], numbers: dict[bytes, int]) -> np.ndarray:
    """The words' numbers, 0 for words that no item holds."""
    return np.fromiter((numbers.get(w, 0) for w in words), np.int64, len(words))


def grams(row: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and codes of the single words, then of the word pairs, of a text of numbered words."""
    after = np.append(row[1:], 0)
    single = np.nonzero(row)[0]
    pair = single[after[single] > 0]
    return np.concatenate([single, pair]), np.concatenate([row[single] * base, row[pair] * base + after[pair]])


def listed(row: np.ndarray, codes: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the grams that the sorted ``codes`` list, and their indexes there."""
    places, own = grams(row, base)
    at = np.searchsorted(codes, own).clip(max=len(codes) - 1)
    same = codes[at] == own
    return places[same], at[same]


def align(item: list[str], passage: list[str]) -> int:
    """Smith-Waterman score of the best local alignment of two word sequences."""
    ids = {w: i for i, w in enumerate(dict.fromkeys(item))}
    row = np.array([ids.get(w, -1) for w in passage])
    steps = np.arange(len(passage)) * -GAP
    above, best = np.zeros(len(passage) + 1, int), 0
    for w in item:
        here = np.maximum(above[:-1] + np.where(row == ids[w], MATCH, MISMATCH), above[1:] + GAP).clip(0)
        here = np.maximum.accumulate(here + steps) - steps
        above[1:] = here
        best = max(best, int(here.max()))
    return best


def least_score(length: int, min_score: float) -> int:
    """Alignment score from which on a passage is a copy of an item of ``length`` words."""
    return MATCH * length if length <= SHORT else max(ceil(min_score * MATCH * length - 1e-9), 1)


def shared_grams(item: np.ndarray, least: int, base: int) -> tuple[Counter, int]:
    """An item's grams with their numbers of places, and the places that every copy keeps.

    A copy with m matches and e errors scores 2m - e, and its matches lie in e + 1 runs at
    most.  So it keeps m - e - 1 word pairs or more, which is at least its score - length - 1.
    Where that is nothing, single words are taken: half the score of them match.
    """
    places, codes = grams(item, base)
    kept = least - len(item) - 1
    if kept > 0:
        return Counter(codes[len(item):].tolist()), kept
    return Counter(codes[:len(item)].tolist()), -(-least // MATCH)


def gram_counts(texts: DataFrame, wanted: np.ndarray, numbers: dict[bytes, int]) -> dict[int, int]:
    """Number of documents that hold each wanted gram."""
    base = len(numbers) + 1

    def count(batches):
        seen = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for text in batch["text"]:
                seen[np.unique(listed(numbered(words_of(text), numbers), wanted, base)[1])] += 1
        held = np.nonzero(seen)[0]
        yield pd.DataFrame({"gram": wanted[held], "n": seen[held]})

    rows = texts.select("text").mapInPandas(count, "gram long, n long")
    return {r.gram: r.n for r in rows.groupBy("gram").agg(F.sum("n").alias("n")).collect()}


def rare_seeds(own: Counter, kept: int, counts: dict[int, int]) -> tuple[list[int], int]:
    """An item's grams without the most frequent ones, and the places of them that every copy keeps.

    Half of the places that a copy keeps beyond the first are given up: more would leave single
    hits, which chance brings about, and fewer would leave frequent grams.
    """
    seeds, spare = sorted(own, key=lambda g: (counts.get(g, 0), g)), (kept - 1) // 2
    while own[seeds[-1]] <= spare:
        places = own[seeds.pop()]
        spare, kept = spare - places, kept - places
    return seeds, kept


def passages(hits: list[int], kept: int, span: int, length: int):
    """Stretches that hold all runs of ``span`` words with ``kept`` hits, joined where they overlap."""
    start = end = None
    for first, last in zip(hits, hits[kept - 1:]):
        if last - first >= span:
            continue
        if end is None or last + 1 - span > end:
            if end is not None:
                yield start, end
            start = max(last + 1 - span, 0)
        end = min(first + span, length)
    if end is not None:
        yield start, end


def search_block(texts: DataFrame, items: dict[int, list[bytes]], min_score: float) -> DataFrame:
    schema = "doc_id long, item_id long, score double, seed_hits long, passage string"
    if not items:
        return texts.sparkSession.createDataFrame([], schema)
    numbers = {w: i for i, w in enumerate(dict.fromkeys(w for words in items.values() for w in words), 1)}
    base = len(numbers) + 1
    rows = {i: numbered(words, numbers) for i, words in items.items()}
    least = {i: least_score(len(row), min_score) for i, row in rows.items()}
    own = {i: shared_grams(row, least[i], base) for i, row in rows.items()}
    counts = gram_counts(texts, np.array(sorted({g for found, _ in own.values() for g in found})), numbers)
    kept, pointing = {}, defaultdict(list)
    for i, (found, places) in own.items():
        seeds, kept[i] = rare_seeds(found, places, counts)
        for g in seeds:
            pointing[g].append(i)
    codes = np.array(sorted(pointing))
    targets = [pointing[g] for g in codes.tolist()]

    def run(batches):
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words, hits = words_of(text), defaultdict(list)
                row = numbered(words, numbers)
                for at, seed in zip(*map(np.ndarray.tolist, listed(row, codes, base))):
                    for i in targets[seed]:
                        hits[i].append(at)
                for i, at in hits.items():
                    # A copy's words are its matches and at most as many others as its score allows errors.
                    span = (MATCH + 1) * len(rows[i]) - least[i]
                    scored = [(align(rows[i].tolist(), row[a:b].tolist()), a, b) for a, b in passages(at, kept[i], span, len(row))]
                    score, a, b = max(scored, default=(0, 0, 0))
                    if score >= least[i]:
                        found.append((doc_id, i, score / (MATCH * len(rows[i])), len(at), b" ".join(words[a:b]).decode(errors="ignore")))
            yield pd.DataFrame(found, columns=["doc_id", "item_id", "score", "seed_hits", "passage"])

    return texts.mapInPandas(run, schema)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.6) -> DataFrame:
    """One row per document and benchmark item that it holds in full or in edited form.

    ``score`` is the alignment score as a share of a perfect copy's (1.0), and every
    document that reaches ``min_score`` is found; items of up to three words count only in full.
    ``seed_hits`` counts the rare word pairs found and ``passage`` holds the words around
    them.  Every distinct item text is searched, whatever its id: documents and items with null or repeated ids
    give rows like others.  Null texts and texts without words match nothing.
    """
    lower = F.lower(F.col("text")).cast("binary").alias("text")
    texts = docs.select("doc_id", lower).where("text is not null")
    wanted = benchmark.where("text is not null").select("item_id", F.xxhash64("text").alias("text_key"), "text").distinct()
    distinct = wanted.select("text_key", "text").distinct()
    size = distinct.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    result = None
    for k in range(blocks):
        rows = distinct.where(F.pmod("text_key", F.lit(blocks)) == k).select("text_key", lower).collect()
        items = {r.text_key: words for r in rows if (words := words_of(bytes(r.text)))}
        found = search_block(texts, items, min_score)
        result = found if result is None else result.unionByName(found)
    found = result.withColumnRenamed("item_id", "text_key").join(wanted.drop("text"), "text_key")
    return found.select("doc_id", "item_id", "score", "seed_hits", "passage")
