"""Removing passages that an earlier document already holds.

A window is a run of ``WINDOW`` words.  Words covered by a window that also starts in a
document with a smaller id are removed.  The repeats are found in suffix trees that
are split by prefix:

1. Anchors thin out the suffixes.  Of the ``PREFIX``-word sequences in a window the one
   with the least hash is its anchor, so equal windows have equal anchors, at about
   every twentieth word.  Only anchors that occur in two documents go on.
2. The suffixes from an anchor on, and the words before it, are grouped by the
   anchor's words.  Sorted, with the lengths of common prefixes between neighbours,
   they form the subtree below that prefix: a run of suffixes with at least b words in
   common is a node of depth b.  A node of depth b in the tree of suffixes that is also one
   of depth WINDOW - b in the tree of the reversed words before is a repeated window.
3. A prefix with more different surroundings than one task should hold is
   extended to the full length of the window, which splits it over many groups.

Surroundings that occur in many documents are reduced to the smallest id first.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from moodwave.llm.groups import whole_groups
from moodwave.session import stored

WINDOW = 50
PREFIX = 8
#: Words before an anchor that its windows reach.
BEFORE = WINDOW - PREFIX
#: Different surroundings of one prefix that are sorted together.
CROWD = 100_000
#: Stands for the first document where there is no window: no document comes after it.
NO_WINDOW = np.iinfo(np.int64).max


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """Minimum or maximum (``pick``) of each run of ``width`` values."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def anchors(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all windows of a text."""
    if len(words) < WINDOW:
        return np.empty(0, np.int32), np.empty(0, np.int64)
    single = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    hashes = np.zeros(len(words) - PREFIX + 1, np.uint64)
    for i in range(PREFIX):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + single[i:len(hashes) + i]
    hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    least = sliding(hashes, BEFORE + 1, np.minimum)
    # A sequence is an anchor if it is the least of some window that holds it.
    edge = np.zeros(BEFORE, np.uint64)
    places = np.nonzero(sliding(np.concatenate([edge, least, edge]), BEFORE + 1, np.maximum) == hashes)[0]
    return places.astype(np.int32), hashes[places].view(np.int64)


def read_texts(texts: DataFrame) -> DataFrame:
    """Per text: its words' number and digest, and its anchors."""
    def run(batches):
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = (text or b"").split()
                rows.append((len(words), sha256(b" ".join(words)).hexdigest(), *anchors(words)))
            yield batch[["doc_id", "text_key"]].join(
                pd.DataFrame(rows, columns=["n_words", "sha", "places", "anchors"], index=batch.index))

    return texts.mapInPandas(
        run, "doc_id long, text_key long, n_words long, sha string, places array<int>, anchors array<long>")


def around_anchors(candidates: DataFrame, with_words: bool) -> DataFrame:
    """Each anchor's surroundings: the words that its windows reach, ``before`` of them in front.

    ``digest`` stands for the surroundings; the words themselves come only on demand.
    """
    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, key, text, places in batch.itertuples(index=False):
                words = text.split()
                for p in places:
                    around, before = b" ".join(words[max(p - BEFORE, 0):p + WINDOW]), min(p, BEFORE)
                    prefix = xxh64_intdigest(b" ".join(words[p:p + PREFIX])) >> 1
                    rows.append((doc_id, key, p, prefix, xxh3_128_digest(around + bytes([before])))
                                + ((before, around) if with_words else ()))
            yield pd.DataFrame(rows, columns=columns)

    schema = "doc_id long, text_key long, place int, prefix long, digest binary" + ", before int, words binary" * with_words
    columns = [field.split()[0] for field in schema.split(", ")]
    return candidates.select("doc_id", "text_key", "text", "places").mapInPandas(run, schema)


def tree(side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of rows of word numbers, and each one's common prefix with its predecessor."""
    order = np.lexsort(side.T[::-1])
    differs = side[order[1:]] != side[order[:-1]]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), side.shape[1])
    return order, np.concatenate([[0], common])


def first_documents(words: list[list[bytes]], before: np.ndarray, smallest: np.ndarray) -> np.ndarray:
    """For each row and number of words before its anchor: the smallest document with that window, or NO_WINDOW."""
    m, numbers = len(words), {}
    right = np.repeat(-1 - np.arange(m)[:, None], WINDOW, axis=1)
    left = np.repeat(-1 - np.arange(m)[:, None], BEFORE, axis=1)
    for i, (row, at) in enumerate(zip(words, before)):
        ids = [numbers.setdefault(w, len(numbers)) for w in row]
        right[i, :len(ids) - at] = ids[at:]
        left[i, :at] = ids[:at][::-1]
    after = np.array([len(row) for row in words]) - before
    (right_order, right_common), (left_order, left_common) = tree(right), tree(left)
    found = np.full((m, BEFORE + 1), NO_WINDOW)
    right_node, left_node = np.empty(m, np.int64), np.empty(m, np.int64)
    for a in range(BEFORE + 1):
        right_node[right_order] = np.cumsum(right_common < WINDOW - a)
        left_node[left_order] = np.cumsum(left_common < a)
        whole = np.nonzero((before >= a) & (after >= WINDOW - a))[0]
        if len(whole):
            _, node = np.unique(right_node[whole] * (m + 1) + left_node[whole], return_inverse=True)
            least = np.full(node.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(least, node, smallest[whole])
            found[whole, a] = least[node]
    return found


def search_trees(around: DataFrame) -> DataFrame:
    """``firsts`` of each surroundings: the smallest document per window, by words before the anchor."""
    def run(batches):
        for rows in whole_groups(batches, "prefix"):
            found = first_documents([w.split() for w in rows["words"]], rows["before"].to_numpy(), rows["doc_id"].to_numpy())
            yield pd.DataFrame({"digest": rows["digest"], "firsts": list(found)})

    return (around.select("prefix", "digest", "before", "words", "doc_id").repartition("prefix").sortWithinPartitions("prefix")
            .mapInPandas(run, "digest binary, firsts array<long>"))


def search_full_length(around: DataFrame) -> DataFrame:
    """The same for crowded prefixes, each window in a group of its own."""
    def run(batches):
        for batch in batches:
            rows = [(digest, a, xxh3_128_digest(b" ".join(row[at - a:at - a + WINDOW])), smallest)
                    for digest, words, at, smallest in zip(batch["digest"], batch["words"], batch["before"], batch["doc_id"])
                    for row in [words.split()] for a in range(at + 1) if a <= BEFORE and len(row) - at >= WINDOW - a]
            yield pd.DataFrame(rows, columns=["digest", "a", "window", "smallest"])

    windows = around.mapInPandas(run, "digest binary, a int, window binary, smallest long")
    least = stored(windows.groupBy("window").agg(F.min("smallest").alias("least")), "crowded-windows")
    by_place = windows.join(least, "window").groupBy("digest").agg(F.map_from_entries(F.collect_list(F.struct("a", "least"))).alias("found"))
    return by_place.select("digest", F.transform(
        F.sequence(F.lit(0), F.lit(BEFORE)), lambda a: F.coalesce(F.element_at("found", a), F.lit(int(NO_WINDOW)))).alias("firsts"))


def cut(candidates: DataFrame) -> DataFrame:
    """Remove the words of all windows that begin at ``starts``."""
    def run(batches):
        for batch in batches:
            rows = []
            for text, starts in zip(batch["text"], batch["starts"]):
                words = text.split()
                edges = np.zeros(len(words) + 1, np.int64)
                starts = np.unique(starts)
                edges[starts] += 1
                edges[starts + WINDOW] -= 1
                kept = np.nonzero(np.cumsum(edges)[:-1] == 0)[0]
                rest = b" ".join([words[i] for i in kept])
                rows.append((len(words) - len(kept), rest.decode(), sha256(rest).hexdigest()))
            yield batch[["doc_id", "text_key"]].join(
                pd.DataFrame(rows, columns=["n_removed", "kept_text", "kept_sha256"], index=batch.index))

    return candidates.mapInPandas(run, "doc_id long, text_key long, n_removed long, kept_text string, kept_sha256 string")


def remove_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Per document: n_words, n_removed, kept_sha256, and ``kept_text`` where words were removed (else null).

    A null text has no words.  Repeats within one document stay, also if several
    rows share its id.  Rows with a null doc_id are neither cut nor compared.
    """
    text = F.col("text").cast("binary")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), text.alias("text"))
    read = stored(read_texts(texts), "text-anchors")
    anchored = read.where("doc_id is not null").select(
        "doc_id", "text_key", F.explode(F.arrays_zip("places", "anchors")).alias("at")).select("doc_id", "text_key", "at.*")
    shared = stored(anchored.groupBy("anchors").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                    .where("low < high").select("anchors"), "shared-anchors")
    places = (anchored.join(shared, "anchors").groupBy("doc_id", "text_key").agg(F.collect_set("places").alias("places")))
    candidates = stored(texts.join(places, ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"]), "shared-texts")

    spots = stored(around_anchors(candidates, with_words=False), "anchor-surroundings")
    # Equal surroundings are looked at once, in the document with the smallest id.
    first = spots.groupBy("digest").agg(F.min(F.struct("doc_id", "text_key", "place", "prefix")).alias("at")).select("at.*")
    first = stored(first, "first-surroundings")
    crowded = stored(first.groupBy("prefix").count().where(F.col("count") > crowd).select("prefix"), "crowded-prefixes")

    def words_around(places: DataFrame) -> DataFrame:
        places = places.groupBy("doc_id", "text_key").agg(F.collect_list("place").alias("places"))
        return around_anchors(candidates.drop("places").join(places, ["doc_id", "text_key"]), with_words=True)

    firsts = search_trees(words_around(first.join(crowded, "prefix", "left_anti")))
    if not crowded.isEmpty():
        firsts = firsts.unionByName(search_full_length(words_around(first.join(crowded, "prefix", "left_semi"))))
    firsts = stored(firsts, "first-documents")

    earlier = F.filter(F.transform("firsts", lambda first, a: F.when(
        first < F.col("doc_id"), F.col("place") - a)), lambda start: start.isNotNull())
    starts = (spots.join(firsts, "digest")
              .select("doc_id", "text_key", earlier.alias("starts")).where(F.size("starts") > 0)
              .groupBy("doc_id", "text_key").agg(F.array_distinct(F.flatten(F.collect_list("starts"))).alias("starts")))
    removed = cut(candidates.join(starts, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "starts"))
    return (read.select("doc_id", "text_key", "n_words", "sha").join(removed, ["doc_id", "text_key"], "left")
            .select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
                    F.coalesce("kept_sha256", "sha").alias("kept_sha256"), "kept_text"))
