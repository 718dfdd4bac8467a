"""Near-duplicate documents by SimHash fingerprints and anchor points.

A fingerprint holds 64 bits, each the majority of that bit over the hashes of a
text's word shingles.  Two documents are linked when few bits differ, and linked
documents form components.

Finding the links needs no comparison of all pairs.  Split in halves of 32 bits,
two fingerprints within ``max_bits`` have a half in which at most half as many
bits differ.  The anchors are the codewords of a Hamming code over such a half: no
point is more than one bit (the covering radius) from an anchor.  A point half
way between the two near halves therefore has an anchor within one bit, and both
halves lie within the covering radius plus half their distance of it.  So every
fingerprint is copied to all anchors within that reach, and compared at each.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from moodwave.llm.groups import whole_groups
from moodwave.llm.text import LOWER_ASCII
from moodwave.operators.graphs import components
from moodwave.session import stored

#: Fingerprints at one anchor are compared in blocks of this many.
BLOCK = 20_000


def simhash(text: bytes | None, words: int = 4) -> int:
    """Fingerprint of a text: per bit, the majority over its shingles' XXH64 hashes (seed 42).

    Words are split at ASCII white space and lower-cased from A to Z; shingles are joined
    by spaces and count as often as they occur.  A text with fewer words is one
    shingle; one without words has fingerprint 0.
    """
    tokens = (text or b"").translate(LOWER_ASCII).split()
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(words))) if len(tokens) > words else [tokens]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(42)), np.uint64)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """doc_id and the signed 64-bit ``fingerprint`` of every whole text."""
    def run(batches):
        for batch in batches:
            bits = np.fromiter((simhash(t, words) for t in batch["text"]), np.uint64, len(batch))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": bits.view(np.int64)})

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        run, "doc_id long, fingerprint long")


def anchor_flips(reach: int) -> list[np.ndarray]:
    """For each syndrome, the bits to flip in a 32-bit half to get its anchors within ``reach``.

    Bits 0 to 30 form the Hamming code whose parity check for bit i is i + 1;
    bit 31 stands in every anchor as it is in either state.
    """
    flips = [[] for _ in range(32)]
    for n in range(reach + 1):
        for bits in combinations(range(32), n):
            syndrome = 0
            for b in bits:
                syndrome ^= (b + 1) % 32
            flips[syndrome].append(sum(1 << b for b in bits))
    return [np.array(x, np.uint64) for x in flips]


def at_anchors(prints: DataFrame, max_bits: int) -> DataFrame:
    """Copy each ``fingerprint`` to every ``anchor`` within reach in either half."""
    flips = anchor_flips(1 + (max_bits // 2 + 1) // 2)

    def run(batches):
        for batch in batches:
            whole = batch["fingerprint"].to_numpy().view(np.uint64)
            for half in (0, 1):
                part = whole >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)
                syndrome = np.zeros(len(part), np.uint64)
                for b in range(31):
                    syndrome ^= (part >> np.uint64(b) & np.uint64(1)) * np.uint64(b + 1)
                for s, masks in enumerate(flips):
                    own = syndrome == s
                    anchors = (part[own, None] ^ masks) | np.uint64(half << 32)
                    yield pd.DataFrame({"anchor": anchors.ravel().view(np.int64),
                                        "fingerprint": np.repeat(whole[own], len(masks)).view(np.int64)})

    return prints.mapInPandas(run, "anchor long, fingerprint long")


def in_blocks(copies: DataFrame, block: int = BLOCK) -> DataFrame:
    """Split anchors with more than ``block`` fingerprints over several groups.

    The fingerprints of such an anchor are dealt to blocks, and every pair of
    blocks gets a group of its own, so each pair still meets and no
    group holds more than about two blocks.
    """
    crowded = stored(copies.groupBy("anchor").count().where(F.col("count") > block)
                     .select("anchor", F.ceil(F.col("count") / block).cast("int").alias("blocks")), "crowded-anchors")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    meets = F.when(F.col("blocks").isNull(), F.array(F.col("anchor"))).otherwise(F.transform(
        F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1),
        lambda other: F.xxhash64("anchor", F.least(own, other), F.greatest(own, other))))
    return copies.join(crowded, "anchor", "left").select(F.explode(meets).alias("anchor"), "fingerprint")


def near_links(anchor: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever is within ``max_bits`` at equal anchors (rows sorted by anchor).

    Every pair is compared, but a pair whose ends are already connected adds no
    link, so there are fewer links than rows however dense the group.
    """
    root, links = np.arange(len(anchor)), []

    def find(i):
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    at, step = np.arange(len(anchor) - 1), 1
    while len(at):
        at = at[anchor[at] == anchor[at + step]]
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        near = near[root[near] != root[near + step]]
        for i in near:
            a, b = find(i), find(i + step)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((i, i + step))
        if len(near):
            while (root[root] != root).any():
                root = root[root]
        step += 1
        at = at[at + step < len(anchor)]
    return links


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``-``b`` between distinct fingerprints, enough to connect each component."""
    def run(batches):
        for rows in whole_groups(batches, "anchor"):
            marks = rows["fingerprint"].to_numpy()
            links = near_links(rows["anchor"].to_numpy(), marks.view(np.uint64), max_bits)
            yield pd.DataFrame(marks[np.array(links, int).reshape(-1, 2)], columns=["a", "b"])

    groups = in_blocks(at_anchors(prints, max_bits)).repartition("anchor").sortWithinPartitions("anchor")
    return groups.mapInPandas(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint and ``component_id`` (the smallest doc_id reachable) of every document.

    Null texts and texts without words have fingerprint 0 and are linked like
    others.  Repeated rows stay repeated.  Only doc_id and text are read.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = linked_fingerprints(distinct.select("fingerprint"), max_bits)
    groups = components(links).withColumnRenamed("node", "fingerprint")
    joined = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = stored(joined.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint-components")
    return prints.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")
