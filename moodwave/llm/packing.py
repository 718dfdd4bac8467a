"""Packing tokenized documents into training sequences of one length.

Documents longer than a sequence are cut into full pieces and a rest.  The pieces are dealt
at random to groups of bounded size, and each group is packed by itself by first-fit
decreasing: the longest piece first, each into the first sequence that has room.  A
tournament tree over the room left in each sequence finds that one in logarithmic time.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodwave.llm.groups import slices_of_text

#: Bytes of text whose pieces are packed together: about five hundred sequences of 2,048 tokens.
GROUP_BYTES = 4 << 20
#: Text that a worker encodes at a time, and distinct words whose ids it keeps.
ENCODED_BYTES, KNOWN_WORDS = 16 << 20, 600_000

PIECE = "doc_id long, start long, doc_tokens long, ids binary"


class WordTokenizer:
    """Token ids of texts by a tokenizer that drops white space.

    No token spans white space, so a text's ids are those of its words in turn, and each distinct
    word is encoded once.  Words are encoded many at a time with a null character
    between them; its token cannot come from a word without one.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.mark, = self.encode_text("\0")
        self.known: dict[str, bytes] = {}

    def encode_text(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode_words(self, words: list[str]) -> None:
        """Add words to those known."""
        plain = [w for w in words if "\0" not in w]
        for i in range(0, len(plain), 1000):
            some = plain[i:i + 1000]
            ids = np.array(self.encode_text(" \0 ".join(some)), np.uint32)
            ends = np.nonzero(ids == self.mark)[0]
            starts = np.concatenate([[0], ends + 1])
            self.known.update(zip(some, (ids[a:b].tobytes() for a, b in zip(starts, [*ends, len(ids)]))))
        self.known.update((w, np.array(self.encode_text(w), np.uint32).tobytes()) for w in words if "\0" in w)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where in it each text begins and the last ends."""
        words = pc.ascii_split_whitespace(texts)
        distinct = words.flatten().dictionary_encode()
        names = distinct.dictionary.to_pylist()
        if len(self.known) > KNOWN_WORDS:
            self.known = {w: self.known[w] for w in names if w in self.known}
        self.encode_words([w for w in names if w not in self.known])
        ids = [self.known[w] for w in names]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        firsts, which = np.cumsum(sizes) - sizes, distinct.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[which])])
        shift = np.repeat(firsts[which] - ends[:-1], sizes[which])
        return np.frombuffer(b"".join(ids), np.uint32)[np.arange(ends[-1]) + shift], ends[words.offsets.to_numpy() - words.offsets[0].as_py()]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def tokenized_pieces(docs: DataFrame, tokenizer: str, end: int, length: int) -> DataFrame:
    """The documents' token ids, closed by ``end``, in pieces of at most ``length``.

    ``ids`` holds unsigned 32-bit little-endian numbers.  ``tokenizer`` is a tokenizer's JSON definition.
    """
    def run(batches):
        encoder = word_tokenizer(tokenizer)
        for batch in (part for whole in batches for part in slices_of_text(whole, ENCODED_BYTES)):
            ids, bounds = encoder.encode(batch["text"])
            rows = []
            for doc_id, a, b in zip(batch["doc_id"].to_pylist(), bounds, bounds[1:]):
                own = np.append(ids[a:b], np.uint32(end)).astype("<u4")
                rows += [(doc_id, s, len(own), own[s:s + length].tobytes()) for s in range(0, len(own), length)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                                 ["doc_id", "start", "doc_tokens", "ids"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, PIECE)


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each size and its offset in there."""
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)  # room[i]: the greater of room[2 i] and room[2 i + 1]; the bins are the leaves
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer: str, end: int, length: int = 2048, seed: int = 1) -> DataFrame:
    """Each piece of every document with its place: doc_id, start, doc_tokens, ids, sequence_id and offset.

    ``docs`` has doc_id and text, ``tokenizer`` is the JSON definition of a tokenizer that drops white space,
    and ``end`` is the id that closes each document.  ``start`` counts the document's ids before the
    piece; ``ids`` holds unsigned 32-bit little-endian numbers.  A null text counts as empty.  Rows that share a
    doc_id are packed each by itself, and other columns are left out.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // GROUP_BYTES + 1

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = first_fit_decreasing(rows["ids"].str.len().to_numpy(np.int64) // 4, length)
        return rows.assign(sequence_id=rows["group"] * (1 << 32) + bins, offset=offsets).drop(columns="group")

    pieces = tokenized_pieces(docs, tokenizer, end, length)
    return (pieces.withColumn("group", F.floor(F.rand(seed) * groups)).groupBy("group")
            .applyInPandas(pack, f"{PIECE}, sequence_id long, offset long"))
