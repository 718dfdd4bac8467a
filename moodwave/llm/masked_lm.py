"""Scoring documents by masked pseudo-likelihood.

A small window network predicts every word from the two words on either side; the
summed log-probabilities score a document.  Vocabulary and weights come from all
documents: words are counted over the corpus, and in each training round every
partition fits the shared weights to its own documents, one word in ``MASK`` masked at a time.
The fitted weights are averaged in a tree of tasks, so no task sees all of them.

The network knows the most frequent words one by one and the others as classes.  A word's
probability within its class is its share of the class's words in the corpus.  The
counts of all words stay a distributed table, which the words of the documents are joined with.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwave.llm.text import WORDS_ONLY
from moodwave.session import stored

#: Word classes: a square grid of the most frequent words, the last eighth of it shared by the rest.
SIDE = 32
CLASSES = SIDE * SIDE
SHARED = CLASSES // 8
EMBEDDING, HIDDEN = 16, 32
WINDOW = (-2, -1, 1, 2)
MASK, ROUNDS, BATCH, RATE = 8, 2, 512, 0.1
#: Words scored at once.
CHUNK = 1 << 15

SHAPES = {
    "embed": (CLASSES + 1, EMBEDDING), "mix": (len(WINDOW) * EMBEDDING, HIDDEN), "mix_bias": (HIDDEN,),
    "row": (HIDDEN, SIDE), "row_bias": (SIDE,), "column": (HIDDEN, SIDE), "column_bias": (SIDE, SIDE),
}


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORDS_ONLY).split()


def shared_class(word: bytes) -> int:
    """Class of a word outside the most frequent ones, by length and letters."""
    return CLASSES - SHARED + (len(word) * 31 + word[0] * 7 + word[-1]) % SHARED


class Vocabulary(dict):
    """Number of a word: its class if it is frequent, else one of its own above ``CLASSES``.

    ``shared`` lists the classes of the others in the order of their numbers.
    """

    def __init__(self, ranked: dict[bytes, int]):
        super().__init__(ranked)
        self.shared = []

    def __missing__(self, word: bytes) -> int:
        self.shared.append(shared_class(word))
        self[word] = number = CLASSES + len(self.shared)
        return number


def count_words(texts: DataFrame) -> DataFrame:
    """How often all texts together hold each word."""
    def count(batches):
        for batch in batches:
            seen = Counter()
            for text in batch["text"]:
                seen.update(words_of(text))
            yield pd.DataFrame(list(seen.items()), columns=["word", "n"])

    return texts.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame) -> dict[bytes, int]:
    """The most frequent words and their classes."""
    top = counts.orderBy(F.desc("n"), "word").limit(CLASSES - SHARED).collect()
    return {bytes(r.word): i for i, r in enumerate(top)}


def class_sizes(counts: DataFrame, ranked: dict[bytes, int]) -> np.ndarray:
    """Number of words in the corpus of each shared class; 1 for the classes of one word."""
    def classify(batches):
        for batch in batches:
            others = batch[~batch["word"].isin(ranked.keys())]
            yield pd.DataFrame({"class": others["word"].map(shared_class), "n": others["n"]})

    sizes = np.ones(CLASSES)
    for r in counts.mapInPandas(classify, "class int, n long").groupBy("class").agg(F.sum("n").alias("n")).collect():
        sizes[r["class"]] = r.n
    return sizes


def softmax(x: np.ndarray) -> np.ndarray:
    """Probabilities down each column."""
    x = np.exp(x - x.max(axis=0))
    return x / x.sum(axis=0)


def sums_by(at: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sum of the rows that belong to each number below n."""
    order = np.argsort(at, kind="stable")
    starts = np.nonzero(np.diff(at[order], prepend=-1))[0]
    sums = np.zeros((n, rows.shape[1]), np.float32)
    sums[at[order[starts]]] = np.add.reduceat(rows[order], starts)
    return sums


class WindowNetwork:
    """Predicts a word's row and column in the class grid from the words around it."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.w = weights

    @classmethod
    def untrained(cls) -> WindowNetwork:
        draw = np.random.default_rng(3)
        return cls({k: (draw.normal(0, 0.1, s) * (not k.endswith("bias"))).astype(np.float32) for k, s in SHAPES.items()})

    def forward(self, around: np.ndarray, target: np.ndarray):
        """The embedded words around, and with one column per target the hidden layer and both predictions."""
        w = self.w
        seen = w["embed"][around].reshape(len(around), -1)
        hidden = np.tanh(w["mix"].T @ seen.T + w["mix_bias"][:, None])
        row = softmax(w["row"].T @ hidden + w["row_bias"][:, None])
        column = softmax(w["column"].T @ hidden + w["column_bias"].T.take(target // SIDE, axis=1))
        return seen, hidden, row, column

    def log_probability(self, around: np.ndarray, target: np.ndarray) -> np.ndarray:
        *_, row, column = self.forward(around, target)
        at = np.arange(len(target))
        return np.log(row[target // SIDE, at] + 1e-12) + np.log(column[target % SIDE, at] + 1e-12)

    def gradients(self, around: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-probability."""
        seen, hidden, row, column = self.forward(around, target)
        at, w = np.arange(len(target)), self.w
        row[target // SIDE, at] -= 1
        column[target % SIDE, at] -= 1
        row /= len(target)
        column /= len(target)
        before = (w["row"] @ row + w["column"] @ column) * (1 - hidden * hidden)
        in_row = (np.arange(SIDE)[:, None] == target // SIDE).astype(np.float32)
        return {"mix": seen.T @ before.T, "mix_bias": before.sum(1), "row": hidden @ row.T, "row_bias": row.sum(1),
                "column": hidden @ column.T, "column_bias": in_row @ column.T,
                "embed": sums_by(around.ravel(), (before.T @ w["mix"].T).reshape(-1, EMBEDDING), CLASSES + 1)}


def number_texts(texts: DataFrame, ranked: dict[bytes, int]) -> DataFrame:
    """Two kinds of rows per group of texts that are read together.

    Each text has its ``place``, number of words and their ``classes`` as 16-bit numbers.  Each
    ``word`` that shares its class has the ``places`` of the texts that hold it as 32-bit numbers.
    """
    def run(batches):
        for k, batch in enumerate(batches):
            vocabulary, counts, numbers = Vocabulary(ranked), np.zeros(len(batch), np.int64), []
            for i, text in enumerate(batch["text"]):
                words = words_of(text)
                counts[i] = len(words)
                numbers += map(vocabulary.__getitem__, words)
            numbers = np.array(numbers, np.int32)
            classes = np.concatenate([np.arange(CLASSES + 1), vocabulary.shared]).astype(np.int16)[numbers]
            group = (TaskContext.get().partitionId() << 32) + k
            yield pd.DataFrame({"group": group, "place": np.arange(len(batch)), "doc_id": batch["doc_id"].to_numpy(), "n_words": counts,
                                "classes": slices(classes, counts), "word": None, "places": None})
            others = np.nonzero(numbers > CLASSES)[0]
            order = others[np.argsort(numbers[others], kind="stable")]
            places = np.repeat(np.arange(len(batch), dtype=np.int32), counts)[order]
            yield pd.DataFrame({"group": group, "place": None, "doc_id": None, "n_words": None, "classes": None,
                                "word": list(vocabulary)[len(ranked):],
                                "places": slices(places, np.bincount(numbers[others] - CLASSES - 1))})

    return texts.mapInPandas(run, "group long, place int, doc_id long, n_words long, classes binary, word binary, places binary")


def slices(values: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """The values as bytes, cut into runs of the given lengths."""
    data, ends = values.tobytes(), (counts.cumsum() * values.itemsize).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def windows(texts) -> tuple[np.ndarray, np.ndarray]:
    """Class of every word of the texts, and those of the words around it."""
    edge = np.full(max(WINDOW), CLASSES, np.int16).tobytes()
    classes = np.frombuffer(edge + edge.join(texts) + edge, np.int16)
    at = np.nonzero(classes < CLASSES)[0]
    return classes[at], np.stack([classes[at + o] for o in WINDOW], axis=1)


def masked_words(turn: int, n: int):
    """Places of the words that a round predicts, in batches; over all rounds each of n words comes once."""
    for offset in range(turn, MASK, ROUNDS):
        masked = np.arange(offset, n, MASK)
        np.random.default_rng(offset).shuffle(masked)
        for i in range(0, len(masked), BATCH):
            yield masked[i:i + BATCH]


def train(texts: DataFrame) -> WindowNetwork:
    """Fit the network to the ``classes`` of all texts in ``ROUNDS`` rounds of local steps and averaging."""
    network = WindowNetwork.untrained()
    for turn in range(ROUNDS):
        start = network.w

        def fit(batches):
            own, steps = WindowNetwork({k: v.copy() for k, v in start.items()}), 0
            squares = {k: np.full(v.shape, 1e-6, np.float32) for k, v in own.w.items()}
            for batch in batches:
                target, around = windows(batch["classes"])
                for some in masked_words(turn, len(target)):
                    for k, g in own.gradients(around[some], target[some]).items():
                        squares[k] += g * g
                        own.w[k] -= RATE * g / np.sqrt(squares[k])
                    steps += 1
            if steps:
                flat = np.concatenate([own.w[k].ravel() for k in SHAPES])
                yield pd.DataFrame({"steps": [steps], "weights": [(flat * steps).tobytes()]})

        fitted = texts.select("classes").mapInPandas(fit, "steps long, weights binary").rdd.map(
            lambda r: (r.steps, np.frombuffer(r.weights, np.float32).astype(np.float64)))
        steps, total = fitted.treeAggregate((0, 0.0), *[lambda a, b: (a[0] + b[0], a[1] + b[1])] * 2)
        if not steps:
            return network
        parts = np.split((total / steps).astype(np.float32), np.cumsum([np.prod(s) for s in SHAPES.values()])[:-1])
        network = WindowNetwork({k: part.reshape(s) for part, (k, s) in zip(parts, SHAPES.items())})
    return network


def score_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, log_likelihood (summed over all words) and its mean ``per_word`` of every document.

    Words are lower-cased and split at ASCII signs.  A text without words, or null, has likelihood 0 and no mean.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    corpus = stored(count_words(texts), "word-counts")
    ranked = most_frequent(corpus)
    sizes = np.log(class_sizes(corpus, ranked))
    read = stored(number_texts(texts, ranked), "numbered-texts")
    numbered = read.where("word is null").select("group", "place", "doc_id", "n_words", "classes")
    words = (read.where("word is not null").select(F.col("group").alias("word_group"), "word", "places")
             .join(corpus, "word").select("word_group", "places", "n"))
    network = train(numbered)

    def score(rows: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        target, around = windows(rows["classes"])
        found = np.concatenate([[0.0], *(network.log_probability(around[i:i + CHUNK], target[i:i + CHUNK])
                                         for i in range(0, len(target), CHUNK))])
        found[1:] -= sizes[target]
        found, ends = found.cumsum(), rows["n_words"].to_numpy().cumsum()
        logs = np.repeat(np.log(words["n"].to_numpy(np.float64)), [len(p) // 4 for p in words["places"]])
        own = np.bincount(np.frombuffer(b"".join(words["places"]), np.int32), logs, len(rows))
        rows["log_likelihood"] = found[ends] - found[ends - rows["n_words"]] + own[rows["place"]]
        return rows[["doc_id", "n_words", "log_likelihood"]]

    scored = numbered.groupBy("group").cogroup(words.groupBy("word_group")).applyInPandas(
        score, "doc_id long, n_words long, log_likelihood double")
    return scored.withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
