"""Language identification with error-correcting output codes.

Each language gets a codeword of bits.  One binary n-gram classifier per bit
tells the languages with a 1 from those with a 0; a text gets the language
whose codeword costs the least loss over all bits, so a few wrong bits are
outvoted.  The classifiers are naive Bayes models over hashed letter trigrams:
training is one distributed count over every labelled text, and only the counts
(languages x buckets) reach the driver.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwave.llm.text import LETTERS_ONLY

BUCKETS = 1 << 13
#: Neighbouring trigrams overlap, so a text counts as this many independent ones at most.
EVIDENCE = 32
UNKNOWN = "und"


def trigrams(text: bytes) -> np.ndarray:
    """Bucket of every letter trigram; word boundaries count as letters."""
    letters = np.frombuffer(b" %s " % b" ".join(text.translate(LETTERS_ONLY).split()), np.uint8).astype(np.uint32)
    packed = letters[:-2] | letters[1:-1] << np.uint32(8) | letters[2:] << np.uint32(16)
    return packed * np.uint32(2654435761) >> np.uint32(32 - 13)


def codewords(n: int) -> np.ndarray:
    """One row of +1 and -1 per language, one column per binary question.

    Up to six languages get every distinct split into two sides; more get
    32 random splits per doubling of their number, drawn from a fixed seed.
    """
    if n <= 6:
        splits = np.arange(1, 1 << max(n - 1, 0))
        return np.where(splits >> np.arange(n)[:, None] & 1, 1, -1)
    columns = 32 * int(np.ceil(np.log2(n)))
    order = np.argsort(np.random.default_rng(7).random((columns, n)), axis=1)
    return np.where(order.T < n // 2, 1, -1)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def predict(self, text: bytes) -> tuple[str, float, bool]:
        """Language, its probability, and whether another codeword is almost as near."""
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        grams = trigrams(text)
        share = np.bincount(grams, minlength=BUCKETS) / len(grams)
        margins = share @ self.weights * min(len(grams), EVIDENCE)
        loss = np.logaddexp(0, -self.codes * margins).mean(axis=1)
        odds = np.exp((loss.min() - loss) * 2)
        best = int(loss.argmin())
        return self.languages[best], float(odds[best] / odds.sum()), bool(np.sort(odds)[-2] > 0.9)


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Fit the bit classifiers on all rows of ``labelled`` (text, lang).

    Rows with a null text or language are left out.  Without any rows the model
    knows no language.
    """
    def count(batches):
        totals = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                totals[lang] += np.bincount(trigrams(text), minlength=BUCKETS)
        for lang, n in totals.items():
            seen = n.nonzero()[0]
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": n[seen]})

    known = labelled.select(F.col("text").cast("binary").alias("text"), "lang").dropna()
    counts = (known.mapInPandas(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), BUCKETS))
    table[np.searchsorted(languages, counts["lang"]), counts["bucket"]] = counts["n"]
    shares = (table + 0.05) / (table + 0.05).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    sides = [np.log((codes == side).T @ shares / np.maximum((codes == side).sum(axis=0), 1)[:, None]) for side in (1, -1)]
    return LanguageModel(languages, codes, (sides[0] - sides[1]).T)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text: doc_id, lang_pred, score (0 to 1), ambiguous.

    A null text, one without any letter, and every text of a model that knows no
    language get ``und`` with score 0.
    """
    def predict(batches):
        for batch in batches:
            found = [model.predict(text) if lettered and model.languages else (UNKNOWN, 0.0, False)
                     for text, lettered in zip(batch["text"], batch["lettered"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"]}).join(
                pd.DataFrame(found, columns=["lang_pred", "score", "ambiguous"], index=batch.index))

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), lettered.alias("lettered"))
    return rows.mapInPandas(predict, "doc_id long, lang_pred string, score double, ambiguous boolean")
