"""How the sources of a language differ in their use of terms.

Each source of a language is a row of a sparse matrix of term counts, and so is the
language itself.  A row gives every term a smoothed share; two rows differ by the sum of the
absolute differences of their shares.  The matrix is a quadtree: a quadrant without any count
has one price for each pair of rows, the difference of their shares of an absent
term times its terms, and is not opened.  Only quadrants with counts are, for all pairs of
rows at once, down to small leaves.

The top level of the tree is dealt out to Spark: the terms of a language lie in strips of bounded
width, its sources in bands of bounded height, and each pair of bands in a strip is one group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwave.llm.groups import slices_of_text
from moodwave.llm.text import LETTERS_ONLY
from moodwave.session import stored

#: Shares count in these parts, after this many occurrences were added to every term.
PARTS, PRIOR = 1_000_000_000, 5
#: Terms of a strip and sources of a band.
STRIP, BAND = 4096, 256
#: Quadrants of at most this many sources and terms are leaves.
LEAF_ROWS, LEAF_TERMS = 16, 64
#: Text whose terms are counted at a time.
COUNTED_BYTES = 32 << 20


def letters(texts: pa.Array) -> pa.Array:
    """The texts with A to Z in lower case and a space for all other ASCII but letters."""
    empty, offsets, data = texts.buffers()
    return pa.Array.from_buffers(texts.type, len(texts), [empty, offsets, pa.py_buffer((data or b"").to_pybytes().translate(LETTERS_ONLY))],
                                 offset=texts.offset)


def counted(batch: pa.RecordBatch) -> pa.RecordBatch:
    """lang, source, term, its occurrences ``n`` in those documents and how many ``docs`` hold it."""
    words = pc.ascii_split_whitespace(letters(batch["text"]))
    terms = words.flatten().dictionary_encode()
    width = len(terms.dictionary) + 1
    pairs = pa.table([batch["lang"], batch["source"]], ["lang", "source"]).to_pandas()
    pairs, groups = pairs.groupby(["lang", "source"], sort=False).ngroup().to_numpy(), pairs.drop_duplicates()
    doc = np.repeat(np.arange(len(batch)), np.diff(words.offsets.to_numpy()))
    cells, n = np.unique(doc * width + terms.indices.to_numpy(), return_counts=True)
    cells, cell = np.unique(pairs[cells // width] * width + cells % width, return_inverse=True)
    n, docs = np.bincount(cell, n, len(cells)).astype(np.int64), np.bincount(cell, minlength=len(cells))
    # One row without a term for each group.
    cells = np.concatenate([cells, np.arange(len(groups)) * width + width - 1])
    n, docs = (np.concatenate([x, np.zeros(len(groups), np.int64)]) for x in (n, docs))
    term = pa.concat_arrays([terms.dictionary, pa.nulls(1, pa.string())]).take(pa.array(cells % width))
    group = cells // width
    return pa.RecordBatch.from_arrays([pa.array(groups[c].to_numpy()[group], pa.string()) for c in ("lang", "source")] + [term, pa.array(n), pa.array(docs)],
                                      ["lang", "source", "term", "n", "docs"]).filter(pc.fill_null(pc.not_equal(term, ""), True))


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, ``n`` occurrences and ``docs`` that hold it, to be summed; rows without a term name the groups.

    Terms are runs of letters: A to Z, which are lower-cased, a to z, and all characters outside ASCII.
    """
    def run(batches):
        for batch in batches:
            yield from map(counted, slices_of_text(batch, COUNTED_BYTES))

    return docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text"))).mapInArrow(
        run, "lang string, source string, term string, n long, docs long")


def share(count: Column, size: Column, terms: Column) -> Column:
    """1 + the exact whole part of PARTS * (count + PRIOR) / (size + PRIOR * terms)."""
    whole = lambda x: x.cast("decimal(19,0)")
    return 1 + F.call_function("div", whole(count + PRIOR) * F.lit(PARTS).cast("decimal(10,0)"), whole(size + PRIOR * terms))


def pair_sums(shares: np.ndarray, absent: np.ndarray, held: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The summed differences between the rows ``first`` and the rows ``second`` of a matrix of shares.

    ``held`` says which cells have a count; the others have their row's share of an ``absent`` term.
    """
    sums = np.zeros((len(shares), len(shares)), np.int64)
    halves = lambda x, leaf: [x] if len(x) <= leaf else [x[:len(x) // 2], x[len(x) // 2:]]
    quadrants = [(first, second, np.arange(shares.shape[1]))]
    while quadrants:
        a, b, terms = quadrants.pop()
        if not (held[np.ix_(a, terms)].any() or held[np.ix_(b, terms)].any()):
            sums[np.ix_(a, b)] += len(terms) * np.abs(absent[a][:, None] - absent[b])
        elif len(a) <= LEAF_ROWS and len(b) <= LEAF_ROWS and len(terms) <= LEAF_TERMS:
            sums[np.ix_(a, b)] += np.abs(shares[np.ix_(a, terms)][:, None] - shares[np.ix_(b, terms)]).sum(axis=2)
        else:
            quadrants += [(x, y, t) for x in halves(a, LEAF_ROWS) for y in halves(b, LEAF_ROWS) for t in halves(terms, LEAF_TERMS)]
    return sums[np.ix_(first, second)]


def compare_bands(cells: pd.DataFrame) -> pd.DataFrame:
    """Summed differences of all pairs of a source of one band and one of another, or of the same, in one strip.

    ``cells`` has lang, source, band, term, the share ``p``, the strip, ``a`` and ``b``, the two bands, and the number of
    the language's ``terms``.  A row without a term has a source's share of absent terms.
    """
    rows = cells[cells["term"].isna()].sort_values("source")
    cells = cells[cells["term"].notna()]
    # Terms with the same sources lie side by side, so that empty quadrants are large.
    row = pd.Index(rows["source"]).get_indexer(cells["source"])
    term, names = pd.factorize(cells["term"])
    held = np.zeros((len(rows), len(names)), bool)
    held[row, term] = True
    order = np.lexsort(held) if len(names) else np.arange(0)
    absent = rows["p"].to_numpy()
    shares = np.repeat(absent[:, None], len(names), axis=1)
    shares[row, term] = cells["p"]
    bands = rows["band"].to_numpy()
    a, b = rows["a"].iloc[0], rows["b"].iloc[0]
    first, second = np.nonzero(bands == a)[0], np.nonzero(bands == b)[0]
    value = pair_sums(shares[:, order], absent, held[:, order], first, second)
    # Terms that only other bands have are one more empty quadrant.  The first strip prices all terms as absent, and
    # every strip takes back the price of those it compared.
    value += (rows["terms"].iloc[0] * (rows["strip"].iloc[0] == 0) - len(names)) * np.abs(absent[first][:, None] - absent[second])
    value = value.ravel()
    source = rows["source"].to_numpy()
    one, other = np.repeat(source[first], len(second)), np.tile(source[second], len(first))
    if a != b:  # both directions
        one, other, value = np.append(one, other), np.append(other, one), np.append(value, value)
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "source": one, "item": other, "value": value})


def priced_cells(docs: DataFrame, least_docs: int) -> tuple[DataFrame, DataFrame]:
    """All sources and all counts of kept terms, both with the exact shares of their source.

    Sources (lang, source) have the share ``p`` of an absent term and the number of terms and sources of their language;
    cells also have term, its share ``p`` there and its share ``q`` in the language.
    """
    counts = stored(term_counts(docs), "term-counts")
    used = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    kept = used.where(F.col("docs") >= least_docs).drop("docs")
    cells = stored(counts.join(kept, ["lang", "term"]).groupBy("lang", "source", "term", "lang_n").agg(F.sum("n").alias("n")), "kept-terms")
    sizes = cells.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = counts.where("term is null").select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").fillna(0, "size")
    terms = cells.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("terms"))
    langs = groups.groupBy("lang").agg(F.sum("size").alias("lang_size"), F.count("*").alias("sources")).join(terms, "lang", "left").fillna(0, "terms")
    groups = stored(groups.join(langs, "lang"), "source-sizes")
    priced = cells.join(groups, ["lang", "source"]).withColumns({
        "p": share(F.col("n"), F.col("size"), F.col("terms")), "q": share(F.col("lang_n"), F.col("lang_size"), F.col("terms"))})
    return groups.withColumn("p", F.when(F.col("terms") > 0, share(F.lit(0), F.col("size"), F.greatest("terms", F.lit(1)))).otherwise(0)), priced


def source_pairs(groups: DataFrame, cells: DataFrame) -> DataFrame:
    """lang, source, ``item`` (another source of the language) and their summed differences ``value``."""
    parts = lambda n, most: F.greatest(F.ceil(F.col(n) / most), F.lit(1))
    bands = parts("sources", BAND)
    band = F.pmod(F.xxhash64("source"), bands)

    def dealt(rows, strip, term):
        """Copy the rows of a band to all pairs of bands that it is in."""
        rows = rows.select("lang", "source", "terms", term.alias("term"), "p", band.alias("band"), strip.alias("strip"), bands.alias("bands"))
        rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("bands") - 1))).drop("bands")
        return rows.withColumns({"a": F.least("band", "other"), "b": F.greatest("band", "other")}).drop("other")

    strips = parts("terms", STRIP)
    heads = dealt(groups, F.explode(F.sequence(F.lit(0), strips - 1)), F.lit(None).cast("string"))
    matrix = heads.unionByName(dealt(cells, F.pmod(F.xxhash64("term"), strips), F.col("term")))
    sums = matrix.groupBy("lang", "strip", "a", "b").applyInPandas(compare_bands, "lang string, source string, item string, value long")
    return sums.where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = 30, most_terms: int = 50) -> DataFrame:
    """How far each source is from the others of its language, and the terms that it uses more than the language.

    Returns lang, source, part, item, value and rank.  In part ``pair`` the items are the other sources, in part ``term``
    the first ``most_terms`` terms; the greatest value has rank 1, and ties go in the order of the items.  Terms count that at
    least ``least_docs`` documents of the language hold.  ``docs`` has text, lang and source, and a null counts as
    empty; other columns are ignored.
    """
    groups, cells = priced_cells(docs, least_docs)
    pairs = source_pairs(groups, cells).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = cells.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                        (F.col("p") - F.col("q")).alias("value"))
    return pairs.withColumn("rank", ranked).unionByName(terms.withColumn("rank", ranked).where(F.col("rank") <= most_terms))
