"""Mixing sources to target weights by Pareto order sampling.

Each source is to give a target number of words, at most twice what it has.  A
target above the source's size allocates whole copies that every document is
certain of; the rest is a sample of fixed size.  A document's chance to be in it grows with its length, as usual
where sizes are to add up to a target: documents of twice the length are twice as likely, and those too long to be left to
chance are certain.  Each of the others draws random odds, divides them by the odds of its inclusion, and the documents of least
rank are taken until the words that are left to take are reached.

Lengths count by their number of binary digits, so a source has a few dozen different chances at most.  The rank
of the last document taken is found from sums over fine ranges of the rank, and only the
documents of one range per source are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwave.llm.text import word_count
from moodwave.session import stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
LIMIT = 2
#: Ranges of ranks per source; each is sorted by itself.
RANGES = 4096


def source_targets(totals: DataFrame, weights=WEIGHTS, share: float = SHARE, limit: int = LIMIT) -> DataFrame:
    """Words to take per source: ``totals`` (source, source_size) with ``target``.

    Sources in code point order, null last, weigh ``weights`` in turn and split ``share``
    of all words.  No target exceeds ``limit`` times the source's size; what
    that leaves over goes to the others by weight.  With the sources in the order
    in which they reach their limit, the common level of the others is the largest
    of the levels that follow from filling up the first few.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    rows = totals.withColumns({"weight": weight, "most": F.lit(float(limit)) * F.col("source_size")})
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    from_here = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.lit(float(share)) * F.sum("source_size").over(everything) - before) / from_here
    return (rows.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target")))


def random_draw(key: Column, seed: int) -> Column:
    """A number between 0 and 1 that depends on the key and the seed alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11).cast("double") + 0.5) / float(1 << 53)


def pareto_rank(draw: Column, probability: Column) -> Column:
    """The random odds of a document divided by the odds of its inclusion."""
    return F.when(probability > 0, draw / (1 - draw) / (probability / (1 - probability)))


def length_class(size: Column) -> Column:
    """The number of binary digits of a size."""
    return F.length(F.bin(size))


def inclusion_rules(sized: DataFrame, **targets) -> DataFrame:
    """Per source and length class: the ``certain`` copies, the ``probability`` of one more, and the words that are ``left`` to chance.

    Chances are in proportion to the length and add up to the words to sample.  Where that would make the longest classes more
    than certain, they are certain, and the others share what these leave.  The common factor is the largest of
    those that follow from making the longest few classes certain.
    """
    classes = stored(sized.groupBy("source", length_class(F.col("size")).alias("digits")).agg(F.sum("size").alias("words")), "length-classes")
    rules = source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")), **targets)
    filled = F.col("source_size") > 0
    rules = rules.withColumn("certain", F.when(filled, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    rules = rules.withColumn("rest", F.col("target") - F.col("certain") * F.col("source_size"))
    rows = classes.alias("c").join(rules.alias("r"), F.col("c.source").eqNullSafe(F.col("r.source"))).drop(F.col("c.source"))
    source, length = Window.partitionBy("source"), F.pow(F.lit(2.0), "digits")
    upto = source.orderBy("digits")
    longer = F.col("source_size") - F.sum("words").over(upto)
    factor = F.try_divide(F.col("rest") - longer, F.sum(F.col("words") * length).over(upto))
    rows = rows.withColumn("factor", factor).withColumn("chance", F.coalesce(F.max("factor").over(source), F.lit(0.0)) * length)
    sure = F.col("chance") >= 1
    return rows.select(
        "source", "digits", "source_size", "target", (F.col("certain") + sure.cast("int")).alias("certain"),
        F.when(sure | (F.col("chance") <= 0), 0.0).otherwise(F.col("chance")).alias("probability"),
        (F.col("rest") - F.sum(F.when(sure, F.col("words")).otherwise(0)).over(source)).alias("left"))


def mixing_rules(sized: DataFrame, seed: int = 1, **targets) -> DataFrame:
    """The inclusion rules with the ``last`` (rank, doc_id) of the source that gets one more copy.

    ``sized`` has doc_id, source and size.
    """
    rules = stored(inclusion_rules(sized, **targets), "inclusion-rules")
    rank = pareto_rank(random_draw(F.col("doc_id"), seed), F.col("probability"))
    ranked = (sized.alias("d").join(rules.where("probability > 0").alias("r"), F.col("d.source").eqNullSafe(F.col("r.source"))
                                    & (length_class(F.col("d.size")) == F.col("digits")))
              .select("d.source", "doc_id", "size", "left", rank.alias("rank")))
    # Ranks go from 0 to infinity, and the last one taken is near 1.
    ranked = ranked.withColumn("range", F.floor(F.col("rank") / (1 + F.col("rank")) * RANGES))
    sums = stored(ranked.groupBy("source", "range").agg(F.sum("size").alias("words"), F.first("left").alias("left")), "rank-ranges")
    before = F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")
    edge = sums.withColumn("before", before).where("before < left and before + words >= left").select("source", "range", "before")
    at_edge = (ranked.alias("d").join(edge.alias("e"), F.col("d.source").eqNullSafe(F.col("e.source")) & (F.col("d.range") == F.col("e.range")))
               .select("d.source", "doc_id", "size", "before", "left", "rank"))
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank", "doc_id"))
    taken = F.when(reached - F.col("size") / 2 <= F.col("left"), F.struct("rank", "doc_id"))
    # Where even the first document of the range is too much, the sample ends just before it.
    none = F.struct(F.min("rank").alias("rank"), F.lit(None).cast("long").alias("doc_id"))
    last = at_edge.withColumn("taken", taken).groupBy("source").agg(F.coalesce(F.max("taken"), none).alias("last"))
    return (rules.alias("r").join(last.alias("l"), F.col("r.source").eqNullSafe(F.col("l.source")), "left")
            .select("r.source", "digits", "source_size", "target", "certain", "probability", "last"))


def mix_sources(docs: DataFrame, seed: int = 1, **targets) -> DataFrame:
    """``row`` (all columns of the document), size, source_size, target and ``copies`` of each document.

    Documents with a null text have size 0.  Rows that share a doc_id and a size are
    taken together.  The same rows and seed give the same mix.
    """
    size = word_count(F.col("text")).alias("size")
    sized = stored(docs.select("doc_id", "source", size), "document-sizes")
    rules = stored(mixing_rules(sized, seed, **targets), "mixing-rules")
    rank = pareto_rank(random_draw(F.col("row.doc_id"), seed), F.col("probability"))
    sampled = F.struct(rank.alias("rank"), F.col("row.doc_id").alias("doc_id")) <= F.col("last")
    return (docs.select(F.struct("*").alias("row"), size)
            .join(rules, F.col("row.source").eqNullSafe(F.col("source")) & (length_class(F.col("size")) == F.col("digits")))
            .select("row", "size", "source_size", "target",
                    (F.col("certain") + F.when((F.col("probability") > 0) & sampled, 1).otherwise(0)).cast("int").alias("copies")))
