"""Reproducible global shuffle of rows into shards by a Feistel permutation.

Rows get global numbers 0 to n-1 in an order that depends on their keys alone.  A
keyed Feistel network permutes the numbers, and the permuted number gives shard and slot by
division.  Any row's place can so be computed from its number, and any slot's row
by running the network backwards, without a sort of the whole table by random keys.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6


def domain(n: int) -> tuple[int, int, int]:
    """Sides ``a``, ``b`` of a nearly square grid that holds n numbers, and how many it has too many.

    The longest possible cycle walk is one step per surplus number, so the side with
    the least surplus is taken among those between half the root of n and the root.
    """
    root = max(isqrt(max(n - 1, 0)) + 1, 1)
    surplus, a = min((-n % a, -a) for a in range(max(root // 2, 1), root + 1))
    return -a, max((n + surplus) // -a, 1), surplus


def feistel(number: Column, a: int, b: int, seed: int) -> Column:
    """Permute 0 to a*b-1: each round shifts one coordinate of the grid by a hash of the other."""
    cell = F.struct((F.floor(number / F.lit(b))).cast("long").alias("x"), F.pmod(number, F.lit(b)).cast("long").alias("y"))

    def turn(cell, r):
        hashed = F.xxhash64(F.lit(seed), r, F.when(r % 2 == 0, cell.y).otherwise(cell.x))
        return F.struct(
            F.when(r % 2 == 0, F.pmod(cell.x + F.pmod(hashed, F.lit(a)), F.lit(a))).otherwise(cell.x).alias("x"),
            F.when(r % 2 == 0, cell.y).otherwise(F.pmod(cell.y + F.pmod(hashed, F.lit(b)), F.lit(b))).alias("y"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), cell, turn, lambda c: c.x * F.lit(b) + c.y)


def permute(number: Column, n: int, seed: int) -> Column:
    """Permute the numbers 0 to n-1, walking on from numbers outside until one is inside."""
    a, b, surplus = domain(n)
    first = feistel(number, a, b, seed)
    if not surplus:
        return first
    return F.aggregate(F.sequence(F.lit(1), F.lit(surplus)), first,
                       lambda at, _: F.when(at < n, at).otherwise(feistel(at, a, b, seed)))


def number_rows(rows: DataFrame, key: str, name: str, n: int) -> DataFrame:
    """Add a gapless global row number from 0 that depends on the rows' keys alone.

    Rows are dealt by a hash of the key to about sqrt(n) buckets; a number is the
    count of the earlier buckets plus the rank within the bucket.  Rows that share a
    key get successive numbers in any order.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(isqrt(n) + 1))
    # This window sees one row per bucket.
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.select(bucket.alias("bucket")).groupBy("bucket").count()
               .select("bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset")))
    within = F.row_number().over(Window.partitionBy("bucket").orderBy("key")) - 1
    return (rows.select(F.struct("*").alias("row"), bucket.alias("bucket"), F.col(key).alias("key"))
            .withColumn("within", within).join(offsets, "bucket")
            .select("row", (F.col("offset") + F.col("within")).alias(name)))


def assign_shards(rows: DataFrame, key: str, shards: int = 40, seed: int = 1) -> DataFrame:
    """``row`` (all columns), ``shard`` (0 to shards-1) and ``slot`` (gapless from 0 in each shard).

    Shards differ by one row at most, whatever the keys hold, nulls included.
    """
    n = rows.count()
    place = permute(F.col("number"), n, seed)
    return (number_rows(rows, key, "number", n).select("row", place.alias("place"))
            .select("row", F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
                    F.floor(F.col("place") / shards).cast("long").alias("slot")))
