"""Pairs of similar sets by prefix filtering, in DataFrame functions.

Sets are ordered by one global order, rare elements first. Two sets whose Jaccard similarity
reaches a bound share an element of their prefixes, so only sets that meet in a prefix element
are compared, and only if their sizes and the element's positions leave room for the overlap.

Groups of sets that share an element can be large. They are not paired off: all members are first
compared with one of them, and only what that leaves open is compared further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from missive.llm.common import settle


def needed_overlap(overlap: Column, size: Column, other: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (size + other - overlap)


def room(percent: int) -> Column:
    """Whether rows ``a`` and ``b`` that meet in an element can reach the bound: length filter and
    positional filter."""
    size, other = F.col("a.size"), F.col("b.size")
    ahead = F.least(size - F.col("a.position"), other - F.col("b.position"))
    return ((100 * F.least(size, other) >= percent * F.greatest(size, other))
            & needed_overlap(ahead, size, other, percent))


def within_suffixes(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Suffix filter: the pairs whose sets (item, size, parts) can reach the bound by their ``parts``, which
    count a set's elements by range of values. The counts' distance is a lower bound for the sets'
    difference."""
    apart = F.aggregate(F.zip_with("parts", "other_parts", lambda x, y: F.abs(x.cast("int") - y)),
                        F.lit(0), lambda total, x: total + x)
    overlap = (F.col("size") + F.col("other_size") - apart) / 2
    return (pairs.join(sets, "item").join(sets.toDF("other", "other_size", "other_parts"), "other")
            .where(needed_overlap(overlap, F.col("size"), F.col("other_size"), percent)).select("item", "other"))


def meeting_rows(items: DataFrame) -> DataFrame:
    """Rows (element, position, item, size, sharing, first) of the prefix elements that at least two items have.
    ``sharing`` counts the element's rows; ``first`` is the first of them by position, size and item.

    ``items`` has one row per item, with columns item, size and prefix (array). So one shuffle finds the
    shared elements, brings their rows together and tells the first.
    """
    every = Window.partitionBy("element")
    rows = items.select("item", "size", F.posexplode("prefix").alias("position", "element"))
    shared = rows.withColumn("sharing", F.count(F.lit(1)).over(every)).where("sharing > 1")
    return settle(shared.withColumn("first", F.min(F.struct("position", "size", "item")).over(every)), "meeting")


def meeting_items(items: DataFrame) -> DataFrame:
    """Rows (element, position, item, size, place) of the prefix elements that at least two items have.

    ``items`` has one row per item, with columns item, size, place and prefix (array). So one shuffle finds
    the shared elements and brings their rows together.
    """
    every = Window.partitionBy("element")
    return settle(items.select("item", "size", "place", F.posexplode("prefix").alias("position", "element"))
                  .withColumn("sharing", F.count(F.lit(1)).over(every)).where("sharing > 1").drop("sharing"), "meeting")


def with_first(rows: DataFrame, first_by: list[str]) -> DataFrame:
    """Add ``first``, the first row of the same element."""
    others = [c for c in rows.columns if c not in ("element", *first_by)]
    return rows.join(rows.groupBy("element").agg(F.min(F.struct(*first_by, *others)).alias("first")), "element")


def pairs_with_first(rows: DataFrame, percent: int) -> DataFrame:
    """Compare every row with the ``first`` of its element: distinct (item, other)."""
    return (rows.select(F.struct("item", "size", "position").alias("a"), F.col("first").alias("b"))
            .where((F.col("a.item") != F.col("b.item")) & room(percent))
            .select(F.col("a.item").alias("item"), F.col("b.item").alias("other")).distinct())


def matching(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets (item, elements) really reach the bound."""
    other = sets.select(F.col("item").alias("other"), F.col("elements").alias("other_elements"))
    size, other_size = F.size("elements"), F.size("other_elements")
    return (pairs.join(sets.select("item", "elements"), "item").join(other, "other")
            .where(needed_overlap(F.size(F.array_intersect("elements", "other_elements")),
                                  size, other_size, percent))
            .select("item", "other").distinct())
