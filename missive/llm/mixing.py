"""Mix documents of many sources to target weights, in a low-discrepancy order.

The mix is a row of slots of equally many words. Van der Corput points, mapped through the
sources' cumulative shares, spread each source's slots evenly over the mix at every length. The
documents of a source follow each other in shuffled order, round after round, and the source's
n-th slot takes the n-th block of that stream. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from missive.llm.common import WORD, settle

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 1024
ORDER_PARTS = 4096
SLOT_CHUNK = 65536


def running_total(frame: DataFrame, amount: str, part: str, order: list[str], name: str) -> DataFrame:
    """Add the sum of ``amount`` over earlier rows of the same ``mix_source``.

    ``part`` cuts the order into pieces, so that a source with a third of all rows is summed by
    many tasks: only the sums of the pieces meet.
    """
    inside = Window.partitionBy("mix_source", part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    pieces = Window.partitionBy("mix_source").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = (frame.groupBy("mix_source", part).agg(F.sum(amount).alias("piece_sum"))
              .select("mix_source", part, F.coalesce(F.sum("piece_sum").over(pieces), F.lit(0)).alias("piece_start")))
    return (frame.withColumn(name, F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .join(before, ["mix_source", part])
            .withColumn(name, F.col(name) + F.col("piece_start")).drop("piece_start"))


def source_targets(sized: DataFrame) -> DataFrame:
    """One row per source: its size in words and its target.

    The weights repeat over the sources in code point order, null last. Together the targets
    equal all words; none exceeds three times its source's size, and what lies above is shared
    by weight among the others: a source's share is its weight times one common level, which is
    highest once exactly the sources that reach their limit are set aside. The sources are few,
    so one task orders them.
    """
    sources = sized.groupBy("mix_source", "source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = (sources.withColumn("weight", F.get(F.lit(list(WEIGHTS)), rank % len(WEIGHTS)))
               .withColumn("most", MOST_REPEATS * F.col("source_size"))
               .withColumn("full_at", F.col("most") / F.col("weight")))
    filling = Window.orderBy("full_at", "mix_source")
    earlier, later = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(earlier), F.lit(0)))
             / F.sum("weight").over(later))
    return (sources.withColumn("level", level)
            .withColumn("level", F.max("level").over(every))
            .withColumn("target", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")))
            .select("mix_source", "source_size", "target"))


def reversed_bits(number: Column, bits: Column) -> Column:
    """The van der Corput point of a number, times two to the power ``bits``."""
    return F.conv(F.reverse(F.lpad(F.bin(number), bits, F.lit("0"))), 2, 10).cast("long")


def schedule(targets: DataFrame) -> DataFrame:
    """(mix_source, block, turn): at which turn of the mix each source's n-th block is due."""
    every = Window.orderBy("mix_source")
    counted = (targets.withColumn("slots", F.ceil(F.round("target") / BLOCK_WORDS))
               .withColumn("first", F.sum("slots").over(every) - F.col("slots"))
               .withColumn("bits", F.length(F.bin(F.sum("slots").over(
                   every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))))
    chunks = (counted.where("slots > 0")
              .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1,
                                                F.lit(SLOT_CHUNK).cast("long"))).alias("chunk"))
              .repartition("mix_source", "chunk"))
    slots = (chunks.select("mix_source", "first", "bits", F.explode(F.sequence(
        "chunk", F.least(F.col("chunk") + SLOT_CHUNK, F.col("slots")) - 1)).alias("slot"))
        .select("mix_source", reversed_bits(F.col("first") + F.col("slot"), F.col("bits")).alias("turn"))
        .withColumn("one", F.lit(1).cast("long"))
        .withColumn("stretch", F.floor(F.col("turn") / SLOT_CHUNK)))
    return running_total(slots, "one", "stretch", ["turn"], "block").select("mix_source", "block", "turn")


def mix_pieces(documents: DataFrame) -> DataFrame:
    """The mix: one row per document and slot that takes words of it.

    Columns: row (a number for the document's row), doc_id, size, source_size, target, round (which
    repeat of the document), begin (where that starts in its source's stream), turn (when the piece
    is due), words (how many it takes). Documents that the mix leaves out have one row without words. A null text has no words; documents without a source form one of their own.
    """
    sized = settle(documents.select(
        "doc_id", "source", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("mix_source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("place", F.xxhash64("doc_id", "size")).withColumn("part", F.pmod("place", F.lit(ORDER_PARTS))))
    targets = settle(source_targets(sized))
    ordered = sized.withColumn("row", F.row_number().over(
        Window.partitionBy("mix_source", "part").orderBy("place", "doc_id", "size")))
    placed = running_total(ordered, "size", "part", ["row"], "start").join(targets, "mix_source")
    wanted = F.round("target").cast("long")
    rounds = F.ceil(wanted / F.col("source_size")) - 1
    begin = F.col("start") + F.col("round") * F.col("source_size")
    pieces = (placed.withColumn("round", F.explode_outer(F.when(
        (F.col("size") > 0) & (wanted > 0), F.sequence(F.lit(0).cast("long"), rounds))))
        .withColumn("begin", begin).withColumn("end", F.least(begin + F.col("size"), wanted))
        .withColumn("block", F.explode_outer(F.when(F.col("end") > F.col("begin"), F.sequence(
            F.floor(F.col("begin") / BLOCK_WORDS), F.floor((F.col("end") - 1) / BLOCK_WORDS)))))
        .withColumn("words", F.least("end", (F.col("block") + 1) * BLOCK_WORDS)
                    - F.greatest("begin", F.col("block") * BLOCK_WORDS)))
    return (pieces.join(schedule(targets), ["mix_source", "block"], "left")
            .select("mix_source", "part", "row", "doc_id", "size", "source_size", "target", "round", "begin", "turn",
                    F.when(F.col("turn").isNotNull(), F.col("words")).alias("words")))


def mixed_words(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, size, source_size, target (its source's) and taken, the words that
    the mix takes from it with repeats counted."""
    return (mix_pieces(documents)
            .groupBy("mix_source", "part", "row", "doc_id", "size", "source_size", "target")
            .agg(F.coalesce(F.sum("words"), F.lit(0)).alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """The documents as the mix repeats them, whole and with all their columns: each as many times
    as its words are taken, to the nearest number. At most one document per source is cut by the
    end of the mix. Documents without words stay as they are.

    The rows are sorted by the first turn of each copy, so every stretch of them is mixed to the
    targets. Documents without words, which have no turn, come first.
    """
    copies = (mix_pieces(documents).groupBy("mix_source", "part", "row", "doc_id", "size", "round")
              .agg(F.sum("words").alias("taken"), F.min(F.struct("turn", "begin")).alias("mix_turn"))
              .where((F.col("size") == 0) | (2 * F.col("taken") >= F.col("size"))))
    # Rows that share a doc_id are repeated alike.
    placed = settle(copies.groupBy(F.col("doc_id").alias("mix_doc_id"), F.coalesce("round", F.lit(0)).alias("mix_round"))
                    .agg(F.min("mix_turn").alias("mix_turn")), "copies")
    return (documents.join(placed, F.col("doc_id").eqNullSafe(F.col("mix_doc_id")))
            .orderBy("mix_turn.turn", "mix_turn.begin", F.xxhash64("doc_id")).select(*documents.columns))
