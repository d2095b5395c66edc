"""Groups of documents that share nearly all of their word n-grams.

A set-similarity join over distinct n-grams: documents with equal sets are one item; the others
meet in the rarest n-grams of their prefixes, pass length, positional and suffix filters, and are
verified once per pair. Groups are the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from missive.llm.common import map_rows, release, settle
from missive.llm.set_join import matching, meeting_rows, pairs_with_first, room, within_suffixes
from missive.operators.graph import connected_components

#: Enough ranges to tell unrelated sets of tens of thousands of n-grams apart without fetching them.
PARTS = 256
MOST_COUNTED = 32_767
FREQUENT = 65_536
COUNTED_DOCUMENTS = 4096
#: Odd 64-bit multipliers that keep the words of an n-gram in order.
MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def ngrams(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams, A-Z in lower case. A text with
    fewer words has its whole sequence as the only one."""
    words = (text or "").encode("utf-8").lower().split()
    if len(words) < length:
        return np.array([xxh3_64_intdigest(b" ".join(words))] if words else [], dtype=np.uint64).view(np.int64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(words) - length + 1
    mixed = np.zeros(count, np.uint64)
    for i in range(length):
        mixed += hashes[i:i + count] * np.uint64(MIX[i])
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed.view(np.int64))


def set_hash(found: np.ndarray) -> int | None:
    """A 64-bit hash of a set of n-grams; an empty set has none."""
    return int(np.uint64(xxh3_64_intdigest(found.tobytes())).view(np.int64)) if len(found) else None


def frequent_ngrams(documents: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams, sorted, and how often each was counted.

    All documents are read; n-grams that occur once among some thousand neighbours are left out of
    the count. The table orders the elements and has a fixed size; any order gives the same links.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeated() -> pa.RecordBatch:
            values, times = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_pydict({"ngram": values[times > 2], "times": times[times > 2]})

        held: list[np.ndarray] = []
        for batch in batches:
            for text in batch.column(0):
                held.append(ngrams(text.as_py(), length))
                if len(held) == COUNTED_DOCUMENTS:
                    yield repeated()
                    held.clear()
        if held:
            yield repeated()

    top = (documents.select("text").mapInArrow(count, "ngram long, times long")
           .groupBy("ngram").agg(F.sum("times").alias("times"))
           .orderBy(F.desc("times"), "ngram").limit(FREQUENT).toPandas().sort_values("ngram"))
    return top["ngram"].to_numpy(np.int64), top["times"].to_numpy(np.int64)


def describe(documents: DataFrame, length: int, percent: int) -> DataFrame:
    """Per document: size of its set, a 64-bit hash of the set as ``item``, ``parts`` and the
    elements of the ``prefix``, rare ones first."""
    frequent, times = frequent_ngrams(documents, length)

    def make():
        def work(rows: dict) -> dict:
            out = {name: [] for name in ("size", "item", "parts", "prefix")}
            for text in rows["text"]:
                found = ngrams(text, length)
                at = np.minimum(np.searchsorted(frequent, found), max(len(frequent) - 1, 0))
                often = np.where(frequent[at] == found, times[at], 0) if len(frequent) else np.zeros(len(found))
                kept = len(found) - -(-percent * len(found) // 100) + 1 if len(found) else 0
                out["size"].append(len(found))
                out["item"].append(set_hash(found))
                out["parts"].append(np.minimum(np.bincount(found % PARTS, minlength=PARTS), MOST_COUNTED).tolist())
                out["prefix"].append(found[np.lexsort((found, often))[:kept]].tolist())
            return {"doc_id": rows["doc_id"]} | out

        return work

    return settle(map_rows(documents.select("doc_id", "text"), make,
                           "doc_id long, size long, item long, parts array<short>, prefix array<long>"), "ngrams")


def components(links: DataFrame) -> DataFrame:
    """(item, label) of every linked item."""
    ends = F.explode(F.array("item", "other")).alias("node")
    edges = links.select(ends, F.col("other").alias("key")).distinct()
    return connected_components(edges.select("node").distinct(), edges).withColumnRenamed("node", "item")


def group_near_copies(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose n-gram sets have a Jaccard similarity of at least ``percent``.

    Returns doc_id, n_shingles (the set's size) and component_id, the least doc_id that can be
    reached by links, for every row. Texts without words are linked with nothing. Sets and n-grams
    are told apart by 64-bit hashes. Other columns are ignored.
    """
    spark = documents.sparkSession
    described = describe(documents, length, percent)
    # Documents with equal sets have equal prefixes, so only one of them meets others.
    first = settle(described.where("size > 0").groupBy("item").agg(
        F.min("doc_id").alias("first_id"), *[F.first(c).alias(c) for c in ("size", "parts", "prefix")]), "sets")
    rows = meeting_rows(first.select("item", "size", "prefix"))

    def read_sets(batch: dict) -> dict:
        # Another text may have the same doc_id.
        sets = [(item, found.tolist()) for item, text in zip(batch["item"], batch["text"])
                if set_hash(found := ngrams(text, length)) == item]
        return {"item": [item for item, _ in sets], "elements": [elements for _, elements in sets]}

    def verified(pairs: DataFrame) -> DataFrame:
        # Written tables have exact sizes, by which Spark decides whether to send them to every task.
        met = settle(pairs, "met")
        pairs = settle(within_suffixes(met, first.select("item", "size", "parts"), percent), "pairs")
        items = pairs.select(F.explode(F.array("item", "other")).alias("item")).distinct()
        wanted = settle(first.join(items, "item").select("item", F.col("first_id").alias("doc_id")), "wanted")
        texts = documents.select("doc_id", "text").join(wanted, "doc_id").select("item", "text")
        sets = settle(map_rows(texts, lambda: read_sets, "item long, elements array<long>"), "elements")
        links = settle(matching(pairs, sets, percent), "links")
        release(spark, met, pairs, wanted, sets)
        return links

    links = verified(pairs_with_first(rows, percent))
    # Two rows that share an element have been compared. Of more, only those outside the component of the
    # first still have to be, with all but the first.
    label = F.coalesce("label", "item")
    labelled = settle(rows.where("sharing > 2").join(components(links), "item", "left").select(
        "element", "position", "item", "size", label.alias("label"),
        F.when(F.col("item") == F.col("first.item"), label).alias("first_label")), "labelled")
    group = Window.partitionBy("element")
    open_rows = labelled.withColumns({"main": F.max("first_label").over(group), "low": F.min("label").over(group),
                                      "high": F.max("label").over(group)}).where("low < high")
    rest = (open_rows.where("label != main").alias("a")
            .join(open_rows.where("first_label is null").alias("b"), "element")
            .where((F.col("a.label") != F.col("b.label"))
                   & ((F.col("b.label") == F.col("b.main")) | (F.col("a.item") < F.col("b.item")))
                   & room(percent))
            .select(F.col("a.item").alias("item"), F.col("b.item").alias("other")).distinct())
    more = verified(rest)
    release(spark, rows, labelled)
    every = links.unionByName(more)
    groups = (first.join(components(every), "item", "left").withColumn("label", F.coalesce("label", "item")))
    least = groups.groupBy("label").agg(F.min("first_id").alias("component_id"))
    classes = groups.join(least, "label").select("item", "component_id")
    return (described.select("doc_id", "size", "item").join(classes, "item", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))
