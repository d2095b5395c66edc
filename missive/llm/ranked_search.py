"""The best documents for each of a set of texts, by the terms they share.

Documents are read once to count terms; what stays of each is its length and how often it holds the
terms asked for. Every task then takes its documents in blocks. For one item, bitmaps of its terms
give each document of the block a mask: which terms it holds. Documents with the same mask share an
upper bound for their score, so masks are scored from the highest bound down, until the k-th best
score found lies above all bounds that are left. The results are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from missive.llm.common import map_rows, settle

#: Characters of item texts that one pass over the documents looks for.
ITEM_CHARS = 2_000_000
#: Documents of a block times terms of an item.
BLOCK_CELLS = 2_000_000
MASK_BITS = 62
FIRST_MASKS = 16
#: ASCII letters in lower case and digits stay, other ASCII characters part terms.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, ASCII digits and all characters beyond ASCII; A-Z in lower case."""
    return (text or "").encode("utf-8").translate(FOLD).split()


def term_counts(documents: DataFrame, wanted: list[bytes]) -> DataFrame:
    """(doc_id, length, terms, times): a document's number of terms, which of ``wanted`` it holds,
    by position in that list, and how often. Documents without terms are left out."""
    def make():
        numbers = {term: i for i, term in enumerate(wanted)}

        def work(rows: dict) -> dict:
            length, held = [], []
            for text in rows["text"]:
                words = terms(text)
                length.append(len(words))
                # Terms are counted before they become numbers, which is much faster.
                times = Counter(filter(numbers.__contains__, words))
                held.append(sorted((numbers[term], n) for term, n in times.items()))
            return {"doc_id": rows["doc_id"], "length": length, "terms": [[i for i, _ in pairs] for pairs in held],
                    "times": [[n for _, n in pairs] for pairs in held]}

        return work

    return map_rows(documents.select("doc_id", "text"), make,
                    "doc_id long, length long, terms array<int>, times array<long>").where("length > 0")


def masks(held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct columns of a bitmap (terms by documents). Returns a document of each mask
    and the mask of every document."""
    group = np.zeros(held.shape[1], np.int64)
    first = np.zeros(1, np.int64)
    for start in range(0, len(held), MASK_BITS):
        bits = np.zeros(held.shape[1], np.int64)
        for place, row in enumerate(held[start:start + MASK_BITS]):
            bits |= row.astype(np.int64) << place
        _, bits = np.unique(bits, return_inverse=True)
        _, first, group = np.unique(group * held.shape[1] + bits, return_index=True, return_inverse=True)
    return first, group


def best_of_block(times: np.ndarray, weights: np.ndarray, damping: np.ndarray, ids: np.ndarray, k: int,
                  least: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of an item's k best documents of a block, where they reach ``least``.

    ``times`` holds how often each term (row) stands in each document (column). ``damping`` grows
    with a document's length.
    """
    score = lambda often, damp: weights @ (1_000_000_000 * often // np.maximum(1000 * often + 8 * damp, 1))
    held = times > 0
    first, group = masks(held)
    # No document scores more than one as short as the shortest that holds each term most often.
    bound = score(held[:, first] * times.max(axis=1, keepdims=True), damping.min())
    order = np.argsort(-bound, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    by_place = np.argsort(place[group], kind="stable")
    ends = np.cumsum(np.bincount(place[group], minlength=len(order)))
    best_ids, best, done, step = np.empty(0, np.int64), np.empty(0, np.int64), 0, FIRST_MASKS
    while done < len(order) and bound[order[done]] >= max(least, 1):
        upto = min(done + step, len(order))
        rows = by_place[ends[done - 1] if done else 0:ends[upto - 1]]
        best_ids = np.concatenate([best_ids, ids[rows]])
        best = np.concatenate([best, score(times[:, rows], damping[rows])])
        kept = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[kept], best[kept]
        if len(best) == k:
            least = max(least, int(best[-1]))
        done, step = upto, 2 * step
    kept = best >= max(least, 1)
    return best_ids[kept], best[kept]


def search_items(counted: DataFrame, items: list[tuple[object, list[int]]], weights: np.ndarray,
                 documents: int, words: int, k: int, id_type: str) -> DataFrame:
    """Every task's k best documents for each item: item_id, doc_id, score."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {i: (np.empty(0, np.int64), np.empty(0, np.int64)) for i in range(len(items))}
        size = max(1, BLOCK_CELLS // max((len(own) for _, own in items), default=1))
        for batch in (batch.slice(at, size) for batch in batches for at in range(0, batch.num_rows, size)):
            ids, length, held, often = (batch.column(name) for name in ("doc_id", "length", "terms", "times"))
            ids = ids.to_numpy()
            damping = 10 + 90 * length.to_numpy() * documents // words
            rows = np.repeat(np.arange(len(ids)), held.value_lengths().to_numpy())
            term, often = held.flatten().to_numpy(), often.flatten().to_numpy()
            order = np.argsort(term, kind="stable")
            rows, term, often = rows[order], term[order], often[order]
            starts = np.searchsorted(term, np.arange(len(weights) + 1))
            for i, (_, own) in enumerate(items):
                times = np.zeros((len(own), len(ids)), np.int64)
                for place, t in enumerate(own):
                    at = slice(starts[t], starts[t + 1])
                    times[place, rows[at]] = often[at]
                some = np.flatnonzero(times.any(axis=0))
                if not len(some):
                    continue
                known_ids, known = best[i]
                new_ids, new = best_of_block(times[:, some], weights[own], damping[some], ids[some], k,
                                             int(known[-1]) if len(known) == k else 1)
                every_id, every = np.concatenate([known_ids, new_ids]), np.concatenate([known, new])
                kept = np.lexsort((every_id, -every))[:k]
                best[i] = every_id[kept], every[kept]
        for i, (item, _) in enumerate(items):
            found, score = best[i]
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(found), item_type), pa.array(found, pa.int64()),
                                              pa.array(score, pa.int64())], ["item_id", "doc_id", "score"])

    item_type = pa.string() if id_type == "string" else pa.int64()
    return counted.mapInArrow(search, f"item_id {id_type}, doc_id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents with the highest scores above 0 for every item, ties by doc_id.

    ``documents`` has columns doc_id and text, ``items`` item_id and text; others are ignored. A term
    weighs more the fewer documents hold it, and counts less when repeated or in long documents.
    Texts that share an item_id are one item. Items without terms have no rows. Documents without a
    doc_id count in the statistics but cannot be found; those that share one are ranked apart.

    Items are looked up together, as many as hold ``ITEM_CHARS`` characters; more take further passes
    over the documents. Returns item_id, rank (from 1), doc_id and score.
    """
    id_type = "string" if items.schema["item_id"].dataType.simpleString() == "string" else "long"
    items = settle(items.where("text is not null").groupBy(F.col("item_id").cast(id_type).alias("item_id"))
                   .agg(F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text")), "items")
    passes = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 1) // ITEM_CHARS)
    found = []
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        wanted = sorted({term for row in part for term in terms(row.text)})
        numbers = {term: i for i, term in enumerate(wanted)}
        counted = settle(term_counts(documents, wanted), "terms")
        total = counted.agg(F.count("*").alias("documents"), F.coalesce(F.sum("length"), F.lit(1)).alias("words")).first()
        holding = np.zeros(len(wanted), np.int64)
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[row.term] = row["count"]
        weights = np.array([floor(1000 * log((2 * total.documents + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
        asked = [(row.item_id, sorted({numbers[term] for term in terms(row.text)})) for row in part]
        found.append(search_items(counted.where("doc_id is not null"), [item for item in asked if item[1]], weights,
                                  total.documents, total.words, k, id_type))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
