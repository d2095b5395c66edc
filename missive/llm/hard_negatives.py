"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Anchors are compared with all rows, block by block. Whole-number components make it possible to score
several rows with one multiplication: the components of neighbouring rows are made non-negative by a
bias and packed into separate fields of one wide integer. An anchor's products with the packed
components add up within the fields, from which the exact inner products are read off.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from missive.llm.common import settle

ROW_BLOCK = 65_536
LEAST_BLOCK = 2_048
ANCHOR_BLOCK = 16_384
SCORES_AT_ONCE = 2_000_000
#: Integers up to 2 ** 53 are exact in a double, whose products numpy computes fastest.
WIDE_BITS = 53


def whole_components(vector: Column, scale: int = 256) -> Column:
    """Whole numbers for a vector's entries; null where the vector or an entry is null or not finite."""
    values = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(values, lambda x: F.floor(scale * x).cast("long")))


def stack(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as the rows of one table; shorter ones end in zeros."""
    table = np.zeros((len(vectors), width), np.int64)
    for row, vector in enumerate(vectors):
        table[row, :len(vector)] = vector
    return table


class Packed:
    """Rows whose inner products with other vectors are computed several at a time.

    ``largest`` is at least the absolute value of every component on either side.
    """

    def __init__(self, rows: np.ndarray, largest: int):
        self.rows, self.bias = rows, largest
        # With the bias, components lie between 0 and twice the bias.
        self.bits = max((rows.shape[1] * (2 * largest) ** 2).bit_length(), 1)
        self.fields = WIDE_BITS // self.bits
        if self.fields:
            biased = np.zeros((-(-len(rows) // self.fields) * self.fields, rows.shape[1]), np.int64)
            biased[:len(rows)] = rows + self.bias
            # Row i of every stretch goes to field 0, of the next stretch to field 1, and so on.
            stretches = biased.reshape(self.fields, -1, rows.shape[1])
            packed = reduce(np.bitwise_or, (part << field * self.bits for field, part in enumerate(stretches)))
            self.packed = packed.T.astype(np.float64)
            self.sums = rows.sum(axis=1)

    def products(self, vectors: np.ndarray) -> np.ndarray:
        """Exact inner products of every vector with every row."""
        if not self.fields:
            return vectors @ self.rows.T
        wide = ((vectors + self.bias).astype(np.float64) @ self.packed).astype(np.int64)
        mask = (1 << self.bits) - 1
        sums = np.concatenate([wide >> field * self.bits & mask for field in range(self.fields)], axis=1)
        # (a + bias)(b + bias) = ab + bias * (a + b + bias), summed over the components.
        extra = self.bias * (vectors.sum(axis=1)[:, None] + self.sums + self.bias * vectors.shape[1])
        return sums[:, :len(self.rows)] - extra


def first_by_score(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each group's k highest scores, ties by id."""
    order = np.lexsort((ids, -scores, groups))
    ordered = groups[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def positives_in_block(anchors: pd.DataFrame, rows: pd.DataFrame, width: int, largest: int, k: int) -> pd.DataFrame:
    """The k best other rows of each anchor's own label within a block."""
    out = [pd.DataFrame({"anchor_id": [], "other_id": [], "score": []}, dtype="int64")]
    for label, own in anchors.groupby("label"):
        same = rows[rows["label"] == label]
        if same.empty:
            continue
        ids, packed = same["id"].to_numpy(), Packed(stack(same["vector"], width), largest)
        own_ids, vectors = own["id"].to_numpy(), stack(own["vector"], width)
        step = max(1, SCORES_AT_ONCE // len(ids))
        for at in range(0, len(own), step):
            asked = own_ids[at:at + step]
            scores = packed.products(vectors[at:at + step])
            scores[asked[:, None] == ids] = np.iinfo(np.int64).min
            kth = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(asked), np.iinfo(np.int64).min)
            row, column = np.nonzero((scores >= kth[:, None]) & (asked[:, None] != ids))
            best = first_by_score(row, scores[row, column], ids[column], k)
            row, column = row[best], column[best]
            out.append(pd.DataFrame({"anchor_id": asked[row], "other_id": ids[column], "score": scores[row, column]}))
    return pd.concat(out)


def negatives_in_block(anchors: pd.DataFrame, rows: pd.DataFrame, width: int, largest: int, k: int,
                       percent: tuple[int, int]) -> pd.DataFrame:
    """For each positive of each anchor, the k best rows of other labels within its range of scores."""
    out = [pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": [], "other_id": [], "score": []},
                        dtype="int64")]
    ids, labels, packed = rows["id"].to_numpy(), rows["label"].to_numpy(), Packed(stack(rows["vector"], width), largest)
    step = max(1, SCORES_AT_ONCE // len(ids))
    for at in range(0, len(anchors), step):
        part = anchors.iloc[at:at + step]
        positives = part["positives"]
        count = positives.map(len).to_numpy()
        # One row for every positive; Python's integers do not overflow on large scores.
        of_anchor = np.repeat(np.arange(len(part)), count)
        positive_ids = np.array([p["other_id"] for own in positives for p in own], np.int64)
        positive_scores = np.array([p["score"] for own in positives for p in own], np.int64)
        low = np.array([-(-percent[0] * int(s) // 100) for s in positive_scores], np.int64)
        high = np.array([percent[1] * int(s) // 100 for s in positive_scores], np.int64)
        begins = np.cumsum(count) - count
        scores = packed.products(stack(part["vector"], width))
        row, column = np.nonzero((scores >= np.minimum.reduceat(low, begins)[:, None])
                                 & (scores <= np.maximum.reduceat(high, begins)[:, None])
                                 & (part["label"].to_numpy()[:, None] != labels))
        score = scores[row, column]
        for nth in range(count.max()):
            place = begins[row] + nth
            inside = nth < count[row]
            place = np.where(inside, place, 0)
            inside &= (low[place] <= score) & (score <= high[place])
            place, found, other = place[inside], score[inside], ids[column[inside]]
            best = first_by_score(place, found, other, k)
            place = place[best]
            out.append(pd.DataFrame({"anchor_id": part["id"].to_numpy()[of_anchor[place]],
                                     "positive_id": positive_ids[place], "positive_score": positive_scores[place],
                                     "other_id": other[best], "score": found[best]}))
    return pd.concat(out)


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                        percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    Both frames have columns id (long), label and vector (array of whole numbers); ``anchors`` are among
    the rows. An anchor's positives are its ``positives`` best other rows of the same label by inner
    product, ties by id. Negatives are the best rows of other labels whose score lies within ``percent`` of
    the positive's. Fewer are returned where there are fewer.

    Rows without an id, a label or a vector take no part. Rows that share an id count once, as the
    one with the least label and vector. Short vectors count as ending in zeros. Scores must fit 64 bits.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    def usable(frame: DataFrame, name: str) -> DataFrame:
        return settle(frame.where("id is not null and label is not null and vector is not null")
                      .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), name)

    rows = usable(rows, "rows")
    anchors = usable(anchors, "anchors")
    shape = rows.unionByName(anchors).agg(
        F.max(F.size("vector")), F.max(F.greatest(F.lit(0), F.abs(F.array_max("vector")), F.abs(F.array_min("vector"))))).first()
    width, largest = shape[0] or 0, shape[1] or 0
    count, wide_parts = rows.count(), -(-anchors.count() // ANCHOR_BLOCK) or 1
    blocks = max(-(-count // ROW_BLOCK), min(rows.sparkSession.sparkContext.defaultParallelism, count // LEAST_BLOCK), 1)
    every = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    spread = lambda number: F.pmod(F.xxhash64("id"), F.lit(number)).cast("int")
    right = rows.withColumn("block", spread(blocks)).withColumn("part", every(wide_parts)).groupBy("part", "block")

    def compare(asked: DataFrame, work, schema: str) -> DataFrame:
        def run(left: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
            return work(left, found) if len(left) and len(found) else pd.DataFrame()

        left = asked.withColumn("part", spread(wide_parts)).withColumn("block", every(blocks))
        return left.groupBy("part", "block").cogroup(right).applyInPandas(run, schema)

    def best(frame: DataFrame, keys: list[str], k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id")
        return frame.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    alike = best(compare(anchors, lambda left, found: positives_in_block(left, found, width, largest, positives),
                         "anchor_id long, other_id long, score long"), ["anchor_id"], positives)
    chosen = alike.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("other_id", "score"))).alias("positives"))
    unlike = compare(settle(anchors.join(chosen, "id"), "positives"),
                     lambda left, found: negatives_in_block(left, found, width, largest, negatives, percent),
                     "anchor_id long, positive_id long, positive_score long, other_id long, score long")
    return best(unlike, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
