"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments and indexed by each of them. A search looks up the segments of the
query, then those one bit away, then two, and so on. After radius r in every one of m segments, all
codes within distance m * (r + 1) - 1 have been seen, so a query stops once its k-th best verified
distance lies within that: the result is exact.

The codes are searched in blocks: every task holds one block of codes and one block of queries.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from missive.llm.common import settle

SEGMENTS, SEGMENT_BITS = 4, 16
CODE_BLOCK = 50_000
QUERY_BLOCK = 10_000
HITS_AT_ONCE = 2_000_000


def sign_code(vector: Column) -> Column:
    """64 bits: which entries are positive; missing entries count as zero. A vector of more than 64
    entries is an error, as a code of its first ones would give wrong neighbours."""
    bits = F.transform(F.sequence(F.lit(0), F.lit(63)),
                       lambda i: F.when(F.get(vector, i) > 0, F.lit("1")).otherwise(F.lit("0")))
    halves = [F.conv(F.array_join(F.slice(bits, start, 32), ""), 2, 10).cast("long") for start in (1, 33)]
    too_long = F.raise_error(F.concat(F.lit("sign_code takes up to 64 entries, not "), F.size(vector)))
    return F.when(F.size(vector) > 64, too_long).otherwise(F.shiftleft(halves[0], 32).bitwiseOR(halves[1]))


@lru_cache(maxsize=None)
def flips(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)], np.int64)


def segments(codes: np.ndarray) -> np.ndarray:
    return codes.view("<u2").reshape(-1, SEGMENTS).astype(np.int64)


def search_block(queries: np.ndarray, codes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, code row, distance) of every query's k nearest codes, with all ties of the k-th.

    A few queries are searched at a time, as many as can meet ``HITS_AT_ONCE`` codes, so that memory
    doesn't grow with the queries.
    """
    parts = segments(codes)
    order = np.argsort(parts, axis=0, kind="stable")
    begins = [np.searchsorted(parts[order[:, s], s], np.arange((1 << SEGMENT_BITS) + 1)) for s in range(SEGMENTS)]
    k = min(k, len(codes))
    step = max(1, HITS_AT_ONCE // max(len(codes), len(flips(SEGMENT_BITS // 2))))
    done = [np.empty((3, 0), np.int64)]
    for start in range(0, len(queries), step):
        row, hit, distance = search_few(queries[start:start + step], codes, order, begins, k)
        done.append(np.stack([row + start, hit, distance]))
    return tuple(np.concatenate(done, axis=1))


def search_few(queries: np.ndarray, codes: np.ndarray, order: np.ndarray, begins: list[np.ndarray],
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``search_block`` for queries whose hits fit in memory together. A hit is kept as one number that
    sorts by query, distance and code."""
    own = segments(queries)
    waiting = np.arange(len(queries))
    limit = np.full(len(queries), 64)
    found = np.empty(0, np.int64)
    for radius in range(SEGMENT_BITS + 1):
        new = [found]
        for s in range(SEGMENTS):
            keys = own[waiting, s][:, None] ^ flips(radius)
            first = begins[s][keys].ravel()
            count = begins[s][keys + 1].ravel() - first
            asked = np.repeat(np.repeat(waiting, len(flips(radius))), count)
            within = np.arange(len(asked)) - np.repeat(np.cumsum(count) - count, count)
            hits = order[np.repeat(first, count) + within, s]
            distance = np.bitwise_count((queries[asked] ^ codes[hits]).view(np.uint64)).astype(np.int64)
            near = distance <= limit[asked]
            new.append(asked[near] << 40 | distance[near] << 32 | hits[near])
        found = np.unique(np.concatenate(new))
        start, end = np.searchsorted(found, waiting << 40), np.searchsorted(found, (waiting + 1) << 40)
        enough = end - start >= k
        limit[waiting[enough]] = found[start[enough] + k - 1] >> 32 & 0xFF
        found = found[(found >> 32 & 0xFF) <= limit[found >> 40]]
        covered = enough & (limit[waiting] <= SEGMENTS * (radius + 1) - 1)
        waiting = waiting[~covered]
        if not len(waiting):
            break
    return found >> 40, found & 0xFFFFFFFF, found >> 32 & 0xFF


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest codes of every query by Hamming distance, ties by id, never the query itself.

    Both frames have columns id and code (64-bit); rows without a code are left out. Equal codes are
    searched as one and only their k + 1 least ids are looked at, since no more can be answers.
    Returns query_id, rank (from 1), neighbor_id and distance.
    """
    codes = codes.select("id", "code").where("code is not null")
    by_id = F.row_number().over(Window.partitionBy("code", "piece").orderBy("id"))
    least = (codes.withColumn("piece", F.pmod(F.xxhash64("id"), F.lit(64))).withColumn("place", by_id)
             .where(F.col("place") <= k + 1).groupBy("code")
             .agg(F.slice(F.sort_array(F.collect_list("id")), 1, k + 1).alias("ids")))
    least = settle(least, "codes")
    asked = settle(queries.select("id", "code").where("code is not null"), "queries")
    blocks, query_blocks = (-(-max(frame.count(), 1) // size) for frame, size in
                            ((least, CODE_BLOCK), (asked, QUERY_BLOCK)))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = (asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int"))
            .withColumn("block", every(blocks)))
    right = (least.select("code", F.pmod(F.xxhash64("code"), F.lit(blocks)).cast("int").alias("block"))
             .withColumn("part", every(query_blocks)))

    def search(asked_rows: pd.DataFrame, code_rows: pd.DataFrame) -> pd.DataFrame:
        if asked_rows.empty or code_rows.empty:
            return pd.DataFrame({"query_id": [], "code": [], "distance": []})
        targets = code_rows["code"].to_numpy(np.int64)
        row, hit, distance = search_block(asked_rows["code"].to_numpy(np.int64), targets, k + 1)
        return pd.DataFrame({"query_id": asked_rows["id"].to_numpy()[row], "code": targets[hit], "distance": distance})

    found = (left.groupBy("part", "block").cogroup(right.groupBy("part", "block"))
             .applyInPandas(search, "query_id long, code long, distance int"))
    best = Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    return (found.join(least, "code").select("query_id", "distance", F.explode("ids").alias("neighbor_id"))
            .where("query_id != neighbor_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "neighbor_id", "distance"))
