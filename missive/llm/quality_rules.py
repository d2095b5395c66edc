"""Which documents are good enough to train on, by simple counts and a learned classifier.

The classifier is a logistic regression over hashed n-grams of words and characters. It learns from a
bounded sample of texts with a quality label. Further texts of the sample, which it doesn't learn from,
calibrate its scores, so that they are probabilities and can be held against a fixed threshold.
"""

from __future__ import annotations

from itertools import count
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.llm.common import hashed_sample, in_training_part, map_rows

#: The classifier learns from so many labelled texts at most, none longer than so many characters.
LABELLED_ROWS = 4_000
LABELLED_CHARS = 10_000
BUCKET_BITS = 16
WORD_RUNS = (1, 2)
BYTE_RUNS = (1, 2, 4)
KEEP_FROM = 0.5

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
REPEATED_RUN = 3
SYMBOLS = "#*$%&|<>"
SPACE = "\t\n\v\f\r "


def repeated_words(words: list[bytes], run: int = REPEATED_RUN) -> int:
    """How many words stand in runs of ``run`` words that the text holds more than once."""
    places = len(words) - run + 1
    if places < 2:
        return 0
    first: dict[bytes, int] = {}
    number = np.fromiter(map(first.setdefault, words, count()), np.int64, len(words))
    runs = number[:places]
    for i in range(1, run):
        _, runs = np.unique(runs * len(words) + number[i:i + places], return_inverse=True)
    again = np.bincount(runs)[runs] > 1
    inside = np.zeros(len(words), bool)
    for i in range(run):
        inside[i:i + places] |= again
    return int(inside.sum())


def base_counts(text: str, words: list[bytes]) -> dict[str, int]:
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return {"n_words": len(words), "word_chars": len(text) - sum(map(text.count, SPACE)),
            "n_symbols": sum(map(text.count, SYMBOLS)), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": repeated_words(words)}


def buckets(text: str, words: list[bytes]) -> list[np.ndarray]:
    """Hash buckets of the text's n-grams, one array for each length in words and in bytes."""
    found = []
    for values, lengths in ((np.fromiter(map(crc32, words), np.uint64, len(words)), WORD_RUNS),
                            (np.frombuffer(text.encode("utf-8"), np.uint8).astype(np.uint64), BYTE_RUNS)):
        for length in lengths:
            places = max(len(values) - length + 1, 0)
            mixed = np.full(places, len(found) + 1, np.uint64)
            for i in range(length):
                mixed = (mixed ^ values[i:i + places]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(32)
            found.append((mixed & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64))
    return found


def shares(text: str) -> dict[str, bytes]:
    """The text's buckets and the share of its n-grams in each, summed over the kinds of n-grams, as the
    bytes of two arrays."""
    total = np.zeros(1 << BUCKET_BITS, np.float32)
    for found in buckets(text, text.encode("utf-8").split()):
        np.add.at(total, found, np.float32(1 / max(len(found), 1)))
    held = np.flatnonzero(total)
    return {"buckets": held.astype(np.uint16).tobytes(), "shares": total[held].tobytes()}


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 20,
                rate: float = 0.5) -> tuple[np.ndarray, float]:
    """Logistic regression by stochastic gradients, with a step for each weight that shrinks as it learns."""
    weights, bias = np.zeros(1 << BUCKET_BITS), 0.0
    seen, draw = np.full(1 << BUCKET_BITS, 1e-6), np.random.default_rng(0)
    for epoch in range(epochs):
        for i in draw.permutation(len(rows)):
            at, share = rows[i]
            error = labels[i] - 1 / (1 + np.exp(-np.clip(weights[at] @ share + bias, -30, 30)))
            step = error * share
            seen[at] += step * step
            weights[at] += rate * step / np.sqrt(seen[at])
            bias += rate * error / (10 + epoch * len(rows) / 10)
    return weights, bias


def calibrate(scores: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset that turn scores into the log odds of the label, by Newton's method. The labels are
    drawn in a little, so that scores that part them perfectly still give finite odds."""
    good = labels.sum()
    target = np.where(labels > 0, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    columns = np.column_stack([scores / max(np.abs(scores).max(initial=0), 1e-9), np.ones(len(scores))])
    found = np.zeros(2)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(columns @ found, -30, 30)))
        curve = (columns * (chance * (1 - chance))[:, None]).T @ columns + 1e-3 * np.eye(2)
        found += np.linalg.solve(curve, columns.T @ (target - chance) - 1e-3 * found)
    return float(found[0] / max(np.abs(scores).max(initial=0), 1e-9)), float(found[1])


def learn_quality(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Weights for all buckets, and a bias, whose sum for a text is the log odds of its being good.

    Without texts of both labels, every text counts as good.
    """
    labelled = (labels.where(F.col("quality").isNotNull() & in_training_part(F.col("doc_id")))
                .groupBy("doc_id").agg(F.max(F.col("quality").cast("int")).alias("quality")))
    texts = (documents.select("doc_id", "text").where(F.length("text") <= LABELLED_CHARS)
             .join(F.broadcast(hashed_sample(labelled, "doc_id", LABELLED_ROWS)), "doc_id")
             .groupBy("doc_id", "quality").agg(F.min("text").alias("text")))

    def make():
        def work(rows: dict) -> dict:
            found = [shares(text) for text in rows["text"]]
            return {"doc_id": rows["doc_id"], "quality": rows["quality"],
                    "buckets": [f["buckets"] for f in found], "shares": [f["shares"] for f in found]}

        return work

    sample = (map_rows(texts, make, "doc_id long, quality int, buckets binary, shares binary")
              .toPandas().sort_values("doc_id"))
    good = sample["quality"].to_numpy(float)
    rows = [(np.frombuffer(held, np.uint16), np.frombuffer(share, np.float32))
            for held, share in zip(sample["buckets"], sample["shares"])]
    apart = np.array([crc32(b"%d" % doc_id) % 4 == 0 for doc_id in sample["doc_id"]], bool)
    if len(set(good[apart])) < 2 or len(set(good[~apart])) < 2:
        return np.zeros(1 << BUCKET_BITS), 30.0
    weights, bias = fit_weights([row for row, other in zip(rows, apart) if not other], good[~apart])
    scores = np.array([weights[at] @ share + bias for (at, share), other in zip(rows, apart) if other])
    slope, offset = calibrate(scores, good[apart])
    return slope * weights, slope * bias + offset


def judge_quality(documents: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """Counts and a verdict for every whole text.

    Returns doc_id; n_words; word_chars, the characters in words; n_symbols; n_dup_lines, lines that repeat
    an earlier one; n_repeat_words, words in runs of three that come more than once; base_failed, whether
    the text is too short or repeats itself too much; score, the classifier's probability that the text is
    good; and kept, whether neither speaks against it. Null texts count as empty, which fail. Labels of
    documents outside the training part are never read.
    """
    weights, bias = learn_quality(documents, labels)
    weights = weights.astype(np.float32)

    def make():
        def judge(text: str) -> dict:
            words = text.encode("utf-8").split()
            found = base_counts(text, words)
            odds = bias + sum(float(weights[own].mean()) for own in buckets(text, words) if len(own))
            return found | {"score": float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))}

        def work(rows: dict) -> dict:
            found = [judge(text or "") for text in rows["text"]]
            return {"doc_id": rows["doc_id"]} | {name: [row[name] for row in found] for name in counted}

        return work

    counted = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"]
    judged = map_rows(documents.select("doc_id", "text"), make,
                      "doc_id long, " + ", ".join(f"{name} long" for name in counted[:-1]) + ", score double")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return judged.select("doc_id", *counted[:-1], failed.alias("base_failed"), "score",
                         (~failed & (F.col("score") >= keep_from)).alias("kept"))
