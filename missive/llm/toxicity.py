"""Toxicity of whole texts by weak supervision.

1. Terms (words, and beginnings of words for languages that compound) that toxic documents of a
   bounded labelled sample use far more often than others make up the lexicons.
2. Every lexicon is a voter: it fires when a text holds one of its terms. One more pattern voter
   fires on several different terms. A generative model estimates from the votes of all training
   documents how often each voter fires on toxic and on clean texts, and how far voters repeat
   each other; correlated voters then count for less.
3. A linear classifier over the terms is trained on the model's posterior labels and scores texts.

Texts are read once: the terms found in them are kept and everything later works on those.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.llm.common import hashed_sample, in_training_part, map_rows, settle

LABELLED_ROWS = 20_000
CLASSIFIER_ROWS = 40_000
LEAST_EVIDENCE = 11.0
BEGINNINGS = range(3, 7)
WORD_LEXICONS = 4
SEVERAL = WORD_LEXICONS + len(BEGINNINGS)
VOTERS = SEVERAL + 1

WORDS = re.compile(r"[^\W\d_]+")
CACHED_WORDS = 1_000_000


def terms_of(word: str) -> list[str]:
    """The whole word, and its beginnings marked by a hyphen."""
    return [word] + [word[:n] + "-" for n in BEGINNINGS if len(word) > n]


def voter_of(term: str) -> int:
    """Whole words are spread over several lexicons; beginnings have one for each length."""
    if term.endswith("-"):
        return WORD_LEXICONS + len(term) - 1 - BEGINNINGS.start
    return crc32(term.encode("utf-8")) % WORD_LEXICONS


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(toxic, text) of a bounded sample of labelled training documents, one for each group of
    near copies, which would otherwise make their own words look telling."""
    sample = hashed_sample(labels.where(F.col("toxic").isNotNull() & in_training_part(F.col("doc_id")))
                           .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic")),
                           "doc_id", LABELLED_ROWS)
    texts = (documents.where(F.col("text").isNotNull()).select("doc_id", "text")
             .join(F.broadcast(sample), "doc_id"))
    return (map_rows(texts, lambda: lambda rows: rows | {"copies": list(map(rarest_pair, rows["text"]))},
                     "doc_id long, text string, toxic int, copies long")
            .groupBy("copies", "toxic").agg(F.min(F.struct("doc_id", "text")).alias("kept"))
            .select("toxic", "kept.text"))


def rarest_pair(text: str) -> int:
    """The least hash of two neighbouring words, which near copies mostly share."""
    words = WORDS.findall(text.lower())
    return min((crc32(f"{a} {b}".encode("utf-8")) for a, b in zip(words, words[1:])),
               default=crc32(text.encode("utf-8")))


def find_terms(sample: DataFrame) -> list[str]:
    """Terms whose documents are toxic more often than chance allows, strongest first. Only terms of the
    bounded sample with enough evidence reach the Spark driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic: Counter = Counter()
        every: Counter = Counter()
        for batch in batches:
            for label, text in zip(*batch.to_pydict().values()):
                found = {t for word in set(WORDS.findall(text.lower())) for t in terms_of(word)}
                every.update(found)
                if label:
                    toxic.update(found)
        names = list(every)
        for i in range(0, len(names), 50_000):
            part = names[i:i + 50_000]
            yield pa.RecordBatch.from_pydict({"term": part, "toxic": [toxic[t] for t in part],
                                              "rows": [every[t] for t in part]})

    sizes = sample.agg(F.sum("toxic"), F.count("*")).first()
    if not sizes[0] or sizes[0] == sizes[1]:
        return []
    usual = sizes[0] / sizes[1]
    counts = (sample.select("toxic", "text").mapInArrow(count, "term string, toxic long, rows long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("rows").alias("rows")))
    clean, share = F.col("rows") - F.col("toxic"), F.col("toxic") / F.col("rows")
    evidence = (F.col("toxic") * F.log(share / usual)
                + F.when(clean > 0, clean * F.log((1 - share) / (1 - usual))).otherwise(0.0))
    return [row.term for row in
            counts.where((F.col("toxic") > 0) & (share > (1 + usual) / 2)).withColumn("evidence", evidence)
            .where(F.col("evidence") >= LEAST_EVIDENCE)
            .orderBy(F.desc("evidence"), "term").select("term").collect()]


def mark_terms(documents: DataFrame, terms: list[str]) -> DataFrame:
    """(doc_id, held_out, terms array<int>, votes long) for every document."""
    numbers = {term: i for i, term in enumerate(terms)}
    voters = [1 << voter_of(term) for term in terms]

    def make():
        clean: set[str] = set()

        def numbers_in(text: str) -> list[int]:
            if len(clean) > CACHED_WORDS:
                clean.clear()
            found = set()
            for word in set(WORDS.findall(text.lower())) - clean:
                known = [numbers[t] for t in terms_of(word) if t in numbers]
                found.update(known)
                if not known:
                    clean.add(word)
            return sorted(found)

        def work(rows: dict) -> dict:
            found = [numbers_in(text or "") for text in rows["text"]]
            votes = []
            for own in found:
                vote = 0
                for i in own:
                    vote |= voters[i]
                several = len({terms[i][:BEGINNINGS.start] for i in own}) > 1
                votes.append(vote | several << SEVERAL)
            return {"doc_id": rows["doc_id"], "held_out": rows["held_out"], "terms": found, "votes": votes}

        return work

    return map_rows(documents.select("doc_id", (~in_training_part(F.col("doc_id"))).alias("held_out"), "text"),
                    make, "doc_id long, held_out boolean, terms array<int>, votes long")


def label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior chance of being toxic for each pattern of votes.

    Expectation maximisation over two classes. A voter's evidence is divided by one plus its
    positive correlations, within a class, with the other voters.
    """
    fires = (votes[:, None] >> np.arange(VOTERS) & 1).astype(float)
    chance = np.where(votes > 0, 0.9, 0.02)
    for _ in range(rounds):
        rates, weights = [], []
        overlap = np.zeros((VOTERS, VOTERS))
        for part in (chance * counts, (1 - chance) * counts):
            rate = (part @ fires + 0.1) / (part.sum() + 1)
            centred = fires - rate
            together = (centred * part[:, None]).T @ centred / max(part.sum(), 1e-9)
            spread = np.sqrt(np.maximum(np.diag(together), 1e-9))
            overlap += np.clip(together / np.outer(spread, spread), 0, 1) / 2
            rates.append(rate)
            weights.append(part.sum())
        trust = 1 / np.maximum(overlap.sum(axis=1), 1)
        toxic, clean = rates
        evidence = np.where(fires > 0, np.log(toxic / clean), np.log((1 - toxic) / (1 - clean))) @ trust
        chance = 1 / (1 + np.exp(-np.clip(evidence + np.log((weights[0] + 1) / (weights[1] + 1)), -30, 30)))
    return chance


def fit_classifier(terms: list[list[int]], chances: np.ndarray, size: int,
                   rounds: int = 400, rate: float = 2.0) -> tuple[np.ndarray, float]:
    """Logistic regression on the posterior labels: a weight for every term, and the bias."""
    rows = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    columns = np.array([i for t in terms for i in t], dtype=int)
    often = np.maximum(np.bincount(columns, minlength=size), 1)
    weights, bias = np.zeros(size), np.log((chances.sum() + 1) / (len(chances) - chances.sum() + 1))
    for _ in range(rounds):
        scores = np.bincount(rows, weights[columns], len(terms)) + bias
        error = chances - 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
        weights += rate * (np.bincount(columns, error[rows], size) / often - 0.001 * weights)
        bias += rate * error.mean()
    return weights, float(bias)


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on).

    Labels of documents outside the training part are never read. Null and empty texts get the
    score of a text without any term; so do all texts when no label can be learned from. Rows that share
    a doc_id are scored each by its own text; where its labels differ, it counts as toxic.
    """
    terms = find_terms(settle(labelled_texts(documents, labels)))
    marked = settle(mark_terms(documents, terms))
    learned = marked.where(~F.col("held_out"))
    patterns = learned.groupBy("votes").count().toPandas()
    weights, bias = np.zeros(len(terms)), -4.0
    if terms and len(patterns):
        chances = label_model(patterns["votes"].to_numpy(), patterns["count"].to_numpy(float))
        chance_of = dict(zip(patterns["votes"], chances))
        sample = (hashed_sample(learned.select("doc_id", "terms", "votes"), "doc_id", CLASSIFIER_ROWS)
                  .toPandas().sort_values(["doc_id", "votes"]))
        weights, bias = fit_classifier([list(t) for t in sample["terms"]],
                                       sample["votes"].map(chance_of).to_numpy(float), len(terms))
    weight_of = F.lit(weights.tolist()).cast("array<double>")
    total = F.aggregate("terms", F.lit(bias), lambda sum_, i: sum_ + F.coalesce(F.get(weight_of, i), F.lit(0.0)))
    score = 1 / (1 + F.exp(-total))
    return marked.select("doc_id", "held_out", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
