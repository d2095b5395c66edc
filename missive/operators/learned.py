"""Answers about letters learned from stored model answers.

A linear classifier over the hashed words and word pairs of a letter's body. It learns from letters that
a model has answered already and then answers the same question for all letters, at the price of one
scan. A word after a negation counts as a word of its own, so that "never disappointed" doesn't look like
"disappointed".
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.functions.answers import trim_space
from missive.operators.analysis import CATEGORIES, categorize_complaint, with_body, with_scores
from missive.operators.gold import resolve_category

FEATURES = 1 << 15
ROUNDS = 30
NEGATIONS = ["not", "never", "no", "nothing", "nobody", "without", "nicht", "kein", "keine", "ne", "pas", "nunca"]


def with_terms(letters: DataFrame) -> DataFrame:
    """(document_id, readable, terms) of every letter: its words and word pairs in lower case, and
    what the rules say of it, which the classifier thus learns to correct."""
    plain = F.regexp_replace(F.lower("_body"), "n['’]t\\b", " not")
    marked = F.regexp_replace(plain, rf"\b({'|'.join(NEGATIONS)})\s+(?:(been|be|a|the|very)\s+)?(\p{{L}}+)", "$1 not_$3")
    rules = F.array(F.concat_ws(" ", F.lit("rule"), "_complaint"), F.concat_ws(" ", F.lit("rule"), "_category"))
    bodies = with_scores(with_body(letters)).select(
        "document_id", F.col("text").isNotNull().alias("readable"), F.coalesce(marked, F.lit("")).alias("body"),
        rules.alias("rules"))
    words = RegexTokenizer(inputCol="body", outputCol="words", pattern=r"[^\p{L}_]+", toLowercase=False).transform(bodies)
    pairs = NGram(inputCol="words", outputCol="pairs").transform(words)
    return pairs.select("document_id", "readable", F.concat("rules", "words", "pairs").alias("terms"))


def with_answers(letters: DataFrame, answers: DataFrame) -> DataFrame:
    """(document_id, readable, features, answer) of every letter, stored: learning passes over them many
    times and all letters are answered from them. ``answers`` has one row per document."""
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True)
    return hashing.transform(with_terms(letters)).drop("terms").join(answers, "document_id", "left").checkpoint()


def learn_answers(rows: DataFrame) -> PipelineModel | None:
    """Learn ``answer`` from the features of the letters that have one.

    Returns None when there are fewer than two different answers. The training data stays distributed.
    """
    known = rows.where("readable and answer is not null")
    if known.select("answer").distinct().count() < 2:
        return None
    labels = StringIndexer(inputCol="answer", outputCol="label", stringOrderType="alphabetAsc").fit(known)
    classifier = LogisticRegression(maxIter=ROUNDS, regParam=0.05).fit(labels.transform(known))
    return PipelineModel([classifier, IndexToString(inputCol="prediction", outputCol="learned", labels=labels.labels)])


def categorize_letters(letters: DataFrame, model_answers: DataFrame) -> DataFrame:
    """category of every letter, one of the seven, as learned from the current category answers. Where there is
    nothing to learn from, the rules decide."""
    labels = F.array(*[F.lit(name) for name in CATEGORIES])
    named = F.filter(labels, lambda name: F.lower(name) == F.lower(trim_space(F.col("category"))))
    known = resolve_category(model_answers).select("document_id", F.get(named, F.lit(0)).alias("answer"))
    rows = with_answers(letters, known)
    model = learn_answers(rows)
    if model is None:
        return categorize_complaint(letters)
    return model.transform(rows).select("document_id", F.when(F.col("readable"), F.col("learned")).alias("category"))
