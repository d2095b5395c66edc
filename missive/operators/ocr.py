"""Recognised words of scanned letters: flattening, rectangles, text and PII matching.

``ocr_results.pages`` is ``array<struct<lines: array<struct<words: array<struct<text, box>>>>>>``.
Everything here is ``posexplode`` and array expressions; the only shuffles are the joins of
words to the per-document token replies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.functions.answers import is_single_json, trim_space
from missive.functions.rows import keep_rows
from missive.operators.completions import final_completion_outcome

# Characters stripped from both ends of words and tokens before they are compared.
EDGE_PUNCTUATION = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"


def explode_ocr_words(ocr: DataFrame) -> DataFrame:
    """One row per recognised word with its 0-based page, line and word positions."""
    pages = ocr.select("document_id", F.posexplode("pages").alias("page", "p"))
    lines = pages.select("document_id", "page", F.posexplode("p.lines").alias("line", "l"))
    words = lines.select("document_id", "page", "line", F.posexplode("l.words").alias("word", "w"))
    return (words.filter(F.col("w").isNotNull())
            .select("document_id", F.col("page").cast("int"), F.col("line").cast("int"),
                    F.col("word").cast("int"), F.col("w.text").alias("text"),
                    F.col("w.box").alias("box")))


def rectangle(box):
    """Integer rectangle from a word box: first corner (x0, y0), third corner (x1, y1)."""
    ok = F.coalesce(F.size(box) >= 6, F.lit(False))
    return [F.when(ok, F.get(box, i).cast("int")).alias(name)
            for i, name in [(0, "x0"), (1, "y0"), (4, "x1"), (5, "y1")]]


def word_rectangles(ocr: DataFrame) -> DataFrame:
    words = explode_ocr_words(ocr)
    return words.select("document_id", "page", "line", "word", *rectangle(F.col("box")))


def ocr_to_text(ocr: DataFrame) -> DataFrame:
    """Each scanned letter's text: words joined by spaces, lines by newlines, page order."""
    def line_words(line):
        return F.filter(F.coalesce(line["words"], F.array()),
                        lambda w: w.isNotNull() & w["text"].isNotNull())

    def page_lines(page):
        return F.coalesce(page["lines"], F.array())

    lines = F.flatten(F.transform(F.filter(F.col("pages"), lambda p: p.isNotNull()), page_lines))
    texts = F.transform(lines, lambda line: F.array_join(
        F.transform(line_words(line), lambda w: w["text"]), " "))
    used = F.aggregate(lines, F.lit(0).cast("bigint"),
                       lambda acc, line: acc + F.size(line_words(line)))
    return ocr.select(
        "document_id",
        F.when(F.col("pages").isNotNull(), F.array_join(texts, "\n")).alias("text"),
        F.when(F.col("pages").isNotNull(), used).otherwise(F.lit(0).cast("bigint")).alias("words"),
        "error")


def pii_token_replies(replies: DataFrame) -> DataFrame:
    """Per document, the content of its final successful 'pii_tokens' reply."""
    final = final_completion_outcome(replies.filter(F.col("task") == "pii_tokens"))
    settled = final.select("document_id", "outcome", F.col("response").alias("reply"))
    return keep_rows(settled, F.col("outcome") == "ok").select("document_id", "reply")


def pii_tokens(replies: DataFrame) -> DataFrame:
    """Distinct (document, token): string elements of the JSON array reply, split on space."""
    reply = trim_space(F.col("reply"))
    parsed = pii_token_replies(replies).select(
        "document_id",
        F.try_variant_get(F.when(is_single_json(reply), F.try_parse_json(reply)), "$",
                          "array<variant>").alias("a"))
    strings = parsed.select("document_id", F.explode("a").alias("e")).filter(
        F.schema_of_variant("e") == "STRING")
    tokens = strings.select("document_id", F.explode(
        F.split(F.col("e").cast("string"), r"\s+")).alias("token"))
    return (tokens.select("document_id", F.regexp_replace("token", EDGE_PUNCTUATION, "").alias("norm"))
            .filter(F.col("norm") != "").distinct())


def match_pii_words(ocr: DataFrame, replies: DataFrame) -> DataFrame:
    """Words equal to a sender PII token of the same document, ignoring edge punctuation."""
    words = explode_ocr_words(ocr).withColumn(
        "norm", F.regexp_replace(F.col("text"), EDGE_PUNCTUATION, ""))
    return (words.filter(F.col("norm") != "")
            .join(pii_tokens(replies), ["document_id", "norm"], "left_semi")
            .select("document_id", "page", "line", "word", "text"))


def match_pii_words_substring(ocr: DataFrame, replies: DataFrame) -> DataFrame:
    """Words that occur anywhere in their document's raw token reply (substring test)."""
    words = explode_ocr_words(ocr).filter(F.length("text") > 0)
    return (words.join(pii_token_replies(replies), "document_id")
            .filter(F.instr(F.col("reply"), F.col("text")) > 0)
            .select("document_id", "page", "line", "word", "text"))
