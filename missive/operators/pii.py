"""Detection and masking of machine-shaped personal data in letters and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.functions.answers import trim_space
from missive.functions.pii import kind_of, luhn_valid, mask_values, structured_matches
from missive.functions.rows import keep_rows
from missive.operators.gold import document_view


def detect_structured_pii(texts: DataFrame, id_col: str = "document_id",
                          text_col: str = "text") -> DataFrame:
    """One row per distinct (document, kind, value) with its number of occurrences."""
    found = texts.select(F.col(id_col).alias("document_id"),
                         F.explode(structured_matches(F.col(text_col))).alias("value"))
    counted = found.groupBy("document_id", "value").agg(F.count(F.lit(1)).alias("occurrences"))
    kind = kind_of(F.col("value"))
    return counted.select(
        "document_id", kind.alias("kind"), "value", "occurrences",
        F.when(kind == "card", luhn_valid(F.col("value"))).alias("luhn_valid"))


def redact_structured_pii(texts: DataFrame, id_col: str = "document_id",
                          text_col: str = "text") -> DataFrame:
    """Every letter with its detected values masked; a per-row projection, no shuffle."""
    text = F.col(text_col)
    return texts.select(F.col(id_col), mask_values(text, structured_matches(text)).alias("masked_text"))


def pii_exposure_by_source(documents: DataFrame) -> DataFrame:
    """Documents exposing each kind of personal data, per source and language.

    The kinds present are computed per row from the text, so only five flags per document
    reach the aggregation shuffle.
    """
    staged = documents.select("source", "lang", structured_matches(F.col("text")).alias("_m"))
    matches = F.col("_m")

    def has(kind, extra=None):
        def test(v):
            cond = kind_of(v) == kind
            return cond & extra(v) if extra is not None else cond
        return F.exists(matches, test).cast("int")

    flags = staged.select(
        "source", "lang",
        has("email").alias("e"), has("phone").alias("p"), has("card").alias("c"),
        has("card", lambda v: F.coalesce(luhn_valid(v), F.lit(False))).alias("v"),
        has("ssn").alias("s"))
    return (flags.groupBy("source", "lang")
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.sum("e").cast("bigint").alias("with_email"),
                 F.sum("p").cast("bigint").alias("with_phone"),
                 F.sum("c").cast("bigint").alias("with_card"),
                 F.sum("v").cast("bigint").alias("with_valid_card"),
                 F.sum("s").cast("bigint").alias("with_ssn")))


def masked_text_leaks(answers: DataFrame) -> DataFrame:
    """Stored masked letters that still contain the sender's name, email or phone.

    The mask answer and the sender fields come from the same per-document row of
    ``document_view``, so the check needs one aggregation and no join.
    """
    view = document_view(answers, with_mask=True)
    checks = []
    for field in ["email", "name", "phone"]:
        value = trim_space(F.col(field))
        tested = F.coalesce(F.length(value) >= 3, F.lit(False))
        leaked = tested & (F.instr(F.col("mask"), value) > 0)
        checks.append(F.struct(F.lit(field).alias("field"), tested.alias("tested"),
                               leaked.alias("leaked")))
    usable = F.col("in_senders") & F.col("mask").isNotNull()
    staged = view.select("document_id", F.when(usable, F.array(*checks)).alias("checks"))
    leaked = F.array_sort(F.transform(F.filter("checks", lambda c: c["leaked"]),
                                      lambda c: c["field"]))
    checked = F.size(F.filter("checks", lambda c: c["tested"])).cast("int")
    result = staged.select("document_id", leaked.alias("leaked"), checked.alias("checked"))
    return keep_rows(result, F.size("leaked") > 0)
