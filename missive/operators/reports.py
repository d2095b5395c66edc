"""Reporting queries over the gold tables (document_analysis, sender_analysis)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from missive.functions.answers import trim_space
from missive.functions.files import utc_date


def _complaint_counts(df: DataFrame, by: str) -> DataFrame:
    return (df.groupBy(by)
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.count_if(_is_complaint()).alias("complaints"))
            .withColumn("complaint_share",
                        F.col("complaints").cast("double") / F.col("documents").cast("double")))


def complaint_report_by_category(document_analysis: DataFrame) -> DataFrame:
    """Documents, complaints and complaint share per resolved category (null is a group)."""
    return _complaint_counts(document_analysis, "category")


def complaint_report_by_state(document_analysis: DataFrame,
                              sender_analysis: DataFrame | None = None) -> DataFrame:
    """Documents, complaints and complaint share per sender state (left join on the id).

    Without ``sender_analysis``, ``document_analysis`` must already carry ``state``
    (see ``missive.operators.gold.document_view``).
    """
    joined = document_analysis
    if sender_analysis is not None:
        joined = document_analysis.join(sender_analysis.select("document_id", "state"),
                                        "document_id", "left")
    return _complaint_counts(joined, "state")


def _both(document_analysis: DataFrame, sender_analysis: DataFrame | None, columns: list[str]):
    """Documents of both gold tables with the given sender columns (inner join on the id)."""
    if sender_analysis is None:
        return document_analysis
    return document_analysis.join(sender_analysis.select("document_id", *columns), "document_id")


def arrivals(registry: DataFrame) -> DataFrame:
    """Each document's first registration time (repeated registry rows count once)."""
    return (registry.filter(F.col("updated_at").isNotNull())
            .groupBy("document_id").agg(F.min("updated_at").alias("arrived_at")))


def _is_complaint():
    return F.coalesce(F.col("is_complaint"), F.lit(False))


def monthly_category_trend(document_analysis: DataFrame, registry: DataFrame) -> DataFrame:
    """Complaints per arrival month and category.

    Reports count complaints inside their aggregates and drop empty groups afterwards, so no
    filter on a resolved column is pushed below the resolution and evaluated twice.
    """
    month = F.trunc(utc_date(F.col("arrived_at")), "month")
    return (document_analysis.join(arrivals(registry), "document_id")
            .groupBy(month.alias("month"), "category")
            .agg(F.count_if(_is_complaint()).alias("complaints"))
            .filter(F.col("complaints") > 0))


def top_complaint_subjects(document_analysis: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent complaint subjects, case and outer spaces ignored.

    Counting is a regular aggregation; only the final ``n`` rows are ranked, on one task.
    """
    key = F.lower(trim_space(F.col("subject")))
    counts = (document_analysis
              .groupBy(key.alias("subject_key"))
              .agg(F.count_if(_is_complaint()).alias("complaints"))
              .filter(F.col("subject_key").isNotNull() & (F.col("subject_key") != "")
                      & (F.col("complaints") > 0)))
    top = counts.orderBy(F.col("complaints").desc(), F.col("subject_key").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("complaints").desc(), F.col("subject_key").asc()))
    return top.select(rank.cast("int").alias("rank"), "subject_key", "complaints")


def email_key(email):
    key = F.lower(trim_space(email))
    return F.when(key != "", key)


def repeat_complainers(document_analysis: DataFrame,
                       sender_analysis: DataFrame | None = None) -> DataFrame:
    """Senders (by email) with at least two complaints."""
    joined = _both(document_analysis.select("document_id", "is_complaint",
                                            *([] if sender_analysis is not None else ["email"])),
                   sender_analysis, ["email"])
    joined = joined.select("document_id", "is_complaint",
                           email_key(F.col("email")).alias("email_key"))
    return (joined.groupBy("email_key")
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.count_if(_is_complaint()).alias("complaints"),
                 F.min("document_id").alias("first_document"))
            .filter(F.col("email_key").isNotNull() & (F.col("complaints") >= 2)))


def sender_reach_approx(document_analysis: DataFrame, sender_analysis: DataFrame | None = None,
                        relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct complaining senders per category (HyperLogLog++ sketch).

    The sketch is merged partially before the shuffle, so its cost stays flat however many
    senders a category has.
    """
    joined = _both(document_analysis, sender_analysis, ["email"])
    complaint = _is_complaint()
    return (joined.groupBy("category")
            .agg(F.approx_count_distinct(F.when(complaint, email_key(F.col("email"))),
                                         relative_error).alias("senders_estimate"),
                 F.count_if(complaint).alias("complaints"))
            .filter(F.col("complaints") > 0))


def document_turnaround(registry: DataFrame, answers: DataFrame) -> DataFrame:
    """Whole seconds from a document's registration to its last stored answer."""
    last = (answers.filter(F.col("response").isNotNull() & F.col("updated_at").isNotNull())
            .groupBy("document_id").agg(F.max("updated_at").alias("last_answer_at")))
    first = arrivals(registry).withColumnRenamed("arrived_at", "registered_at")
    micros = F.unix_micros("last_answer_at") - F.unix_micros("registered_at")
    return (first.join(last, "document_id")
            .select("document_id", "registered_at", "last_answer_at",
                    micros.alias("_micros"))
            .select("document_id", "registered_at", "last_answer_at",
                    F.expr("_micros div 1000000").cast("bigint").alias("seconds")))


def complaint_cases(documents: DataFrame, registry: DataFrame, gap_days: int = 30) -> DataFrame:
    """Complaints of one sender that follow one another within ``gap_days``, joined into cases.

    ``documents`` are complaints with document_id, category and email. Complaints without an email
    address or an arrival time are a case each. Sessions are merged within each task before the shuffle,
    if ``spark.sql.sessionWindow.merge.sessions.in.local.partition`` is set, so a sender with very many
    complaints is no burden to a single task.
    """
    known = documents.join(arrivals(registry), "document_id", "left").select(
        "document_id", "category", "arrived_at", email_key(F.col("email")).alias("email_key"))
    alone = F.when(F.col("email_key").isNull() | F.col("arrived_at").isNull(), F.col("document_id"))
    placed = known.withColumn("alone", alone).withColumn(
        "at", F.coalesce("arrived_at", F.lit("1970-01-01").cast("timestamp")))
    return (placed.groupBy(F.session_window("at", f"{24 * gap_days} hours"), "email_key", "alone")
            .agg(F.min(F.struct("arrived_at", "document_id"))["document_id"].alias("case_id"),
                 F.count(F.lit(1)).alias("complaints"), F.min("arrived_at").alias("first_at"),
                 F.max("arrived_at").alias("last_at"), F.sort_array(F.collect_set("category")).alias("categories"))
            .select("case_id", "email_key", "complaints", "first_at", "last_at", "categories"))


def spaced_words(text):
    """A text's words (runs of letters and digits) in lower case, each between single spaces."""
    return F.concat(F.lit(" "), F.btrim(F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))), F.lit(" "))


def unsupported_sender_values(sender_analysis: DataFrame, letters: DataFrame) -> DataFrame:
    """Published sender values (document_id, field, value) whose words the letter doesn't have in a row.

    Case, punctuation and line breaks don't matter. Values without a word are skipped, as are documents
    without a text. A document's fields are compared in its own row, so letters are joined once.
    """
    fields = [c for c in sender_analysis.columns if c != "document_id"]
    texts = letters.where(F.col("text").isNotNull()).select("document_id", spaced_words(F.col("text")).alias("words"))
    values = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in fields])

    def unsupported(entry):
        words = spaced_words(entry["value"])
        return entry["value"].isNotNull() & (F.btrim(words) != "") & ~F.contains(F.col("words"), words)

    return (sender_analysis.join(texts, "document_id")
            .select("document_id", F.inline(F.filter(values, unsupported))))
