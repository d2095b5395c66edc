"""Gold reporting tables built from the current model answers.

``document_analysis`` holds the complaint verdict, category and subject of every document and
``sender_analysis`` eight sender fields. Answers are free-form; the resolvers below accept any
key that names the field, at any of three nesting levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from missive.functions.answers import (flatten_leaves, pick_leaf, strip_code_fences, trim_space,
                                       variant_kind, with_parsed)
from missive.functions.rows import keep_rows
from missive.operators.answers import current_answer

DOCUMENT_ANALYSIS_COLUMNS = ["document_id", "is_complaint", "category", "subject"]

# Gold sender columns and the key fragment that maps a free-form key onto each of them.
SENDER_FIELDS = [("address", "address"), ("email", "mail"), ("name", "name"),
                 ("phone", "phone"), ("state", "state"), ("town", "town"),
                 ("country", "country"), ("zip_code", "zip")]
SENDER_COLUMNS = ["document_id"] + [name for name, _ in SENDER_FIELDS]


def yes_no(text: Column) -> Column:
    """true for yes/true, false for no/false: trimmed, one final full stop dropped, any case."""
    t = F.lower(F.regexp_replace(trim_space(text), r"\.$", ""))
    return F.when(t.isin("yes", "true"), True).when(t.isin("no", "false"), False)


def with_verdict(df: DataFrame, v: str, response: str, out: str) -> DataFrame:
    """Add ``out``: the complaint verdict of a classification answer (``v`` parsed).

    For an object the value of its greatest key is the candidate, whatever the key; a JSON
    string or boolean is used as it is; anything else falls back to the cleaned text. The
    candidate is staged as its own column so the object is unpacked once.
    """
    parsed = F.col(v)
    members = F.try_variant_get(parsed, "$", "map<string,variant>")
    last_key = F.try_element_at(F.array_sort(F.map_keys(members)), F.lit(-1))
    cand = f"{out}_candidate"
    df = df.withColumn(cand, F.when(F.schema_of_variant(parsed).startswith("OBJECT"),
                                    F.try_element_at(members, last_key)))
    candidate = F.col(cand)
    schema = F.schema_of_variant(parsed)
    cand_schema = F.schema_of_variant(candidate)
    from_candidate = (F.when(cand_schema == "BOOLEAN", candidate.cast("boolean"))
                       .when(cand_schema == "STRING", yes_no(candidate.cast("string"))))
    verdict = (F.when(candidate.isNotNull(), from_candidate)
                .when(schema == "BOOLEAN", parsed.cast("boolean"))
                .when(schema == "STRING", yes_no(parsed.cast("string")))
                .otherwise(yes_no(strip_code_fences(F.col(response)))))
    return df.withColumn(out, verdict).drop(cand)


def label_of(leaves: Column, token: str) -> Column:
    """String value of the field whose key names ``token`` (category, subject, ...)."""
    return pick_leaf(leaves, token, lambda key: key.contains(token))


def with_resolved(df, responses: dict[str, str]):
    """Add the parsed answer (``<name>_v``) and its leaves (``<name>_l``) per response column."""
    for name, column in responses.items():
        df = with_parsed(df, column, f"{name}_v", written_numbers=True)
        df = df.withColumn(f"{name}_l", flatten_leaves(F.col(f"{name}_v")))
    return df


def sender_fields(leaves: Column) -> list[Column]:
    """The eight gold sender columns resolved from flattened answer leaves."""
    def is_email(key):
        return F.replace(key, F.lit("mailing"), F.lit("")).contains("mail")

    tests = {
        "email": is_email,
        "address": lambda key: key.contains("address") & ~is_email(key),
    }
    out = []
    for column, token in SENDER_FIELDS:
        test = tests.get(column, (lambda tok: lambda key: key.contains(tok))(token))
        out.append(pick_leaf(leaves, column, test, types=("string", "number", "boolean"))
                   .alias(column))
    return out


def reject_reason(v: Column, leaves: Column) -> Column:
    kind = variant_kind(v)
    has_array = F.exists(leaves, lambda leaf: leaf["value_type"] == "array")
    return (F.when(kind == "array", "top_level_array")
             .when((kind == "object") & has_array, "array_value"))


def current_by_document(answers: DataFrame, task: str) -> DataFrame:
    """The current answer of one task per document (the task filter reaches the scan)."""
    return (answers.filter(F.col("task") == task)
            .groupBy("document_id")
            .agg(current_answer().alias("cur"))
            .select("document_id", F.col("cur.response").alias("response")))


def _parsed_senders(answers: DataFrame) -> DataFrame:
    current = current_by_document(answers, "sender")
    parsed = with_resolved(current, {"_s": "response"})
    return parsed.withColumn("reason", reject_reason(F.col("_s_v"), F.col("_s_l")))


def split_array_valued(answers: DataFrame) -> DataFrame:
    """Sender answers withheld because they hold lists, with the reason."""
    parsed = _parsed_senders(answers).select("document_id", "response", "reason")
    return keep_rows(parsed, F.col("reason").isNotNull())


def build_sender_analysis(answers: DataFrame) -> DataFrame:
    """One row of eight sender fields per document whose sender answer is not rejected."""
    parsed = _parsed_senders(answers).select("document_id", "reason", *sender_fields(F.col("_s_l")))
    return keep_rows(parsed, F.col("reason").isNull()).drop("reason")


def resolve_verdict(answers: DataFrame) -> DataFrame:
    current = with_parsed(current_by_document(answers, "classification"), "response", "_v")
    return with_verdict(current, "_v", "response", "is_complaint").select("document_id",
                                                                          "is_complaint")


def _resolve_label(answers: DataFrame, task: str) -> DataFrame:
    current = with_resolved(current_by_document(answers, task), {"_a": "response"})
    return current.select("document_id", label_of(F.col("_a_l"), task).alias(task))


def resolve_category(answers: DataFrame) -> DataFrame:
    return _resolve_label(answers, "category")


def resolve_subject(answers: DataFrame) -> DataFrame:
    return _resolve_label(answers, "subject")


def analysis_columns(per_doc: DataFrame, verdict: str, category: str, subject: str,
                     keep: tuple = ()) -> DataFrame:
    """document_analysis rows from the three current responses of each document."""
    staged = with_verdict(with_parsed(per_doc, verdict, "_c_v"), "_c_v", verdict, "_verdict")
    staged = with_resolved(staged, {"_g": category, "_s": subject})
    return staged.select(
        "document_id", *keep,
        F.col("_verdict").alias("is_complaint"),
        label_of(F.col("_g_l"), "category").alias("category"),
        label_of(F.col("_s_l"), "subject").alias("subject"))


def build_document_analysis(answers: DataFrame) -> DataFrame:
    """Verdict, category and subject per document in one aggregation over the history.

    A single ``groupBy(document_id)`` picks the three current answers at once (an outer
    join of the three tasks without any join), so each document appears exactly once.
    """
    task = F.col("task")
    per_doc = (answers
               .filter(task.isin("classification", "category", "subject"))
               .groupBy("document_id")
               .agg(current_answer(task == "classification")["response"].alias("c"),
                    current_answer(task == "category")["response"].alias("g"),
                    current_answer(task == "subject")["response"].alias("s")))
    return analysis_columns(per_doc, "c", "g", "s")


def gold_tables(answers: DataFrame, materialize: bool = True) -> dict[str, DataFrame]:
    """document_analysis, sender_analysis and sender_rejects from one pass over the answers.

    The current answer of the four tasks is picked per document in a single aggregation.
    With ``materialize`` it is checkpointed, so writing the three tables scans and shuffles
    the answer history once; a single query combining the tables instead reuses the one
    shuffle through exchange reuse and needs no checkpoint.
    """
    task = F.col("task")
    current = (answers
               .filter(task.isin("classification", "category", "subject", "sender"))
               .groupBy("document_id")
               .agg(current_answer(task == "classification")["response"].alias("c"),
                    current_answer(task == "category")["response"].alias("g"),
                    current_answer(task == "subject")["response"].alias("s"),
                    current_answer(task == "classification").isNotNull().alias("has_c"),
                    current_answer(task == "category").isNotNull().alias("has_g"),
                    current_answer(task == "subject").isNotNull().alias("has_s"),
                    current_answer(task == "sender").alias("sender")))
    if materialize:
        current = current.checkpoint()
    documents = current.filter(F.col("has_c") | F.col("has_g") | F.col("has_s"))
    senders = with_resolved(current.filter(F.col("sender").isNotNull())
                            .select("document_id", F.col("sender.response").alias("response")),
                            {"_s": "response"})
    senders = senders.withColumn("reason", reject_reason(F.col("_s_v"), F.col("_s_l")))
    if materialize:
        senders = senders.checkpoint()
    accepted = senders.select("document_id", "reason", *sender_fields(F.col("_s_l")))
    return {
        "document_analysis": analysis_columns(documents, "c", "g", "s"),
        "sender_analysis": keep_rows(accepted, F.col("reason").isNull()).drop("reason"),
        "sender_rejects": keep_rows(senders.select("document_id", "response", "reason"),
                                    F.col("reason").isNotNull()),
    }


def document_view(answers: DataFrame, with_mask: bool = False) -> DataFrame:
    """One wide row per document: gold columns, accepted sender fields and, if asked for, the
    mask answer. Masked answers are whole letters, so they are read only on demand.

    ``in_analysis`` marks documents of document_analysis (a classification, category or
    subject answer), ``in_senders`` those of sender_analysis (a sender answer that is not
    rejected). Reports that combine the gold tables read this view instead of joining
    them: it is one scan, one shuffle and no join.
    """
    task = F.col("task")
    mask = ["mask"] if with_mask else []
    current = (answers
               .filter(task.isin("classification", "category", "subject", "sender", *mask))
               .groupBy("document_id")
               .agg(current_answer(task == "classification").alias("cc"),
                    current_answer(task == "category").alias("gg"),
                    current_answer(task == "subject").alias("ss"),
                    current_answer(task == "sender").alias("sender"),
                    *[current_answer(task == name)["response"].alias(name) for name in mask]))
    flat = current.select(
        "document_id", *mask,
        (F.col("cc").isNotNull() | F.col("gg").isNotNull() | F.col("ss").isNotNull())
        .alias("in_analysis"),
        F.col("sender").isNotNull().alias("has_sender"),
        F.col("cc.response").alias("c"), F.col("gg.response").alias("g"),
        F.col("ss.response").alias("s"), F.col("sender.response").alias("sender_response"))
    wide = analysis_columns(flat, "c", "g", "s", keep=(*mask, "in_analysis", "has_sender", "sender_response"))
    wide = with_resolved(wide, {"_r": "sender_response"})
    reason = reject_reason(F.col("_r_v"), F.col("_r_l"))
    accepted = F.col("has_sender") & reason.isNull()
    fields = [F.when(accepted, c) for c in sender_fields(F.col("_r_l"))]
    return wide.select(
        "document_id", "in_analysis", accepted.alias("in_senders"), "is_complaint", "category",
        "subject", *[f.alias(name) for f, (name, _) in zip(fields, SENDER_FIELDS)], *mask)
