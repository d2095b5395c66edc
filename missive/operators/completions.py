"""Model calls: building chat requests and settling raw HTTP replies into answers.

A reply is one row of ``request_id, document_id, task, attempt, status, body, requested_at``.
Unwrapping is a pure projection, so one malformed reply never fails the batch; retries are
settled by an aggregate that picks each (document, task)'s final attempt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from missive.functions.answers import is_single_json, trim_space
from missive.functions.files import modality, utc_date
from missive.functions.rows import keep_rows
from missive.operators.answers import TASKS

# Instruction sent as the system message of every text request.
SYSTEM_INSTRUCTION = ("You analyse customer letters. Reply with JSON only, without prose "
                      "or Markdown.")

INTEGER_SCHEMAS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _json_object(body: Column) -> Column:
    text = trim_space(body)
    v = F.when(is_single_json(text), F.try_parse_json(text))
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def with_unwrapped(replies: DataFrame, status: str = "status", body: str = "body") -> DataFrame:
    """Add ``response`` and ``error`` of each reply.

    Status 200 with a JSON object body whose choices[0].message.content is a string gives
    that string; other 200 replies are 'malformed_reply', 429 is 'rate_limited' and any other
    status 'http_<status>'. The body is parsed once per row, in staged projections.
    """
    df = replies.withColumn("_body_text", trim_space(F.col(body)))
    text = F.col("_body_text")
    df = df.withColumn("_body_v", F.when((F.col(status) == 200) & is_single_json(text),
                                         F.try_parse_json(text)))
    v = F.col("_body_v")
    df = df.withColumn("_content_v", F.try_variant_get(
        F.when(F.schema_of_variant(v).startswith("OBJECT"), v),
        "$.choices[0].message.content", "variant"))
    c = F.col("_content_v")
    df = df.withColumn("_content", F.when(F.schema_of_variant(c) == "STRING", c.cast("string")))
    code = F.col(status)
    error = (F.when(code == 200, F.when(F.col("_content").isNull(), "malformed_reply"))
              .when(code == 429, "rate_limited")
              .otherwise(F.concat(F.lit("http_"), code.cast("string"))))
    df = df.withColumn("error", error)
    return (df.withColumn("response", F.when(F.col("error").isNull(), F.col("_content")))
            .drop("_body_text", "_body_v", "_content_v", "_content"))


def unwrap_completion(replies: DataFrame) -> DataFrame:
    return with_unwrapped(replies).select("request_id", "document_id", "task", "attempt",
                                          "response", "error")


def final_completion_outcome(replies: DataFrame) -> DataFrame:
    """Final call per (document, task): greatest attempt, then newest, then greatest id.

    Only the final call's body is parsed, after the aggregation.
    """
    final = F.max(F.struct("attempt", "requested_at", "request_id", "status", "body"))
    settled = (replies
               .groupBy("document_id", "task")
               .agg(final.alias("f"), F.count(F.lit(1)).alias("attempts"),
                    F.count_if(F.col("status") == 429).alias("rate_limited")))
    flat = settled.select("document_id", "task", "attempts", "rate_limited",
                          F.col("f.status").alias("status"), F.col("f.body").alias("body"))
    return with_unwrapped(flat).select(
        "document_id", "task", "attempts", "rate_limited",
        F.coalesce(F.col("error"), F.lit("ok")).alias("outcome"), "response")


def completions_as_answers(replies: DataFrame) -> DataFrame:
    """Successful replies of the six analysis tasks as answer-history rows."""
    candidates = replies.filter(F.col("task").isin(*TASKS) & (F.col("status") == 200))
    unwrapped = with_unwrapped(candidates).select(
        "document_id", "task", "response", F.col("requested_at").alias("updated_at"), "error")
    return keep_rows(unwrapped, F.col("error").isNull()).drop("error")


def api_error_summary(replies: DataFrame) -> DataFrame:
    outcome = F.coalesce(F.col("error"), F.lit("ok"))
    return (with_unwrapped(replies)
            .select("task", utc_date(F.col("requested_at")).alias("day"), outcome.alias("outcome"))
            .groupBy("task", "day", "outcome")
            .agg(F.count(F.lit(1)).alias("calls")))


def token_usage_report(replies: DataFrame) -> DataFrame:
    """Prompt and completion tokens billed per task, from replies that report usage.

    Replies without usage are skipped inside the aggregate rather than by a filter, which
    would be pushed below the parse and parse every body twice.
    """
    parsed = replies.filter(F.col("status") == 200).withColumn("_v", _json_object(F.col("body")))

    def integer(path):
        field = F.try_variant_get(F.col("_v"), path, "variant")
        return F.when(F.schema_of_variant(field).isin(*INTEGER_SCHEMAS), field.cast("bigint"))

    usage = parsed.select("task", integer("$.usage.prompt_tokens").alias("p"),
                          integer("$.usage.completion_tokens").alias("c"))
    billed = F.col("p").isNotNull() & F.col("c").isNotNull()
    return (usage.groupBy("task")
            .agg(F.count_if(billed).alias("calls"),
                 F.sum(F.when(billed, F.col("p"))).alias("prompt_tokens"),
                 F.sum(F.when(billed, F.col("c"))).alias("completion_tokens"))
            .filter(F.col("calls") > 0))


def prompt_array(prompts: DataFrame, modality_name: str) -> Column:
    """The questions of one modality, one per task (copies collapse), as an array in the plan."""
    questions = (prompts.filter(F.col("modality") == modality_name).dropDuplicates(["task"])
                 .select(F.struct("task", "question", "reply_format", F.col("max_tokens").cast("int").alias("max_tokens"))
                         .alias("prompt")))
    return questions.agg(F.sort_array(F.collect_list("prompt"))).scalar()


def build_requests(texts: DataFrame, prompts: DataFrame) -> DataFrame:
    """One chat request per text and text question: question, newline, the whole text.

    Tasks in a column ``answered`` (array), if there is one, are left out.
    """
    answered = F.col("answered") if "answered" in texts.columns else F.lit(None).cast("array<string>")
    return (texts.filter(F.col("text").isNotNull())
            .select("document_id", "text", answered.alias("answered"), F.explode(prompt_array(prompts, "text")).alias("p"))
            .filter(~F.coalesce(F.array_contains("answered", F.col("p.task")), F.lit(False)))
            .select("document_id", F.col("p.task").alias("task"),
                    F.lit(SYSTEM_INSTRUCTION).alias("system"),
                    F.concat(F.col("p.question"), F.lit("\n"), F.col("text")).alias("user_content"),
                    F.col("p.max_tokens").alias("max_tokens")))


def build_image_requests(inbox: DataFrame, prompts: DataFrame) -> DataFrame:
    """One request per landed image and image question, with the bytes as base64."""
    images = inbox.filter(modality(F.col("path")) == "images")
    encoded = F.regexp_replace(F.base64(F.col("content")), r"[\r\n]", "")
    return (images.select("path", encoded.alias("image_base64"),
                          F.explode(prompt_array(prompts, "image")).alias("p"))
            .select("path", F.col("p.task").alias("task"), F.col("p.question").alias("question"),
                    F.col("p.reply_format").alias("reply_format"), "image_base64",
                    F.col("p.max_tokens").alias("max_tokens")))
