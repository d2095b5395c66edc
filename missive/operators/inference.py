"""Asking user-supplied models about every document, as distributed Spark jobs.

A *client factory* is a picklable callable returning a client; it is called once per task
(partition), so connections are reused across rows. Clients are callables:

* text and vision models: ``client(request: dict) -> (status: int, body: str)`` where the
  body is a chat-completion reply; HTTP 429 is retried with exponential back-off up to
  ``max_attempts``; any other failure becomes a per-row error, never a failed job;
* text recognisers: ``recognizer(image: dict) -> pages`` (the nested OCR structure).

Every attempt is kept as a reply row (like ``api_replies``), so the settled answers come from
the same unwrapping and retry settlement as stored replies. The number of partitions bounds
how many calls run at once, which is how a rate limit is respected.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from functools import reduce

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missive.operators.completions import build_image_requests, build_requests, with_unwrapped
from missive.session import local_path
from missive.sources.tables import read_or_empty

REPLY_SCHEMA = ("document_id string, task string, attempt int, status int, body string, "
                "requested_at timestamp")
STORED_REPLY = pa.schema({"document_id": pa.string(), "task": pa.string(), "attempt": pa.int32(), "status": pa.int32(),
                          "body": pa.string(), "requested_at": pa.timestamp("us", "UTC")})
REPLY_COLUMNS = STORED_REPLY.names
OCR_SCHEMA = ("document_id string, pages array<struct<lines:array<struct<words:array<struct<"
              "text:string,box:array<double>>>>>>>, error string")


def _call_with_retries(client, request, max_attempts, backoff_seconds):
    out = []
    for attempt in range(1, max_attempts + 1):
        started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        try:
            status, body = client(request)
        except Exception as exc:
            status, body = 599, f"client error: {type(exc).__name__}"
        out.append((attempt, int(status), body, started))
        if status != 429:
            break
        if attempt < max_attempts and backoff_seconds:
            time.sleep(backoff_seconds * (2 ** (attempt - 1)))
    return out


class ReplyJournal:
    """Replies of one task, written to shared storage while the task runs.

    When the task is lost, the attempt that replaces it finds them here and asks only the rest.
    ``folder`` is a path or URI that pyarrow can open on every executor.
    """

    def __init__(self, folder: str, part: int):
        self.files, root = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), local_path(folder))
        self.folder = f"{root}/part={part}"
        self.files.create_dir(self.folder, recursive=True)

    def stored(self) -> pd.DataFrame:
        found = [f.path for f in self.files.get_file_info(fs.FileSelector(self.folder)) if f.path.endswith(".parquet")]
        tables = [pq.ParquetFile(self.files.open_input_file(path)).read() for path in found]
        return pa.concat_tables([STORED_REPLY.empty_table(), *tables]).to_pandas()

    def write(self, replies: list[tuple]) -> None:
        """One complete file at a time: it gets its final name once it is written."""
        table = pa.Table.from_pylist([dict(zip(REPLY_COLUMNS, reply)) for reply in replies], STORED_REPLY)
        name = uuid.uuid4().hex
        with self.files.open_output_stream(f"{self.folder}/_{name}") as out:
            pq.write_table(table, out)
        self.files.move(f"{self.folder}/_{name}", f"{self.folder}/{name}.parquet")


def ask_model(requests: DataFrame, client_factory, id_col: str, fields: list[str], journal: str | None = None,
              max_attempts: int = 5, backoff_seconds: float = 1.0, keep_every: int = 20) -> DataFrame:
    """Send every request to the model; one reply row per attempt.

    With ``journal``, a folder for this run alone, a task stores its replies there after every
    ``keep_every`` requests. The requests must then reach the same tasks again when a task is repeated,
    as they do after ``repartition`` by their id.
    """
    def run(batches):
        client = client_factory()
        kept = ReplyJournal(journal, TaskContext.get().partitionId()) if journal else None
        stored = kept.stored() if kept else STORED_REPLY.empty_table().to_pandas()
        asked = set(zip(stored["document_id"], stored["task"]))
        yield stored
        for frame in batches:
            waiting = [record for record in frame.to_dict("records") if (record[id_col], record["task"]) not in asked]
            for start in range(0, len(waiting), keep_every):
                replies = [(record[id_col], record["task"], *reply) for record in waiting[start:start + keep_every]
                           for reply in _call_with_retries(client, {k: record[k] for k in fields}, max_attempts,
                                                           backoff_seconds)]
                if kept:
                    kept.write(replies)
                yield pd.DataFrame(replies, columns=REPLY_COLUMNS)

    return requests.mapInPandas(run, REPLY_SCHEMA)


def settle_replies(replies: DataFrame) -> DataFrame:
    """The latest attempt of every request as ``document_id, task, response, error, updated_at``."""
    final = F.max(F.struct("requested_at", "attempt", "status", "body"))
    settled = replies.groupBy("document_id", "task").agg(final.alias("f"),
                                                         F.count(F.lit(1)).alias("attempts"))
    flat = settled.select("document_id", "task", "attempts", F.col("f.status").alias("status"),
                          F.col("f.body").alias("body"), F.col("f.requested_at").alias("updated_at"))
    return with_unwrapped(flat).select("document_id", "task", "response", "error", "attempts",
                                       "updated_at")


def spread_documents(documents: DataFrame, id_col: str, partitions: int | None) -> DataFrame:
    """Documents dealt to tasks by their id. The number of tasks bounds how many calls run at once."""
    return documents.repartition(partitions or documents.sparkSession.sparkContext.defaultParallelism, id_col)


def answered_tasks(answers: DataFrame) -> DataFrame:
    """(document_id, answered): the tasks that have an answer, per document."""
    return (answers.where("response is not null").groupBy("document_id")
            .agg(F.collect_set("task").alias("answered")))


def answer_requests(requests: DataFrame, client_factory, fields: list[str],
                    replies_path: str | None = None, **options) -> DataFrame:
    """Ask the model and settle its replies. With ``replies_path`` the replies are stored there while the
    tasks run, and the result settles all that are stored."""
    if not replies_path:
        return settle_replies(ask_model(requests, client_factory, "document_id", fields, **options))
    journal = f"{replies_path.rstrip('/')}/run={uuid.uuid4().hex}"
    ask_model(requests, client_factory, "document_id", fields, journal, **options).write.format("noop").mode("overwrite").save()
    return settle_replies(stored_replies(requests.sparkSession, replies_path))


def stored_replies(spark: SparkSession, replies_path: str) -> DataFrame:
    return read_or_empty(spark, replies_path, REPLY_SCHEMA).select(REPLY_COLUMNS)


TEXT_FIELDS = ["task", "system", "user_content", "max_tokens"]
IMAGE_FIELDS = ["task", "question", "reply_format", "image_base64", "max_tokens"]


def annotate_text(texts: DataFrame, prompts: DataFrame, client_factory, partitions: int | None = None,
                  replies_path: str | None = None, answers: DataFrame | None = None, **options) -> DataFrame:
    """Ask a user-supplied language model about every letter: every text question that has no answer yet.

    Answers are looked for in ``answers``, an answer history, and among the replies stored at
    ``replies_path``. A question that ended in an error is asked again and the later reply counts. Letters
    are dealt to tasks before their questions are added, so a text doesn't move once for every question.
    """
    texts = texts.where("text is not null")
    known = [answers.select("document_id", "task", "response")] if answers is not None else []
    if replies_path:
        known.append(settle_replies(stored_replies(texts.sparkSession, replies_path)).select(
            "document_id", "task", "response"))
    if known:
        texts = texts.join(answered_tasks(reduce(DataFrame.unionByName, known)), "document_id", "left")
    requests = build_requests(spread_documents(texts, "document_id", partitions), prompts)
    return answer_requests(requests, client_factory, TEXT_FIELDS, replies_path, **options)


def annotate_images(inbox: DataFrame, prompts: DataFrame, client_factory, partitions: int | None = None,
                    **options) -> DataFrame:
    """Ask every image question about every landed image with a user-supplied vision model."""
    requests = build_image_requests(spread_documents(inbox, "path", partitions), prompts)
    return answer_requests(requests.withColumnRenamed("path", "document_id"), client_factory, IMAGE_FIELDS, **options)


def resume_annotation(texts: DataFrame, prompts: DataFrame, answers: DataFrame, client_factory, replies_path: str,
                      **options) -> DataFrame:
    """Ask only what the answer history leaves open: document_id, task, response, error and updated_at of
    every open question. Rows with a response belong into the history, so that a later run skips them.

    ``replies_path`` keeps this run's replies; give it again to go on after a crash without repeating a
    call that was answered.
    """
    settled = annotate_text(texts, prompts, client_factory, replies_path=replies_path, answers=answers, **options)
    answered = answers.where("response is not null").select("document_id", "task")
    return settled.join(answered, ["document_id", "task"], "left_anti").select(
        "document_id", "task", "response", "error", "updated_at")


def recognize_text(page_images: DataFrame, recognizer_factory, partitions: int | None = None) -> DataFrame:
    """Words and boxes of every page image from a user-supplied recogniser.

    A recogniser failure on one image yields null pages and the error, not a failed job.
    """
    def run(batches):
        recognizer = recognizer_factory()
        for frame in batches:
            out = []
            for rec in frame.to_dict("records"):
                try:
                    out.append((rec["document_id"], recognizer(rec["image"]), None))
                except Exception as exc:
                    out.append((rec["document_id"], None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["document_id", "pages", "error"])

    images = spread_documents(page_images.select("document_id", "image"), "document_id", partitions)
    return images.mapInPandas(run, OCR_SCHEMA)
