"""Model and recogniser runners with in-process test doubles (no network)."""

import json
import os

from pyspark.sql import functions as F

from missive.operators.inference import annotate_text, recognize_text, resume_annotation


def reply(content):
    return json.dumps({"choices": [{"message": {"content": content}}]})


class ScriptedModel:
    """A stand-in model whose behaviour depends on the letter text (made up for the test)."""

    def __init__(self):
        self.calls = {}

    def __call__(self, request):
        key = (request["user_content"], request["task"])
        self.calls[key] = self.calls.get(key, 0) + 1
        text = request["user_content"].split("\n", 1)[1]
        if text == "ok":
            return 200, reply("hi")
        if text == "empty":
            return 200, json.dumps({"choices": []})
        if text == "busy-once":
            return (429, "{}") if self.calls[key] == 1 else (200, reply("hi"))
        if text == "busy":
            return 429, "{}"
        return 500, "<html>oops</html>"


def test_annotate_text_retries_and_errors(spark):
    letters = spark.createDataFrame(
        [("a", "ok"), ("b", "empty"), ("c", "busy-once"), ("d", "busy"), ("e", "broken")],
        "document_id string, text string")
    prompts = spark.createDataFrame(
        [("classification", "text", "Complaint?", "text", 4000),
         ("classification", "image", "Complaint?", "json", 4000)],
        "task string, modality string, question string, reply_format string, max_tokens int")
    out = annotate_text(letters, prompts, ScriptedModel, partitions=2, max_attempts=3,
                        backoff_seconds=0)
    got = {r["document_id"]: (r["response"], r["error"], r["attempts"]) for r in out.collect()}
    assert got == {"a": ("hi", None, 1), "b": (None, "malformed_reply", 1),
                   "c": ("hi", None, 2), "d": (None, "rate_limited", 3),
                   "e": (None, "http_500", 1)}


def fail_on_empty():
    def recognise(image):
        if image["height"] <= 0:
            raise ValueError("cannot read an empty image")
        box = [0.0, 0.0, float(image["width"]), 0.0, float(image["width"]),
               float(image["height"]), 0.0, float(image["height"])]
        return [{"lines": [{"words": [{"text": "page", "box": box}]}]}]
    return recognise


def test_recognize_text_keeps_failures_per_row(spark):
    images = spark.createDataFrame(
        [("x", ("x.png", 2, 3, 3, 16, bytes(18))), ("y", ("y.png", -1, -1, -1, -1, b""))],
        "document_id string, image struct<origin:string,height:int,width:int,nChannels:int,"
        "mode:int,data:binary>")
    out = {r["document_id"]: r for r in recognize_text(images, fail_on_empty, partitions=2).collect()}
    assert out["x"]["pages"][0]["lines"][0]["words"][0]["text"] == "page"
    assert out["y"]["pages"] is None and "empty image" in out["y"]["error"]
    assert recognize_text(images, fail_on_empty).filter(F.col("error").isNull()).count() == 1


def test_rerun_asks_only_what_has_no_answer(spark, tmp_path):
    """The first model is busy with one of two letters; both models are made up for the test."""
    letters = spark.createDataFrame([("a", "ok"), ("b", "later")], "document_id string, text string")
    prompts = spark.createDataFrame([("subject", "text", "Topic?", "text", 10)],
                                    "task string, modality string, question string, reply_format string, max_tokens int")
    replies = str(tmp_path / "replies")

    def busy():
        return lambda request: (429, "{}") if request["user_content"].endswith("later") else (200, reply("first"))

    def working():
        return lambda request: (200, reply("second"))

    options = {"replies_path": replies, "max_attempts": 2, "backoff_seconds": 0}
    answers = lambda model: {r.document_id: r.response for r in
                             annotate_text(letters, prompts, model, **options).collect()}
    assert answers(busy) == {"a": "first", "b": None}
    assert answers(working) == {"a": "first", "b": "second"}
    assert answers(busy) == {"a": "first", "b": "second"}
    assert spark.read.parquet(replies).count() == 4


ONE_PROMPT = [("subject", "text", "Topic?", "text", 10), ("category", "text", "Kind?", "text", 10)]
PROMPTS = "task string, modality string, question string, reply_format string, max_tokens int"
ANSWERS = "document_id string, task string, response string, updated_at timestamp"


def test_resumed_run_asks_only_open_questions(spark, tmp_path):
    """The letters and the models' replies are made up for the test."""
    letters = spark.createDataFrame([("a", "ok"), ("b", "ok"), ("c", "broken"), ("d", None)], "document_id string, text string")
    prompts = spark.createDataFrame(ONE_PROMPT, PROMPTS)
    history = spark.createDataFrame([("a", "subject", "known", None), ("b", "subject", None, None),
                                     ("b", "Category", "other task", None)], ANSWERS)
    run = lambda known, name: {(r.document_id, r.task): (r.response, r.error) for r in resume_annotation(
        letters, prompts, known, ScriptedModel, str(tmp_path / name), backoff_seconds=0).collect()}
    first = run(history, "first")
    assert first == {("a", "category"): ("hi", None), ("b", "subject"): ("hi", None), ("b", "category"): ("hi", None),
                     ("c", "subject"): (None, "http_500"), ("c", "category"): (None, "http_500")}
    grown = history.unionByName(spark.createDataFrame([(*key, answer, None) for key, (answer, _) in first.items()], ANSWERS))
    failed = {key: outcome for key, outcome in first.items() if outcome[1]}
    assert run(grown, "second") == failed and run(grown, "first") == failed


def test_a_lost_task_repeats_no_answered_call(spark, tmp_path):
    """The model, made up for the test, notes its calls in a file and dies in the middle of the task."""
    calls = tmp_path / "calls"

    def dying():
        def answer(request):
            with open(calls, "a+") as notes:
                notes.seek(0)
                if len(notes.readlines()) == 25:
                    notes.write("died\n")
                    notes.flush()
                    os._exit(1)
                notes.write(request["user_content"].split("\n")[1] + "\n")
            return 200, reply("hi")
        return answer

    letters = spark.range(40).selectExpr("cast(id as string) document_id", "concat('letter ', id) text")
    prompts = spark.createDataFrame(ONE_PROMPT[:1], PROMPTS)
    run = lambda: resume_annotation(letters, prompts, spark.createDataFrame([], ANSWERS), dying, str(tmp_path / "replies"),
                                    partitions=1, keep_every=5)
    try:
        found = run().collect()
    except Exception:  # a local master doesn't repeat tasks, so the run itself is repeated
        found = run().collect()
    assert sorted(int(r.document_id) for r in found if r.response == "hi") == list(range(40))
    asked = calls.read_text().split("\n")[:-1]
    assert asked.count("died") == 1 and len(asked) == 41
