"""Answer-history and gold queries against the plain-Python statements in brute.py."""

from collections import Counter

from pyspark.sql import functions as F

from missive.operators import answers as A
from missive.operators import gold as G
from missive.sources.tables import read_table
from tests import brute


def collect(df):
    return [tuple(brute.naive(v) if hasattr(v, "tzinfo") else v for v in r) for r in df.collect()]


def answers_of(spark, tables_dir):
    return read_table(spark, tables_dir, "model_answers")


def test_latest_response(spark, tables_dir):
    got = sorted(collect(A.latest_response(answers_of(spark, tables_dir))), key=repr)
    cur = brute.current(brute.rows(tables_dir, "model_answers"))
    want = sorted([(d, t, r, ts, n) for (d, t), (r, ts, n) in cur.items()], key=repr)
    assert got == want


def test_answer_shape_profile(spark, tables_dir):
    got = Counter({(t, s, f): n for t, s, f, n in collect(
        A.answer_shape_profile(answers_of(spark, tables_dir)))})
    want = Counter()
    for r in brute.rows(tables_dir, "model_answers"):
        resp = r["response"]
        if resp is None:
            shape = "null"
        else:
            ok, v = brute.parse_one(brute.clean(resp))
            shape = ("object" if isinstance(v, dict) else "array" if isinstance(v, list)
                     else "scalar") if ok else "text"
        want[(r["task"], shape, resp is not None and "```" in resp)] += 1
    assert got == want


def test_flatten_response(spark, tables_dir):
    got = sorted(collect(A.flatten_response(answers_of(spark, tables_dir))), key=repr)
    cur = brute.current(brute.rows(tables_dir, "model_answers"))
    want = sorted([(d, t, *leaf) for (d, t), (resp, _, _) in cur.items()
                   for leaf in brute.answer_leaves(resp)], key=repr)
    assert got == want


def test_document_analysis(spark, tables_dir):
    got = sorted(collect(G.build_document_analysis(answers_of(spark, tables_dir))), key=repr)
    want = sorted(brute.document_analysis(brute.rows(tables_dir, "model_answers")), key=repr)
    assert got == want


def test_sender_analysis(spark, tables_dir):
    got = sorted(collect(G.build_sender_analysis(answers_of(spark, tables_dir))), key=repr)
    want = sorted(brute.sender_analysis(brute.rows(tables_dir, "model_answers")), key=repr)
    assert got == want


def test_split_array_valued(spark, tables_dir):
    got = sorted(collect(G.split_array_valued(answers_of(spark, tables_dir))), key=repr)
    cur = brute.current(brute.rows(tables_dir, "model_answers"))
    want = sorted([(d, r, brute.reject_reason(r)) for (d, t), (r, _, _) in cur.items()
                   if t == "sender" and brute.reject_reason(r)], key=repr)
    assert got == want


def test_single_resolvers_agree_with_combined(spark, tables_dir):
    answers = answers_of(spark, tables_dir)
    combined = G.build_document_analysis(answers)
    verdicts = G.resolve_verdict(answers).withColumnRenamed("is_complaint", "v")
    categories = G.resolve_category(answers).withColumnRenamed("category", "g")
    joined = (combined.join(verdicts, "document_id", "left").join(categories, "document_id", "left")
              .filter(~F.col("is_complaint").eqNullSafe(F.col("v"))
                      | ~F.col("category").eqNullSafe(F.col("g"))))
    assert joined.count() == 0


def test_incomplete_and_route(spark, tables_dir):
    registry = read_table(spark, tables_dir, "doc_registry")
    answers = answers_of(spark, tables_dir)
    answered = {}
    seen = set()
    for r in brute.rows(tables_dir, "model_answers"):
        if r["task"] in brute.TASKS:
            seen.add(r["document_id"])
            if r["response"] is not None:
                answered.setdefault(r["document_id"], set()).add(r["task"])
    ids = {r["document_id"] for r in brute.rows(tables_dir, "doc_registry")}
    want_inc = sorted((d, sorted(set(brute.TASKS) - answered.get(d, set())),
                       len(set(brute.TASKS) - answered.get(d, set())))
                      for d in ids if answered.get(d, set()) != set(brute.TASKS))
    got_inc = sorted((d, list(m), n) for d, m, n in collect(A.incomplete_documents(registry, answers)))
    assert got_inc == want_inc
    want_route = sorted((d, len(answered.get(d, ())),
                         "unprocessed" if d not in seen else
                         "processed" if len(answered.get(d, ())) == 6 else "failed") for d in ids)
    assert sorted(collect(A.route_outcome(registry, answers))) == want_route


def test_gold_tables_in_one_pass_equal_the_single_jobs(spark, tables_dir):
    answers = answers_of(spark, tables_dir)
    tables = G.gold_tables(answers)
    for name, single in [("document_analysis", G.build_document_analysis(answers)),
                         ("sender_analysis", G.build_sender_analysis(answers)),
                         ("sender_rejects", G.split_array_valued(answers))]:
        assert sorted(collect(tables[name]), key=repr) == sorted(collect(single), key=repr)


def test_rerun_loops_count_distinct_answers_by_short_identities(spark):
    long = "x" * 5000
    texts = [None, None, "", "a", "a", "y" * 43, "y" * 44, long, long, long + " "]
    rows = [("d", "pii", text) for text in texts] + [(None, None, None)] * 5 + [("few", "pii", long)] * 4
    answers = spark.createDataFrame(rows, "document_id string, task string, response string").withColumn(
        "updated_at", F.lit(None).cast("timestamp"))
    assert {tuple(r) for r in A.rerun_loops(answers).collect()} == {
        ("d", "pii", 10, None, None, 6), (None, None, 5, None, None, 0)}
    assert answers.select(F.max(F.octet_length(A.short_identity(F.col("response"))))).first()[0] == 44
