"""More jobs against plain-Python statements: PII words, exposure, leaks, trends, replies."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict

from missive.operators import completions as C
from missive.operators import ocr as O
from missive.operators import pii as P
from missive.operators import reports as R
from missive.operators.gold import gold_tables
from missive.sources.tables import read_table
from tests import brute
from tests.test_answers import collect



def strip_edges(s):
    s = re.sub(r"^[\W_]+", "", s)
    return re.sub(r"[\W_]+$", "", s)


def final_ok_replies(tables_dir):
    groups = defaultdict(list)
    for r in brute.rows(tables_dir, "api_replies"):
        if r["task"] == "pii_tokens":
            groups[r["document_id"]].append(r)
    out = {}
    for d, rs in groups.items():
        last = max(rs, key=lambda r: (r["attempt"], brute.naive(r["requested_at"]), r["request_id"]))
        resp, err = brute.unwrap(last["status"], last["body"])
        if err is None:
            out[d] = resp
    return out


def ocr_words(tables_dir):
    for r in brute.rows(tables_dir, "ocr_results"):
        for p, page in enumerate(r["pages"] or []):
            for l, line in enumerate((page or {}).get("lines") or []):
                for w, word in enumerate((line or {}).get("words") or []):
                    if word is not None:
                        yield r["document_id"], p, l, w, word["text"]


def test_match_pii_words(spark, tables_dir):
    replies = final_ok_replies(tables_dir)
    tokens = defaultdict(set)
    for d, reply in replies.items():
        ok, v = brute.parse_one(reply)
        if ok and isinstance(v, list):
            for e in v:
                if isinstance(e, str):
                    tokens[d].update(t for t in (strip_edges(x) for x in e.split()) if t)
    want_tok, want_sub = [], []
    for d, p, l, w, text in ocr_words(tables_dir):
        if text is None:
            continue
        norm = strip_edges(text)
        if norm and norm in tokens.get(d, ()):
            want_tok.append((d, p, l, w, text))
        if text and d in replies and text in replies[d]:
            want_sub.append((d, p, l, w, text))
    ocr = read_table(spark, tables_dir, "ocr_results")
    api = read_table(spark, tables_dir, "api_replies")
    assert sorted(collect(O.match_pii_words(ocr, api))) == sorted(want_tok)
    assert sorted(collect(O.match_pii_words_substring(ocr, api))) == sorted(want_sub)


def test_pii_exposure_by_source(spark, tables_dir):
    acc = defaultdict(lambda: [0] * 6)
    for r in brute.rows(tables_dir, "documents"):
        kinds = {}
        for value in brute.detect(r["text"]):
            kind = brute.pii_kind(value)
            kinds[kind] = True
            if kind == "card" and brute.luhn(value):
                kinds["valid"] = True
        a = acc[(r["source"], r["lang"])]
        a[0] += 1
        for i, k in enumerate(["email", "phone", "card", "valid", "ssn"]):
            a[i + 1] += int(k in kinds)
    want = sorted(((s, l, *v) for (s, l), v in acc.items()), key=repr)
    got = collect(P.pii_exposure_by_source(read_table(spark, tables_dir, "documents")))
    assert sorted(got, key=repr) == want


def test_masked_text_leaks(spark, tables_dir):
    answers = brute.rows(tables_dir, "model_answers")
    cur = brute.current(answers)
    senders = {r[0]: dict(zip(brute.SENDER_COLUMNS, r[1:])) for r in brute.sender_analysis(answers)}
    want = []
    for (d, t), (resp, _, _) in cur.items():
        if t != "mask" or resp is None or d not in senders:
            continue
        leaked, checked = [], 0
        for field in ["email", "name", "phone"]:
            value = (senders[d][field] or "").strip()
            if len(value) >= 3:
                checked += 1
                if value in resp:
                    leaked.append(field)
        if leaked:
            want.append((d, sorted(leaked), checked))
    got = [(d, list(l), c) for d, l, c in collect(P.masked_text_leaks(
        read_table(spark, tables_dir, "model_answers")))]
    assert sorted(got) == sorted(want)


def test_monthly_category_trend(spark, tables_dir):
    answers = brute.rows(tables_dir, "model_answers")
    docs = {d: (c, g) for d, c, g, _ in brute.document_analysis(answers)}
    first = {}
    for r in brute.rows(tables_dir, "doc_registry"):
        ts = brute.naive(r["updated_at"])
        if ts is not None and (r["document_id"] not in first or ts < first[r["document_id"]]):
            first[r["document_id"]] = ts
    counts = Counter()
    for d, (c, g) in docs.items():
        if c and d in first:
            counts[(dt.date(first[d].year, first[d].month, 1), g)] += 1
    tables = gold_tables(read_table(spark, tables_dir, "model_answers"))
    got = collect(R.monthly_category_trend(tables["document_analysis"],
                                           read_table(spark, tables_dir, "doc_registry")))
    assert sorted(got, key=repr) == sorted(((m, g, n) for (m, g), n in counts.items()), key=repr)


def test_error_summary_and_stored_answers(spark, tables_dir):
    replies = brute.rows(tables_dir, "api_replies")
    summary, stored = Counter(), []
    for r in replies:
        resp, err = brute.unwrap(r["status"], r["body"])
        ts = brute.naive(r["requested_at"])
        summary[(r["task"], ts.date() if ts else None, err or "ok")] += 1
        if err is None and r["task"] in brute.TASKS:
            stored.append((r["document_id"], r["task"], resp, ts))
    api = read_table(spark, tables_dir, "api_replies")
    got = Counter({(t, d, o): n for t, d, o, n in collect(C.api_error_summary(api))})
    assert got == summary
    assert sorted(collect(C.completions_as_answers(api)), key=repr) == sorted(stored, key=repr)


def test_reply_json_is_standard(spark):
    # Made-up replies for the test: trailing prose and single quotes are not JSON.
    rows = [(1, "d", "t", 1, 200, json.dumps({"choices": [{"message": {"content": "ok"}}]}) + " x",
             dt.datetime(2024, 1, 1)),
            (2, "d", "t", 1, 200, "{'choices': []}", dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "request_id bigint, document_id string, task string, "
                                     "attempt int, status int, body string, requested_at timestamp")
    assert {r["error"] for r in C.unwrap_completion(df).collect()} == {"malformed_reply"}
