"""Complaint cases and the check of sender details, against plain Python and on small rows."""

import datetime as dt

from missive.operators.reports import complaint_cases as join_cases
from missive.operators.reports import unsupported_sender_values
from missive.plans.reports import complaint_cases, verify_sender_answers
from tests import brute

FIELDS = ["address", "email", "name", "phone", "state", "town", "country", "zip_code"]


def test_complaint_cases(spark, tables_dir):
    answers = brute.rows(tables_dir, "model_answers")
    emails = {row[0]: (row[2] or "").strip().lower() or None for row in brute.sender_analysis(answers)}
    arrived = {}
    for row in brute.rows(tables_dir, "doc_registry"):
        if row["updated_at"] is not None:
            at = brute.naive(row["updated_at"])
            arrived[row["document_id"]] = min(at, arrived.get(row["document_id"], at))
    cases, last = [], {}
    complaints = [(arrived.get(d), d, category) for d, verdict, category, _ in brute.document_analysis(answers) if verdict]
    for at, document, category in sorted(complaints, key=lambda c: (c[0] or dt.datetime.max, c[1])):
        email = emails.get(document)
        case = last.get(email) if email and at else None
        if case is None or at - case["times"][-1] > dt.timedelta(days=30):
            case = {"id": document, "email": email, "times": [], "n": 0, "categories": set()}
            cases.append(case)
            if email and at:
                last[email] = case
        case["n"] += 1
        case["times"] += [at] if at else []
        case["categories"] |= {category} - {None}
    want = [(c["id"], c["email"], c["n"], *((c["times"][0], c["times"][-1]) if c["times"] else (None, None)),
             sorted(c["categories"])) for c in cases]
    got = [tuple(r) for r in complaint_cases(spark, tables_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert any(c["n"] > 1 for c in cases)


def test_gap_between_complaints(spark):
    """Exactly 30 days still join, a microsecond more does not. The sender is made up."""
    start = dt.datetime(2024, 1, 1)
    times = [start, start + dt.timedelta(days=30), start + dt.timedelta(days=60, microseconds=1)]
    registry = spark.createDataFrame([(str(i), t) for i, t in enumerate(times)], "document_id string, updated_at timestamp")
    documents = spark.createDataFrame([(str(i), None, "Ada@example.org ") for i in range(4)],
                                      "document_id string, category string, email string")
    found = {r.case_id: r.complaints for r in join_cases(documents, registry).collect()}
    assert found == {"0": 2, "2": 1, "3": 1}


def plain_words(text):
    return "".join(c.lower() if c.isalnum() else " " for c in text).split()


def test_sender_details_missing_from_letters(spark, tables_dir):
    letters = {r["document_id"]: plain_words(r["text"]) for r in brute.rows(tables_dir, "letter_texts")
               if r["text"] is not None}
    want = []
    for document, *values in brute.sender_analysis(brute.rows(tables_dir, "model_answers")):
        for field, value in zip(FIELDS, values):
            if document in letters and value is not None and (words := plain_words(value)):
                text = letters[document]
                if not any(text[i:i + len(words)] == words for i in range(len(text))):
                    want.append((document, field, value))
    got = [tuple(r) for r in verify_sender_answers(spark, tables_dir).collect()]
    assert sorted(got) == sorted(want) and got


def test_whole_words_are_compared(spark):
    senders = spark.createDataFrame([("a", "501", "ADA\nMarsh"), ("b", "00501", "--"), ("c", "1", None)],
                                    "document_id string, zip_code string, name string")
    letters = spark.createDataFrame([("a", "Zip 00501, Ada Marsh"), ("b", "Zip: 00501."), ("c", "")],
                                    "document_id string, text string")
    assert sorted(map(tuple, unsupported_sender_values(senders, letters).collect())) == [
        ("a", "zip_code", "501"), ("c", "zip_code", "1")]
