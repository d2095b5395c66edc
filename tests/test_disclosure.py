"""Audit of stored masks and masking of everyone's data. Letters, names and numbers are made up here."""

import json
import re

from missive.operators import disclosure
from missive.operators.gold import build_sender_analysis
from missive.operators.pii import detect_structured_pii
from missive.operators.answers import flatten_response, latest_response
from missive.plans import pii
from missive.sources.tables import read_table

ANSWERS = "document_id string, task string, response string, updated_at timestamp"


def places(text, value):
    """Where a value's words follow each other, tried at every position."""
    words = [w for w in re.split(r"[ \t\r\n,]+", value) if w]
    found = []
    for begin in range(len(text)):
        at = begin
        for i, word in enumerate(words):
            gap = at
            while i and gap < len(text) and text[gap] in " \t\r\n,":
                gap += 1
            if (i and gap == at) or not text.startswith(word, gap):
                break
            at = gap + len(word)
        else:
            found.append((begin, at))
    return found


def usable(values):
    trimmed = {(k, v.strip(" \t\r\n")) for k, v in values if v is not None}
    return {(k, v) for k, v in trimmed if len(v) >= 3 and v.strip(" \t\r\n,")}


def known(spark, tables_dir):
    """Values per document from the published results that define them."""
    letters, answers = (read_table(spark, tables_dir, name) for name in ("letter_texts", "model_answers"))
    found = {}
    for r in detect_structured_pii(letters).collect():
        found.setdefault(r.document_id, set()).add((r.kind, r.value))
    for r in build_sender_analysis(answers).collect():
        found.setdefault(r.document_id, set()).update((k, r[k]) for k in ("address", "email", "name", "phone"))
    for r in flatten_response(answers.where("task = 'sender'")).where("value_type = 'string'").collect():
        for part, kind in (("birth", "date_of_birth"), ("licen", "drivers_license")):
            if part in r.key.lower():
                found.setdefault(r.document_id, set()).add((kind, r.value))
    current = {(r.document_id, r.task): r.response for r in latest_response(answers).collect()}
    return letters, {d: usable(v) for d, v in found.items()}, current


def test_audit_equals_brute_force(spark, tables_dir):
    _, values, current = known(spark, tables_dir)
    expected = {(d, k, v) for (d, task), mask in current.items() if task == "mask" and mask is not None
                for k, v in values.get(d, ()) if places(mask, v)}
    found = [tuple(r) for r in pii.redaction_audit(spark, tables_dir).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected


def strings(value):
    if isinstance(value, str):
        return [value]
    members = [v for k, v in value.items() if k != "type"] if isinstance(value, dict) else value
    return [s for v in members for s in strings(v)] if isinstance(value, (dict, list)) else []


def test_anonymized_letters_equal_brute_force(spark, tables_dir):
    letters, values, current = known(spark, tables_dir)
    masked = {r.document_id: r.masked_text for r in pii.anonymize_letters(spark, tables_dir).collect()}
    rows = letters.collect()
    assert len(masked) == len(rows)
    shared = 0
    for row in rows:
        answer = (current.get((row.document_id, "pii")) or "").replace("```json", "").replace("```", "")
        try:
            listed = strings(json.loads(answer))
        except ValueError:
            listed = [line.partition(": ")[2] for line in answer.splitlines() if ": " in line]
        listed = usable(("", v) for v in listed)
        if row.text is None or not listed:
            assert masked[row.document_id] is None
            continue
        if len(row.text) > 20_000:
            assert len(masked[row.document_id]) == len(row.text)
            continue
        hidden = {i for _, v in listed | values.get(row.document_id, set()) for a, b in places(row.text, v) for i in range(a, b)}
        assert masked[row.document_id] == "".join(
            "*" if i in hidden and i - 1 in hidden and c not in "\r\n" else c for i, c in enumerate(row.text))
        shared += 1
    assert shared > 100


def test_masking_of_overlaps_and_line_breaks():
    mask = disclosure.mask_everywhere
    assert mask("at 12 Elm Street,\nLeeds now", ["12 Elm Street", "Street, Leeds"]) == "at 1*************\n***** now"
    assert mask("anananx", ["anan"]) == "a*****x"
    assert mask("AdaBob Ada", ["Ada", "Bob"]) == "A***** A**"
    assert mask("a.c abc", ["a.c"]) == "a** abc"


def test_listed_values():
    listed = disclosure.listed_values
    assert listed('[{"type": "name", "value": " Ada Marsh "}, {"more": {"x": ["+1 555", 5, "ab"]}}]') == ["Ada Marsh", "+1 555"]
    assert listed("Name: Ada: Marsh\r\nnothing here\nMail: a@b.org") == ["Ada: Marsh", "a@b.org"]
    assert listed('"Ada"') == ["Ada"] and listed("NaN") == [] and listed("") == []


def test_numbers_next_to_foreign_letters_are_no_phones(spark):
    letters = spark.createDataFrame([("a", "café555-1234 555-1234é ½555-1234 (555-1234)")], "document_id string, text string")
    assert [(r.value, r.occurrences) for r in detect_structured_pii(letters).collect()] == [("555-1234", 1)]
