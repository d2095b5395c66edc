"""Plain-Python statements of what the answer, reply and text queries return.

They read the input tables with PyArrow and follow the definitions row by row, with no
Spark, so that the Spark jobs are checked against an independent implementation.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

TASKS = ["classification", "pii", "sender", "category", "subject", "mask"]


def rows(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def naive(ts):
    if ts is None:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


def clean(s):
    return None if s is None else s.replace("```json", "").replace("```", "")


def _reject(_):
    raise ValueError("not standard JSON")


def parse_one(s):
    """(True, value) when s is exactly one standard JSON value."""
    if s is None:
        return False, None
    try:
        return True, json.loads(s.strip(), parse_constant=_reject)
    except (ValueError, RecursionError):
        return False, None


def current(answers):
    """{(doc, task): (response, updated_at, n)} as the current-answer rule picks them."""
    groups = defaultdict(list)
    for r in answers:
        groups[(r["document_id"], r["task"])].append(r)
    out = {}
    low = dt.datetime.min
    for key, rs in groups.items():
        nonnull = [r for r in rs if r["response"] is not None]
        if nonnull:
            best = max(nonnull, key=lambda r: (r["updated_at"] is not None,
                                               naive(r["updated_at"]) or low, r["response"]))
            out[key] = (best["response"], naive(best["updated_at"]), len(rs))
        else:
            ts = [naive(r["updated_at"]) for r in rs if r["updated_at"] is not None]
            out[key] = (None, max(ts) if ts else None, len(rs))
    return out


def vtype(v):
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def vtext(v):
    t = vtype(v)
    if t == "boolean":
        return "true" if v else "false"
    if t in ("string", "number"):
        return str(v)
    return None


def leaves(obj):
    out = []

    def walk(o, depth, prefix):
        for k, v in o.items():
            path = prefix + [k]
            if isinstance(v, dict) and depth < 3:
                walk(v, depth + 1, path)
            else:
                out.append((".".join(path), k, vtype(v), vtext(v)))

    if isinstance(obj, dict):
        walk(obj, 1, [])
    return out


def answer_leaves(response):
    ok, v = parse_one(clean(response))
    return leaves(v) if ok else []


def pick(cands, exact):
    if not cands:
        return None
    return max(cands, key=lambda c: (c[0] == exact, c[0], c[1]))[1]


def label(response, token):
    cands = [(k.lower(), val) for _, k, t, val in answer_leaves(response)
             if t == "string" and token in k.lower()]
    return pick(cands, token)


def yes_no(s):
    t = s.strip()
    if t.endswith("."):
        t = t[:-1]
    t = t.lower()
    return True if t in ("yes", "true") else False if t in ("no", "false") else None


def verdict(response):
    if response is None:
        return None
    cleaned = clean(response)
    ok, v = parse_one(cleaned)
    if ok and isinstance(v, dict) and v:
        cand = v[max(v)]
    elif ok and isinstance(v, (str, bool)):
        cand = v
    else:
        cand = cleaned
    if isinstance(cand, bool):
        return cand
    if isinstance(cand, str):
        return yes_no(cand)
    return None


SENDER_COLUMNS = ["address", "email", "name", "phone", "state", "town", "country", "zip_code"]


def sender_row(response):
    ok, v = parse_one(clean(response))
    lv = [(k.lower(), val) for _, k, t, val in (leaves(v) if ok else [])
          if t in ("string", "number", "boolean")]

    def is_email(k):
        return "mail" in k.replace("mailing", "")

    tests = {"email": is_email, "address": lambda k: "address" in k and not is_email(k),
             "zip_code": lambda k: "zip" in k}
    out = []
    for col in SENDER_COLUMNS:
        test = tests.get(col, lambda k, c=col: c in k)
        out.append(pick([(k, val) for k, val in lv if test(k)], col))
    return out


def reject_reason(response):
    ok, v = parse_one(clean(response))
    if not ok:
        return None
    if isinstance(v, list):
        return "top_level_array"
    if isinstance(v, dict) and any(t == "array" for _, _, t, _ in leaves(v)):
        return "array_value"
    return None


def document_analysis(answers):
    cur = current(answers)
    docs = {d for d, t in cur if t in ("classification", "category", "subject")}
    out = []
    for d in docs:
        c = cur.get((d, "classification"), (None,))[0]
        g = cur.get((d, "category"), (None,))[0]
        s = cur.get((d, "subject"), (None,))[0]
        out.append((d, verdict(c), label(g, "category"), label(s, "subject")))
    return out


def sender_analysis(answers):
    cur = current(answers)
    out = []
    for (d, t), (resp, _, _) in cur.items():
        if t == "sender" and reject_reason(resp) is None:
            out.append((d, *sender_row(resp)))
    return out


def unwrap(status, body):
    if status == 200:
        ok, v = parse_one(body)
        if ok and isinstance(v, dict):
            try:
                content = v["choices"][0]["message"]["content"]
            except (KeyError, IndexError, TypeError):
                content = None
            if isinstance(content, str):
                return content, None
        return None, "malformed_reply"
    if status == 429:
        return None, "rate_limited"
    return None, f"http_{status}"


# Machine-shaped personal data, in Python's regular expression dialect; letters of any script count.
PII = re.compile(
    r"[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"
    r"|(?<![^\W_])(?:[0-9]{16}|[0-9]{4}[ -][0-9]{4}[ -][0-9]{4}[ -][0-9]{4})(?![^\W_])"
    r"|(?<![^\W_])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![^\W_])"
    r"|(?<![^\W_])(?:\+1 )?(?:\([0-9]{3}\) |[0-9]{3}[-.])?[0-9]{3}[-.][0-9]{4}(?![^\W_])")


def pii_kind(v):
    if "@" in v:
        return "email"
    if re.fullmatch(r"\d{16}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}", v):
        return "card"
    if re.fullmatch(r"\d{3}-\d{2}-\d{4}", v):
        return "ssn"
    return "phone"


def luhn(v):
    digits = [int(c) for c in v if c.isdigit()]
    total = 0
    for i, d in enumerate(reversed(digits)):
        if i % 2 == 1:
            d = d * 2 - 9 if d * 2 > 9 else d * 2
        total += d
    return total % 10 == 0


def detect(text):
    if not text:
        return {}
    counts = defaultdict(int)
    for m in PII.finditer(text):
        counts[m.group(0)] += 1
    return counts


def redact(text):
    if text is None:
        return None
    for v in sorted(detect(text), key=lambda x: (-len(x), x)):
        text = text.replace(v, v[0] + "*" * (len(v) - 1))
    return text
