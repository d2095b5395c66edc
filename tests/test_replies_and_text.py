"""Reply, personal-data, file and OCR queries against plain-Python statements."""

import base64
import datetime as dt
from collections import Counter, defaultdict

from missive.operators import completions as C
from missive.operators import ocr as O
from missive.operators import pii as P
from missive.sources import files as Fs
from missive.sources.tables import read_table
from tests import brute
from tests.test_answers import collect


def test_unwrap_completion(spark, tables_dir):
    got = sorted(collect(C.unwrap_completion(read_table(spark, tables_dir, "api_replies"))), key=repr)
    want = sorted([(r["request_id"], r["document_id"], r["task"], r["attempt"],
                    *brute.unwrap(r["status"], r["body"]))
                   for r in brute.rows(tables_dir, "api_replies")], key=repr)
    assert got == want


def test_final_completion_outcome(spark, tables_dir):
    got = sorted(collect(C.final_completion_outcome(read_table(spark, tables_dir, "api_replies"))),
                 key=repr)
    groups = defaultdict(list)
    for r in brute.rows(tables_dir, "api_replies"):
        groups[(r["document_id"], r["task"])].append(r)
    want = []
    for (d, t), rs in groups.items():
        last = max(rs, key=lambda r: (r["attempt"], brute.naive(r["requested_at"]), r["request_id"]))
        resp, err = brute.unwrap(last["status"], last["body"])
        want.append((d, t, len(rs), sum(r["status"] == 429 for r in rs), err or "ok", resp))
    assert got == sorted(want, key=repr)


def test_token_usage(spark, tables_dir):
    got = sorted(collect(C.token_usage_report(read_table(spark, tables_dir, "api_replies"))))
    acc = defaultdict(lambda: [0, 0, 0])
    for r in brute.rows(tables_dir, "api_replies"):
        if r["status"] != 200:
            continue
        ok, v = brute.parse_one(r["body"])
        usage = v.get("usage") if ok and isinstance(v, dict) else None
        if not isinstance(usage, dict):
            continue
        p, c = usage.get("prompt_tokens"), usage.get("completion_tokens")
        if all(isinstance(x, int) and not isinstance(x, bool) for x in (p, c)):
            a = acc[r["task"]]
            a[0] += 1
            a[1] += p
            a[2] += c
    assert got == sorted((t, *v) for t, v in acc.items())


def test_detect_and_redact(spark, tables_dir):
    texts = read_table(spark, tables_dir, "letter_texts")
    got = sorted(collect(P.detect_structured_pii(texts)), key=repr)
    want = []
    letters = brute.rows(tables_dir, "letter_texts")
    for r in letters:
        for value, n in brute.detect(r["text"]).items():
            kind = brute.pii_kind(value)
            want.append((r["document_id"], kind, value, n,
                         brute.luhn(value) if kind == "card" else None))
    assert got == sorted(want, key=repr)
    masked = dict(collect(P.redact_structured_pii(texts)))
    for r in letters:
        assert masked[r["document_id"]] == brute.redact(r["text"])
        if r["text"] is not None:
            assert len(masked[r["document_id"]]) == len(r["text"])


def test_redaction_laws_on_made_up_text(spark):
    # Made-up contact details for the test, not real people.
    rows = [("a", "Mail ada@example.org or call +1 (202) 555-0100; card 4111 1111 1111 1111."),
            ("b", "Host 10.0.0.12 token deadbeef4111111111111111 date 2024-04-28 and 12345678901234567"),
            ("c", None), ("d", ""), ("e", "SSN 000-12-3456 and 202.555.0199 and ada@example.org")]
    df = spark.createDataFrame(rows, "document_id string, text string")
    found = Counter((d, k) for d, k, *_ in collect(P.detect_structured_pii(df)))
    assert found == Counter({("a", "email"): 1, ("a", "phone"): 1, ("a", "card"): 1,
                             ("e", "ssn"): 1, ("e", "phone"): 1, ("e", "email"): 1})
    masked = dict(collect(P.redact_structured_pii(df)))
    def mask(v):
        return v[0] + "*" * (len(v) - 1)
    assert masked["a"] == (f"Mail {mask('ada@example.org')} or call {mask('+1 (202) 555-0100')}; "
                           f"card {mask('4111 1111 1111 1111')}.")
    assert masked["b"] == rows[1][1]
    assert masked["c"] is None and masked["d"] == ""


def test_read_text_documents(spark, tables_dir):
    got = {p: (t, e) for p, t, e in collect(Fs.read_text_documents(
        read_table(spark, tables_dir, "inbox_files")))}
    import csv
    import io
    for r in brute.rows(tables_dir, "inbox_files"):
        name = r["path"].rsplit("/", 1)[-1]
        ext = ("." + name.rsplit(".", 1)[-1].lower()) if "." in name else ""
        if ext not in (".txt", ".csv"):
            assert r["path"] not in got
            continue
        try:
            text = bytes(r["content"]).decode("utf-8")
        except UnicodeDecodeError:
            assert got[r["path"]] == (None, "invalid_utf8")
            continue
        records = list(csv.reader(io.StringIO(text, newline="")))
        want = "".join(",".join(rec) + "\n" for rec in records)
        assert got[r["path"]] == (want, None), r["path"]


def test_derive_identity(spark, tables_dir):
    run_ts = dt.datetime(2024, 5, 17, 8, 41, 9, 215000)
    got = collect(Fs.derive_identity(read_table(spark, tables_dir, "inbox_files"), run_ts))
    assert len({g[4] for g in got}) == len(got)
    for path, stem, ext, stamped, _ in got:
        name = path.rsplit("/", 1)[-1]
        if "." in name[1:]:
            want_ext = name[name.rfind("."):]
            want_stem = name[:name.rfind(".")]
        else:
            want_ext, want_stem = None, name
        assert (stem, ext) == (want_stem, want_ext)
        assert stamped == want_stem + "_2024-05-17T08:41:09.215" + (want_ext or "")


def test_ocr_text_and_words(spark, tables_dir):
    ocr = read_table(spark, tables_dir, "ocr_results")
    got_text = {d: (t, n) for d, t, n, _ in collect(O.ocr_to_text(ocr))}
    n_words = 0
    for r in brute.rows(tables_dir, "ocr_results"):
        if r["pages"] is None:
            assert got_text[r["document_id"]] == (None, 0)
            continue
        lines, used = [], 0
        for page in r["pages"]:
            if page is None:
                continue
            for line in page["lines"] or []:
                words = [w["text"] for w in ((line or {}).get("words") or [])
                         if w is not None and w["text"] is not None]
                used += len(words)
                lines.append(" ".join(words))
            n_words += sum(1 for line in page["lines"] or [] for w in ((line or {}).get("words") or [])
                           if w is not None)
        assert got_text[r["document_id"]] == ("\n".join(lines), used)
    assert O.explode_ocr_words(ocr).count() == n_words


def test_image_request_base64(spark, tables_dir):
    reqs = C.build_image_requests(read_table(spark, tables_dir, "inbox_files"),
                                  read_table(spark, tables_dir, "task_prompts"))
    content = {r["path"]: bytes(r["content"]) for r in brute.rows(tables_dir, "inbox_files")}
    for path, _, _, _, b64, _ in collect(reqs.limit(50)):
        assert b64 == base64.b64encode(content[path]).decode()
