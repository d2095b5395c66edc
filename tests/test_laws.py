"""Properties: masking keeps lengths and leaves no value, blurring touches only its
rectangles, components equal union-find, replays add nothing."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from missive.functions.images import blur_crop, gaussian_blur_regions, gaussian_kernel
from missive.operators import graph
from missive.operators.pii import detect_structured_pii, redact_structured_pii
from missive.plans.gold import publish_gold
from missive.session import work_dir
from missive.sources.tables import read_table
from tests import brute

# Made-up fragments for generated letters: contact details are invented, not real people.
FRAGMENTS = ["ada@example.org", "+1 (202) 555-0100", "202-555-0143", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "000-12-3456", "10.0.0.12", "deadbeef4111111111111111",
             "2024-04-28", "Call me on ", " and ", "é", "\n", "Order 12345", "x@y.co.uk."]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join), min_size=1,
                max_size=6))
def test_masking_laws(spark, texts):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)],
                               "document_id string, text string")
    masked = dict((r[0], r[1]) for r in redact_structured_pii(df).collect())
    found = detect_structured_pii(df).collect()
    for i, t in enumerate(texts):
        assert len(masked[str(i)]) == len(t)
        assert masked[str(i)] == brute.redact(t)
    for doc, _, value, _, _ in found:
        assert value not in masked[doc]


def convolve_direct(crop, kernel):
    """Direct 2-D convolution with mirrored edges (reflect without repeating the edge)."""
    half = len(kernel) // 2
    h, w = crop.shape[:2]
    def idx(i, n):
        period = 2 * (n - 1) if n > 1 else 1
        i = abs(i) % period if n > 1 else 0
        return period - i if i >= n else i
    out = np.zeros(crop.shape, dtype=np.float64)
    for y in range(h):
        for x in range(w):
            acc = 0.0
            for dy in range(-half, half + 1):
                for dx in range(-half, half + 1):
                    acc = acc + kernel[dy + half] * kernel[dx + half] * crop[idx(y + dy, h), idx(x + dx, w)]
            out[y, x] = acc
    return np.clip(np.rint(out), 0, 255)


def test_blur_matches_direct_convolution():
    rng = np.random.default_rng(7)
    crop = rng.integers(0, 256, size=(9, 14, 1)).astype(np.uint8)
    k = gaussian_kernel()
    fast = blur_crop(crop, k).astype(int)
    slow = convolve_direct(crop.astype(np.float64), k).astype(int)
    assert np.abs(fast - slow).max() <= 1


def test_blur_touches_only_rectangles():
    rng = np.random.default_rng(3)
    img = rng.integers(0, 256, size=(40, 60, 3)).astype(np.uint8)
    out = gaussian_blur_regions(img, [(5, 5, 20, 17), (30, 10, 30, 20), (40, 20, 58, 39)])
    mask = np.zeros(img.shape[:2], bool)
    mask[5:17, 5:20] = True
    mask[20:39, 40:58] = True
    assert (out[~mask] == img[~mask]).all()
    assert not (out[mask] == img[mask]).all()
    flat = np.full((12, 12, 3), 77, np.uint8)
    assert (gaussian_blur_regions(flat, [(0, 0, 12, 12)]) == flat).all()


def test_components_equal_union_find(spark):
    # Made-up contact details forming a long chain, a hub and isolated documents.
    rows = [(f"d{i:02d}", f"p{i}@x.org" if i % 2 else f"p{i - 1}@x.org", None) for i in range(1, 12)]
    rows += [(f"h{i}", "Hub@X.org ", None) for i in range(5)]
    rows += [("s1", None, "+1 (202) 555-0100"), ("s2", None, "202.555.0100"), ("s3", None, "12"),
             ("s4", " ", "555-01"), ("c1", "p2@x.org", "202-555-0199"), ("c2", None, "2025550199")]
    df = spark.createDataFrame(rows, "document_id string, email string, phone string")
    got = {r[0]: (r[1], r[2]) for r in graph.link_repeat_senders(df).collect()}
    parent = {r[0]: r[0] for r in rows}
    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    keys = {}
    for doc, email, phone in rows:
        e = (email or "").strip().lower()
        digits = "".join(c for c in (phone or "") if c.isdigit())
        if len(digits) == 11 and digits.startswith("1"):
            digits = digits[1:]
        for k in ([f"e{e}"] if e else []) + ([f"p{digits}"] if len(digits) >= 7 else []):
            if k in keys:
                a, b = find(doc), find(keys[k])
                parent[max(a, b)] = min(a, b)
            else:
                keys[k] = doc
    groups = {}
    for doc, *_ in rows:
        groups.setdefault(find(doc), []).append(doc)
    want = {d: (min(members), len(members)) for members in groups.values() for d in members}
    assert got == want


def test_republishing_a_batch_replaces_it(spark, data_root):
    answers = read_table(spark, f"{data_root}/odd", "model_answers")
    root = work_dir(spark, "test-gold")
    publish_gold(answers, root, "b1")
    paths = publish_gold(answers, root, "b1")
    gold = spark.read.parquet(paths["document_analysis"])
    assert gold.count() == gold.select("document_id").distinct().count()
    assert gold.filter(F.col("batch_id") == "b1").count() == gold.count()


def test_results_ignore_partitioning_and_cleaning_is_idempotent(spark, data_root):
    from missive.operators.answers import clean_fenced_answers
    from missive.operators.gold import build_document_analysis

    answers = read_table(spark, f"{data_root}/odd", "model_answers")
    once = clean_fenced_answers(answers)
    twice = clean_fenced_answers(once)
    assert sorted(once.collect(), key=repr) == sorted(twice.collect(), key=repr)
    shuffled = answers.repartition(7, F.rand(seed=3))
    assert (sorted(build_document_analysis(answers).collect(), key=repr)
            == sorted(build_document_analysis(shuffled).collect(), key=repr))
