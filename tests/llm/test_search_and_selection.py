"""Ranked search, quality rules and hard negatives against brute force, on small rows built here.

All texts, labels and vectors are made up for these tests.
"""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from missive.llm import hard_negatives, quality_rules, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def expected_ranks(documents, items, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    counts = [(doc_id, c, sum(c.values())) for doc_id, c in counts if c]
    total, holding = sum(n for *_, n in counts), Counter(t for _, c, _ in counts for t in c)
    ranks = []
    for item_id in sorted({i for i, _ in items}):
        asked = {t for i, text in items if i == item_id for t in terms(text)}
        scores = []
        for doc_id, c, n in counts:
            damping = 10 + 90 * n * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * damping)) for t in asked)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        ranks += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return ranks


def test_ranks_equal_brute_force(spark, monkeypatch):
    draw = random.Random(3)
    pool = ["alpha", "Beta", "ñandú", "É", "x1", "the", "of"] + [f"w{i}" for i in range(60)]
    text = lambda n: draw.choice(" -.\n").join(draw.choice(pool[:draw.choice((7, 67))]) for _ in range(n))
    documents = [(i, text(draw.randrange(1, 60))) for i in range(300)] + [(300 + i, "alpha beta beta") for i in range(40)]
    documents += [(900, None), (901, ""), (902, "-- !!"), (None, "alpha x1 x1"), (903, text(20_000)), (904, "w1")]
    items = [(i, text(12)) for i in range(6)] + [(6, None), (7, "..."), (8, "absent"), (9, "alpha beta"), (9, "É"),
                                                 (10, " ".join(pool) + " " + " ".join(f"v{i}" for i in range(90)))]
    frame = spark.createDataFrame(documents, "doc_id long, text string").withColumn("score", F.lit("x"))
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(1))
    for characters, masks in ((ranked_search.ITEM_CHARS, ranked_search.FIRST_MASKS), (200, 1)):
        monkeypatch.setattr(ranked_search, "ITEM_CHARS", characters)
        monkeypatch.setattr(ranked_search, "FIRST_MASKS", masks)
        found = ranked_search.rank_documents(frame.repartition(3), asked, k=5)
        assert sorted(map(tuple, found.collect())) == expected_ranks(documents, items, 5)


def test_term_counts_of_odd_documents(spark):
    rows = [(1, "b a B x é-b"), (1, "a"), (2, None), (3, " . "), (None, "x y"), (4, "É é é")]
    found = ranked_search.term_counts(spark.createDataFrame(rows, "doc_id long, text string"), [b"b", "é".encode(), b"a"])
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, 6, [0, 1, 2], [3, 1, 1]), (1, 1, [2], [1]), (None, 2, [], []), (4, 3, [1], [2])], key=str)


def test_ranks_of_nothing(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert ranked_search.rank_documents(some.limit(0), asked).count() == 0
    assert ranked_search.rank_documents(some, asked.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in ranked_search.rank_documents(some, asked).collect()] == [("q", 1, 1)]


def expected_negatives(rows, anchors, positives, negatives):
    found = []
    for anchor, label, vector in anchors:
        score = lambda other: sum(a * b for a, b in zip(vector, other[2]))
        ordered = sorted((r for r in rows if r[0] != anchor), key=lambda r: (-score(r), r[0]))
        for positive in [r for r in ordered if r[1] == label][:positives]:
            fits = [r for r in ordered if r[1] != label
                    and 50 * score(positive) <= 100 * score(r) <= 95 * score(positive)]
            found += [(anchor, positive[0], rank, r[0], score(positive), score(r))
                      for rank, r in enumerate(fits[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("largest", [3, 200, 2 ** 21, 2 ** 29])
def test_negatives_equal_brute_force(spark, monkeypatch, largest):
    monkeypatch.setattr(hard_negatives, "LEAST_BLOCK", 50)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    monkeypatch.setattr(hard_negatives, "SCORES_AT_ONCE", 100)
    draw = random.Random(largest)
    rows = [(i, draw.choice((0, 0, 1, 2)), [draw.randint(-largest, largest) for _ in range(5)]) for i in range(150)]
    rows += [(i, i % 2, [largest, 1, 1, 1, 1]) for i in range(150, 200)] + [(200, 7, [1]), (201, 1, [])]
    anchors = [r for r in rows if r[0] % 10 == 0]
    odd = [(None, 1, [1]), (300, None, [1]), (301, 1, None), rows[5], rows[10]]
    schema = "id long, label int, vector array<long>"
    found = hard_negatives.mine_hard_negatives(
        spark.createDataFrame(rows + odd, schema).withColumn("block", F.lit("x")),
        spark.createDataFrame(anchors + odd[:3] + [rows[10]], schema))
    assert sorted(map(tuple, found.collect())) == expected_negatives(rows, anchors, 5, 3)


def test_negatives_of_nothing(spark):
    rows = spark.createDataFrame([(1, 1, [1]), (2, 1, [1])], "id long, label int, vector array<long>")
    assert hard_negatives.mine_hard_negatives(rows, rows).count() == 0
    assert hard_negatives.mine_hard_negatives(rows.limit(0), rows.limit(0)).count() == 0


def test_whole_components(spark):
    vectors = [[0.5, -0.001], [float("nan")], [float("inf")], [None], None, []]
    frame = spark.createDataFrame([(v,) for v in vectors], "v array<float>")
    found = [r[0] for r in frame.select(hard_negatives.whole_components(F.col("v"))).collect()]
    assert found == [[128, -1], None, None, None, None, []]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside), len(words) < 50 or 100 * len(inside) > 50 * len(words))


def test_quality_counts_and_held_out_verdicts(spark):
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdeimnorst") for _ in range(draw.randint(2, 8)))
    good = lambda: " ".join(word() for _ in range(80)) + "."
    bad = lambda: " | ".join(word().upper() + "!!" for _ in range(80))
    rows = [(i, good() if i % 3 else bad()) for i in range(600)]
    odd = ["a b c a b c", "a\n a\na\n\n\n a", "\x85 é ñ \x1c x", None, "", " \n\t", "## <b> " * 200, "x y " * 30, "one"]
    rows += [(1000 + i, text) for i, text in enumerate(odd)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("quality", F.lit("x")).repartition(3)
    labels = spark.createDataFrame([(i, int(i % 3 > 0), None) for i in range(600)] + [(1, 1, 0), (2, None, 0), (5000, 0, 1)],
                                   "doc_id long, quality int, text string")
    found = {r.doc_id: r for r in quality_rules.judge_quality(documents, labels).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        assert tuple(found[doc_id])[1:7] == plain_counts(text)
        assert 0 <= found[doc_id].score <= 1 and not (found[doc_id].base_failed and found[doc_id].kept)
    unseen = spark.range(600).where(F.crc32(F.col("id").cast("string").cast("binary")) % 5 == 0).collect()
    assert np.mean([found[r.id].kept == (r.id % 3 > 0) for r in unseen]) > 0.97


def test_quality_without_labels(spark):
    documents = spark.createDataFrame([(1, "word " * 3), (2, " ".join(map(str, range(60))))], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.doc_id: r.kept for r in quality_rules.judge_quality(documents, labels).collect()} == {1: False, 2: True}
    assert quality_rules.judge_quality(documents.limit(0), labels).count() == 0
