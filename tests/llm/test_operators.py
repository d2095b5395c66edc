"""Corpus operators against brute force, round trips or held-out labels, on small rows built here.

All texts, credentials and labels are made up for these tests.
"""

import hashlib
import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from missive.llm import bpe, fingerprints, hamming_search, language, line_dedup, mixing, ngram_join
from missive.llm import page_text, secret_scan, set_join, toxicity
from missive.llm.queries import vocabulary_path

SCHEMA = "doc_id long, text string, lang string, source string, size string, part string, line_nos int"


def words(n, seed, letters="abcdefgh"):
    draw = random.Random(seed)
    return ["".join(draw.choice(letters) for _ in range(draw.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    base = words(120, 1)
    edited = base[:60] + ["changed"] + base[61:]
    texts = {0: " ".join(base), 1: " ".join(edited), 2: " ".join(base), 3: None, 4: "", 5: " \n ", 6: "One",
             7: "one", 8: "\n".join([" ".join(base[:40]), " ".join(words(30, 2))]), 9: " ".join(words(20000, 3)),
             10: "é" * 9 + " ñandú\nĲ 🎉", 11: "\n".join([" ".join(words(30, 2)), "tail"])}
    return [(i, t, "en", ("a", "b", None)[i % 3], "x", "y", i) for i, t in texts.items()]


@pytest.fixture(scope="module")
def documents(spark, rows):
    """Three partitions, with columns whose names the operators also use."""
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_tokens_equal_the_library(documents, rows):
    library = Tokenizer.from_file(vocabulary_path())
    found = {r.doc_id: r for r in bpe.encoding_digests(documents, vocabulary_path()).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        sha = lambda value: hashlib.sha256(value.encode()).hexdigest()
        assert found[doc_id][1:] == (len(ids), sha(" ".join(map(str, ids))),
                                     sha(library.decode(ids, skip_special_tokens=False)))


def test_special_tokens_and_odd_letters():
    library, own = Tokenizer.from_file(vocabulary_path()), bpe.WordTokenizer(vocabulary_path())
    for text in ("a<|endoftext|>b", "ΟΔΟΣ it's THEY'LL 12½", "x" * 3000, "ab" * 999, "日本 👩‍👩‍👧\x85z\x1cq",
                 " ".join(map(chr, bpe.NEW_LETTERS))):
        assert own.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_neighbouring_tokens_are_judged_without_merging_their_text(monkeypatch):
    own, draw = bpe.WordTokenizer(vocabulary_path()), random.Random(8)
    inner = [i for i, text in own.symbols.items() if ord(text[-1]) < 256]
    pairs = [(draw.choice(inner), draw.choice(list(own.symbols))) for _ in range(2000)]
    expected = [own.merged(own.symbols[a] + own.symbols[b]) == [a, b] for a, b in pairs]
    monkeypatch.setattr(own, "merged", None)
    assert list(map(own.fits, pairs)) == expected and len(set(expected)) == 2
    text = " ".join(words(3000, 9, "aeinrst"))
    assert own.encode(text) == Tokenizer.from_file(vocabulary_path()).encode(text, add_special_tokens=False).ids


def test_full_caches_keep_what_was_asked_for_lately():
    made = []
    cache = bpe.Cache(lambda key: made.append(key) or key.upper(), 2)
    assert [cache[key] for key in "abcacdb"] == list("ABCACDB") and made == list("abcdb")
    assert cache["x" * 99] == cache["x" * 99] == "X" * 99 and made[5:] == ["x" * 99] * 2


def test_secrets_equal_plain_patterns():
    patterns = (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                           re.I | re.A), re.compile("(AKIA[A-Z0-9]+)"), re.compile("([0-9a-f]+)"))
    parts = ["token", "Api_Key", "secret", "=", ":", '"', " ", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "é", "k"]
    draw, scanner = random.Random(5), secret_scan.Scanner(secret_scan.RULES)
    for _ in range(2000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(30)))
        expected = sorted((m.start(), kind, m.end()) for kind, pattern in enumerate(patterns)
                          for m in pattern.finditer(text) if len(m[1]) >= (6, 20, 24)[kind])
        assert [span for span in scanner.spans(text) if span[1] < 3] == expected


def test_fingerprints_of_edited_texts(documents, rows):
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(documents).collect()}
    order = sorted(rows, key=lambda r: -r[0])
    for (doc_id, text, *_), (_, following, *_) in zip(order, order[1:] + order[:1]):
        text, half = text or "", len(text or "") // 2
        edited = text[:len(text) - half] + (following or "")[:half]
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[0].fingerprint == found[2].fingerprint != found[1].fingerprint
    one, two = fingerprints.Fingerprint("a\n\nb\n\nc"), fingerprints.Fingerprint("a\n\nB\n\nc")
    assert [one.sections[i].paragraphs[j] for i, j in fingerprints.differing(one, two)] == [
        fingerprints.Fingerprint("b\n").sections[0].paragraphs[0]]


def shingles(text, n):
    found = (text or "").lower().split()
    return set(zip(*(found[i:] for i in range(n)))) if len(found) >= n else {tuple(found)} - {()}


def test_near_copies_equal_brute_force(documents, rows):
    for n, percent in ((3, 90), (5, 80)):
        sets = {r[0]: shingles(r[1], n) for r in rows}
        group = {i: i for i in sets}
        for _ in sets:
            for a, b in combinations(sets, 2):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        found = {r.doc_id: (r.n_shingles, r.component_id)
                 for r in ngram_join.group_near_copies(documents, n, percent).collect()}
        assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_near_copies_where_texts_share_an_id(spark):
    rows = []
    for i in range(20):
        base = words(60, 100 + i)
        two = [(i, " ".join(base)), (i, " ".join(words(60, 200 + i)))]
        rows += two[::(1, -1)[i % 2]] + [(100 + i, " ".join(base + ["more"]))]
    found = ngram_join.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(i, i % 100) for i, _ in rows}


def test_near_copies_compare_unlike_texts_once(spark, monkeypatch):
    base, compared = words(100, 7), []
    texts = [" ".join(base), " ".join(base[:88] + words(12, 8)), " ".join(base), None, ""]

    def filtered(pairs, *others):
        compared.extend(tuple(sorted(pair)) for pair in pairs.collect())
        return set_join.within_suffixes(pairs, *others)

    monkeypatch.setattr(ngram_join, "within_suffixes", filtered)
    found = ngram_join.group_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 90)
    assert {r.doc_id: r.component_id for r in found.collect()} == {0: 0, 1: 1, 2: 0, 3: 3, 4: 4}
    assert len(compared) == 1


def test_near_copies_in_groups_that_share_passages(spark):
    draw, passage, texts = random.Random(9), words(30, 10), [None, "", "one"]
    for i in range(12):
        base = (passage if i % 3 else []) + words(70, 300 + i)
        for _ in range(4):
            at = draw.randrange(len(base))
            base = base[:at] + ["changed"] * draw.randrange(3) + base[at + 1:]
            texts += [" ".join(base)] * draw.randint(1, 2)
    rows = list(enumerate(texts)) + [(5, texts[5]), (None, texts[6])]
    sets = [shingles(text, 3) for text in texts]
    group = list(range(len(texts)))
    for _ in range(5):
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = ngram_join.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group)) | {None: group[6]}


def test_repeated_lines_equal_brute_force(spark, documents, rows):
    long = words(12, 6)
    texts = ["All rights reserved.\n\nOne\n" + " ".join(long), "All  rights\treserved.\r\n \t\n\ntail \nnew",
             "\t".join(long) + "\nAll rights\n" + "x" * 50, "x" * 50 + "\nrights All\n\vnew\f"]
    rows = rows + [(20 + i, text, "en", "a", "x", "y", i) for i, text in enumerate(texts)]
    documents = documents.unionByName(spark.createDataFrame(rows[-len(texts):], SCHEMA))
    seen, expected = [], {}
    for doc_id, text, *_ in rows:
        kept = []
        for line in (text or "").split("\n"):
            own = line.encode().split()
            own = set(zip(*(own[i:] for i in range(5)))) or {tuple(own)} - {()}
            if not any(10 * len(own & other) >= 8 * len(own | other) for other in seen if own):
                kept.append(line)
            seen.append(own)
        expected[doc_id] = None if text is None else "\n".join(kept)
    assert expected[21] == " \t\n\nnew" and expected[23] == "rights All"
    found = line_dedup.remove_repeated_lines(documents)
    assert found.columns == documents.columns
    assert {r.doc_id: r.text for r in found.collect()} == expected


def test_mix_reaches_targets(documents, rows):
    found = mixing.mixed_words(documents).collect()
    source = {r[0]: r[3] for r in rows}
    assert len(found) == len(rows) and sum(r.size for r in found) == sum(len((r[1] or "").split()) for r in rows)
    for name in ("a", "b", None):
        own = [r for r in found if source[r.doc_id] == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(r.taken <= 3 * r.size and r.source_size == sum(x.size for x in own) for r in own)
    assert mixing.mix_documents(documents).columns == documents.columns


def test_mixed_documents_are_interleaved(spark):
    """Sources weigh 5, 2 and 1: every stretch of the mix has about these shares of them."""
    rows = [(i, " ".join(["word"] * 512), "abc"[i // 400]) for i in range(1200)] + [(1200, None, "a")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = {r.doc_id: round(r.taken / r.size) if r.size else 1 for r in mixing.mixed_words(documents).collect()}
    found = mixing.mix_documents(documents).collect()
    assert Counter(r.doc_id for r in found) == Counter(taken)
    whole = Counter(r.source for r in found)
    for start in range(0, len(found) - 100, 100):
        part = Counter(r.source for r in found[start:start + 100])
        assert all(abs(part[name] - 100 * whole[name] / len(found)) <= 8 for name in "abc")


def test_code_search_memory_does_not_grow_with_the_queries():
    codes = np.random.default_rng(3).integers(0, 1 << 63, 20_000)

    def peak(queries: int) -> int:
        tracemalloc.start()
        hamming_search.search_block(codes[:queries], codes, 10)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(1600) < 1.5 * peak(200)


def test_nearest_codes_equal_brute_force(spark):
    codes = np.random.default_rng(3).integers(-2**63, 2**63 - 1, 300)
    codes[200:260] = codes[0]
    frame = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes)] + [(999, None)], "id long, code long")
    found = hamming_search.nearest_codes(frame, frame.where("id % 50 = 0"), 5).orderBy("query_id", "rank").collect()
    for query in range(0, 300, 50):
        distance = np.bitwise_count((codes ^ codes[query]).view(np.uint64)).astype(int)
        best = [i for i in np.lexsort((np.arange(300), distance)) if i != query][:5]
        assert [(r.neighbor_id, r.distance) for r in found if r.query_id == query] == [
            (i, distance[i]) for i in best]


def test_sign_codes_hold_every_entry(spark):
    code = lambda *vector: spark.createDataFrame([(list(vector),)], "v array<float>").select(
        hamming_search.sign_code(F.col("v"))).first()[0]
    assert code(*[-1.0] * 63, 1.0) == 1 and code(1.0) == -2**63
    with pytest.raises(Exception, match="up to 64 entries, not 65"):
        code(*[1.0] * 65)


def test_language_of_held_out_texts(spark):
    alphabets = {"aa": "abcde", "bb": "vwxyz"}
    rows = [(i, " ".join(words(30, i, alphabets[name])), name) for i in range(300) for name in [("aa", "bb")[i % 2]]]
    rows += [(1000, None, "aa"), (1001, "12 ½ Ⅷ !", None), (1002, "", None)]
    found = {r.doc_id: r for r in language.predict_language(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    held_out = [r for r in rows[:300] if found[r[0]].held_out]
    assert held_out and all(found[i].lang_pred == name for i, _, name in held_out)
    assert {found[i].lang_pred for i in (1000, 1001, 1002)} == {"und"}


def test_toxicity_of_held_out_texts(spark):
    draw = random.Random(4)
    rows, labels = [], []
    for i in range(600):
        toxic = int(i % 5 == 0)
        text = words(40, i)
        if toxic:
            text[draw.randrange(40)] = draw.choice(["scoundrel", "nitwit"])
        rows.append((i, " ".join(text)))
        labels.append((i, toxic))
    rows += [(1000, None), (1001, "")]
    found = {r.doc_id: r for r in toxicity.score_toxicity(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame(labels + [(1000, None)], "doc_id long, toxic int")).collect()}
    assert len(found) == len(rows)
    assert all(found[i].predicted == toxic for i, toxic in labels if found[i].held_out)


PAGE = """<!DOCTYPE html><title>t</title><body><header>Top</header><nav><a href=x>menu</a></nav>
<div class="cookie-notice">We use cookies</div><main><h1>Fish &amp; chips {n}</h1><p>Some <b>bo</b>ld
text {n}<br>more<script>var x = "</p>"</script><div id="comments"><p>first!</p></div></main>
<div>Same on every page</div><aside>side</aside><footer>&copy;</footer>"""


def test_page_text(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(n=i)) for i in range(8)]
    rows += [(8, None, "<p>no address<p>two"), (9, "http://b.example", None), (10, "http://a.example/10", "")]
    found = {r.page_id: r.text for r in page_text.extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Fish & chips {i} Some bold text {i} more" for i in range(8)} | {
        8: "no address two", 9: "", 10: ""}


@pytest.mark.parametrize("page", [
    '<body class="no-sidebar"><article>Long text</article>',
    '<div class="content with-sidebar"><p>Long text</div><div class="sidebar">side</div>',
    '<form id=f><div class="header-fixed"><main>Long text</main></div><nav>menu</nav></form>',
    '<p>Top</p><div class="sidebar-left"><article>Long text</article></div>',
    '<div class="overflow-hidden" style="overflow:hidden" data-id="ad">Long text</div>',
    '<div>Long text</div><div class="comments"><article>first!</article></div><aside><article>More</article></aside>',
    '<article><div class="entry-header"><h1>Long</h1></div>text<p hidden>no</p><p style="display: none">no</p></article>',
    '<article>Long<svg width="1"/> text</article>', '<article>Long<svg> text</article>',
    "<article><p data-x=it's>Long<a title = 'x > y'> text</a></article>",
    '<article><p class="market-share">Long text</p><div class="post-share">Share</div></article>',
    '<article>Long text<ol class="commentlist"><li>first!</ol><div id="user-responses">second!</div></article>'])
def test_names_do_not_hide_the_main_text(page):
    text = page_text.main_text(page, [])
    assert text.removeprefix("Top ") == "Long text"


def test_template_of_a_host(spark):
    """Repeated blocks go; lists of links and pages that are all alike stay."""
    page = "<div><a href=/>Start</a> | <a href=/x>All</a></div><ul><li><a href=y>Story {n}</a></li></ul><p>and <b>{n}</b> and"
    rows = [(i, f"http://a.example/{i}", page.format(n=i)) for i in range(8)]
    rows += [(i, f"http://b.example/{i}", "<p>One text") for i in range(8, 16)]
    found = {r.page_id: r.text for r in page_text.extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i} and {i} and" if i < 8 else "One text" for i in range(16)}


def test_template_within_articles(spark):
    """Named parts that articles share go; shared paragraphs and near copies of an article stay."""
    page = '<article><p>Story {n} with a text of its own</p><p>Licence</p><div class="x1">Get our letter</div></article>'
    copy = '<article><div class="body"><p>One long text</p><p>in two parts</p><p>{n}</p></div></article>'
    rows = [(i, f"http://a.example/{i}", page.format(n=i)) for i in range(8)]
    rows += [(i, f"http://b.example/{i}", copy.format(n=i)) for i in range(8, 16)]
    found = {r.page_id: r.text for r in page_text.extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i} with a text of its own Licence" if i < 8 else f"One long text in two parts {i}"
                     for i in range(16)}


def test_classes_are_ordered_and_nested():
    assert page_text.template_places([1, 5, 2, 6, None, 3], [[1, 2, 3], [5], [6]]) == {0, 1, 2, 3, 5}
    assert page_text.template_places([1, 5, 2, 6], [[1, 2], [5, 6]]) == {0, 2}
    assert page_text.template_places([5, 1, 2, 6], [[1, 2], [5, 6]]) == {0, 1, 2, 3}
    assert page_text.template_places([2, 1, 7], [[1, 2], [7, 8]]) == set()


def test_more_rules_than_one_pass_takes(spark, documents):
    """Nine made-up rules find what each finds alone."""
    rules = secret_scan.RULES + secret_scan.RULES[:9 - len(secret_scan.RULES) % 9]
    found = {r.doc_id: r.secrets for r in secret_scan.find_secrets(documents, rules).collect()}
    once = {r.doc_id: r.secrets for r in secret_scan.find_secrets(documents).collect()}
    assert len(rules) > 8 and all({tuple(s) for s in found[i]} == {tuple(s) for s in once[i]} for i in once)


def test_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    codes = spark.createDataFrame([], "id long, code long")
    for frame in (bpe.encode_texts(nothing, vocabulary_path()), secret_scan.find_secrets(nothing),
                  fingerprints.compare_with_edits(nothing), ngram_join.group_near_copies(nothing),
                  line_dedup.remove_repeated_lines(nothing), mixing.mixed_words(nothing),
                  language.predict_language(nothing), toxicity.score_toxicity(nothing, labels),
                  page_text.extract_pages(pages), hamming_search.nearest_codes(codes, codes)):
        assert frame.count() == 0
