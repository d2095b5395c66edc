"""Reports over the gold tables against plain-Python statements."""

from collections import defaultdict

from missive.operators import graph, reports
from missive.operators.gold import build_document_analysis, build_sender_analysis
from missive.sources.tables import read_table
from tests import brute
from tests.test_answers import collect


def gold_pair(spark, tables_dir):
    answers = read_table(spark, tables_dir, "model_answers")
    return build_document_analysis(answers), build_sender_analysis(answers)


def brute_gold(tables_dir):
    answers = brute.rows(tables_dir, "model_answers")
    docs = {d: (c, g, s) for d, c, g, s in brute.document_analysis(answers)}
    senders = {r[0]: dict(zip(brute.SENDER_COLUMNS, r[1:])) for r in brute.sender_analysis(answers)}
    return docs, senders


def test_category_and_state_reports(spark, tables_dir):
    docs_df, senders_df = gold_pair(spark, tables_dir)
    docs, senders = brute_gold(tables_dir)
    by_cat, by_state = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for d, (c, g, _) in docs.items():
        state = senders.get(d, {}).get("state")
        for acc, key in ((by_cat, g), (by_state, state)):
            acc[key][0] += 1
            acc[key][1] += bool(c)
    for got_df, acc in ((reports.complaint_report_by_category(docs_df), by_cat),
                        (reports.complaint_report_by_state(docs_df, senders_df), by_state)):
        want = sorted(((k, n, c, c / n) for k, (n, c) in acc.items()), key=repr)
        assert sorted(collect(got_df), key=repr) == want


def test_top_subjects_and_repeat_complainers(spark, tables_dir):
    docs_df, senders_df = gold_pair(spark, tables_dir)
    docs, senders = brute_gold(tables_dir)
    counts = defaultdict(int)
    for c, _, s in docs.values():
        if c and s is not None and s.strip():
            counts[s.strip().lower()] += 1
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert collect(reports.top_complaint_subjects(docs_df).orderBy("rank")) == [
        (i + 1, k, n) for i, (k, n) in enumerate(top)]
    by_email = defaultdict(list)
    for d, fields in senders.items():
        key = (fields["email"] or "").strip().lower()
        if key and d in docs:
            by_email[key].append(d)
    want = sorted((k, len(ds), sum(bool(docs[d][0]) for d in ds), min(ds))
                  for k, ds in by_email.items() if sum(bool(docs[d][0]) for d in ds) >= 2)
    assert sorted(collect(reports.repeat_complainers(docs_df, senders_df))) == want


def test_sender_reach_is_close(spark, tables_dir):
    docs_df, senders_df = gold_pair(spark, tables_dir)
    docs, senders = brute_gold(tables_dir)
    exact, complaints = defaultdict(set), defaultdict(int)
    for d, fields in senders.items():
        if d in docs and docs[d][0]:
            complaints[docs[d][1]] += 1
            key = (fields["email"] or "").strip().lower()
            if key:
                exact[docs[d][1]].add(key)
    got = {g: (e, n) for g, e, n in collect(reports.sender_reach_approx(docs_df, senders_df))}
    assert set(got) == set(complaints)
    for g, (estimate, n) in got.items():
        assert n == complaints[g]
        assert abs(estimate - len(exact[g])) <= 0.05 * len(exact[g])


def test_linked_senders_cover_every_document(spark, tables_dir):
    _, senders_df = gold_pair(spark, tables_dir)
    got = collect(graph.link_repeat_senders(senders_df))
    assert len(got) == senders_df.count()
    sizes = defaultdict(int)
    for _, group, _ in got:
        sizes[group] += 1
    assert all(size == sizes[group] for _, group, size in got)
    assert all(group <= doc for doc, group, _ in got)


def test_report_jobs_from_the_wide_view(spark, tables_dir):
    from missive.plans import reports as jobs
    docs_df, senders_df = gold_pair(spark, tables_dir)
    pairs = [(jobs.complaint_report_by_category, reports.complaint_report_by_category(docs_df)),
             (jobs.complaint_report_by_state, reports.complaint_report_by_state(docs_df, senders_df)),
             (jobs.repeat_complainers, reports.repeat_complainers(docs_df, senders_df)),
             (jobs.top_complaint_subjects, reports.top_complaint_subjects(docs_df)),
             (jobs.monthly_category_trend, reports.monthly_category_trend(
                 docs_df, read_table(spark, tables_dir, "doc_registry")))]
    for job, want in pairs:
        assert sorted(collect(job(spark, tables_dir)), key=repr) == sorted(collect(want), key=repr)
    reach = {r[0]: r[2] for r in collect(jobs.sender_reach_approx(spark, tables_dir))}
    assert reach == {r[0]: r[2] for r in collect(reports.sender_reach_approx(docs_df, senders_df))}
    linked = collect(jobs.link_repeat_senders(spark, tables_dir))
    assert sorted(linked) == sorted(collect(graph.link_repeat_senders(senders_df)))
