"""Deletion of expired documents: what goes, what stays, and that a second run finds nothing."""

from missive.plans.retention import PERSONAL_TABLES, purge_expired_documents
from missive.session import work_dir
from missive.sources.tables import read_table
from tests import brute


def ids(frame):
    return {row[0] for row in frame.select("document_id").distinct().collect()}


def test_other_documents_keep_their_rows(spark, data_root):
    source, kept = f"{data_root}/odd", work_dir(spark, "test-retention")
    removed = {r.document_id: r.removed_rows for r in purge_expired_documents(spark, source, target=kept).collect()}
    assert removed
    lost = 0
    for name in PERSONAL_TABLES:
        before, after = read_table(spark, source, name), read_table(spark, kept, name)
        assert after.columns == before.columns
        stay = [r for r in before.collect() if r.document_id not in removed]
        assert sorted(after.collect(), key=repr) == sorted(stay, key=repr)
        lost += before.count() - len(stay)
    assert lost == sum(removed.values())

    answers = brute.rows(source, "model_answers")
    assert ids(read_table(spark, kept, "document_analysis")) == {r[0] for r in brute.document_analysis(answers)}
    senders = ids(read_table(spark, kept, "sender_analysis"))
    assert senders == {r[0] for r in brute.sender_analysis(answers)} - set(removed)

    read_table(spark, source, "doc_registry").write.parquet(f"{kept}/doc_registry.parquet")
    again = purge_expired_documents(spark, kept).collect()
    assert sum(r.removed_rows for r in again) == 0
