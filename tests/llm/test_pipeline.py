"""The corpus pipeline from documents to token ids. Texts and labels are made up for this test."""

import random

import corpus_pipeline
from missive.llm import common


def test_pipeline_keeps_clean_documents_and_drops_copies(spark, tmp_path):
    draw = random.Random(4)
    text = lambda: " ".join("".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(60))
    texts = {i: text() for i in range(40)}
    texts[40] = texts[3] + " more"
    line = text()
    texts[41], texts[42] = f"{text()}\n{line}", f"{text()}\n{line}"
    documents = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in texts.items()] + [(50, None, None, None, 0)],
                                      "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    earlier = set(common.settled)
    stages = {}
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == documents.columns
        stages[name] = {r.doc_id: r.text for r in docs.collect()}
    assert stages["drop_toxic"] == texts | {50: None}
    assert line in stages["drop_repeated_lines"][41] and line not in stages["drop_repeated_lines"][42]
    assert set(stages["drop_near_copies"]) == set(texts) - {40} | {50}
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    found = {r.doc_id: r.n_tokens for r in tokens.collect()}
    assert set(found) <= set(texts) | {50} and 40 not in found and len(found) > 35
    assert tokens in set(common.settled) - earlier
