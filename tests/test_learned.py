"""Categories learned from stored answers, and verdicts on letters made up for these tests."""

from pyspark.sql import functions as F

from missive.operators import analysis
from missive.operators.gold import resolve_category
from missive.operators.learned import categorize_letters
from missive.sources.tables import read_table


def test_learned_categories_beat_the_rules_on_held_out_letters(spark, data_root):
    letters, answers = (read_table(spark, f"{data_root}/sf0.1", name) for name in ("letter_texts", "model_answers"))
    letters = letters.repartition(4)
    held_out = F.crc32("document_id") % 5 == 0
    learned = categorize_letters(letters, answers.where(~held_out))
    rules = analysis.categorize_complaint(letters.where(held_out)).withColumnRenamed("category", "rule")
    truth = resolve_category(answers.where(held_out)).where("category is not null").withColumnRenamed("category", "truth")
    right = lambda name: F.avg(F.coalesce(F.lower(name) == F.lower("truth"), F.lit(False)).cast("int"))
    found = truth.join(learned, "document_id").join(rules, "document_id").agg(right("category"), right("rule")).first()
    assert found[0] > found[1] + 0.02


def test_without_answers_the_rules_decide(spark):
    letters = spark.createDataFrame([("a", "Dear Sir,\nThe courier lost my parcel.\nRegards,\nA B"), ("b", None)],
                                    "document_id string, text string")
    answers = spark.createDataFrame([], "document_id string, task string, response string, updated_at timestamp")
    assert dict(categorize_letters(letters, answers).collect()) == {"a": "Delivery", "b": None}


def test_learning_and_answering_read_the_letters_once(spark):
    texts = ["The courier lost my parcel.", "The waiter was rude."]
    letters = spark.createDataFrame([(str(i), f"Dear Sir,\n{texts[i % 2]}\nRegards,\nA B") for i in range(8)],
                                    "document_id string, text string")
    answers = letters.where("document_id < '6'").selectExpr(
        "document_id", "'category' as task", "timestamp '2024-01-01' as updated_at",
        """if(text like '%courier%', '{"category": "Delivery"}', '{"category": "Personnel"}') as response""")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    found = categorize_letters(letters.mapInPandas(counted, letters.schema), answers).collect()
    assert dict(found) == {str(i): ["Delivery", "Personnel"][i % 2] for i in range(8)}
    assert read.value == 8


def test_verdicts_stop_at_the_first_cue(spark):
    letters = spark.createDataFrame([("a", "Dear Sir,\nThe screen is broken.")], "document_id string, text string")
    plan = analysis.classify_complaint(letters)._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" in plan and "regexp_extract_all" not in plan and "regexp_count" not in plan


def test_troubles_that_did_not_happen_are_no_complaints(spark):
    expected = {"I have never been disappointed.": False, "Thank you for the quick refund.": False,
                "Nothing was wrong.": False, "The parcel arrived with a huge crack.": True, "You billed me double.": True,
                "Thank you for nothing. The screen is broken.": True}
    letters = spark.createDataFrame([(text, f"Dear Sir,\n{text}\nRegards,\nA B") for text in expected],
                                    "document_id string, text string")
    assert dict(analysis.classify_complaint(letters).collect()) == expected
