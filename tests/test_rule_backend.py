"""The rule backend on made-up letters and its agreement with stored model answers."""

from pyspark.sql import functions as F

from missive.operators import analysis as N
from missive.operators.gold import gold_tables
from missive.sources.tables import read_table

# A made-up letter in the usual layout; every name, address and number is invented.
LETTER = """12 Birch Court
Easton, PA 18042
United States
March 3, 2024
Robin Vale
Harbor Goods
9 Quay Avenue
Portside, ME 04101
Re: Broken kettle
Dear Robin Vale:
The kettle I bought is defective and I want a refund. The courier was also late.
Date of birth: 1980-01-31
Call me on 202-555-0143.
Write to ada.marsh@example.org.
Sincerely,
Ada Marsh"""

# Made-up letters: one without letterhead or subject, one thanking, one null, one empty.
ROWS = [("a", LETTER),
        ("b", "May 1, 2024\nDear team,\nI waited two hours in the queue, which is unacceptable.\n"
              "Kind regards,\nDev Okafor"),
        ("c", "2 Alder Road\nMilton, VT 05401\n2024-05-01\nDear Sir or Madam,\n"
              "Thank you for the lovely visit.\nSincerely,\nElif Lindqvist"),
        ("d", None), ("e", "")]


def frame(spark):
    return spark.createDataFrame(ROWS, "document_id string, text string")


def test_verdict_category_subject(spark):
    df = frame(spark)
    verdict = dict(N.classify_complaint(df).collect())
    assert verdict == {"a": True, "b": True, "c": False, "d": None, "e": False}
    category = dict(N.categorize_complaint(df).collect())
    assert category["a"] == "Product or service" and category["b"] == "Wait time"
    assert category["c"] is None
    subject = dict(N.extract_subject(df).collect())
    assert subject["a"] == "Broken kettle"
    assert subject["b"] == "I waited two hours in the queue, which is unacceptable."


def test_sender_and_masking(spark):
    df = frame(spark)
    sender = {r["document_id"]: r for r in N.extract_sender(df).collect()}
    a = sender["a"]
    assert (a.address, a.town, a.state, a.zip_code, a.country) == (
        "12 Birch Court", "Easton", "PA", "18042", "United States")
    assert (a.name, a.email, a.phone, a.date_of_birth) == (
        "Ada Marsh", "ada.marsh@example.org", "202-555-0143", "1980-01-31")
    assert sender["b"].address is None and sender["b"].name == "Dev Okafor"
    masked = dict(N.mask_sender_pii(df).collect())
    assert len(masked["a"]) == len(LETTER)
    for value in ["12 Birch Court", "Ada Marsh", "ada.marsh@example.org", "202-555-0143"]:
        assert value not in masked["a"]
    assert "Robin Vale" in masked["a"] and "9 Quay Avenue" in masked["a"]
    assert masked["d"] is None


def test_detect_pii_kinds(spark):
    found = {(k, v) for d, k, v in N.detect_pii(frame(spark)).collect() if d == "a"}
    assert ("name", "Robin Vale") in found and ("name", "Ada Marsh") in found
    assert ("address", "9 Quay Avenue") in found and ("email", "ada.marsh@example.org") in found
    assert ("date_of_birth", "1980-01-31") in found and ("phone", "202-555-0143") in found


def test_agreement_with_model_answers(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    letters = read_table(spark, tables_dir, "letter_texts")
    model = gold_tables(read_table(spark, tables_dir, "model_answers"))["document_analysis"]
    ours = N.classify_complaint(letters).join(N.categorize_complaint(letters), "document_id")
    both = ours.join(model.withColumnRenamed("is_complaint", "m").withColumnRenamed(
        "category", "mc"), "document_id").filter(F.col("m").isNotNull())
    verdict = both.select(F.avg((F.col("is_complaint") == F.col("m")).cast("int"))).first()[0]
    category = (both.filter(F.col("m") & F.col("mc").isNotNull())
                .select(F.avg((F.lower("category") == F.lower("mc")).cast("int"))).first()[0])
    assert verdict > 0.9 and category > 0.8


def test_agreement_report(spark, data_root):
    from missive.plans.analysis import rule_backend_agreement

    rows = {r["field"]: r for r in rule_backend_agreement(spark, f"{data_root}/sf0.01").collect()}
    assert set(rows) == set(N.AGREEMENT_FIELDS)
    for r in rows.values():
        assert 0 <= r["agreed"] <= r["compared"]
    assert rows["is_complaint"]["agreement"] > 0.9 and rows["email"]["agreement"] > 0.95


# Letters made up for the test.
THANKS = """Ada Marsh
12 Mill Street
Easton, PA 18040
ada@home.example

May 17, 2024

Dear shop,

{body}

Kind regards,
Ada Marsh"""


def test_thanks_are_no_complaint_and_own_address_wins(spark):
    from missive.operators import analysis

    bodies = ["Thank you for the fast delivery. Your staff were wonderful.",
              "My parcel never arrived. I wrote to help@shop.example.",
              "The long story of my visit " + "goes on and on " * 12 + "to its end. More follows."]
    letters = spark.createDataFrame([(str(i), THANKS.format(body=b)) for i, b in enumerate(bodies)],
                                    "document_id string, text string")
    verdicts = {r.document_id: r.is_complaint for r in analysis.classify_complaint(letters).collect()}
    assert verdicts == {"0": False, "1": True, "2": False}
    senders = analysis.extract_sender(letters).collect()
    assert {r.email for r in senders} == {"ada@home.example"} and {r.country for r in senders} == {None}
    subjects = {r.document_id: r.subject for r in analysis.extract_subject(letters).collect()}
    assert subjects["2"] == bodies[2].removesuffix(" More follows.")
