"""Table declarations, schema conformance, in-place updates and image folders."""

import struct
import zlib

import pytest
from pyspark.sql import functions as F

from missive.functions.answers import conform_schema
from missive.functions.files import normalize_delimited_text
from missive.operators.answers import update_responses
from missive.plans.files import file_checks
from missive.plans.gold import publish_gold
from missive.session import work_dir
from missive.sources.catalog import create_tables, scan_table
from missive.sources.files import read_image_folder
from missive.sources.tables import rewrite_in_place


def png(width, height, rgb):
    raw = b"".join(b"\x00" + bytes(rgb) * width for _ in range(height))
    def chunk(kind, body):
        return (struct.pack(">I", len(body)) + kind + body
                + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF))
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw))
            + chunk(b"IEND", b""))


def test_create_and_scan_tables(spark):
    root = work_dir(spark, "test-catalog")
    names = create_tables(spark, root)
    assert "document_analysis" in names
    assert scan_table(spark, "document_analysis").columns[:2] == ["document_id", "is_complaint"]
    answers = spark.createDataFrame(
        [("a", "classification", "Yes", None), ("a", "subject", '{"subject": "Late parcel"}', None)],
        "document_id string, task string, response string, updated_at timestamp")
    publish_gold(answers.withColumn("updated_at", F.lit("2024-05-01").cast("timestamp")), root, "first")
    found = scan_table(spark, "document_analysis").collect()
    assert [(r.document_id, r.is_complaint, r.batch_id) for r in found] == [("a", True, "first")]
    assert spark.table("document_analysis").count() == 1


@pytest.mark.parametrize("text, records", [
    ('a,"b\nc', "a,b\nc\n"), ('a,"b\n', "a,b\n\n"), ('"""', '"\n'), ('"a ""b""",c\r\nd', 'a "b",c\nd\n')])
def test_quoted_fields_run_to_their_end(spark, text, records):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(normalize_delimited_text(F.col("text"))).first()[0] == records


def test_file_checks(spark):
    picture = png(3, 2, (255, 0, 0))
    contents = {"a.txt": b"hello", "b.txt": b"\xff\xfe\xfd", "c.pdf": b"x", "d.png": picture,
                "e.PNG": picture[:40], "f.csv": b""}
    inbox = spark.createDataFrame([(p, len(c), bytearray(c)) for p, c in contents.items()],
                                  "path string, length long, content binary")
    checked = file_checks(inbox)
    assert {r.path: r.reason for r in checked.select("path", "reason").collect()} == {
        "a.txt": None, "b.txt": "invalid_utf8", "c.pdf": "unsupported_extension", "d.png": None,
        "e.PNG": "undecodable_image", "f.csv": "empty"}
    assert "Exchange" not in checked._jdf.queryExecution().executedPlan().toString()


def test_conform_schema(spark):
    df = spark.createDataFrame([("1", "x", "12")], "Document_ID string, extra string, zip string")
    out = conform_schema(df, "document_id string, zip int, name string")
    assert out.columns == ["document_id", "zip", "name"]
    assert out.first() == ("1", 12, None)


def test_update_in_place(spark):
    path = work_dir(spark, "test-update") + "/answers"
    spark.createDataFrame([("a", "t", "```x```"), ("b", "t", "y")],
                          "document_id string, task string, response string").write.parquet(path)
    stored = spark.read.parquet(path)
    rewrite_in_place(update_responses(stored, F.col("document_id") == "a", F.lit("x")), path)
    assert sorted(spark.read.parquet(path).collect()) == [("a", "t", "x"), ("b", "t", "y")]


def test_read_image_folder(spark, tmp_path):
    (tmp_path / "red.png").write_bytes(png(3, 2, (255, 0, 0)))
    (tmp_path / "bad.png").write_bytes(png(3, 2, (1, 2, 3))[:40])
    rows = {r["path"].rsplit("/", 1)[-1]: r["image"] for r in read_image_folder(spark, str(tmp_path)).collect()}
    assert (rows["red.png"]["height"], rows["red.png"]["width"]) == (2, 3)
    assert bytes(rows["red.png"]["data"])[:3] == bytes([0, 0, 255])
    assert rows["bad.png"]["height"] == -1


def test_register_documents_twice(spark, data_root):
    import datetime as dt

    from missive.sources.files import append_registry
    from missive.sources.tables import read_table

    tables = f"{data_root}/odd"
    inbox, given = read_table(spark, tables, "inbox_files"), read_table(spark, tables, "doc_registry")
    path = work_dir(spark, "test-registry") + "/doc_registry"
    run_ts = dt.datetime(2025, 1, 2, 3, 4, 5)
    new = append_registry(spark, inbox, path, run_ts, earlier=given).collect()
    again = append_registry(spark, inbox, path, run_ts, earlier=given).collect()
    known = {r["document_id"] for r in given.collect()}
    assert len(new) == inbox.select("path").distinct().count() and again == []
    assert len({r["document_id"] for r in new}) == len(new)
    assert not known & {r["document_id"] for r in new}
    assert all(r["updated_at"] == run_ts for r in new)
