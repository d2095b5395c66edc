"""Blurred page images equal their rectangles blurred one after the other, in reading order."""

import numpy as np
import pyarrow as pa

from missive.functions.images import blur_crop, gaussian_kernel
from missive.operators.images import blur_sender_regions
from missive.operators.inference import recognize_text
from missive.operators.ocr import match_pii_words, word_rectangles
from missive.plans.common import publish
from missive.sources.tables import read_table


def test_blurred_images(spark, data_root):
    pages, ocr, replies = (read_table(spark, f"{data_root}/odd", name)
                           for name in ("page_images", "ocr_results", "api_replies"))
    boxes = {tuple(r)[:4]: tuple(r)[4:] for r in word_rectangles(ocr).collect()}
    wanted = {}
    for document_id, *place in sorted(tuple(r)[:4] for r in match_pii_words(ocr, replies).collect()):
        wanted.setdefault(document_id, []).append(boxes[document_id, *place])
    expected = {}
    for document_id, image in pages.collect():
        if image.height > 0:
            pixels = np.frombuffer(image.data, np.uint8).reshape(image.height, image.width, image.nChannels).copy()
            for x0, y0, x1, y1 in wanted.get(document_id, []):
                part = np.s_[max(y0, 0):min(y1, image.height), max(x0, 0):min(x1, image.width)]
                if pixels[part].size:
                    pixels[part] = blur_crop(pixels[part], gaussian_kernel())
            expected[document_id] = (image.height, image.width, pixels.tobytes())
    blurred = blur_sender_regions(pages, ocr, replies)
    assert {r.document_id: (r.height, r.width, bytes(r.data)) for r in blurred.collect()} == expected
    assert any(document_id in expected for document_id in wanted)


def test_image_tables_are_read_in_small_batches(spark, data_root):
    """Pixels reach Python a few megabytes at a time, and other settings are those of the caller."""
    pages = read_table(spark, f"{data_root}/sf0.01", "page_images")
    sizes = pages.coalesce(1).mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.nbytes]}) for b in batches),
                                         "n long").collect()
    assert max(r.n for r in sizes) < 10 << 20 < sum(r.n for r in sizes)
    settings = pages.sparkSession.conf
    assert int(settings.get("spark.sql.parquet.columnarReaderBatchSize")) <= 64
    assert settings.get("spark.sql.shuffle.partitions") == spark.conf.get("spark.sql.shuffle.partitions")
    assert spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "4096"
    stored = publish(pages.select("image").limit(1), spark, "few_pages").sparkSession.conf
    assert int(stored.get("spark.sql.parquet.columnarReaderBatchSize")) <= 64


def test_recognition_deals_images_by_id_without_sorting(spark, data_root):
    pages = read_table(spark, f"{data_root}/odd", "page_images")
    found = recognize_text(pages, lambda: lambda image: [], partitions=3)
    assert "hashpartitioning(document_id" in found._jdf.queryExecution().toString()
    assert sorted(r.document_id for r in found.collect()) == sorted(r.document_id for r in pages.collect())
