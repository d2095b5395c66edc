"""Image operators: decoding checks of landed images and blurring of the sender's data.

Pixels only enter Python inside Arrow-batched tasks. Blurring follows the join of each image with
its short list of rectangles in the same task; images are neither grouped nor sorted for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from missive.functions.files import modality
from missive.functions.images import gaussian_blur_regions, probe_image
from missive.operators.ocr import match_pii_words, word_rectangles

PROBE_TYPE = T.StructType([T.StructField("height", T.IntegerType()),
                           T.StructField("width", T.IntegerType()),
                           T.StructField("n_channels", T.IntegerType()),
                           T.StructField("ok", T.BooleanType())])
BLUR_SCHEMA = "document_id string, height int, width int, data binary"


def _probe_batch(content: pd.Series) -> pd.DataFrame:
    rows = []
    for data in content:
        found = probe_image(data) if data is not None else None
        rows.append((*found, True) if found else (None, None, None, False))
    frame = pd.DataFrame(rows, columns=["height", "width", "n_channels", "ok"])
    return frame.astype({"height": "Int32", "width": "Int32", "n_channels": "Int32", "ok": bool})


def image_facts(content: Column) -> Column:
    """Struct of an image file's height, width, n_channels and ``ok``, false when it does not decode."""
    return pandas_udf(_probe_batch, PROBE_TYPE)(content)


def decode_image_documents(inbox: DataFrame) -> DataFrame:
    """Pixel size and channels of every landed image, with ``ok`` false when it does not decode."""
    images = inbox.filter(modality(F.col("path")) == "images")
    return images.select("path", image_facts(F.col("content")).alias("d")).select("path", "d.*")


def rectangles_of(ocr: DataFrame, words: DataFrame) -> DataFrame:
    """Per document, the rectangles of the given words (document, page, line, word) in
    reading order. A document has at most the words of its pages, a bounded list."""
    rects = word_rectangles(ocr)
    matched = words.select("document_id", "page", "line", "word")
    keyed = rects.join(matched, ["document_id", "page", "line", "word"], "left_semi")
    return (keyed.filter(F.col("x0").isNotNull())
            .groupBy("document_id")
            .agg(F.sort_array(F.collect_list(F.struct("page", "line", "word", "x0", "y0", "x1", "y1")))
                 .alias("rects")))


def _blur_image(h: int, w: int, c: int, data: bytes, rects: list[dict]) -> bytes:
    clamped = [(max(r["x0"], 0), max(r["y0"], 0), min(r["x1"], w), min(r["y1"], h)) for r in rects]
    inside = [(x0, y0, x1, y1) for x0, y0, x1, y1 in clamped if x1 > x0 and y1 > y0]
    if not inside or c <= 0 or len(data) != h * w * c:
        return data
    return gaussian_blur_regions(np.frombuffer(data, dtype=np.uint8).reshape(h, w, c), inside).tobytes()


def _blur_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One image at a time, so that a task holds a single blurred image beside its input batch."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            data = _blur_image(row["height"], row["width"], row["n_channels"], row["data"], row["rects"] or [])
            yield pa.RecordBatch.from_pydict(
                {"document_id": [row["document_id"]], "height": pa.array([row["height"]], pa.int32()),
                 "width": pa.array([row["width"]], pa.int32()), "data": pa.array([data], pa.binary())})


def blur_sender_regions(page_images: DataFrame, ocr: DataFrame, replies: DataFrame) -> DataFrame:
    """Page images with the sender's PII words (from the token replies) blurred."""
    return blur_words(page_images, ocr, match_pii_words(ocr, replies))


def blur_words(page_images: DataFrame, ocr: DataFrame, words: DataFrame) -> DataFrame:
    """Page images with the given recognised words blurred (25x25 Gaussian, sigma 7).

    Images without rectangles pass through unchanged, byte for byte.
    """
    images = page_images.filter(F.col("image.height") > 0).select(
        "document_id", F.col("image.height").alias("height"), F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("n_channels"), F.col("image.data").alias("data"))
    joined = images.join(rectangles_of(ocr, words), "document_id", "left")
    return joined.mapInArrow(_blur_batches, BLUR_SCHEMA)
