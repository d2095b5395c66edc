"""Document fingerprints that tell whether two texts are equal and, if not, where they differ.

A fingerprint is a Merkle tree: phrases make up paragraphs (lines), paragraphs make up
sections, and the root covers all sections. A section ends at a blank line or after a
paragraph whose own hash says so, so an edit leaves all borders elsewhere in place. Equal
roots mean equal texts; otherwise only branches with different hashes are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b, sha256
from itertools import chain
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to six words, ending early with a sentence.
PHRASE = re.compile(rb"\s*(?:[^\s.!?]+\s+){0,5}\S+|\s+\Z")
SECTION_PARAGRAPHS = 8


@dataclass(frozen=True)
class Paragraph:
    digest: bytes
    phrases: tuple[int, ...]


@dataclass(frozen=True)
class Section:
    digest: bytes
    paragraphs: tuple[Paragraph, ...]


class Fingerprint:
    """The tree of one text; ``str`` gives root:section=paragraph.phrases,...;... in hex."""

    def __init__(self, text: str):
        sections: list[Section] = []
        paragraphs: list[Paragraph] = []
        for line in text.encode("utf-8").split(b"\n"):
            digest = blake2b(line, digest_size=16).digest()
            paragraphs.append(Paragraph(digest, tuple(map(crc32, PHRASE.findall(line)))))
            if not line.strip() or digest[0] % SECTION_PARAGRAPHS == 0:
                sections.append(self.section(paragraphs))
                paragraphs = []
        if paragraphs:
            sections.append(self.section(paragraphs))
        self.sections = sections
        self.root = blake2b(b"".join(s.digest for s in sections), digest_size=16).digest()

    @staticmethod
    def section(paragraphs: list[Paragraph]) -> Section:
        digest = blake2b(b"".join(p.digest for p in paragraphs), digest_size=16).digest()
        return Section(digest, tuple(paragraphs))

    @cached_property
    def phrases(self) -> int:
        return sum(len(p.phrases) for s in self.sections for p in s.paragraphs)

    def __str__(self) -> str:
        return self.root.hex() + ":" + ";".join(
            s.digest[:8].hex() + "=" + ",".join(
                p.digest[:8].hex() + "." + b"".join(x.to_bytes(4) for x in p.phrases).hex()
                for p in s.paragraphs) for s in self.sections)


def differing(mine: Fingerprint, other: Fingerprint) -> list[tuple[int, int]]:
    """(section, paragraph) numbers of ``mine`` that the other text does not contain: where
    the edits are."""
    if mine.root == other.root:
        return []
    sections = {s.digest for s in other.sections}
    paragraphs = {p.digest for s in other.sections for p in s.paragraphs}
    return [(i, j) for i, s in enumerate(mine.sections) if s.digest not in sections
            for j, p in enumerate(s.paragraphs) if p.digest not in paragraphs]


def likeness(one: Fingerprint, two: Fingerprint) -> float:
    """Share of phrases that the texts have in common, from 0 to 1 (1 only for equal roots)."""
    if one.root == two.root:
        return 1.0
    total = one.phrases + two.phrases
    if not total:
        return 0.0
    left = Counter(chain.from_iterable(p.phrases for s in one.sections for p in s.paragraphs))
    right = Counter(chain.from_iterable(p.phrases for s in two.sections for p in s.paragraphs))
    shared = sum(min(n, right[x]) for x, n in left.items() if x in right)
    return min(2 * shared / total, 0.999999)


def beside_next(documents: DataFrame) -> DataFrame:
    """The documents in groups of neighbouring ids: (part, extra, doc_id, text).

    Ids run downwards. Every group ends with one ``extra`` row, the document that follows its
    last one (the very last is followed by the very first), so a group can be read alone and
    each text moves once. The borders are quantiles of the ids; there are as many groups as
    shuffle partitions.
    """
    spark = documents.sparkSession
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = documents.select("doc_id")
    borders = sorted(set(ids.approxQuantile("doc_id", [i / count for i in range(1, count)], 0.1 / count)))
    part = F.size(F.filter(F.lit([int(b) for b in borders]).cast("array<long>"),
                           lambda border: border < F.col("doc_id")))
    first = {row[0]: row[1] for row in
             ids.groupBy(part.alias("part")).agg(F.max("doc_id")).collect()}
    order = sorted(first, reverse=True)
    after = [(first[follower], own) for own, follower in zip(order, order[1:] + order[:1])]
    extra = spark.createDataFrame(after, "first_id long, before int").groupBy("first_id").agg(
        F.collect_list("before").alias("before"))
    marked = documents.select("doc_id", "text").join(
        F.broadcast(extra), F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
    own = F.array(F.struct(part.alias("part"), F.lit(False).alias("extra")))
    copies = F.transform("before", lambda p: F.struct(p.alias("part"), F.lit(True).alias("extra")))
    places = F.concat(own, F.coalesce(copies, F.array().cast("array<struct<part:int,extra:boolean>>")))
    return (marked.select(F.inline(places), "doc_id", "text").repartition(count, "part")
            .sortWithinPartitions("part", "extra", F.desc_nulls_last("doc_id"), "text"))


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited copy and its neighbour.

    In the edited copy the last half of the code points gives way to as many from the start of
    the next document, by descending ``doc_id``. Null texts count as empty, and documents that
    share an id are ordered by text. Other columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                out = []
                rows = batch.slice(start, 256).to_pydict()
                for part, extra, doc_id, text in zip(rows["part"], rows["extra"], rows["doc_id"], rows["text"]):
                    text = text or ""
                    print_ = Fingerprint(text)
                    if before and before[0] == part:
                        out.append(described(*before[1:], text, print_))
                    before = None if extra else (part, doc_id, text, print_)
                if out:
                    yield pa.RecordBatch.from_pylist(out, schema=schema)

    return beside_next(documents).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
             "edited_fingerprint string, near_edited double, near_next double")


def described(doc_id: int | None, text: str, own: Fingerprint, next_text: str,
              following: Fingerprint) -> dict:
    half = len(text) // 2
    edited = text[:len(text) - half] + next_text[:half]
    changed = Fingerprint(edited)
    return {"doc_id": doc_id, "n_chars": len(text),
            "edited_sha256": sha256(edited.encode("utf-8")).hexdigest(),
            "fingerprint": str(own), "edited_fingerprint": str(changed),
            "near_edited": likeness(own, changed), "near_next": likeness(own, following)}
