"""Remove lines that repeat an earlier line of the corpus, exactly or nearly.

An exact set-similarity join over the lines' word n-grams, in DataFrame functions only. Elements
are ordered by how rare they are; lines meet in the rare ends of their sets, pass length and
positional filters, and are verified by their Jaccard similarity.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from missive.llm.common import release, settle, settle_alone
from missive.llm.set_join import matching, meeting_items, pairs_with_first, room, with_first

COUNTERS = 65_536
VALUE_BITS = 52


def numbered_lines(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))


def with_words(lines: DataFrame) -> DataFrame:
    """Add ``words``, what stands between white space. Lines without words are left out."""
    # Most lines have single spaces only, which are split much faster than by a pattern.
    plain = F.btrim("line")
    uneven = reduce(or_, [F.contains(plain, F.lit(gap)) for gap in ("  ", "\t", "\v", "\f", "\r")])
    words = F.when(uneven, F.filter(F.split("line", r"[\x20\x09-\x0D]+"), lambda word: word != "")).otherwise(
        F.split(plain, " "))
    # Exploding a one-element array keeps Spark from splitting the line anew for every n-gram.
    return lines.withColumn("words", F.explode(F.array(words))).where(F.get("words", F.lit(0)) != "")


def ngram_at(i: Column, length: int) -> Column:
    """The hash of ``length`` words, or of those that are left: missing words do not change it."""
    return F.xxhash64(*[F.get("words", i + k) for k in range(length)])


def ngram_places(length: int) -> Column:
    """Where n-grams begin. A line with fewer words has its whole sequence as the only one."""
    return F.sequence(F.lit(0), F.greatest(F.size("words") - length, F.lit(0)))


def with_ngrams(lines: DataFrame, length: int) -> DataFrame:
    """Replace ``line`` by ``item``, its hash, and ``elements``, the distinct hashes of its word n-grams."""
    return with_words(lines).select(
        "doc_id", "line_no", F.xxhash64("line").alias("item"),
        F.array_distinct(F.transform(ngram_places(length), lambda i: ngram_at(i, length))).alias("elements"))


def rarity_levels(lines: DataFrame, length: int) -> Column:
    """A constant array: for each of a fixed number of counters, the logarithm of how many n-grams
    of all lines fell to it. An n-gram's counter is its remainder."""
    counted = (with_words(lines).select("words", F.explode(ngram_places(length)).alias("i"))
               .groupBy(F.pmod(ngram_at(F.col("i"), length), F.lit(COUNTERS)).cast("int").alias("id"))
               .agg(F.floor(8 * F.log2(F.count(F.lit(1)))).alias("level")).collect())
    levels = ["0"] * COUNTERS
    for row in counted:
        levels[row.id] = str(row.level)
    return F.split(F.lit(",".join(levels)), ",").cast("array<long>")


def rare_prefix(levels: Column, percent: int) -> Column:
    """The elements that a line must share with any match, rare ones first: the level stands in
    the high bits, the hash below."""
    ordered = F.sort_array(F.transform("elements", lambda element: F.shiftleft(
        F.coalesce(F.get(levels, F.pmod(element, F.lit(COUNTERS)).cast("int")), F.lit(0)), VALUE_BITS).bitwiseOR(
        element.bitwiseAND(F.lit((1 << VALUE_BITS) - 1)))))
    return F.slice(ordered, F.lit(1), F.size("elements") - F.ceil(F.size("elements") * percent / 100).cast("int") + 1)


def repeated_lines(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, line_nos): the lines to remove, for documents that have any.

    A line goes if an earlier one, by doc_id and line number, has a Jaccard similarity of at least
    ``percent`` over word n-grams, whether or not that one goes too. Lines with fewer words than
    ``length`` go if an earlier one has the same words; lines without words stay. Hashes of 64 bits
    tell lines apart.
    """
    spark = documents.sparkSession
    levels = rarity_levels(numbered_lines(documents), length)
    described = settle(with_ngrams(numbered_lines(documents), length).select(
        "doc_id", "line_no", "item", F.size("elements").alias("size"),
        rare_prefix(levels, percent).alias("prefix")), "described")
    # Equal lines have equal prefixes, so only the first of them meets others.
    distinct = settle(described.groupBy("item").agg(F.min(F.struct("doc_id", "line_no", "size", "prefix")).alias("first"))
                      .select("item", F.struct("first.doc_id", "first.line_no").alias("place"),
                              "first.size", "first.prefix"), "distinct")
    lines = settle(described.select("doc_id", "line_no", "item"), "lines")
    release(spark, described)
    rows = meeting_items(distinct)
    first = settle(distinct.select("item", "place"), "first")
    release(spark, distinct)

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = settle(pairs, "pairs")
        items = pairs.select(F.explode(F.array("item", "other")).alias("item")).distinct()
        places = first.join(items, "item").groupBy("place.doc_id").agg(F.collect_set("place.line_no").alias("line_nos"))
        texts = documents.select("doc_id", "text").join(places.hint("shuffle_hash"), "doc_id")
        lines_of = texts.select("doc_id", "line_nos", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
        wanted = lines_of.where(F.array_contains("line_nos", F.col("line_no")))
        sets = settle(with_ngrams(wanted, length).select("item", "elements"), "elements")
        matched = settle(matching(pairs, sets, percent).select("item").distinct(), "matched")
        release(spark, pairs, sets)
        return matched

    near = verified(pairs_with_first(with_first(rows, ["place"]), percent))
    earlier = (rows.join(near, "item", "left_anti").alias("a").join(rows.alias("b"), "element")
               .where((F.col("b.place") < F.col("a.place")) & room(percent))
               .select(F.col("a.item").alias("item"), F.col("b.item").alias("other")).distinct())
    near = near.unionByName(verified(earlier)).withColumn("near", F.lit(True))
    release(spark, rows)
    return (lines.join(first.join(near, "item", "left"), "item")
            .where("near or place != struct(doc_id, line_no)")
            .groupBy("doc_id").agg(F.collect_set("line_no").alias("line_nos")))


def remove_repeated_lines(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The documents without the lines that repeat earlier ones.

    Every row and column stays; ``text`` loses the lines and ``n_chars``, if there, is counted
    anew where it does. Null texts stay null; a text may become empty. Rows that share a doc_id
    count as one document, and those without one are left as they are.
    """
    texts = documents.where("doc_id is not null and text is not null")
    gone = settle_alone(documents.sparkSession, lambda: repeated_lines(texts, length, percent), "gone")
    line_nos = gone["line_nos"]
    kept = F.array_join(F.filter(F.split(documents["text"], "\n", -1),
                                 lambda line, i: ~F.array_contains(line_nos, i)), "\n")
    changed = {"text": kept}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.length(kept).cast(documents.schema["n_chars"].dataType)
    # Hashing the few numbers of the lines saves sorting the texts.
    return documents.join(gone.hint("shuffle_hash"), documents["doc_id"] == gone["doc_id"], "left").select(*[
        F.when(line_nos.isNull(), documents[c]).otherwise(changed[c]).alias(c) if c in changed else documents[c]
        for c in documents.columns])
