"""Whose personal data stays readable: auditing stored masked letters, and masking everyone's data.

The values to look for are gathered per document, from its letter and from its own answers, so no value
is ever compared with another document's text. Letters break addresses over lines, so a value counts as
found where its words follow each other with nothing but white space or commas between them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from missive.functions.answers import strip_code_fences
from missive.functions.pii import kind_of, structured_matches
from missive.operators.answers import current_answer
from missive.operators.gold import SENDER_FIELDS, reject_reason, sender_fields, with_resolved

GAPS = r"[ \t\r\n,]+"
OUTER_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"
LEAST_LENGTH = 3
SENDER_KINDS = ["address", "email", "name", "phone"]
#: Parts of the keys under which sender answers give further identifiers.
IDENTIFIER_KEYS = {"date_of_birth": "birth", "drivers_license": "licen"}
VALUES = "array<struct<kind:string,value:string>>"


def identifier_values(leaves: Column, kind: str, part: str) -> Column:
    """The strings of an answer whose key contains ``part``."""
    named = F.filter(leaves, lambda leaf: (leaf["value_type"] == "string") & F.lower(leaf["key"]).contains(part))
    return F.transform(named, lambda leaf: F.struct(F.lit(kind).alias("kind"), leaf["value"].alias("value")))


def searchable(values: Column) -> Column:
    """Trimmed values of three characters or more that hold a word, each once."""
    trimmed = F.transform(values, lambda v: F.struct(
        v["kind"].alias("kind"), F.regexp_replace(v["value"], OUTER_SPACE, "").alias("value")))
    return F.array_distinct(F.filter(trimmed, lambda v: (F.length(v["value"]) >= LEAST_LENGTH)
                                     & v["value"].rlike(r"[^ \t\r\n,]")))


def values_in(text: Column) -> Column:
    """The machine-shaped personal data of a text, each value once."""
    return F.transform(F.array_distinct(structured_matches(text)),
                       lambda v: F.struct(kind_of(v).alias("kind"), v.alias("value")))


def answered_values(answers: DataFrame, *kept: str) -> DataFrame:
    """(document_id, named, ...): what each document's current sender answer names, beside its current
    answers of the tasks ``kept``."""
    task = F.col("task")
    current = (answers.filter(task.isin("sender", *kept)).groupBy("document_id")
               .agg(*[current_answer(task == name)["response"].alias(name) for name in ("sender", *kept)]))
    parsed = with_resolved(current, {"_s": "sender"})
    parsed = parsed.withColumn("_fields", F.when(
        reject_reason(F.col("_s_v"), F.col("_s_l")).isNull(), F.struct(*sender_fields(F.col("_s_l")))))
    identifiers = [identifier_values(F.col("_s_l"), kind, part) for kind, part in IDENTIFIER_KEYS.items()]
    fields = [F.struct(F.lit(name).alias("kind"), F.col(f"_fields.{name}").alias("value"))
              for name, _ in SENDER_FIELDS if name in SENDER_KINDS]
    named = F.filter(F.concat(F.array(*fields), *identifiers), lambda v: v["value"].isNotNull())
    return parsed.select("document_id", named.alias("named"), *kept)


def known_values() -> Column:
    none = F.array().cast(VALUES)
    return searchable(F.concat(F.coalesce(F.col("found").cast(VALUES), none), F.coalesce(F.col("named").cast(VALUES), none)))


def redaction_audit(letters: DataFrame, answers: DataFrame) -> DataFrame:
    """Personal values that remain readable in a document's stored masked letter, one row each.

    Looks for the machine-shaped data of the document's letter and the sender's address, email, name,
    phone, birth date and driving licence from its sender answer. Only the small lists of values are joined,
    never the letters. Documents without a masked letter have no row.
    """
    one_gap = lambda text: F.regexp_replace(text, GAPS, "\n")
    # Between line breaks, a value's words can only be found in a row.
    words = lambda value: F.regexp_replace(one_gap(value), r"^\n|\n$", "")
    staged = (answered_values(answers, "mask").where(F.col("mask").isNotNull())
              .join(letters.select("document_id", values_in(F.col("text")).alias("found")), "document_id", "left")
              .select("document_id", known_values().alias("values"), one_gap(F.col("mask")).alias("masked")))
    readable = F.filter("values", lambda v: F.col("masked").contains(words(v["value"])))
    return staged.select("document_id", F.inline(readable))


def listed_values(answer: str) -> list[str]:
    """The values that an answer about personal data lists: every string of a JSON value, except under a
    key ``type``, or else what follows the first ': ' of each line."""
    def refuse(name: str):
        raise ValueError(f"{name} is not JSON")

    def strings(value) -> Iterator[str]:
        if isinstance(value, str):
            yield value
        elif isinstance(value, Members):
            yield from (s for key, member in value if key != "type" for s in strings(member))
        elif isinstance(value, list):
            yield from (s for member in value for s in strings(member))

    try:
        found = list(strings(json.loads(answer, parse_constant=refuse, object_pairs_hook=Members)))
    except (ValueError, RecursionError):
        found = [line.split(": ", 1)[1] for line in re.split(r"\r\n|\r|\n", answer) if ": " in line]
    trimmed = [value.strip(" \t\r\n") for value in found]
    return [value for value in trimmed if len(value) >= LEAST_LENGTH and value.strip(" \t\r\n,")]


class Members(tuple):
    """The (key, value) pairs of a JSON object, repeated keys included."""


def mask_everywhere(text: str, values: list[str]) -> str:
    """Star out every place where a value's words stand, except the first character of each unbroken run
    and line breaks."""
    hidden = bytearray(len(text))
    for value in set(values):
        words = [re.escape(word) for word in re.split(GAPS, value) if word]
        # The lookahead also finds places that overlap.
        for place in re.finditer(f"(?=({GAPS.join(words)}))", text):
            begin, end = place.span(1)
            hidden[begin:end] = b"\1" * (end - begin)
    return "".join("*" if hide and before and c not in "\r\n" else c
                   for c, hide, before in zip(text, hidden, b"\0" + hidden))


def anonymize_letters(letters: DataFrame, answers: DataFrame) -> DataFrame:
    """Every letter with everyone's personal data masked, so that it can be shared.

    Masks what ``redaction_audit`` looks for and all that the document's answer about personal data lists.
    ``masked_text`` has as many characters as the letter. It is null where the letter has no text, or no
    answer that lists anything: such letters are withheld, since nobody knows what they hold.
    """
    @F.pandas_udf(StringType())
    def masked(text: pd.Series, listed: pd.Series, known: pd.Series) -> pd.Series:
        def mask(letter: str | None, answer: str | None, values: np.ndarray) -> str | None:
            others = listed_values(answer) if letter is not None and answer is not None else []
            return mask_everywhere(letter, others + list(values)) if others else None

        return pd.Series([mask(*row) for row in zip(text, listed, known)], dtype=object)

    staged = (letters.select("document_id", "text", values_in(F.col("text")).alias("found"))
              .join(answered_values(answers, "pii"), "document_id", "left")
              .select("document_id", "text", strip_code_fences(F.col("pii")).alias("pii"),
                      F.transform(known_values(), lambda v: v["value"]).alias("values")))
    return staged.select("document_id", masked("text", "pii", "values").alias("masked_text"))
