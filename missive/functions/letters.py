"""Expressions that read the layout of a letter.

A letter is split into trimmed lines once; the sender's letterhead is the block above the
date line, the recipient block runs from the date to the salutation, and the sender's name
follows the closing. All of this is array arithmetic on one row, so analysing a letter never
needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = ("January|February|March|April|May|June|July|August|September|October|November|"
          "December")
# A date line: 'March 3, 2024', '3 March 2024' or '2024-03-03'.
DATE_LINE = (rf"^(?:(?:{MONTHS}) \d{{1,2}}, \d{{4}}|\d{{1,2}} (?:{MONTHS}) \d{{4}}"
             r"|\d{4}-\d{2}-\d{2})$")
# Salutations in the four languages letters arrive in.
SALUTATION = (r"^(?:Dear|To whom it may concern|Sehr geehrte|Estimad[oa]s?|Madame|Monsieur"
              r"|Chère|Cher)\b.*")
# Closings after which the writer signs.
CLOSING = (r"^(?:Sincerely|Yours sincerely|Yours faithfully|Yours truly|Kind regards|Best regards"
           r"|Best wishes|Regards|Warm regards|Mit freundlichen Grüßen|Atentamente|Cordialement)"
           r"[,.]?$")
STREET_LINE = r"^\d+[A-Za-z]?\s+\S.*$"
TOWN_LINE = r"^(.+?),\s*([A-Z]{2})\s+(\d{5})$"
SUBJECT_LINE = r"(?im)^\s*(?:Re|Subject|Betreff|Asunto|Objet)\s*:\s*(.+?)\s*$"


def lines_of(text: Column) -> Column:
    """Trimmed lines of the text; empty array for null text."""
    lines = F.split(F.regexp_replace(text, "\r\n?", "\n"), "\n")
    return F.coalesce(F.transform(lines, lambda s: F.regexp_replace(s, r"^\s+|\s+$", "")),
                      F.array().cast("array<string>"))


def first_index(lines: Column, pattern: str) -> Column:
    """1-based index of the first line matching ``pattern``; 0 when none does."""
    return F.coalesce(F.array_position(F.transform(lines, lambda s: s.rlike(pattern)), True),
                      F.lit(0))


def first_match(lines: Column, pattern: str) -> Column:
    return F.try_element_at(F.filter(lines, lambda s: s.rlike(pattern)), F.lit(1))


def with_layout(df, text: str = "text"):
    """Add ``_lines`` (trimmed lines) and ``_parts`` (letterhead, recipient, body, signature).

    Each stage is its own projection: the optimizer keeps projections apart when an
    expensive expression would otherwise be evaluated several times per row.
    """
    df = df.withColumn("_lines", lines_of(F.col(text)))
    lines = F.col("_lines")
    df = df.withColumn("_marks", F.struct(first_index(lines, DATE_LINE).alias("date_at"),
                                          first_index(lines, SALUTATION).alias("salute_at"),
                                          first_index(lines, CLOSING).alias("close_at"),
                                          F.size(lines).alias("n")))
    return df.withColumn("_parts", letter_parts(lines, F.col("_marks")))


def letter_parts(lines: Column, marks: Column) -> Column:
    """struct<letterhead, recipient, body, signature> of line arrays."""
    n, date_at = marks["n"], marks["date_at"]
    salute_at, close_at = marks["salute_at"], marks["close_at"]
    head_end = F.when(date_at > 0, date_at - 1).otherwise(F.lit(0))
    body_start = F.when(salute_at > 0, salute_at + 1).otherwise(date_at + 1)
    body_end = F.when(close_at > body_start, close_at - 1).otherwise(n)

    def part(start, stop):
        length = stop - start + 1
        return F.when(length > 0, F.slice(lines, F.greatest(start, F.lit(1)), length)).otherwise(
            F.array().cast("array<string>"))

    return F.struct(
        part(F.lit(1), head_end).alias("letterhead"),
        part(date_at + 1, F.when(salute_at > 0, salute_at).otherwise(date_at)).alias("recipient"),
        part(body_start, body_end).alias("body"),
        part(F.when(close_at > 0, close_at + 1).otherwise(n + 1), n).alias("signature"))
