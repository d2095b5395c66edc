"""Expressions over landed file paths and raw file content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extensions (lower-cased) of the two supported modalities.
TEXT_EXTENSIONS = [".txt", ".csv"]
IMAGE_EXTENSIONS = [".png", ".jpg", ".jpeg"]

# Either a quoted field that is never closed, or one comma-separated field and its delimiter:
# quoted part, unquoted rest, delimiter.
DELIMITED_FIELD = (r'"([^"]*+(?:""[^"]*+)*+)\z'
                   r'|(?:"([^"]*+(?:""[^"]*+)*+)")?([^,\r\n]*+)(,|\r\n|\r|\n)')


def file_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def last_dot_extension(name: Column) -> Column:
    """The name from its last dot, as written; null when it has no dot."""
    return F.nullif(F.regexp_extract(name, r"\.[^.]*$", 0), F.lit(""))


def modality(path: Column) -> Column:
    """'files', 'images' or 'unsupported' by extension, ignoring case."""
    ext = F.lower(last_dot_extension(file_name(path)))
    return (F.when(ext.isin(*TEXT_EXTENSIONS), "files")
             .when(ext.isin(*IMAGE_EXTENSIONS), "images")
             .otherwise("unsupported"))


def document_id_of(path: Column) -> Column:
    """The id of a landed file in every table: it follows from the file's path alone."""
    return guid_from(F.lit("registry"), path)


def guid_from(*cols: Column) -> Column:
    """A GUID-shaped id from a SHA-256 over the given columns: same input, same id."""
    h = F.sha2(F.concat_ws("\u0000", *[c.cast("string") for c in cols]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def utf8_text(content: Column) -> Column:
    """Content decoded as UTF-8, or null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(content.cast("string"))


def normalize_delimited_text(text: Column) -> Column:
    """Read text as comma-separated records and write each back with a final '\\n'.

    A field opening with a double quote runs to the next lone quote and may hold commas
    and line breaks; a doubled quote inside it is one quote. Without a closing quote the field
    runs to the end of the text. Records end at \\r\\n, \\r, \\n
    or the end of the text. Every match of the field pattern is one field plus its
    delimiter, so the whole rewrite is a single ``regexp_extract_all`` and a ``transform``.
    """
    padded = F.when(text.endswith("\n"), text).otherwise(F.concat(text, F.lit("\n")))
    fields = F.regexp_extract_all(padded, F.lit(DELIMITED_FIELD), 0)

    def render(m):
        unclosed, quoted, rest, delim = [F.regexp_extract(m, DELIMITED_FIELD, i) for i in range(1, 5)]
        # An unclosed field already holds the line end that was added to the text, if one was.
        end = (F.when(delim == ",", ",").when((delim == "") & ~text.endswith("\n"), "")
               .otherwise("\n"))
        return F.concat(F.replace(F.concat(unclosed, quoted), F.lit('""'), F.lit('"')), rest, end)

    return F.when(text == "", "").otherwise(F.array_join(F.transform(fields, render), ""))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
