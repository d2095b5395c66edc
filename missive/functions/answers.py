"""Expressions over free-form model answers: fence stripping, strict JSON parsing, flattening.

Model answers are text that may or may not hold JSON. They are parsed into Spark's VARIANT
type, so every row can have its own shape, and flattened into ``(path, key, value_type,
value)`` leaves with higher-order functions; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markdown fence markers deleted when an answer is cleaned, in this order.
JSON_FENCE = "```json"
FENCE = "```"

# Tasks whose stored answers are cleaned of fences in place.
CLEANED_TASKS = ["classification", "sender", "category", "subject"]

FLATTEN_DEPTH = 3

# A number of a JSON text, after whatever lies between it and the number before it; strings are
# passed over whole.
JSON_NUMBER = r'\G((?:[^"\d-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?\d[\d.eE+-]*+)'
# First character of strings that stand for numbers (from a private range, so no letter has it).
NUMBER_MARK = "\uf8f0"


def strip_code_fences(response: Column) -> Column:
    """Delete every '```json', then every '```'; case-sensitive, nothing trimmed."""
    return F.replace(F.replace(response, F.lit(JSON_FENCE), F.lit("")), F.lit(FENCE), F.lit(""))


def trim_space(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def is_single_json(text: Column) -> Column:
    """True when ``text`` is exactly one standard JSON value.

    ``try_parse_json`` is strict about the value itself (no single quotes, no NaN) but
    ignores trailing text. Wrapping the text as the only element of an array, and as the
    only member of an object, turns any trailing text into a syntax error or a second
    element; only a trailing ']' survives the first wrap and only a '}' the second.
    """
    as_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    as_object = F.size(F.json_object_keys(F.concat(F.lit('{"k":'), text, F.lit("}"))))
    return F.coalesce(
        F.try_parse_json(text).isNotNull() & (as_array == 1) & (as_object == 1), F.lit(False))


def parse_answer(response: Column) -> Column:
    """Clean fences, trim, and parse as one JSON value; null when it is not one."""
    text = trim_space(strip_code_fences(response))
    return F.when(is_single_json(text), F.try_parse_json(text))


def with_parsed(df, response: str, out: str, written_numbers: bool = False):
    """Add ``out``: the parsed answer of column ``response``.

    The cleaned text is its own projection first, so it is computed once although the
    strict parse reads it several times. Parsed numbers lose their spelling (``1.50``, ``1e5``);
    with ``written_numbers`` they are kept as marked strings, which ``flatten_leaves`` reads.
    """
    text_col = f"{out}_text"
    df = df.withColumn(text_col, trim_space(strip_code_fences(F.col(response))))
    text = F.col(text_col)
    kept = F.regexp_replace(text, JSON_NUMBER, f'$1"{NUMBER_MARK}$2"') if written_numbers else text
    return df.withColumn(out, F.when(is_single_json(text), F.try_parse_json(kept))).drop(text_col)


def variant_kind(v: Column) -> Column:
    """'object', 'array' or 'scalar' for a parsed value; null for null input."""
    schema = F.schema_of_variant(v)
    return (F.when(schema.startswith("OBJECT"), "object")
             .when(schema.startswith("ARRAY"), "array")
             .when(schema.isNotNull(), "scalar"))


def value_type(v: Column) -> Column:
    schema = F.schema_of_variant(v)
    return (F.when(schema == "STRING", "string")
             .when(schema == "BOOLEAN", "boolean")
             .when(schema == "VOID", "null")
             .when(schema.startswith("ARRAY"), "array")
             .when(schema.startswith("OBJECT"), "object")
             .otherwise("number"))


def _members(v: Column) -> Column:
    entries = F.map_entries(F.try_variant_get(v, "$", "map<string,variant>"))
    return F.coalesce(entries, F.array().cast("array<struct<key:string,value:variant>>"))


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _leaf(path: Column, member: Column) -> Column:
    kind = value_type(member["value"])
    text = F.when(kind.isin("string", "number", "boolean"), member["value"].cast("string"))
    written = F.coalesce(text.startswith(NUMBER_MARK), F.lit(False))
    return F.struct(path.alias("path"), member["key"].alias("key"),
                    F.when(written, "number").otherwise(kind).alias("value_type"),
                    F.when(written, F.substring(text, 2, 1 << 30)).otherwise(text).alias("value"))


def flatten_leaves(v: Column) -> Column:
    """All leaves of a parsed object, walking nested objects to depth 3.

    Top-level keys are depth 1. A value that is not an object, or any value at depth 3, is a
    leaf. Returns ``array<struct<path, key, value_type, value>>``; empty unless ``v`` is an
    object.
    """
    def level3(prefix):
        return lambda m: _leaf(F.concat_ws(".", prefix, m["key"]), m)

    def level2(prefix):
        def inner(m):
            path = F.concat_ws(".", prefix, m["key"])
            return F.when(_is_object(m["value"]),
                          F.transform(_members(m["value"]), level3(path))
                          ).otherwise(F.array(_leaf(path, m)))
        return inner

    def level1(m):
        return F.when(_is_object(m["value"]),
                      F.flatten(F.transform(_members(m["value"]), level2(m["key"])))
                      ).otherwise(F.array(_leaf(m["key"], m)))

    return F.when(_is_object(v), F.flatten(F.transform(_members(v), level1))).otherwise(
        F.array().cast("array<struct<path:string,key:string,value_type:string,value:string>>"))


def pick_leaf(leaves: Column, exact_key: str, key_test, types=("string",)) -> Column:
    """Value of the best leaf whose lower-cased key passes ``key_test``.

    The leaf whose lower-cased key equals ``exact_key`` wins, then the greatest lower-cased
    key, then the greatest value (code-point order).
    """
    def rank(leaf):
        key = F.lower(leaf["key"])
        return F.struct((key == F.lit(exact_key)).alias("exact"), key.alias("k"),
                        leaf["value"].alias("v"))

    candidates = F.filter(leaves, lambda leaf: leaf["value_type"].isin(*types)
                          & key_test(F.lower(leaf["key"])))
    return F.array_max(F.transform(candidates, rank))["v"]


def conform_schema(df, schema):
    """Project ``df`` onto ``schema`` (a StructType or DDL string) in the schema's order.

    Present columns are cast with ``try_cast`` (a value that does not fit becomes null),
    missing ones are added as typed nulls, and extra columns are dropped.
    """
    from pyspark.sql.types import StructType

    if not isinstance(schema, StructType):
        schema = StructType.fromDDL(schema)
    present = {f.name.lower(): f.name for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(source).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)
