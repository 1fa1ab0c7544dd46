"""JSON texts: strict validity, their records, and the records' schema.

Spark's JSON readers take much that is not JSON (single quotes, text after the
value) and refuse some that is (very deep nesting). Here a text is valid when it
is exactly one JSON value as RFC 8259 defines it, and a valid text's records are
the object it holds, or each object in the array it holds.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Parser settings without Spark's leniencies.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_SPACE = re.compile(r"[ \t\n\r]*")
_TOKEN = re.compile(
    r'(?P<mark>[\[\]{},:])|(?P<text>"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|'
    r'u[0-9a-fA-F]{4}))*+")|(?P<other>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?'
    r"(?:[eE][+-]?[0-9]+)?|true|false|null)")


def _is_deep_json(text: str) -> bool:
    """``is_json`` without recursion, for any depth of nesting."""
    # What may come next; "first" also allows the end of an empty container.
    need, inside, at = {"value"}, [], _SPACE.match(text).end()
    while at < len(text):
        token = _TOKEN.match(text, at)
        if token is None:
            return False
        mark = token["mark"]
        if mark in ("[", "{"):
            if "value" not in need:
                return False
            inside.append(mark)
            need = {"value", "first"} if mark == "[" else {"name", "first"}
        elif mark in ("]", "}"):
            if not need & {"next", "first"} or inside.pop() + mark not in (
                    "[]", "{}"):
                return False
            need = {"next"} if inside else set()
        elif mark == ",":
            if "next" not in need:
                return False
            need = {"value"} if inside[-1] == "[" else {"name"}
        elif mark == ":":
            if "colon" not in need:
                return False
            need = {"value"}
        elif "name" in need and token["text"]:
            need = {"colon"}
        elif "value" in need:
            need = {"next"} if inside else set()
        else:
            return False
        at = _SPACE.match(text, token.end()).end()
    return not need


def is_json(text: str | None) -> bool:
    """Whether a whole text is exactly one JSON value."""
    def refuse(word: str):
        raise ValueError(word)
    if text is None:
        return False
    try:
        json.loads(text, parse_constant=refuse, parse_int=len)
    except RecursionError:
        return _is_deep_json(text)
    except ValueError:
        return False
    return True


def valid_json(text: str) -> Column:
    """Whether a text column holds exactly one JSON value; NULL does not.

    Spark's parser reads the text as the first item of an array whose second is
    a mark that the text cannot foresee. If just these two come back, the text
    is one value. Only texts that fail this, the damaged and the extremely
    deep, are looked at in Python.
    """
    mark = F.xxhash64(text, F.lit("end")).cast("string")
    items = F.from_json(F.concat(F.lit("["), F.col(text), F.lit(',"'), mark,
                                 F.lit('"]')), "ARRAY<STRING>", STRICT)
    sure = F.coalesce((F.size(items) == 2) & (F.get(items, F.lit(1)) == mark),
                      F.lit(False))
    checked = F.pandas_udf(lambda texts: texts.map(is_json), "boolean")
    return sure | checked(F.when(~sure & F.is_valid_utf8(text), F.col(text)))


def json_objects(text: str) -> Column:
    """The objects of a valid JSON text, as an array of their texts."""
    value = F.ltrim(F.translate(text, "\t\n\r", "   "))
    items = F.from_json(text, "ARRAY<STRING>", STRICT)
    # A text item may look like an object. Variants tell them apart, but refuse
    # objects that repeat a member.
    kinds = F.from_json(text, "ARRAY<VARIANT>", STRICT)
    objects = F.filter(items, lambda item, i: item.startswith("{") & F.coalesce(
        F.schema_of_variant(F.get(kinds, i)).startswith("OBJECT"), F.lit(True)))
    return F.when(value.startswith("{"), F.array(F.col(text))).when(
        value.startswith("["), objects)


def with_records(documents: DataFrame, text: str, name: str = "record"
                 ) -> DataFrame:
    """One row for each object of each valid JSON text, as text ``name``."""
    return documents.withColumn(name, F.explode(json_objects(text))).drop(text)


def json_members(record: str) -> Column:
    """Members of an object's text as a map of variants; the last of a name."""
    every = F.from_json(record, "MAP<STRING, VARIANT>")
    names = F.map_keys(every)
    last = F.filter(F.map_entries(every), lambda m, i: ~F.array_contains(
        F.slice(names, i + 2, F.size(names)), m["key"]))
    return F.when(F.size(F.array_distinct(names)) == F.size(names), every) \
        .otherwise(F.map_from_entries(last))


def record_schema(records: DataFrame, text: str = "record") -> T.StructType:
    """The fields of all records with the types that hold their values.

    Whole numbers are BIGINT, others DOUBLE; a field of several types, or one
    that is NULL everywhere, is text. Records that repeat a member are left out.
    """
    found = records.agg(F.schema_of_variant_agg(F.try_parse_json(text))).first()
    ddl = found[0] or ""
    if not ddl.startswith("OBJECT<"):
        return T.StructType()
    return T._parse_datatype_string(_VARIANT_TYPE.sub(
        lambda m: m["name"] or _COLUMN_TYPE[m["type"]], ddl))


# Types of variants, as texts, and the types that columns take for them.
_COLUMN_TYPE = {"OBJECT<>": "STRING", "OBJECT<": "STRUCT<", "VOID": "STRING",
                "VARIANT": "STRING", "DECIMAL": "DOUBLE"}
_VARIANT_TYPE = re.compile(
    r"(?P<name>(?:`(?:[^`]|``)*`|\b\w+)(?=: ))|"
    r"(?P<type>OBJECT<>|OBJECT<|VOID|VARIANT|DECIMAL)(?:\(\d+, ?\d+\))?")
