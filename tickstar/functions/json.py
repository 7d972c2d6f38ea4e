"""JSON column functions.

Raw documents stay text at rest and are parsed with ``from_json`` against an
explicit schema whose leaves are all strings. ``from_json`` keeps the other
fields of a document that holds a bare ``NaN`` or ``Infinity`` token, where the
variant parser and ``get_json_object`` reject the whole document.
"""

from __future__ import annotations

import json as _json

from collections.abc import Sequence

from pyspark.sql import Column, functions as F, types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leaf_text(c: Column | str) -> Column:
    """Text of a string-typed ``from_json`` leaf.

    A string value gives its content and a number its own text. A bare
    ``NaN``/``Infinity`` token reaches a string leaf re-quoted (``"NaN"``);
    the quotes are dropped so that the text reads as the token again.
    """
    return F.regexp_replace(_col(c), r'^"(NaN|-?Infinity)"$', "$1")


def _schema_for_path(path: list[str]) -> T.StructType:
    leaf: T.DataType = T.StringType()
    for name in reversed(path):
        leaf = T.StructType([T.StructField(name, leaf)])
    return leaf


def json_field(doc: Column | str, key: str) -> Column:
    """Top-level value of ``key`` as text; keys are case-sensitive.

    A missing key and a JSON ``null`` both give NULL.
    """
    return json_nested_field(doc, key)


def json_nested_field(doc: Column | str, *path: str) -> Column:
    """Value at a nested path (``doc:raw_data:sector``) as text, case-sensitive."""
    parsed = F.from_json(_col(doc), _schema_for_path(list(path)))
    for name in path:
        parsed = parsed.getField(name)
    return leaf_text(parsed)


def json_encode(*cols: Column | str, numbers: Sequence[str] = ()) -> Column:
    """One JSON object per row with the given columns, nulls written explicitly.

    The writer quotes infinities; in the keys named by ``numbers`` they become bare
    tokens again, so that parsing gives the number back.
    """
    text = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    if not numbers:
        return text
    return F.regexp_replace(text, rf'"({"|".join(numbers)})":"(-?Infinity)"', r'"$1":$2')


def json_decode(doc: Column | str, schema: T.StructType, strict: bool = True) -> Column:
    """Parse text against ``schema``.

    With ``strict`` a malformed document fails the job (``FAILFAST``);
    otherwise it gives NULL fields.
    """
    options = {"mode": "FAILFAST"} if strict else {}
    return F.from_json(_col(doc), schema, options)


def is_json_object(text: Column | str) -> Column:
    """True for text that is exactly one JSON object; NaN, Infinity and -Infinity may stand for numbers.

    Spark's reader stops after the first value. The text is therefore read as one member
    of an object that ends with a second member, named by the text's hash: whatever
    follows the first value breaks that object or adds a member to it. The reader also
    knows other spellings of infinity, which are looked for outside of quoted text.
    """
    t = _col(text)
    mark = F.md5(t)
    members = F.map_keys(F.from_json(F.concat(F.lit('{"v":'), t, F.lit(',"'), mark, F.lit('":1}')),
                                     "map<string,string>", {"allowSingleQuotes": "false"}))
    unquoted = F.regexp_replace(t, r'"(?:[^"\\]++|\\.)*+"', "")
    odd_infinity = F.when(t.rlike("[+]I|-INF"), unquoted.rlike("[+]I|-INF")).otherwise(False)
    exact = t.rlike(r"^[ \t\r\n]*+\{") & (members == F.array(F.lit("v"), mark)) & ~odd_infinity
    return F.coalesce(exact, F.lit(False))


def object_keys(doc: Column | str) -> Column:
    """Distinct top-level keys of a JSON object, exact text; NULL if not an object."""
    return F.array_distinct(F.map_keys(F.from_json(_col(doc), "map<string,string>")))


def nested_object_keys(doc: Column | str, field: str) -> Column:
    """Distinct keys directly inside the object at top-level ``field``."""
    parsed = F.from_json(_col(doc), f"struct<`{field}`: map<string,string>>")
    return F.array_distinct(F.map_keys(parsed.getField(field)))


def strip_line(line: Column | str) -> Column:
    """A landed line with a leading byte-order mark and trailing white space removed."""
    return F.regexp_replace(F.regexp_replace(_col(line), "^\ufeff", ""), r"\s+$", "")


def append_json_key(doc: Column | str, key: str, value_json: Column) -> Column:
    """Append ``"key": value`` as the last member of a JSON object's text.

    The rest of the text is kept byte for byte, so key order and bare
    non-numeric tokens survive. ``value_json`` must already be JSON text.
    """
    d = F.regexp_replace(_col(doc), r"\s+$", "")
    body = F.regexp_replace(d, r"\}$", "")
    member = F.concat(F.lit(_json.dumps(key) + ": "), value_json)
    empty = d.rlike(r"^\{\s*\}$")
    return F.when(empty, F.concat(F.lit("{"), member, F.lit("}"))).otherwise(
        F.concat(body, F.lit(", "), member, F.lit("}")))


def json_string(c: Column | str) -> Column:
    """A text column as a JSON string literal (quoted and escaped); NULL gives ``null``."""
    encoded = F.to_json(F.struct(_col(c).alias("v")), {"ignoreNullFields": "false"})
    return F.regexp_extract(encoded, r'^\{"v":(.*)\}$', 1)
