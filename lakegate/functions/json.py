"""Typed access to JSON text through Spark's VARIANT type.

``from_json`` coerces a JSON number into a string field and cannot tell a missing field from a
JSON null. Parsing to VARIANT keeps both distinctions: ``json_kind`` reports the JSON type of a
path (``missing``, ``null``, ``string``, ``integer``, ``number``, ``boolean``, ``object``,
``array``), and the typed getters return a value only when the JSON type matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


END_MARK = "end of the text"  # follows a JSON text where it is parsed, see parse_json_object


def parse_json_object(text: Column) -> Column:
    """VARIANT of ``text`` when the whole of it is one JSON object; null for anything else.

    The parser stops after the first value, so the text is parsed as the first element of an
    array with a marker behind it, which must be the second and last element: text after the
    object moves or breaks the marker. Valid JSON whose first non-blank character is ``{`` is an
    object.
    """
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))
    marked = lambda v: (F.try_variant_get(v, F.lit("$[1]"), "string") == END_MARK) & json_variant(v, "$[2]").isNull()
    whole = lambda v: F.when(marked(v), json_variant(v, "$[0]"))
    return F.when(text.rlike(r"^\s*\{"), bind(framed, whole))


def json_variant(v: Column, path: str) -> Column:
    """Sub-VARIANT at a JSON path (``$.a.b``); SQL null when the path is absent."""
    return F.try_variant_get(v, F.lit(path), "variant")


def _kind_of_schema(schema: Column) -> Column:
    return (
        F.when(schema.isNull(), F.lit("missing"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit("integer"))
        .when(schema.rlike(r"^DECIMAL\(\d+,0\)$"), F.lit("integer"))
        .when(schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT"), F.lit("number"))
        .otherwise(F.lit("other"))
    )


def json_kind(v: Column, path: str | None = None) -> Column:
    """JSON type name of ``v`` (or of ``v`` at ``path``).

    Numbers with no fractional part report ``integer``; other numbers ``number``. A whole number
    written in exponent form (``1e5``) reports ``number``.
    """
    node = v if path is None else json_variant(v, path)
    return _kind_of_schema(F.schema_of_variant(node))


def json_string(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string; null otherwise."""
    node = json_variant(v, path)
    return F.when(F.schema_of_variant(node) == "STRING", F.try_variant_get(node, F.lit("$"), "string"))


def json_number(v: Column, path: str, as_type: str = "double") -> Column:
    """The value at ``path`` when it is a JSON number, cast to ``as_type``; null otherwise."""
    node = json_variant(v, path)
    kind = _kind_of_schema(F.schema_of_variant(node))
    return F.when(kind.isin("integer", "number"), F.try_variant_get(node, F.lit("$"), as_type))


def bind(value: Column, body) -> Column:
    """Evaluate ``body(v)`` with ``v`` bound to ``value``, computing ``value`` once per row.

    Optimizer rewrites such as pushing a filter below a projection substitute an aliased
    expression into every place it is used; for a parsed VARIANT that means re-parsing the
    text once per use. Binding through a one-element ``transform`` keeps a single parse.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
