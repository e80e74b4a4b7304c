"""Decode JSON message values against a declared payload schema, JVM-side.

A value is *good* when it is UTF-8 JSON text (no byte-order mark) whose top level
is an object and every declared field that is present and non-null has its
declared JSON type. Undeclared fields are ignored; absent or null fields decode
to null. Parsing uses Spark's variant type, which keeps the JSON type of every
value (integer, decimal, string, object ...) so the type rules are checked
exactly, without a Python round trip.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
BOM = bytes([0xEF, 0xBB, 0xBF])
END_MARK = "~end~"


@dataclass(frozen=True)
class JsonField:
    """One declared payload field: its name, JSON type and Spark type.

    ``json_type`` is one of ``integer``, ``number``, ``string``, ``boolean``,
    ``object`` or ``array``; objects carry their declared fields as children,
    arrays one child for their items.
    """

    name: str
    json_type: str
    spark_type: str = "string"
    children: tuple["JsonField", ...] = ()


# The declared schema of the account-activity JSON topic.
ACTIVITY_JSON_FIELDS = (
    JsonField("id", "integer", "bigint"),
    JsonField("account", "string"),
    JsonField("kind", "string"),
    JsonField("amount", "number", "double"),
    JsonField("currency", "string"),
    JsonField("occurred_at", "string"),
    JsonField("channel", "string"),
    JsonField("meta", "object", "struct<source:string,seq:bigint>",
              (JsonField("source", "string"), JsonField("seq", "integer", "bigint"))),
    JsonField("note", "string"),
)


def declared_fields(schema: StructType) -> tuple[JsonField, ...]:
    """The payload fields that a Spark schema declares."""
    return tuple(_declared(f.name, f.dataType) for f in schema.fields)


def _declared(name: str, kind: DataType) -> JsonField:
    if isinstance(kind, StructType):
        return JsonField(name, "object", kind.simpleString(), declared_fields(kind))
    if isinstance(kind, ArrayType):
        return JsonField(name, "array", kind.simpleString(), (_declared("item", kind.elementType),))
    json_types = {"bigint": "integer", "double": "number", "string": "string", "boolean": "boolean"}
    if kind.simpleString() not in json_types:
        raise ValueError(f"field {name}: payload schemas take {', '.join(json_types)}, struct and array, not {kind.simpleString()}")
    return JsonField(name, json_types[kind.simpleString()], kind.simpleString())


def _type_of(variant: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(variant, path, "variant"))


def _type_ok(t: Column, json_type: str) -> Column:
    if json_type == "integer":
        ok = t.isin(*INTEGER_TYPES)
    elif json_type == "number":
        ok = t.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    elif json_type == "string":
        ok = t == "STRING"
    elif json_type == "boolean":
        ok = t == "BOOLEAN"
    elif json_type == "object":
        ok = t.startswith("OBJECT")
    elif json_type == "array":
        ok = t.startswith("ARRAY")
    else:
        raise ValueError(f"unknown JSON type {json_type!r}")
    return t.isNull() | (t == "VOID") | ok


def _paths(fields, prefix: str = "$"):
    """(path, field) for every declared field, those of objects included."""
    for f in fields:
        path = f"{prefix}.{f.name}"
        yield path, f
        if f.json_type == "object":
            yield from _paths(f.children, path)


def _type_col(path: str) -> str:
    return "_type of " + path


def _conforms(value: Column, field: JsonField) -> Column:
    """Whether a variant ``value``, such as a list item, is null or of the declared type throughout."""
    t = F.schema_of_variant(value)
    ok = F.coalesce(_type_ok(t, field.json_type), F.lit(True))
    if field.json_type == "array":
        return ok & _items_conform(value, "$", field)
    for child in field.children:
        ok = ok & _conforms(F.try_variant_get(value, f"$.{child.name}", "variant"), child)
    return ok


def _items_conform(value: Column, path: str, field: JsonField) -> Column:
    items = F.try_variant_get(value, path, "array<variant>")
    return F.coalesce(F.forall(items, lambda item: _conforms(item, field.children[0])), F.lit(True))


def _field_ok(field: JsonField, prefix: str = "$") -> Column:
    path = f"{prefix}.{field.name}"
    t = F.col(f"`{_type_col(path)}`")
    ok = _type_ok(t, field.json_type)
    if field.json_type == "array":
        return ok & _items_conform(F.col("_v"), path, field)
    if field.children:
        inner = F.lit(True)
        for child in field.children:
            inner = inner & _field_ok(child, path)
        ok = ok & (~t.startswith("OBJECT") | inner)
    return ok


def parsed_json(value: str | Column) -> Column:
    """Binary ``value`` as a variant if it is UTF-8 text of one JSON value and nothing else, else null.

    The parser stops after a first value, so the text is read as the first of
    two list items: whatever follows it displaces the second.
    """
    raw = F.col(value) if isinstance(value, str) else value
    text = F.when(F.is_valid_utf8(raw) & (F.substring(raw, 1, 3) != F.lit(BOM)), raw.cast("string"))
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))
    ended = F.try_variant_get(both, "$[1]", "string") == END_MARK
    return F.when(ended, F.try_variant_get(both, "$[0]", "variant"))


def decode_json_values(df: DataFrame, fields=ACTIVITY_JSON_FIELDS, value_col: str = "value") -> DataFrame:
    """Add the declared fields, ``_good`` and ``_corrupt_record`` to ``df``.

    ``_good`` is true for good values; declared fields are null unless the value
    is good; ``_corrupt_record`` holds the value as text when it is not null and
    not good. Other columns pass through unchanged. The value is parsed once and
    each declared path's JSON type is probed once, in separate projections, so
    the generated code stays small.
    """
    raw = F.col(value_col)
    v = F.col("_v")
    parsed = df.withColumn(
        "_v",
        parsed_json(raw),
    )
    typed = parsed.select(
        "*",
        F.schema_of_variant(v).alias("_t"),
        *[_type_col_expr(v, path) for path, _ in _paths(fields)],
    )
    good = F.col("_t").startswith("OBJECT")
    for f in fields:
        good = good & _field_ok(f)
    good = F.coalesce(good, F.lit(False))
    # Types are already checked, so one cast of the whole object to the declared
    # struct extracts every field (undeclared fields are ignored).
    record_type = "struct<" + ",".join(f"`{f.name}`:{f.spark_type}" for f in fields) + ">"
    record = F.try_variant_get(v, "$", record_type)
    flagged = typed.select(*df.columns, good.alias("_ok"), record.alias("_rec"))
    decoded = F.struct(
        F.col("_ok").alias("_good"),
        *[F.when(F.col("_ok"), F.col("_rec")[f.name]).alias(f.name) for f in fields],
    )
    # Emitting the decoded fields from a generator keeps them computed once:
    # predicates on generator output are never pushed below it, so filters on
    # ``_good`` or a field cannot copy the parse into the scan's filter.
    out = flagged.select(*df.columns, F.inline(F.array(decoded)))
    return out.select(
        *[F.col(c) for c in df.columns],
        *[F.col(f.name) for f in fields],
        F.col("_good"),
        F.when(raw.isNotNull() & ~F.col("_good"), raw.cast("string")).alias("_corrupt_record"),
    )


def _type_col_expr(v: Column, path: str) -> Column:
    return _type_of(v, path).alias(_type_col(path))


def json_type_name(t: Column) -> Column:
    """Map a variant type name to its JSON type: integer, number, string, boolean, object, array or null."""
    return (
        F.when(t.isin(*INTEGER_TYPES), "integer")
        .when(t.isin("DOUBLE", "FLOAT") | t.startswith("DECIMAL"), "number")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "VOID", "null")
        .otherwise(F.lower(t))
    )
