"""JSON expressions over Spark's VARIANT type.

A body is parsed once with ``try_parse_json``; members are then read by name.
The JSON kind of a value comes from ``schema_of_variant``.

Spark's parser ignores what follows the first value. A body is therefore
parsed as the first of two array elements, with its own checksum as the
second: text after the object either breaks the array or moves the checksum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading JSON white space, then '{': the body is an object, not an array or scalar.
OBJECT_START = r"^[ \t\n\r]*\{"


def parse(text: Column | str) -> Column:
    """VARIANT with a JSON text and its checksum; null when the text does not start with valid JSON.

    Read it with the functions below; only ``is_object`` tells whether the whole text is one object.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.crc32(text).cast("string"), F.lit("]")))


def read(parsed: Column, path: str, kind: str) -> Column:
    """The value at ``path`` (empty for the whole text) as a SQL type; null when absent or of another kind."""
    return F.try_variant_get(parsed, f"$[0]{path}", kind)


def is_object(text: Column | str, parsed: Column) -> Column:
    """True when the text parsed and is a JSON object."""
    text = F.col(text) if isinstance(text, str) else text
    alone = F.try_variant_get(parsed, "$[1]", "string") == F.crc32(text).cast("string")
    return F.coalesce(alone & text.rlike(OBJECT_START), F.lit(False))


def member(parsed: Column, name: str) -> Column:
    """A member as VARIANT (null when absent; a JSON null stays a variant null)."""
    return F.variant_get(parsed, f"$[0].{name}", "variant")


def member_text(parsed: Column, name: str) -> Column:
    """A member as text: strings as is, numbers as their digits, null when absent or null."""
    return read(parsed, f".{name}", "string")


def kind(value: Column) -> Column:
    """JSON kind of a VARIANT value: array, boolean, null, number, object or string."""
    sch = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(sch.startswith("OBJECT"), F.lit("object"))
        .when(sch.startswith("ARRAY"), F.lit("array"))
        .when(sch == "STRING", F.lit("string"))
        .when(sch == "BOOLEAN", F.lit("boolean"))
        .when(sch == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def is_string(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def is_number(value: Column) -> Column:
    return F.coalesce(kind(value) == "number", F.lit(False))


def members(parsed: Column) -> Column:
    """The object's members as ``map<string, variant>``; null for non-objects."""
    return read(parsed, "", "map<string,variant>")


def set_member(parsed: Column, name: str, value: Column) -> Column:
    """JSON text of the object with member ``name`` replaced (or added) by ``value``."""
    kept = F.map_filter(members(parsed), lambda k, v: k != F.lit(name))
    merged = F.map_concat(kept, F.create_map(F.lit(name), value.cast("variant")))
    return F.to_json(F.to_variant_object(merged))
