"""Typed access to fields of JSON message payloads.

Payloads are parsed once into Spark's VARIANT type, which keeps each field's
JSON type (string, number, null, object ...) and numbers exactly as written.
That lets a decoder tell ``1.5`` from ``"1.5"``, a JSON ``null`` from an absent
field, and a truncated payload from a valid one, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Variant type names of JSON numbers.
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def allow_repeated_names(spark: SparkSession) -> None:
    """Let JSON objects repeat a field name, the last one counting, in all queries of this session.

    Without this setting Spark's parser rejects the whole object, whichever field it is.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_payload(payload: Column) -> Column:
    """Payload text as VARIANT; NULL for NULL, empty or non-JSON text.

    The parser stops after the first value and ignores what follows.  So the payload is parsed
    as the first of two entries of an array; its hash comes back as the second only if the
    payload is one value and nothing else.
    """
    mark = F.xxhash64(payload)
    both = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.transform(F.array(both), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "long") == mark, F.try_variant_get(v, "$[0]", "variant")
    ))[0]


def is_json_object(v: Column) -> Column:
    """True when the parsed payload is a JSON object (never NULL)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def field_type(v: Column, name: str) -> Column:
    """Variant type name of a top-level field.

    ``VOID`` for a JSON null and NULL for an absent field.  Names are
    case-sensitive.
    """
    return F.schema_of_variant(F.try_variant_get(v, f"$.{_quote(name)}", "variant"))


def field_string(v: Column, name: str) -> Column:
    """The field's value as text: strings as sent, numbers as written."""
    return F.try_variant_get(v, f"$.{_quote(name)}", "string")


def is_number_type(t: Column) -> Column:
    return t.rlike(_NUMBER_TYPES)


def is_absent(t: Column) -> Column:
    """Absent field or JSON null."""
    return t.isNull() | (t == "VOID")


def _quote(name: str) -> str:
    if not name.replace("_", "").isalnum():
        raise ValueError(f"unsupported field name {name!r}")
    return name
