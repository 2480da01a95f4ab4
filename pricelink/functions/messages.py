"""Parsing change-message bodies and saved id manifests.

A body is JSON text; only its top-level ``entity`` and ``id`` matter, and
only when they are JSON strings. The two values are read as Spark's
``VARIANT`` so that their JSON type can be checked without any Python on the
executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
MISSING_ID = "missing_id"
MISSING_ENTITY = "missing_entity"


# Spark's reader accepts these two extensions of JSON unless told otherwise.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value.

    Spark's JSON functions ignore whatever follows the first value. Here the
    text is read as the first element of an array that ends with the text's own
    hash: trailing text breaks the array, adds elements or hides the hash.
    """
    mark = F.xxhash64(text).cast("string")
    array = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>", STRICT)
    return F.coalesce(F.slice(array, 2, 2) == F.array(mark), F.lit(False))


def _string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def parse_bodies(messages: DataFrame) -> DataFrame:
    """``messages`` with ``entity``, ``id`` and ``reason`` read from ``body``.

    ``entity`` and ``id`` are the string values of the top-level keys,
    exactly as written; a missing key, a JSON null or another JSON type gives
    null, and of a repeated key the last value counts. ``reason`` is
    ``not_json``, ``not_object``, ``missing_id``, ``missing_entity`` or null for
    a usable message.

    Each body is parsed in a generator of one row, because filters on parsed
    columns would otherwise repeat the parsing in their condition.
    """
    body = F.col("body")
    keys = F.from_json(body, "struct<entity:variant, id:variant>", STRICT)
    read = messages.select("*", F.inline(F.array(F.struct(
        is_json(body).alias("_json"), body.rlike(r"^[ \t\r\n]*\{").alias("_object"), keys.alias("_keys")))))
    usable = F.col("_json") & F.col("_object")
    staged = read.select(*messages.columns, "_json", "_object",
                         F.when(usable, _string(F.col("_keys.entity"))).alias("entity"),
                         F.when(usable, _string(F.col("_keys.id"))).alias("id"))
    reason = (F.when(~F.col("_json"), F.lit(NOT_JSON))
              .when(~F.col("_object"), F.lit(NOT_OBJECT))
              .when(F.col("id").isNull(), F.lit(MISSING_ID))
              .when(F.col("entity").isNull(), F.lit(MISSING_ENTITY)))
    return staged.withColumn("reason", reason).drop("_json", "_object")


# When a change occurred, in UTC, with up to six decimals of a second.
OCCURRED_ON = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z\z"


def change_details(body: Column) -> Column:
    """The ``occurred_on`` time and ``change_type`` of a message body; null where missing or of another form."""
    keys = F.from_json(body, "struct<occurredOn:variant, changeType:variant>", STRICT)
    text = _string(keys["occurredOn"])
    return F.struct(F.when(text.rlike(OCCURRED_ON), F.rtrim(text, F.lit("Z")).try_cast("timestamp_ntz")).alias("occurred_on"),
                    _string(keys["changeType"]).alias("change_type"))


def manifest_ids(manifest, entity) -> Column:
    """The id array a manifest holds under ``entity``; null when unreadable.

    Readable means a JSON object whose key equal to the entity holds an
    array in which every element is a string (an empty array is readable).
    """
    manifest = F.col(manifest) if isinstance(manifest, str) else manifest
    entity = F.col(entity) if isinstance(entity, str) else entity
    by_key = F.from_json(manifest, "map<string, variant>")
    value = F.try_element_at(by_key, entity)
    kind = F.schema_of_variant(value)
    ids = F.try_variant_get(value, "$", "array<string>")
    ok = kind.isin("ARRAY<STRING>", "ARRAY<VOID>") & F.forall(ids, lambda x: x.isNotNull())
    return F.when(is_json(manifest) & F.coalesce(ok, F.lit(False)), ids)


def fill_template(template: str, values: dict[str, Column]) -> Column:
    """``template`` with every ``###Name###`` replaced by the JSON text of ``values[Name]``.

    Only the template's own placeholders are replaced, never text inside a value.
    """
    parts = re.split(r"###(\w+)###", template)
    texts = [F.lit(part) if n % 2 == 0 else F.coalesce(values[part], F.lit("null")) for n, part in enumerate(parts)]
    return F.concat(*texts)
