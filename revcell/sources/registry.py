"""The schema registry: Avro record schemas by subject and version.

The registry is metadata: one row per (subject, version), not growing with
the data.  Jobs resolve the few schemas they need once, on the driver, and
bake field names and types into the plan as literals.  Reports over the
registry itself (field lists, version diffs) run as Spark queries.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcell.sources.tables import scan_table

REGISTRY_TABLE = "schema_registry"

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")
COMPLEX = ("record", "map", "enum", "array", "fixed")


def type_kind(avro_type: Any) -> str:
    """Kind of an Avro type: a primitive name, 'union', or a complex kind.
    A reference to a named type counts as 'record'."""
    if isinstance(avro_type, list):
        return "union"
    if isinstance(avro_type, dict):
        return type_kind(avro_type.get("type"))
    if avro_type in PRIMITIVES or avro_type in COMPLEX:
        return avro_type
    return "record"


def type_json(avro_type: Any) -> str:
    """Compact JSON text of a type."""
    return json.dumps(avro_type, separators=(",", ":"), ensure_ascii=False)


def is_nullable(avro_type: Any) -> bool:
    return isinstance(avro_type, list) and any(type_kind(m) == "null" for m in avro_type)


@dataclass(frozen=True)
class Field:
    name: str
    type: Any

    @property
    def column(self) -> str:
        """Column a field is read from: its name trimmed and lower-cased."""
        return self.name.strip().lower()


@dataclass(frozen=True)
class RecordSchema:
    subject: str
    version: int
    schema_id: int
    fields: tuple[Field, ...]

    @property
    def key(self) -> Field:
        """Field 0 is the entity key."""
        return self.fields[0]

    def names(self) -> list[str]:
        return [f.name for f in self.fields]


def parse_record_schema(subject: str, version: int, schema_id: int, schema_json: str) -> RecordSchema:
    doc = json.loads(schema_json)
    fields = tuple(Field(f["name"], f["type"]) for f in doc.get("fields", []))
    return RecordSchema(subject, int(version), int(schema_id), fields)


def registry_table(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, REGISTRY_TABLE)


def latest_rows(registry: DataFrame) -> DataFrame:
    """The highest version of every subject (one row per subject)."""
    best = registry.groupBy("subject").agg(
        F.max_by(F.struct("version", "schema_id", "schema_json"), "version").alias("s")
    )
    return best.select("subject", "s.version", "s.schema_id", "s.schema_json")


def latest_schemas(spark: SparkSession, root: str, subjects=None) -> dict[str, RecordSchema]:
    """Latest schema of each subject (optionally only the named ones),
    resolved once on the driver.  Returns at most one small row per subject."""
    rows = latest_rows(registry_table(spark, root))
    if subjects is not None:
        rows = rows.where(F.col("subject").isin(list(subjects)))
    return {
        r["subject"]: parse_record_schema(r["subject"], r["version"], r["schema_id"], r["schema_json"])
        for r in rows.collect()
    }


def registry_schemas(spark: SparkSession, root: str, subjects=None) -> list[RecordSchema]:
    """Every registered (subject, version), resolved on the driver."""
    rows = registry_table(spark, root).select("subject", "version", "schema_id", "schema_json").distinct()
    if subjects is not None:
        rows = rows.where(F.col("subject").isin(list(subjects)))
    return [
        parse_record_schema(r["subject"], r["version"], r["schema_id"], r["schema_json"])
        for r in rows.collect()
    ]


def schemas_of(spark: SparkSession, root: str, subjects, versions: Mapping[str, int] | None = None) -> dict[str, RecordSchema]:
    """Each subject's schema of the given version, or of its lowest one."""
    found = {}
    for schema in registry_schemas(spark, root, subjects):
        wanted = (versions or {}).get(schema.subject)
        known = found.get(schema.subject)
        if schema.version == wanted or wanted is None and (known is None or schema.version < known.version):
            found[schema.subject] = schema
    missing = set(subjects) - found.keys()
    if missing:
        raise ValueError(f"no registered schema of that version for {sorted(missing)}")
    return found


# Shape of a record schema's field list when parsed by Spark's JSON reader.
# A field's `type` is read as text; Spark keeps the raw JSON of arrays and
# objects, so unions and nested types arrive as compact JSON.
_FIELDS_SHAPE = T.StructType([
    T.StructField("fields", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
    ])))
])


def field_rows(registry: DataFrame) -> DataFrame:
    """One row per field of every registered schema: subject, version,
    schema_id, position (0-based), field, type (compact JSON text)."""
    parsed = registry.select(
        "subject", "version", "schema_id",
        F.from_json("schema_json", _FIELDS_SHAPE).alias("doc"),
    )
    exploded = parsed.select(
        "subject", "version", "schema_id",
        F.posexplode("doc.fields").alias("position", "f"),
    )
    return exploded.select(
        "subject", "version", "schema_id", "position",
        F.col("f.name").alias("field"),
        _compact_type(F.col("f.type")).alias("type"),
    )


def _compact_type(t):
    # A primitive type arrives as bare text; arrays and objects arrive as
    # their compact JSON.  Quote the former so both are JSON text.
    is_json = t.startswith("[") | t.startswith("{")
    return F.when(is_json, t).otherwise(F.concat(F.lit('"'), t, F.lit('"')))
