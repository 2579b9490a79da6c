"""Record layouts: the fixed, never-inferred schemas that messages and tables follow.

A layout is an ordered list of top-level fields, each ``int``, ``long`` or
``string`` and either nullable (defaulting to NULL) or required (no default).
Layouts are read from a registry table with columns
``schema_name, position, field_name, field_type, nullable`` so that new
layouts need no code change. The registry is schema metadata: a few hundred
rows that do not grow with the data, so reading it on the driver is fine.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Layout names used by the bridge jobs.
SCORE_LAYOUT = "transaction_prod_score_summary"
CARD_LAYOUT = "dth_sv_cardtrans_ibmmq"
CARD_REQUIRED_LAYOUT = "dth_sv_cardtrans_ibmmq_null"

_SPARK_TYPES = {
    "int": T.IntegerType(),
    "long": T.LongType(),
    "string": T.StringType(),
}

_NAME_RE = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


@dataclass(frozen=True)
class LayoutField:
    name: str
    type: str  # "int", "long" or "string"
    nullable: bool

    @property
    def spark_type(self) -> T.DataType:
        return _SPARK_TYPES[self.type]

    @property
    def sql_type(self) -> str:
        return {"int": "int", "long": "bigint", "string": "string"}[self.type]


@dataclass(frozen=True)
class Layout:
    name: str
    fields: tuple[LayoutField, ...]

    def __post_init__(self):
        if not self.fields:
            raise ValueError(f"layout {self.name!r} has no fields")
        seen = set()
        for f in self.fields:
            if f.type not in _SPARK_TYPES:
                raise ValueError(f"layout {self.name!r}: unsupported type {f.type!r} for {f.name!r}")
            if not _NAME_RE.match(f.name):
                raise ValueError(f"layout {self.name!r}: bad field name {f.name!r}")
            if f.name in seen:
                raise ValueError(f"layout {self.name!r}: field {f.name!r} appears twice")
            seen.add(f.name)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> LayoutField:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(f"layout {self.name!r} has no field {name!r}")

    def has_field(self, name: str | None) -> bool:
        return name is not None and any(f.name == name for f in self.fields)

    def struct_type(self, *, enforce_required: bool = False) -> T.StructType:
        """Spark schema of the layout.

        Parquet readers ignore NOT NULL, so required fields are checked by
        :mod:`quayside.operators.conform`, not by the schema.
        """
        return T.StructType(
            [
                T.StructField(f.name, f.spark_type, f.nullable or not enforce_required)
                for f in self.fields
            ]
        )

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.sql_type}" for f in self.fields)

    @staticmethod
    def of(name: str, spec: list[tuple[str, str, bool]]) -> "Layout":
        return Layout(name, tuple(LayoutField(n, t, nl) for n, t, nl in spec))


_registry_cache: dict[tuple[str, str], dict[str, Layout]] = {}


def read_layouts(spark: SparkSession, registry_path: str, *, refresh: bool = False) -> dict[str, Layout]:
    """Load every layout of a registry table (Parquet) keyed by layout name.

    Layouts are fixed for the life of an application, so each registry is
    read once per application; ``refresh=True`` reads it again.
    """
    key = (spark.sparkContext.applicationId, registry_path)
    if refresh or key not in _registry_cache:
        _registry_cache[key] = layouts_from_frame(spark.read.parquet(registry_path))
    return _registry_cache[key]


def layouts_from_frame(registry: DataFrame) -> dict[str, Layout]:
    rows = (
        registry.select("schema_name", "position", "field_name", "field_type", "nullable")
        .dropDuplicates(["schema_name", "field_name"])
        .collect()
    )
    by_name: dict[str, list] = {}
    for r in rows:
        by_name.setdefault(r["schema_name"], []).append(r)
    out = {}
    for name, fields in by_name.items():
        fields.sort(key=lambda r: r["position"])
        out[name] = Layout(
            name,
            tuple(LayoutField(r["field_name"], r["field_type"], bool(r["nullable"])) for r in fields),
        )
    return out
