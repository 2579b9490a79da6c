"""Decode JSON message payloads into typed layout rows and classify every delivery.

Each delivery gets exactly one ``status``; the first rule that applies wins:

================  ==========================================================
``null_payload``  the payload is NULL (a non-text message)
``not_json``      empty, truncated or otherwise unparsable text, including
                  trailing text after the value and repeated keys
``not_object``    valid JSON that is not an object (``[]``, ``"s"``, ``null``)
``type``          a layout field holds a value of the wrong JSON type: text
                  where a number is expected or the reverse, a wrapped union
                  value such as ``{"int": 1}``, a fraction, or an integer
                  outside the field's range
``null_key``      the key field is absent or null
``missing``       (layouts with required fields) a required field is absent
                  or null
``null_time``     (windowed imports) the delivery has no send time
``empty_key``     valid, but the key field is the empty string: dropped, not
                  quarantined (a blank ``" "`` is a value and is kept)
``ok``            imported
================  ==========================================================

Field names match case-sensitively and unknown keys are ignored. Absent
nullable fields are NULL. White space around the value is allowed.

How it runs. Spark's JSON reader (``from_json``) is lenient: it turns a
number into text for a string field and ignores repeated keys and trailing
text. So the status comes from a strict check in an Arrow-batched pandas UDF
that receives only the payload column and returns only the status string;
the typed values are then read by ``from_json`` inside the JVM, which is
exact for every delivery that passed the strict check.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from quayside.layouts import Layout

# Every other status is the reason why a message is invalid.
VALID_STATUSES = ("ok", "empty_key", "late")

# The UDF below must run on executors where this package may not be
# installed, so its module travels with the function.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LONG_NUMBER = re.compile(r"[0-9.]{500}")
_LONG_NAME = 50_000
_RANGES = {"int": (-(2**31), 2**31 - 1), "long": (-(2**63), 2**63 - 1)}


class _RepeatedKey(ValueError):
    pass


def _no_repeated_keys(pairs):
    obj = dict(pairs)
    if len(obj) != len(pairs):
        raise _RepeatedKey("repeated key")
    return obj


def _bounded_int(digits: str) -> int:
    """An integer; one far beyond every field's range becomes a fixed such number, whatever its length."""
    return int(digits) if len(digits) < 40 else 10**40


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def strict_json(payload: str):
    """The value of a JSON text; repeated keys, trailing text and NaN are errors."""
    return json.loads(payload, object_pairs_hook=_no_repeated_keys, parse_constant=_reject_constant, parse_int=_bounded_int)


def misfits(value, expected: str | None) -> bool:
    """Whether a JSON value is of another type than its layout field (None: no such field); null never is."""
    if expected is None or value is None:
        return False
    if expected == "string":
        return not isinstance(value, str)
    lo, hi = _RANGES[expected]
    return type(value) is not int or not lo <= value <= hi


def payload_status(payload: str | None, types: dict[str, str], required: tuple[str, ...], key: str | None) -> str:
    """Strict status of one JSON payload under a layout (see module docs)."""
    if payload is None:
        return "null_payload"
    try:
        obj = strict_json(payload)
    except (ValueError, RecursionError):
        return "not_json"
    if not isinstance(obj, dict):
        return "not_object"
    if any(misfits(value, types.get(name)) for name, value in obj.items()):
        return "type"
    if key and obj.get(key) is None:
        return "null_key"
    for name in required:
        if obj.get(name) is None:
            return "missing"
    if key and obj[key] == "":
        return "empty_key"
    return "ok"


def known_fields(payload: str, types: dict[str, str]) -> str | None:
    """A valid payload cut down to its layout fields, if Spark's JSON reader may refuse it as a whole.

    That reader limits nesting and the length of numbers and names, also in fields
    that nobody asks for. None if the payload is within the limits.
    """
    if len(payload) < _LONG_NAME and payload.count("{") + payload.count("[") < 500 and not _LONG_NUMBER.search(payload):
        return None
    values = json.loads(payload, parse_int=_bounded_int)
    return json.dumps({name: value for name, value in values.items() if name in types})


def status_column(payload: Column, layout: Layout, key_field: str | None) -> Column:
    """Struct ``status, cut``: the strict status of each payload, and what to read instead of it, if anything."""
    types = {f.name: f.type for f in layout.fields}
    required = tuple(f.name for f in layout.fields if not f.nullable)
    key = key_field or None

    @pandas_udf("struct<status: string, cut: string>")
    def statuses(payloads: pd.Series) -> pd.DataFrame:
        status = [payload_status(p, types, required, key) for p in payloads]
        cut = [known_fields(p, types) if s in VALID_STATUSES else None for p, s in zip(payloads, status)]
        return pd.DataFrame({"status": status, "cut": cut}, dtype=object)

    return statuses(payload)


def spread_for_decoding(messages: DataFrame) -> DataFrame:
    """Give CPU-heavy decoding every core when a table's scan has fewer partitions.

    A large input already has many splits and is left alone (no shuffle); a
    small one read as a single split (one Parquet row group) would otherwise
    be decoded by one task.
    """
    if messages.isStreaming:
        return messages
    cores = messages.sparkSession.sparkContext.defaultParallelism
    if messages.rdd.getNumPartitions() < cores:
        return messages.repartition(cores)
    return messages


def spread_part(messages: DataFrame) -> DataFrame:
    """Give every core a share of some part of a table.

    A range of offsets may lie in one split of many, so the number of splits says nothing here.
    """
    return messages.repartition(messages.sparkSession.sparkContext.defaultParallelism)


def classify(
    messages: DataFrame,
    layout: Layout,
    key_field: str | None = "HPAN",
    payload_col: str = "payload",
) -> DataFrame:
    """Add ``status`` and one typed column per layout field (named as the field).

    Field values are only meaningful for ``ok`` and ``empty_key`` deliveries.
    ``key_field`` None or empty disables the key rules.
    """
    if key_field and not layout.has_field(key_field):
        raise ValueError(f"key field {key_field!r} is not a field of layout {layout.name!r}")
    keep = [c for c in messages.columns if c not in layout.names]
    payload = F.col(payload_col)
    checked = messages.select(*keep, payload.alias("__payload"), status_column(payload, layout, key_field).alias("__check"))
    record = F.from_json(F.coalesce("__check.cut", "__payload"), layout.struct_type())
    with_status = checked.select(*keep, F.col("__check.status").alias("status"), record.alias("__rec"))
    return with_status.select(*keep, "status", *[F.col("__rec")[f.name].alias(f.name) for f in layout.fields])


def is_invalid() -> Column:
    return ~F.col("status").isin(*VALID_STATUSES)
