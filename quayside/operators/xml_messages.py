"""Inbound XML messages: charset decoding, XML to flat JSON, typing to a layout.

A body is decoded with its declared charset (see
:mod:`quayside.functions.charset`), even when the result looks wrong. It is
valid when it is one well-formed XML document. Each child element of the root
becomes one JSON key (the element name, case kept) whose value is the
element's text with entities decoded and white space kept; an empty element
gives ``""``. Two children with the same name make the body invalid.

For an import, children named like a layout field set that field: the text as
is for string fields, a decimal integer within range for int and long fields;
an empty element or an absent field is NULL, and text that is not such an
integer is invalid. An empty key element drops the message.

Senders that nest their elements or name them their own way are imported with
a map from layout field to path (:func:`check_paths`): ``Card/Number`` is the text of
an element, ``@id`` an attribute of the root and ``Sum/@currency`` one of an element.
Paths start below the root; a path that leads to several values makes the body invalid.

Invalid reasons: ``charset`` (bytes do not decode, or unknown charset),
``not_xml`` (empty, truncated or otherwise malformed), ``repeated`` (a child
name or a path occurs twice), ``type`` (not an integer, or out of range), ``null_key``
(the key field is absent). An empty key element gives ``empty_key``.

Parsing uses the Python standard library's expat-based parser inside an
Arrow-batched pandas UDF over the body and charset columns only; it returns
canonical JSON, which Spark's ``from_json`` then types inside the JVM.
"""

from __future__ import annotations

import json
import re
import sys
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from quayside.functions.charset import charset_label, decode_strict, repaired_charset
from quayside.layouts import Layout

# The UDFs below must run on executors where this package may not be
# installed, so these modules travel with the functions.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules["quayside.functions.charset"])

_INTEGER = re.compile(r"-?[0-9]+")
_PATH = re.compile(r"(?:[^/@\s]+/)*@?[^/@\s]+")
_RANGES = {"int": (-(2**31), 2**31 - 1), "long": (-(2**63), 2**63 - 1)}

XML_RESULT = "struct<text: string, json: string, typed: string, status: string>"


def xml_children(text: str) -> tuple[dict[str, str] | None, str | None]:
    """Child element texts of the root, or (None, reason) when the document is invalid."""
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return None, "not_xml"
    out: dict[str, str] = {}
    for child in root:
        if not isinstance(child.tag, str):
            continue
        name = _local(child.tag)
        if name in out:
            return None, "repeated"
        out[name] = "".join(child.itertext())
    return out, None


def _local(tag) -> str | None:
    """An element's or attribute's name without its namespace; None for comments and the like."""
    return tag.rpartition("}")[2] if isinstance(tag, str) else None


def check_paths(paths: dict[str, str], layout: Layout, key: str | None = None) -> None:
    """Refuse a map with unknown fields, malformed paths or no path for the key field."""
    for name, path in paths.items():
        if not layout.has_field(name):
            raise ValueError(f"{name!r} is not a field of layout {layout.name!r}")
        if not _PATH.fullmatch(path):
            raise ValueError(f"field {name!r}: {path!r} is no path of element names")
    if key and key not in paths:
        raise ValueError(f"the map has no path for key field {key!r}")


def xml_values(text: str, paths: dict[str, str]) -> tuple[dict[str, str] | None, str | None]:
    """The text at each field's path, without the fields whose path leads nowhere, or (None, reason)."""
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return None, "not_xml"
    out: dict[str, str] = {}
    for field, path in paths.items():
        found = [root]
        *steps, last = path.split("/")
        for step in steps if last[0] == "@" else [*steps, last]:
            found = [child for element in found for child in element if _local(child.tag) == step]
        if last[0] == "@":
            values = [v for element in found for name, v in element.items() if _local(name) == last[1:]]
        else:
            values = ["".join(element.itertext()) for element in found]
        if len(values) > 1:
            return None, "repeated"
        if values:
            out[field] = values[0]
    return out, None


def typed_record(children: dict[str, str], types: dict[str, str]) -> tuple[dict | None, str | None]:
    """Layout values from child texts, or (None, "type") when an integer field is not an integer."""
    rec: dict = {}
    for name, value in children.items():
        t = types.get(name)
        if t is None or value == "":
            continue
        if t == "string":
            rec[name] = value
        else:
            if not _INTEGER.fullmatch(value) or len(value.lstrip("-0")) > 19:
                return None, "type"
            n = int(value.lstrip("-0") or 0) * (-1 if value[0] == "-" else 1)
            lo, hi = _RANGES[t]
            if not lo <= n <= hi:
                return None, "type"
            rec[name] = n
    return rec, None


def parse_message(body, label, types: dict[str, str] | None, key: str | None, paths: dict[str, str] | None = None) -> tuple:
    """(text, json, typed, status) for one message; see module docs."""
    text = decode_strict(body, label)
    if text is None:
        return None, None, None, "charset"
    children, reason = xml_children(text) if paths is None else xml_values(text, paths)
    if children is None:
        return text, None, None, reason
    as_json = json.dumps(children, ensure_ascii=False)
    if types is None:
        return text, as_json, None, "ok"
    rec, reason = typed_record(children, types)
    if rec is None:
        return text, as_json, None, reason
    if key:
        if key not in children:
            return text, as_json, None, "null_key"
        if children[key] == "":
            return text, as_json, None, "empty_key"
    return text, as_json, json.dumps(rec, ensure_ascii=False), "ok"


def parse_column(body: Column, charset: Column, layout: Layout | None = None, key_field: str | None = None,
                 paths: dict[str, str] | None = None) -> Column:
    """Struct ``text, json, typed, status`` for each message body."""
    types = {f.name: f.type for f in layout.fields} if layout is not None else None
    key = key_field or None

    @pandas_udf(XML_RESULT)
    def parse(bodies: pd.Series, labels: pd.Series) -> pd.DataFrame:
        rows = [parse_message(b, c, types, key, paths) for b, c in zip(bodies, labels)]
        return pd.DataFrame(rows, columns=["text", "json", "typed", "status"], dtype=object)

    return parse(body, charset)


def xml_to_json(messages: DataFrame) -> DataFrame:
    """``msg_offset, valid, json``: each XML body as one flat JSON object (NULL when invalid)."""
    parsed = messages.select(
        "msg_offset", parse_column(F.col("body"), F.col("charset")).alias("p"))
    return parsed.select(
        "msg_offset", (F.col("p.status") == "ok").alias("valid"), F.col("p.json").alias("json")
    )


def classify_xml(messages: DataFrame, layout: Layout, key_field: str | None = "HPAN",
                 paths: dict[str, str] | None = None) -> DataFrame:
    """Add ``status``, the decoded text as ``payload`` and the layout's typed fields to each XML message.

    ``paths`` says where a sender puts each field; without it, fields are the root's children of their name.
    """
    if paths is not None:
        check_paths(paths, layout, key_field)
    keep = [c for c in messages.columns if c not in layout.names]
    parsed = messages.select(
        *keep, parse_column(F.col("body"), F.col("charset"), layout, key_field, paths).alias("p"))
    rec = F.from_json(F.col("p.typed"), layout.struct_type())
    # A body that its charset can't decode is kept as base64, so that quarantine holds all of it.
    undecoded = F.when(F.col("body").isNotNull(), F.concat(F.lit("base64:"), F.base64("body")))
    text = [] if "payload" in keep else [F.coalesce("p.text", undecoded).alias("payload")]
    typed = parsed.select(*keep, *text, F.col("p.status").alias("status"), rec.alias("__rec"))
    out = keep + ([] if "payload" in keep else ["payload"])
    return typed.select(*out, "status", *[F.col("__rec")[f.name].alias(f.name) for f in layout.fields])


def repair_charsets(messages: DataFrame) -> DataFrame:
    """``msg_offset, used, text``: bodies decoded with their label, mislabelled ISO-8859-1 repaired."""

    @pandas_udf("struct<used: string, text: string>")
    def repair(bodies: pd.Series, labels: pd.Series) -> pd.DataFrame:
        rows = []
        for b, c in zip(bodies, labels):
            used = repaired_charset(b, c)
            rows.append((used, decode_strict(b, used)))
        return pd.DataFrame(rows, columns=["used", "text"], dtype=object)

    out = messages.select("msg_offset", repair(F.col("body"), F.col("charset")).alias("r"))
    return out.select("msg_offset", F.col("r.used").alias("used"), F.col("r.text").alias("text"))


__all__ = ["charset_label", "check_paths", "classify_xml", "parse_message", "repair_charsets", "xml_children", "xml_to_json", "xml_values"]
