"""Charset handling for binary message bodies.

Spark's ``decode`` only knows a handful of charsets (windows-1251 is not
among them) and raises on undecodable bytes, which would fail a whole import
for one bad message. These helpers decode strictly per body and report
failure as NULL; they run inside Arrow-batched UDFs (see
:mod:`quayside.operators.xml_messages`).

Charset labels are case-insensitive and a NULL label means UTF-8.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_CHARSET = "UTF-8"


def charset_label(label: str | None) -> str:
    """Upper-case charset label, UTF-8 when absent."""
    return (label or DEFAULT_CHARSET).strip().upper()


def decode_strict(body: bytes | None, label: str | None) -> str | None:
    """Decode ``body`` with charset ``label``; NULL when the bytes do not decode or the charset is unknown."""
    if body is None:
        return None
    try:
        return bytes(body).decode(charset_label(label), "strict")
    except (LookupError, ValueError):
        return None


def repaired_utf8(text: Column) -> Column:
    """Text that is really UTF-8 read as ISO-8859-1, turned back into what it was.

    A value changes only if all its characters lie in U+0000 to U+00FF and, taken as
    bytes, form valid UTF-8. The work stays inside the JVM.
    """
    as_bytes = F.encode(F.when(~text.rlike(r"[^\x{0}-\x{FF}]"), text), "ISO-8859-1")
    return F.coalesce(F.try_validate_utf8(as_bytes.cast("string")), text)


def repaired_charset(body: bytes | None, label: str | None) -> str:
    """The charset a body should be decoded with.

    A body labelled ISO-8859-1 that holds a byte of 0x80 or above and is
    valid UTF-8 was really written as UTF-8 (a common mislabelling); any
    other body keeps its label.
    """
    used = charset_label(label)
    if body is not None and used == "ISO-8859-1":
        raw = bytes(body)
        if any(b >= 0x80 for b in raw):
            try:
                raw.decode("utf-8", "strict")
                return "UTF-8"
            except UnicodeDecodeError:
                pass
    return used
