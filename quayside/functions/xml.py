"""Column functions that render values as XML message text.

All of them are built from Spark's own string expressions, so they stay inside
whole-stage code generation; none runs Python per row.

Wire format of one exported value under tag ``t``:

* NULL          -> ``<t>null</t>``
* empty string  -> ``<t/>``
* anything else -> ``<t>`` + escaped value + ``</t>``

Escaping replaces ``& < > " '`` by their named entities and every character
U+0000..U+001F by a lower-case hexadecimal character reference without
leading zeros (tab becomes ``&#x9;``). All other characters pass unchanged.
A field named ``content`` is written as escaped text with no tag.

A message is ``<root>`` + fragments + ``</root>``; on the wire every comma
then becomes a semicolon (lossy, but that is the established format) and the
strings ``<bytes>`` and ``</bytes>`` are deleted.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Named entities for the five XML special characters; '&' must be replaced first.
_NAMED_ENTITIES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")]

# Character class of the C0 control characters U+0000..U+001F (Java regex).
_CONTROL_CLASS = "[\\x{0}-\\x{1F}]"
# Control characters that XML 1.0 forbids even as character references.
_ILLEGAL_XML_CLASS = "[\\x{0}-\\x{8}\\x{B}\\x{C}\\x{E}-\\x{1F}]"

_XML_NAME_RE = re.compile(r"[A-Za-z_][A-Za-z0-9_.-]*")


def is_xml_name(tag: str | None) -> bool:
    """True when ``tag`` may be used as an element name on the wire."""
    return tag is not None and bool(_XML_NAME_RE.fullmatch(tag))


def escape_xml(value: Column) -> Column:
    """Escape a string column for XML text content."""
    out = value
    for ch, ent in _NAMED_ENTITIES:
        out = F.replace(out, F.lit(ch), F.lit(ent))
    controls = out
    for code in range(0x20):
        controls = F.replace(controls, F.lit(chr(code)), F.lit(f"&#x{code:x};"))
    # The 32 control replacements only run for the rare values that need them.
    return F.when(out.rlike(_CONTROL_CLASS), controls).otherwise(out)


def xml_fragment(value: Column, tag: str) -> Column:
    """Render one value as an XML element named ``tag`` (see module docs)."""
    if not is_xml_name(tag):
        raise ValueError(f"not a valid XML tag name: {tag!r}")
    text = value.cast("string")
    escaped = escape_xml(text)
    if tag == "content":
        return F.when(text.isNull(), F.lit("null")).otherwise(escaped)
    return (
        F.when(text.isNull(), F.lit(f"<{tag}>null</{tag}>"))
        .when(text == "", F.lit(f"<{tag}/>"))
        .otherwise(F.concat(F.lit(f"<{tag}>"), escaped, F.lit(f"</{tag}>")))
    )


def xml_fragments(escaped: Column, tag: Column) -> Column:
    """What :func:`xml_fragment` gives, from text that is escaped already and with a tag for each row."""
    body = F.coalesce(escaped, F.lit("null"))
    return (F.when(tag == "content", body).when(escaped == "", F.concat(F.lit("<"), tag, F.lit("/>")))
            .otherwise(F.concat(F.lit("<"), tag, F.lit(">"), body, F.lit("</"), tag, F.lit(">"))))


def _element(tag: Column, value: Column) -> Column:
    """One element around an escaped value; the tag is a column, so that many fields share one expression."""
    return (F.when(value.isNull(), F.concat(F.lit("<"), tag, F.lit(">null</"), tag, F.lit(">")))
            .when(value == "", F.concat(F.lit("<"), tag, F.lit("/>")))
            .otherwise(F.concat(F.lit("<"), tag, F.lit(">"), escape_xml(value), F.lit("</"), tag, F.lit(">"))))


def xml_elements(record: Column | None, schema: T.StructType) -> Column:
    """All fields of a record as XML elements, in schema order and to any depth.

    Values are written as by :func:`xml_fragment`. An array gives one element for each
    item (none when empty), a nested record an element around its own fields; a null
    one of either is a null value. ``record`` None stands for the row itself.

    Runs of plain fields are rendered by one expression over the array of their values,
    so a layout of a hundred fields makes a small plan.
    """
    def field(name: str) -> Column:
        return F.col(name) if record is None else record[name]

    out: list[Column] = []
    plain: list[T.StructField] = []

    def render_plain() -> None:
        if plain:
            tags = F.array(*[F.lit(f.name) for f in plain])
            values = F.array(*[field(f.name).cast("string") for f in plain])
            out.append(F.array_join(F.zip_with(tags, values, _element), ""))
            plain.clear()

    for f in schema.fields:
        if not is_xml_name(f.name):
            raise ValueError(f"not a valid XML tag name: {f.name!r}")
        if isinstance(f.dataType, (T.StructType, T.ArrayType)):
            render_plain()
            out.append(_nested(f.name, field(f.name), f.dataType))
        else:
            plain.append(f)
    render_plain()
    return F.concat(*out)


def _nested(tag: str, value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.ArrayType):
        items = F.array_join(F.transform(value, lambda item: _nested(tag, item, dtype.elementType)), "")
        return F.when(value.isNull(), F.lit(f"<{tag}>null</{tag}>")).otherwise(items)
    if isinstance(dtype, T.StructType):
        inner = F.concat(F.lit(f"<{tag}>"), xml_elements(value, dtype), F.lit(f"</{tag}>"))
        return F.when(value.isNull(), F.lit(f"<{tag}>null</{tag}>")).otherwise(inner)
    return _element(F.lit(tag), value.cast("string"))


def xml_record(schema: T.StructType, tag: str) -> Column:
    """The whole row as one element named ``tag``."""
    if not is_xml_name(tag):
        raise ValueError(f"not a valid XML tag name: {tag!r}")
    return F.concat(F.lit(f"<{tag}>"), xml_elements(None, schema), F.lit(f"</{tag}>"))


def wrap_root(body: Column, root_tag: str) -> Column:
    """``<root>`` + body + ``</root>``."""
    if not is_xml_name(root_tag):
        raise ValueError(f"not a valid XML tag name: {root_tag!r}")
    return F.concat(F.lit(f"<{root_tag}>"), body, F.lit(f"</{root_tag}>"))


def clean_wire_text(text: Column, *, rewrite_commas: bool = True) -> Column:
    """Apply the wire rewrites: commas to semicolons, ``<bytes>`` tags removed."""
    out = text
    if rewrite_commas:
        out = F.replace(out, F.lit(","), F.lit(";"))
    out = F.replace(out, F.lit("<bytes>"), F.lit(""))
    return F.replace(out, F.lit("</bytes>"), F.lit(""))


def first_line(text: Column) -> Column:
    """Text before the first CR or LF.

    Escaped fragments never hold a raw line break, so on exported messages
    this is the identity; it is kept for payloads built by other means.
    """
    return F.regexp_extract(text, r"^[^\r\n]*", 0)


def records_count_message(n: Column) -> Column:
    """``<records_count>N</records_count>`` with N in plain decimal."""
    return F.concat(F.lit("<records_count>"), n.cast("string"), F.lit("</records_count>"))


FINAL_MARKER = "<final/>"


def has_illegal_xml_char(value: Column) -> Column:
    """True when a value holds a control character that strict XML rejects."""
    return value.rlike(_ILLEGAL_XML_CLASS)


def count_occurrences(text: Column, needle: str) -> Column:
    """Number of non-overlapping occurrences of ``needle`` in ``text``."""
    return F.floor(
        (F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))) / len(needle)
    ).cast("long")
