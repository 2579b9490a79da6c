"""Inbound XML messages: charset decoding and repair, XML to JSON, typed import."""

from __future__ import annotations

import json

import pytest

from quayside.functions.charset import decode_strict, repaired_charset
from quayside.layouts import read_layouts
from quayside.operators.xml_messages import classify_xml, parse_message, repair_charsets, xml_to_json
from quayside.plans import inbound_jobs as J


def test_charset_rules():
    cyr = "Привет".encode("cp1251")
    assert decode_strict(cyr, "windows-1251") == "Привет"
    assert decode_strict(cyr, None) is None  # not valid UTF-8
    assert decode_strict(b"", "utf-8") == ""
    assert decode_strict(b"abc", "no-such-charset") is None
    utf = "Ébène".encode("utf-8")
    assert repaired_charset(utf, "iso-8859-1") == "UTF-8"
    assert repaired_charset("Ébène".encode("latin-1"), "ISO-8859-1") == "ISO-8859-1"
    assert repaired_charset(b"plain", "ISO-8859-1") == "ISO-8859-1"
    assert repaired_charset(utf, None) == "UTF-8"


CASES = [
    (b"<T><HPAN>k</HPAN><RESP>1</RESP><X/></T>", "UTF-8", True, {"HPAN": "k", "RESP": "1", "X": ""}),
    (b'<?xml version="1.0" encoding="UTF-8"?>\n<T>\n  <A>a &amp; b</A>\n</T>', None, True, {"A": "a & b"}),
    ("<T><A>Й</A></T>".encode("cp1251"), "windows-1251", True, {"A": "Й"}),
    (b"<T><A>1</A><A>2</A></T>", "utf-8", False, None),
    (b"<T><A>1</A>", "utf-8", False, None),
    (b"", "utf-8", False, None),
    (b"<T><A>\xff</A></T>", "UTF-8", False, None),
    (b"<T><A>  padded  </A></T>", "utf-8", True, {"A": "  padded  "}),
]


def test_xml_to_json_cases(spark):
    df = spark.createDataFrame([(i, c, b) for i, (b, c, _, _) in enumerate(CASES)],
                               "msg_offset bigint, charset string, body binary")
    rows = sorted(xml_to_json(df).collect())
    for r, (_, _, valid, obj) in zip(rows, CASES):
        assert r.valid == valid
        assert (json.loads(r.json) if r.json else None) == obj


def test_typed_import_rules(spark, sf001):
    wide = read_layouts(spark, f"{sf001}/schema_fields.parquet")["dth_sv_cardtrans_ibmmq"]
    types = {f.name: f.type for f in wide.fields}
    assert parse_message(b"<T><HPAN>k</HPAN><RESP>-1</RESP></T>", None, types, "HPAN")[3] == "ok"
    assert parse_message(b"<T><HPAN>k</HPAN><RESP>x</RESP></T>", None, types, "HPAN")[3] == "type"
    assert parse_message(b"<T><HPAN>k</HPAN><RESP>3000000000</RESP></T>", None, types, "HPAN")[3] == "type"
    assert parse_message(b"<T><HPAN>k</HPAN><UTRNNO>3000000000</UTRNNO></T>", None, types, "HPAN")[3] == "ok"
    assert parse_message(b"<T><RESP>1</RESP></T>", None, types, "HPAN")[3] == "null_key"
    assert parse_message(b"<T><HPAN/></T>", None, types, "HPAN")[3] == "empty_key"
    df = spark.createDataFrame([(1, None, b"<T><HPAN>k</HPAN><RESP/><UTRNNO>5</UTRNNO></T>")],
                               "msg_offset bigint, charset string, body binary")
    r = classify_xml(df, wide).collect()[0]
    assert (r.status, r.HPAN, r.RESP, r.UTRNNO) == ("ok", "k", None, 5)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_xml_jobs_on_tables(spark, request, folder):
    tables = request.getfixturevalue(folder)
    n = spark.read.parquet(f"{tables}/xml_messages.parquet").count()
    conv = J.xml_to_json(spark, tables).collect()
    assert len(conv) == n and all((r.json is None) == (not r.valid) for r in conv)
    rep = J.repair_mislabelled_charset(spark, tables).collect()
    assert len(rep) == n and {r.used for r in rep} <= {"UTF-8", "WINDOWS-1251", "ISO-8859-1"}
    imported = J.import_xml_messages(spark, tables).collect()
    valid_offsets = {r.msg_offset for r in conv if r.valid}
    assert {r.msg_offset for r in imported} <= valid_offsets
    assert all(r.HPAN for r in imported)


def test_repair_matches_brute_force(spark, odd):
    import pandas as pd

    x = pd.read_parquet(f"{odd}/xml_messages.parquet")
    df = spark.read.parquet(f"{odd}/xml_messages.parquet")
    got = {r.msg_offset: (r.used, r.text) for r in repair_charsets(df).collect()}
    for r in x.itertuples():
        label = (r.charset or "UTF-8").upper()
        body = bytes(r.body)
        used = label
        if label == "ISO-8859-1" and any(b >= 0x80 for b in body):
            try:
                body.decode("utf-8")
                used = "UTF-8"
            except UnicodeDecodeError:
                pass
        try:
            text = body.decode(used)
        except (UnicodeDecodeError, LookupError):
            text = None
        assert got[r.msg_offset] == (used, text)


def test_xml_quarantine_carries_text_and_reason(spark, odd):
    from quayside.plans import inbound as I
    from quayside.session import work_dir

    wide = read_layouts(spark, f"{odd}/schema_fields.parquet")["dth_sv_cardtrans_ibmmq"]
    target = I.ImportTarget(work_dir(spark, "xml-q"), run_id=1)
    I.land(classify_xml(spark.read.parquet(f"{odd}/xml_messages.parquet"), wide), wide, target)
    bad = I.read_quarantine(spark, target).collect()
    assert bad and all(r.reason in {"charset", "not_xml", "repeated", "type", "null_key"} for r in bad)
    assert all(r.payload is not None for r in bad if r.reason != "charset")


def test_odd_values_and_charsets():
    # Made-up messages.
    types = {"HPAN": "string", "RESP": "int"}

    def status(body, charset=None):
        return parse_message(body, charset, types, "HPAN")[3]

    assert status(b"<T><HPAN/></T>") == "empty_key"
    assert status(b"<T><HPAN/><RESP>x</RESP></T>") == "type"
    assert status(b"<T><RESP>1</RESP></T>") == "null_key"
    assert status(b"<T><HPAN>a</HPAN><RESP>-" + b"0" * 25 + b"</RESP></T>") == "ok"
    assert {status(b"<T/>", c) for c in ("hex", "zip", "rot13", "undefined", "none such")} == {"charset"}


PATHS = {"HPAN": "Card/Number", "RESP": "@code", "ADDRESS_NAME": "Shop/Name", "ADDRESS_CITY": "Shop/Place/Name", "CURRENCY": "Sum/@cur"}

# Made-up messages with the status and the fields they must give: HPAN, RESP, ADDRESS_NAME, ADDRESS_CITY, CURRENCY.
MAPPED = [
    ('<T code="5"><Card><Number> k </Number><Name>no</Name></Card><Shop><Name>a&#xd;&#xa;b</Name><Place><Name>c</Name></Place></Shop>'
     '<Sum cur="810">7</Sum></T>', "ok", (" k ", 5, "a\r\nb", "c", 810)),
    ("<T>\n <Shop>\n  <Place><Name>c</Name></Place>\n  <Name/>\n </Shop>\n <!-- x --><Card><Number>k</Number></Card></T>", "ok",
     ("k", None, None, "c", None)),
    ('<x:T xmlns:x="u" x:code="5"><x:Card><x:Number>k</x:Number></x:Card></x:T>', "ok", ("k", 5, None, None, None)),
    ("<T><Card><Number/></Card></T>", "empty_key", None),
    ("<T><Number>k</Number></T>", "null_key", None),
    ("<T><Card><Number>k</Number></Card><Card><Number>k</Number></Card></T>", "repeated", None),
    ('<T code="x"><Card><Number>k</Number></Card></T>', "type", None),
    ("<T><Card><Number>k&#x1;</Number></Card></T>", "not_xml", None),
    ("<T><Card><Number>k\uffff</Number></Card></T>", "not_xml", None),
]


def test_fields_are_found_by_path(spark, sf001):
    wide = read_layouts(spark, f"{sf001}/schema_fields.parquet")["dth_sv_cardtrans_ibmmq"]
    messages = spark.createDataFrame([(i, None, m.encode()) for i, (m, _, _) in enumerate(MAPPED)],
                                     "msg_offset long, charset string, body binary")
    rows = classify_xml(messages, wide, "HPAN", PATHS).orderBy("msg_offset").collect()
    for row, (text, status, fields) in zip(rows, MAPPED, strict=True):
        assert (row.status, row.payload) == (status, text)
        assert tuple(row[name] for name in PATHS) == (fields or (None,) * 5)


@pytest.mark.parametrize("paths, message", [
    ({"HPAN": "Card", "NOPE": "x"}, "not a field"), ({"HPAN": "Card//x"}, "no path"), ({"HPAN": "@a/b"}, "no path"), ({"RESP": "R"}, "key field"),
])
def test_wrong_maps_are_refused_before_reading(spark, sf001, paths, message):
    wide = read_layouts(spark, f"{sf001}/schema_fields.parquet")["dth_sv_cardtrans_ibmmq"]
    with pytest.raises(ValueError, match=message):
        J.import_mapped_xml(spark, None, wide, paths, "unused")
