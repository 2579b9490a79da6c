"""Messages under nested record schemas, and whole records as XML."""

from __future__ import annotations

from xml.sax.saxutils import escape

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.charset import repaired_utf8
from quayside.functions.xml import xml_record
from quayside.layouts import CARD_LAYOUT
from quayside.plans import inbound, outbound_jobs
from quayside.session import work_dir

DDL = (
    "ID BIGINT NOT NULL, RATE DOUBLE, OPEN BOOLEAN, RAW BINARY, TAGS MAP<STRING, INT>, "
    "LINES ARRAY<STRUCT<N: INT NOT NULL, PART: STRUCT<NAME: STRING>>>")

# Made-up messages with the status they must get.
CASES = [
    ('{"ID": 1, "RATE": 0.1, "OPEN": true, "RAW": "a\\u00ff", "TAGS": {"x": 1}, "LINES": [{"N": 1, "PART": {"NAME": "é"}}, null]}', "ok"),
    ('{"ID": 1, "RATE": 3, "LINES": [], "OTHER": {"deep": [1]}}', "ok"),
    ('{"ID": null}', "missing"),
    ('{"ID": 1, "LINES": [{"PART": null}]}', "missing"),
    ('{"ID": 1, "LINES": [{"N": 1, "PART": {"NAME": 5}}]}', "type"),
    ('{"ID": 1, "LINES": [{"N": 3000000000}]}', "type"),
    ('{"ID": 1, "LINES": {"N": 1}}', "type"),
    ('{"ID": 1.0}', "type"),
    ('{"ID": true}', "type"),
    ('{"ID": 1, "RATE": "1"}', "type"),
    ('{"ID": 1, "RATE": 1e999}', "type"),
    ('{"ID": 1, "OPEN": 1}', "type"),
    ('{"ID": 1, "RAW": "\\u0100"}', "type"),
    ('{"ID": 1, "TAGS": {"x": "1"}}', "type"),
    ('{"ID": 1, "RATE": NaN}', "not_json"),
    ("[]", "not_object"),
    ("", "not_json"),
    (None, "null_payload"),
]


@pytest.fixture(scope="module")
def schema(spark):
    return StructType.fromDDL(DDL)


def queue(spark, payloads):
    return spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "msg_offset long, payload string")


def test_records_land_and_misfits_are_quarantined(spark, schema):
    target = inbound.ImportTarget(work_dir(spark, "records"), run_id=1)
    messages = queue(spark, [p for p, _ in CASES]).withColumns({"message_id": F.lit("m"), "sent_at": F.lit(None).cast("timestamp")})
    landed = inbound.import_records(spark, messages, schema, target)
    assert landed.count() == 2 and landed.columns == schema.names
    bad = {r.msg_offset: r.reason for r in inbound.read_quarantine(spark, target).collect()}
    assert bad == {i: status for i, (_, status) in enumerate(CASES) if status != "ok"}


def test_nested_records_as_xml(spark):
    schema = StructType.fromDDL("A INT, B STRUCT<C: STRING, D: ARRAY<INT>>, E ARRAY<STRUCT<F: STRING>>, G STRING")
    rows = spark.createDataFrame([(1, ("<", [1, None]), [("x",), None], ""), (None, None, None, "a\n"), (2, (None, []), [], "z")], schema)
    assert [r[0] for r in rows.select(xml_record(schema, "R")).collect()] == [
        "<R><A>1</A><B><C>&lt;</C><D>1</D><D>null</D></B><E><F>x</F></E><E>null</E><G/></R>",
        "<R><A>null</A><B>null</B><E>null</E><G>a&#xa;</G></R>",
        "<R><A>2</A><B><C>null</C></B><G>z</G></R>"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_transaction_is_sent_whole_and_once(spark, request, folder):
    tables = request.getfixturevalue(folder)
    names = outbound_jobs.layout_of(spark, tables, CARD_LAYOUT).names
    controls = {chr(c): f"&#x{c:x};" for c in range(32)} | {'"': "&quot;", "'": "&apos;"}

    def element(name, value):
        return f"<{name}/>" if value == "" else f"<{name}>{'null' if value is None else escape(str(value), controls)}</{name}>"

    stored = spark.read.parquet(f"{tables}/card_transactions.parquet").select(*[n.lower() for n in names]).collect()
    expected = sorted("".join(element(n, v) for n, v in zip(names, row)).replace(",", ";") for row in stored)
    sent = []
    for m in outbound_jobs.export_transaction_records(spark, tables).collect():
        body = m.payload.removeprefix("<transactions>").removesuffix("</transactions>")
        own = [x.removeprefix("<Transaction>") for x in body.split("</Transaction>")[:-1]]
        assert 1 <= len(own) == m.n_records <= 100
        sent += own
    assert sorted(sent) == expected


def test_text_stored_in_the_wrong_charset_is_repaired(spark):
    texts = ["plain", "", "é", "Ж 漢 🙂", "ÿ", "caf\xe9", None, "Ã"]
    stored = [None if t is None else t.encode().decode("latin-1") for t in texts] + ["caf\xe9", "Ж", "ÿ"]
    rows = spark.createDataFrame([(t,) for t in stored], "t string").select(repaired_utf8(F.col("t"))).collect()
    assert [r[0] for r in rows] == texts + ["caf\xe9", "Ж", "ÿ"]


