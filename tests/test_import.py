"""Inbound path: strict JSON classification, landing, windows, routing, capped runs, reports."""

from __future__ import annotations

import collections
import json

import pytest
from pyspark.sql import functions as F

from quayside.layouts import read_layouts
from quayside.operators.decode import classify
from quayside.plans import inbound as I
from quayside.plans import inbound_jobs as J
from quayside.session import work_dir
from tests.statuses import expected_status


@pytest.fixture(scope="module")
def layouts(spark, sf001):
    return read_layouts(spark, f"{sf001}/schema_fields.parquet")


@pytest.fixture(scope="module")
def wide(layouts):
    return layouts["dth_sv_cardtrans_ibmmq"]


def statuses(spark, layout, payloads, key="HPAN"):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "msg_offset bigint, payload string")
    rows = classify(df, layout, key).orderBy("msg_offset").collect()
    return [r.status for r in rows], rows


# Hand-derived decoding cases (payloads invented for the test).
CASES = [
    ('{"HPAN":"k1","UTRNNO":5000000000}', "ok"),
    ('{"HPAN":""}', "empty_key"),
    ('{"HPAN":" "}', "ok"),
    ('{"HPAN":null}', "null_key"),
    ("{}", "null_key"),
    ('{"hpan":"k1"}', "null_key"),
    ('{"HPAN":"k1","extra":1}', "ok"),
    ('{"HPAN":"k1","RESP":"x"}', "type"),
    ('{"HPAN":"k1","RESP":3000000000}', "type"),
    ('{"HPAN":"k1","RESP":1.0}', "type"),
    ('{"HPAN":"k1","RESP":{"int":1}}', "type"),
    ('{"HPAN":7}', "type"),
    ('{"HPAN":null,"RESP":"x"}', "type"),
    ("{bad", "not_json"),
    ("", "not_json"),
    ('{"HPAN":"k1"} trailing', "not_json"),
    ('{"HPAN":"k1","HPAN":"k2"}', "not_json"),
    ("[]", "not_object"),
    ("null", "not_object"),
    (None, "null_payload"),
    (' \n\t{"HPAN":"k1"}\n ', "ok"),
    ('{"HPAN":"\\u00e9&<,","ADDRESS_NAME":"a, \\"b\\""}', "ok"),
]


def test_hand_derived_cases(spark, wide):
    got, rows = statuses(spark, wide, [p for p, _ in CASES])
    assert got == [s for _, s in CASES]
    first = rows[0].asDict()
    assert first["HPAN"] == "k1" and first["UTRNNO"] == 5000000000
    assert sum(v is None for k, v in first.items() if k not in ("msg_offset", "status")) == 86
    assert rows[-1]["HPAN"] == "é&<," and rows[-1]["ADDRESS_NAME"] == 'a, "b"'


def test_no_key_field_keeps_empty_keys(spark, wide):
    got, _ = statuses(spark, wide, ['{"HPAN":""}', "{}"], key=None)
    assert got == ["ok", "ok"]


def test_required_layout_rejects_missing_fields(spark, layouts):
    strict = layouts["dth_sv_cardtrans_ibmmq_null"]
    full = {f.name: ("k1" if f.type == "string" else 1) for f in strict.fields}
    got, rows = statuses(spark, strict, ['{"HPAN":"k1"}', json.dumps(full), json.dumps({**full, "RESP": None})])
    assert got == ["missing", "ok", "missing"]
    assert all(rows[1][f.name] is not None for f in strict.fields)


def brute_force_import(tables_dir, layout, queue="CARD.TRANS.IN"):
    import pandas as pd

    q = pd.read_parquet(f"{tables_dir}/queue_messages.parquet")
    q = q[q.queue_name == queue]
    return [(r.msg_offset, expected_status(r.payload, layout), r.payload) for r in q.itertuples()]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_import_parquet_lands_exactly_the_ok_deliveries(spark, request, folder, wide):
    tables = request.getfixturevalue(folder)
    expected = brute_force_import(tables, wide)
    ok = [json.loads(p) for _, s, p in expected if s == "ok"]
    rows = J.import_parquet(spark, tables).collect()
    assert len(rows) == len(ok)
    assert collections.Counter(r.HPAN for r in rows) == collections.Counter(o["HPAN"] for o in ok)
    assert collections.Counter(r.UTRNNO for r in rows) == collections.Counter(o.get("UTRNNO") for o in ok)
    counts = J.import_run_count(spark, tables).collect()[0]
    by = collections.Counter(s for _, s, _ in expected)
    assert counts.messages_read == len(expected)
    assert counts.rows_written == by["ok"] and counts.rows_empty_key == by["empty_key"]
    assert counts.messages_read == counts.rows_written + counts.rows_empty_key + counts.rows_invalid


def test_classify_messages_does_not_depend_on_partitioning(spark, sf001, wide):
    q = spark.read.parquet(f"{sf001}/queue_messages.parquet")
    a = classify(q.repartition(1), wide).select("msg_offset", "status").collect()
    b = classify(q.repartition(13), wide).select("msg_offset", "status").collect()
    assert sorted(a) == sorted(b)
    assert {r.msg_offset for r in J.classify_messages(spark, sf001).collect()} == {r.msg_offset for r in a}


def test_message_error_report_sums_to_table(spark, odd):
    rows = J.message_error_report(spark, odd).collect()
    assert sum(r.messages for r in rows) == spark.read.parquet(f"{odd}/queue_messages.parquet").count()
    assert {r.status for r in rows} <= {"ok", "empty_key", "null_payload", "not_json", "not_object", "type", "null_key"}


def test_top_cards(spark, sf001, wide):
    import pandas as pd

    q = pd.read_parquet(f"{sf001}/queue_messages.parquet")
    ok = [json.loads(p)["HPAN"] for p in q.payload if expected_status(p, wide) == "ok"]
    counts = collections.Counter(ok)
    leaders = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    rows = J.top_cards_by_messages(spark, sf001).orderBy("rank").collect()
    assert [(r.hpan, r.deliveries) for r in rows] == leaders
    assert rows[0].share == pytest.approx(leaders[0][1] / len(ok))


@pytest.mark.parametrize("job, folder, seconds", [
    (J.import_windowed_parquet, "sf001", 900), (J.import_avro_windowed, "odd", 30)])
def test_windowed_import(spark, request, wide, job, folder, seconds):
    import pandas as pd

    tables = request.getfixturevalue(folder)
    q = pd.read_parquet(f"{tables}/queue_messages.parquet")
    q = q[q.queue_name == "CARD.TRANS.IN"]
    ok = pd.Series([expected_status(p, wide) == "ok" for p in q.payload], index=q.index)
    keep = q[ok & q.sent_at.notna()]
    expected = collections.Counter(keep.sent_at.dt.floor(f"{seconds}s").dt.tz_convert("UTC").dt.tz_localize(None))
    rows = job(spark, tables).collect()
    got = {pd.Timestamp(r.window_start): r.rows for r in rows}
    assert got == dict(expected)
    assert all((pd.Timestamp(r.window_end) - pd.Timestamp(r.window_start)).seconds == seconds for r in rows)


def test_every_window_is_one_avro_file(spark, wide):
    import datetime as dt
    import pathlib

    # invented deliveries: one a second over three windows, spread over eight tasks
    df = spark.createDataFrame(
        [(i, f"m{i}", dt.datetime(2026, 3, 2) + dt.timedelta(seconds=i), f'{{"HPAN":"k{i}"}}') for i in range(90)],
        "msg_offset bigint, message_id string, sent_at timestamp, payload string",
    ).repartition(8)
    target = I.ImportTarget(work_dir(spark, "avro-windows"), run_id=1, fmt="avro", partition_by=["w"], one_file_per_partition=True)
    I.land(I.require_time(classify(df, wide)), wide, target,
           extra_columns=[F.unix_seconds(I.window_start("sent_at", "30 seconds")).alias("w")])
    files = list(pathlib.Path(target.rows_path.removeprefix("file:")).glob("run_id=1/attempt=*/w=*/*.avro"))
    assert len(files) == len({f.parent for f in files}) == 3
    assert all(f.read_bytes().startswith(b"Obj\x01") for f in files)
    windows = collections.defaultdict(set)
    for r in I.read_rows(spark, target, wide).collect():
        windows[r.w].add(r.HPAN)
    assert [windows[w] for w in sorted(windows)] == [{f"k{i}" for i in range(at, at + 30)} for at in (0, 30, 60)]


def test_by_destination_sums_to_import(spark, sf001):
    rows = J.import_by_destination(spark, sf001).collect()
    assert sum(r.rows for r in rows) == J.import_parquet(spark, sf001).count()


def test_raw_payload_import(spark, odd):
    import pandas as pd

    q = pd.read_parquet(f"{odd}/queue_messages.parquet")
    q = q[q.queue_name == "CARD.TRANS.IN"]
    rows = J.import_raw_payload(spark, odd).collect()
    assert collections.Counter(r.transaction_scores for r in rows) == collections.Counter(q.payload.dropna())


def test_capped_runs(spark, sf001):
    rows = sorted(J.import_capped_runs(spark, sf001).collect(), key=lambda r: r.run_seq)
    assert [r.run_seq for r in rows] == list(range(1, len(rows) + 1))
    assert all(r.messages_read == 1000 for r in rows[:-1]) and 1 <= rows[-1].messages_read <= 1000
    for a, b in zip(rows, rows[1:]):
        assert a.last_offset < b.first_offset
    total_ok = sum(r.rows_written for r in rows)
    assert total_ok == J.import_parquet(spark, sf001).count()


def test_capped_runs_resume_and_cap_counts_before_key_filter(spark, wide):
    # five invented messages, the second with an empty key; cap 3
    payloads = ['{"HPAN":"a"}', '{"HPAN":""}', '{"HPAN":"c"}', '{"HPAN":"d"}', '{"HPAN":"e"}']
    msgs = spark.createDataFrame(
        [(i + 1, f"id{i}", None, p) for i, p in enumerate(payloads)],
        "msg_offset bigint, message_id string, sent_at timestamp, payload string",
    )
    runner = J.CappedImport(work_dir(spark, "capped-test"), wide, cap=3)
    runner.drain(msgs.where("msg_offset <= 3"))
    runner.drain(msgs)
    log = sorted(runner.run_log(spark).collect(), key=lambda r: r.run_seq)
    assert [(r.first_offset, r.last_offset, r.messages_read, r.rows_written) for r in log] == [(1, 3, 3, 2), (4, 5, 2, 2)]
    capped = I.capped_read(msgs, 3, 3).collect()
    assert [r.msg_offset for r in capped] == [4, 5]


def test_required_layout_import(spark, sf001, layouts):
    strict = layouts["dth_sv_cardtrans_ibmmq_null"]
    rows = J.import_required_layout(spark, sf001).collect()
    assert rows and all(all(r[f.name] is not None for f in strict.fields) for r in rows)
    assert list(rows[0].asDict()) == strict.names


def test_conform_required_schema(spark, odd, layouts):
    import pandas as pd

    strict = layouts["dth_sv_cardtrans_ibmmq_null"]
    ct = pd.read_parquet(f"{odd}/card_transactions.parquet")
    cols = [f.name.lower() for f in strict.fields]
    expected = int(ct[cols].notna().all(axis=1).sum())
    rows = J.conform_required_schema(spark, odd).collect()
    assert len(rows) == expected
    assert list(rows[0].asDict()) == strict.names if rows else True


def test_fail_mode_raises_without_payload(spark, wide):
    # invented secret-looking payload: it must not appear in the error text
    df = spark.createDataFrame([(1, "m1", None, '{"HPAN":"k", "RESP":"secret-value"}')],
                               "msg_offset bigint, message_id string, sent_at timestamp, payload string")
    target = I.ImportTarget(work_dir(spark, "fail-test"), run_id=1, on_error="fail")
    with pytest.raises(Exception) as err:
        I.import_messages(df, wide, target)
    assert "offset 1: type" in str(err.value) and "secret-value" not in str(err.value)


def test_avro_import_round_trip(spark, wide):
    df = spark.createDataFrame([(1, "m1", None, '{"HPAN":"k","RESP":2}')],
                               "msg_offset bigint, message_id string, sent_at timestamp, payload string")
    target = I.ImportTarget(work_dir(spark, "avro-import"), run_id=7, fmt="avro")
    I.import_messages(df, wide, target)
    back = I.read_rows(spark, target, wide).collect()
    assert [(r.HPAN, r.RESP, r.run_id) for r in back] == [("k", 2, 7)]


def test_windowed_import_quarantines_missing_send_time(spark, wide):
    import datetime as dt

    # invented deliveries: one on time, one without a send time
    df = spark.createDataFrame(
        [(1, "m1", dt.datetime(2026, 3, 2, 0, 0, 5), '{"HPAN":"k"}'), (2, "m2", None, '{"HPAN":"k"}')],
        "msg_offset bigint, message_id string, sent_at timestamp, payload string",
    )
    target = I.ImportTarget(work_dir(spark, "null-time"), run_id=1, partition_by=["w"], one_file_per_partition=True)
    counts = I.land(I.require_time(classify(df, wide)), wide, target,
                    extra_columns=[F.unix_seconds(I.window_start("sent_at", "30 seconds")).alias("w")])
    assert (counts.rows_written, counts.rows_invalid) == (1, 1)
    assert [(r.msg_offset, r.reason) for r in I.read_quarantine(spark, target).collect()] == [(2, "null_time")]


def _value_strategy(field_type):
    from hypothesis import strategies as st

    if field_type == "string":
        return st.text(max_size=12)
    lo, hi = (-(2**31), 2**31 - 1) if field_type == "int" else (-(2**63), 2**63 - 1)
    return st.one_of(st.integers(lo, hi), st.sampled_from([lo, hi, 0]))


def test_valid_objects_decode_exactly(spark, wide):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    fields = {f.name: f.type for f in wide.fields}
    names = sorted(fields)

    @st.composite
    def payloads(draw):
        chosen = draw(st.lists(st.sampled_from(names), unique=True, max_size=12))
        obj = {n: draw(st.one_of(st.none(), _value_strategy(fields[n]))) for n in chosen}
        obj["HPAN"] = draw(st.text(min_size=1, max_size=8))
        items = list(obj.items())
        draw(st.randoms()).shuffle(items)
        text = json.dumps(dict(items), ensure_ascii=draw(st.booleans()), indent=draw(st.sampled_from([None, 2])))
        return obj, text

    @settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(payloads(), min_size=1, max_size=15))
    def check(cases):
        got, rows = statuses(spark, wide, [t for _, t in cases])
        assert got == ["ok"] * len(cases)
        for (obj, _), row in zip(cases, rows):
            for name in names:
                assert row[name] == obj.get(name), name

    check()
