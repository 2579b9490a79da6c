"""Export path: XML fragments, wire cleaning, shard and batch laws, transfer jobs."""

from __future__ import annotations

import collections
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.functions import xml as X
from quayside.layouts import Layout
from quayside.operators.batching import batch_fragments, expand_weighted, weigh_by_shard
from quayside.plans import export as E
from quayside.plans import outbound_jobs as J
from quayside.session import work_dir
from quayside.sources.files import write_avro

SCORE = Layout.of("score", [("transaction_scores", "string", False)])


def messages(spark, values, shards=1, batch_size=2, root="r", tag="t", **kw):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    opts = E.ExportOptions(source_field="v", target_field=tag, shards=shards, batch_size=batch_size, root_tag=root, **kw)
    return E.export_messages(df, opts)


def payloads(spark, values, **kw):
    return sorted(r.payload for r in messages(spark, values, **kw).collect())


# Hand-derived wire cases: one shard, batch size 2, values in code-point order.
def test_batches_of_two(spark):
    assert payloads(spark, ["a", "b", "c"]) == ["<r><t>a</t><t>b</t></r>", "<r><t>c</t></r>"]


def test_duplicates_kept(spark):
    assert payloads(spark, ["a", "a"]) == ["<r><t>a</t><t>a</t></r>"]


def test_commas_become_semicolons(spark):
    assert payloads(spark, ["1,2"]) == ["<r><t>1;2</t></r>"]


def test_special_characters_escaped(spark):
    assert payloads(spark, ['a<b&"c"']) == ["<r><t>a&lt;b&amp;&quot;c&quot;</t></r>"]


def test_empty_and_null(spark):
    assert payloads(spark, ["", None]) == ["<r><t/><t>null</t></r>"]


def test_line_break_escaped(spark):
    assert payloads(spark, ["a\nb"]) == ["<r><t>a&#xa;b</t></r>"]


def test_control_character_reference(spark):
    assert payloads(spark, ["\x01", "\x1f\t\r"], batch_size=1) == ["<r><t>&#x1;</t></r>", "<r><t>&#x1f;&#x9;&#xd;</t></r>"]


def test_literal_bytes_tag_in_value_survives(spark):
    assert payloads(spark, ["<bytes>"]) == ["<r><t>&lt;bytes&gt;</t></r>"]


def test_bytes_tag_removed(spark):
    assert payloads(spark, ["x"], tag="bytes") == ["<r>x</r>"]


def test_no_rows_no_messages(spark):
    assert payloads(spark, []) == []


def test_keep_commas_option(spark):
    assert payloads(spark, ["1,2"], rewrite_commas=False) == ["<r><t>1,2</t></r>"]


def test_first_line_is_identity_on_escaped_payloads(spark):
    df = messages(spark, ["a\nb", "c\r\nd"], batch_size=5)
    rows = df.select("payload", X.first_line(F.col("payload")).alias("first")).collect()
    assert all(r.payload == r.first for r in rows)


def test_count_and_final_messages(spark):
    three = spark.createDataFrame([("a",), ("b",), ("a",)], "v string")
    assert E.records_count_message_frame(three).collect()[0].payload == "<records_count>3</records_count>"
    empty = spark.createDataFrame([], "v string")
    row = E.records_count_message_frame(empty).collect()[0]
    assert (row.n_records, row.payload) == (0, "<records_count>0</records_count>")
    assert E.final_marker_frame(spark).collect()[0].payload == "<final/>"


@pytest.mark.parametrize("bad", ["bad tag", "<x>", "1bad", "", None])
def test_invalid_tags_rejected(bad):
    with pytest.raises(ValueError):
        E.ExportOptions(source_field="transaction_scores", target_field="score", root_tag=bad or "",
                        shards=1, batch_size=1).validate(SCORE)


@pytest.mark.parametrize("shards,batch", [(0, 1), (1, 0), (-1, 5)])
def test_invalid_sizes_rejected(shards, batch):
    with pytest.raises(ValueError):
        E.ExportOptions(source_field="transaction_scores", shards=shards, batch_size=batch, root_tag="b").validate(SCORE)


def xml_unescape(text: str) -> str:
    text = re.sub(r"&#x([0-9a-f]+);", lambda m: chr(int(m.group(1), 16)), text)
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")):
        text = text.replace(ent, ch)
    return text


def unescape_fragments(payload: str, tag: str) -> list[str]:
    body = payload[len("<batch>"):-len("</batch>")]
    out = []
    for m in re.finditer(rf"<{tag}/>|<{tag}>(.*?)</{tag}>", body, flags=re.S):
        out.append("" if m.group(0) == f"<{tag}/>" else xml_unescape(m.group(1)))
    return out


def check_laws(rows, values, shards, batch_size):
    per_shard = collections.Counter()
    per_shard_msgs = collections.defaultdict(list)
    for r in rows:
        assert 0 <= r.shard < shards
        assert 1 <= r.n_records <= batch_size
        per_shard[r.shard] += r.n_records
        per_shard_msgs[r.shard].append((r.batch, r.n_records))
    assert sum(per_shard.values()) == len(values)
    for shard, msgs in per_shard_msgs.items():
        batches = sorted(b for b, _ in msgs)
        assert batches == list(range(len(batches)))
        assert sum(1 for _, n in msgs if n < batch_size) <= 1
        assert len(msgs) == -(-per_shard[shard] // batch_size)


values_strategy = st.lists(
    st.one_of(st.sampled_from(["hot", "", "a,b", "x<y"]), st.text(min_size=0, max_size=6)), max_size=120
)


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=values_strategy, shards=st.integers(1, 5), batch_size=st.integers(1, 7), subs=st.integers(1, 4))
def test_batching_laws_hold_for_any_input(spark, values, shards, batch_size, subs):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = batch_fragments(df, "v", shards, batch_size, sub_buckets=subs, chunk_size=3).collect()
    check_laws(rows, values, shards, batch_size)
    got = collections.Counter(f for r in rows for f in r.fragments)
    assert got == collections.Counter(values)


def test_hot_value_spread_evenly_over_shards(spark):
    values = ["hot"] * 3000 + [f"v{i}" for i in range(6000)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    counts = collections.Counter(r.shard for r in expand_weighted(weigh_by_shard(df, "v", 8, chunk_size=100)).collect())
    assert sum(counts.values()) == len(values)
    assert all(0.9 * len(values) / 8 <= c <= 1.1 * len(values) / 8 for c in counts.values()), counts


def test_batches_do_not_depend_on_input_partitioning(spark):
    values = [f"v{i % 37}" for i in range(500)] + ["", "x,y"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    a = batch_fragments(df.repartition(1), "v", 3, 10, sub_buckets=4).collect()
    b = batch_fragments(df.repartition(7), "v", 3, 10, sub_buckets=4).collect()
    key = lambda r: (r.shard, r.batch)
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    assert sorted(a, key=key) == sorted(b, key=key)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_export_data_laws_on_tables(spark, request, folder):
    tables = request.getfixturevalue(folder)
    values = [r[0] for r in spark.read.parquet(f"{tables}/score_summaries.parquet").select("transaction_scores").collect()]
    rows = J.export_data(spark, tables).collect()
    check_laws(rows, values, 8, 100)
    assert all("," not in r.payload for r in rows)
    keep = J.export_data_keep_commas(spark, tables).collect()
    by_key = {(r.shard, r.batch): r.payload for r in rows}
    for r in keep:
        assert X_clean(r.payload) == by_key[(r.shard, r.batch)]
    fragments = collections.Counter(v for r in keep for v in unescape_fragments(r.payload, "score"))
    assert fragments == collections.Counter(values)


def X_clean(payload: str) -> str:
    return payload.replace(",", ";")


def test_export_is_repeatable(spark, sf001):
    a = sorted(map(tuple, J.export_data(spark, sf001).collect()))
    b = sorted(map(tuple, J.export_data(spark, sf001).collect()))
    assert a == b


def test_export_session_order_and_reconcile(spark, sf001):
    rows = sorted(J.export_session(spark, sf001).collect(), key=lambda r: r.seq)
    data = [r for r in rows if r.kind == "data"]
    assert [r.seq for r in rows] == list(range(1, len(rows) + 1))
    assert rows[-2].kind == "count" and rows[-1].kind == "final" and rows[-1].payload == "<final/>"
    n = spark.read.parquet(f"{sf001}/score_summaries.parquet").count()
    assert rows[-2].payload == f"<records_count>{n}</records_count>" and rows[-2].n_records == n
    assert sum(r.n_records for r in data) == n
    rec = J.reconcile_export(spark, sf001).collect()[0]
    assert rec.ok and rec.input_rows == rec.data_fragments == rec.count_value == n and rec.final_seen


def test_send_messages_replay_adds_nothing(spark, sf001):
    base = J.export_data(spark, sf001).count()
    sent = J.send_messages(spark, sf001).collect()
    assert len(sent) == 2 * base
    keys = collections.Counter((r.run_id, r.shard, r.batch) for r in sent)
    assert set(keys.values()) == {1}
    run1 = sorted((r.shard, r.batch, r.payload) for r in sent if r.run_id == 1)
    run2 = sorted((r.shard, r.batch, r.payload) for r in sent if r.run_id == 2)
    assert run1 == run2


def test_batch_stats_match_messages(spark, sf001):
    stats = J.export_batch_stats(spark, sf001).collect()
    msgs = J.export_data(spark, sf001).collect()
    for s in stats:
        mine = [m for m in msgs if m.shard == s.shard]
        assert s.rows == sum(m.n_records for m in mine)
        assert s.messages == len(mine) == -(-s.rows // 100)
        assert s.full_messages == s.rows // 100
        assert s.max_payload_bytes == max(len(m.payload.encode("utf-8")) for m in mine)


def test_fragment_size_quantiles_within_rank_error(spark, sf001):
    rows = J.fragment_size_quantiles(spark, sf001).collect()
    audit = J.export_wire_audit(spark, sf001).collect()
    sizes = sorted(len(r.sent.encode("utf-8")) for r in audit)
    n = len(sizes)
    for r in rows:
        assert r.n == n
        if r.p == 1.0:
            assert r.bytes == sizes[-1]
            continue
        lo = sum(1 for s in sizes if s < r.bytes)
        hi = sum(1 for s in sizes if s <= r.bytes)
        assert lo - 0.001 * n - 1 <= r.p * n <= hi + 0.001 * n + 1


def test_assign_shards_and_group_into_batches(spark, sf001):
    rows = J.assign_shards(spark, sf001).collect()
    audit = J.export_wire_audit(spark, sf001).collect()
    assert collections.Counter(r.fragment for r in rows) == collections.Counter(r.fragment for r in audit)
    batches = J.group_into_batches(spark, sf001).collect()
    data = {(m.shard, m.batch): m.payload for m in J.export_data(spark, sf001).collect()}
    for b in batches:
        assert b.n_records == len(b.fragments)
        assert X.__name__ and data[(b.shard, b.batch)] == ("<batch>" + "".join(b.fragments) + "</batch>").replace(
            ",", ";").replace("<bytes>", "").replace("</bytes>", "")


def test_export_card_field(spark, sf001):
    values = [r[0] for r in spark.read.parquet(f"{sf001}/card_transactions.parquet").select("address_name").collect()]
    rows = J.export_card_field(spark, sf001).collect()
    check_laws(rows, values, 16, 500)
    assert all(r.payload.startswith("<merchants>") for r in rows)
    nulls = sum(r.payload.count("<merchant>null</merchant>") for r in rows)
    assert nulls >= sum(v is None for v in values)


def test_export_from_avro_matches_parquet_export(spark, sf001):
    layout = J.layout_of(spark, sf001, "transaction_prod_score_summary")
    avro_dir = work_dir(spark, "avro-test")
    write_avro(spark.read.parquet(f"{sf001}/score_summaries.parquet"), avro_dir, layout)
    from_avro = sorted(map(tuple, J.export_avro_dataset(spark, f"{avro_dir}/*.avro", layout).collect()))
    assert from_avro == sorted(map(tuple, J.export_data(spark, sf001).collect()))
    with pytest.raises(Exception):
        J.export_avro_dataset(spark, f"{avro_dir}/nothing-*.avro", layout).collect()


def test_payloads_are_well_formed_xml(spark, odd):
    import xml.etree.ElementTree as ET

    for r in J.export_data(spark, odd).collect():
        if X_has_illegal(r.payload):
            continue
        root = ET.fromstring(r.payload)
        assert root.tag == "batch" and len(root) == r.n_records
        assert all(child.tag == "score" for child in root)


def X_has_illegal(payload: str) -> bool:
    return bool(re.search(r"&#x(?:[0-8]|b|c|e|f|1[0-9a-f]);", payload))


def test_session_sends_nothing_after_a_failed_data_send(spark):
    import os

    df = spark.createDataFrame([("a",), (None,)], "transaction_scores string")
    opts = E.ExportOptions(source_field="transaction_scores", target_field="score", shards=1, batch_size=5, root_tag="b")
    table = work_dir(spark, "failed-session")
    with pytest.raises(Exception, match="required field transaction_scores"):
        E.ExportSession(spark, table, run_id=1).send(df, opts, SCORE)
    assert not os.path.exists(f"{table}/run_id=1/kind=count") and not os.path.exists(f"{table}/run_id=1/kind=final")


def test_runs_sent_together_have_the_messages_they_have_alone(spark):
    texts = [None, "", "null", "a,b", "<x> & 'y'", "tab\t", *["hot"] * 40, *[f"v{i}" for i in range(60)]]
    records = spark.createDataFrame([(t, i % 3) for i, t in enumerate(texts)], "name string, part int")
    runs = {1: E.ExportOptions("name", 3, 7, "root"), 2: E.ExportOptions("name", 1, 100, "all", "content"),
            3: E.ExportOptions("part", 5, 2, "root", "p"), 4: E.ExportOptions("name", 3, 7, "root", "tag")}
    together = sorted(tuple(r) for r in E.export_runs(records, runs).collect())
    assert together == sorted((run, *r) for run, options in runs.items() for r in E.export_messages(records, options).collect())
