"""Calls and records that are odd but possible; all of them are made up for these tests."""

from __future__ import annotations

import base64
import json

from pyspark.sql import functions as F

from beaconflow.functions.jsonvalues import (
    compact,
    decode_envelope,
    flatten_object,
    make_decoder,
    stringify_object,
    with_envelope,
    with_json_object,
)
from beaconflow.functions.timestamps import with_iso_timestamp
from beaconflow.operators import analytics


def test_half_characters_become_replacement_characters():
    ok, payload, _ = flatten_object('{"a\\ud83d": "x\\ud83d", "b": ["\\ud83d"], "c": "\\ud83d\\ude00"}')
    assert ok and payload == {"a�": "x�", "b": '["�"]', "c": "\U0001f600"}
    assert stringify_object('{"a": "\\udc00"}') == (False, {"a": "�"})


def test_deep_nesting_is_written_out():
    deep = "[" * 900 + "1" + "]" * 900
    assert compact(make_decoder().decode(deep)) == deep
    assert flatten_object('{"a": ' + deep + "}")[1] == {"a": deep}
    assert stringify_object('{"a": ' + deep + ', "b": [1, [2, [], null], "x"]}')[1] == {"a": "1", "b": "1,2,,,x"}


def test_characters_outside_the_base64_alphabet_are_ignored():
    record = base64.b64encode(json.dumps({"type": "event", "data": {"a": "b"}}).encode()).decode()
    assert decode_envelope("é" + record[:9] + " " + record[9:])[:3] == (None, "event", {"a": "b"})


def test_a_clock_may_not_end_in_a_newline(spark):
    texts = [("2026-11-05T10:15",), ("2026-11-05T10:15\n",)]
    found = [r["at"] for r in with_iso_timestamp(spark.createDataFrame(texts, "t string"), "t", "at").collect()]
    assert found[0] is not None and found[1] is None


def test_revenue_survives_huge_amounts_and_newlines(spark):
    rows = [("Order Completed", "u", amount, "EUR", k) for k, amount in enumerate(["100", "123\n", "9" * 20, "9" * 60])]
    table = spark.createDataFrame(rows, "event_type string, user_id string, amount_cents string, currency string, batch_id bigint")
    found = analytics.revenue_by_day(table.withColumn("event_time", F.lit("2026-11-05").cast("timestamp"))).first()
    assert (found.orders, found.bad_amounts, found.revenue_cents) == (4, 1, 2**63 - 1)


#: Bodies made up for the test: plain ones, and near misses of them.
BODIES = ["{}", " { } ", '{"a":"b"}', '{ "a" : "b" , "ü" : null }\n', '{"a":"b","a":"c"}', '{"a":"b" "c":"d"}', '{"a":"b",}', '{,"a":"b"}', '{"a":"b"} {}',
          '{"a":"b\\n"}', '{"a":"b\nc"}', '{"a":1}', '{"a":{"b":"c"}}', "{'a':'b'}", '{"a":"b"', '{"":""}', '{"a":nullx}', '\u00a0{"a":"b"}', '{"a":"\x7f 漢"}', "null", "", None]
BODIES += ['{"a":"' + "x" * 30_000 + '"}', "{" + ",".join(f'"k{i}":"v"' for i in range(1500)) + "}"]


def test_plain_objects_are_read_as_others_are(spark):
    for r in with_json_object(spark.createDataFrame([(b,) for b in BODIES], "body string"), "body").collect():
        assert (r.is_object, r.payload, r.non_string_keys) == flatten_object(r.body), r.body


def test_plain_records_are_read_as_others_are(spark):
    texts = [f'{{"type":"event","data":{b}}}' for b in BODIES] + ['{"data":{},"type":"event"}', '{"type":"event"}', '{"type":null,"data":{}}']
    records = [base64.b64encode(t.encode()).decode() for t in texts]
    records += [records[2] + "=", records[2][:-1], "*" + records[2], base64.b64encode(b'{"type":"event","data":{"a":"\xff"}}').decode(), "", None]
    for r in with_envelope(spark.createDataFrame([(x,) for x in records], "raw string"), "raw").collect():
        assert (r.error, r.type, r.data, r.non_string_keys) == decode_envelope(r.raw), r.raw
