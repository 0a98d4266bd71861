"""Test message decoding and encoding. All payloads are synthetic, and some are intentionally malformed."""

import json

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from memtide.functions.wire import format_record_line
from memtide.operators.decode import (
    decode,
    decode_every_value,
    is_valid,
    validate_messages,
    validate_orders,
)
from memtide.plans.archive import export_messages, record_message_export
from memtide.plans.decoding import INVALID_MESSAGES_SQL, rejected_messages
from memtide.sources.dataset import read_records
from memtide.sources.schemas import RECORD_FIELDS
from tests.support import (
    assert_same,
    create_df,
    json_object,
    message,
    record,
    run_sql,
    to_sorted_tuples,
)

VALID_RECORD = record("node-1", 1467000000, "memory/free", 42)


def payload(**overrides):
    return json.dumps([json_object(VALID_RECORD, **overrides)])


def create_messages_df(spark, payloads):
    rows = [message(text, msg_offset=offset) for offset, text in enumerate(payloads)]
    return create_df(spark, rows, "metric_messages")


def values_by_offset(df, column):
    return [value for _, value in to_sorted_tuples(df.select("msg_offset", column))]


def test_valid_message_decodes_to_all_ten_fields(spark):
    decoded = decode(create_messages_df(spark, [payload()])).select(*RECORD_FIELDS)
    assert to_sorted_tuples(decoded) == [
        tuple(VALID_RECORD[field] for field in RECORD_FIELDS)
    ]


def test_first_value_is_truncated_and_integers_stay_exact(spark):
    cases = {
        1234567890123456789: 1234567890123456789,
        1.5: 1,
        -1.9: -1,
        6.4e10: 64000000000,
        1e-7: 0,
    }
    decoded = decode(
        create_messages_df(spark, [payload(values=[value, 7]) for value in cases])
    )
    assert values_by_offset(decoded, "metric_value") == list(cases.values())


def test_decimals_are_truncated_without_rounding_to_double(spark):
    cases = {
        "5686245888.9999999": 5686245888,
        "-0.99999999999999999999": 0,
        "9007199254740993.0": 9007199254740993,
        "9.007199254740993e15": 9007199254740993,
        "-90071992547409939E-1": -9007199254740993,
        "0.0000000000000000000000000000012e+31": 12,
        "9223372036854775807.9": 2**63 - 1,
        "1e-99999": 0,
    }
    numbers = [*cases, "9223372036854775808", "9223372036854775808.0", "1e400"]
    nested_values_payload = json.dumps(
        [{"meta": {"values": [0.5]}} | json_object(VALID_RECORD)]
    )
    payloads = [
        nested_values_payload.replace("[42]", f"[ {number}, 7]") for number in numbers
    ]
    assert values_by_offset(
        decode(create_messages_df(spark, payloads)), "metric_value"
    ) == list(cases.values())


def test_timestamp_is_truncated_to_seconds(spark):
    decoded = decode(
        create_messages_df(spark, [payload(time=1467000000.987), payload(time=-1.5)])
    )
    assert values_by_offset(decoded, "time_ms") == [1467000000000, -1000]


def test_only_first_object_is_parsed(spark):
    prefix = payload()[:-1]
    payloads = [
        prefix,
        f"{prefix}] trailing",
        f"{prefix}, {{broken",
        f"{prefix},{payload(host='b')[1:]}",
    ]
    assert (
        values_by_offset(decode(create_messages_df(spark, payloads)), "host")
        == ["node-1"] * 4
    )


def test_invalid_utf8_bytes_are_replaced(spark):
    latin1_payload = payload().encode().replace(b"node", b"n\xf6de")
    assert values_by_offset(
        decode(create_messages_df(spark, [latin1_payload])), "host"
    ) == ["n�de-1"]


def test_each_invalid_message_has_a_rejection_reason(spark):
    no_object_reason = "no metric object follows the first character"
    reasons = {
        None: "the payload is null",
        "": "the payload is empty",
        "[]": no_object_reason,
        payload()[1:-1]: no_object_reason,
        f" {payload()}": no_object_reason,
        payload()[:-2]: no_object_reason,
        payload(values=[]): "values does not start with a number",
        payload(values=["many"]): "values does not start with a number",
        payload(dsnames=[None]): "dsnames has no first entry",
        payload(time="soon"): "time is not a number",
        payload(type=None): "type is missing",
    }
    validated = validate_messages(create_messages_df(spark, reasons))
    assert values_by_offset(validated, "reason") == list(reasons.values())


@pytest.mark.parametrize(
    "use", [lambda df: df.collect(), lambda df: df.filter("host = 'x'").count()]
)
def test_strict_decode_raises_with_payload_regardless_of_downstream_query(spark, use):
    with pytest.raises(SparkRuntimeException, match="offset 1 .*: not a metric"):
        use(decode(create_messages_df(spark, [payload(), "not a metric"]), strict=True))


def test_strict_decode_accepts_valid_messages(spark):
    messages = create_messages_df(spark, [payload(), payload(host="")])
    assert to_sorted_tuples(decode(messages, strict=True)) == to_sorted_tuples(
        decode(messages)
    )


def test_batch_values_are_validated_independently(spark):
    multi_value = json_object(
        VALID_RECORD,
        values=[1.5, None, 3],
        dstypes=["a", "b", "c"],
        dsnames=["x", "y", "z"],
    )
    batch = json.dumps([json_object(VALID_RECORD, host=None), 7, multi_value])
    decoded = decode_every_value(
        create_messages_df(spark, [f" {batch}\n", f"{batch} trailing", batch[:-1]])
    )
    assert to_sorted_tuples(
        decoded.select("msg_offset", "object_index", "value_index", "dsname", "reading")
    ) == [
        (0, 2, 0, "x", 1.5),
        (0, 2, 2, "z", 3.0),
    ]


def test_valid_order_ends_with_tab_and_size(spark):
    payloads = [
        "a\t5",
        "a\tb\t-007",
        "\t0",
        "a\t5\n",
        "a\t1.5",
        "a\t" + "9" * 19,
        "a 5",
        "",
        None,
    ]
    orders = validate_orders(create_messages_df(spark, payloads)).filter(is_valid())
    assert to_sorted_tuples(orders.select("host", "evict_bytes")) == [
        ("", 0),
        ("a", 5),
        ("a\tb", -7),
    ]


def test_line_has_a_comma_after_every_field_and_no_quoting(spark):
    edge_case = {
        **VALID_RECORD,
        "host": None,
        "interval_s": 1.25e7,
        "plugin_instance": 'a,"b"',
    }
    assert to_sorted_tuples(
        create_df(spark, [VALID_RECORD, edge_case], "metric_records").select(
            format_record_line()
        )
    ) == [
        ("42,gauge,value,1467000000000,1.0,node-1,memory,,memory,free,",),
        ('42,gauge,value,1467000000000,1.25E7,null,memory,a,"b",memory,free,',),
    ]


def test_line_formats_interval_with_shortest_representation(spark):
    cases = {
        0.0: "0.0",
        0.001: "0.001",
        5e-4: "5.0E-4",
        1 / 3: "0.3333333333333333",
        2.0**30: "1.073741824E9",
        2.0**60: "1.152921504606847E18",
        -2e23: "-2.0E23",
        1e-7 / 3: "3.3333333333333334E-8",
    }
    rows = [
        {**VALID_RECORD, "msg_offset": offset, "interval_s": value}
        for offset, value in enumerate(cases)
    ]
    lines = values_by_offset(
        create_df(spark, rows, "metric_records"), format_record_line()
    )
    assert [line.split(",")[4] for line in lines] == list(cases.values())


@pytest.mark.parametrize("dataset", ["awkward_dir", "medium_dir"])
def test_rejected_messages_match_reference_sql(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    rejected = rejected_messages(spark, data_dir)
    assert_same(rejected.drop("reason"), run_sql(data_dir, INVALID_MESSAGES_SQL))
    assert all(reason for (reason,) in to_sorted_tuples(rejected.select("reason")))


@pytest.mark.parametrize("dataset", ["awkward_dir", "small_dir"])
def test_complete_records_round_trip_through_message_export(
    spark, request, tmp_path, dataset
):
    data_dir = request.getfixturevalue(dataset)
    records = read_records(spark, data_dir)
    expected = records.dropna().withColumn(
        "time_ms", col("time_ms") - col("time_ms") % 1000
    )
    assert to_sorted_tuples(
        decode(export_messages(records, f"{tmp_path}/topic"))
    ) == to_sorted_tuples(expected)
    assert record_message_export(spark, data_dir).count() == records.count()
