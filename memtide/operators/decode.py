"""Decode messages from the metric and eviction topics, in both batch and streaming queries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    format_string,
    from_json,
    get,
    get_json_object,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    posexplode_outer,
    raise_error,
    regexp_extract,
    regexp_replace,
    rint,
    rpad,
    substr,
    try_multiply,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from memtide.functions.arrays import let
from memtide.functions.records import POSITION_COLUMNS
from memtide.functions.reuse import reused
from memtide.functions.times import arrival_second, event_second
from memtide.functions.wire import (
    PAYLOAD_TEXT_SQL,
    decode_utf8,
    parse_order_host,
    parse_order_size,
)
from memtide.sources.schemas import ENVELOPE_FIELDS, MESSAGE_FIELDS, RECORD_FIELDS

# Schema of an agent's JSON object. Values are read as strings, so that 64-bit integers stay exact.
_JSON_OBJECT_SCHEMA = (
    "STRUCT<`values`: ARRAY<STRING>, dstypes: ARRAY<STRING>, dsnames: ARRAY<STRING>, "
    "time: {number}, `interval`: {number}, host: STRING, plugin: STRING, "
    "plugin_instance: STRING, type: STRING, type_instance: STRING>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_FIRST_NUMBER = r'("values"\s*:\s*\[\s*)(-?[0-9][-+.0-9eE]*)'

# The rejection reason to report when each record field parses to null.
_VALIDATION_ERRORS = {
    "metric_value": "values does not start with a number",
    "dstypes": "dstypes has no first entry",
    "dsnames": "dsnames has no first entry",
    "time_ms": "time is not a number",
    "interval_s": "interval is not a number",
    "host": "host is missing",
    "plugin": "plugin is missing",
    "plugin_instance": "plugin_instance is missing",
    "metric_type": "type is missing",
    "type_instance": "type_instance is missing",
}


def validate_messages(
    messages: DataFrame, keep_payloads: bool = False, max_ahead_s: int | None = None
) -> DataFrame:
    """Add the ten record fields to each message, and a rejection ``reason`` if it is invalid.

    A message is a JSON array, of which only the first object is parsed; the rest is ignored.

    Args:
        messages: Raw metric messages.
        keep_payloads: Keep ``msg_key`` and ``msg_value`` of valid messages too.
        max_ahead_s: Also reject records whose event time is more than this many seconds after their
            arrival at the broker.
    """
    after_bracket = substr(decode_utf8(), lit(2))
    first_object = from_json(
        after_bracket, _JSON_OBJECT_SCHEMA.format(number="DOUBLE"), _STRICT_JSON_OPTIONS
    )
    typed = messages.select(*MESSAGE_FIELDS, _unpack_struct_once(first_object)).select(
        *MESSAGE_FIELDS,
        _first_value().alias("metric_value"),
        get("dstypes", 0).alias("dstypes"),
        get("dsnames", 0).alias("dsnames"),
        _whole_second_ms(col("time")).alias("time_ms"),
        col("interval").alias("interval_s"),
        *_label_columns(),
    )
    reason = _rejection_reason()
    if max_ahead_s is not None:
        reason = reason.when(
            event_second() > arrival_second() + max_ahead_s, "time lies in the future"
        )
    validated = typed.withColumn("reason", reason)
    if keep_payloads:
        return validated
    return validated.withColumns(
        {name: when(~is_valid(), col(name)) for name in ("msg_key", "msg_value")}
    )


def is_valid() -> Column:
    """Return whether a row of ``validate_messages`` or ``validate_orders`` passed validation."""
    return isnull("reason")


def valid_records(validated: DataFrame, strict: bool = False) -> DataFrame:
    """Select the valid records from the output of ``validate_messages``.

    With ``strict``, an invalid message fails the job with an error that includes its payload.
    """
    if not strict:
        return validated.filter(is_valid()).select(*ENVELOPE_FIELDS, *RECORD_FIELDS)
    error_template = "Invalid message at partition %d, offset %d (%s): %s"
    error = raise_error(
        format_string(error_template, *POSITION_COLUMNS, "reason", decode_utf8())
    )
    record = when(is_valid(), F.struct(*RECORD_FIELDS)).otherwise(error)
    return validated.select(*ENVELOPE_FIELDS, _unpack_struct_once(record))


def decode(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Decode each valid message into a typed record. With ``strict``, an invalid one fails the job."""
    return valid_records(validate_messages(messages), strict)


def decode_every_value(messages: DataFrame) -> DataFrame:
    """Explode messages that are a single well-formed JSON array into one row per value of every object.

    Each object and each value is validated independently, so only the invalid ones are dropped.
    """
    # Spark's parser stops after the first value, so append a sentinel that is reached only if the
    # payload is exactly one value. The sentinel is the payload's own hash, which it cannot forge.
    sentinel = xxhash64("msg_value")
    wrapped_json = concat(
        lit("["), decode_utf8(), lit(","), sentinel.cast("string"), lit("]")
    )
    parsed = F.struct(
        sentinel.alias("seal"), try_parse_json(wrapped_json).alias("document")
    )
    elements = try_variant_get("document", "$[0]", "ARRAY<VARIANT>")
    fields = col("element").try_cast(_JSON_OBJECT_SCHEMA.format(number="STRING"))
    return (
        messages.select(*POSITION_COLUMNS, _unpack_struct_once(parsed))
        .filter(try_variant_get("document", "$[1]", "BIGINT") == col("seal"))
        .select(
            *POSITION_COLUMNS,
            posexplode_outer(elements).alias("object_index", "element"),
        )
        .select(*POSITION_COLUMNS, "object_index", _unpack_struct_once(fields))
        .filter(_parse_finite_double(col("interval")).isNotNull())
        .select("*", posexplode("values").alias("value_index", "value"))
        .select(
            *POSITION_COLUMNS,
            "object_index",
            "value_index",
            _whole_second_ms(col("time").try_cast("double")).alias("time_ms"),
            *_label_columns(),
            get("dstypes", "value_index").alias("dstype"),
            get("dsnames", "value_index").alias("dsname"),
            _parse_finite_double(col("value")).alias("reading"),
        )
        .dropna()
    )


def validate_orders(messages: DataFrame) -> DataFrame:
    """Add ``host`` and ``evict_bytes`` to each eviction message, and a rejection ``reason`` if invalid."""
    orders = messages.withColumns(
        {
            "host": parse_order_host(decode_utf8()),
            "evict_bytes": parse_order_size(decode_utf8()),
        }
    )
    reason = when(isnull("evict_bytes"), "the payload does not end in a tab and a size")
    return orders.withColumn("reason", reason)


def _unpack_struct_once(struct: Column) -> Column:
    """Expand the fields of ``struct`` into columns, evaluating it exactly once per row.

    A generator blocks predicate pushdown and column pruning, so they cannot repeat a parse or skip a check.
    """
    return inline(array(struct))


def _label_columns() -> list[Column | str]:
    return [
        "host",
        "plugin",
        "plugin_instance",
        col("type").alias("metric_type"),
        "type_instance",
    ]


@reused
def _first_value() -> Column:
    """Return the first element of ``values``, truncated toward zero.

    The JSON parser rounds a decimal to a double. That can change its integer part only if the double has
    no fractional part, so only in that case is the number reparsed from the original text.
    """
    parsed = get("values", 0)
    number = parsed.try_cast("double")
    quoted = regexp_replace(substr(decode_utf8(), lit(2)), _FIRST_NUMBER, '$1"$2"')

    def truncate_exact(raw_text: Column) -> Column:
        return _integer_part(
            when(raw_text.try_cast("double") == number, raw_text).otherwise(parsed)
        )

    # A failed cast throws internally, which is expensive, so skip the integer cast for decimals.
    integer = when(~parsed.contains("."), parsed).try_cast("bigint")
    reparsed = when(
        number == rint(number),
        let(get_json_object(quoted, "$.values[0]"), truncate_exact),
    )
    return coalesce(
        integer, reparsed, when(F.abs(number) < 2.0**63, number).try_cast("bigint")
    )


def _integer_part(decimal: Column) -> Column:
    """Return the integer part of a decimal string after applying its exponent, or null on 64-bit overflow."""
    pattern = r"^(-?)([0-9]+)\.?([0-9]*)(?:[eE]([-+]?[0-9]{1,4}))?$"
    sign, whole, fraction, exponent = (
        regexp_extract(decimal, pattern, group) for group in range(1, 5)
    )
    num_digits = length(whole) + when(exponent == "", 0).otherwise(exponent.cast("int"))
    truncated = concat(sign, lit("0"), rpad(concat(whole, fraction), num_digits, "0"))
    return when(whole != "", truncated).try_cast("bigint")


def _parse_finite_double(number_text: Column) -> Column:
    number = number_text.try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def _whole_second_ms(seconds: Column) -> Column:
    return try_multiply(seconds.try_cast("bigint"), lit(1000))


@reused
def _rejection_reason() -> Column:
    any_field_parsed = coalesce(
        *(when(isnotnull(field), True) for field in RECORD_FIELDS)
    )
    reason = (
        when(isnull("msg_value"), "the payload is null")
        .when(length("msg_value") == 0, "the payload is empty")
        .when(any_field_parsed.isNull(), "no metric object follows the first character")
    )
    for field, error_message in _VALIDATION_ERRORS.items():
        reason = reason.when(isnull(field), error_message)
    return reason


# Reference implementation in DuckDB SQL, used by the tests to verify the Spark results.


def _object_pattern(depth: int) -> str:
    """Build a regular expression that matches a JSON object with at most ``depth`` levels of nesting."""
    inner = f"|{_object_pattern(depth - 1)}" if depth else ""
    return rf'\{{(?:[^{{}}"]|"(?:[^"\\]|\\.)*"{inner})*\}}'


JUDGED_MESSAGES_SQL = f"""
WITH cut AS (
    SELECT *, regexp_extract({PAYLOAD_TEXT_SQL}, '(?s)^.\\s*({_object_pattern(4)})', 1) AS body
    FROM metric_messages
), parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM cut
), typed AS (
    SELECT msg_partition, msg_offset, msg_time, msg_key, msg_value,
        CASE WHEN json_type(j, '$.values[0]') IN ('BIGINT', 'UBIGINT')
                 THEN try_cast(j ->> '$.values[0]' AS BIGINT)
             WHEN json_type(j, '$.values[0]') = 'DOUBLE'
                 THEN try_cast(trunc((j ->> '$.values[0]')::DOUBLE) AS BIGINT) END AS metric_value,
        j ->> '$.dstypes[0]' AS dstypes,
        j ->> '$.dsnames[0]' AS dsnames,
        CASE WHEN json_type(j, '$.time') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN trunc((j ->> '$.time')::DOUBLE)::BIGINT * 1000 END AS time_ms,
        CASE WHEN json_type(j, '$.interval') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN (j ->> '$.interval')::DOUBLE END AS interval_s,
        j ->> '$.host' AS host, j ->> '$.plugin' AS plugin,
        j ->> '$.plugin_instance' AS plugin_instance, j ->> '$.type' AS metric_type,
        j ->> '$.type_instance' AS type_instance
    FROM parsed
)
SELECT *, {" AND ".join(f"{field} IS NOT NULL" for field in RECORD_FIELDS)} AS valid FROM typed
"""

MESSAGE_RECORDS_SQL = f"""
SELECT * EXCLUDE (msg_key, msg_value, valid), time_ms // 1000 AS sec,
    (msg_time, msg_partition, msg_offset) AS arrival
FROM ({JUDGED_MESSAGES_SQL}) WHERE valid
"""

VALID_ORDERS_SQL = rf"""
WITH texts AS (SELECT DISTINCT *, {PAYLOAD_TEXT_SQL} AS text FROM signal_messages)
SELECT regexp_extract(text, '(?s)^(.*)\t', 1) AS host,
    regexp_extract(text, '-?[0-9]+$')::BIGINT AS evict_bytes, msg_time, msg_partition, msg_offset
FROM texts WHERE regexp_full_match(text, '(?s).*\t-?[0-9]{{1,18}}')
"""
