"""Text wire formats for eviction orders, probes and records."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    left,
    length,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    to_json,
    when,
)

from memtide.sources.schemas import RECORD_FIELDS

# Prefix before the sequence number in a probe message.
PROBE_PREFIX = "Element - "


def decode_utf8(payload: str = "msg_value") -> Column:
    """Decode a binary column as UTF-8, replacing invalid bytes with U+FFFD."""
    return make_valid_utf8(col(payload).cast("string"))


def format_record_line() -> Column:
    """Format a record as unquoted fields, each followed by a comma. Nulls are written as ``null``."""
    fields = {field: col(field).cast("string") for field in RECORD_FIELDS}
    fields["interval_s"] = _format_double(col("interval_s"))
    return concat_ws(
        ",", *(coalesce(text, lit("null")) for text in fields.values()), lit("")
    )


def format_record_json() -> Column:
    """Serialize a record in the agent's format: a JSON array of one object. Null fields are preserved."""
    fields = struct(
        array("metric_value").alias("values"),
        array("dstypes").alias("dstypes"),
        array("dsnames").alias("dsnames"),
        (col("time_ms") * lit(Decimal("0.001"))).alias("time"),
        col("interval_s").alias("interval"),
        "host",
        "plugin",
        "plugin_instance",
        col("metric_type").alias("type"),
        "type_instance",
    )
    return to_json(array(fields), {"ignoreNullFields": "false"})


def format_order() -> Column:
    """Format an eviction order for publishing: the host and the bytes to evict, separated by a tab."""
    return concat("host", lit("\t"), col("evict_bytes").cast("string"))


def parse_order_size(text: Column) -> Column:
    """Parse the number after the last tab of an order, or return null if ``text`` is not an order."""
    return _extract_number(text, r"\t(-?[0-9]{1,18})\z")


def parse_order_host(text: Column) -> Column:
    """Parse the host of an order, which is everything before the last tab."""
    return left(text, length(text) - length(substring_index(text, "\t", -1)) - 1)


def format_probe(number: Column) -> Column:
    """Format a probe message with the given sequence number."""
    return concat(lit(PROBE_PREFIX), number.cast("string"))


def parse_probe_number(text: Column) -> Column:
    """Parse the sequence number of a probe message, or return null if ``text`` is not a probe."""
    return _extract_number(text, rf"\A{PROBE_PREFIX}([0-9]{{1,18}})\z")


def _format_double(number: Column) -> Column:
    """Format a double. Java 17 prints some values, such as 2e23, with more digits than a round trip needs."""
    text = number.cast("string")
    candidates = []
    for precision in (14, 15, 16):
        padded = format_string(f"%.{precision}e", number)
        trimmed = regexp_replace(padded, r"(\.\d+?)0*e\+?(-?)0*", "$1E$2")
        candidates.append(when(padded.cast("double") == number, trimmed))
    is_long = text.contains("E") & (length(text) > 17)
    return when(is_long, coalesce(*candidates, text)).otherwise(text)


def _extract_number(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit("")).cast("bigint")


# DuckDB SQL reference implementation, used by the tests to verify results.

# Hex patterns for well-formed UTF-8 sequences and for the prefixes of those that can be truncated.
_CONTINUATION_BYTE = "[89AB]."
_THREE_BYTE_START = f"(?:E0[AB].|ED[89].|E[1-9ABCEF]{_CONTINUATION_BYTE})"
_FOUR_BYTE_START = f"(?:F0[9AB].|F48.|F[123]{_CONTINUATION_BYTE})"
_UTF8_CHARACTER = f"[0-7].|(?:C[2-9A-F]|D.|{_THREE_BYTE_START}|{_FOUR_BYTE_START}{_CONTINUATION_BYTE}){_CONTINUATION_BYTE}"

PAYLOAD_TEXT_SQL = f"""coalesce(try(decode(msg_value)), decode(unhex(array_to_string(list_transform(
    regexp_extract_all(
        hex(msg_value), '{_UTF8_CHARACTER}|{_THREE_BYTE_START}|{_FOUR_BYTE_START}(?:{_CONTINUATION_BYTE})?|..'),
    lambda piece: IF(regexp_full_match(piece, '{_UTF8_CHARACTER}'), piece, 'EFBFBD')), ''))))"""
