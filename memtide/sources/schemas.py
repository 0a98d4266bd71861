"""Schema definitions for messages, records, orders and the input tables."""

# Broker metadata: partition, offset and timestamp. Every topic table starts with these columns.
ENVELOPE_SCHEMA = "msg_partition INT, msg_offset BIGINT, msg_time TIMESTAMP"
ENVELOPE_FIELDS = ("msg_partition", "msg_offset", "msg_time")

# The ten fields of a metric record, in line format order.
_RECORD_TYPES = {
    "metric_value": "BIGINT",
    "dstypes": "STRING",
    "dsnames": "STRING",
    "time_ms": "BIGINT",
    "interval_s": "DOUBLE",
    "host": "STRING",
    "plugin": "STRING",
    "plugin_instance": "STRING",
    "metric_type": "STRING",
    "type_instance": "STRING",
}
RECORD_FIELDS = tuple(_RECORD_TYPES)
RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _RECORD_TYPES.items()
)

# A raw message captured from any topic. Topics without keys may omit msg_key.
MESSAGE_SCHEMA = f"{ENVELOPE_SCHEMA}, msg_key STRING, msg_value BINARY"
MESSAGE_FIELDS = (*ENVELOPE_FIELDS, "msg_key", "msg_value")

# An eviction order: the store's new size and the number of bytes the host should evict.
ORDER = "host STRING, sec BIGINT, next_bytes BIGINT, evict_bytes BIGINT"
ORDER_FIELDS = ("host", "sec", "next_bytes", "evict_bytes")

TABLE_SCHEMAS = {
    "metric_messages": MESSAGE_SCHEMA,
    "signal_messages": MESSAGE_SCHEMA,
    "probe_messages": MESSAGE_SCHEMA,
    "metric_records": f"{ENVELOPE_SCHEMA}, {RECORD_SCHEMA}",
    "trial_records": f"{ENVELOPE_SCHEMA}, {RECORD_SCHEMA}",
    "trial_signals": MESSAGE_SCHEMA,
    "host_profiles": "host STRING, rack STRING, total_bytes BIGINT, quota_bytes BIGINT",
    "saved_sizes": "host STRING, size_bytes BIGINT, last_sec BIGINT",
    "control_settings": (
        "setting_id BIGINT, setting_name STRING, gain DOUBLE, target_ratio DOUBLE, "
        "dead_band_bytes BIGINT, block_bytes BIGINT"
    ),
}
