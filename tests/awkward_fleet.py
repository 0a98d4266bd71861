"""A small synthetic test dataset covering the edge cases that the schemas allow.

Its time range spans the Unix epoch, so half of the timestamps are negative and it crosses a day, an
hour and a chunk boundary at its midpoint. Payloads are corrupted on purpose.
"""

import json
import random

from memtide.operators.ordered import CHUNK_OFFSETS, CHUNK_SECONDS
from memtide.settings import STANDARD
from memtide.sources.schemas import RECORD_FIELDS
from tests.support import (
    BLOCK,
    QUOTA,
    complete_second,
    json_object,
    to_timestamp,
    record,
    sequential_sizes,
)

HOSTS = [
    "a",
    "A",
    "a ",
    "",
    "tab\tin",
    "line\nend",
    "～",
    "\U0001f600",
    "o'q\\",
    "twin-1",
    "twin-2",
]

_EDGE_READINGS = [
    -1,
    -5,
    0,
    2**50,
    -(2**50),
    STANDARD.total_bytes,
    2 * STANDARD.total_bytes,
    STANDARD.target_free_bytes,
    STANDARD.pressure_bytes,
    STANDARD.pressure_bytes + 1,
    STANDARD.relief_bytes,
    STANDARD.relief_bytes - 1,
]
_NULLABLE_FIELDS = [
    field for field in RECORD_FIELDS if field not in ("metric_value", "interval_s")
]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    return {
        "metric_records": _simulate_capture(rng, _generate_records(rng)),
        "metric_messages": _simulate_capture(
            rng, [_generate_metric_message(rng, row) for row in _generate_records(rng)]
        ),
        "signal_messages": _simulate_capture(
            rng, [_generate_order_message(rng) for _ in range(300)]
        ),
        "probe_messages": _simulate_capture(rng, _generate_probe_messages(rng)),
        "host_profiles": [
            ("a", "r1", 2 * STANDARD.total_bytes, 2 * QUOTA),
            ("A", "r1", None, 50_000_000_000),
            ("", "unknown", 0, -1),
            ("tab\tin", None, -7, None),
            ("～", "", STANDARD.total_bytes, BLOCK - 1),
            ("twin-1", "r1", STANDARD.total_bytes, QUOTA),
            ("twin-2", "r1", STANDARD.total_bytes, 3 * BLOCK),
            ("never reports", "r2", STANDARD.total_bytes, QUOTA),
        ],
        "saved_sizes": [
            ("a", 0, -(10**6)),
            ("A", 7 * BLOCK + 12_345_678, -20),
            ("", QUOTA + 5 * BLOCK, 0),
            ("twin-1", -BLOCK, 40),
            ("twin-2", BLOCK, 10**6),
            ("retired", 3 * BLOCK, 5),
        ],
        "control_settings": _generate_settings(rng),
        **_generate_trial(rng),
    }


def _generate_records(rng):
    rows = []
    for host in HOSTS:
        phase = 0 if host.startswith("twin") else rng.randrange(40)
        counter = 2**53
        sec = rng.choice([-CHUNK_SECONDS - 30, -150, -60]) if phase else -100
        for _ in range(220):
            gaps = [1, 2, 5, 6, 11, 30, 31, CHUNK_SECONDS]
            sec += rng.choices(gaps, [300, 8, 2, 2, 2, 1, 1, phase / 30])[0]
            cycle = (sec + phase) % 40
            free = rng.randrange(10**9) if cycle < 24 else (41 - cycle) * 10**9
            free = rng.choice(_EDGE_READINGS) if rng.random() < 0.06 else free
            used = (
                rng.choice([-1, 3 * QUOTA])
                if rng.random() < 0.05
                else rng.randrange(QUOTA)
            )
            counter = 5 if rng.random() < 0.03 else counter + rng.randrange(3)
            rows += [
                record(host, sec, "memory/free", free),
                record(host, sec, "df/used", used),
                record(host, sec, "df/free", QUOTA - used - rng.choice([0, 0, 1])),
                rng.choice(
                    [
                        record(host, sec, "memory/cached", rng.randrange(100)),
                        record(
                            host,
                            sec,
                            "cpu/user",
                            counter,
                            dstypes=rng.choice(["derive", "counter"]),
                        ),
                    ]
                ),
            ]
            if rng.random() < 0.1:
                rows += [
                    record(
                        host,
                        sec,
                        "memory/free",
                        40,
                        metric_type=rng.choice(["percent", "memory"]),
                    ),
                    record(
                        host,
                        sec,
                        "df/used",
                        17,
                        plugin_instance=rng.choice(["root", 'a,"b"']),
                    ),
                    record(
                        host,
                        sec,
                        rng.choice(["swap/free", "MEMORY/free", "memory/free "]),
                        1,
                    ),
                ]
    for row in rows:
        row["time_ms"] += rng.choice([0, 0, 0, 1, 999])
        row["interval_s"] = rng.choices(
            [1.0, 0.5, 2.5, 0.0, 5e-4, 1.25e7], [30, 3, 3, 1, 1, 1]
        )[0]
        if rng.random() < 0.03:
            row[rng.choice(_NULLABLE_FIELDS)] = None
    return [row for row in rows if rng.random() > 0.02]


def _simulate_capture(rng, rows):
    """Assign broker partitions and offsets with delays, ties, gaps and duplicates, then shuffle the rows."""
    for row in rows:
        delay = rng.choices(
            [0, 0.5, 1, 2, 7, 45, 2000, -3], [50, 30, 8, 4, 2, 1, 1, 1]
        )[0]
        row["msg_time"] = to_timestamp(row["msg_time"].timestamp() + delay)
    next_offset = {0: CHUNK_OFFSETS - 40, 1: 2**32 - 25, 2: 0, 7: 5}
    for row in sorted(rows, key=lambda row: row["msg_time"].timestamp() + rng.random()):
        partition = rng.choices(list(next_offset), [60, 30, 9, 1])[0]
        next_offset[partition] += rng.choices(
            [1, 2, 9, 3 * CHUNK_OFFSETS], [200, 6, 3, 1]
        )[0]
        row.update(msg_partition=partition, msg_offset=next_offset[partition])
    captured = rows + rng.sample(rows, len(rows) // 20) + [rng.choice(rows)] * 50
    rng.shuffle(captured)
    return captured


def _generate_metric_message(rng, row):
    valid = json_object(row)
    text = json.dumps([valid], ensure_ascii=False)
    missing_keys = {
        key: value for key, value in valid.items() if key != rng.choice(list(valid))
    }
    multi_value = {
        **valid,
        "dstypes": ["gauge", None, "derive", "x"],
        "dsnames": ["a", "b", "c"],
    }
    variants = [
        "",
        "[]",
        "plain text",
        f" {text}",
        f"{text}\r\n",
        f"{text} # again",
        f"{text},{text}",
        f"{text}]",
        text[1:-1],
        text[:-1],
        text[:-2],
        text[: rng.randrange(len(text))],
        f"é \n{text[1:]}",
        json.dumps([valid], indent=1, sort_keys=True),
        json.dumps([missing_keys, valid]),
        json.dumps([valid, missing_keys, 5, None, [valid], json.dumps(valid), valid]),
        json.dumps(
            [{"meta": {"host": "other", "values": [1], "path": "}],"}, **valid}]
        ),
        json.dumps([{**multi_value, "values": [row["metric_value"], 2, -0.5, 4]}]),
        json.dumps([{**multi_value, "values": [row["metric_value"], None, "n/a"]}]),
        json.dumps(
            [
                {
                    **valid,
                    "values": rng.choice([[], [None], [True], ["NaN"], [[1]], 7, {}]),
                }
            ]
        ),
        json.dumps([{**valid, "values": [rng.choice([-1.9, 0.5, 6.4e10, 1e-7])]}]),
        json.dumps(
            [
                {
                    **valid,
                    rng.choice(["time", "interval"]): rng.choice(
                        ["soon", "NaN", "", True, []]
                    ),
                }
            ]
        ),
        json.dumps(
            [
                {
                    **valid,
                    rng.choice(["dstypes", "dsnames"]): rng.choice(
                        [[], [None], "gauge"]
                    ),
                }
            ]
        ),
    ]
    payloads = [variant.encode() for variant in variants]
    payloads += [
        None,
        rng.randbytes(20),
        text.encode().replace(b"ramdisk", b"r\xe9s\xf0\x9f"),
    ]
    return {
        "msg_time": row["msg_time"],
        "msg_key": rng.choices(
            [row["host"], None, f"rare-{rng.randrange(50)}"], [90, 5, 5]
        )[0],
        "msg_value": rng.choice(payloads) if rng.random() < 0.08 else text.encode(),
    }


def _generate_order_message(rng):
    valid_size = rng.choice(
        ["0", "-0", "-7", "007", str(QUOTA), str(QUOTA + 1), "9" * 18]
    )
    invalid_size = rng.choice(["9" * 19, "1.5", "5\n", " 5", "+5", "-", "", "٣"])
    text = f"{rng.choice(HOSTS)}\t{valid_size if rng.random() < 0.8 else invalid_size}".encode()
    payload = rng.choices(
        [text, None, b"", b"12", b"h\xff\xe2\x82\t3"], [90, 2, 2, 2, 4]
    )[0]
    return {
        "msg_time": to_timestamp(rng.randrange(-40, 40) * 100),
        "msg_value": payload,
    }


def _generate_trial(rng):
    """Generate records and orders partly derived from them, with some orders lost, duplicated or delayed."""
    records = _generate_records(rng)
    signals = [_generate_order_message(rng) for _ in range(60)]
    for host in HOSTS:
        free_readings = [
            rng.choice([0, STANDARD.pressure_bytes, QUOTA]) for _ in range(40)
        ]
        timed_readings = enumerate(free_readings, 3 * CHUNK_SECONDS - 20)
        seconds = [
            (sec, free, rng.choice([QUOTA, 100 * BLOCK]))
            for sec, free in timed_readings
        ]
        records += [row for second in seconds for row in complete_second(host, *second)]
        signals += [
            {
                "msg_time": to_timestamp(sec + rng.choice([2, 3, 60])),
                "msg_value": f"{host}\t{size}".encode(),
            }
            for sec, before, after, size in sequential_sizes(seconds)
            for _ in range(rng.choice([0, 1, 1, 2]) * (before != after))
        ]
    return {
        "trial_records": _simulate_capture(rng, records),
        "trial_signals": _simulate_capture(rng, signals),
    }


def _generate_probe_messages(rng):
    rows, seq = [], 3
    for index in range(900):
        seq = 0 if rng.random() < (0.5 if seq == 0 else 0.04) else seq + 1
        sent_seq = seq if rng.random() < 0.9 else rng.randrange(seq + 1)
        edge_case_payloads = [
            None,
            b"Element - ",
            b"element - 1",
            b"Element - 1\n",
            b"Element - 00",
            b"\xff",
        ]
        payload = (
            rng.choice(edge_case_payloads)
            if rng.random() < 0.05
            else f"Element - {sent_seq}".encode()
        )
        rows.append({"msg_time": to_timestamp(index), "msg_value": payload})
    return rows


def _generate_settings(rng):
    valid = [
        (
            rng.choice([0.01, 0.25, 0.5, 0.7]),
            rng.choice([0.9, 0.95, 0.999]),
            rng.choice([0, 2**30, 2**35, 2**63 - 1]),
            rng.choice([1, 3, 15 * 2**20, BLOCK, QUOTA]),
        )
        for _ in range(18)
    ]
    invalid = [
        (None, 0.95, 0, BLOCK),
        (float("nan"), 0.95, 0, BLOCK),
        (0.0, 0.95, 0, BLOCK),
        (0.5, 95.0, 0, BLOCK),
        (0.5, 0.95, -1, BLOCK),
        (0.5, 0.95, 0, 0),
        (0.5, 0.95, 0, 7),
    ]
    return [
        (index * 7 - 20, None, *values) for index, values in enumerate(invalid + valid)
    ]
