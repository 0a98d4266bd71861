"""Test the hash exchange between senders against a brute-force reference and its documented bounds."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from memtide.llm.hash_exchange import (
    MAX_FAN_OUT,
    HashExchange,
    read_responses,
    read_sender_payload,
)
from memtide.llm.words import mix_hash64

SENDERS = 54


def make_sender_hashes():
    """Return (hashes, owners) for each sender. One hash is shared by all senders."""
    rng = np.random.default_rng(1)
    sender_hashes = [
        np.unique(mix_hash64(np.append(rng.integers(0, 4000, 80), 0)))
        for _ in range(SENDERS)
    ]
    return [(hashes, rng.integers(-3, 3, len(hashes))) for hashes in sender_hashes]


@pytest.mark.parametrize("by_owner", [False, True])
@pytest.mark.parametrize("max_fan_out", [3, 27])
def test_responses_are_independent_of_hop_count(spark, max_fan_out, by_owner):
    exchange = HashExchange.over(27, max_fan_out)
    sender_hashes = make_sender_hashes()
    owners_by_hash = defaultdict(list)
    for hashes, owners in sender_hashes:
        for value, owner in zip(hashes, owners):
            owners_by_hash[value].append(owner)
    requests = pa.concat_tables(
        exchange.ask(sender, hashes, owners if by_owner else None, bytes([sender]))
        for sender, (hashes, owners) in enumerate(sender_hashes)
    )

    responses = exchange.answered(
        spark.createDataFrame(requests.combine_chunks())
    ).toArrow()

    for sender, (hashes, owners) in enumerate(sender_hashes):
        sender_responses = responses.filter(pc.field("sender") == sender)
        expected = [
            (
                min(owners_by_hash[value]) < owner
                if by_owner
                else len(owners_by_hash[value]) > 1
            )
            for value, owner in zip(hashes, owners)
        ]
        assert (
            read_responses(sender_responses).tolist(),
            read_sender_payload(sender_responses),
        ) == (expected, bytes([sender]))


def test_hot_hash_does_not_skew_buckets():
    exchange = HashExchange.over(27, max_fan_out=3)
    requests = pa.concat_tables(
        exchange.ask(sender, *inputs)
        for sender, inputs in enumerate(make_sender_hashes())
    )
    assert np.bincount(requests["sender"]).max() == 3
    assert np.bincount(requests["bucket"]).max() == SENDERS // 9


def test_hop_count_is_logarithmic_in_bucket_count():
    bucket_counts = (
        1,
        MAX_FAN_OUT,
        MAX_FAN_OUT + 1,
        MAX_FAN_OUT**2,
        MAX_FAN_OUT**2 + 1,
    )
    assert [HashExchange.over(n_buckets).hops for n_buckets in bucket_counts] == [
        1,
        1,
        2,
        2,
        3,
    ]
    assert HashExchange.over(6_000_000) == HashExchange(fan_out=2450, hops=2)
    with pytest.raises(ValueError, match="at least 2"):
        HashExchange.over(5, max_fan_out=1)
