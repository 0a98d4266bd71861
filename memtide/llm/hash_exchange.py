"""Distributed duplicate detection: report to each sender which of its hashes other senders also have.

A sender batches its hashes into one request per bucket and receives one bit per hash in response.
With an all-to-all exchange, a large corpus would leave a single hash in each request, and a hash
shared by all senders would skew its bucket with one request from each. The fan-out is therefore
capped. When more buckets are needed, an intermediate bucket merges the requests of a group of
senders and forwards them to the next hop. Request and bucket sizes then stay bounded, and only the
number of hops grows, logarithmically in the corpus size.
"""

from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from memtide.llm.batches import lengths_to_offsets

MAX_FAN_OUT = 4096

_ENVELOPE_FIELDS = {"sender": pa.int64(), "bucket": pa.int64(), "note": pa.binary()}
_REQUEST_ARROW_SCHEMA = pa.schema(
    _ENVELOPE_FIELDS | {"hashes": pa.binary(), "owners": pa.binary()}
)
_RESPONSE_ARROW_SCHEMA = pa.schema(
    _ENVELOPE_FIELDS | {"bits": pa.binary(), "size": pa.int64()}
)

REQUEST_SCHEMA = from_arrow_schema(_REQUEST_ARROW_SCHEMA)
RESPONSE_SCHEMA = from_arrow_schema(_RESPONSE_ARROW_SCHEMA)


@dataclass(frozen=True)
class HashExchange:
    """Stage ``hop`` of ``hops``, each of which splits a hash range into ``fan_out`` partitions."""

    fan_out: int
    hops: int
    hop: int = 1

    @classmethod
    def over(cls, min_buckets: int, max_fan_out: int = MAX_FAN_OUT) -> "HashExchange":
        """Create an exchange that reaches at least ``min_buckets`` buckets in the fewest hops."""
        if max_fan_out < 2:
            raise ValueError("max_fan_out must be at least 2")
        hops = next(hops for hops in count(1) if max_fan_out**hops >= min_buckets)
        return cls(
            next(fan_out for fan_out in count(1) if fan_out**hops >= min_buckets), hops
        )

    def ask(
        self,
        sender: int,
        hashes: np.ndarray,
        owners: np.ndarray | None,
        note: bytes | None = None,
    ) -> pa.Table:
        """Build a sender's requests for its ``hashes``, which must be distinct and in ascending order.

        With ``owners`` (one per hash), a hash matches only if it has a smaller owner elsewhere.
        Without them, the last hop truncates hashes to 32 bits, which allows false positives but no
        false negatives. ``note`` is a payload that is returned with one of the responses.
        """
        if not len(hashes):
            return _REQUEST_ARROW_SCHEMA.empty_table()
        range_ids = ((hashes >> 32) * np.uint64(self.fan_out**self.hop) >> 32).astype(
            np.int64
        )
        starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
        n_sender_groups = self.fan_out ** (self.hops - self.hop)
        payloads = [None] * len(starts)
        payloads[sender % len(starts)] = note
        columns = {
            "sender": np.full(len(starts), sender),
            "bucket": range_ids[starts] * n_sender_groups + sender % n_sender_groups,
            "note": payloads,
            "hashes": _split_to_bytes(
                hashes.astype(self.hash_type(owners is not None), copy=False), starts
            ),
            "owners": (
                [None] * len(starts)
                if owners is None
                else _split_to_bytes(owners, starts)
            ),
        }
        return pa.table(columns, schema=_REQUEST_ARROW_SCHEMA)

    def answered(self, requests_df: DataFrame) -> DataFrame:
        """Return one response per request. Decode each ``sender``'s responses with ``read_responses``."""
        buckets = requests_df.groupBy("bucket")
        if self.hop == self.hops:
            return buckets.applyInArrow(
                lambda requests: _Bucket(requests, self).answers(), RESPONSE_SCHEMA
            )
        next_hop = replace(self, hop=self.hop + 1)

        def forward_requests(requests: pa.Table) -> pa.Table:
            bucket = _Bucket(requests, self)
            return next_hop.ask(
                requests["bucket"][0].as_py(), bucket.hashes, bucket.owners
            )

        def merge_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            return _Bucket(requests, self).answers(elsewhere=read_responses(responses))

        responses_df = next_hop.answered(
            buckets.applyInArrow(forward_requests, REQUEST_SCHEMA)
        )
        return buckets.cogroup(responses_df.groupBy("sender")).applyInArrow(
            merge_responses, RESPONSE_SCHEMA
        )

    def hash_type(self, has_owners: bool) -> np.dtype:
        """Return the dtype used to serialize hashes in this hop."""
        return np.dtype(np.uint64 if has_owners or self.hop < self.hops else np.uint32)


def read_responses(responses: pa.Table) -> np.ndarray:
    """Return whether each of a sender's hashes was found elsewhere, in ascending hash order."""
    responses = (
        responses.select(["bucket", "bits", "size"]).sort_by("bucket").to_pydict()
    )
    return np.concatenate(list(map(unpack_bits, responses["bits"], responses["size"])))


def read_sender_payload(responses: pa.Table) -> bytes:
    """Return the ``note`` payload that a sender attached to its requests."""
    (payload,) = responses["note"].drop_null().to_pylist()
    return payload


def unpack_bits(bits: bytes, size: int) -> np.ndarray:
    """Unpack the first ``size`` bits into a boolean array."""
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=size).view(bool)


class _Bucket:
    """One bucket's requests, with their distinct ``hashes`` and each hash's minimum owner in ``owners``."""

    def __init__(self, requests: pa.Table, exchange: HashExchange):
        has_owners = requests["owners"].null_count == 0
        dtype = exchange.hash_type(has_owners)
        packed = requests["hashes"].to_pylist()
        self._envelopes = requests.select(list(_ENVELOPE_FIELDS)).columns
        self._sizes = [len(hashes) // dtype.itemsize for hashes in packed]

        hashes = np.frombuffer(b"".join(packed), dtype)
        self._order = np.argsort(hashes)
        hashes = hashes[self._order]
        self._is_first = np.append(True, hashes[1:] != hashes[:-1])
        self.hashes = hashes[self._is_first]
        if has_owners:
            owners = np.frombuffer(b"".join(requests["owners"].to_pylist()), np.int64)[
                self._order
            ]
            self.owners = np.minimum.reduceat(owners, np.flatnonzero(self._is_first))
            self._here = owners > self._for_each_copy(self.owners)
        else:
            self.owners = None
            self._here = ~(self._is_first & np.roll(self._is_first, -1))

    def answers(self, elsewhere: np.ndarray | None = None) -> pa.Table:
        """Build the responses. ``elsewhere`` flags the distinct hashes that downstream buckets matched."""
        is_duplicate = np.empty(len(self._order), bool)
        is_duplicate[self._order] = (
            self._here
            if elsewhere is None
            else self._here | self._for_each_copy(elsewhere)
        )
        bits = [
            np.packbits(part).tobytes()
            for part in np.split(is_duplicate, lengths_to_offsets(self._sizes)[1:-1])
        ]
        return pa.table(
            [*self._envelopes, bits, self._sizes], schema=_RESPONSE_ARROW_SCHEMA
        )

    def _for_each_copy(self, values: np.ndarray) -> np.ndarray:
        return values[np.cumsum(self._is_first) - 1]


def _split_to_bytes(values: np.ndarray, starts: np.ndarray) -> list[bytes]:
    return [part.tobytes() for part in np.split(values, starts[1:])]
