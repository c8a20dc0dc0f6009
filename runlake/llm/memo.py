"""A fixed-size, worker-local cache of short byte-string keys and values, with vectorized lookups.

An entry takes 48 bytes, a third of what it would in a dict. This matters because Python workers are reused across
tasks, so the cache stays in memory alongside the executor heap for the rest of the job.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each slot holds a zero-padded string. The last byte stores the string length plus one, or 0 if the slot is empty.
_SLOT_BYTES = 24
_SLOT_DTYPE = np.dtype(f"S{_SLOT_BYTES}")
_ASSOCIATIVITY = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SetAssociativeCache:
    """Cache up to ``capacity`` key-value pairs of strings shorter than a slot. Keys are compared in full, not by hash.

    Each key maps to one set of slots. When the set is full, the most recently inserted entry is evicted, because
    frequent keys tend to be seen early.
    """

    def __init__(self, capacity: int) -> None:
        self._keys, self._values = np.zeros(
            (2, max(capacity // _ASSOCIATIVITY, 1), _ASSOCIATIVITY), _SLOT_DTYPE
        )

    def get(self, keys: pa.BinaryArray) -> pa.BinaryArray:
        """Return the cached value for each key, or null on a cache miss."""
        packed_keys = _pack_slots(keys)
        set_indices = self._homes(packed_keys)
        hits, ways = np.nonzero(self._keys[set_indices] == packed_keys[:, None])
        take_indices = np.full(len(keys), -1)
        take_indices[hits] = np.arange(len(hits))
        return _unpack_slots(self._values[set_indices[hits], ways]).take(
            pa.array(take_indices, mask=take_indices < 0)
        )

    def offer(self, keys: pa.BinaryArray, values: pa.BinaryArray) -> None:
        """Insert the pairs that fit in a slot. If several keys map to the same set, only the first is inserted."""
        fits_slot = np.maximum(_byte_lengths(keys), _byte_lengths(values)) < _SLOT_BYTES
        packed_keys = _pack_slots(keys.filter(fits_slot))
        set_indices, first_indices = np.unique(
            self._homes(packed_keys), return_index=True
        )
        ways = np.minimum(
            (self._keys[set_indices] != b"").sum(axis=1), _ASSOCIATIVITY - 1
        )
        self._keys[set_indices, ways], self._values[set_indices, ways] = (
            packed_keys[first_indices],
            _pack_slots(values.filter(fits_slot))[first_indices],
        )

    def _homes(self, packed_keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(packed_keys), np.uint64)
        for chunk in packed_keys.view(np.uint64).reshape(-1, _SLOT_BYTES // 8).T:
            hashes = (hashes ^ chunk) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        return (hashes * _HASH_MULTIPLIER >> np.uint64(32)).astype(np.int64) % len(
            self._keys
        )


def _byte_lengths(strings: pa.BinaryArray) -> np.ndarray:
    return pc.binary_length(strings).to_numpy()


def _pack_slots(strings: pa.BinaryArray) -> np.ndarray:
    """Pack strings into fixed-width slots. Oversized strings get a sentinel length that never matches a cached key."""
    slots = strings.to_numpy(zero_copy_only=False).astype(_SLOT_DTYPE)
    slots.view(np.uint8).reshape(-1, _SLOT_BYTES)[:, -1] = (
        np.minimum(_byte_lengths(strings), _SLOT_BYTES) + 1
    )
    return slots


def _unpack_slots(slots: np.ndarray) -> pa.BinaryArray:
    slot_bytes = slots.view(np.uint8).reshape(-1, _SLOT_BYTES)
    lengths = slot_bytes[:, -1].astype(np.int32) - 1
    offsets = np.r_[0, np.cumsum(lengths)].astype(np.int32)
    data = slot_bytes[np.arange(_SLOT_BYTES) < lengths[:, None]]
    return pa.Array.from_buffers(
        pa.binary(), len(slots), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
