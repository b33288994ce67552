"""Static binary fuse filters: about nine bits for each key, no false
negatives and one false positive in 256."""

from __future__ import annotations

import struct

import numpy as np

from cartrec.llm.text import mix

_HEADER = struct.Struct("<QII")


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key's three places, in three neighbouring segments, and its
    fingerprint."""
    h = mix(keys ^ np.uint64(seed))
    first = ((h >> np.uint64(32)) * np.uint64(segment * segments)) >> np.uint64(32)
    mask, length = np.uint64(segment - 1), np.uint64(segment)
    second = (first + length) ^ ((h >> np.uint64(18)) & mask)
    third = (first + length * np.uint64(2)) ^ (h & mask)
    return np.stack([first, second, third]).astype(np.int64), (mix(h) & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """A filter over distinct uint64 ``keys``.

    Keys that alone use one of their places are set aside, round by round,
    until none is left; then their places are filled in reverse order.
    """
    n = len(keys)
    segment = 1 << max(2, int(np.log(max(n, 2)) / np.log(3.33) + 2.25))
    room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))
    segments = max(1, -(-int(room) // segment) - 2)
    for seed in range(1, 1000):
        slots, prints = _slots(keys, seed, segment, segments)
        size = (segments + 2) * segment
        use = np.bincount(slots.ravel(), minlength=size)
        waiting, rounds = np.arange(n), []
        while len(waiting):
            alone = use[slots[:, waiting]] == 1
            free = alone.any(axis=0)
            if not free.any():
                break
            ready = waiting[free]
            rounds.append((ready, slots[alone[:, free].argmax(axis=0), ready]))
            use -= np.bincount(slots[:, ready].ravel(), minlength=size)
            waiting = waiting[~free]
        if not len(waiting):
            table = np.zeros(size, np.uint8)
            for ready, own in reversed(rounds):
                table[own] = prints[ready] ^ np.bitwise_xor.reduce(table[slots[:, ready]], axis=0)
            return _HEADER.pack(seed, segment, segments) + table.tobytes()
    raise ValueError("the keys are not distinct")


def may_contain(stored: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key, False only if it was not among the filter's keys."""
    slots, prints = _slots(keys, *_HEADER.unpack_from(stored))
    table = np.frombuffer(stored, np.uint8, offset=_HEADER.size)
    return np.bitwise_xor.reduce(table[slots], axis=0) == prints
