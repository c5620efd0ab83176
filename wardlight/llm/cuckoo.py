"""A vectorized cuckoo filter that stores full keys alongside their fingerprints.

See Fan et al., "Cuckoo Filter: Practically Better Than Bloom" (2014). A key's 16-bit fingerprint is stored in one of
two buckets, each of which can be derived from the other and the fingerprint. Full keys are read only to rule out
false positives and to rebuild the filter on overflow. A key is a digest stored as a row of four uint64 words.
"""

from __future__ import annotations

import numpy as np

BUCKET_SLOTS = 4
KEY_WORDS = 4
MAX_KICKS = 200
MAX_LOAD = 0.95


class CuckooFilter:
    """A multiset of keys. Slot ``s`` belongs to bucket ``s // BUCKET_SLOTS``, and is free if its fingerprint is 0."""

    def __init__(self, buckets: int = 1):
        self._allocate(buckets)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or -1 if absent. Fingerprint matches are verified against the stored key."""
        fingerprints = _fingerprints(keys)
        primary_buckets = self._home(keys)
        buckets = np.stack(
            [primary_buckets, self._other_bucket(primary_buckets, fingerprints)], axis=1
        )
        key_indices, bucket_choices, slot_offsets = np.nonzero(
            self._by_bucket()[buckets] == fingerprints[:, None, None]
        )
        candidate_slots = (
            buckets[key_indices, bucket_choices] * BUCKET_SLOTS + slot_offsets
        )
        is_match = (self.keys[candidate_slots] == keys[key_indices]).all(axis=1)
        slots = np.full(len(keys), -1)
        slots[key_indices[is_match]] = candidate_slots[is_match]
        return slots

    def insert(self, keys: np.ndarray, copies: np.ndarray) -> None:
        """Increment each key's count by ``copies``. ``keys`` may contain duplicates."""
        while len(keys):
            slots = self.find(keys)
            np.add.at(self.copies, slots[slots >= 0], copies[slots >= 0])
            keys, copies = keys[slots < 0], copies[slots < 0]
            # Insert one key from each group of colliding new keys; the rest are probed again in the next iteration.
            _, first_indices = np.unique(
                keys[:, 0] << np.uint64(16) | _fingerprints(keys), return_index=True
            )
            self._add_new(keys[first_indices], copies[first_indices])
            keys = np.delete(keys, first_indices, axis=0)
            copies = np.delete(copies, first_indices)

    def delete(self, keys: np.ndarray, copies: np.ndarray) -> None:
        """Decrement each key's count by up to ``copies``, freeing its slot when the count reaches zero."""
        slots = self.find(keys)
        np.subtract.at(self.copies, slots[slots >= 0], copies[slots >= 0])
        self.fingerprints[self.copies <= 0] = 0

    def _allocate(self, buckets: int) -> None:
        self.buckets = buckets
        self.fingerprints = np.zeros(buckets * BUCKET_SLOTS, np.uint16)
        self.keys = np.zeros((buckets * BUCKET_SLOTS, KEY_WORDS), np.uint64)
        self.copies = np.zeros(buckets * BUCKET_SLOTS, np.int64)

    def _by_bucket(self) -> np.ndarray:
        return self.fingerprints.reshape(-1, BUCKET_SLOTS)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys[:, 0] & np.uint64(self.buckets - 1)).astype(np.int64)

    def _other_bucket(
        self, buckets: np.ndarray, fingerprints: np.ndarray
    ) -> np.ndarray:
        return buckets ^ (fingerprints.astype(np.int64) * 0x9E3779B1 >> 8) & (
            self.buckets - 1
        )

    def _add_new(self, keys: np.ndarray, copies: np.ndarray) -> None:
        """Insert keys that are not yet in the filter. On overflow, double the capacity and rehash."""
        while True:
            if np.count_nonzero(self.fingerprints) + len(keys) <= MAX_LOAD * len(
                self.fingerprints
            ):
                keys, copies = self._place(keys, copies)
            if not len(keys):
                return
            is_occupied = self.fingerprints != 0
            keys = np.vstack([self.keys[is_occupied], keys])
            copies = np.concatenate([self.copies[is_occupied], copies])
            self._allocate(2 * self.buckets)

    def _place(
        self, keys: np.ndarray, copies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Place keys, evicting entries to their alternate buckets as needed. Return any unplaced keys and counts."""
        fingerprints = _fingerprints(keys)
        buckets = self._home(keys)
        keys = keys.copy()
        copies = copies.copy()
        rng = np.random.default_rng(0)
        for _ in range(MAX_KICKS):
            if not len(keys):
                break
            target_buckets, key_indices = np.unique(buckets, return_index=True)
            is_free = self._by_bucket()[target_buckets] == 0
            slot_offsets = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(BUCKET_SLOTS, size=len(target_buckets)),
            )
            slots = target_buckets * BUCKET_SLOTS + slot_offsets
            for stored, pending in (
                (self.fingerprints, fingerprints),
                (self.keys, keys),
                (self.copies, copies),
            ):
                stored[slots], pending[key_indices] = (
                    pending[key_indices],
                    stored[slots],
                )
            is_pending = fingerprints != 0
            fingerprints = fingerprints[is_pending]
            keys = keys[is_pending]
            copies = copies[is_pending]
            buckets = self._other_bucket(buckets[is_pending], fingerprints)
        return keys, copies


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (keys[:, 1] % np.uint64(0xFFFF) + np.uint64(1)).astype(np.uint16)
