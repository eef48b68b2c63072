"""A cuckoo filter (Fan et al., "Cuckoo Filter: Practically Better Than Bloom", CoNEXT 2014)."""

from array import array
from collections.abc import Collection

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500
_EMPTY_SLOT = 0


class CuckooFilter:
    """A membership filter storing each digest's 16-bit fingerprint in one of two 4-slot buckets.

    It has no false negatives and a false positive rate of about 1 in 8,000. Only the last ten
    bytes of a digest are used, leaving the leading bytes available for sharding.
    """

    def __init__(self, table: bytes = bytes(2 * _SLOTS_PER_BUCKET * 16)):
        self._table = array("H", table)
        self._mask = len(self._table) // _SLOTS_PER_BUCKET - 1

    def __bytes__(self) -> bytes:
        return self._table.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, *buckets = self._locate(digest)
        return any(fingerprint in self._slots(bucket) for bucket in buckets)

    def add(self, digest: bytes) -> bool:
        """Insert a digest, returning False on overflow.

        An overflow loses a fingerprint, so rebuild the filter with ``resized`` before further use.
        """
        fingerprint, primary_bucket, bucket = self._locate(digest)
        if self._replace(primary_bucket, _EMPTY_SLOT, fingerprint):
            return True
        for kick in range(_MAX_KICKS):
            if self._replace(bucket, _EMPTY_SLOT, fingerprint):
                return True
            slot = bucket * _SLOTS_PER_BUCKET + (fingerprint + kick) % _SLOTS_PER_BUCKET
            fingerprint, self._table[slot] = self._table[slot], fingerprint
            bucket = self._partner(bucket, fingerprint)
        return False

    def remove(self, digest: bytes) -> None:
        """Remove a digest, which must have been added previously."""
        fingerprint, *buckets = self._locate(digest)
        if not any(
            self._replace(bucket, fingerprint, _EMPTY_SLOT) for bucket in buckets
        ):
            raise KeyError(digest.hex())

    def resized(self, digests: Collection[bytes]) -> "CuckooFilter":
        """Build a larger filter from ``digests``, since fingerprints alone cannot be rehashed."""
        new_filter = CuckooFilter(bytes(2 * len(bytes(self))))
        return (
            new_filter
            if all(map(new_filter.add, digests))
            else new_filter.resized(digests)
        )

    def _locate(self, digest: bytes) -> tuple[int, int, int]:
        fingerprint = int.from_bytes(digest[-2:]) or 1
        bucket = int.from_bytes(digest[-10:-2]) & self._mask
        return fingerprint, bucket, self._partner(bucket, fingerprint)

    def _partner(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * 0x9E3779B1 >> 8)) & self._mask

    def _slots(self, bucket: int) -> array:
        return self._table[
            bucket * _SLOTS_PER_BUCKET : (bucket + 1) * _SLOTS_PER_BUCKET
        ]

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        slots = self._slots(bucket)
        if old in slots:
            self._table[bucket * _SLOTS_PER_BUCKET + slots.index(old)] = new
        return old in slots
