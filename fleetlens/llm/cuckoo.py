"""A cuckoo filter: an approximate set that can grow."""

from __future__ import annotations

import numpy as np

SLOTS = 4
KICKS = 500


class CuckooFilter:
    """16-bit fingerprints of hashed keys in buckets of four; each key may lie in two buckets.

    A key that was added is always found; another key is found by chance about once
    in 8,000 times.  When a table is full, a larger one is added, so no key is ever
    turned away.  Keys can't be removed, as others may have the same fingerprint.
    """

    def __init__(self, tables: list[bytes] | None = None):
        self.tables = [np.frombuffer(t, np.uint16).reshape(-1, SLOTS).copy() for t in tables or []]

    def dump(self) -> list[bytes]:
        return [t.tobytes() for t in self.tables]

    @staticmethod
    def _places(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = ((hashes >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        one = (hashes & np.uint64(buckets - 1)).astype(np.int64)
        return prints, one, one ^ CuckooFilter._turn(prints, buckets)

    @staticmethod
    def _turn(prints, buckets: int):
        """What leads from either bucket of a fingerprint to the other."""
        return np.asarray(prints).astype(np.int64) * 0x5BD1E995 & (buckets - 1)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the keys may be in the set."""
        found = np.zeros(len(hashes), bool)
        for table in self.tables:
            prints, one, two = self._places(hashes, len(table))
            found |= ((table[one] == prints[:, None]) | (table[two] == prints[:, None])).any(1)
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Add distinct keys that aren't in the set yet."""
        while len(hashes):
            held = sum(t.size for t in self.tables)
            if not self.tables or np.count_nonzero(self.tables[-1]) > 0.9 * self.tables[-1].size:
                wanted = max(len(hashes) * 1.3, held, 64) / SLOTS
                self.tables.append(np.zeros((1 << int(np.ceil(np.log2(wanted))), SLOTS), np.uint16))
            hashes = self._fill(self.tables[-1], hashes)
            if len(hashes):
                self.tables.append(np.zeros((2 * len(self.tables[-1]), SLOTS), np.uint16))

    def _fill(self, table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Put keys into one table; returns those left over once it is full."""
        rows, buckets = table.tolist(), len(table)
        prints, one, two = (x.tolist() for x in self._places(hashes, buckets))
        done = 0
        for mark, a, b in zip(prints, one, two, strict=True):
            moved = []
            for at in (a, b):
                if 0 in rows[at]:
                    rows[at][rows[at].index(0)] = mark
                    break
            else:
                at = b
                for kick in range(KICKS):
                    slot = (kick + mark) % SLOTS
                    moved.append((at, slot, rows[at][slot]))
                    rows[at][slot], mark = mark, rows[at][slot]
                    at ^= int(self._turn(mark, buckets))
                    if 0 in rows[at]:
                        rows[at][rows[at].index(0)] = mark
                        break
                else:
                    for at, slot, mark in reversed(moved):
                        rows[at][slot] = mark
                    break
            done += 1
        table[:] = rows
        return hashes[done:]
