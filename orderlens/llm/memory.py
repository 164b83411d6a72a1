"""What a Python worker remembers between batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable

#: Bytes that an entry takes beside its key's and value's own characters.
ENTRY_BYTES = 220


class Remembered:
    """Values by key, made when first asked for, within a bound of bytes.

    Two generations share the room. Keys that are asked for move to the younger one; when it is
    full it becomes the older, and what the older still held goes. So common words stay, and
    words not seen for long are the ones to leave.
    """

    def __init__(self, make: Callable[[list], Iterable[bytes]], most_bytes: int):
        self.make = make
        self.room = most_bytes // 2
        self.younger: dict[Hashable, bytes] = {}
        self.older: dict[Hashable, bytes] = {}
        self.size = 0

    def having(self, keys: set) -> dict[Hashable, bytes]:
        """Values of all ``keys``, perhaps among others."""
        if self.size > self.room:
            self.older, self.younger, self.size = self.younger, {}, 0
        absent = keys - self.younger.keys()
        again = absent & self.older.keys()
        found = [(key, self.older.pop(key)) for key in again]
        new = list(absent - again)
        found += zip(new, self.make(new), strict=True)
        self.younger.update(found)
        self.size += sum(len(key) + len(value) + ENTRY_BYTES for key, value in found)
        return self.younger
