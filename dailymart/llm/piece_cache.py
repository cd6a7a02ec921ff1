"""A cache of encoded words that keeps the frequent ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable


class PieceCache:
    """Token ids of words, as the bytes of 32-bit integers, which join without a copy per id.

    Two generations of up to ``size`` words each bound its memory: when the younger is
    full it becomes the older one, and words that are met again come back.
    """

    def __init__(self, encode: Callable[[list[bytes]], Iterable[bytes]], size: int = 500_000) -> None:
        self.encode, self.size = encode, size
        self.young: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}

    def join(self, texts: list[list[bytes]], end: bytes = b"") -> list[bytes]:
        """The ids of each text's words, followed by ``end``."""
        if len(self.young) > self.size:
            self.old, self.young = self.young, {}
        missing = set().union(*texts).difference(self.young)
        again = self.old.keys() & missing
        self.young.update(zip(again, map(self.old.__getitem__, again)))
        new = list(missing - again)
        self.young.update(zip(new, self.encode(new)))
        return [b"".join(map(self.young.__getitem__, words)) + end for words in texts]
