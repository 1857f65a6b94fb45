"""A table of distinct words and their token ids, for tokenizers whose tokens stay inside words."""

from __future__ import annotations

from collections.abc import Callable

#: Words a worker remembers, which bounds its memory. Later ones are segmented anew for each set of texts.
TABLE_WORDS = 400_000


class WordTable:
    """Segments each distinct word once and joins the ids back by position.

    ``segment`` gives the ids of some words as packed bytes. A worker keeps
    its table from one task to the next. Frequent words enter it first; what a
    full table can't take costs repeated work and never changes a result.
    """

    def __init__(self, segment: Callable[[list[str]], list[bytes]]):
        self.segment = segment
        self.ids: dict[str, bytes] = {}

    def join(self, texts: list[list[str]]) -> list[bytes]:
        """Packed ids of each text, given as its words in order."""
        full = len(self.ids) > TABLE_WORDS
        new = list(set().union(*texts).difference(self.ids))
        self.ids.update(zip(new, self.segment(new), strict=True))
        joined = [b"".join(map(self.ids.__getitem__, words)) for words in texts]
        if full:
            for word in new:
                del self.ids[word]
        return joined


def cut_packed(packed: bytes, starts: list[int]) -> list[bytes]:
    """Cut packed 32-bit ids before each of the given id positions, the first of which is 0."""
    ends = [*starts[1:], len(packed) // 4]
    return [packed[4 * a:4 * b] for a, b in zip(starts, ends, strict=True)]
