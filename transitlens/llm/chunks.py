"""Tokenises texts by space-separated chunks, each distinct chunk once per worker.

Subword tokenizers split a text into words before they merge, and a space
starts a word unless white space stands on both sides of it.  Cut there, a text
has the same tokens as its chunks one after the other.  Most words of a corpus
repeat, so remembering chunks saves most of the work.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

# Unicode white space, as the tokenizers' patterns understand \s
WHITE = "\t-\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
RUN = re.compile(f" [{WHITE}]")
SAFE = re.compile(f"(?<![{WHITE}]) | (?=[^{WHITE}])")


def cut(text: str) -> list[str]:
    """Chunks of a text; each but the first follows a space that belongs to it."""
    return SAFE.split(text) if RUN.search(text) else text.split(" ")


class ChunkCache:
    """Values of chunks by ``encode``, which maps a list of strings to a list of values.

    At most ``entries`` short chunks are remembered; when they are full, the
    memory starts anew.  That changes the time a text takes, never its result.
    """

    LONGEST = 48

    def __init__(self, encode: Callable[[list[str]], list], entries: int = 600_000):
        self.encode, self.entries = encode, entries
        self.first: dict[str, object] = {}
        self.later: dict[str, object] = {}

    def values(self, texts: Iterable[str]) -> list[list]:
        """Per text, the values of its chunks in order."""
        parts = [cut(text) for text in texts]
        if len(self.later) + len(self.first) > self.entries:
            self.first, self.later = {}, {}
        first, later = self.first, self.later
        new_first = {p[0] for p in parts} - first.keys()
        new_later = set().union(*(p[1:] for p in parts)) - later.keys()
        first.update(zip(new_first, self.encode(list(new_first)), strict=True))
        later.update(zip(new_later, self.encode([" " + x for x in new_later]), strict=True))
        out = [[first[p[0]], *map(later.__getitem__, p[1:])] for p in parts]
        for known, new in ((first, new_first), (later, new_later)):
            for chunk in new:
                if len(chunk) > self.LONGEST:
                    del known[chunk]
        return out
