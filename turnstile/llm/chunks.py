"""Token ids of long texts from the ids of their short chunks, each encoded once and remembered."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

#: Chunks after which a worker process forgets those not met since the last such time (about 200 bytes each).
REMEMBERED = 200_000
#: Characters of text handled at a time.
AT_A_TIME = 1_000_000
SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")


class ChunkIds(dict):
    """Ids (little-endian 32-bit) of chunks that begin with a space and hold no other.

    A byte-level vocabulary that attaches one leading space to a word never
    joins text across the place before a space that follows a non-space. So the
    ids of a text are those of its chunks, one after another. A chunk that ends
    in white space might join the next one: its value is None, and texts with
    such a chunk are cut at safe places only.
    """

    def __init__(self, encode: Callable[[Sequence[str]], Iterable[bytes]]):
        super().__init__()
        self.encode = encode
        self.older: dict[str, bytes | None] = {}

    def _learn(self, chunks: set[str]) -> None:
        new = chunks.difference(self)
        met_before = new & self.older.keys()
        self.update((c, self.older[c]) for c in met_before)
        new -= met_before
        loose = [c for c in new if c[-1:].isspace()]
        self.update(dict.fromkeys(loose))
        firm = [c for c in new if not c[-1:].isspace()]
        self.update(zip(firm, self.encode(firm)))

    def texts(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of every text, in order; none for a null or empty text."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size > AT_A_TIME:
                yield from self._group(group)
                group, size = [], 0
        yield from self._group(group)

    def _group(self, texts: list[str]) -> Iterator[bytes]:
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        # A text with the marker itself is left whole, as one chunk.
        parts = [[t] if "\0" in t else t.replace(" ", "\0 ").split("\0") for t in texts]
        self._learn(set().union(*parts))
        for text, chunks in zip(texts, parts):
            try:
                yield b"".join(map(self.__getitem__, chunks))
            except TypeError:
                yield b"".join(self.encode(SAFE_CUT.split(text)))
