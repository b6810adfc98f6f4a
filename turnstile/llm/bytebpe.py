"""Byte-pair encoding by dynamic programming over prefixes, and its inverse."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.chunks import ChunkIds

#: Rows handled at a time, so that a worker never holds a large batch in several forms.
ROWS = 256
#: Cuts a text into the pieces that are encoded separately.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
NEVER = float("inf")
#: Bytes at the end of a string whose table entries may be found by recursion.
DEEPEST = 200
#: Pairs of tokens, and prefixes of short strings, remembered by one worker process (150 to 200 bytes each).
PAIRS = 400_000
PREFIXES = 200_000
#: Bytes of a string whose prefixes are remembered for other strings too.
SHORT = 64


class Vocabulary:
    """Tokens with their merge ranks, and which two tokens may stand side by side.

    Encoding keeps two neighbours apart only if no merge across their border
    would have come first. To tell, each token is taken apart the way it was
    merged: the parts that once lay at the border each lasted until the rank of
    the merge that took them in.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks), default=0)
        self._halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self._borders: dict[tuple[bytes, int], list[tuple[bytes, float]]] = {}
        self._last: dict[bytes, bytes] = {}
        self.usable = {token for token in ranks if self.made(token)}

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes ``token``; None for a byte or a token that no merge makes."""
        if token not in self._halves:
            rank = self.ranks[token]
            splits = ((token[:k], token[k:]) for k in range(1, len(token)))
            self._halves[token] = next(
                (s for s in splits if all(self.ranks.get(t, NEVER) < rank and self.made(t) for t in s) and not self._crossed(*s, rank)),
                None,
            )
        return self._halves[token]

    def made(self, token: bytes) -> bool:
        return len(token) == 1 or self.halves(token) is not None

    def _border(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """Parts at the left (0) or right (1) end of ``token``, with the rank at which each was taken in."""
        found = self._borders.get((token, side))
        if found is None:
            found, part = [(token, NEVER)], token
            while (parts := self.halves(part)) is not None:
                found.append((parts[side], self.ranks[part]))
                part = parts[side]
            self._borders[token, side] = found
        return found

    def _crossed(self, left: bytes, right: bytes, limit: float) -> bool:
        ranks, right_border = self.ranks, self._border(right, 0)
        for a, a_until in self._border(left, 1):
            for b, b_until in right_border:
                rank = ranks.get(a + b)
                # Of equal merges the leftmost comes first.
                if rank is not None and rank < limit and rank < a_until and rank <= b_until:
                    return True
        return False

    def neighbours(self, left: bytes, right: bytes) -> bool:
        """Whether ``right`` may follow ``left`` in an encoding."""
        found = self.pairs.get((left, right))
        if found is None:
            if len(self.pairs) > PAIRS:
                self.pairs.clear()
            found = self.pairs[left, right] = not self._crossed(left, right, NEVER)
        return found

    def _last_token(self, data: bytes) -> bytes:
        usable, pairs, last = self.usable, self.pairs, self._last
        for start in range(len(data)):
            token = data[start:]
            if token in usable:
                if start:
                    head = data[:start]
                    before = last.get(head) or self._last_token(head)
                    fits = pairs.get((before, token))
                    if not (self.neighbours(before, token) if fits is None else fits):
                        continue
                last[data] = token
                return token
        raise ValueError("the vocabulary lacks a byte of the text")

    def tokens(self, data: bytes) -> list[bytes]:
        """The encoding of a string.

        Short strings, mostly words, share one table of their prefixes' last
        tokens: a word that begins like an earlier one is encoded from there.
        """
        if len(data) > SHORT:
            return Encoded(self, data).tokens()
        if len(self._last) > PREFIXES:
            self._last.clear()
        found, last = [], self._last
        while data:
            found.append(last.get(data) or self._last_token(data))
            data = data[: -len(found[-1])]
        return found[::-1]


class Encoded:
    """A byte string with the last token of the encoding of each of its prefixes.

    A prefix has exactly one encoding, so its last token, and the last token of
    what stands before that, and so on, spell it out. An entry is found when it
    is first asked for. Appending extends the table; an edit recomputes it only
    until it agrees with the old one again.
    """

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data = vocabulary, data
        self.last: list[bytes | None] = [b"", *[None] * len(data)]

    def _last(self, end: int) -> bytes:
        """Find the last token of the prefix of ``end`` bytes."""
        data, last, known = self.data, self.last, self.vocabulary
        usable, pairs = known.usable, known.pairs
        for start in range(end - known.longest if end > known.longest else 0, end):
            token = data[start:end]
            if token in usable:
                if start:
                    before = last[start] or self._last(start)
                    fits = pairs.get((before, token))
                    if not (known.neighbours(before, token) if fits is None else fits):
                        continue
                last[end] = token
                return token
        raise ValueError("the vocabulary lacks a byte of the text")

    def _fill(self, end: int) -> None:
        """Find the entries before ``end``, from the left, which keeps the recursion shallow."""
        for at in range(1, end):
            if self.last[at] is None:
                self._last(at)

    def append(self, more: bytes) -> None:
        self.data += more
        self.last += [None] * len(more)

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of the bytes from ``start`` to ``end``."""
        self._fill(len(self.last))
        old, shift, agreed = self.last, start + len(new) - end, 0
        self.data = self.data[:start] + new + self.data[end:]
        self.last = old[: start + 1] + [None] * (len(self.data) - start)
        for at in range(start + 1, len(self.last)):
            if at > start + len(new) and agreed >= self.vocabulary.longest:
                self.last[at:] = old[at - shift :]
                return
            same = at > start + len(new) and self._last(at) == old[at - shift]
            agreed = agreed + 1 if same else 0

    def tokens(self) -> list[bytes]:
        found, last, end = [], self.last, len(self.data)
        if end > DEEPEST:
            self._fill(end - DEEPEST)
        while end:
            found.append(last[end] or self._last(end))
            end -= len(found[-1])
        return found[::-1]

    def ids(self) -> list[int]:
        """Token ids; a whole string that is itself a token has that id, whether or not merges make it."""
        whole = self.vocabulary.ranks.get(self.data)
        return [whole] if whole is not None else [self.vocabulary.ranks[t] for t in self.tokens()]


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=1)
def _chunk_ids(content: bytes) -> ChunkIds:
    vocabulary = Vocabulary(read_ranks(content))

    def encode(chunks: Sequence[str]) -> Iterator[bytes]:
        ranks = vocabulary.ranks
        for chunk in chunks:
            ids = []
            for piece in map(str.encode, PIECES.findall(chunk)):
                whole = ranks.get(piece)
                if whole is None:
                    ids += map(ranks.__getitem__, vocabulary.tokens(piece))
                else:
                    ids.append(whole)
            yield array("i", ids).tobytes()

    return ChunkIds(encode)


def _shared(spark: SparkSession, ranks_file: str):
    with open(ranks_file, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def _parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield from (batch.slice(at, ROWS) for at in range(0, len(batch), ROWS))


def encode(spark: SparkSession, text: Column, ranks_file: str) -> Column:
    """Token ids (array<int>) of each whole text; an empty array for a null or empty text.

    ``ranks_file`` is read here once and sent to the workers.
    """
    content = _shared(spark, ranks_file)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _chunk_ids(content.value)
        for texts in _parts(batches):
            rows = list(encoder.texts(texts.to_pylist()))
            ends = np.cumsum([0, *(len(r) // 4 for r in rows)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), "<i4")))

    return ids(text)


def decode(spark: SparkSession, ids: Column, ranks_file: str) -> Column:
    """The bytes that the token ids spell; null ids give null."""
    content = _shared(spark, ranks_file)

    @F.arrow_udf("binary")
    def data(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = read_ranks(content.value)
        table = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            table[rank] = token
        tokens = pa.array(table, pa.binary())
        for rows in _parts(batches):
            cuts = rows.offsets.to_numpy()
            # Taken one after another, the tokens' bytes are the texts' bytes.
            spelled = tokens.take(rows.values[cuts[0] : cuts[-1]])
            if spelled.null_count:
                raise ValueError("an id is not in the vocabulary")
            _, ends, content_bytes = spelled.buffers()
            places = np.frombuffer(ends, np.int32, len(spelled) + 1, spelled.offset * 4)[cuts - cuts[0]]
            texts = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(places), content_bytes])
            yield pc.if_else(rows.is_null(), None, texts)

    return data(ids)
