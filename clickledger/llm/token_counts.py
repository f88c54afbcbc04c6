"""Exact token counts of every prefix of a text, for a SentencePiece BPE model.

A prefix is encoded as some shorter prefix and one last token. A token can follow another one exactly
if the model encodes the two together as these two, and only one last token of a prefix can follow
the last token before it. One pass over a text therefore finds the last token and the count at every
character, and truncation and budget questions only look them up.

No piece of such a model has a space after another character, so merges never cross the start of
a run of spaces. The tables of words are therefore independent, and each worker keeps those of
distinct words.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

# A run of spaces with the word behind it. The model writes a space as U+2581 and adds one in front.
_SEGMENT = re.compile("▁+[^▁]*")
# Longer segments rarely repeat, and keeping them could fill the memory.
CACHED_SEGMENTS, CACHED_LENGTH = 300_000, 64
CACHED_STEPS = 500_000
# No model knows this character, so nothing merges with it.
_BARRIER = "\U0010ffff"


@dataclass
class PrefixCounts:
    """Token counts of all prefixes of one text: ``counts[i]`` is that of its first ``i`` characters."""

    counts: np.ndarray

    def at(self, length: int) -> int:
        """The tokens of the first ``length`` characters."""
        return int(self.counts[length])

    def cut(self, limit: int) -> int:
        """The length of the longest prefix of at most ``limit`` tokens."""
        if self.counts[-1] <= limit:
            return len(self.counts) - 1
        return int(np.flatnonzero(self.counts <= limit)[-1])


class _Cache(dict):
    """The results of a function by its argument; starts afresh when it holds ``CACHED_STEPS`` of them."""

    def __init__(self, function):
        super().__init__()
        self._function = function

    def __missing__(self, key):
        if len(self) >= CACHED_STEPS:
            self.clear()
        value = self[key] = self._function(key)
        return value


class PrefixCounter:
    """Counts tokens with the SentencePiece model at ``path``."""

    def __init__(self, path: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        self._size = size = model.vocab_size()
        self._pieces = [model.id_to_piece(i) for i in range(size)]
        self._ids = {piece: i for i, piece in enumerate(self._pieces)
                     if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        if any("▁" in piece.lstrip("▁") for piece in self._ids):
            raise ValueError("the model has pieces that span words")
        # For each start of a piece, the pieces it ends with and their lengths, longest first.
        self._endings = {"": ()}
        for start in {piece[:n] for piece in self._ids for n in range(1, len(piece) + 1)}:
            self._endings[start] = tuple((self._ids[start[i:]], len(start) - i)
                                         for i in range(len(start)) if start[i:] in self._ids)
        self._has_bytes = any(map(model.is_byte, range(size)))
        self._barrier = len(model.encode(_BARRIER))
        self._follows = _Cache(self._encoded_apart)
        self._tails = _Cache(self._tail)
        self._seen: dict[str, bytes] = {}

    def _encoded_apart(self, pair: int) -> bool:
        """Whether two pieces side by side are encoded as these two.

        ``pair`` is the first one times the vocabulary size plus the second; the first is -1 for none.
        """
        before, piece = divmod(pair, self._size)
        ids = [before, piece] if before >= 0 else [piece]
        return self.model.encode(_BARRIER + "".join(self._pieces[i] for i in ids))[self._barrier:] == ids

    def _tail(self, text: str) -> tuple[str, tuple[tuple[int, int], ...]]:
        """The longest end of ``text`` that a piece starts with, and the pieces that this ends with."""
        while text not in self._endings:
            text = text[1:]
        return text, self._endings[text]

    def _count(self, segment: str) -> bytes:
        """The tokens of every prefix of a segment but the empty one, as 32-bit numbers."""
        tails, follows, size = self._tails, self._follows, self._size
        # The last token of each prefix times the vocabulary size; negative for none or an unknown character.
        last, counts = [-size], [0]
        tail = ""
        for char in segment:
            tail, endings = tails[tail + char]
            for piece, length in endings:
                if follows[last[-length] + piece]:
                    counts.append(counts[-length] + 1)
                    last.append(piece * size)
                    break
            else:
                # Unknown characters are written as bytes, or a run of them as one token.
                new = len(char.encode()) if self._has_bytes else int(len(last) == 1 or last[-1] >= 0)
                last.append(-size)
                counts.append(counts[-1] + new)
        return array("i", counts[1:]).tobytes()

    def prefixes(self, text: str | None) -> PrefixCounts:
        """The table of one text; null counts as empty."""
        if not text:
            return PrefixCounts(np.zeros(1, np.int32))
        segments = _SEGMENT.findall("▁" + text.replace(" ", "▁"))
        seen = self._seen
        new = set(segments).difference(seen)
        if len(seen) + len(new) > CACHED_SEGMENTS:
            seen.clear()
            new = set(segments)
        for segment in new:
            seen[segment] = self._count(segment)
        counts = np.frombuffer(bytearray().join(map(seen.__getitem__, segments)), np.int32)
        for segment in new:
            if len(segment) > CACHED_LENGTH:
                del seen[segment]
        lengths = np.fromiter(map(len, segments), np.int64, len(segments))
        before = np.cumsum(counts[np.cumsum(lengths) - 1], dtype=np.int32)
        counts[lengths[0]:] += np.repeat(before[:-1], lengths[1:])
        counts[0] = 0  # the space in front alone is the empty prefix
        return PrefixCounts(counts)


@lru_cache(maxsize=2)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Tokens of every text of ``docs`` (``doc_id``, ``text``), without begin or end tokens.

    ``model_path`` is a SentencePiece BPE model that every executor can read. Returns one row per
    input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` (more than ``limit``
    tokens) and ``cut_chars`` (the characters that fit into the limit). A null text counts as empty.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_path)
        for batch in batches:
            tables = (counter.prefixes(text.as_py()) for text in batch.column(1))
            tokens, cuts = zip(*((int(t.counts[-1]), t.cut(limit)) for t in tables)) if len(batch) else ((), ())
            tokens = pa.array(tokens, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64()),
                 tokens, pc.greater(tokens, limit), pa.array(cuts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit", "cut_chars"])

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, cut_chars long")
