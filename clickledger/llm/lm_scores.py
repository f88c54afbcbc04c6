"""Score documents with a stupid-backoff bigram model of the whole corpus.

A word is scored by how often it follows the word before it: c(a b) / c(a). A pair that never
occurs backs off to 0.4 times the word's own share of all words. Each document is scored by the
counts of all other documents, so its own words don't vouch for themselves.

The count tables are partitioned by n-gram hash. Documents travel in blocks: a block asks for each of
its distinct n-grams once, with its own count, and the partition answers with the corpus count. A
frequent n-gram is thus one row per block rather than one per occurrence, and no task sees all of
them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm.shingles import hash_words, mix, words
from clickledger.sources.tables import save_table

BACKOFF = 0.4
# Words of a block (a longer text is a block of its own) and, about, of a partition of the counts.
BLOCK_WORDS, PARTITION_WORDS = 700_000, 1_000_000
# The count that a word gets which no other document has.
UNSEEN = 0.5

BLOCKS = "block long, n_words long, doc_ids array<long>, ends array<long>, vocabulary binary, words binary"


def _pack(values: np.ndarray) -> bytes:
    """Compress numbers byte by byte: first all lowest bytes, then the next ones, and so on."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as word numbers into a vocabulary of word hashes, the most frequent ones first."""
    def block(doc_ids: list[int | None], texts: list[np.ndarray]) -> pa.RecordBatch:
        vocabulary, numbers, counts = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order), dtype=np.uint32)
        ends = np.cumsum([len(t) for t in texts])
        return pa.RecordBatch.from_pylist([{
            "block": uuid.uuid4().int >> 65, "n_words": int(ends[-1]), "doc_ids": doc_ids, "ends": ends.tolist(),
            "vocabulary": vocabulary[order].tobytes(), "words": _pack(rank[numbers])}],
            pa.schema([("block", pa.int64()), ("n_words", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                       ("ends", pa.list_(pa.int64())), ("vocabulary", pa.binary()), ("words", pa.binary())]))

    doc_ids: list[int | None] = []
    texts: list[np.ndarray] = []
    waiting = 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            doc_ids.append(doc_id.as_py())
            texts.append(hash_words(words(text.as_py())))
            waiting += len(texts[-1])
            if waiting >= BLOCK_WORDS:
                yield block(doc_ids, texts)
                doc_ids, texts, waiting = [], [], 0
    if texts:
        yield block(doc_ids, texts)


class _Block:
    """The distinct n-grams of a block, and where each word and pair of its texts is among them."""

    def __init__(self, row: dict):
        vocabulary, self.words = np.frombuffer(row["vocabulary"], np.uint64), _unpack(row["words"], np.uint32)
        ends = np.array(row["ends"])
        self.doc_ids = row["doc_ids"]
        self.text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        # A pair starts at every word but the last one of a text.
        self.starts = np.flatnonzero(self.text[:-1] == self.text[1:])
        first, second = self.words[self.starts].astype(np.int64), self.words[self.starts + 1]
        pairs, self.pairs, counts = np.unique(
            first * len(vocabulary) + second, return_inverse=True, return_counts=True)
        first, second = np.divmod(pairs, max(1, len(vocabulary)))
        keys = np.concatenate([mix(vocabulary), mix(mix(vocabulary[first]) * np.uint64(3) + vocabulary[second])])
        self.n_words = len(vocabulary)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.counts = np.concatenate([np.bincount(self.words, minlength=len(vocabulary)), counts])[self.order]

    def partitions(self, parts: int) -> np.ndarray:
        """The hash partition of every n-gram; it rises with the sorted hash."""
        return ((self.keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)

    def scores(self, totals: np.ndarray, corpus_words: int) -> np.ndarray:
        """The summed log score of every text, from the corpus counts of the sorted n-grams."""
        counts = np.empty(len(totals), np.int64)
        counts[self.order] = totals
        of_word = counts[:self.n_words][self.words] - self._own(self.text, self.words)
        of_pair = counts[self.n_words:][self.pairs] - self._own(self.text[self.starts], self.pairs)
        others = np.maximum(corpus_words - np.bincount(self.text, minlength=len(self.doc_ids)), 1)
        score = np.maximum(of_word, UNSEEN) / others[self.text]
        score[self.starts + 1] = np.where(
            of_pair > 0, of_pair / np.maximum(of_word[self.starts], 1), BACKOFF * score[self.starts + 1])
        return np.bincount(self.text, np.log(score), len(self.doc_ids))

    @staticmethod
    def _own(text: np.ndarray, gram: np.ndarray) -> np.ndarray:
        """How often each n-gram occurs in its own text."""
        if not len(gram):
            return np.zeros(0, np.int64)
        _, which, counts = np.unique(text * (int(gram.max()) + 1) + gram, return_inverse=True, return_counts=True)
        return counts[which]


def _ask(parts: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(row)
                part = block.partitions(parts)
                cuts = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
                spans = list(zip(cuts[:-1], cuts[1:]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[cuts[:-1]]), pa.array([row["block"]] * len(spans), pa.int64()),
                     pa.array([_pack(np.diff(block.keys[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
                     pa.array([_pack(block.counts[a:b].astype(np.uint32)) for a, b in spans], pa.binary())],
                    ["part", "block", "keys", "counts"])
    return ask


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """The corpus count of every n-gram that a block asked for, in the order asked."""
    keys = [_unpack(k, np.uint64).cumsum(dtype=np.uint64) for k in rows["keys"]]
    counts = np.concatenate([_unpack(c, np.uint32) for c in rows["counts"]])
    _, which = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(which, counts).astype(np.int64)[which]
    parts = np.split(totals, np.cumsum([len(k) for k in keys])[:-1])
    return pd.DataFrame({"block": rows["block"], "part": rows["part"], "totals": [_pack(t) for t in parts]})


def _score(corpus_words: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(row)
                answers = sorted(row["answers"] or [], key=lambda x: x["part"])
                totals = np.concatenate([np.zeros(0, np.int64), *(_unpack(x["totals"], np.int64) for x in answers)])
                n_words = np.bincount(block.text, minlength=len(block.doc_ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block.doc_ids, pa.int64()), pa.array(n_words),
                     pa.array(block.scores(totals, corpus_words))], ["doc_id", "n_words", "log_score"])
    return score


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``) by the n-gram counts of all others.

    Returns one row per input row: ``doc_id``, ``n_words``, ``log_score`` (sum of the natural logs of
    its words' scores) and ``mean_log_score`` (per word; null without words). The first word of a
    text is scored by its share of all words. Null, empty and blank texts score 0 in sum. Copies of a
    text count as other documents. An empty table gives an empty result.
    """
    blocks = save_table(docs.select("doc_id", "text").mapInArrow(_to_blocks, BLOCKS), "word_blocks")
    corpus_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    parts = 1 + corpus_words // PARTITION_WORDS
    answers = (blocks.mapInArrow(_ask(parts), "part long, block long, keys binary, counts binary")
               .groupBy("part").applyInPandas(_answer, "block long, part long, totals binary")
               .groupBy("block").agg(F.collect_list(F.struct("part", "totals")).alias("answers")))
    return (blocks.join(answers, "block", "left")
            .mapInArrow(_score(corpus_words), "doc_id long, n_words long, log_score double")
            .withColumn("mean_log_score", F.try_divide("log_score", "n_words")))
