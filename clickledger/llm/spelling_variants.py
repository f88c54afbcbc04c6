"""Spelling variants: words one edit apart, grouped under their most frequent form.

One inserted, deleted or replaced code point leaves two of a word's three parts as they are. Words
therefore meet in groups that share all but one part. A group is a dense tile: its words are the rows
of a padded code-point matrix, once from the front and once from the back. Comparing the columns of
all pairs gives the lengths of their common prefix and suffix, and a pair is one edit apart if both
together reach the longer length less one. Large groups are cut into blocks that are compared
pairwise, so a task holds two blocks at most, and only neighbours' counts leave it, never pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.sources.tables import save_table

PARTS = 3
# A tile takes whole groups up to about this many rows, a block this many rows of a larger group.
TILE_WORDS, BLOCK_WORDS = 128, 2_000
# Rows of small groups that one call handles.
POOL_WORDS = 20_000
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every run of Latin letters of each ``text``, with A to Z in lower case.

    Null and empty texts have none.
    """
    found = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("word"))


def _cut(length, part: int):
    """Where a part of a word of this length starts."""
    return length * part // PARTS


def _code_points(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words as rows of code points, from the front and from the back, padded with zeros."""
    front = words.astype(str)
    front = front.view(np.uint32).reshape(len(words), -1)
    if front.max() < 256:
        front = front.astype(np.uint8)
    at = lengths[:, None] - 1 - np.arange(front.shape[1])
    return front, np.where(at >= 0, np.take_along_axis(front, np.maximum(at, 0), 1), 0)


def _shared(rows: np.ndarray, alike: np.ndarray) -> np.ndarray:
    """How many leading columns each pair of rows shares, for the pairs marked in ``alike``."""
    alike, shared = alike.copy(), np.zeros(alike.shape, np.uint32 if rows.shape[1] > 255 else np.uint8)
    for column in rows.T:
        # Padding equals nothing.
        alike &= (column[:, None] == column) & (column != 0)
        if not alike.any():
            break
        shared += alike
    return shared


def _near_pairs(words: np.ndarray, group: np.ndarray, longer: np.ndarray, part: np.ndarray,
                candidates: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Rows of one tile whose words are one edit apart, every pair once."""
    lengths = np.array([len(w) for w in words])
    pairs = np.triu(group[:, None] == group, 1) & (np.maximum(lengths[:, None], lengths) == longer)
    if candidates is not None:
        pairs &= candidates
    front, back = _code_points(words, lengths)
    prefix, suffix = _shared(front, pairs), _shared(back, pairs)
    left, right = np.nonzero(pairs & (prefix.astype(np.int64) + suffix >= longer - 1))
    prefix, suffix, longer, part = prefix[left, right], suffix[left, right], longer[left], part[left]
    # A pair may share several groups: the first one counts it.
    first = np.full(len(left), PARTS)
    for i in reversed(range(PARTS)):
        first[(prefix >= _cut(longer, i)) & (suffix >= longer - _cut(longer, i + 1))] = i
    return left[first == part], right[first == part]


def _neighbours(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Near words found in one pool of groups: their number, and the most frequent one, per word."""
    _, first_block, second_block = key
    rows = rows[rows.duplicated("group", keep=False)].sort_values("group", kind="stable")
    words, counts = rows["word"].to_numpy(), rows["n"].to_numpy()
    group, longer, part, block = (rows[c].to_numpy() for c in ("group", "longer", "part", "block"))
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]][:len(rows)])
    own_start = np.repeat(starts, np.diff(np.r_[starts, len(rows)]))
    tiles = np.flatnonzero(np.r_[True, np.diff(own_start // TILE_WORDS) > 0][:len(rows)])
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for lo, hi in zip(tiles, np.r_[tiles[1:], len(rows)]):
        at = slice(lo, hi)
        across = None if first_block == second_block else block[at][:, None] != block[at]
        left, right = _near_pairs(words[at], group[at], longer[at], part[at], across)
        found.append((left + lo, right + lo))
    left, right = map(np.concatenate, zip(*found))
    pairs = pd.DataFrame({"word": words[np.r_[left, right]], "form": words[np.r_[right, left]],
                          "form_n": counts[np.r_[right, left]]})
    pairs["n_near"] = pairs.groupby("word")["form"].transform("size")
    return (pairs.sort_values(["form_n", "form"], ascending=[False, True]).drop_duplicates("word")
            [["word", "n_near", "form_n", "form"]])


def near_words(words: DataFrame) -> DataFrame:
    """For every word of ``words`` (word, n) with a near word: n_near, form_n and form.

    ``n_near`` counts the words one edit away; ``form`` is the most frequent of them, or the first in
    code-point order among equally frequent ones.
    """
    n, length = F.col("longer"), F.length("word")
    cuts = [F.floor(n * i / PARTS).cast("int") for i in range(PARTS + 1)]
    kept = F.array(*[F.xxhash64(n, F.lit(i), F.substring("word", F.lit(1), cuts[i]),
                                F.substring("word", length - (n - cuts[i + 1]) + 1, n - cuts[i + 1]))
                     for i in range(PARTS)])
    # A word meets words of its own length and shorter ones, and then longer ones.
    keyed = (words.select("word", "n", F.explode(F.array(length, length + 1)).alias("longer"))
             .select("*", F.posexplode(kept).alias("part", "group")))
    sizes = save_table(keyed.groupBy("group").agg(F.count("*").alias("size")).where("size > 1"), "word_groups")
    pools = 1 + (sizes.agg(F.sum("size")).first()[0] or 0) // POOL_WORDS
    large = sizes.where(F.col("size") > BLOCK_WORDS).select(
        "group", F.ceil(F.col("size") / BLOCK_WORDS).cast("int").alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    pool = F.when(F.col("blocks").isNull(), F.pmod("group", F.lit(pools))).otherwise(F.col("group"))
    return (keyed.join(large, "group", "left")
            .withColumn("block", F.pmod(F.hash("word"), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("pool", F.struct(F.col("blocks").isNotNull().alias("alone"), pool.alias("id")))
            .groupBy("pool", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
            .applyInPandas(_neighbours, "word string, n_near long, form_n long, form string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best"))
            .select("word", "n_near", (-F.col("best.n")).alias("form_n"), "best.form"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of ``forms`` (word, form) lead in the end.

    Every round doubles the steps taken. A form is at least twice as frequent as its word, so there are
    no circles and few rounds.
    """
    steps = save_table(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = save_table(steps.join(further, "root", "left")
                           .select("word", F.coalesce("next", "root").alias("root"),
                                   F.col("next").isNotNull().alias("moved")), "word_roots")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.drop("moved")


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """Group words under their most frequent spelling.

    ``words`` has a row per occurrence with the column ``word``, as :func:`text_words` gives it. Words with
    at least ``least_length`` code points and ``least_count`` occurrences count. Returns one row per word: ``word``, ``form`` (the most frequent word one
    edit away if it occurs at least twice as often, else null), ``root`` (where the forms lead in the end;
    the word itself if it has none), ``n`` (occurrences), ``n_near`` (words one edit away) and ``form_n``
    (occurrences of the form, or null).

    Null and short words are left out, repeated rows count again, and other columns are ignored. Without
    words the result is empty.
    """
    words = save_table(words.where(F.length("word") >= least_length).groupBy("word")
                       .agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "words")
    near = save_table(words.join(near_words(words), "word", "left"), "near_words")
    leads = F.col("form_n") >= 2 * F.col("n")
    roots = _roots(near.where(leads))
    return near.join(roots, "word", "left").select(
        "word", F.when(leads, F.col("form")).alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, F.col("form_n")).alias("form_n"))
