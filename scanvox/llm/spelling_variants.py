"""Grouping spelling variants of words: typing errors point at the frequent word they stand for.

Two words are near when one letter is inserted, deleted or replaced.  Near
words agree before and after that place, so words are grouped by what lies
outside a segment of places; segments of crowded groups are halved until
their groups are small.  A group is searched with a bit-sliced position
index: for every place and letter a set of words, one bit per word.  Walking
along a word, a few operations on whole sets follow all words that agree so
far and all that agree but for one letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanvox.llm.tables import if_small
from scanvox.sinks.workspace import Workspace
from scanvox.sources.tables import read_table

#: Letters of a word: Latin letters up to y with diaeresis.
WORD = "[A-Za-z\\u00C0-\\u00FF]+"
#: Fewest letters and occurrences of a word, and how many times as frequent its form must be.
LEAST_LENGTH, LEAST_COUNT, RATIO = 7, 2, 10

#: Words that are compared at once.
GROUP = 2048
#: Letters of the words of one index; longer words get an index of their own.
INDEX_LETTERS = 1 << 20


def word_counts(df: DataFrame, text: str, least_length: int, least_count: int) -> DataFrame:
    """``(word, n)``: the long and repeated words of all texts, A-Z as a-z."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = df.select(F.explode(F.regexp_extract_all(F.col(text).cast("string"), F.lit(WORD), F.lit(0))).alias("run"))
    counts = runs.where(F.length("run") >= least_length).groupBy("run").agg(F.count("*").alias("n"))
    words = counts.groupBy(F.translate("run", upper, upper.lower()).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= least_count)


def keyed(rows: DataFrame) -> DataFrame:
    """Add ``key``, equal for words that agree outside their segment.

    A segment ``low`` to ``high`` lies in the shorter word of a pair, which has ``size`` letters.
    """
    before = F.substring(F.col("word"), F.lit(1), F.col("low"))
    after = F.right("word", F.col("size") - F.col("high"))
    return rows.withColumn("key", F.xxhash64("size", "low", "high", before, after))


def halves(low: Column, high: Column) -> Column:
    middle = F.floor((low + high) / 2).cast("int")
    part = lambda a, b: F.struct(a.alias("low"), b.alias("high"))
    return F.inline(F.array(part(low, middle), part(middle, high)))


def segments(space: Workspace, words: DataFrame, least_length: int) -> tuple[DataFrame, int]:
    """Rows ``(word, n, size, low, high, key)`` in which each pair of near words shares a key, and their number.

    Only crowded keys are cut further.  A segment of one place is never cut;
    its words differ in two letters at most, so the alphabet bounds their number.
    """
    sizes = F.filter(F.array(F.length("word"), F.length("word") - 1), lambda size: size >= least_length)
    sized = words.select("word", "n", F.explode(sizes).alias("size"))
    rows = space.keep(keyed(sized.select("*", halves(F.lit(0), F.col("size")))))
    done, total = [], 0
    while True:
        crowded = space.keep(rows.groupBy("key").agg(F.count("*").alias("words"), F.first(F.col("high") - F.col("low")).alias("width"))
                             .where(f"words > {GROUP} and width > 1").select("key"))
        n = crowded.count()
        total += rows.count()
        if not n:
            return reduce(DataFrame.union, [*done, rows]), total
        done.append(rows.join(if_small(crowded, n), "key", "left_anti").select(*rows.columns))
        cut = rows.join(if_small(crowded, n), "key", "left_semi")
        rows = space.keep(keyed(cut.select("word", "n", "size", halves(F.col("low"), F.col("high")))))


class PositionIndex:
    """For every place and letter, the set of words that have it there, as bits."""

    def __init__(self, letters: np.ndarray, lengths: np.ndarray):
        word = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.codes, row = np.unique(self.code(place, letters), return_inverse=True)
        self.sets = np.concatenate([bit_sets(row, word, len(self.codes), len(lengths)), bit_sets(word[:0], word[:0], 1, len(lengths))])

    @staticmethod
    def code(place: np.ndarray, letters: np.ndarray) -> np.ndarray:
        return (np.asarray(place, np.int64) << 21) + letters

    def rows(self, letters: np.ndarray, shift: int) -> np.ndarray:
        """Row of ``sets`` for each letter of some words, ``shift`` places further on; the last, empty one if no word has it there."""
        code = self.code(np.arange(letters.shape[1]) + shift, letters)
        row = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where(self.codes[row] == code, row, len(self.codes))

    def near(self, letters: np.ndarray, start: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words of the sets ``start`` that differ from each word first at a place from ``low`` up to ``high``, and there by one letter.

        Returns those with a letter replaced, one more and one less.  Only
        words of the same length, one more and one less are right in them.
        """
        here, after, before = (self.rows(letters, shift) for shift in (0, 1, -1))
        same, replaced, more, less = start, *np.zeros((3, *start.shape), np.uint64)
        for k in range(letters.shape[1]):
            agree = self.sets[here[:, k]]
            first = np.where(((low <= k) & (k < high))[:, None], same & ~agree, np.uint64(0))
            replaced = replaced & agree | first
            more = (more | first) & self.sets[after[:, k]]
            less = less & self.sets[before[:, k]] | first
            same = same & agree
        end = letters.shape[1]
        return replaced, more | np.where(((low <= end) & (end < high))[:, None], same, np.uint64(0)), less


def bit_sets(row: np.ndarray, member: np.ndarray, rows: int, members: int) -> np.ndarray:
    """Sets of numbers below ``members`` as bits, a row per set."""
    sets = np.zeros((rows, members + 63 >> 6), np.uint64)
    np.bitwise_or.at(sets, (row, member >> 6), np.uint64(1) << (member & 63).astype(np.uint64))
    return sets


def index_parts(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Cut words into parts of similar length with ``INDEX_LETTERS`` letters at most, or one word."""
    scale = np.maximum(np.log2(np.maximum(lengths, 1)).astype(int), 6)
    for k in np.unique(scale):
        own = np.flatnonzero(scale == k)
        part = np.cumsum(lengths[own]) // INDEX_LETTERS
        yield from np.split(own, np.flatnonzero(np.diff(part)) + 1)


def near_words(table: pa.Table) -> pa.Table:
    """``(word, near, n, form)`` of a group: how many words are near each word, and the most frequent of them."""
    table = table.sort_by([("n", "descending"), ("word", "ascending")])
    words = table.column("word").to_pylist()
    n, size, low, high = (table.column(c).to_numpy() for c in ("n", "size", "low", "high"))
    high = np.where(high == size, size + 1, high)
    _, group = np.unique(table.column("key").to_numpy(), return_inverse=True)
    lengths = np.array([len(w) for w in words])
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    first = np.cumsum(lengths) - lengths
    found = []
    for part in index_parts(lengths):
        own = np.concatenate([letters[first[k]:first[k] + lengths[k]] for k in part])
        index = PositionIndex(own, lengths[part])
        groups = bit_sets(group[part], np.arange(len(part)), group.max() + 1, len(part))
        _, row = np.unique(lengths[part], return_inverse=True)
        by_length = dict(zip(lengths[part], bit_sets(row, np.arange(len(part)), row.max() + 1, len(part))[row], strict=True))
        none = np.zeros(index.sets.shape[1], np.uint64)
        for length in np.unique(lengths):
            if not {length - 1, length, length + 1} & by_length.keys():
                continue
            asked = np.flatnonzero(lengths == length)
            replaced, more, less = index.near(letters[first[asked][:, None] + np.arange(length)], groups[group[asked]], low[asked], high[asked])
            shorter = (size[asked] == length)[:, None]
            hits = np.where(shorter, replaced & by_length.get(length, none) | more & by_length.get(length + 1, none),
                            less & by_length.get(length - 1, none))
            some = np.flatnonzero(hits.any(axis=1))
            hits = hits[some]
            block = (hits != 0).argmax(axis=1)
            bits = hits[np.arange(len(some)), block]
            best = part[block * 64 + np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1))]
            found.append((asked[some], np.bitwise_count(hits).sum(axis=1, dtype=np.int64), best))
    asked, near, best = (np.concatenate([f[k] for f in found]) for k in range(3))
    word = table.column("word").combine_chunks()
    return pa.table({"word": word.take(pa.array(asked)), "near": near, "n": n[best], "form": word.take(pa.array(best))})


def follow(space: Workspace, forms: DataFrame) -> DataFrame:
    """``(word, root)``: the last word reached from each word over ``(word, form)``; every pass doubles the steps taken."""
    roots = space.keep(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = space.keep(roots.select("word", "root").join(further, "root", "left")
                           .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")


def spelling_variants(df: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                      ratio: int = RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of a text column.

    Words are runs of Latin letters with A-Z as a-z, of ``least_length``
    letters at least, that occur ``least_count`` times (``n``) in all texts.
    ``n_near`` counts the words that differ by one letter inserted, deleted or
    replaced.  The most frequent of them, the first by code point among equals,
    is a word's ``form`` if it occurs ``ratio`` times as often; it is null
    otherwise.  ``root`` is the last word that the forms lead to.  Null and
    empty texts have no words; repeated rows count each time.
    """
    space = Workspace(df, "spelling")
    words = space.keep(word_counts(df, text, least_length, least_count))
    rows, total = segments(space, words, least_length)
    buckets = max(1, -(-total // GROUP))
    near = (rows.groupBy(F.pmod("key", F.lit(buckets)).alias("bucket"))
            .applyInArrow(near_words, "word string, near long, n long, form string")
            .groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), F.col("form").alias("form"))).alias("best")))
    best = -F.col("best.n")
    good = best >= ratio * F.col("n")
    named = space.keep(words.join(near, "word", "left").select(
        "word", F.when(good, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(good, best).alias("form_n")))
    roots = follow(space, named.where("form is not null"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def variants_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants of the words of the ``documents`` table."""
    return spelling_variants(read_table(spark, folder, "documents"))
