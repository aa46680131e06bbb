"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to ``ORDER`` bytes long with
frozen counts.  A byte costs the negative logarithm of its probability in the
longest context that has seen it; each context that has not adds the cost of
its escape.  The language with the shortest code for the whole text wins.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanvox.llm.batches import map_text, text_slices
from scanvox.llm.lookup import HashIndex
from scanvox.llm.words import text_bytes
from scanvox.sinks.workspace import Workspace
from scanvox.sources.tables import read_table

ORDER = 4
UNKNOWN = "und"

#: Bytes of text per language that the trees are built from.
SAMPLE_BYTES = 1_500_000
#: How many times the sample is looked through, so that uneven text lengths still fill it.
SPARE = 16


def folded_bytes() -> np.ndarray:
    """Symbol of each byte: A-Z count as a-z, other ASCII as a blank."""
    table = np.arange(256, dtype=np.uint64)
    table[65:91] = table[97:123]
    table[[b for b in range(128) if not chr(b).isalpha()]] = 32
    return table


def byte_grams(texts: pa.Array, fold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte packed behind the ``ORDER`` bytes before it in its text, and the row offsets."""
    data, offsets = text_bytes(texts)
    symbols = fold[data]
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    packed = symbols.copy()
    for back in range(1, ORDER + 1):
        before = np.concatenate([np.zeros(back, np.uint64), symbols[:-back]])[:len(symbols)]
        packed |= np.where(place >= back, before, np.uint64(0)) << np.uint64(8 * back)
    return packed, offsets


class Level(NamedTuple):
    """Costs of one context length: of grams, and of escapes from contexts, per language."""

    grams: HashIndex
    cost: np.ndarray
    contexts: HashIndex
    escape: np.ndarray


class LanguageTrees:
    """Frozen context trees of all languages, as one table of costs per context length."""

    def __init__(self, languages: list[str], grams: np.ndarray, counts: np.ndarray):
        """``counts`` has a row per packed gram and a column per language."""
        self.languages = languages
        self.levels: list[Level] = []
        below, below_index = np.full((1, len(languages)), np.log(256.0)), None
        for length in range(ORDER + 1):
            keys, group = np.unique(grams & np.uint64((1 << 8 * (length + 1)) - 1), return_inverse=True)
            seen = np.zeros((len(keys), len(languages)))
            np.add.at(seen, group, counts)
            contexts, of = np.unique(keys >> np.uint64(8), return_inverse=True)
            total, kinds = np.zeros((len(contexts), len(languages))), np.zeros((len(contexts), len(languages)))
            np.add.at(total, of, seen)
            np.add.at(kinds, of, seen > 0)
            both = np.maximum(total + kinds, 1)
            escape = np.where(kinds > 0, -np.log(np.maximum(kinds, 1) / both), 0.0)
            shorter = below[below_index.find(keys & np.uint64((1 << 8 * length) - 1))] if length else below
            cost = np.where(seen > 0, -np.log(np.maximum(seen, 1) / both[of]), escape[of] + shorter)
            below, below_index = cost, HashIndex(keys)
            self.levels.append(Level(below_index, cost.astype(np.float32), HashIndex(contexts), escape.astype(np.float32)))

    def costs(self, grams: np.ndarray, length: int = ORDER) -> np.ndarray:
        """Code length of each byte in each language, in nats."""
        if length < 0:
            return np.full((len(grams), len(self.languages)), np.log(256.0), np.float32)
        level = self.levels[length]
        row = level.grams.find(grams)
        cost = level.cost[row]
        new = np.flatnonzero(row < 0)
        if len(new):
            context = level.contexts.find(grams[new] >> np.uint64(8))
            escape = np.where(context[:, None] >= 0, level.escape[context], np.float32(0))
            cost[new] = escape + self.costs(grams[new] & np.uint64((1 << 8 * length) - 1), length - 1)
        return cost


def by_language(values: dict[str, int]) -> Column:
    """The value of each row's language."""
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col("lang")]


def last_places(rows: DataFrame, sample_bytes: int) -> dict[str, int]:
    """Per language, the last ``place`` up to which its distinct texts fit in ``sample_bytes``, or its first."""
    texts = Workspace(rows, "languages").keep(
        rows.groupBy("lang", "place").agg(F.first(F.octet_length("text")).cast("long").alias("size")))
    found = texts.groupBy("lang").agg(F.sum("size").alias("size"), F.min("place").alias("first")).collect()
    if not found:
        return {}
    # Only texts that can be reached are put in order: those before the place where SPARE times the bytes are expected.
    reach = {r.lang: max(r.first, min(2**63 - 1, int(2**64 * min(1.0, SPARE * sample_bytes / r.size)) - 2**63)) for r in found}
    so_far = F.sum("size").over(Window.partitionBy("lang").orderBy("place"))
    fits = (texts.where(F.col("place") <= by_language(reach)).withColumn("so_far", so_far)
            .where(F.col("so_far") <= sample_bytes).groupBy("lang").agg(F.max("place").alias("last")).collect())
    return {r.lang: r.first for r in found} | {r.lang: r.last for r in fits}


def learn_languages(df: DataFrame, text: str = "text", lang: str = "lang",
                    sample_bytes: int = SAMPLE_BYTES) -> LanguageTrees:
    """Build the context trees from rows with a text and a language.

    Up to ``sample_bytes`` of text per language are used, and always one text:
    distinct whole texts in the order of a hash of their content.  The counts
    are taken on the executors.
    """
    rows = df.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    rows = rows.where(F.octet_length("text") > 0).withColumn("place", F.xxhash64("text"))
    last = last_places(rows, sample_bytes)
    languages = sorted(last)
    if not languages:
        return LanguageTrees([], np.zeros(0, np.uint64), np.zeros((0, 0)))
    chosen = (rows.where(F.col("place") <= by_language(last)).groupBy("lang", "place")
              .agg(F.first("text").alias("text")).select("text", "lang"))

    def count(batches):
        fold = folded_bytes()
        for batch in batches:
            for piece in text_slices(batch, "text"):
                grams, offsets = byte_grams(piece.column("text"), fold)
                number = {k: i for i, k in enumerate(languages)}
                owner = np.repeat([number[k] for k in piece.column("lang").to_pylist()], np.diff(offsets))
                for k in np.unique(owner):
                    value, n = np.unique(grams[owner == k], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(value), k, np.int32)), pa.array(value.view(np.int64)), pa.array(n)],
                        names=["language", "gram", "n"])

    counted = (chosen.mapInArrow(count, "language int, gram long, n long").groupBy("language", "gram")
               .agg(F.sum("n").alias("n")).toArrow())
    grams, row = np.unique(counted.column("gram").to_numpy().view(np.uint64), return_inverse=True)
    counts = np.zeros((len(grams), len(languages)))
    counts[row, counted.column("language").to_numpy()] = counted.column("n").to_numpy()
    return LanguageTrees(languages, grams, counts)


def identify_language(df: DataFrame, trees: LanguageTrees, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language, to every row.

    The score weighs all languages equally before the text is seen.  A text
    that is null or has no letter is ``und`` with score 0, as is every text
    when there are no languages.  Ties go to the first language by name.
    Existing columns of these names are replaced.
    """
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]

    def start():
        fold = folded_bytes()
        plain = np.zeros(256, bool)
        plain[[b for b in range(128) if chr(b).isalpha()]] = True

        def work(texts: pa.Array) -> list[pa.Array]:
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            grams, offsets = byte_grams(texts, fold)
            letters = np.concatenate([[0], np.cumsum(plain[(grams & np.uint64(255)).astype(np.int64)])])
            letters = np.diff(letters[offsets])
            for k in np.flatnonzero((letters == 0) & (np.diff(offsets) > 0)):
                letters[k] = any(map(str.isalpha, texts[int(k)].as_py()))
            known = np.flatnonzero(letters > 0)
            if len(known) and trees.languages:
                full = np.diff(offsets) > 0
                bits = np.zeros((len(texts), len(trees.languages)))
                bits[full] = np.add.reduceat(trees.costs(grams), offsets[:-1][full], axis=0, dtype=np.float64)
                best = bits.argmin(axis=1)
                scores[known] = (1 / np.exp(np.maximum(bits.min(axis=1, keepdims=True) - bits, -700)).sum(axis=1))[known]
                for k in known:
                    names[k] = trees.languages[best[k]]
            return [pa.array(names, pa.string()), pa.array(scores)]

        return work

    return map_text(df, text, fields, start)


def held_out(id_column: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` parts chosen by a checksum of its id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled documents."""
    documents = read_table(spark, folder, "documents")
    trees = learn_languages(documents.where(~held_out("doc_id", 5, 0)))
    return identify_language(documents.select("doc_id", "text", held_out("doc_id", 5, 0).alias("held_out")), trees).drop("text")
