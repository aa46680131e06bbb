"""Log probabilities of texts under a hierarchical Pitman-Yor language model.

Every word that comes before another, however rare, has a restaurant whose
tables serve the words after it.  All of them share one parent restaurant, which serves single
words and in turn draws from spellings, byte by byte, so words never seen
share its chance out among all spellings.  The numbers of tables are sampled
by Gibbs sweeps and averaged over several draws.

Words and pairs of words live in Spark tables that grow with the corpus.  A
pair's chance is that of its words apart times a gain of its own.  Every task
has the most frequent words, which go by their rank, and pairs; rarer words go
by their hash and are joined, as are the gains of all other pairs that training has seen.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanvox.llm.batches import map_text, text_slices
from scanvox.llm.language import held_out
from scanvox.llm.lookup import HashIndex
from scanvox.llm.words import WHITE_SPACE, WordSplitter, mix, text_bytes
from scanvox.session import brief_shuffles
from scanvox.sinks.workspace import Workspace
from scanvox.sources.tables import read_table

#: Words whose counts and tables every task gets; those of all others are joined.
KNOWN_WORDS = 1 << 18
#: Pairs whose gains every task gets; those of all others are joined.
KNOWN_PAIRS = 1 << 20

DISCOUNT, STRENGTH = 0.5, 10.0
#: Chance that a spelling ends after each byte.
STOP = 0.125
#: Shares of the pairs that are looked up one after the other, so that the disk holds the shuffle of one share at a time.
SHARES = 4

#: Sweeps before the seatings are averaged, and seatings drawn for the average.
SWEEPS, DRAWS = 3, 4

#: Set in the hash of every word, so that hashes are negative as signed numbers and ranks are not.
HASHED = np.uint64(1 << 63)
#: Stands for the end of a text among the word hashes.
END = np.uint64(0xD851F42D4C957F2D)


class Tokens(NamedTuple):
    """Hashes of the tokens of a slice of texts, an end after each text."""

    hashes: np.ndarray
    first: np.ndarray


def tokens(texts: pa.Array, split: WordSplitter) -> Tokens:
    words = split(texts)
    return Tokens(np.insert(words.hashes | HASHED, words.first[1:], END), words.first + np.arange(len(words.first)))


def word_lengths(texts: pa.Array, split: WordSplitter, found: Tokens) -> np.ndarray:
    """Bytes of each token; an end has none."""
    data, offsets = text_bytes(texts)
    inside = np.concatenate([[False], split.is_word[data], [False]])
    joined = inside[1:] & inside[:-1]
    joined[offsets] = False
    length = np.flatnonzero(inside[1:] & ~np.append(joined[1:], False)) - np.flatnonzero(inside[1:] & ~joined) + 1
    return np.insert(length, found.first[1:] - np.arange(1, len(found.first)), 0)


def spelling(length: np.ndarray) -> np.ndarray:
    """Log10 probability of spelling words of these lengths with bytes drawn evenly."""
    kinds = 256 - len(WHITE_SPACE) - 26  # A-Z count as a-z
    return np.log10(STOP) + length * np.log10((1 - STOP) / kinds)


def summed(df: DataFrame, text: str, names: list[str], start: Callable[[], Callable[[pa.Array], tuple[np.ndarray, ...]]]) -> DataFrame:
    """The columns ``names`` and ``n``: how often each key occurs in the texts, added up per task.

    ``start`` is called once per task and returns the function that gives the
    keys of a slice of texts, and the columns that go with them.
    """

    def merged(parts):
        _, first, row = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_inverse=True)
        n = np.bincount(row, np.concatenate([p[-1] for p in parts]), len(first)).astype(np.int64)
        return *(np.concatenate(column)[first] for column in list(zip(*parts, strict=True))[:-1]), n

    def flush(part):
        for a in range(0, len(part[0]), 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(c[a:a + (1 << 16)].astype(np.int64)) for c in part[1:]], names=[*names, "n"])

    def count(batches):
        keys_of, parts, held = start(), [], 0
        for batch in batches:
            for piece in text_slices(batch, "text"):
                found = keys_of(piece.column("text"))
                parts.append(merged([(*found, np.ones(len(found[0])))]))
                held += len(parts[-1][0])
                if held > 4_000_000:
                    parts = [merged(parts)]
                    held = len(parts[0][0])
                    if held > 2_000_000:
                        yield from flush(parts[0])
                        parts, held = [], 0
        if parts:
            yield from flush(merged(parts))

    rows = df.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(count, ", ".join(f"{name} long" for name in [*names, "n"]))


def word_counts(df: DataFrame, text: str) -> DataFrame:
    """``(word, length, n)``: how often each token occurs, added up per task before the shuffle."""

    def start():
        split = WordSplitter(WHITE_SPACE)

        def words(texts):
            found = tokens(texts, split)
            return found.hashes, found.hashes.view(np.int64), word_lengths(texts, split, found)

        return words

    return summed(df, text, ["word", "length"], start).groupBy("word").agg(
        F.max("length").cast("int").alias("length"), F.sum("n").alias("n"))


def names_of(rank: np.ndarray, found: Tokens) -> np.ndarray:
    """What each token goes by: its rank, or the hash of a rarer word."""
    return np.where(rank >= 0, rank, found.hashes.view(np.int64))


def words_before(rank: np.ndarray, found: Tokens, words: int) -> np.ndarray:
    """Context of each token: the word before it, by rank or hash, and ``words`` at the start of a text."""
    before = np.concatenate([[0], names_of(rank, found)])[:len(rank)]
    before[found.first[:-1]] = words
    return before


def pair_keys(before: np.ndarray, word: np.ndarray, words: int) -> np.ndarray:
    """A key for each pair, below ``HASHED`` if both its words have a rank."""
    before, word = before.astype(np.int64), word.astype(np.int64)
    hashed = mix(mix(before.view(np.uint64)) + word.view(np.uint64)) | HASHED
    ranked = (before >= 0) & (word >= 0)
    return np.where(ranked, (np.where(ranked, before, 0) * words + np.where(ranked, word, 0)).view(np.uint64), hashed)


def pair_counts(df: DataFrame, text: str, index: HashIndex, words: int) -> DataFrame:
    """``(context, word, n)``: how often each word follows each context."""

    def start():
        split = WordSplitter(WHITE_SPACE)

        def pairs(texts):
            found = tokens(texts, split)
            rank = index.find(found.hashes)
            before, word = words_before(rank, found, words), names_of(rank, found)
            return pair_keys(before, word, words), before, word

        return pairs

    return summed(df, text, ["context", "word"], start).groupBy("context", "word").agg(F.sum("n").alias("n"))


def seat(customers: np.ndarray, weight: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample at how many tables the customers of each dish sit.

    ``weight`` is the pull of a new table: (strength + discount * tables of
    the restaurant) times the parent's probability of the dish.  Customers
    come one by one at first, later in groups of a tenth of those seated.
    """
    tables = np.minimum(customers, 1)
    seated = 1
    while seated < customers.max(initial=0):
        group = max(1, seated // 10)
        open_ = np.flatnonzero(customers > seated)
        new = weight[open_] / (weight[open_] + seated - DISCOUNT * tables[open_])
        tables[open_] += rng.binomial(np.minimum(group, customers[open_] - seated), np.minimum(new, 1))
        seated += group
    return tables


class Parent(NamedTuple):
    """The parent restaurant: what it needs to give the probability of any word."""

    discount: float
    customers: float
    new_word: float

    @classmethod
    def of(cls, customers: float, kinds: int, discount: float) -> Parent:
        # A spelling is so unlikely to be drawn twice that every word has one table.
        return cls(discount, customers, (STRENGTH + discount * kinds) / (STRENGTH + customers))

    def chance(self, n: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Probability of words with ``n`` customers, all above zero."""
        return (n - self.discount) / (STRENGTH + self.customers) + self.new_word * 10 ** spelling(length)


class Seating(NamedTuple):
    """Pull of every known context for a new table, and the parent's probability of every known word."""

    pull: np.ndarray
    chance: np.ndarray
    parent: Parent

    @classmethod
    def of(cls, context: np.ndarray, word: np.ndarray, length: np.ndarray, parent: Parent) -> Seating:
        """From the tables of contexts and words."""
        return cls(STRENGTH + DISCOUNT * context, parent.chance(word, length), parent)

    def weight(self, batch: pa.RecordBatch) -> np.ndarray:
        """The pull of a new table for each pair; those of rarer words come with the pairs (see ``with_tables``)."""
        context, word, followers, seats, length = (batch.column(c).to_numpy() for c in ("context", "word", "followers", "seats", "length"))
        pull, chance = STRENGTH + DISCOUNT * followers, self.parent.chance(seats, length)
        known = context >= 0
        pull[known] = self.pull[context[known]]
        known = word >= 0
        chance[known] = self.chance[word[known]]
        return pull * chance


def with_tables(pairs: DataFrame, seated: DataFrame) -> DataFrame:
    """Add to pairs of rarer words the tables in the word's restaurant (``followers``), and at which it is served (``seats``).

    Only rarer words are joined, so that no frequent word gathers its pairs in one task.
    """
    for side, columns in (("context", ["followers"]), ("word", ["seats", "length"])):
        known, rare = pairs.where(F.col(side) >= 0), pairs.where(F.col(side) < 0)
        pairs = known.select("*", *[F.lit(1.0).alias(c) for c in columns]).unionByName(
            rare.join(seated.select(F.col("word").alias(side), *[F.col(c).cast("double") for c in columns]), side))
    return pairs


def draw_tables(pairs: DataFrame, seating: Seating, draws: int, seed: int) -> DataFrame:
    """Add ``tables``: the mean number of tables of each pair over several seatings."""
    names = ["context", "word", "n"]

    def run(batches):
        for k, batch in enumerate(batches):
            n = batch.column("n").to_numpy()
            # The seed follows the rows, so that a repeated task draws the same tables.
            first = [int(batch.column(c)[0].as_py()) % (1 << 64) for c in names[:2]] if len(n) else []
            rng, weight = np.random.default_rng([seed, k, *first]), seating.weight(batch)
            tables = sum((seat(n, weight, rng) for _ in range(draws)), np.zeros(len(n))) / draws
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(tables)], names=[*names, "tables"])

    return pairs.mapInArrow(run, "context long, word long, n long, tables double")


def shared_tables(drawn: DataFrame) -> DataFrame:
    """``(name, followers, seats)``: customers who joined a table, by context and by word; rarer words are negative."""
    shared, none = F.col("n") - F.col("tables"), F.lit(0.0)
    sides = F.array(F.struct(F.col("context").alias("name"), shared.alias("followers"), none.alias("seats")),
                    F.struct(F.col("word").alias("name"), none.alias("followers"), shared.alias("seats")))
    return drawn.select(F.inline(sides))


def of_known(shared: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of :func:`shared_tables` per known word, and last of all rarer words together."""
    found = shared.groupBy(F.greatest("name", F.lit(-1)).alias("name")).agg(F.sum("followers"), F.sum("seats")).toArrow()
    followers, seats = np.zeros(words + 2), np.zeros(words + 2)
    for total, column in ((followers, 1), (seats, 2)):
        total[found.column(0).to_numpy()] = found.column(column).to_numpy()
    return followers, seats


def score_texts(documents: DataFrame, training: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_tokens, n_known, train_tokens, base_score, score)`` for every document.

    Tokens are runs of anything but white space, with A-Z as a-z, and one end
    per text.  ``score`` is the log10 probability of the text under the model
    learned from ``training``; a word never seen there is the less likely the longer it is.
    ``base_score`` is that of single token counts with half a count added.
    Null and empty texts are an end alone.  Repeated documents are scored row
    by row.  Without training texts ``base_score`` treats all tokens alike,
    and ``score`` knows only their lengths.
    """
    with brief_shuffles(documents.sparkSession):
        return _score_texts(documents, training, id_column, text)


def _score_texts(documents: DataFrame, training: DataFrame, id_column: str, text: str) -> DataFrame:
    space = Workspace(documents, "scoring")
    counts = space.keep(word_counts(training, text), "zstd")
    total, kinds, ones, twos = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toArrow()
    known, known_n, length = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy(), top.column("length").to_numpy()
    index, words = HashIndex(known), max(len(known), 1)
    discount = min(max(ones / (ones + 2 * twos), 0.1), 0.9) if ones else DISCOUNT

    pairs = space.keep(pair_counts(training, text, index, words), "zstd")
    customers = np.zeros(words + 1)
    found = pairs.where("context >= 0").groupBy("context").agg(F.sum("n").alias("n")).toArrow()
    customers[found.column("context").to_numpy()] = found.column("n").to_numpy()
    # A pair seen once has one table in every seating; only the others are drawn.  Rarer words start with a table
    # for each customer, and get their drawn tables after the last sweep.
    alone = counts.select("word", "length", F.col("n").alias("followers"), F.col("n").alias("seats"))
    repeated = space.keep(with_tables(pairs.where("n > 1"), alone), "zstd")
    seating = Seating.of(customers, known_n.astype(float), length, Parent.of(total, kinds, discount))
    for sweep in range(SWEEPS + 1):
        drawn = draw_tables(repeated, seating, DRAWS if sweep == SWEEPS else 1, sweep)
        drawn = space.keep(drawn, "zstd") if sweep == SWEEPS else drawn
        followers, seats = of_known(shared_tables(drawn), words)
        seating = Seating.of(customers - followers[:-1], known_n - seats[:len(known)], length, Parent.of(total - seats.sum(), kinds, discount))
    space.forget(repeated)
    parent = seating.parent
    shared = shared_tables(drawn).where("name < 0").groupBy(F.col("name").alias("word")).agg(
        F.sum("followers").alias("f"), F.sum("seats").alias("s"))
    seated = space.keep(counts.join(shared, "word", "left").select(
        "word", "length", "n", (F.col("n") - F.coalesce("f", F.lit(0))).alias("followers"),
        (F.col("n") - F.coalesce("s", F.lit(0))).alias("seats")), "zstd")
    space.forget(counts)
    to_parent = np.log10(seating.pull / (STRENGTH + customers))

    def gain_of(n, tables, weight):
        """Log10 of how much likelier a pair is than its words apart."""
        return np.log10(1 + (n - DISCOUNT * tables) / weight)

    def gains(batches):
        for batch in batches:
            gain = gain_of(batch.column("n").to_numpy(), batch.column("tables").to_numpy(), seating.weight(batch))
            yield pa.RecordBatch.from_arrays([batch.column("context"), batch.column("word"), pa.array(gain.astype(np.float32))],
                                             names=["context", "word", "gain"])

    ranked = F.least("context", "word") >= 0
    often = drawn.where(ranked).orderBy(F.desc("n"), "context", "word").limit(KNOWN_PAIRS).toArrow()
    before, after, often_n, often_tables = (often.column(c).to_numpy() for c in ("context", "word", "n", "tables"))
    often_index = HashIndex(pair_keys(before, after, words))
    often_gain = np.append(gain_of(often_n, often_tables, seating.pull[before] * seating.chance[after]), 0)
    # Every task has the pairs of known words that are more frequent than the last of these.
    left = drawn.where(~ranked | (F.col("n") <= int(often_n.min()))) if len(often_n) else drawn
    gained = space.keep(with_tables(pairs.where("n = 1").withColumn("tables", F.lit(1.0)).unionByName(left), seated).mapInArrow(
        gains, "context long, word long, gain float"), "zstd")
    space.forget(pairs, drawn)

    base_bottom = np.log10(total + 0.5 * (kinds + 1))
    listed = lambda *fields: T.ArrayType(T.StructType([T.StructField(n, t) for n, t in fields]))
    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("n_seen", T.LongType()),
              T.StructField("base", T.DoubleType()), T.StructField("served", T.DoubleType()),
              T.StructField("rest", listed(("word", T.LongType()), ("n", T.LongType()), ("after", T.LongType()), ("length", T.LongType()))),
              T.StructField("pairs", listed(("context", T.LongType()), ("word", T.LongType()), ("n", T.LongType())))]

    def start():
        split = WordSplitter(WHITE_SPACE)
        base_of = np.log10(np.append(known_n, 1) + 0.5) - base_bottom
        score_of = np.append(np.log10(seating.chance), 0)

        def distinct(found: Tokens, at: np.ndarray, key: np.ndarray, same: dict[str, np.ndarray], **added: np.ndarray) -> pa.Array:
            """Per text, the distinct keys of the tokens ``at`` with the columns they share and the sums of others."""
            row = np.searchsorted(found.first, at, side="right") - 1
            order = np.lexsort((key, row))
            row, key = row[order], key[order]
            new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (key[1:] != key[:-1])])[:len(row)])
            columns = {name: values[order][new].astype(np.int64) for name, values in same.items()}
            columns |= {name: np.add.reduceat(values[order], new) if len(new) else new for name, values in added.items()}
            return pa.ListArray.from_arrays(np.searchsorted(row[new], np.arange(len(found.first))).astype(np.int32),
                                            pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns.values()], names=list(columns)))

        def work(texts: pa.Array) -> list[pa.Array]:
            found = tokens(texts, split)
            rank, size = index.find(found.hashes), word_lengths(texts, split, found)
            seen, at = rank >= 0, found.first[:-1]
            before, word = words_before(rank, found, words), names_of(rank, found)
            key = pair_keys(before, word, words)
            place = np.where(key < HASHED, often_index.find(key), -1)
            score = np.where(before >= 0, to_parent[np.maximum(before, 0)], 0) + score_of[rank] + often_gain[place]
            # Rarer words are looked up as words, and as the contexts of what comes after them.
            rare, led, other = np.flatnonzero(~seen), np.flatnonzero(before < 0), np.flatnonzero(place < 0)
            is_word = np.repeat([1, 0], [len(rare), len(led)])
            name = np.concatenate([word[rare], before[led]])
            rest = distinct(found, np.concatenate([rare, led]), name, {"word": name}, n=is_word, after=1 - is_word,
                            length=np.concatenate([size[rare], np.zeros(len(led), np.int64)]))
            return [pa.array(np.diff(found.first)), pa.array(np.add.reduceat(seen.astype(np.int64), at)),
                    pa.array(np.add.reduceat(np.where(seen, base_of[rank], 0), at)), pa.array(np.add.reduceat(score, at)), rest,
                    distinct(found, other, key[other], {"context": before[other], "word": word[other]}, n=np.ones(len(other), np.int64))]

        return work

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text).alias("text"))
    scored = space.keep(map_text(rows, "text", fields, start).drop("text"), "zstd")

    n, times = F.coalesce(F.col("c"), F.lit(0)), F.col("r.n")
    # The lengths of a word's places are added up; a context's place has none.
    spelled = F.lit(float(spelling(np.array(0)))) * times + F.col("r.length") * float(spelling(np.array(1)) - spelling(np.array(0)))
    chance = (F.col("seats") - discount) / float(STRENGTH + parent.customers) + float(parent.new_word) * F.pow(F.lit(10.0), spelled / times)
    drawn_from = (STRENGTH + DISCOUNT * F.coalesce("followers", F.lit(0))) / (STRENGTH + n)
    rest = (scored.select("row", F.explode("rest").alias("r"))
            .join(seated.select(F.col("word").alias("w"), F.col("n").alias("c"), "followers", "seats"), F.col("r.word") == F.col("w"), "left")
            .groupBy("row").agg(
                F.sum(times * (F.log10(n + 0.5) - float(base_bottom))).alias("more_base"),
                F.sum(F.when(times == 0, 0.0).when(n > 0, times * F.log10(chance)).otherwise(spelled + times * float(np.log10(parent.new_word)))
                      + F.col("r.after") * F.log10(drawn_from)).alias("more_score"),
                F.sum(F.when(n > 0, times).otherwise(0)).alias("more_seen")))
    wanted = scored.select("row", F.explode("pairs").alias("p")).select("row", "p.context", "p.word", F.col("p.n").alias("times"))
    share = F.pmod(F.hash("word", "context"), F.lit(SHARES))
    found = [space.keep(wanted.where(share == k).join(gained.where(share == k), ["context", "word"])
                        .groupBy("row").agg(F.sum(F.col("times") * F.col("gain")).alias("gain"))) for k in range(SHARES)]
    space.forget(gained)
    gain = reduce(DataFrame.unionByName, found).groupBy("row").agg(F.sum("gain").alias("gain"))
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return scored.drop("rest", "pairs").join(rest, "row", "left").join(gain, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens", plus("n_seen", "more_seen").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), plus("base", "more_base").alias("base_score"),
        (plus("served", "more_score") + F.coalesce("gain", F.lit(0))).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document by a model learned from four fifths of them."""
    documents = read_table(spark, folder, "documents")
    scores = score_texts(documents, documents.where(~held_out("doc_id", 5, 1)))
    return scores.select("doc_id", held_out("doc_id", 5, 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
