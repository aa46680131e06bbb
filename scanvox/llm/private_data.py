"""Personal data in texts, and words that give it away.

Mail addresses, IP addresses, payment cards and phone numbers are found by
their form.  Co-occurrence over the whole corpus then tells how much a word
discloses about one of these values: the probability of the value among all
texts that have the word, against its probability anywhere.
Words that disclose too much are replaced wherever they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanvox.llm.tables import if_light, if_small
from scanvox.operators.components import connected_components
from scanvox.sinks.workspace import Workspace
from scanvox.sources.tables import read_table

# A match begins where its leading run of characters begins or where the last
# match ended; saying so keeps long runs from being tried at every character.
#: Form of each kind of value, in the order in which spans are listed.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:(?<![0-9])|\G)[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM = "term"

#: Different texts, near copies counted once, in which word and value must occur together.
LEAST_TEXTS = 3
#: Probability of the value given the word, and bits gained over its overall probability.
LEAST_PROBABILITY, LEAST_BITS = 0.5, 3.0

#: Near copies agree in the smallest hashes of their runs of five words, one per part of all
#: hashes, in one of so many bands of so many parts.  Texts of fewer runs have exact copies only.
RUN, BANDS, BAND_PARTS, LEAST_RUNS = 5, 4, 4, 64


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match of a form really is such a value."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) < 4) & F.forall(
            F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("int"), F.lit(0)) <= 255)
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def spans(kind: str, found: Column, gaps: Column) -> Column:
    """Start, end and text of matches, given with the texts between them."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>").alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["found"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(
            F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["found"].alias("value")))).alias("spans"))

    pairs = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda f, g: F.struct(f.alias("found"), g.alias("gap")))
    return F.filter(F.aggregate(pairs, start, add, lambda done: done["spans"]), lambda s: is_valid(kind, s["value"]))


def find_values(df: DataFrame, text: str) -> DataFrame:
    """Add ``values``: the spans of all personal data of known form, by kind and start."""
    none = F.array().cast("array<string>")
    may_hold = {"email": F.contains(F.col(text), F.lit("@")), "phone": F.contains(F.col(text), F.lit("+"))}
    some = lambda kind, found: F.when(may_hold.get(kind, F.lit(True)), found).otherwise(none)
    wide = df.withColumns({f"__{k}": some(k, F.regexp_extract_all(text, F.lit(form), F.lit(0))) for k, form in FORMS.items()})
    # Most texts hold no value of a kind; only the others are cut at its matches.
    wide = wide.withColumns({f"__{k}_gaps": F.when(F.size(f"__{k}") > 0, F.split(text, form)).otherwise(none)
                             for k, form in FORMS.items()})
    return wide.withColumn("values", F.concat(*[spans(k, F.col(f"__{k}"), F.col(f"__{k}_gaps")) for k in FORMS])).drop(
        *[f"__{k}{end}" for k in FORMS for end in ("", "_gaps")])


def words(text: Column) -> Column:
    """Words of a text in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def copy_bands(texts: DataFrame) -> DataFrame:
    """``(key, band)``: what a text shares with its copies and, by chance, with nearly all of its near copies."""
    run = lambda word, k: F.xxhash64(*[F.get("words", k + j) for j in range(RUN)])
    parts = BANDS * BAND_PARTS
    smallest = lambda part: F.array_min(F.filter("runs", lambda h: F.pmod(h, F.lit(parts)) == part))
    bands = F.array(*[F.xxhash64(F.lit(b), *[smallest(b * BAND_PARTS + k) for k in range(BAND_PARTS)]) for b in range(BANDS)])
    split = texts.select("key", words(F.col("text")).alias("words"))
    hashed = split.select("key", F.transform("words", run).alias("runs"))
    return hashed.select("key", F.explode(F.when(F.size("runs") < LEAST_RUNS, F.array(F.xxhash64("runs"))).otherwise(bands)).alias("band"))


def copy_groups(space: Workspace, texts: DataFrame) -> DataFrame:
    """``(key, group)`` of every text with copies or near copies, itself excepted if it names the group."""
    bands = space.keep(copy_bands(texts))
    shared = bands.groupBy("band").agg(F.min("key").alias("to"), F.max("key").alias("last")).where("to != last").select("band", "to")
    links = bands.join(shared, "band").select("key", "to")
    return connected_components(space, links).where("node != component").select(F.col("node").alias("key"), F.col("component").alias("group"))


def disclosing_terms(space: Workspace, texts: DataFrame, marked: DataFrame, copies: bool) -> DataFrame | None:
    """``term`` of every word that discloses a value; None when no word can.

    ``marked`` has the ``values`` of each text.
    """
    held = marked.where(F.size("values") > 0).select("key", F.explode(F.array_distinct("values.value")).alias("value"))
    repeated = space.keep(held.groupBy("value").agg(F.count_distinct("key").alias("texts"))
                          .where(F.col("texts") >= LEAST_TEXTS).select("value"))
    n = repeated.count()
    if not n:
        return None
    groups = space.keep(copy_groups(space, texts)) if copies else None
    n_copies = groups.count() if copies else 0

    def grouped(df: DataFrame) -> DataFrame:
        if not n_copies:
            return df.withColumn("group", F.col("key"))
        return df.join(if_small(groups, n_copies), "key", "left").withColumn("group", F.coalesce("group", "key"))

    held = space.keep(grouped(held.join(if_small(repeated, n), "value")))
    # The words of a text meet its repeated values only; the values themselves are no words of it.
    holders = space.keep(held.groupBy("key").agg(F.first("group").alias("group"), F.collect_set("value").alias("known")))
    all_values = marked.where(F.size("values") > 0).select("key", F.array_distinct("values.value").alias("all")).dropDuplicates(["key"])
    rest = F.aggregate("all", F.col("text"), lambda left, value: F.replace(left, value, F.lit(" ")))
    beside = (texts.join(if_light(space.keep(holders.join(all_values, "key"))), "key")
              .select("group", "known", F.explode(F.array_distinct(words(rest))).alias("term"))
              .select("group", "term", F.explode("known").alias("value")))
    likely = space.keep(beside.groupBy("value", "term").agg(F.count_distinct("group").alias("both")).where(F.col("both") >= LEAST_TEXTS))
    terms = likely.select("term").distinct()
    n = terms.count()
    if not n:
        return None
    # Texts are counted by sketches, which stay small for the most frequent words.
    found = texts.select("key", F.explode(F.array_distinct(words(F.col("text")))).alias("term")).join(if_small(terms, n), "term")
    everywhere = grouped(found).groupBy("term").agg(F.approx_count_distinct("group", 0.02).alias("all"))
    uses = held.groupBy("value").agg(F.count_distinct("group").alias("uses"))
    total = grouped(marked.select("key")).select("group").distinct().count()
    probability = F.least(F.col("both") / F.col("all"), F.lit(1.0))
    found = space.keep(likely.join(everywhere, "term").join(uses, "value").where(
        (probability >= LEAST_PROBABILITY)
        & (F.log2(probability * total / F.col("uses")) >= LEAST_BITS)).select("term").distinct())
    return found if found.count() else None


def find_terms(space: Workspace, texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``(key, terms)``: spans of the given words in every text that has one."""
    held = space.keep(texts.select("key", F.explode(F.array_distinct(words(F.col("text")))).alias("term")).join(if_small(terms, terms.count()), "term")
                      .groupBy("key").agg(F.collect_set("term").alias("held")))
    one_of = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("held", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    found = texts.join(if_light(held), "key").withColumn("form", one_of)
    return found.select("key", F.regexp_extract_all("text", F.col("form"), F.lit(0)).alias("found"),
                        F.split("text", F.col("form")).alias("gaps")).select(
        "key", spans(TERM, F.col("found"), F.col("gaps")).alias("terms")).groupBy("key").agg(F.first("terms").alias("terms"))


def keyed(df: DataFrame, id_column: str, text: str) -> DataFrame:
    """``(id, text, key)`` with a null text empty; rows with the same key are copies."""
    rows = df.select(F.col(id_column).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    return rows.withColumn("key", F.xxhash64("id", "text"))


def find_private_data(df: DataFrame, id_column: str = "doc_id", text: str = "text", copies: bool = True) -> DataFrame:
    """``(id, key, spans)`` for every row: personal data and disclosing words.

    A span has kind, start, end and value; positions count characters and ends
    are exclusive.  Spans are listed by kind and start; those of words never
    overlap the others.  A null or empty text has none.  Copies and near copies of a
    text count as one, so repeating a text does not make its words disclosing;
    ``copies`` says whether there can be any.
    """
    space = Workspace(df, "private-data")
    texts = keyed(df, id_column, text)
    marked = space.keep(find_values(texts, "text").select("id", "key", "values"))
    terms = disclosing_terms(space, texts, marked, copies)
    if terms is None:
        return marked.select(F.col("id").alias(id_column), "key", F.col("values").alias("spans"))
    apart = F.filter("terms", lambda t: ~F.exists("values", lambda v: (v["start"] < t["end"]) & (t["start"] < v["end"])))
    return marked.join(find_terms(space, texts, terms), "key", "left").select(
        F.col("id").alias(id_column), "key",
        F.when(F.col("terms").isNull(), F.col("values")).otherwise(F.concat("values", apart)).alias("spans"))


def replace_spans(text: Column, found: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def add(done: Column, span: Column) -> Column:
        piece = F.concat(F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.concat(done["out"], F.when(span["start"] >= done["at"], piece).otherwise("")).alias("out"),
                        F.greatest(done["at"], span["end"]).alias("at"))

    in_order = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.aggregate(in_order, start, add,
                       lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def remove_private_data(df: DataFrame, id_column: str = "doc_id", text: str = "text", copies: bool = True) -> DataFrame:
    """The same rows with personal data and disclosing words replaced by their kinds.

    Null texts stay null.  ``copies`` is as in :func:`find_private_data`.
    """
    found = find_private_data(df, id_column, text, copies).where(F.size("spans") > 0).select("key", "spans").dropDuplicates(["key"])
    found = Workspace(df, "private-spans").keep(found.withColumnsRenamed({"key": "__key", "spans": "__spans"}))
    key = F.xxhash64(F.col(id_column), F.coalesce(F.col(text).cast("string"), F.lit("")))
    clean = F.when(F.col("__spans").isNull(), F.col(text)).otherwise(replace_spans(F.col(text), F.col("__spans")))
    joined = df.withColumn("__key", key).join(if_light(found), "__key", "left")
    return joined.withColumn(text, clean).select(*df.columns)


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def private_data_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document of the ``documents`` table."""
    found = find_private_data(read_table(spark, folder, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[of(k) for k in FORMS],
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != TERM)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), of(TERM))
