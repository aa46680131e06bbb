"""From raw documents to token ids: language, copies, benchmark passages, personal data, tokens.

``run`` applies the stages to the ``documents`` table in order.  Each stage
works on all documents that the one before it kept, and its result is written
to shared storage before the next one reads it, so a lost executor never
repeats an earlier stage.  Every stage keeps the columns of the documents,
the last one returns their tokens.  An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanvox.llm.contamination import contamination
from scanvox.llm.language import UNKNOWN, identify_language, learn_languages
from scanvox.llm.near_duplicates import near_duplicates
from scanvox.llm.private_data import remove_private_data
from scanvox.llm.sentence_pieces import default_model, encode_and_decode
from scanvox.llm.tables import without_ids
from scanvox.sinks.workspace import Workspace
from scanvox.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in some language; null texts and texts without a letter go."""
    # The prediction meets the texts alone, so that no column of the documents can clash with it.
    judged = identify_language(docs.select(F.struct(*docs.columns).alias("document"), "text"), learn_languages(docs))
    return judged.where(F.col("lang_pred") != UNKNOWN).select("document.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows that repeat both id and text count as one document.
    """
    groups = Workspace(docs, "groups").keep(near_duplicates(docs))
    kept = without_ids(docs, groups.where("class_id != doc_id").select("doc_id").distinct(), "doc_id")
    repeated = groups.where("class_id = doc_id").groupBy("doc_id").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the ``benchmark`` table."""
    judged = contamination(docs, read_table(spark, folder, "benchmark"))
    return without_ids(docs, judged.where("contaminated").select("doc_id").distinct(), "doc_id")


def without_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts and bring their lengths up to date."""
    clean = remove_private_data(docs, copies=False)  # the stage before last left one of each group
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text and the text they decode to."""
    return encode_and_decode(docs.select("doc_id", "lang", "source", "text"), default_model()).drop("text")


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("benchmark passages", without_benchmark),
    ("personal data", without_private_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, folder, "documents")
    space = Workspace(docs, "corpus")
    for _, stage in STAGES:
        docs = space.keep(stage(spark, docs, folder))
    return docs
