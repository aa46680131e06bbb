"""Encoding and decoding with a SentencePiece BPE model.

When the model keeps all blanks and no piece reaches from one word over the
white-space marker into the next, each marked word is segmented on its own.  Every distinct
marked word is then segmented once and its ids are put back wherever it
stands in a text.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanvox.llm.batches import map_text
from scanvox.sources.tables import read_table

MARKER = "▁"

#: Distinct words a task remembers, and the longest word worth remembering.
TABLE_WORDS = 200_000
TABLE_WORD_CHARS = 60


class WordTable(dict):
    """Ids of distinct marked words under one model."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        vocabulary = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.by_word = not any(re.search(f"[^{MARKER}]{MARKER}", p) for p in vocabulary)
        self.by_word &= "".join(self.pieces.encode("  a  ", out_type=str)) == f"{MARKER * 3}a{MARKER * 2}"

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text, exactly as the library gives them for the whole text."""
        if not self.by_word:
            return self.pieces.encode(texts, num_threads=1)
        if len(self) > TABLE_WORDS:
            self.clear()
        words = [re.findall(" +[^ ]*", " " + t.replace(MARKER, " ")) if t else [] for t in texts]
        new = list(set(chain.from_iterable(words)).difference(self))
        # The library puts one marker before what it encodes, which stands for the word's own first one.
        found = dict(zip(new, self.pieces.encode([w[1:] for w in new], num_threads=1), strict=True))
        blank = self.pieces.piece_to_id(MARKER)
        found.update({w: [blank] for w in new if w == " "})
        self.update(found)
        ids = [list(chain.from_iterable(map(self.__getitem__, w))) for w in words]
        for w in new:
            if len(w) > TABLE_WORD_CHARS:
                del self[w]
        return ids


def encode_and_decode(df: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``tokens`` (ids with an end id) and ``decoded`` (the text they stand for) to every row.

    A null text counts as empty and gives the end id alone.  Existing columns
    of these names are replaced.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    fields = [T.StructField("tokens", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]

    def start():
        table = WordTable(model)
        end = table.pieces.eos_id()

        def work(texts: pa.Array) -> list[pa.Array]:
            ids = [i + [end] for i in table.encode(texts.fill_null("").to_pylist())]
            return [pa.array(ids, pa.list_(pa.int32())), pa.array([table.pieces.decode(i) for i in ids], pa.string())]

        return work

    return map_text(df, text, fields, start)


def default_model() -> str:
    """The BPE model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    coded = encode_and_decode(read_table(spark, folder, "documents").select("doc_id", "text"), model_file or default_model())
    return coded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
