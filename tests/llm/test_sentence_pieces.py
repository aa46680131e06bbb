import sentencepiece

from scanvox.llm import sentence_pieces as sp
from scanvox.sources.tables import read_table

ODD = ["", None, " ", "  ", "   a  b ", "▁", "a▁b", "\n\n a", "</s>", "<s> x", "é  ñ\t\ta", "日本語 テスト", "a" * 500,
       "\u0000a", "🙂 🙂", " a", "a ", "word " * 3000]


def check(spark, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=sp.default_model())
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in sp.encode_and_decode(df, sp.default_model()).collect():
        ids = library.encode(texts[row.doc_id] or "", add_eos=True)
        assert row.tokens == ids
        assert row.decoded == library.decode(ids)


def test_odd_texts_match_the_library(spark):
    check(spark, ODD)


def test_stored_texts_match_the_library(spark, odd):
    check(spark, [r.text for r in read_table(spark, odd, "documents").collect()])


def test_small_table_gives_the_same(spark, monkeypatch):
    monkeypatch.setattr(sp, "TABLE_WORDS", 3)
    check(spark, ODD)


def test_columns_of_the_same_name_are_replaced(spark):
    df = spark.createDataFrame([("x", "a")], "Tokens string, text string")
    assert sp.encode_and_decode(df, sp.default_model()).columns == ["text", "tokens", "decoded"]
    assert sp.encode_and_decode(df.limit(0), sp.default_model()).count() == 0
