import math
import os
import pickle
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from scanvox.llm import scoring
from scanvox.llm.lookup import HashIndex
from scanvox.llm.words import WHITE_SPACE, WordSplitter
from scanvox.sources.tables import read_table
from tests.llm.reference import lower


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower(text)), None]


def test_base_scores_and_held_out_gain(spark, medium, monkeypatch):
    monkeypatch.setattr(scoring, "KNOWN_WORDS", 6000)  # so that some counts are joined
    rows = {r.doc_id: r for r in scoring.document_scores(spark, medium).collect()}
    texts = {r.doc_id: tokens(r.text) for r in read_table(spark, medium, "documents").collect()}
    counts = Counter(w for i, t in texts.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in t)
    n, kinds = sum(counts.values()), len(counts)
    for i, t in texts.items():
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (kinds + 1))) for w in t)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(t), sum(w in counts for w in t), n)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9)
    # The base score gives each unseen word the chance of all of them; the model also pays for its spelling.
    held = [r for r in rows.values() if r.held_out]
    step = math.log10((1 - scoring.STOP) / 224)
    unseen = [w for r in held for w in texts[r.doc_id] if w not in counts]
    spelled = sum(math.log10(scoring.STOP) + len(w.encode()) * step for w in unseen)
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + spelled


def test_the_order_of_ordinary_words_counts(spark, monkeypatch):
    training = spark.createDataFrame([(k, f"red fox {k} runs over green hills") for k in range(30)], "doc_id long, text string")
    texts = spark.createDataFrame([(1, "red fox runs"), (2, "fox red runs")], "doc_id long, text string")
    for pairs in (1 << 20, 2):  # known to every task, or joined
        monkeypatch.setattr(scoring, "KNOWN_PAIRS", pairs)
        right, swapped = (r.score for r in sorted(scoring.score_texts(texts, training).collect()))
        assert right > swapped + 1


def test_pairs_of_rare_words_are_learned(spark, monkeypatch):
    """What follows a word counts however few words every task knows."""
    monkeypatch.setattr(scoring, "KNOWN_WORDS", 3)
    pairs = ["red fox", "grey owl", "b elk", "yak a"] * 10
    training = spark.createDataFrame([(k, f"a a a a b b b {pair}") for k, pair in enumerate(pairs)], "doc_id long, text string")
    # The last words, or the first, are equally frequent and long; only one of the two pairs has been seen.
    texts = ["red fox", "red owl", "b elk", "b owl", "yak a", "fox a"]
    texts = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = [r.score for r in sorted(scoring.score_texts(texts, training).collect())]
    assert all(seen > other + 0.1 for seen, other in zip(scores[::2], scores[1::2], strict=True)), scores


def test_an_index_travels_without_its_free_slots():
    keys = np.random.default_rng(0).integers(0, 1 << 64, 70_000, np.uint64, endpoint=False)
    sent = pickle.dumps(HashIndex(keys))
    assert len(sent) < 13 * len(keys)
    assert (pickle.loads(sent).find(np.append(keys, keys[:9] + np.uint64(1))) == [*range(len(keys)), *[-1] * 9]).all()


def test_shuffles_of_a_step_go_when_it_ends(spark):
    """Scoring takes many steps; the disk should not hold the shuffles of all of them."""
    blocks = os.path.dirname(spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()[0])
    shuffled = lambda: {f for _, _, files in os.walk(blocks) for f in files if f.startswith("shuffle_")}
    texts = spark.createDataFrame([(k, f"red fox {k} runs") for k in range(30)], "doc_id long, text string")
    before = shuffled()
    scoring.score_texts(texts, texts)
    assert not shuffled() - before


def test_tables_lie_between_one_and_the_customers():
    customers = np.array([0, 1, 2, 500, 100_000])
    tables = scoring.seat(customers, np.full(5, 3.0), np.random.default_rng(0))
    assert (tables <= customers).all() and (tables >= np.minimum(customers, 1)).all()
    assert tables[4] < 1000


def test_odd_texts_and_empty_training(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "a A b")], "doc_id long, text string")
    rows = scoring.score_texts(df, df).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known) for r in rows) == [(1, 1, 1), (2, 1, 1), (2, 1, 1), (3, 4, 4)]
    rows = scoring.score_texts(df, df.limit(0)).collect()
    assert all(r.n_known == 0 and math.isfinite(r.score) and math.isfinite(r.base_score) for r in rows)
    assert scoring.score_texts(df.limit(0), df).count() == 0


def test_spellings_follow_the_words():
    texts = pa.array(["ab c", None, "", "é", "x", " yz \n", "d"])
    split = WordSplitter(WHITE_SPACE)
    found = scoring.spelling(scoring.word_lengths(texts, split, scoring.tokens(texts, split)))
    step = math.log10((1 - scoring.STOP) / 224)
    lengths = [2, 1, 0, 0, 0, 2, 0, 1, 0, 2, 0, 1, 0]
    assert np.allclose(found, [math.log10(scoring.STOP) + n * step for n in lengths])


@pytest.mark.parametrize(("pairs", "known"), [(1 << 20, 1 << 18), (3, 5), (3, 3)])
def test_probabilities_of_all_words_add_up(spark, monkeypatch, pairs, known):
    """Seen words, the end and every other spelling share a chance of one."""
    monkeypatch.setattr(scoring, "KNOWN_PAIRS", pairs)
    monkeypatch.setattr(scoring, "KNOWN_WORDS", known)
    # With one context for all, the end is as likely after every word.
    monkeypatch.setattr(scoring, "words_before", lambda rank, found, words: np.full(len(rank), words))
    training = spark.createDataFrame([(1, "a a a b b cc ddd"), (2, "a b e ff g"), (3, "a cc")], "doc_id long, text string")
    words = ["a", "b", "cc", "ddd", "e", "ff", "g"]
    texts = spark.createDataFrame(list(enumerate(["", *words, "new", "newer"])), "doc_id long, text string")
    score = [r.score for r in sorted(scoring.score_texts(texts, training).collect())]
    end, *chances, new, newer = 10 ** score[0], *(10 ** (s - score[0]) for s in score[1:])
    spelled = lambda n: scoring.STOP * ((1 - scoring.STOP) / 224) ** n
    assert math.isclose(new / spelled(3), newer / spelled(5), rel_tol=1e-6)
    unseen = new / spelled(3) * (1 - sum(spelled(len(w)) for w in ["", *words]))
    assert math.isclose(end + sum(chances) + unseen, 1, rel_tol=1e-6)
