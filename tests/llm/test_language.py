import itertools
import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lustra.llm import language
from lustra.llm.words import buffers

SYLLABLES = {"aa": ["ka", "to", "mi", "ren"], "bb": ["ka", "schu", "üb", "ren"], "cc": ["ño", "to", "ció", "la"]}


def text(lang, seed, n=30):
    # Invented words of three invented languages that share some syllables.
    rnd = random.Random(f"{lang}{seed}")
    return " ".join("".join(rnd.choice(SYLLABLES[lang]) for _ in range(rnd.randint(1, 4))) for _ in range(n))


def small_model(pieces, seed=1):
    own = language.Pieces(pieces)
    p = np.random.default_rng(seed).random((len(own.pieces), 2)) + 0.01
    return language.LanguageModel(["x", "y"], own, np.concatenate([p / p.sum(axis=0), np.zeros((1, 2))]), np.log([0.5, 0.5]))


def segmentations(word):
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        at = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
        yield [word[a:b] for a, b in zip(at, at[1:])]


def test_word_scores_sum_all_segmentations():
    model = small_model([b" ab", b"ab", b"ba", b"aba", b"\xc3\xa9a", b" b", b"Ab", b"a b", b"a1"])
    assert not {b"Ab", b"a b", b"a1"} & set(model.pieces.pieces)
    chance = dict(zip(model.pieces.pieces, model.probabilities))
    words = ["ababab", "bbaéa", "a", "éaéaab"]
    data, offsets = buffers(pa.array(words))
    found = model.word_scores(data, offsets[:-1], offsets[1:])
    counts = np.array([[3, 0], [1, 2], [5, 1], [0, 4]], float)
    expected = dict.fromkeys(model.pieces.pieces, 0)
    for word, score, n in zip(words, found, counts):
        ways = [(s, np.prod([chance[p] for p in s], axis=0)) for s in segmentations(b" " + word.encode()) if all(p in chance for p in s)]
        total = sum(p for _, p in ways)
        assert np.allclose(score, np.log(total))
        for s, p in ways:
            for piece in s:
                expected[piece] = expected[piece] + n * p / total
    out = language.expected_counts(model.pieces, model.probabilities, pa.array(words), counts)
    assert np.allclose(out[:-1], [expected[p] + np.zeros(2) for p in model.pieces.pieces])


def test_long_words_are_scored_whole(monkeypatch):
    model = small_model([b"ab", b"aba", b"bb", b" ab"])
    data, offsets = buffers(pa.array(["ab" * 3000 + "b" * 777]))
    whole = model.word_scores(data, offsets[:-1], offsets[1:])
    monkeypatch.setattr(language, "TOGETHER", 50)
    assert np.allclose(model.word_scores(data, offsets[:-1], offsets[1:]), whole)
    # The forward sums of plain floats, rescaled after every byte.
    chance, word = dict(zip(model.pieces.pieces, model.probabilities[:, 0].tolist())), b" " + bytes(data)
    before, log = [1.0], 0.0
    for j in range(1, len(word) + 1):
        here = sum(before[-k] * chance.get(word[j - k: j], 0) for k in range(1, min(j, 3) + 1))
        log += math.log(here)
        before = [x / here for x in [*before, here][-3:]]
    assert math.isclose(whole[0, 0], log)


def test_languages_of_texts_that_were_not_learnt(spark):
    rows = [(i, text(lang, i), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    rows += [(900, "Ka TO kami 123", None), (901, None, "aa"), (902, "12 ?!", "bb"), (903, "", "cc"), (904, "→ …", None), (900, "schuüb üb", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("letters", F.lit(1)).withColumn("a.b", F.lit(1))
    model = language.train(docs.where("doc_id < 120 OR doc_id > 800"), documents=30)
    found = [(r.doc_id, r.lang_pred, r.score) for r in language.identified(docs, model).collect()]
    named = {i: lang for i, _, lang in rows if i < 900}
    assert all(lang == named[i] and 0.9 < score <= 1 for i, lang, score in found if i < 900)
    assert sorted((i, lang) for i, lang, _ in found if i >= 900) == [(900, "aa"), (900, "bb"), (901, "und"), (902, "und"), (903, "und"), (904, "und")]


def test_without_labels_every_language_is_unknown(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    found = language.identified(docs, language.train(docs)).collect()
    assert [(r.lang_pred, r.score) for r in found] == [("und", 0), ("und", 0)]
    model = language.train(docs.withColumn("lang", F.lit("en")))
    assert language.identified(docs.limit(0), model).count() == 0
