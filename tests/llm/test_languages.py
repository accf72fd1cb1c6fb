"""Language identification on invented languages; all texts are made up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from dealcraft.llm.languages import Identifier, language_of, learn_languages, letters_of

SYLLABLES = {"aa": ["ka", "lo", "min", "tu", "ra"], "bb": ["sch", "ung", "er", "keit", "ver"], "cc": ["ção", "nha", "os", "que", "é"]}


def sentence_in(lang: str, seed: int, words: int = 12) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(SYLLABLES[lang], rng.integers(1, 4))) for _ in range(words)).capitalize() + "."


def test_held_out_texts_get_their_language(spark):
    langs = [list(SYLLABLES)[n % 3] for n in range(600)]
    texts = [sentence_in(lang, n) for n, lang in enumerate(langs)]
    odd = [None, "", "12 + 3 = ?!", "½ ²", texts[0].upper() + " 99!!", texts[1] * 2000]
    rows = [(n, t, lang, 0) for n, (t, lang) in enumerate(zip(texts, langs, strict=True))]
    rows += [(600 + n, t, None, 0) for n, t in enumerate(odd)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n int")
    learned = learn_languages(docs, "doc_id", "text", "lang", F.col("doc_id") < 300)
    assert set(learned) == set(SYLLABLES)
    got = {r.doc_id: r.found for r in docs.select("doc_id", language_of(F.col("text"), learned).alias("found")).collect()}
    assert sum(got[n].lang == langs[n] for n in range(300, 600)) >= 294
    assert [got[600 + n].lang for n in range(6)] == ["und"] * 4 + ["aa", "bb"]
    assert all(0 <= f.score <= 1 for f in got.values())


def test_close_sizes_are_marked_as_not_sure():
    samples = {lang: " ".join(letters_of(sentence_in(lang, n)) for n in range(60)).encode() for lang in ("aa", "bb")}
    found = Identifier(samples)
    assert found.identify(sentence_in("bb", 99))["sure"]
    assert found.identify("x") == {"lang": "aa", "score": 0.5, "sure": False}  # the first of equal ones
    assert Identifier({}).identify("word")["lang"] == "und"


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "word", None)], "doc_id long, text string, lang string")
    assert learn_languages(docs, "doc_id", "text", "lang", F.lit(True)) == {}
    assert learn_languages(docs.where("false"), "doc_id", "text", "lang", F.lit(True)) == {}
