"""Language identification on made-up languages, and against a plain count."""

import random

import numpy as np
import pyarrow as pa
import pytest

from sensorflow.llm import language

ALPHABETS = {"north": "abdeklmnæø", "south": "aeioulrst", "east": "бгдежзикл"}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(ALPHABETS[lang], k=rng.randint(2, 8))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(sentence(rng, lang, 30), lang) for lang in ALPHABETS for _ in range(40)]
    rows += [(None, "north"), ("nobody knows", None), ("", "south")]
    return language.learn(spark.createDataFrame(rows, "text string, lang string").repartition(4))


def test_held_out_texts_are_recognised(spark, model):
    rng = random.Random(2)
    wanted = [lang for lang in ALPHABETS for _ in range(50)]
    docs = spark.createDataFrame([(lang, sentence(rng, lang, 12)) for lang in wanted], "lang string, text string")
    got = docs.select("lang", language.identify(docs["text"], model).alias("found")).collect()
    assert sum(r.lang == r.found.lang for r in got) >= 0.98 * len(wanted)
    assert all(1 / 3 <= r.found.score <= 1 for r in got)


def test_texts_without_letters_are_undetermined(spark, model):
    docs = spark.createDataFrame([(None,), ("",), (" 12 !\n",), ("ø",)], "text string")
    found = lambda m: [r.f.lang for r in docs.select(language.identify(docs["text"], m).alias("f")).collect()]
    assert found(model) == ["und", "und", "und", "north"]
    nothing = language.learn(docs.selectExpr("text", "cast(null as string) as lang"))
    assert nothing is None and found(nothing) == ["und"] * 4


def plain_ngrams(text):
    """Runs of one to four letters of each word; ``_`` is the border of a word."""
    letters = "".join(c if c.isalpha() else " " for c in text.lower())
    return [f"_{word}_"[i:i + n] for word in letters.split() for n in range(1, 5)
            for i in range(len(word) + 3 - n) if f"_{word}_"[i:i + n] != "_"]


@pytest.mark.parametrize("text", ["", "a", "Ab, cde  f1é-ghijk", "x" * 9, "ab\n\ncd "])
def test_ngrams_are_those_of_the_words(text):
    found = sum(len(places) for codes, *_ in language.blocks(pa.array([text])) for _, places in language.ngrams(codes))
    assert found == len(plain_ngrams(text))


def test_scores_do_not_depend_on_neighbours_or_length(model):
    rng = random.Random(3)
    texts = [sentence(rng, "north", 5), "", None, sentence(rng, "south", 90_000), sentence(rng, "east", 2)]
    together = model.scores(pa.array(texts))
    alone = np.concatenate([model.scores(pa.array([t], pa.string())) for t in texts])
    assert np.allclose(together, alone) and together[3].argmax() == model.langs.index("south")
