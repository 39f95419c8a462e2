"""Order of the mix, line rules in four languages, and their single evaluation."""

import random

import pytest
from pyspark.sql import functions as F

from sensorflow.llm import mixing, quality


def test_every_part_of_the_mix_has_the_target_shares(spark):
    rng = random.Random(7)
    # Made up: source b is small and heavy, so the mix repeats it three times.
    rows = [(i, " ".join(["w"] * rng.randint(5, 15)), "a") for i in range(3000)]
    rows += [(i, " ".join(["w"] * rng.randint(5, 15)), "b") for i in range(3000, 3400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = [(r.source, len(r.text.split())) for r in mixing.draw(docs, rows_per_slice=500).collect()]
    share = {r.source: r.target for r in mixing.mix(docs).select("source", "target").distinct().collect()}
    wanted = share["b"] / sum(share.values())
    assert sum(source == "b" for source, _ in drawn) > 1000
    for part in range(5):
        piece = drawn[part * len(drawn) // 5:(part + 1) * len(drawn) // 5]
        assert sum(n for s, n in piece if s == "b") / sum(n for _, n in piece) == pytest.approx(wanted, abs=0.04)


@pytest.mark.parametrize("line, fails", [
    ("© 2020 Alle Rechte vorbehalten.", True), ("Cookies akzeptieren", True), ("Tous droits réservés", True),
    ("Nous utilisons des cookies sur ce site.", True), ("Política de privacidad", True), ("Aceptar todas las cookies", True),
    ("Er hat das Recht auf seiner Seite.", False), ("Elle a droit à des réserves de pommes.", False),
    ("La política del barrio cambia cada año.", False)])
def test_notices_in_other_languages(spark, line, fails):
    row = spark.createDataFrame([(line,)], "text string").select(
        quality.line_fails(F.col("text"), F.size(quality.text_words(F.col("text")))).alias("fails")).first()
    assert row.fails == fails


def test_cleaning_evaluates_the_rules_once(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = quality.clean(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("alle rechte vorbehalten") == quality.judge(docs)._jdf.queryExecution().optimizedPlan() \
        .toString().count("alle rechte vorbehalten")
