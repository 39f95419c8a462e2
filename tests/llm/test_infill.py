"""Fill-in-the-middle examples against a split by regular expression."""

import hashlib
import random
import re

import numpy as np
import pytest

from sensorflow.llm import infill

LINES = re.compile(r"[^\n]*\n|[^\n]+")
TEXTS = [None, "", "\n", "one", "a\nb", "a\n\n\nb\n", "é😀\nß\n" * 40, "holds <P> itself\nx", "no\r\nbreak\x0b here",
         "<\nP>\nS>\n", "x" * 5000 + "\n" + "y" * 70]


def plain_example(doc_id, text):
    text = text or ""
    units = LINES.findall(text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_plain_version_and_restore(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "clash") for i in range(60)] + [(None, "a\nb\nc", None), (3, "again\n", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cut string").repartition(3)
    made = infill.examples(docs)
    got = made.select("*", infill.restored(made["output"], made["form"]).alias("back")).collect()
    assert sorted(map(str, (tuple(r[:-1]) for r in got))) == sorted(
        str((i, *plain_example(i, text))) for i, text, _ in rows)
    assert sorted(r.back for r in got) == sorted(text or "" for _, text, _ in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert infill.examples(docs.limit(0)).count() == 0


@pytest.mark.parametrize("unit, pattern", [
    ("lines", r"[^\n]*(?:\n|$)"), ("words", r"[^ \n]*(?: +|\n|$)"), ("sentences", r"[^\n]*?(?:[.?] +|\n|$)")])
def test_units_end_where_a_pattern_ends(unit, pattern):
    rng = random.Random(4)
    for _ in range(60):
        text = "".join(rng.choices("ab. \n?", k=rng.randint(0, 200)))
        wanted = [m.end() for m in re.finditer(pattern, text) if m.group()]
        units = infill.Units(text, unit)
        assert [units.end(k) for k in range(units.n + 1)] == [0, *wanted]


def test_ranks_equal_counts():
    symbols = np.random.default_rng(5).integers(0, 8, 1000)
    matrix = infill.WaveletMatrix(symbols, 3)
    for end in (0, 1, 63, 64, 65, 500, 1000):
        assert [matrix.rank(s, end) for s in range(8)] == [int((symbols[:end] == s).sum()) for s in range(8)]
