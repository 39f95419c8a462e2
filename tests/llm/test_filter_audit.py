"""The filter audit against a plain loop over every document and order."""

import re
from collections import Counter
from itertools import permutations

from sensorflow.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failing(doc_id, text, rows):
    words = WORD.findall(text or "")
    capitals = sum("A" <= c <= "Z" for c in text or "")
    copied = any((other or "") == (text or "") and (i is not None and (doc_id is None or i < doc_id))
                 for i, other, _ in rows)
    return "".join(letter for letter, fails in zip("ABCDE", (
        len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * len(text or ""),
        bool(re.search(r"[#$%&*|]", text or "")), copied), strict=True) if fails)


def plain_audit(rows, labels):
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    parts, fails = {lang or "" for *_, lang in rows}, [failing(i, t, rows) for i, t, _ in rows]
    out, shapley = {}, Counter()
    for order in permutations("ABCDE"):
        name, present = "".join(order), [True] * len(rows)
        for step, letter in enumerate(order, 1):
            counts = {part: [0] * 6 for part in parts}
            for k, (i, _, lang) in enumerate(rows):
                at, hit = counts[lang or ""], letter in fails[k]
                gone = present[k] and hit
                at[1] += gone
                at[2] += hit and not present[k]
                at[3] += fails[k] == letter
                at[4] += gone and i in good
                at[5] += gone and i in toxic
                present[k] = present[k] and not hit
                at[0] += present[k]
            for part in parts:
                out[part, name, step] = counts[part]
                shapley[part, letter] += counts[part][1]
    return {(part, name, step): (*counts, shapley[part, name[step - 1]])
            for (part, name, step), counts in out.items()}


def test_audit_equals_a_plain_loop(spark):
    long = " ".join(f"word{i}" for i in range(220))
    texts = [long, long, long + " #", long.upper(), "a " * 300, "short", "short", "", None, " \n", "A|B", long + " $5"]
    rows = [(i, text, [None, "", "en", "fr"][i % 4]) for i, text in enumerate(texts)]
    rows += [rows[0], rows[5], (None, long, "en"), (40, long, "fr"), (41, "short", "x")]
    labels = [(0, 1, 0), (1, 1, 1), (3, None, 1), (5, 0, 1), (40, 1, 0), (41, 1, None), (99, 1, 1), (1, 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.audit(filter_audit.failure_counts(docs, marks)).collect()
    assert len(got) == 4 * 600
    assert {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in got} == plain_audit(rows, labels)


def test_tables_without_rows_and_other_columns(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "a", "en", 5, True)], "doc_id long, text string, lang string, n int, good boolean")
    audit = lambda rows: filter_audit.audit(filter_audit.failure_counts(rows, labels))
    assert audit(docs.limit(0)).count() == 0
    assert {r.kept + r.removed for r in audit(docs).where("step = 1").collect()} == {1}
