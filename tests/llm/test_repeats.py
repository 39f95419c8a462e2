"""Repeated bytes on odd rows; all texts are made up for the tests."""

import random

from sensorflow.llm import repeats

SCHEMA = "doc_id long, text string, spans int, piece string, n_bytes int"


def prose(n, seed):
    return "".join(random.Random(seed).choices("abcdefghij é", k=n))


def spans(spark, rows):
    docs = spark.createDataFrame([(i, t, 1, "x", None) for i, t in rows], SCHEMA).repartition(2)
    return sorted(((r.doc_id, [(s.start, s.length) for s in r.spans]) for r in repeats.repeated_spans(docs).collect()),
                  key=lambda r: (r[0] is None, r))


def test_an_empty_table_gives_an_empty_result(spark):
    assert spans(spark, []) == []


def test_rows_with_one_id_keep_what_they_share(spark):
    text = prose(200, 1)
    size = len(text.encode())
    assert spans(spark, [(5, text), (5, text), (6, text), (None, text), (None, None), (7, "")]) == [
        (5, []), (5, []), (6, [(0, size)]), (7, []), (None, []), (None, [(0, size)])]


def test_a_match_needs_fifty_bytes(spark):
    shared = "".join(random.Random(2).choices("klmnop", k=50))
    assert spans(spark, [(1, f"A{shared}B"), (2, f"CC{shared}DD"), (3, f"E{shared[:49]}F")]) == [
        (1, []), (2, [(2, 50)]), (3, [])]


def test_long_texts_match_across_segments(spark):
    long = prose(3 * repeats.SEGMENT, 3)
    size = len(long.encode())
    assert spans(spark, [(1, long), (2, f"12345{long}67890")]) == [(1, []), (2, [(5, size)])]
    assert spans(spark, [(1, "a" * 200_000), (2, "a" * 49), (3, "b" + "a" * 60)]) == [(1, []), (2, []), (3, [(1, 60)])]
