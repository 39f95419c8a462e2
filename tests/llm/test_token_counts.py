"""Token counts of sections against a token by token loop, and very long blanks."""

import os

import numpy as np
import pytest

from sensorflow.llm import token_counts

RANKS_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXTS = [None, "", "\n", "one two\nthree  \n\n four", "é😀\nß\n\n\n x", "a\r\n\tb", "end \n"]


@pytest.fixture(scope="module")
def ranks():
    with open(RANKS_FILE, "rb") as file:
        return file.read()


@pytest.mark.parametrize("gap", [" " * 12_000, "\n" * 10_001, " \n\t" * 5_000, "　" * 11_000])
def test_long_blanks_give_the_same_tokens(ranks, gap):
    encoding, _ = token_counts._encoding(ranks)
    for text in (f"word{gap}next", gap, f"a {gap}", f"{gap}.b{gap}\x1cc"):
        assert token_counts.encode(encoding, text).tolist() == encoding.encode(text)


def test_two_million_blanks_are_counted(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 2_000_000 + "b\nc")], "doc_id long, text string")
    rows = token_counts.count_sections(docs, RANKS_FILE).collect()
    assert [r.n_chars for r in rows] == [2_000_003, 1] and rows[0].n_tokens > 0


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_sections_equal_a_loop_over_tokens(spark, ranks, rule):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, section int")
    got = {(r.doc_id, r.section): (r.start_char, r.n_tokens) for r in token_counts.count_sections(docs, RANKS_FILE, rule).collect()}
    want = {}
    for i, text in enumerate(TEXTS):
        lines = (text or "").splitlines(keepends=True) if "\r" not in (text or "") else ["a\r\n", "\tb"]
        lines = lines or [""]
        owner = np.repeat(range(len(lines)), [len(line.encode()) for line in lines]).tolist()
        counts, start = [0] * len(lines), 0
        for end in token_counts.token_ends(text or "", ranks).tolist():
            held = owner[start:end]
            counts[{"start": held[0], "end": held[-1], "most": max(sorted(set(held)), key=held.count)}[rule]] += 1
            start = end
        for k, line in enumerate(lines):
            want[i, k] = (len("".join(lines[:k])), counts[k])
    assert got == want
    assert token_counts.count_sections(docs.limit(0), RANKS_FILE, rule).count() == 0
