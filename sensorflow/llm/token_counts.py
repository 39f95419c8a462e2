"""Token counts of the sections of a document, from one encoding of the whole.

Encoding sections on their own counts tokens that the model never sees, because
tokens run over section borders. Here a document is encoded once. Each token's
span of characters is joined with the spans of the sections, and a token that
crosses a border is given to one of them by a stated rule:

* ``start``: the section where the token starts;
* ``end``: the section where it ends;
* ``most``: the section with the most of its bytes, the first one if equal.

Every token counts once, so a document's sections add up to its length in
tokens. A line break belongs to the section before it.

Defined cases: a null or empty text is one empty section without tokens; rows
with repeated ids are counted one by one; texts may be of any length, and so may
runs of white space in them.
"""

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import read_table

# How the byte-level vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the pattern sees it, in runs too long to search.
LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{10000,}")
RULES = ("start", "end", "most")
SECTIONS = T.ArrayType(T.StructType([
    T.StructField("start_char", T.LongType()), T.StructField("n_chars", T.LongType()),
    T.StructField("n_tokens", T.LongType())]))


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file's content, and each token's length in bytes."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(merges.values()) + 1, np.int64)
    lengths[list(merges.values())] = [len(token) for token in merges]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={}), lengths


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The tokens of ``text``.

    The pattern can't search very long runs of white space. It would make one
    piece of all of a run but its last character, or of all of it at the end of
    the text, so such pieces are cut out here and merged on their own.
    """
    tokens, at = [], 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        tokens += [encoding.encode_to_numpy(text[at:run.start()]), encoding._encode_single_piece(text[run.start():end])]
        at = end
    return np.concatenate([*tokens, encoding.encode_to_numpy(text[at:])]).astype(np.int64)


def token_ends(text: str, ranks: bytes) -> np.ndarray:
    """Where each token of ``text`` ends, in bytes."""
    encoding, lengths = _encoding(ranks)
    return np.cumsum(lengths[encode(encoding, text)])


def allocate(starts: np.ndarray, ends: np.ndarray, borders: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section. ``borders`` are the sections' first bytes."""
    first = np.searchsorted(borders, starts, "right") - 1
    last = np.searchsorted(borders, ends - 1, "right") - 1
    owner = last if rule == "end" else first
    if rule == "most":
        owner = first.copy()
        for i in np.flatnonzero(last > first):  # the few tokens that cross a border
            cuts = np.clip(np.append(borders[first[i]:last[i] + 1], ends[i]), starts[i], ends[i])
            owner[i] += int(np.argmax(np.diff(cuts)))
    return np.bincount(owner, minlength=len(borders))


def section_tokens(text: str, ranks: bytes, rule: str) -> list[dict]:
    """The lines of ``text`` as sections, with their tokens."""
    data = text.encode()
    breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
    borders = np.concatenate([[0], breaks[breaks < len(data)]])
    ends = token_ends(text, ranks)
    counts = allocate(np.concatenate([[0], ends[:-1]]), ends, borders, rule) if len(ends) else [0]
    # Characters begin at every byte that doesn't continue one.
    begins = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
    chars = begins[np.append(borders, len(data))]
    return [{"start_char": int(a), "n_chars": int(b - a), "n_tokens": int(n)}
            for a, b, n in zip(chars[:-1], chars[1:], counts, strict=True)]


def count_sections(docs: DataFrame, ranks_file: str, rule: str = "start") -> DataFrame:
    """``doc_id, section, start_char, n_chars, n_tokens`` for every line of every
    document. ``ranks_file`` is a vocabulary of byte-level BPE ranks."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf(SECTIONS)
    def count(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start_char", pa.int64()), ("n_chars", pa.int64()), ("n_tokens", pa.int64())]))
        return pa.array([section_tokens(t.as_py() or "", ranks.value, rule) for t in texts], kind)

    return docs.select("doc_id", F.posexplode(count("text")).alias("section", "s")).select("doc_id", "section", "s.*")


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of the documents, by the vocabulary in ``TOKENIZER_DIR``."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_sections(read_table(spark, tables_dir, "documents"), ranks, "most")
