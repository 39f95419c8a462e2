"""Toxic documents by a learned lexicon that also finds misspelled terms.

1. The lexicon: words that labelled toxic texts use and others don't. It is
   learned from about ``max_labelled`` labelled documents, chosen by hash where
   there are more, each distinct text once. A rare word counts like a frequent one.
2. The terms form a trie. A Levenshtein automaton of each word of a document
   walks it, which finds the terms within one edit without trying them all.
3. A window of words around each hit tells quotation from abuse: quotation marks
   around the term, or a word of reporting or mention before it.
4. How many hits of each kind a document has decides its score: the share of
   toxic texts among the labelled ones with as many.

Only the text is an input of a score. Defined cases: null and empty texts have
no hits and score like other texts without any; without labels every score is 0;
rows with repeated ids are scored one by one; of several labels of a document the
toxic one counts.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import read_table, text_key, written

#: Bounds what is learned from, and with it the lexicon that every executor holds.
MAX_LABELLED = 50_000
MIN_TEXTS, MIN_PRECISION = 3, 0.9
MIN_FUZZY_LENGTH = 6
WINDOW_WORDS = 4
CACHED_WORDS = 500_000
WORD = re.compile(r"[^\W_]+")
NOT_WORD = r"[^\p{L}\p{N}]+"
QUOTES = re.compile("[\"“”„«»]")
# Words that report what somebody said, in English, German, French and Spanish.
MENTION = {
    "said", "says", "wrote", "called", "quote", "quoted", "word", "term", "slur", "reported", "claimed",
    "sagte", "schrieb", "nannte", "zitat", "zitierte", "wort", "begriff", "schimpfwort", "berichtete", "behauptete",
    "écrit", "appelé", "citation", "cité", "mot", "terme", "insulte", "rapporté", "affirmé",
    "dijo", "escribió", "llamó", "cita", "citó", "palabra", "término", "insulto", "informó", "afirmó"}
HITS = T.StructType([T.StructField(n, T.IntegerType()) for n in ("exact", "misspelled", "quoted")])


class Automaton:
    """Accepts the strings within ``edits`` edits of ``word``. A state holds, for
    each prefix of the word, the edits needed to reach it (at most ``edits`` + 1)."""

    def __init__(self, word: str, edits: int = 1):
        self.word, self.edits = word, edits

    def start(self) -> list[int]:
        return [min(i, self.edits + 1) for i in range(len(self.word) + 1)]

    def step(self, state: list[int], char: str) -> list[int]:
        out = [min(state[0] + 1, self.edits + 1)]
        for i, own in enumerate(self.word):
            out.append(min(out[i] + 1, state[i + 1] + 1, state[i] + (own != char), self.edits + 1))
        return out


def halves(text: str, length: int) -> tuple:
    """The pieces of ``text`` that a term of ``length`` letters within one edit
    may have as its first or second half."""
    cut = length // 2
    return (length, 0, text[:cut]), (length, 1, text[cut - length:])


class Lexicon:
    """Terms in tries; remembers the words it has looked up.

    One edit leaves one half of a term as it is. There is a trie for each half,
    so a word only meets terms that share a half with it.
    """

    def __init__(self, terms: list[str]):
        self.terms, self.tries, self.known = set(terms), {}, {}
        for term in terms:
            if len(term) >= MIN_FUZZY_LENGTH:
                for half in halves(term, len(term)):
                    node = self.tries.setdefault(half, {})
                    for char in term:
                        node = node.setdefault(char, {})
                    node[""] = term

    def near(self, word: str) -> bool:
        """Whether a term lies within one edit of ``word``."""
        paths = []
        automaton = Automaton(word)
        for length in (len(word) - 1, len(word), len(word) + 1):
            for half in halves(word, length):
                if half in self.tries:
                    paths.append((self.tries[half], automaton.start()))
        while paths:
            node, state = paths.pop()
            for char, below in node.items():
                if char == "":
                    if state[-1] <= automaton.edits:
                        return True
                    continue
                reached = automaton.step(state, char)
                if min(reached) <= automaton.edits:
                    paths.append((below, reached))
        return False

    def kind(self, word: str) -> int:
        """2 for a term, 1 for a misspelled one, else 0."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            found = self.known[word] = 2 if word in self.terms else int(
                len(word) >= MIN_FUZZY_LENGTH - 1 and self.near(word))
        return found

    def hits(self, text: str) -> tuple[int, int, int]:
        """Terms, misspelled terms and quoted ones in ``text``."""
        lower = text.lower()
        found = {w: k for w in set(WORD.findall(lower)) if (k := self.kind(w))}
        if not found:
            return 0, 0, 0
        counts, places = [0, 0, 0], list(WORD.finditer(lower))
        for i, place in enumerate(places):
            kind = found.get(place.group())
            if kind:
                before, after = places[max(0, i - WINDOW_WORDS):i], places[i + 1:i + 1 + WINDOW_WORDS]
                left = lower[before[0].start() if before else 0:place.start()]
                right = lower[place.end():after[-1].end() if after else len(lower)]
                quoted = (len(QUOTES.findall(left)) % 2 == 1 and QUOTES.search(right)) or any(
                    w.group() in MENTION for w in before)
                counts[2 if quoted else 2 - kind] += 1
        return tuple(counts)


def learn_terms(labelled: DataFrame) -> list[str]:
    """The words that tell toxic texts, from ``text, toxic``."""
    words = F.array_distinct(F.split(F.lower("text"), NOT_WORD))
    texts = labelled.where("text is not null").groupBy(text_key(F.col("text")).alias("key")).agg(
        F.first(words).alias("words"), F.max("toxic").alias("toxic"))
    counted = texts.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("all"))
    chosen = counted.where((F.col("toxic") >= MIN_TEXTS) & (F.length("word") > 2)
                           & (F.col("toxic") >= MIN_PRECISION * F.col("all")))
    return sorted(r.word for r in chosen.select("word").collect())


def count_hits(lexicon):
    """Column function: a text's hits by kind, for a broadcast :class:`Lexicon`."""
    @F.arrow_udf(HITS)
    def hits(texts: pa.Array) -> pa.Array:
        found = np.array([lexicon.value.hits(t.as_py() or "") for t in texts], np.int32).reshape(-1, 3)
        return pa.StructArray.from_arrays([pa.array(found[:, k]) for k in range(3)], names=[f.name for f in HITS])
    return hits


def known_labels(labels: DataFrame, training, max_labelled: int) -> DataFrame:
    """``doc_id, toxic`` of the labelled documents to learn from, about
    ``max_labelled`` at most."""
    known = (labels.where(training & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return known.where(place * known.count() < max_labelled)


def score(docs: DataFrame, labels: DataFrame, training, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id, score`` and the hits of every document. ``labels`` has ``doc_id,
    toxic``; only rows where the column ``training`` is true are learned from."""
    known = F.broadcast(known_labels(labels, training, max_labelled))
    terms = learn_terms(docs.select("doc_id", "text").join(known, "doc_id"))
    hits = count_hits(docs.sparkSession.sparkContext.broadcast(Lexicon(terms)))
    found = written(docs.select("doc_id", hits("text").alias("hits")), "hits")
    kind = [F.least(f"hits.{f.name}", F.lit(3)).alias(f.name) for f in HITS]
    found = found.select("doc_id", *kind)
    names = [f.name for f in HITS]
    # One row per kind of hits: 64 at most.
    rates = F.broadcast(found.join(known, "doc_id").groupBy(*names).agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("all")))
    # Combinations that no labelled text has: as likely as the hits suggest.
    guess = F.least(F.lit(0.9), F.col("exact") * 0.5 + F.col("misspelled") * 0.3 + F.col("quoted") * 0.1)
    share = (F.coalesce("toxic", F.lit(0)) + guess) / (F.coalesce("all", F.lit(0)) + 1)
    return found.join(rates, names, "left").select("doc_id", share.cast("double").alias("score"), *names)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out quarter."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
                         "exact", "misspelled", "quoted")
