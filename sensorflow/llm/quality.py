"""Quality rules, line first: bad lines go, then documents that lost too much.

Every line is judged on its own. It fails when it is

* **navigation**: its words are strung together by separators such as ``|``;
* **badly punctuated**: a long line without any end of sentence, or one where
  marks such as ``!!`` or ``***`` hang on a large part of the words;
* **boilerplate**: a short line with a stock phrase (cookie notice, copyright...).

Failing lines are removed. A document is rejected when too small a share of its
words is left, or when it fails the base rules: too few words, or mostly
repeated three-word windows.

Defined cases: a null or empty text has no words and is rejected; blank lines
neither fail nor count; rows with repeated ids are judged one by one; other
columns pass through.

All of it is column expressions, one pass over the rows without a shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, text_words, with_text

SYMBOLS = "#*$%&|<>"
SEPARATORS = "|»›•·"
HUNG_MARKS = "!!|[#*$%&]{2,}"
SENTENCE_END = r"[.!?…。！？]"
# Patterns of whole words, in English, German, French and Spanish. What prose also
# says ("a sign in the window") counts only as it stands in notices and menus.
STOCK_PHRASES = (
    "all rights reserved", "privacy policy", "terms of use", "terms of service", "lorem ipsum", "click here",
    "skip to content", "(we|site|website|page|app) (also )?uses? cookies", "use of cookies",
    "(accept|allow|reject|decline|manage|enable)( all| our)? cookies",
    "cookies? (policy|notice|settings|preferences|consent)",
    "(enable|activate|allow|requires?|turn on) javascript",
    "javascript (is|must be|needs to be|has to be|seems to be) (currently )?(enabled|disabled|required|turned o(n|ff))",
    r"^[^\p{L}\p{N}]*(sign|log) in", "please (sign|log) in", "(sign|log) in to (your|view|continue|comment|post|read)",
    r"^[^\p{L}\p{N}]*subscribe to", "subscribe to (our|the newsletter)",
    "alle rechte vorbehalten", "datenschutzerklärung", "allgemeine geschäftsbedingungen", "hier klicken",
    "zum inhalt springen", "(verwendet|verwenden|nutzt|nutzen) cookies", "(alle )?cookies (akzeptieren|ablehnen|zulassen)",
    "cookie-(einstellungen|richtlinie|hinweis)", "javascript (aktivieren|ist deaktiviert)", "newsletter abonnieren",
    "tous droits réservés", "politique de confidentialité", "mentions légales", "conditions (générales )?d['’]utilisation",
    "cliquez ici", "aller au contenu", "(utilise|utilisons|utilisation) des cookies",
    "(accepter|refuser|gérer)( tous)?( les)? cookies", "(activer|activez) javascript", "abonnez-vous à (notre|la newsletter)",
    "todos los derechos reservados", "política de (privacidad|cookies)", "aviso legal", "(términos|condiciones) de uso",
    "haga clic aquí", "(ir|saltar) al contenido", "(utiliza|utilizamos|usa|usamos|uso de) cookies",
    "(aceptar|rechazar|configurar)( todas)?( las)? cookies", "(activar|active) javascript",
    "suscríbete a (nuestro|nuestra|la newsletter)",
)
STOCK_PHRASE = rf"(?<![\p{{L}}\p{{N}}])({'|'.join(STOCK_PHRASES)})(?![\p{{L}}\p{{N}}])"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_LEFT_SHARE = 0.5


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once per row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _count(text: Column, pattern: str) -> Column:
    return F.size(F.split(text, pattern)) - 1


def repeated_words(words: Column, width: int = 3) -> Column:
    """Number of words inside windows of ``width`` words that occur twice or more.

    Each window becomes one number: the upper bits of its hash, then its
    position in as few bits as the text needs. Sorted, equal windows are
    neighbours, and numbers sort much faster than structs.
    """
    def covered(w):
        bits = F.ceil(F.log2(F.size(w) + 1)).cast("int")
        return _let(bits, lambda b: _let(F.sort_array(windows(w, b)), lambda s: _let(twice(s, b), spread)))

    def upper(x, b):
        return F.call_function("shiftright", x, b)

    def windows(w, b):
        whole = F.slice(w, 1, F.greatest(F.size(w) - (width - 1), F.lit(0)))
        return F.transform(whole, lambda x, i: F.call_function(
            "shiftleft", upper(F.xxhash64(x, *[F.get(w, i + k) for k in range(1, width)]), b), b).bitwiseOR(i))

    def twice(s, b):
        hits = F.filter(s, lambda x, i: (upper(F.get(s, i - 1), b) == upper(x, b))
                        | (upper(F.get(s, i + 1), b) == upper(x, b)))
        return F.sort_array(F.transform(
            hits, lambda x: (x - F.call_function("shiftleft", upper(x, b), b)).cast("int")))

    def spread(p):
        return F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(width), x - F.coalesce(F.get(p, i - 1), x - width))),
            F.lit(0), lambda a, b: a + b)

    return _let(words, covered)


def line_fails(line: Column, words: Column) -> Column:
    """Whether a line of ``words`` words breaks a rule."""
    navigation = _let(_count(line, f"[{SEPARATORS}]"), lambda n: (n >= 3) & (n * 4 >= words))
    no_sentence = (words >= 20) & ~line.rlike(SENTENCE_END)
    hung_with_marks = _let(_count(line, HUNG_MARKS), lambda n: (n >= 3) & (n * 3 >= words))
    stock = (words <= 25) & F.lower(line).rlike(STOCK_PHRASE)
    return (words > 0) & (navigation | no_sentence | hung_with_marks | stock)


def judge(docs: DataFrame, min_words: int = MIN_WORDS, max_repeated_percent: int = MAX_REPEATED_PERCENT,
          min_left_share: float = MIN_LEFT_SHARE) -> DataFrame:
    """``docs`` with a struct ``quality``: the measures, the verdict ``kept``
    and ``lines``, each with its verdict ``fails``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.transform(F.split(text, "\n"), lambda line: F.struct(
        line.alias("line"), text_words(line).alias("words")))

    def measures(ls):
        judged = F.transform(ls, lambda x: _let(F.size(x["words"]), lambda n: F.struct(
            x["line"].alias("line"), n.alias("words"), line_fails(x["line"], n).alias("fails"))))
        worded = F.transform(F.filter(ls, lambda x: F.size(x["words"]) > 0), lambda x: x["line"])
        return _let(F.flatten(F.transform(ls, lambda x: x["words"])), lambda w: F.struct(
            F.size(w).alias("words"), repeated_words(w).alias("repeated"), judged.alias("lines"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            _let(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("dup_lines")))

    def verdict(m):
        failed = (m["words"] < min_words) | (m["repeated"] * 100 > m["words"].cast("long") * max_repeated_percent)
        left = F.aggregate(m["lines"], F.lit(0), lambda a, x: a + F.when(x["fails"], 0).otherwise(x["words"]))
        return _let(left, lambda n: F.struct(
            m["words"].cast("long").alias("n_words"), m["word_chars"].cast("long").alias("word_chars"),
            _count(text, f"[{SYMBOLS}]").cast("long").alias("n_symbols"),
            m["dup_lines"].cast("long").alias("n_dup_lines"),
            m["repeated"].cast("long").alias("n_repeat_words"), failed.alias("base_failed"),
            (~failed & (n >= m["words"] * min_left_share)).alias("kept"),
            n.cast("long").alias("n_words_left"), m["lines"].alias("lines")))

    return docs.select("*", _let(_let(lines, measures), verdict).alias("quality"))


def clean(docs: DataFrame, **limits) -> DataFrame:
    """Documents that pass, without their failing lines, in their own columns."""
    judged = judge(docs.select(F.struct("*").alias("doc"), "text"), **limits)
    # Through a generator, which no filter passes: otherwise the verdict would be computed for the
    # filter, and the lines once more for the text.
    judged = judged.select("doc", F.inline(F.array(F.struct("quality")))).where("quality.kept")
    left = F.transform(F.filter("quality.lines", lambda x: ~x["fails"]), lambda x: x["line"])
    return with_text(judged, F.array_join(left, "\n"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judge(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_words_left")])
