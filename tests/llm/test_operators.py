"""The training-data operators against plain Python versions, on small rows
made up for these tests: nulls, blanks, ties, repeated rows and odd columns."""

import gzip
import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sensorflow.llm import (decontamination, lines, mixing, neardup, quality, repeats, token_counts, toxicity,
                            url_filter, warc)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, quality int, doc int"
BLANK = re.compile(r"[^\x20\x09-\x0D]+")


def texts():
    """Made-up prose with copies, near copies, shared lines, junk and odd texts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n)) + "."
    shared = prose(12)
    base = [prose(rng.choice([3, 7, 40, 90])) + "\n" + prose(30) for _ in range(30)]
    near = [b.replace(b.split()[5], "changed", 1) for b in base[:8] if len(b.split()) > 60]
    return ([None, "", " \t\n ", "One", "one", "a b c d e f g", "A b c  d e f g", "x" * 3000, "é\r\n\n\nß"] + base
            + base[:6] + near + [f"{prose(20)}\n  {shared.upper()} \n{prose(9)}\n{shared}" for _ in range(5)])


@pytest.fixture(scope="module")
def rows():
    out = [(i, t, "en", ["s1", None, "s2", "s3"][i % 4], None, 1, 2) for i, t in enumerate(texts())]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def repeated(spark, rows):
    """The same rows, some twice, and one without an id."""
    return spark.createDataFrame(rows + rows[10:14] + [(None, rows[12][1], None, None, 5, None, None)], SCHEMA)


def low(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def shingle_set(text):
    words = BLANK.findall(low(text))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = {r[0]: shingle_set(r[1]) for r in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, s in sets.items():
            for b, t in sets.items():
                if s and t and 100 * len(s & t) >= 85 * len(s | t) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.groups(docs, 85).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("percent, words", [(80, 8), (80, 9), (85, 10)])
def test_short_texts_that_differ_by_a_word_are_linked(spark, percent, words):
    pairs = [" ".join(f"w{i}x{k}" for k in range(words)) for i in range(300)]
    docs = spark.createDataFrame([(2 * i + more, text + " end" * more) for i, text in enumerate(pairs)
                                  for more in (0, 1)], "doc_id long, text string")
    assert all(r.component_id == r.doc_id // 2 * 2 for r in neardup.groups(docs, percent).collect())


def test_line_dedup_equals_plain_version(docs, rows):
    key = lambda line: low(line.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and max(holders[key(line)]) != i
    want = {i: sum(gone(i, line) for line in (t or "").split("\n")) for i, t, *_ in rows}
    bitmaps = {r.doc["doc_id"]: r.dropped for r in lines.with_dropped(docs).collect()}
    got = {i: int(lines.unpack(bitmaps[i], len((t or "").split("\n"))).sum()) for i, t, *_ in rows}
    assert got == want and sum(want.values()) > 0


def test_repeated_bytes_equal_all_strings(docs, rows):
    seen, want = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        own = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = [any(own[k] in seen for k in range(max(0, p - 49), min(p, len(own) - 1) + 1)) for p in range(len(data))]
        want[i] = hashlib.sha256(bytes(b for b, g in zip(data, gone, strict=True) if not g)).hexdigest()
        seen.update(own)
    got = {r.doc_id: r for r in repeats.repeated_spans(docs).collect()}
    assert {i: r.kept_sha256 for i, r in got.items()} == want
    for i, text, *_ in rows:
        kept = bytearray((text or "").encode())
        for span in reversed(got[i].spans):
            del kept[span.start:span.start + span.length]
        assert hashlib.sha256(kept).hexdigest() == want[i] and got[i].n_bytes == len((text or "").encode())


def test_quality_measures_equal_plain_version(docs, rows):
    got = {r.doc_id: r.quality for r in quality.judge(docs.select("doc_id", "text")).collect()}
    for i, text, *_ in rows:
        words = BLANK.findall(text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        counts = Counter(windows)
        covered = {k + d for k, w in enumerate(windows) if counts[w] > 1 for d in range(3)}
        q = got[i]
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert q.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


@pytest.mark.parametrize("line, fails", [
    ("Home | News | Sport | About us | Contact", True), ("BUY!! THIS!! NOW!! OR!! NEVER!!", True),
    ("We use cookies to improve this site.", True), ("A plain sentence about rain.", False), ("", False),
    ("Log in", True), ("» Sign in or register", True), ("Please enable JavaScript to go on.", True),
    ("Accept all cookies", True), ("The blog in question has a new design in blue.", False),
    ("There was a sign in the window and a log in the fire.", False), ("She baked a cookie for everyone.", False),
    ("He learned JavaScript at school.", False)])
def test_line_rules(spark, line, fails):
    row = spark.createDataFrame([(line,)], "text string").select(
        quality.line_fails(F.col("text"), F.size(quality.text_words(F.col("text")))).alias("fails")).first()
    assert row.fails == fails


def test_mix_reaches_targets(docs):
    plan = mixing.mix(docs, rows_per_slice=7).collect()
    by_source = defaultdict(list)
    for r in plan:
        by_source[r.source].append(r)
        assert 0 <= r.taken <= 3 * r.size
    total = sum(r.size for r in plan)
    assert sum(r.target for r in {r.source: r for r in plan}.values()) == pytest.approx(total)
    for own in by_source.values():
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert sorted(map(str, plan)) == sorted(map(str, mixing.mix(docs, rows_per_slice=7).collect()))


def test_items_are_found_inside_long_documents(spark, rows):
    item = " ".join(f"question{i}" for i in range(30))
    long = " ".join(f"filler{i}" for i in range(5000))
    docs = spark.createDataFrame([(1, f"{long} {item.upper()} {long}"), (2, long), (3, None), (4, item[:150])],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.contamination(docs, items).collect()] == [(1, 7)]
    assert {r.doc_id for r in decontamination.remove_contaminated(docs, items).collect()} == {2, 3, 4}


def test_sections_add_up_to_the_whole_document():
    import os
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    for text in filter(None, texts()):
        for rule in token_counts.RULES:
            sections = token_counts.section_tokens(text, ranks, rule)
            assert sum(s["n_tokens"] for s in sections) == len(token_counts.token_ends(text, ranks))
            assert sum(s["n_chars"] for s in sections) == len(text)


def test_archives_round_trip_and_salvage(spark, tmp_path):
    page = "<html>" + "made up " * 40
    pages = [(1, "http://a.example/", page), (2, "http://b.example/", page), (3, None, None), (4, "http://c.example/", "x"),
             (5, "http://d.example/", "x")]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), folder)
    read = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in read.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    assert all(read[i].payload_digest == hashlib.sha256((h or "").encode()).hexdigest() for i, _, h in pages)
    # Bytes damaged on purpose: the first record is lost, the others are read.
    data = bytearray(b"".join(p.read_bytes() for p in sorted((tmp_path / "archives").glob("part-*"))))
    data[40:60] = bytes(20)
    found = list(warc.salvage(bytes(data)))
    assert found[0]["status"] == "gap" and sum(r["status"] == "record" for r in found) == 4


def made_up_record(page_id, url="http://a.example/", payload=b"made up"):
    return warc.record(page_id, url, payload, len(payload), hashlib.sha256(payload).hexdigest(), None,
                       "2025-01-01T00:00:00Z")


def test_pages_with_very_long_urls_are_read():
    url = "http://a.example/" + "x" * 200_000
    for data in (made_up_record(1, url), gzip.compress(made_up_record(1, url))):
        assert [(r["status"], r.get("url")) for r in warc.salvage(data)] == [("record", url)]


def test_records_around_damage_inside_a_member_are_read():
    # Bytes damaged on purpose.
    found = lambda data: [r.get("page_id", "gap") for r in warc.salvage(data)]
    bad = made_up_record(2).replace(b"made up", b"changed")
    last = gzip.compress(made_up_record(9))
    assert found(gzip.compress(made_up_record(1) + bad + made_up_record(3)) + last) == [1, "gap", 3, 9]
    noise = lambda i: random.Random(i).randbytes(3000).hex().encode()
    for level in (0, 6):
        member = gzip.compress(b"".join(made_up_record(i, payload=noise(i)) for i in (1, 2)), level)
        assert found(member[:-900] + last)[:2] == [1, "gap"] and found(member[:-900] + last)[-1] == 9
        assert found(member[:-900])[:2] == [1, "gap"]
        assert found(member[:-8] + bytes(8) + last).count(1) == 1


def test_lists_apply_as_of_the_fetch(spark):
    entries = spark.createDataFrame(
        [("ads", "Bad.example", True, "2025-01-10"), ("ads", "bad.example", False, "2025-02-10"), ("ads", None, True, None)],
        "list string, domain string, added boolean, dated string")
    captures = spark.createDataFrame(
        [(1, "http://www.bad.example/x", "2025-01-09"), (2, "https://www.BAD.example:80", "2025-01-10"),
         (3, "http://bad.example", "2025-02-10"), (4, None, None), (5, "http://notbad.example", "2025-01-20")],
        "page_id long, url string, fetched_at string")
    assert {r.page_id for r in url_filter.judge(captures, entries).collect() if r.blocked} == {2}


def test_misspelled_and_quoted_terms():
    # Made-up abuse for the test.
    lexicon = toxicity.Lexicon(["horrible", "scum"])
    assert lexicon.hits("you horrible scum") == (2, 0, 0)
    assert lexicon.hits("you horible person") == (0, 1, 0)
    assert lexicon.hits('the note "horrible" was removed') == (0, 0, 1)
    assert lexicon.hits("scam horror") == (0, 0, 0)


def test_stages_keep_columns_and_take_repeated_rows(repeated):
    for stage in (quality.clean, lines.drop_repeated, neardup.dedup, mixing.draw):
        for rows in (repeated, repeated.limit(0)):
            assert stage(rows).columns == repeated.columns
            stage(rows).collect()
    assert neardup.dedup(repeated).groupBy("doc_id").count().where("count > 1").count() == 0
