"""Spelling variants, fixed phrases and benchmark overlap against brute force. All rows are made up for the tests."""

import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from fieldwork.llm import decontamination, phrases, spelling
from fieldwork.llm.fingerprints import KeyFilter, Words, byte_table, mixed

DOCS = "doc_id bigint, text string, lang string, source string, word string, n bigint, key bigint, window string, tag string"


def table(spark, texts, langs=None):
    """Documents with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, langs[i] if langs else "en", "s", "w", 1, 2, "x", "y") for i, t in enumerate(texts)], DOCS)


def lower(text):
    return text.encode().lower().decode()


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_word_counts_by_definition(spark):
    r = random.Random(4)
    words = ["".join(r.choice("abÉé") for _ in range(r.randint(1, 7))) for _ in range(40)]
    texts = ["1".join(r.choices(words, k=200)) for _ in range(30)] + [None, "", "__ 12 Ж", "ÀÉ" * 900_000 + " abcde"]
    want = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = lower(run)
            h = crc32(f"{i}:{run}".encode())
            if h % 5 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            want[run] += 1
    got = spelling.count_words(table(spark, texts), gaps=5, least_letters=3, least_count=2).collect()
    assert {x["word"]: x["n"] for x in got} == {w: n for w, n in want.items() if n >= 2 and len(w) >= 3}


def test_spelling_variants_match_brute_force(spark):
    r = random.Random(6)
    base = ["".join(r.choice("abcdeé𠀀") for _ in range(r.randint(1, 9))) for _ in range(60)]
    edited = [w[:i] + r.choice(["", "x", w[i:i + 1] + "a"]) + w[i + 1:] for w in base for i in r.choices(range(len(w)), k=5)]
    counts = {w: r.choice([1, 2, 2, 4, 9, 30]) for w in [*base, *edited] if w}
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and distance(v, w) == 1] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    root = lambda w: root(form[w]) if form[w] else w
    want = {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    got = spelling.spelling_variants(words).collect()
    assert {tuple(x) for x in got} == want and len(got) == len(want)
    assert any(form[w] and form[form[w]] for w in counts)
    assert spelling.spelling_variants(words.limit(0)).collect() == []


def test_keys_of_words_are_not_sent_to_all_tasks(spark, scratch):
    # A few words, stored: Spark takes the table for small, whatever number of keys is made of it.
    spark.createDataFrame([("planet", 9), ("planets", 3)], "word string, n bigint").write.parquet(f"{scratch}/words")
    near = spelling.near_words(spark.read.parquet(f"{scratch}/words"))
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString() and near.count() == 2


def brute_phrases(rows, least, best, percent=100):
    """The same report from plain counts of tuples of words."""
    count, total = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                count.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    out = {}
    frequent = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    for (lang, *p), a in frequent.items():
        if any(lang == q[0] and len(q) > len(p) + 1 and 100 * b >= percent * a and any(list(q[i:i + len(p)]) == p for i in range(1, len(q) - len(p) + 1))
               for q, b in frequent.items()):
            continue
        score, k = min((1000 * a * total[lang] // (count[lang, *p[:k]] * count[lang, *p[k:]]), k) for k in range(1, len(p)))
        out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), count[lang, *p[:k]], count[lang, *p[k:]], total[lang]))
    return {(lang, i, p.decode(), -a, left, right, n, -score) for lang, found in out.items()
            for i, (score, a, p, left, right, n) in enumerate(sorted(found)[:best], 1)}


@pytest.mark.parametrize("best", [2000, 7])
def test_collocations_match_brute_force(spark, best):
    r = random.Random(8)
    fixed = ["New York", "as well as the", "one TWO three four five six", "É é", "na na na na"]
    texts = ["".join(r.choice([*fixed, *"abcdefgh"]) + r.choice([" ", " ", "  ", "\t ", ". ", "\n", "\x0c"]) for _ in range(120)) for _ in range(60)]
    langs = [r.choice(["en", "fr", None]) for _ in texts] + ["en", "de", "de"]
    texts += [None, "", "..."]
    found = phrases.frequent_phrases(table(spark, texts, langs), least=12)
    got = phrases.collocations(found, best=best).collect()
    assert {tuple(x)[:8] for x in got} == brute_phrases([(lang or "und", t) for lang, t in zip(langs, texts)], 12, best)
    for x in got[:20]:
        assert x["phrase"].split()[0] in lower(texts[int(x["doc_id"])])
    assert phrases.collocations(phrases.frequent_phrases(table(spark, texts).limit(0))).collect() == []


def test_phrases_are_spelled_out_about_once(spark):
    """However many tasks have a phrase. The texts are made up for the test."""
    texts = table(spark, ["one two three four"] * 4_000).repartition(40).selectExpr(
        "cast(doc_id as string) as doc_id", "cast(text as binary) as text", "'en' as lang", "xxhash64(doc_id) & 65535 as group")
    counts = phrases._frequent(texts, range(1, 5), 100)
    rows = phrases._pointed(texts, phrases._places(counts), range(1, 5)).where("size > 0").collect()
    assert {x["phrase"] for x in rows} == {"one", "two", "three", "four", "one two", "two three", "three four", "one two three", "two three four", "one two three four"}
    assert len(rows) < 20


def test_benchmark_overlap_matches_brute_force(spark):
    r = random.Random(9)
    words = [*"abcdefghij", "É", "漢字", "x1"]
    text = lambda n: "".join(r.choice(words) + r.choice([" ", "-", "\n", "__"]) for _ in range(n))
    items = [text(r.choice([1, 3, 7, 10, 14, 30])).upper() for _ in range(40)] + [None, "", "...", "a b c", "A, B, C"]
    docs = [text(r.randint(0, 40)) + (r.choice(items) or "") + text(r.randint(0, 9)) for _ in range(80)] + [None, "", "??", "c a b"]
    find = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(t or ""))
    want = []
    for i, doc in enumerate(docs):
        have, hit, named = find(doc), set(), set()
        for k, item in enumerate(items):
            parts = find(item)
            size = min(10, len(parts))
            wanted = {tuple(parts[j:j + size]) for j in range(len(parts) - size + 1)} if size else set()
            places = [j for j in range(len(have) - size + 1) if tuple(have[j:j + size]) in wanted]
            hit |= {j + x for j in places for x in range(size)}
            named |= {str(k)} if places else set()
        want.append((i, len(have), len(hit), sorted(named)))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    documents = table(spark, docs)
    got = sorted(tuple(x) for x in decontamination.benchmark_overlap(documents, benchmark).collect())
    assert got == want
    twice = documents.where("doc_id < 3").unionByName(documents.where("doc_id < 3").selectExpr("null as doc_id", *documents.columns[1:]))
    got = decontamination.benchmark_overlap(twice.unionByName(twice), benchmark).collect()
    assert sorted((x["n_words"], x["n_hit"]) for x in got) == sorted(4 * [x[1:3] for x in want[:3]])
    clean = decontamination.benchmark_overlap(documents, benchmark.limit(0)).collect()
    assert sorted(tuple(x) for x in clean) == [(i, n, 0, []) for i, n, _, _ in want]
    assert decontamination.benchmark_overlap(documents.limit(0), benchmark).collect() == []


def test_fingerprints_do_not_depend_on_place():
    table = byte_table(b" ", b".")
    long = b"word " * 300_000
    words = Words.of([b"a bc a  bc", None, long + b"a bc.a bc", b""], table)
    keys, whole = words.phrases(2)
    at = [i for i in range(len(keys)) if whole[i] and words.spell(i, 2) == b"a bc"]
    assert len(at) == 4 and len(set(keys[at])) == 1
    assert set(words.text) == {0, 2} and not whole[3]
    assert len(Words.of([], table).phrases(3)[0]) == len(Words.of([b"a"], table).phrases(3)[0]) == 0


def test_colliding_phrases_are_told_apart():
    ids, langs = np.array([0, 1, 0, 1, 2, 1, 0, 1]), np.array([0, 0, 0, 0, 0, 0, 1, 1])
    at = np.array([0, 2, 4, 6])
    got = list(phrases._occurrences(np.zeros(8, np.uint64), at, 2, ids, langs))
    assert got == [(0, 2), (4, 1), (6, 1)]


def test_key_filter_holds_every_key(spark):
    keys = [3, -5, 2**63 - 1, -2**63, 0]
    has = KeyFilter.of(spark.createDataFrame([(k,) for k in keys], "key bigint")).has
    assert has(np.array(keys, np.int64).view(np.uint64)).all()
    assert has(mixed(np.arange(1000, 9000, dtype=np.uint64))).mean() < 0.01
    assert not KeyFilter.of(spark.createDataFrame([], "key bigint")).has(np.arange(9, dtype=np.uint64)).any()
