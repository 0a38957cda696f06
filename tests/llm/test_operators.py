"""Training-data operators against brute force, exact round trips and planted cases. All rows are made up for the tests."""

import random
import tracemalloc

import duckdb
import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from fieldwork.llm import exact_dedup, knn, language, line_dedup, mixing, pieces, quality, queries, simhash, stages, toxicity, training_order
from fieldwork.session import work_dir
from tests.oracle import rows_equal

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, score double, stream int"


def duck(base):
    con = duckdb.connect()
    for name in ("documents", "embeddings"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def table(spark, texts, langs=None, sources=None):
    """Documents with further columns whose names operators use inside."""
    rows = [(i, t, langs[i] if langs else "en", sources[i] if sources else f"s{i % 3}", len(t or ""), "r", 0.5, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exact_duplicates_match_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    ok, why = rows_equal(queries.exact_duplicates(spark, base).collect(), duck(base).execute(queries.EXACT_DUPLICATES_SQL).fetchall())
    assert ok, why


def test_digest_index_keeps_earlier_batches(spark):
    path = work_dir(spark, "index")
    first = table(spark, ["a", "A", None, "", "É"])
    kept = lambda df, name: {(r["doc_id"], r["keep_id"], r["kept"]) for r in exact_dedup.deduplicate(df, exact_dedup.DigestIndex(spark, name, path, 4)).collect()}
    want = {(0, 1, False), (1, 1, True), (2, 3, False), (3, 3, True), (4, 4, True)}
    assert kept(first, "index_one") == want
    assert kept(first, "index_two") == want
    later = spark.createDataFrame([(9, "a"), (10, "é")], "doc_id bigint, text string")
    assert kept(later, "index_three") == {(9, 1, False), (10, 10, True)}
    assert kept(later.limit(0), "index_four") == set()


def test_nearest_vectors_match_sql(spark, data_root):
    base = f"{data_root}/sf0.001"
    ok, why = rows_equal(queries.nearest_vectors(spark, base).collect(), duck(base).execute(queries.NEAREST_VECTORS_SQL).fetchall())
    assert ok, why


def test_top_k_with_ties_and_odd_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(12)] + [(50, None), (51, [1.0, None]), (52, [float("nan"), 1.0]), (53, []), (100, [0.5, -1.0]), (100, [0.5, -1.0])]
    vectors = knn.whole_vectors(spark.createDataFrame(rows, "id bigint, v array<double>"), "id", "v")
    got = sorted(tuple(r) for r in knn.top_k(vectors, vectors.where("id in (0, 100)"), k=3).collect())
    assert got == [(0, 1, 1, 65536), (0, 2, 2, 65536), (0, 3, 3, 65536), (100, 1, 0, 32768), (100, 2, 1, 32768), (100, 3, 2, 32768)]
    assert knn.top_k(vectors.limit(0), vectors.limit(0)).collect() == []


def test_top_k_of_uneven_and_large_vectors(spark):
    """Made-up whole-number vectors of one to four components, some with scores near the limit of 64 bits."""
    r = random.Random(8)
    vectors = {i: [r.choice([-3, 0, 5, 2**30, 2**30 + 1]) for _ in range(1 + i % 4)] for i in range(60)}
    table = spark.createDataFrame(list(vectors.items()), "id bigint, vec array<bigint>")
    want = set()
    for q in range(0, 60, 7):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:4], 1)}
    assert {tuple(x) for x in knn.top_k(table, table.where("id % 7 = 0"), k=4, pivots=5).collect()} == want


def test_empty_tables_give_empty_results(spark, data_root):
    """Operators that learn from or number documents, on a table without rows."""
    docs = table(spark, ["x"]).limit(0)
    assert pieces.encode(stages.piece_model(), docs).collect() == []
    assert stages.drop_toxic(spark, docs, f"{data_root}/sf0.001").collect() == []


def test_fingerprint_by_definition():
    text = "The quick Brown fox\tjumps  over the lazy É dog"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) % 2**64 == want
    assert simhash.fingerprint(b"a B") % 2**64 == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


@pytest.mark.parametrize("group_rows", [16_384, 16])
def test_near_links_join_all_close_fingerprints(spark, group_rows):
    r = random.Random(5)
    values = {r.getrandbits(64) for _ in range(300)}
    for start in list(values)[:40]:
        for _ in range(8):
            start ^= sum(1 << b for b in r.sample(range(64), r.randint(1, 5)))
            values.add(start)
    values = sorted(v - 2**64 if v >> 63 else v for v in values)

    def groups(links):
        label = {v: v for v in values}
        root = lambda v: v if label[v] == v else root(label[v])
        for a, b in links:
            label[max(root(a), root(b))] = min(root(a), root(b))
        return {v: root(v) for v in values}

    close = [(a, b) for i, a in enumerate(values) for b in values[:i] if ((a ^ b) % 2**64).bit_count() <= 4]
    nodes = spark.createDataFrame([(v,) for v in values], "fp bigint")
    links = [tuple(x) for x in simhash.near_links(nodes, group_rows=group_rows).collect()]
    assert all(((a ^ b) % 2**64) for a, b in links) and groups(links) == groups(close)


def test_near_duplicate_stage_keeps_one_of_each_group(spark):
    long = " ".join(f"word{i}" for i in range(400))
    docs = table(spark, [long, long + " more", "something else", None, "", long])
    kept = stages.drop_near_duplicates(spark, docs.unionByName(docs.where("doc_id = 2")), "")
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3]
    assert stages.drop_near_duplicates(spark, docs.limit(0), "").collect() == []
    # Two collections put together: the same id names different texts, two of them near copies.
    other = table(spark, ["another text altogether", long + " more"]).unionByName(docs.where("doc_id < 2"))
    assert sorted((r["doc_id"], r["text"]) for r in stages.drop_near_duplicates(spark, other, "").collect()) in (
        [(0, "another text altogether"), (0, long)],)


def test_repeated_lines(spark):
    one = "a line that is long enough to be compared"
    docs = table(spark, [f"{one}\nshort\n\n}}", f"{one}\nshot\n{one}!\nnothing like the others in here\n\n}}", one.replace("long", "lone"), one.replace("long", "wide"), None, "", f"{one}\n{one}"])
    got = {r["row"]["doc_id"]: (r["text"], r["removed"]) for r in line_dedup.remove_repeated_lines(docs.unionByName(docs.where("doc_id = 0"))).collect()}
    assert got == {0: (f"{one}\nshort\n\n}}", 0), 1: ("nothing like the others in here\n", 4), 2: ("", 1), 3: (one.replace("long", "wide"), 0),
                   4: (None, 0), 5: ("", 0), 6: ("", 2)}
    stage = stages.remove_repeated_lines(spark, docs, "")
    assert stage.columns == docs.columns and stage.count() == 7
    assert stages.remove_repeated_lines(spark, docs.limit(0), "").collect() == []


def test_single_edits_match_brute_force(spark):
    r = random.Random(1)
    base = ["".join(r.choice("abc ") for _ in range(n)) for n in [1, 1, 2, 3, 4, 5, 7, 9, *(r.randint(24, 27) for _ in range(12))]]
    lines = {x for b in base for x in [b, *(b[:i] + r.choice(["", "x", b[i] + "y"]) + b[i + 1:] for i in r.sample(range(len(b)), min(len(b), 6)))] if x}
    lines = [(i, i, t) for i, t in enumerate(sorted(lines, key=lambda _: r.random()))]

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            above, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        return row[-1]

    want = {i for i, _, a in lines if any(j < i and edits(a, b) <= 1 for j, _, b in lines)}
    got = line_dedup.near_repeats(spark.createDataFrame(lines, "line bigint, first bigint, text string"))
    assert {x["line"] for x in got.collect()} == want


def test_mix_stays_within_a_block_of_the_target(spark):
    weights = spark.createDataFrame([("a", 0.5), ("b", 0.3), ("c", 0.2)], "source string, weight double")
    docs = spark.createDataFrame([(i, s) for i, s in enumerate("a" * 500 + "b" * 300 + "c" * 200)], "doc_id bigint, source string")
    rows = mixing.mix(docs, weights, block_documents=1, cycle=100).orderBy("slot", "place").collect()
    assert len({x["row"]["doc_id"] for x in rows}) == 1000 and [x["slot"] for x in rows] == list(range(1000))
    seen = dict.fromkeys("abc", 0)
    for n, x in enumerate(rows, 1):
        seen[x["row"]["source"]] += 1
        assert all(abs(seen[s] - n * w) < 1 for s, w in [("a", 0.5), ("b", 0.3), ("c", 0.2)])


@pytest.mark.parametrize("small", [0, 1500])
def test_mix_holds_uneven_weights_over_many_cycles(spark, small):
    """Every source, also one of many small ones, stays within a block of its exact share until the first one runs out."""
    weight = {f"s{i}": 1 / (i + 1.37) for i in range(7)} | {f"t{i}": 0.0004 * (1 + i % 3) for i in range(small)}
    total = sum(weight.values())
    sources = [s for s, w in weight.items() for _ in range(int(60_000 * w / total) + 1)]
    docs = spark.createDataFrame(list(enumerate(sources)), "doc_id bigint, source string")
    rows = mixing.mix(docs, spark.createDataFrame(list(weight.items()), "source string, weight double"), cycle=100).select(
        "slot", "place", "row.source").orderBy("slot", "place").collect()
    assert len(rows) == len(sources)
    seen, far = dict.fromkeys(weight, 0), 0
    for n, x in enumerate(rows[:59_000]):
        s = x["source"]
        due = n * weight[s] / total
        far = max(far, abs(seen[s] - due), abs(seen[s] + 1 - due))
        seen[s] += 1
    assert far < mixing.BLOCK_DOCUMENTS
    assert all(abs(seen[s] - 59_000 * w / total) < mixing.BLOCK_DOCUMENTS for s, w in weight.items())
    if small:
        assert sum(seen[s] > 0 for s in weight) > 0.99 * len(weight)


def test_mix_keeps_every_row(spark):
    docs = table(spark, ["x", None, "y", "z"], sources=[None, "a", "a", ""])
    docs = docs.unionByName(docs)
    mixed = stages.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and sorted(map(str, mixed.collect())) == sorted(map(str, docs.collect()))
    assert stages.mix_sources(spark, docs.limit(0), "").collect() == []


def test_encoded_documents_keep_the_mixed_order(spark):
    docs = table(spark, ["word " * (1 + i * i % 97) for i in range(300)], sources=["a" if i % 3 else "b" if i % 2 else "c" for i in range(300)])
    mixed = stages.mix_sources(spark, docs, "").select("doc_id", "source", "text")
    want = [r["doc_id"] for r in mixed.collect()]
    path = work_dir(spark, "mixed")
    for part in (want[:20], want[20:230], want[230:]):
        mixed.where(F.col("doc_id").isin(part)).coalesce(1).write.mode("append").parquet(path)
    encoded = stages.encode_pieces(spark, spark.read.parquet(path), "")
    assert [r["doc_id"] for r in encoded.orderBy("slot", "place").collect()] == want


def test_pieces_round_trip_and_best_path(spark):
    model = stages.piece_model()
    texts = ["Hello world", "", None, "  two  spaces ", "line\n\n\tbreak", "a marker ▁ and 漢字 𠀀 é", " ", "x" * 5000, "\x00"]
    rows = pieces.encode(model, table(spark, texts)).withColumn("back", pieces.decode(model, F.col("piece_ids"))).orderBy("doc_id").collect()
    assert [r["back"] for r in rows] == texts and all(r["exact"] for r in rows)
    assert rows[1]["piece_ids"] == [] and rows[2]["piece_ids"] is None

    small = pieces.PieceModel([b"a", b"b", b"ab", b"ba", b"bab", b" a"] + [bytes([i]) for i in range(256)], [-1.0, -1.5, -1.2, -2.0, -1.9, -0.7] + [None] * 256, list(range(6, 262)))

    def best(text):
        if not text:
            return 0.0
        return max([s + best(text[len(t):]) for t, s in zip(small.texts, small.scores) if s is not None and text.startswith(t)], default=-99)

    for n in range(1, 9):
        for word in {"".join(random.Random(k).choice("ab") for _ in range(n)) for k in range(12)}:
            ids = small.best_path(f" a{word}".encode())
            assert sum(small.scores[i] for i in ids) == pytest.approx(best(f" a{word}".encode()))
            assert small.best_paths([f" a{word}".encode()]) == [np.array(ids, np.int32).tobytes()]


def test_maximal_segments_by_definition():
    assert toxicity.maximal_segments([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5]) == [(0, 1, 4), (2, 3, 3), (4, 11, 7)]
    assert toxicity.maximal_segments([]) == [] and toxicity.maximal_segments([-1.0]) == []


def test_maximal_segments_of_random_scores():
    def plain(scores):
        """The same, looking through all earlier segments each time."""
        found, total = [], 0
        for i, score in enumerate(scores):
            before, total = total, total + score
            if score <= 0:
                continue
            new = (i, i + 1, before, total)
            while (k := max((k for k, f in enumerate(found) if f[2] < new[2]), default=-1)) >= 0 and found[k][3] < total:
                new = (found[k][0], i + 1, found[k][2], total)
                del found[k:]
            found.append(new)
        return [(a, b, high - low) for a, b, low, high in found]

    r = random.Random(7)
    for _ in range(500):
        scores = [r.randint(-4, 4) for _ in range(r.randint(0, 40))]
        assert toxicity.maximal_segments(scores) == plain(scores)
    # Each segment starts lower than the one before: a pass that steps back through them all would take hours.
    assert len(toxicity.maximal_segments([1.0, -2.0] * 400_000)) == 400_000


def test_toxic_passages_are_found(spark):
    r = random.Random(2)
    word = lambda: "".join(r.choice("aeioulmnrst") for _ in range(6))
    texts = [" ".join(word() for _ in range(60)) + (" grobian" + r.choice(["s", "en", ""]) + " foul grobian" if i % 4 == 0 else "") for i in range(400)] + [None, ""]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(300, None), (None, 1)], "doc_id bigint, toxic int")
    model = toxicity.fit(docs, labels)
    rows = docs.select("doc_id", "text", toxicity.toxicity(model, F.col("text")).alias("t")).collect()
    assert all((x["t"]["score"] >= 0.5) == (x["doc_id"] % 4 == 0 and x["doc_id"] < 400) for x in rows)
    hit = rows[0]
    assert hit["text"][hit["t"]["passages"][0]["start"]:hit["t"]["passages"][0]["end"]].startswith("grobian")
    assert 0 <= toxicity.fit(docs, labels.limit(0)).score("a")[0] < 0.5


def test_languages_of_held_out_texts(spark, data_root):
    base = f"{data_root}/sf0.01"
    rows = queries.document_languages(spark, base).join(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(x["lang"] == x["lang_pred"] for x in rows) > 0.97 * len(rows)
    docs = table(spark, [None, "", "12 !", "the", "the other"], langs=["en", "en", None, "en", "en"])
    got = docs.select(language.language(language.fit(docs), F.col("text")).alias("l")).collect()
    assert [x["l"]["lang"] for x in got] == ["und", "und", "und", "en", "en"]
    assert language.fit(docs.limit(0)) == {}


def test_quality_of_held_out_documents(spark, data_root):
    base = f"{data_root}/sf0.01"
    rows = queries.document_quality(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").where("held_out").collect()
    assert sum(x["quality"] == x["predicted"] for x in rows) > 0.9 * len(rows)
    docs = table(spark, [None, ""])
    model = quality.fit(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert all(0 <= x["q"] <= 1 for x in docs.select(quality.quality(model, F.col("text"), F.col("lang"), F.col("source")).alias("q")).collect())


def test_quality_scores_many_words_in_little_memory():
    documents = pd.Series([np.arange(25_000, dtype="<u4").tobytes()] * 40)
    view = quality.WordView(np.ones(quality.TERMS))
    tracemalloc.start()
    odds = view.log_odds(documents)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert odds == pytest.approx(np.full(40, 49_999 ** 0.5))
    assert peak < 40e6


def test_quality_knows_words(spark):
    """Good and poor texts of the same form, made up for the test, differ in their words only."""
    r = random.Random(3)
    words = {1: ["river", "stone", "cloud", "plant", "light", "ocean"], 0: ["cheap", "offer", "deals", "bonus", "prize", "sales"]}
    docs = table(spark, [" ".join(r.choice(words[i % 2]) for _ in range(30)) for i in range(400)], sources=["web"] * 400)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id bigint, quality int")
    score = quality.quality(quality.fit(docs, labels), F.col("text"), F.col("lang"), F.col("source"))
    got = docs.where("doc_id >= 200").select("doc_id", score.alias("q")).collect()
    assert len(got) == 200 and all((x["q"] > 0.5) == (x["doc_id"] % 2 == 1) for x in got)


def test_page_odds_take_no_python_process(spark):
    page = quality.PageView(np.array([0.5, -2.0, 3.0]), 0.25)
    rows = spark.createDataFrame([([1.0, 2.0, 3.0],), ([0.0, 0.0, 0.0],)], "page array<double>")
    got = rows.select("page", page.odds(F.col("page")).alias("odds"))
    assert "Python" not in got._jdf.queryExecution().executedPlan().toString()
    assert [x["odds"] for x in got.collect()] == pytest.approx(page.log_odds(np.array([x["page"] for x in rows.collect()])).tolist())


@pytest.mark.parametrize("size", [1, 2, 3, 1000, 65_537])
def test_permutation(size):
    got = training_order.permute(np.arange(size), size, key=3)
    assert sorted(got.tolist()) == list(range(size))


def test_training_shards_hold_every_token(spark):
    encoder = training_order.RankEncoder({bytes([i]): i for i in range(256)})
    texts = ["a" * 20, None, "", "hello", "é" * 9]
    folder = work_dir(spark, "shards")
    rows = training_order.write_in_training_order(table(spark, texts), encoder, folder, encoder.end_token, length=8, shards=3).collect()
    assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
    parts = {}
    for r in rows:
        tokens = training_order.read_sequences(folder, r["shard"], r["place"], 1, encoder.end_token, 8)[0]
        assert (tokens[r["tokens"]:] == encoder.end_token).all()
        parts[r["doc_id"], r["part"]] = bytes(tokens[:r["tokens"]].tolist())
    assert [b"".join(parts[k] for k in sorted(parts) if k[0] == i).decode() for i in range(5)] == [t or "" for t in texts]


def test_sequences_are_shuffled_compressed():
    tokens = np.tile(np.arange(500, 600, dtype="<u2"), 6)
    end = np.full(1_024, 9, "<u2").tobytes()
    data = training_order.packed(tokens)
    assert len(data) < tokens.nbytes / 2
    assert training_order.filled(data, end) == tokens.tobytes() + end[tokens.nbytes:]
    assert training_order.filled(training_order.packed(tokens[:0]), end) == end
