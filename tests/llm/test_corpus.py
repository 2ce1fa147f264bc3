"""Operators that compare documents, against plain Python versions. All texts are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabreg.llm import contamination, mixing, passages, simhash, tokens

SCHEMA = "doc_id long, text string"


def shared_texts(seed):
    draw = random.Random(seed)
    base = [draw.choice(["the", "of", "é", "longerword", "x"]) + str(draw.randrange(30)) for _ in range(3000)]
    rows = [(0, None), (1, ""), (2, "a " * 50)]
    for i in range(3, 120):
        words = []
        for _ in range(draw.randrange(6)):
            at = draw.randrange(2900)
            words += base[at:at + draw.randrange(1, 80)]
        rows.append((i, draw.choice([" ", "\n", "  "]).join(words)))
    return rows


@pytest.mark.parametrize("chunk_bytes", [8_000_000, 5_000])
def test_repeated_passages_match_a_direct_search(spark, chunk_bytes):
    rows, seen, expected = shared_texts(5), set(), {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for k in range(len(words) - passages.WINDOW + 1):
            window = tuple(words[k:k + passages.WINDOW])
            if window in seen:
                gone |= set(range(k, k + passages.WINDOW))
            seen.add(window)
        expected[i] = (" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone))
    docs = spark.createDataFrame([*rows, (None, "a  " * 30)], SCHEMA).withColumn("chunk", F.lit("x"))
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in passages.remove_repeated_passages(docs, chunk_bytes).collect()}
    assert got.pop(None) == (" ".join("a" * 30), 30, 0)
    assert got == expected
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("tile", [4096, 7])
def test_near_links_connect_what_all_pairs_connect(spark, tile):
    draw = random.Random(2)
    values = {0, -1}
    for _ in range(40):
        v = draw.getrandbits(64)
        for _ in range(draw.randrange(1, 8)):
            v ^= 1 << draw.randrange(64)
            values.add(v - (1 << 64) if v >> 63 else v)
    values = sorted(values)

    def classes(links):
        parent = {v: v for v in values}

        def root(v):
            while parent[v] != v:
                v = parent[v]
            return v

        for a, b in links:
            parent[root(a)] = root(b)
        return {frozenset(v for v in values if root(v) == r) for r in map(root, values)}

    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = classes(tuple(r) for r in simhash.near_links(prints, 2, tile).collect())
    assert found == classes((a, b) for a in values for b in values if ((a ^ b) & (2**64 - 1)).bit_count() <= 2)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(5, text), (3, text), (3, text), (None, text), (7, "other words here"), (8, None), (9, "")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"row": F.lit(1), "digest": F.lit(2)})
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 8]
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0


def test_leaks(spark):
    item = "One two, three four five six seven eight nine ten eleven twelve"
    items = spark.createDataFrame([(1, item), (2, "short item é"), (3, None), (4, "")], "item_id long, text string")
    rows = [(0, f"x {item.upper()} y"), (1, "a Short-item É. b"), (2, "a short item é b"), (3, None), (4, ""),
            (5, "one two three four five six seven eight nine"), (2, "a short item é b")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("words", F.lit(1))
    for largest in (100_000, 0):
        found = contamination.find_leaks(docs, items, largest_set=largest)
        got = sorted((r.doc_id, r.n_words, r.n, r.item_ids) for r in
                     found.withColumn("n", contamination.covered(F.col("spans"))).collect())
        assert got == [(0, 14, 12, ["1"]), (1, 5, 0, []), (2, 5, 3, ["2"]), (2, 5, 3, ["2"]), (3, 0, 0, []), (4, 0, 0, []),
                       (5, 9, 0, [])]
    assert sorted(r.doc_id for r in contamination.drop_leaking_documents(docs, items).collect()) == [1, 3, 4, 5]
    cut = {r.doc_id: r.text for r in contamination.cut_leaked_passages(docs, items).collect()}
    assert cut[0] == "x y" and cut[2] == "a b" and cut[1] == rows[1][1] and cut[3] is None


def test_budgets_go_to_siblings_first(spark):
    supply = {("bulk", "en", "s0"): 1000, ("own", "en", "a"): 100, ("own", "en", "b"): 300, ("own", "de", "a"): 50}
    leaves = spark.createDataFrame([(*k, v) for k, v in supply.items()], "domain string, lang string, source string, supply long")

    def shares(budget, epochs=1):
        found = mixing.leaf_budgets(leaves, budget, {"bulk": 1.0, "own": 1.0}, epochs).collect()
        return [next(r.budget for r in found if (r.domain, r.lang, r.source) == k) for k in supply]

    assert shares(400) == [200, 75, 75, 50]
    assert shares(800) == [400, 100, 250, 50]
    assert shares(1200) == [750, 100, 300, 50]
    assert shares(9000, 2) == [2000, 200, 600, 100]


def test_mixture_is_a_repeatable_prefix_of_each_source(spark):
    rows = [(i, "w " * 10, None if i % 7 == 0 else "en", f"s{i % 3}") for i in range(300)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("epoch", F.lit("x"))

    def taken(budget):
        found = mixing.mix_sources(docs, budget, {}).where("text is not null").collect()
        return {(r.doc_id, r.epoch) for r in found}

    small, large = taken(600), taken(1200)
    assert small < large and small == taken(600)
    assert 560 <= 10 * len(small) <= 600 and 1150 <= 10 * len(large) <= 1200
    assert taken(0) == set() and mixing.mix_sources(docs.limit(0)).count() == 0


def test_weights_hold_in_tokens_for_texts_without_spaces(spark, scratch):
    draw = random.Random(4)
    rows = [(i, (" " if i % 2 else "").join(draw.choice("abcdefgh") for _ in range(200)), "xy"[i % 2], "s") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    sizes = {r.doc_id: r.n for r in docs.select("doc_id", tokens.token_lengths("text").alias("n")).collect()}
    for mixed in (mixing.source_mixture(spark, scratch), corpus_pipeline.mix_to_weights(spark, docs, scratch)):
        taken = {"x": 0, "y": 0}
        for r in mixed.collect():
            taken[r.lang] += sizes[r.doc_id]
        half = sum(sizes.values()) / 2
        assert all(half - max(sizes.values()) <= n <= half + 1 for n in taken.values())


def test_pipeline_stages_accept_odd_rows(spark, scratch):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(1, good, "en", "s", 1), (2, good, None, None, None), (None, None, None, None, None), (3, "", "en", "s", 0),
            (4, good[::-1] + " a@b.com", "en", "s", 9)]
    spark.createDataFrame([(1, "nothing of this occurs anywhere at all in any text")], "item_id long, text string") \
        .write.parquet(f"{scratch}/benchmark.parquet")
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, docs in (("full", table), ("empty", table.limit(0))):
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
            stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}{number}")
            docs = spark.read.parquet(f"{scratch}/{name}{number}")
            assert docs.columns[:5] == table.columns
        texts = {r.doc_id: r.text for r in docs.collect()}
        assert set(texts) == ({1, 4} if name == "full" else set())
        assert name == "empty" or texts[4].endswith("<email>")
