"""Collocations against a direct count of all phrases, on made-up texts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabreg.llm import collocations

SCHEMA = "text string, lang string, score string"


def direct(rows, longest, least, top, absorbed):
    counts, sizes = Counter(), Counter()
    for text, lang, _ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in range(1, longest + 1):
                counts.update((lang, tuple(words[i:i + n])) for i in range(len(words) - n + 1))
    found = {}
    for (lang, words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        held = any(len(w) > len(words) and b >= least and other == lang and 100 * b >= absorbed * a
                   and any(w[i:i + len(words)] == words for i in range(len(w) - len(words) + 1))
                   for (other, w), b in counts.items() if b * 100 >= absorbed * a)
        if held:
            continue
        cuts = [(2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]],
                                           counts[lang, words[k:]]))
    return [(lang, rank + 1, phrase.decode(), -a, left, right, sizes[lang], -score)
            for lang, all_found in sorted(found.items())
            for rank, (score, a, phrase, left, right) in enumerate(sorted(all_found)[:top])]


def made_up_texts():
    rng = random.Random(4)
    words = ["New", "york", "city", "été", "a", "b", "c", "\x01", "naïve", "x" * 300, "d e", "ÀB"]
    passage = " ".join(rng.choices(words, k=60))
    texts = []
    for _ in range(120):
        gaps = rng.choices([" ", "  ", "\t", ", ", ".", "\n", " \r\n", "!?"], [20, 2, 2, 1, 1, 1, 1, 1], k=30)
        texts.append("".join(w + g for w, g in zip(rng.choices(words, k=30), gaps, strict=True)))
    rows = [(t, rng.choice(["en", "fr", "und", None]), "x") for t in texts]
    rows += [(passage + rng.choice(["", " end", "."]), "en", "x") for _ in range(40)]
    return rows + [(None, "en", None), ("", None, None), (" \t., ", "de", None), rows[0], rows[0]]


@pytest.mark.parametrize(("longest", "least", "top", "chunk"), [(4, 5, 2000, 1024), (3, 2, 20, 7), (2, 30, 5, 1)])
def test_phrases_equal_a_direct_count(spark, monkeypatch, longest, least, top, chunk):
    monkeypatch.setattr(collocations, "LONGEST_CHUNK", chunk)
    rows = made_up_texts()
    found = collocations.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), longest, least, top)
    expected = direct(rows, longest, least, top, 80)
    assert len(expected) >= 5 and sorted(map(tuple, found.collect())) == expected


def test_a_full_map_changes_no_result(spark, monkeypatch):
    monkeypatch.setattr(collocations, "MAP_BITS", 64)
    rows = made_up_texts()
    found = collocations.collocations(spark.createDataFrame(rows, SCHEMA), least=5).collect()
    assert sorted(map(tuple, found)) == direct(rows, 4, 5, 2000, 80)


def test_one_long_text_of_one_word(spark):
    rows = [("ha " * 100_000, "en", None)]
    found = collocations.collocations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in found] == [("en", 1, "ha ha ha ha", 99_997, 100_000, 99_998, 100_000, 999_979)]


def test_no_documents_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    texts = spark.createDataFrame([(None, None, None)], SCHEMA).withColumn("lang", F.lit(None).cast("string"))
    assert collocations.collocations(texts).count() == 0
