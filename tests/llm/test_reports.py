"""The corpus jobs on a small table with nulls and repeats, against plain versions of what they return."""

import hashlib
import os
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from tabreg.llm import contamination, identifiers, licenses, near_vectors, secret_scan, simhash, tables

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in tables.documents(spark, folder).select("doc_id", "text").collect()}


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def digest(found, kinds):
    return sha(",".join(f"{k}:{a}:{b}" for a, k, b in sorted(found, key=lambda s: (s[0], kinds.index(s[1])))))


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def test_identifiers(spark, folder, texts):
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
             "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def sound(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": all(int(p) <= 255 for p in found.split(".")) if kind == "ip" else True,
                "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]

    for r in identifiers.identifier_report(spark, folder).collect():
        found = [(m.start(), k, m.end()) for k, p in kinds.items() for m in re.finditer(p, texts[r.doc_id])
                 if sound(k, m[0])]
        assert r.base_sha256 == digest(found, list(kinds)), r.doc_id
        assert [r[f"n_{k}"] for k in kinds] == [sum(f[1] == k for f in found) for k in kinds]
        assert {f"{k}:{a}:{b}" for a, k, b in found} <= set(r.spans.split(","))


@pytest.mark.parametrize("run", [" ", "\t", "(", "1", "( ", "1 ", " at", "@ ", "(at) ", "one ", ". ", "+1", "-1"])
def test_long_runs_take_linear_time(run):
    # Quadratic time would take many minutes for these lengths.
    identifiers.mask(run * (2_000_000 // len(run)))


@pytest.mark.parametrize("written", ["jane (at) mail (dot) example (dot) org", "jane(at)(hidden)", "jane [at] \t mail  (dot)\tcom",
                                     "jane  at  mail  dot  com", "jane.doe at mail.com", "jane @ mail.com"])
def test_disguises_in_a_row_are_undone(written):
    assert ("(hidden)" in written) != ("jane" not in identifiers.mask(f"write to {written} today"))


def test_secrets(spark, folder, texts):
    kinds = {"assign": (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"""
                        r"""|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
             "access": (r"(AKIA[A-Z0-9]+)", 16), "hex": (r"([0-9a-f]+)", 32)}
    for r in secret_scan.secret_report(spark, folder).collect():
        found = [(m.start(), k, m.end()) for k, (p, least) in kinds.items()
                 for m in re.finditer(p, texts[r.doc_id]) if len(m[1]) >= least]
        assert r.base_sha256 == digest(found, list(kinds)), r.doc_id
        assert [r[f"n_{k}"] for k in kinds] == [sum(f[1] == k for f in found) for k in kinds]


def test_licences(spark, folder, texts):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for r in licenses.licence_report(spark, folder).collect():
        words = WORD.findall(lowered(texts[r.doc_id]))
        found = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                 if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in found]
        assert (r.n_words, r.n_base) == (len(words), len(found))
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if found else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1


def direct_leaks(text, items):
    words, hit, found = WORD.findall(lowered(text)), set(), set()
    for item, other in items:
        other = WORD.findall(lowered(other or ""))
        size = min(10, len(other))
        windows = {tuple(other[i:i + size]) for i in range(len(other) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)


def test_benchmark_leaks(spark, folder, texts):
    items = [(r.item_id, r.text) for r in tables.benchmark(spark, folder).collect()]
    for r in contamination.leak_report(spark, folder).where("doc_id % 3 = 0 or contaminated").collect():
        assert tuple(r)[1:] == direct_leaks(texts[r.doc_id], items), r.doc_id


@pytest.mark.parametrize("bits", [1 << 12, 1 << 26])
def test_a_benchmark_beyond_the_hash_set_gives_the_same_leaks(spark, folder, monkeypatch, bits):
    monkeypatch.setattr(contamination, "MAP_BITS", bits)
    docs, items = tables.documents(spark, folder), tables.benchmark(spark, folder)
    small, large = (contamination.find_leaks(docs, items, largest_set=n).select("doc_id", "spans", "item_ids")
                    for n in (10**6, 0))
    assert small.where(F.size("spans") > 0).count() > 0
    assert sorted(map(str, small.collect())) == sorted(map(str, large.collect()))


def test_fingerprints(spark, folder, texts):
    def direct(text):
        words = [w for w in re.split("[\x20\x09-\x0d]+", lowered(text)) if w]
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
        bits = [sum(h >> b & 1 for h in hashes) * 2 > len(hashes) for b in range(64)] if words else []
        return sum(1 << b for b, on in enumerate(bits) if on)

    for r in simhash.simhash_groups(spark, folder).where("doc_id % 4 = 0").collect():
        assert r.fingerprint == f"{direct(texts[r.doc_id]):016x}", r.doc_id


def test_near_vectors(spark, folder):
    rows = near_vectors.near_vector_groups(spark, folder).collect()
    assert len(rows) == tables.embeddings(spark, folder).count()
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)
