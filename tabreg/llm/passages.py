"""Exact removal of passages that already occurred earlier in the corpus.

A window is ``WINDOW`` consecutive words of one document. Every word that lies in a window
whose words also start earlier (in a smaller doc_id, or earlier in the same document) goes.

Hashing and exchanging every window would be costly, so repeats are found by anchors: runs of
``ANCHOR`` words hashed only where their position modulo ``PERIOD`` lies in a difference cover.
Such a cover holds, for any two positions, a shift below the period that brings both onto it.
Two equal windows therefore always share an anchor at the same shift. First, anchors that occur
twice are found; then only the windows around those are hashed in full and their first
occurrence is settled.

Documents are worked on in chunks of bounded size. A chunk sends each distinct hash once, so a
passage that a third of all documents share costs one entry per chunk, not one per document.
The text itself is shuffled once and that shuffle is read by both later steps.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm import tables
from tabreg.llm.words import Words, hash_runs, hash_words, mix, split_words

WINDOW = 20
#: Positions modulo 13 whose differences give every remainder.
PERIOD, COVER = 13, (0, 1, 3, 9)
#: Any shift below the period leaves this many words of the window behind it.
ANCHOR = WINDOW - PERIOD + 1
CHUNK_BYTES = 8_000_000

_ON_COVER = np.isin(np.arange(PERIOD), COVER)
_CHECK_SEED = 7


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    """All 64-bit values packed in a binary column."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64)


def _runs_inside(words: Words, length: int) -> np.ndarray:
    """Whether a run of ``length`` words starts at each word and ends in the same text."""
    last = np.repeat(words.first[1:], np.diff(words.first))
    return np.arange(len(words.start)) + length <= last


class Chunk:
    """Hashes of one chunk of documents."""

    def __init__(self, docs: pa.Table):
        self.ids = docs["doc_id"].to_numpy()
        self.words = split_words(docs["text"])
        self.hashes = hash_words(self.words)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions on the cover that start an anchor, and the anchors' hashes."""
        runs = hash_runs(self.hashes, ANCHOR)
        within = np.arange(len(self.hashes)) - np.repeat(self.words.first[:-1], np.diff(self.words.first))
        at = np.flatnonzero(_ON_COVER[within % PERIOD] & _runs_inside(self.words, ANCHOR))
        return at, runs[at]

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions that start a window, and the windows' hashes."""
        at = np.flatnonzero(_runs_inside(self.words, WINDOW))
        return at, hash_runs(self.hashes, WINDOW)[at]

    def windows_around(self, anchors: np.ndarray) -> np.ndarray:
        """Windows that hold one of the anchors at a shift below the period."""
        edges = np.zeros(len(self.hashes) + 1, np.int64)
        np.add.at(edges, np.maximum(anchors - PERIOD + 1, 0), 1)
        np.subtract.at(edges, anchors + 1, 1)
        return np.flatnonzero((np.cumsum(edges[:-1]) > 0) & _runs_inside(self.words, WINDOW))

    def checks(self) -> np.ndarray:
        """A second hash of every run that is as long as a window."""
        return hash_runs(mix(self.hashes + np.uint64(_CHECK_SEED)), WINDOW)


def _dealt(chunk: int, n_chunks: int, hashes: np.ndarray, **more: np.ndarray) -> pa.Table:
    """Pack values by the bucket that their hash falls in, one row per bucket with any."""
    bucket = (hashes >> np.uint64(20)) % np.uint64(n_chunks)
    order = np.argsort(bucket, kind="stable")
    buckets, begin = np.unique(bucket[order], return_index=True)
    ends = np.append(begin[1:], len(order))
    columns = {"hashes": hashes, **more}
    packed = {name: [v[order[a:b]].tobytes() for a, b in zip(begin, ends)] for name, v in columns.items()}
    return pa.table({"bucket": pa.array(buckets.astype(np.int64)),
                     "chunk": pa.array(np.full(len(buckets), chunk, np.int64)),
                     **{name: pa.array(v, pa.binary()) for name, v in packed.items()}})


def _answers(sent: pa.Table, chosen: np.ndarray) -> pa.Table:
    """Return the chosen hashes to the chunks that sent them."""
    hashes = _numbers(sent["hashes"])
    sizes = np.array([len(x) // 8 for x in sent["hashes"].to_pylist()])
    ends = np.cumsum(sizes)
    found = [hashes[a:b][chosen[a:b]].tobytes() for a, b in zip(ends - sizes, ends)]
    return pa.table({"chunk": sent["chunk"], "hashes": pa.array(found, pa.binary())})


def find_shared_anchors(sent: pa.Table) -> pa.Table:
    """Anchors of one bucket that more than one chunk sent."""
    hashes = _numbers(sent["hashes"])
    _, at, times = np.unique(hashes, return_inverse=True, return_counts=True)
    return _answers(sent, times[at] > 1)


def find_later_windows(sent: pa.Table) -> pa.Table:
    """Windows of one bucket that a smaller doc_id of another chunk holds too."""
    hashes, checks = _numbers(sent["hashes"]), _numbers(sent["checks"])
    ids = _numbers(sent["ids"]).view(np.int64)
    order = np.lexsort((ids, checks, hashes))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (checks[order][1:] != checks[order][:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    later = np.empty(len(order), bool)
    later[order] = ids[order] > ids[order][first]
    return _answers(sent, later)


def _send_anchors(n_chunks: int) -> Callable:
    def send(key: tuple, docs: pa.Table) -> pa.Table:
        return _dealt(key[0].as_py(), n_chunks, np.unique(Chunk(docs).anchors()[1]))

    return send


def _send_windows(n_chunks: int) -> Callable:
    def send(key: tuple, docs: pa.Table, shared: pa.Table) -> pa.Table:
        chunk = Chunk(docs)
        at, anchors = chunk.anchors()
        _, inverse, times = np.unique(anchors, return_inverse=True, return_counts=True)
        repeated = (times[inverse] > 1) | np.isin(anchors, _numbers(shared["hashes"]))
        at = chunk.windows_around(at[repeated])
        hashes = hash_runs(chunk.hashes, WINDOW)[at]
        ids = chunk.ids[chunk.words.text_of_word()[at]]
        order = np.lexsort((ids, hashes))
        one = order[np.append(True, hashes[order][1:] != hashes[order][:-1])] if len(order) else order
        return _dealt(key[0].as_py(), n_chunks, hashes[one], checks=chunk.checks()[at[one]],
                      ids=ids[one].astype(np.int64))

    return send


def cut_words(words: Words, removed: np.ndarray) -> pa.Array:
    """Each text's remaining words, joined by single spaces."""
    keep = ~removed
    text = words.text_of_word()[keep]
    start, end = words.start[keep], words.end[keep]
    gap = np.append(text[1:] == text[:-1], False) if len(text) else np.empty(0, bool)
    edges = np.zeros(len(words.data) + 2, np.int8)
    edges[start] += 1
    np.subtract.at(edges, end + gap, 1)
    taken = np.cumsum(edges[:-2], dtype=np.int8) > 0
    data = words.data.copy()
    data[end[gap]] = ord(" ")
    size = np.bincount(text, end - start + gap, len(words.first) - 1).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(size)])
    return pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(offsets), pa.py_buffer(data[taken]))


def _cut(docs: pa.Table, later: pa.Table) -> pa.Table:
    chunk = Chunk(docs)
    at, hashes = chunk.windows()
    ids = chunk.ids[chunk.words.text_of_word()[at]]
    begin = at - chunk.words.first[chunk.words.text_of_word()[at]]
    order = np.lexsort((begin, ids, hashes))
    hashes, ids, begin = hashes[order], ids[order], begin[order]
    new = np.append(True, hashes[1:] != hashes[:-1]) if len(order) else np.empty(0, bool)
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    earlier = (ids != ids[first]) | (begin != begin[first]) | np.isin(hashes, _numbers(later["hashes"]))
    edges = np.zeros(len(chunk.hashes) + 1, np.int64)
    edges[at[order][earlier]] += 1
    edges[at[order][earlier] + WINDOW] -= 1
    removed = np.cumsum(edges[:-1]) > 0
    return pa.table({
        "doc_id": docs["doc_id"],
        "text": cut_words(chunk.words, removed).cast(pa.string()),
        "n_words": np.diff(chunk.words.first),
        "n_removed": chunk.words.per_text(removed),
    })


def remove_repeated_passages(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Every document without the words of earlier passages: doc_id, text, n_words, n_removed.

    ``text`` holds the words that stay, joined by single spaces. Null and empty texts have no
    words. Documents without a doc_id have no place in the order: their words all stay and
    remove nothing. Rows that repeat a doc_id count as one document at the same positions, so
    neither removes what the other holds at the same place. Other columns are ignored.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = total // chunk_bytes + 1
    known = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), "text", F.pmod(F.xxhash64("doc_id"), F.lit(n)).alias("chunk"))
    sent = "bucket long, chunk long, hashes binary"
    answer = "chunk long, hashes binary"
    anchors = known.groupBy("chunk").applyInArrow(_send_anchors(n), sent)
    shared = anchors.groupBy("bucket").applyInArrow(find_shared_anchors, answer)
    windows = known.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(
        _send_windows(n), f"{sent}, checks binary, ids binary")
    later = windows.groupBy("bucket").applyInArrow(find_later_windows, answer)
    cut = known.groupBy("chunk").cogroup(later.groupBy("chunk")).applyInArrow(
        lambda left, right: _cut(left, right), "doc_id long, text string, n_words long, n_removed long")
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    nameless = docs.where("doc_id is null").select(F.col("doc_id").cast("long"), words.alias("words")).select(
        "doc_id", F.array_join("words", " ").alias("text"), F.size("words").cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_removed"))
    return cut.union(nameless)


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to earlier passages, and a digest of what stays."""
    cut = remove_repeated_passages(tables.documents(spark, folder))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
