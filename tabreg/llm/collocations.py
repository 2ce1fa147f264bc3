"""Collocations: phrases whose words occur together far more often than apart.

Texts are parsed into chunks that depend on their content alone. A chunk begins at the start of
a piece of text or at a *trigger*, three words whose hash is a multiple of a fixed number, and
ends with the words of the next trigger. Repeated passages therefore give repeated chunks,
wherever they stand, and the corpus shrinks to a dictionary of distinct chunks with their
frequencies. Neighbouring chunks overlap in the words of the trigger; a phrase belongs to the
chunk in which it starts before that overlap, so each occurrence counts once.

Phrases are counted length by length inside the distinct chunks, weighted by frequency. A
phrase can only be frequent if both its beginning and its end, one word shorter, are. A bit
map of fixed size marks the hashes of the frequent phrases of each length, and tasks leave
out phrases that it rules out. Equal hashes let a rare phrase through, never the other way
round, and counts are taken on the phrases themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.llm import tables
from tabreg.llm.words import Words, hash_runs, hash_words, mix, text_bytes, text_slices
from tabreg.session import work_path

LONGEST = 4
LEAST_COUNT = 30
#: A phrase gives way to a longer one that has at least this share of its occurrences, in percent.
ABSORBED = 80
PHRASES_PER_LANG = 2000
SEPARATORS = b".,;:!?\n\v\f\r"
BLANKS = b" \t"
#: One in so many runs of words is a trigger; without any, a chunk still ends after so many words.
TRIGGER = 64
LONGEST_CHUNK = 1024
#: Bits of the map of frequent phrases: 8 MB.
MAP_BITS = 1 << 26


def _byte_set(values: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(values)] = True
    return found


def _split(data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of texts begin and end; ``bounds`` are the limits of the texts."""
    inside = ~gaps[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    begins = inside & (cut[:-1] | ~np.concatenate([[False], inside[:-1]]))
    ends = inside & (cut[1:] | ~np.concatenate([inside[1:], [False]]))
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return hash_words(Words(data, start, end, np.empty(0, np.int64), np.empty(0, np.int64)))


def _cut_out(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The byte ranges from start to end as strings."""
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    taken = data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)]
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(taken)).cast(pa.string())


def parse_chunks(texts: pa.Array, overlap: int) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Chunks of texts: number of the text, words joined by one space, and phrases that start in it."""
    data, bounds = text_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    start, end = _split(data, bounds, _byte_set(SEPARATORS + BLANKS))
    if not len(start):
        return np.empty(0, np.int64), pa.array([], pa.string()), np.empty(0, np.int32)
    words = np.arange(len(start))
    text = np.searchsorted(bounds, start, "right") - 1
    piece = np.cumsum(_byte_set(SEPARATORS)[data])[start]
    begins = np.concatenate([[True], (piece[1:] != piece[:-1]) | (text[1:] != text[:-1])])
    piece_ends = np.append(np.flatnonzero(begins), len(words))[np.cumsum(begins)]
    runs = hash_runs(_hashes(data, start, end), overlap)
    trigger = np.zeros(len(words), bool)
    trigger[:len(runs)] = runs % np.uint64(TRIGGER) == 0
    begins |= trigger & (words + overlap <= piece_ends)
    begins |= (words - np.maximum.accumulate(np.where(begins, words, 0))) % LONGEST_CHUNK == 0
    first = np.flatnonzero(begins)
    starts = np.diff(np.append(first, len(words)))
    last = np.minimum(first + starts + overlap, piece_ends[first])

    # All words with one space after each; the bytes of a chunk are a range of it.
    spaced = np.concatenate([[0], np.cumsum(end - start + 1)])
    joined = np.full(spaced[-1], 32, np.uint8)
    lengths = end - start
    shift = np.repeat(start - spaced[:-1], lengths)
    source = np.arange(len(shift)) + np.repeat(start - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
    joined[source - shift] = data[source]
    return text[first], _cut_out(joined, spaced[first], spaced[last] - 1), starts.astype(np.int32)


def chunk_dictionary(docs: DataFrame, overlap: int) -> DataFrame:
    """Distinct chunks of each language: lang, chunk, starts, count."""
    def parse(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                text, chunks, starts = parse_chunks(part["text"], overlap)
                yield pa.RecordBatch.from_arrays([part["lang"].take(pa.array(text)), chunks, pa.array(starts)],
                                                 ["lang", "chunk", "starts"])

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return texts.mapInArrow(parse, "lang string, chunk string, starts int").groupBy("lang", "chunk", "starts").count()


def _phrase_hashes(lang: pa.Array, words: np.ndarray, chunk: np.ndarray, length: int) -> np.ndarray:
    """Hash of the language and the words of the phrase that begins at each word."""
    names = lang.dictionary_encode()
    seeds = np.array([xxhash.xxh64_intdigest(x) for x in names.dictionary.to_pylist()], np.uint64)
    runs = hash_runs(words, length)
    return mix(runs ^ seeds[names.indices.to_numpy()][chunk[:len(runs)]])


def _map_of(frequent: DataFrame, length: int) -> np.ndarray:
    """Bit map of the hashes of frequent phrases, as 64-bit numbers."""
    def places(batches):
        for batch in batches:
            data, bounds = text_bytes(batch["phrase"])
            start, end = _split(data, bounds, _byte_set(b" "))
            chunk = np.repeat(np.arange(len(batch)), length)
            found = _phrase_hashes(batch["lang"], _hashes(data, start, end), chunk, length)[::length]
            yield pa.RecordBatch.from_arrays([pa.array((found % np.uint64(MAP_BITS)).astype(np.int64))], ["place"])

    bits = frequent.select("lang", "phrase").mapInArrow(places, "place long").groupBy(
        F.shiftright("place", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits"))
    found = bits.toArrow()  # at most MAP_BITS / 64 rows
    marks = np.zeros(MAP_BITS // 64, np.int64)
    marks[found["at"].to_numpy()] = found["bits"].to_numpy()
    return marks.view(np.uint64)


def _frequent(chunks: DataFrame, length: int, shorter: np.ndarray | None, least: int) -> DataFrame:
    """Phrases of so many words with at least ``least`` occurrences: lang, phrase, f."""
    marks = None if shorter is None else chunks.sparkSession.sparkContext.broadcast(shorter)

    def count(batches):
        for batch in batches:
            data, bounds = text_bytes(batch["chunk"])
            start, end = _split(data, bounds, _byte_set(b" "))
            first = np.searchsorted(start, bounds)
            chunk = np.repeat(np.arange(len(batch)), np.diff(first))
            word = np.arange(len(start))
            fits = (word + length <= first[chunk + 1]) & (word - first[chunk] < batch["starts"].to_numpy()[chunk])
            if marks is not None:
                place = _phrase_hashes(batch["lang"], _hashes(data, start, end), chunk, length - 1) % np.uint64(MAP_BITS)
                known = marks.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1
                fits = fits[:max(0, len(known) - 1)] & known[:-1] & known[1:]
            at = np.flatnonzero(fits)
            rows = pa.array(chunk[at])
            found = pa.table({"lang": batch["lang"].take(rows), "count": batch["count"].take(rows),
                              "phrase": _cut_out(data, start[at], end[at + length - 1])})
            yield from found.group_by(["lang", "phrase"]).aggregate([("count", "sum")]).to_batches()

    counts = chunks.mapInArrow(count, "lang string, phrase string, count_sum long")
    return counts.groupBy("lang", "phrase").agg(F.sum("count_sum").alias("f")).where(F.col("f") >= least)


def _words(first, count):
    return F.array_join(F.slice("words", first, count), " ")


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, top: int = PHRASES_PER_LANG,
                 absorbed: int = ABSORBED) -> DataFrame:
    """The strongest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has text and lang. A-Z are lower-cased, texts are cut into pieces at punctuation and
    line ends, and words stand between spaces and tabs. Candidates are phrases of 2 to
    ``longest`` words that occur at least ``least`` times (a) within pieces. Cut in two, their
    parts occur l and r times; the score is 2,000,000 * a / (l + r), rounded down, at the cut
    where it is lowest (ties: the first). A candidate goes if a longer one that contains it has
    at least ``absorbed`` percent of its occurrences. The first ``top`` of each language stay,
    by score, then by a, then in the byte order of the phrase; n counts all its words.

    A null text counts as empty and a null lang as ``und``. Repeated rows count repeatedly,
    and other columns are ignored. Texts may have any length.
    """
    written = work_path(docs.sparkSession, "chunks")
    chunk_dictionary(docs, longest - 1).write.parquet(written)
    chunks = docs.sparkSession.read.parquet(written)
    marks, levels = None, []
    for length in range(1, longest + 1):
        levels.append(_frequent(chunks, length, marks, least).checkpoint())
        marks = _map_of(levels[-1], length) if length < longest else None
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.union(level)
    sizes = chunks.groupBy("lang").agg(F.sum(F.col("starts") * F.col("count")).alias("n"))

    candidates = phrases.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
    cuts = candidates.select("lang", "phrase", F.col("f").alias("a"), "words",
                             F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _words(F.lit(1), F.col("k")).alias("left"),
                       _words(F.col("k") + 1, F.size("words")).alias("right"))
    cuts = (cuts.join(phrases.toDF("lang", "left", "l"), ["lang", "left"])
            .join(phrases.toDF("lang", "right", "r"), ["lang", "right"]))
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), m -> transform("
                   "sequence(1, size(words) - m + 1), i -> array_join(slice(words, i, m), ' '))))")
    longer = candidates.where(F.size("words") > 2).select("lang", "f", F.explode(inner).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    gone = F.expr(f"cast(longer as decimal(20, 0)) * 100 >= cast(a as decimal(20, 0)) * {absorbed}")
    kept = scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(gone, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(sizes), "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(tables.documents(spark, folder))
