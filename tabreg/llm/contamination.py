"""Evaluation passages that leaked into training documents.

Benchmark items are cut into windows of ``WINDOW`` words (a shorter item is one window). The
hashes of those windows form a set that is sent to every task and held against the hash of
every window of every document; the few that hit are verified by joining on the window's
actual words. A benchmark with more windows than ``LARGEST_SET`` is sent around as a bit map of
a fixed size, which marks the hashes modulo that size. It lets some other windows through, and
the join sorts them out, with the same result. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm import tables

WINDOW = 10
#: Most window hashes that are sent to every task (8 bytes each).
LARGEST_SET = 100_000
#: Bits of the map that stands for a larger set: 8 MB.
MAP_BITS = 1 << 26

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Digits, letters and everything beyond ASCII; in lower-cased and in original text.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_words(text: Column | str) -> Column:
    """Words of a text with A-Z in lower case; none for null."""
    text = F.col(text) if isinstance(text, str) else text
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def _window(words: Column, at: Column, length: int) -> list[Column]:
    return [words[at + k] for k in range(length)]


def _starts(words: Column, length: int) -> Column:
    """Positions at which a window of that length fits."""
    return F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)).otherwise(
        F.array().cast("array<int>"))


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the items: window (its words), length, hash, item_ids."""
    worded = items.select("item_id", plain_words("text").alias("words"))
    parts = []
    for length in range(1, window + 1):
        own = worded.where(F.size("words") >= length if length == window else F.size("words") == length)
        at = own.select("item_id", "words", F.explode(_starts(F.col("words"), length)).alias("at"))
        cells = _window(F.col("words"), F.col("at"), length)
        parts.append(at.select("item_id", F.concat_ws(" ", *cells).alias("window"), F.lit(length).alias("length"),
                               F.xxhash64(*cells).alias("hash")))
    return reduce(DataFrame.union, parts).groupBy("window", "length", "hash").agg(
        F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))


def _hash_map(windows: DataFrame) -> DataFrame:
    """One row with the bit map of all window hashes, 64 bits to a number."""
    place = F.pmod("hash", F.lit(MAP_BITS))
    set_bits = windows.select(F.shiftright(place, 6).alias("at"), F.expr("1L").alias("one"),
                              place.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
    set_bits = set_bits.groupBy("at").agg(F.expr("bit_or(shiftleft(one, bit))").alias("bits"))
    every = windows.sparkSession.range(max(1, MAP_BITS // 64)).toDF("at").join(set_bits, "at", "left")
    pairs = F.sort_array(F.collect_list(F.struct("at", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return every.agg(F.transform(pairs, lambda p: p["bits"]).alias("marks"))


def _marked(value: Column) -> Column:
    place = F.pmod(value, F.lit(MAP_BITS))
    bits = F.get(F.col("marks"), F.shiftright(place, 6).cast("int"))
    bit = F.call_function("shiftrightunsigned", bits, place.bitwiseAND(F.lit(63)).cast("int"))
    return bit.bitwiseAND(F.lit(1)) == 1


def _hits(words: Column, length: int, known: list[int] | None) -> Column:
    """Start, length and words of the windows whose hash is known or marked."""
    def hit(i: Column) -> Column:
        value = F.xxhash64(*_window(words, i, length))
        return _marked(value) if known is None else value.isin(known)

    return F.transform(F.filter(_starts(words, length), hit), lambda i: F.struct(
        i.alias("start"), F.lit(length).alias("length"), F.concat_ws(" ", *_window(words, i, length)).alias("window")))


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, largest_set: int = LARGEST_SET) -> DataFrame:
    """Leaked passages of every row of ``docs``: doc_id, digest, n_words, spans, item_ids.

    ``spans`` lists (start, length) of each occurring window, counted in words from 0, and
    ``item_ids`` the sorted distinct items they belong to. ``digest`` is a hash of the text,
    which tells rows apart that share a doc_id. Null texts have no words; an item without
    words has no window; an item without an id counts for the spans but is not listed.
    Repeated rows repeat in the result. Other columns are ignored.
    """
    windows = benchmark_windows(items, window).persist()
    hashes = {r["length"]: r["n"] for r in windows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    small = sum(hashes.values()) <= largest_set
    if small:
        hashes = {r["length"]: r["known"] for r in
                  windows.groupBy("length").agg(F.collect_set("hash").alias("known")).collect()}
    words = F.col("words")
    hits = [_hits(words, length, hashes[length] if small else None) for length in sorted(hashes)]
    windows.unpersist()
    none = F.array().cast("array<struct<start:int,length:int,window:string>>")
    # Rows are numbered because neither doc_id nor text need be unique.
    rows = docs.select("doc_id", F.xxhash64("text").alias("digest"), plain_words("text").alias("words"))
    if not small:
        marks = F.broadcast(_hash_map(windows).withColumn("all", F.lit(1)))
        rows = rows.withColumn("all", F.lit(1)).join(marks, "all")
    rows = rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "digest",
                       F.size("words").cast("long").alias("n_words"),
                       (F.concat(*hits) if hits else none).alias("hits"))
    found = rows.select("row", "doc_id", "digest", "n_words", F.explode_outer("hits").alias("hit"))
    texts = windows.select(F.col("window").alias("known"), F.col("length").alias("known_length"), "item_ids")
    texts = F.broadcast(texts) if small else texts
    joined = found.join(texts, (F.col("hit.window") == F.col("known")) & (F.col("hit.length") == F.col("known_length")), "left")
    span = F.when(F.col("known").isNotNull(), F.struct(F.col("hit.start").alias("start"), F.col("hit.length").alias("length")))
    return joined.groupBy("row", "doc_id", "digest", "n_words").agg(
        F.sort_array(F.collect_list(span)).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids")).drop("row")


def covered(spans: Column) -> Column:
    """Words in the union of sorted (start, length) spans."""
    def add(state: Column, s: Column) -> Column:
        end = (s["start"] + s["length"]).cast("long")
        new = F.greatest(end - F.greatest(s["start"].cast("long"), state["reach"]), F.lit(0).cast("long"))
        return F.struct((state["total"] + new).alias("total"), F.greatest(state["reach"], end).alias("reach"))

    zero = F.lit(0).cast("long")
    return F.aggregate(spans, F.struct(zero.alias("total"), zero.alias("reach")), add, lambda s: s["total"])


def _leaking(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    leaks = find_leaks(docs, items, window).where(F.size("spans") > 0)
    return leaks.groupBy(F.col("doc_id").alias("leak_id"), F.col("digest").alias("leak_digest")).agg(
        F.first("spans").alias("spans"))


def _same(docs: DataFrame, leaks: DataFrame) -> Column:
    return docs["doc_id"].eqNullSafe(leaks["leak_id"]) & F.xxhash64(docs["text"]).eqNullSafe(leaks["leak_digest"])


def drop_leaking_documents(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no benchmark window, unchanged and with all their columns."""
    leaks = _leaking(docs, items, window)
    return docs.join(leaks, _same(docs, leaks), "left_anti")


def cut_leaked_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id and text of all documents, without the words of benchmark windows.

    What separates words goes with the word before it. A null text stays null.
    """
    leaks = _leaking(docs, items, window)
    joined = docs.join(leaks, _same(docs, leaks), "left").select(docs["doc_id"], docs["text"], leaks["spans"])
    lead = F.regexp_extract("text", r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", 0)
    pieces = F.regexp_extract_all("text", F.lit(WORD_ANY_CASE + r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"), F.lit(0))
    kept = F.filter(pieces, lambda _, i: ~F.exists("spans", lambda s: (i >= s["start"]) & (i < s["start"] + s["length"])))
    return joined.select("doc_id", F.when(F.col("spans").isNull(), F.col("text")).otherwise(
        F.concat(lead, F.array_join(kept, ""))).alias("text"))


def leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    leaks = find_leaks(tables.documents(spark, folder), tables.benchmark(spark, folder))
    return leaks.select(
        "doc_id", "n_words", covered(F.col("spans")).alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
