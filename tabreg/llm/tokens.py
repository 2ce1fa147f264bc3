"""Token counts with a digest cache.

Counting tokens is the dearest pass over a corpus, and corpora repeat: copies within one, and
most documents from one release to the next. Counts are therefore stored under two digests, of
the normalised content and of the tokenizer file. A run looks its documents up, encodes only
the distinct contents that have no count yet, and appends those to the cache.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.llm import tables
from tabreg.llm.words import text_slices
from tabreg.session import path_exists, work_path

MODEL = "piece_bpe_32k.model"
#: Longest context that a document may fill, in tokens.
TOKEN_LIMIT = 4096
#: SentencePiece writes a space as this character, so both give the same tokens.
_SPACE_MARK = "▁"


def normal_content(text: Column | str) -> Column:
    """One form for contents that the tokenizer cannot tell apart; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.replace(F.coalesce(text, F.lit("")), F.lit(_SPACE_MARK), F.lit(" "))


def _counter(model: bytes):
    """Function for ``mapInArrow``: (digest, text) to (digest, n_tokens)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids = encoder.encode(part["text"].to_pylist(), num_threads=1)
                yield pa.record_batch({"digest": part["digest"], "n_tokens": pa.array(map(len, ids), pa.int64())})

    return count


def count_tokens(docs: DataFrame, model_file: str, cache: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every row of ``docs``, counted through the cache.

    ``model_file`` is a SentencePiece model on the driver's disk; its bytes travel with the
    job. ``cache`` is a folder that all executors share; it is created if missing. Texts are
    encoded whole, without begin or end tokens. Null and empty texts have no tokens, repeated
    rows repeat in the result, and other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    model = Path(model_file).read_bytes()
    shelf = f"{cache.rstrip('/')}/tokenizer={hashlib.sha256(model).hexdigest()}"
    content = normal_content("text")
    digest = F.unhex(F.sha2(content, 256)).alias("digest")
    misses = docs.select(digest, content.alias("text"))
    if path_exists(spark, shelf):
        misses = misses.join(spark.read.parquet(shelf), "digest", "left_anti")
    counted = misses.dropDuplicates(["digest"]).mapInArrow(_counter(model), "digest binary, n_tokens long")
    counted.write.mode("append").parquet(shelf)
    # Two runs at the same time may both have stored a content.
    stored = spark.read.schema("digest binary, n_tokens long").parquet(shelf).dropDuplicates(["digest"])
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select("doc_id", size, digest).join(stored, "digest").select("doc_id", "n_bytes", "n_tokens")


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def token_lengths(text: Column | str, model_file: str | None = None) -> Column:
    """Tokens of a text, the same number as ``count_tokens`` gives; none for null.

    Counts where the text is read, without a cache: no text is moved or joined. For jobs that
    need the number beside a row's other columns and see each text once.
    """
    model = Path(model_file or default_model()).read_bytes()

    @F.arrow_udf(T.LongType())
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import sentencepiece

        encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        for texts in batches:
            found: list[int] = []
            for part in text_slices(pa.record_batch({"text": texts}), "text"):
                found += map(len, encoder.encode([t or "" for t in part["text"].to_pylist()], num_threads=1))
            yield pa.array(found, pa.int64())

    return lengths(text)


def token_report(spark: SparkSession, folder: str, model_file: str | None = None,
                 cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context limit.

    Without ``model_file`` the model is taken from the folder in TOKENIZER_DIR; without
    ``cache`` the run starts with an empty one of its own.
    """
    model_file = model_file or default_model()
    counts = count_tokens(tables.documents(spark, folder), model_file, cache or work_path(spark, "token-counts"))
    return counts.select("*", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
