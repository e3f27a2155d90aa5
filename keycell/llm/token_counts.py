"""Token counts with a digest cache.

Counts are stored under the digest of a text's content and the digest of the tokenizer. A run
joins its texts to the stored counts, encodes each distinct text that has none, once, and appends
the new counts, so later runs over the same or overlapping texts encode only what is new.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from keycell.llm.shared import packed, unpacked
from keycell.llm.words import blocks
from keycell.tables.storage import path_exists

SPACE = "▁"  # stands for a space inside pieces
RUNS = re.compile(f"[ {SPACE}]+[^ {SPACE}]*")
KEPT_RUNS = 200_000


class PieceCounter:
    """Number of SentencePiece tokens of a text.

    No piece has a space mark after another character, so a token never spans the place before
    a run of spaces. Texts are counted run by run, and counts of short runs are remembered.
    """

    def __init__(self, model: bytes):
        self._pieces = SentencePieceProcessor(model_proto=model)
        names = [self._pieces.id_to_piece(i) for i in range(self._pieces.get_piece_size())]
        probe = "A  b ﬁ "
        self._by_run = (
            not any(SPACE in name.lstrip(SPACE) for name in names)
            and self._pieces.normalize(probe) == SPACE + probe.replace(" ", SPACE)
        )
        self._final_space = len(self._pieces.encode("a ")) - len(self._pieces.encode("a"))
        self._known: dict[str, int] = {}

    def _count_run(self, run: str) -> int:
        n = len(self._pieces.encode(run[1:])) if len(run) > 1 else self._final_space
        if len(run) < 64:
            self._known[run] = n
        return n

    def count(self, text: str) -> int:
        if not text:
            return 0
        if not self._by_run:
            return len(self._pieces.encode(text))
        if len(self._known) > KEPT_RUNS:
            self._known.clear()
        known = self._known.get
        return sum([known(r) or self._count_run(r) for r in RUNS.findall(" " + text)])


@lru_cache(maxsize=1)
def _counter(model: bytes) -> PieceCounter:
    """One counter per Python worker, so that later tasks find the counts of earlier runs."""
    return PieceCounter(model)


def count_tokens(
    docs: DataFrame, cache: str, tokenizer: str | None = None, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` (bigint) to each row: the tokens of its whole text, without specials.

    ``cache`` is a folder of stored counts that all executors can reach; it is created when
    missing and appended to. ``tokenizer`` is the path of a SentencePiece model; default:
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names. Content is normalised only so
    far as no count can change: NULL counts as empty text, with 0 tokens. Repeated rows stay; an
    existing column ``n_tokens`` is replaced.
    """
    spark = docs.sparkSession
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    version = hashlib.sha256(model).hexdigest()
    shared_model = spark.sparkContext.broadcast(model)
    content = F.coalesce(docs[text], F.lit(""))
    digest = F.unhex(F.sha2(content, 256))

    # Copies meet on each partition before the shuffle, so a hot text is not sent over and over.
    wanted = docs.select(digest.alias("content"), content.alias("text")).dropDuplicates(["content"])
    schema = "content binary, n_tokens bigint, tokenizer string"
    if path_exists(spark, cache):
        stored = spark.read.schema(schema).parquet(cache).filter(F.col("tokenizer") == version)
        wanted = wanted.join(stored.select("content"), "content", "left_anti")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared_model.value)
        for batch, texts in blocks(batches, "text"):
            counts = [counter.count((t or b"").decode("utf-8", "replace")) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], names=["content", "n_tokens"])

    fresh = wanted.mapInArrow(run, "content binary, n_tokens bigint")
    fresh.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache)

    # Two runs at once may store the same text twice; its count is the same.
    counts = (
        spark.read.schema(schema).parquet(cache).filter(F.col("tokenizer") == version)
        .groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    )
    row, others = packed(docs, "n_tokens")
    rows = docs.select(row, digest.alias("content"))
    return rows.join(counts, "content", "left").select(*unpacked(others), "n_tokens")
