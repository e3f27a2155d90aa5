"""Cross-entropy difference between a target and a background language model.

Both models share one vocabulary, and background counts are scaled to the size of the target, so that
they differ only in what the texts say. A text is its words with an edge on both sides. The loss of
each word, and of the edge that ends the text, is the mean of two: that of a unigram model with one
count added for each word, and that of a bigram model with PRIOR counts spread over the vocabulary. A
document's score is the mean difference of the two models' losses: the lower, the more it reads like
the target.

No text is scored by its own words: its counts are first taken off both models. So a term that occurs
in one text only adds nothing, and the models need no entry for it. Terms are words and pairs of
neighbouring words. Those that make up a fixed share of all text are sent to every task; the others,
whose number grows with the corpus, are joined to the texts in PASSES passes, each for a part of the
keys, so that only that part of a corpus's terms is shuffled at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keycell.llm.shared import packed, saved, unpacked
from keycell.llm.words import blocks, hash_words

PRIOR = 50.0  # counts that the bigram model spreads over all words that may follow one
SHARE = 1 << 22  # every task holds the terms that occur once in so many words: 2 * SHARE at most
PASSES = 4
EDGE = np.uint64(0)  # stands for the word before the first and after the last one


def term_keys(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all words and of all pairs, and the text of each; texts without words have none.

    An edge begins each text, so there are as many pairs as words. Keys of words are even, those of
    pairs odd.
    """
    words, starts = hash_words(texts)
    lengths = np.diff(starts)
    filled = np.flatnonzero(lengths)
    words = np.insert(words & ~np.uint64(1), starts[filled], EDGE)
    pairs = words ^ (np.append(words[1:], EDGE) << np.uint64(1)) | np.uint64(1)
    return words.view(np.int64), pairs.view(np.int64), np.repeat(filled, lengths[filled] + 1)


def _counts(docs: DataFrame) -> DataFrame:
    """Target and total counts of all words, and of the pairs that occur twice or more.

    Every text is counted; each task adds up its own counts before the shuffle.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            words, pairs, owner = term_keys(texts)
            target = batch.column(0).to_numpy(zero_copy_only=False)[owner].astype(np.int64)
            for terms in (words, pairs):
                keys, place, n = np.unique(terms, return_inverse=True, return_counts=True)
                n_target = np.bincount(place, weights=target, minlength=len(n)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n_target), pa.array(n)], names=["key", "n_target", "n"])

    return (
        docs.mapInArrow(count, "key bigint, n_target bigint, n bigint")
        .groupBy("key").agg(F.sum("n_target").alias("n_target"), F.sum("n").alias("n"))
        .filter("n > 1 OR key % 2 = 0")
    )


def cross_entropy_difference(docs: DataFrame, target: str = "target", text: str = "text") -> DataFrame:
    """Replace the text by ``n_tokens``, ``target_loss``, ``background_loss`` and ``score``.

    The target model learns from all other rows whose column ``target`` is true, the background model
    from all other rows. Every word and pair counts, however rare. Losses are means in nats;
    ``score`` is the mean of their differences, target minus background. Texts without words (NULL,
    empty, blank) have NULL losses and scores. NULL in ``target`` counts as false; repeated rows count
    as often as they occur. With no target row at all the target model knows nothing and is uniform. An
    empty table gives an empty result. Existing columns of these names are replaced.
    """
    spark = docs.sparkSession
    row, others = packed(docs, text, "n_tokens", "target_loss", "background_loss", "score")
    marked = F.coalesce(docs[target], F.lit(False)).alias("target")
    counts, _ = saved(_counts(docs.select(marked, docs[text].alias("text"))), "term-counts")
    size, all_target, total = counts.filter("key % 2 = 0").agg(
        F.count("*"), F.coalesce(F.sum("n_target"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))
    ).first()
    scale = all_target / total if all_target else 1.0  # the background weighs as much as the target
    least = max(2, -(-total // SHARE))
    sent = counts.filter(F.col("n") >= least).toArrow().sort_by("key")
    shared = spark.sparkContext.broadcast([sent[c].to_numpy() for c in ("key", "n_target", "n")])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_target, known_all = shared.value
        for batch, texts in blocks(batches, "text"):
            words, pairs, owner = term_keys(texts)
            flags = batch.column(2).to_numpy(zero_copy_only=False)
            events = np.bincount(owner, minlength=len(texts))
            rest = [all_target - events * flags, (total - events) * scale]  # words of the other texts
            sums = [events * (np.log(r + size) + np.log(size)) / 2 if size else events * 0.0 for r in rest]
            keys, owners = np.concatenate([words, pairs]), np.concatenate([owner, owner])
            order = np.lexsort((keys, owners))
            keys, owners = keys[order], owners[order]
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
            first = np.flatnonzero(new)
            n, keys, owners = np.diff(first, append=len(keys)), keys[first], owners[first]
            at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
            found = known[at] == keys if len(known) else np.zeros(len(keys), bool)
            at, m, own, pair = at[found], n[found], owners[found], keys[found] % 2 == 1
            for i, c in enumerate((known_target[at] - m * flags[own], (known_all[at] - m) * scale)):
                added = np.where(pair, -np.log1p(c * size / PRIOR), np.log1p(c / PRIOR) - np.log1p(c)) * m / 2
                sums[i] = sums[i] + np.bincount(own, weights=added, minlength=len(texts))
            keys, n, owners = keys[~found], n[~found], owners[~found]
            rare = []
            for i in range(PASSES):
                own = np.flatnonzero((keys >> 1) % PASSES == i)
                terms = pa.StructArray.from_arrays([pa.array(keys[own]), pa.array(n[own])], names=["key", "m"])
                offsets = np.searchsorted(owners[own], np.arange(len(texts) + 1)).astype(np.int32)
                rare.append(pa.ListArray.from_arrays(pa.array(offsets), terms))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(events), *map(pa.array, sums), *rare], names=names)

    rare_columns = [f"rare{i} array<struct<key: bigint, m: bigint>>" for i in range(PASSES)]
    added = StructType.fromDDL(", ".join(["events bigint, target_sum double, background_sum double", *rare_columns]))
    texts = docs.select(row, F.monotonically_increasing_id().alias("row_id"), marked, docs[text].alias("text"))
    schema = StructType([*texts.schema.fields[:-1], *added])
    names = schema.names
    partly, _ = saved(texts.mapInArrow(score, schema), "frequent-terms")
    others_count = {
        "rare_target": F.col("n_target") - F.when(F.col("target"), F.col("m")).otherwise(0),
        "rare_background": (F.col("n") - F.col("m")) * scale,
    }
    sums = [
        F.sum(F.when(F.col("key") % 2 == 0, F.log1p(c / PRIOR) - F.log1p(c)).otherwise(-F.log1p(c * size / PRIOR)) * F.col("m") / 2).alias(name)
        for name, c in others_count.items()
    ]
    passes = []
    for i in range(PASSES):
        entries = counts.filter(F.col("n") < least).filter(F.pmod(F.shiftright("key", 1), F.lit(PASSES)) == i)
        joined = partly.select("row_id", "target", F.inline(f"rare{i}")).join(entries, "key")
        passes.append(saved(joined.groupBy("row_id").agg(*sums), "rare-terms")[0])
    rest = reduce(DataFrame.unionByName, passes).groupBy("row_id").agg(*[F.sum(c).alias(c) for c in others_count])
    losses = [
        F.when(F.col("events") > 0, (F.col(f"{c}_sum") + F.coalesce(f"rare_{c}", F.lit(0.0))) / F.col("events")).alias(f"{c}_loss")
        for c in ("target", "background")
    ]
    n_tokens = F.greatest(F.col("events") - 1, F.lit(0)).alias("n_tokens")
    return partly.join(rest, "row_id", "left").select("row", n_tokens, *losses).select(
        *unpacked(others), "n_tokens", "target_loss", "background_loss", (F.col("target_loss") - F.col("background_loss")).alias("score")
    )
