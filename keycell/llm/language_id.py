"""The language of a text, from its character n-grams.

A multinomial logistic regression over hashed n-grams, weighted by TF-IDF, is trained with
follow-the-regularised-leader: the elastic net keeps most weights at zero. Its probabilities are
then calibrated with a temperature. Document frequencies cover all documents to learn from; the
weights come from a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keycell.llm.shared import packed, unpacked
from keycell.llm.words import blocks

SAMPLED_DOCUMENTS = 500  # of each language that the weights are learned from, about
ORDERS = 3  # n-grams of one to so many characters
BUCKETS = 1 << 16  # that n-grams are hashed to
BLOCK_BYTES = 1 << 18  # of text that are looked up at once
EPOCHS = 5
RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 0.02, 0.01  # of follow-the-regularised-leader
CALIBRATED_SHARE = 0.25  # of the sample, kept from training to choose the temperature
UNDETERMINED = "und"

_ASCII = np.array([i + 32 if 65 <= i <= 90 else i if 97 <= i <= 122 else 32 for i in range(128)], np.uint32)
_ASCII[0] = 0  # parts the texts of a block
_FACTORS = np.random.default_rng(29).integers(0, 2**31, ORDERS * (ORDERS + 1) // 2, dtype=np.uint32) * 2 + 1


def character_blocks(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts as code points, about BLOCK_BYTES at once: owners, code points, and where each owner begins.

    Longer texts are cut and have an owner entry for each part. Each part is followed by 0. Letters
    are lower-cased, ASCII characters that are no letters count as spaces, and runs of spaces as one.
    """
    parts: list[bytes] = []
    owners: list[int] = []
    size = 0
    for i, text in enumerate(texts):
        text, start = text or b"", 0
        while not start or start < len(text):
            stop = start + BLOCK_BYTES
            for _ in range(3):  # back to the beginning of a character
                stop -= stop < len(text) and text[stop] & 0xC0 == 0x80
            parts.append(text[start:stop].replace(b"\0", b" ") + b"\0")
            owners.append(i)
            size += len(parts[-1])
            start = stop
            if size >= BLOCK_BYTES:
                yield np.array(owners), *_code_points(b"".join(parts))
                parts, owners, size = [], [], 0
    if parts:
        yield np.array(owners), *_code_points(b"".join(parts))


def _code_points(joined: bytes) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer(joined.decode("utf-8", "replace").lower().encode("utf-32-le"), np.uint32)
    codes = np.where(codes < 128, _ASCII[codes & 127], codes)
    after_space = np.concatenate(([True], (codes[:-1] == 32) | (codes[:-1] == 0)))
    codes = codes[(codes != 32) | ~after_space]
    return codes, np.concatenate(([0], np.flatnonzero(codes == 0)[:-1] + 1))


def gram_buckets(codes: np.ndarray, order: int) -> np.ndarray:
    """Bucket of the ``order`` characters from each place on; BUCKETS where a text ends before."""
    n = len(codes) - order + 1
    total, whole = np.zeros(max(n, 0), np.uint32), np.ones(max(n, 0), bool)
    for j in range(order):
        total += codes[j : n + j] * _FACTORS[order * (order - 1) // 2 + j]
        whole &= codes[j : n + j] != 0
    total ^= total >> np.uint32(15)
    return np.where(whole, (total * np.uint32(0x9E3779B1)) >> np.uint32(32 - 16), np.uint32(BUCKETS))


def document_grams(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's n-grams and how often each occurs."""
    counts = np.zeros(BUCKETS + 1, np.int64)
    for _, codes, _ in character_blocks([text]):
        for order in range(1, ORDERS + 1):
            counts += np.bincount(gram_buckets(codes, order), minlength=BUCKETS + 1)
    found = np.flatnonzero(counts[:-1])
    return found, counts[found]


def train_weights(documents: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, n_classes: int) -> np.ndarray:
    """Weights of each bucket and class by follow-the-regularised-leader; the last row is the bias.

    ``documents`` are buckets and their values, ``classes`` what each is to be recognised as.
    """
    sums, squares = np.zeros((BUCKETS + 1, n_classes)), np.zeros((BUCKETS + 1, n_classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((SMOOTHING + np.sqrt(n)) / RATE + L2)

    draw = np.random.default_rng(13)
    for _ in range(EPOCHS):
        for i in draw.permutation(len(documents)):
            at, values = np.append(documents[i][0], BUCKETS), np.append(documents[i][1], 1.0)
            z, n = sums[at], squares[at]
            w = weights(z, n)
            slope = softmax((values @ w)[None])[0]
            slope[classes[i]] -= 1
            slope = values[:, None] * slope
            more = n + slope**2
            sums[at] = z + slope - (np.sqrt(more) - np.sqrt(n)) / RATE * w
            squares[at] = more
    return weights(sums, squares)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def best_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """Divisor of the logits with the least mean loss."""
    tried = np.geomspace(0.05, 20, 121)
    losses = [-np.log(softmax(logits / t)[np.arange(len(classes)), classes] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(losses))]) if len(classes) else 1.0


class LanguageModel:
    """Weights with the inverse document frequencies multiplied in, the bias and the temperature."""

    def __init__(self, languages: list[str], frequencies: np.ndarray, n_documents: int, sample: list[tuple[np.ndarray, np.ndarray, str]]):
        self.languages = languages
        idf = np.log((1 + n_documents) / (1 + frequencies)) + 1
        documents = [(at, 100 * n / n.sum() * idf[at]) for at, n, _ in sample]
        classes = np.array([languages.index(lang) for *_, lang in sample], np.int64)
        cut = len(sample) - int(len(sample) * CALIBRATED_SHARE)
        weights = train_weights(documents[:cut], classes[:cut], len(languages))
        logits = np.array([v @ weights[at] for at, v in documents[cut:]]).reshape(-1, len(languages)) + weights[-1]
        self.temperature = best_temperature(logits, classes[cut:])
        self.bias = weights[-1]
        # The last row, of what is no n-gram, stays 0.
        self.table = np.concatenate([100 * idf[:, None] * weights[:-1], np.zeros((1, len(languages)))]).astype(np.float32)

    def probabilities(self, texts: list[bytes | None]) -> np.ndarray:
        """Calibrated probability of each language for each text."""
        sums, grams = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for owners, codes, starts in character_blocks(texts):
            for order in range(1, ORDERS + 1):
                buckets = gram_buckets(codes, order)
                own = starts[starts < len(buckets)]
                if len(own):
                    np.add.at(sums, owners[: len(own)], np.add.reduceat(self.table[buckets], own, dtype=np.float64))
                    np.add.at(grams, owners[: len(own)], np.add.reduceat((buckets < BUCKETS).astype(np.int64), own))
        return softmax((sums / np.maximum(grams, 1)[:, None] + self.bias) / self.temperature)


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    """Number of documents that have an n-gram in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        seen = np.zeros(BUCKETS + 1, bool)  # in the present document

        def add() -> None:
            found = np.flatnonzero(seen)
            total[found] += 1
            seen[found] = False

        for _, texts in blocks(batches, "text"):
            before = -1
            for owners, codes, starts in character_blocks(texts):
                buckets = [gram_buckets(codes, order) for order in range(1, ORDERS + 1)]
                for owner, a, b in zip(owners.tolist(), starts.tolist(), [*starts[1:].tolist(), len(codes)], strict=True):
                    if owner != before:
                        add()
                        before = owner
                    for own in buckets:
                        seen[own[a:b]] = True
            add()
        found = np.flatnonzero(total[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(BUCKETS, np.int64)
    out[counts["bucket"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
    return out


def train_languages(docs: DataFrame, per_language: int = SAMPLED_DOCUMENTS) -> LanguageModel | None:
    """Learn from the columns ``text`` and ``lang``; None if no row has both.

    Rows with NULL in either are passed over. Document frequencies come from all rows, the weights
    from about ``per_language`` of each language, chosen at random; n-gram counts of those are sent
    to the driver, not texts.
    """
    known = docs.select("text", F.col("lang").cast("string").alias("lang")).filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}  # one row for each language
    if not sizes:
        return None
    shares = docs.sparkSession.createDataFrame([(k, per_language / n) for k, n in sizes.items()], "lang string, share double")
    chosen = known.join(F.broadcast(shares), "lang").filter(F.rand(7) < F.col("share")).select("lang", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            grams = [document_grams(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array([g[i].astype(np.int32) for g in grams], pa.list_(pa.int32())) for i in range(2)]],
                names=["lang", "bucket", "n"],
            )

    rows = chosen.mapInArrow(features, "lang string, bucket array<int>, n array<int>").toArrow()
    sample = [
        (np.array(at.values), np.array(n.values), lang.as_py())
        for lang, at, n in zip(rows["lang"], rows["bucket"], rows["n"], strict=True) if len(at)
    ]
    order = np.random.default_rng(3).permutation(len(sample))
    return LanguageModel(sorted(sizes), _document_frequencies(known), sum(sizes.values()), [sample[i] for i in order])


def identify_language(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, its calibrated probability, to each row.

    Only the text counts, and all of it. NULL texts and texts without a letter are ``und`` with
    score 0, as is every text without a model. Repeated rows stay; existing columns of these names
    are replaced.
    """
    row, names = packed(docs, "lang_pred", "score")
    lettered = F.coalesce(docs[text].rlike(r"\p{L}"), F.lit(False)) & F.lit(model is not None)
    source = docs.select(row, lettered.alias("lettered"), docs[text].alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch, texts in blocks(batches, "text"):
            found = np.full(len(texts), UNDETERMINED, object)
            score, at = np.zeros(len(texts)), np.flatnonzero(batch.column(1).to_numpy(zero_copy_only=False))
            if len(at):
                chances = model.probabilities([texts[i] for i in at])
                found[at] = np.array(model.languages, object)[chances.argmax(axis=1)]
                score[at] = chances.max(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(score)], names=["row", "lang_pred", "score"])

    added = StructType.fromDDL("lang_pred string, score double")
    return source.mapInArrow(identify, StructType([source.schema["row"], *added])).select(*unpacked(names), *added.names)
