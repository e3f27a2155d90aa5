"""Toxicity scores of documents from a small convolutional text classifier.

Words are looked up in a hashed embedding table, filters of several widths slide over them, and
the strongest response of each filter anywhere in the text decides. The classifier learns from all
labelled documents: in each epoch every task goes on from the same parameters with its own
documents, and the changes that the tasks made are averaged. Scoring reads every whole text,
partition by partition.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from keycell.llm.shared import discard, mark_listed, packed, saved, unpacked
from keycell.llm.words import ALPHANUMERIC, blocks

TASK_DOCUMENTS = 8_000  # labelled documents in a file, which one task learns from
BUCKETS = 1 << 17  # of each of the three hashes of a word
PREFIXES = (4, 5)  # bytes; they let inflected forms share what is learned
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8  # of each width
PADDING = max(WIDTHS) - 1
EPOCHS = 4
STEP_DOCUMENTS = 32  # whose slopes are summed before the parameters change
SCORED_BYTES = 1 << 20  # of text at once; each of its words has a response of every filter
SCORE_STEPS = 10_000  # between 0 and 1, to which scores are rounded to choose thresholds
LEAST_LABELLED = 30  # documents of a language that a threshold of its own needs


def _hashed_rows(words: pa.Array, column: int) -> np.ndarray:
    """Embedding row of each word or prefix by the hash of this column."""
    hashes = map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False), repeat(column))
    return np.fromiter(hashes, np.uint64, len(words)) % BUCKETS + column * BUCKETS


def word_rows(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embedding rows of the distinct words, the place of each token's word among them, and starts.

    Each text is followed by PADDING empty words, and an empty text has one more. Words are runs of
    ASCII letters and digits and of non-ASCII characters, ignoring the case of A-Z.
    """
    words = [b""]  # so that the empty word has place 0
    starts = [0]
    for text in texts:
        words += (text or b"").translate(ALPHANUMERIC).split() or [b""]
        words += [b""] * PADDING
        starts.append(len(words) - 1)
    tokens = pa.array(words, pa.binary()).dictionary_encode()
    distinct = tokens.dictionary
    rows = np.empty((len(distinct), 1 + len(PREFIXES)), np.int64)
    rows[:, 0] = _hashed_rows(distinct, 0)
    for column, length in enumerate(PREFIXES, start=1):  # many words share a prefix, which is hashed once
        prefixes = pc.binary_slice(distinct, 0, length).dictionary_encode()
        rows[:, column] = _hashed_rows(prefixes.dictionary, column)[prefixes.indices.to_numpy()]
    rows[0] = (1 + len(PREFIXES)) * BUCKETS  # the empty word, whose embedding stays zero
    return rows, tokens.indices.to_numpy()[1:].astype(np.int64), np.array(starts)


class ConvolutionalClassifier:
    """Hashed embeddings, convolutions, max pooling over the text, and a logistic output."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.table = np.zeros(((1 + len(PREFIXES)) * BUCKETS + 1, DIMENSIONS), np.float32)
        self.filters = [draw.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        for f in self.filters:
            f[:, 0] += 1 / len(f)  # the first dimension starts as evidence of toxicity
        self.bias = np.full(len(WIDTHS) * FILTERS, -1, np.float32)
        self.output = np.full(len(WIDTHS) * FILTERS, 0.05, np.float32)
        self.prior = np.zeros(1, np.float32)
        self.squares = [np.full(x.shape, 1e-3, np.float32) for x in self._dense()]
        self.table_squares = np.full(len(self.table), 1e-3, np.float32)

    def _dense(self) -> list[np.ndarray]:
        return [*self.filters, self.bias, self.output, self.prior]

    def state(self) -> np.ndarray:
        """Everything that learning changes, as one array: a row for each embedding, then the rest."""
        rest = np.concatenate([x.reshape(-1) for x in (*self._dense(), *self.squares)])
        rest = np.pad(rest, (0, -len(rest) % (DIMENSIONS + 1))).reshape(-1, DIMENSIONS + 1)
        return np.concatenate((np.column_stack((self.table, self.table_squares)), rest))

    def change(self, rows: np.ndarray, changes: np.ndarray) -> None:
        """Add to some rows of ``state``."""
        state = self.state()
        state[rows] += changes
        own, rest = state[: len(self.table)], state[len(self.table) :].reshape(-1)
        self.table, self.table_squares = own[:, :DIMENSIONS].copy(), own[:, DIMENSIONS].copy()
        for x in (*self._dense(), *self.squares):
            x[...] = rest[: x.size].reshape(x.shape)
            rest = rest[x.size :]

    def _responses(self, words: np.ndarray, tokens: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """What the filters of each width, one width after another, find at each token."""
        for i, filters in enumerate(self.filters):
            out = np.take(words @ filters[0], tokens, axis=0)  # much faster than indexing
            for j in range(1, len(filters)):
                out[:-j] += np.take(words @ filters[j], tokens[j:], axis=0)
            for j in range(PADDING):
                out[starts[1:] - 1 - j] = -np.inf
            out += self.bias[i * FILTERS : (i + 1) * FILTERS]
            yield out

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability of toxicity of each text."""
        if not texts:
            return np.zeros(0)
        rows, tokens, starts = word_rows(texts)
        responses = self._responses(self.table[rows].sum(axis=1), tokens, starts)
        pooled = np.maximum(np.hstack([np.maximum.reduceat(r, starts[:-1]) for r in responses]), 0)
        return 1 / (1 + np.exp(-np.clip(pooled @ self.output + self.prior, -30, 30).astype(float)))

    def weigh(self, rows: np.ndarray, clean: np.ndarray, toxic: np.ndarray, n_clean: int, n_toxic: int) -> None:
        """Start from how many clean and toxic texts have each embedding row; other rows are in none."""
        share = (n_toxic + 0.5) / (n_clean + n_toxic + 1)
        self.prior[0] = np.log(share / (1 - share))
        seen = np.zeros((2, len(self.table)))
        seen[:, rows] = clean, toxic
        evidence = np.log((seen[1] + 5 * share) / (seen[0] + 5 * (1 - share))) - np.log(share / (1 - share))
        self.table[:-1, 0] = evidence[:-1] / (1 + len(PREFIXES))

    def learn(self, texts: list[bytes | None], labels: np.ndarray) -> None:
        """Go once through the texts, a few at a time; their order should be random."""
        rows, tokens, starts = word_rows(texts)
        for chosen in np.array_split(np.arange(len(texts)), -(-len(texts) // STEP_DOCUMENTS)):
            ends = starts[chosen[0] : chosen[-1] + 2]
            met, own = np.unique(tokens[ends[0] : ends[-1]], return_inverse=True)
            self._step(rows[met], own, ends - ends[0], labels[chosen])

    def _step(self, rows: np.ndarray, tokens: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> None:
        """One gradient step (Adagrad) on a few texts, given as ``word_rows`` does."""
        words = self.table[rows].sum(axis=1)
        responses = np.hstack([*self._responses(words, tokens, starts)])
        at = np.array([a + responses[a:b].argmax(axis=0) for a, b in zip(starts[:-1], starts[1:], strict=True)])
        pooled = np.maximum(np.take_along_axis(responses, at, axis=0), 0)
        error = (1 / (1 + np.exp(-np.clip(pooled @ self.output + self.prior, -30, 30))) - labels) / len(labels)
        back = (error[:, None] * self.output * (pooled > 0)).astype(np.float32)
        slopes = [np.zeros_like(f) for f in self.filters]
        touched, changes = [], []
        for i, filters in enumerate(self.filters):
            own = slice(i * FILTERS, (i + 1) * FILTERS)
            for j in range(len(filters)):
                word = tokens[at[:, own] + j]
                slopes[i][j] = np.einsum("bfd,bf->df", words[word], back[:, own])
                touched.append(word.reshape(-1))
                changes.append((back[:, own, None] * filters[j].T[None]).reshape(-1, DIMENSIONS))
        slopes += [back.sum(axis=0), pooled.T @ error, error.sum(keepdims=True)]
        for x, slope, square in zip(self._dense(), slopes, self.squares, strict=True):
            square += slope**2
            x -= (0.05 * slope / np.sqrt(square)).astype(np.float32)
        places = rows[np.concatenate(touched)]
        kept, where = np.unique(places, return_inverse=True)
        total = np.zeros((len(kept), DIMENSIONS), np.float32)
        np.add.at(total, where.reshape(places.shape), np.concatenate(changes)[:, None])
        self.table_squares[kept] += (total**2).mean(axis=1)
        self.table[kept] -= 0.05 * total / np.sqrt(self.table_squares[kept])[:, None]
        self.table[-1] = 0


def best_threshold(scores: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """Threshold with the fewest errors, in the middle of the widest such gap; 0.5 if all serve.

    ``clean`` and ``toxic`` count the texts that have each of the (ascending, different) scores.
    """
    s = np.concatenate(([0.0], scores, [1.0]))
    errors = np.concatenate(([0], np.cumsum(toxic))) + np.concatenate((np.cumsum(clean[::-1])[::-1], [0]))
    gaps = np.where(errors == errors.min(), np.diff(s), -1)
    i = int(gaps.argmax())
    return 0.5 if s[i] < 0.5 <= s[i + 1] else float(s[i] + s[i + 1]) / 2


class ToxicityModel:
    """A classifier with a threshold for each language that has enough labelled texts."""

    def __init__(self):
        self.classifier = ConvolutionalClassifier()
        self.thresholds: dict[str | None, float] = {}


def _labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``text`` and ``toxic`` (0 or 1) of all documents with a label."""
    rows = docs.select("doc_id", "lang", F.col("text").cast("binary").alias("text"))
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    if not isinstance(docs.schema["doc_id"].dataType, IntegralType):
        return rows.join(known, "doc_id")
    # The labels go to the texts as bit sets, so the texts of other documents are not shuffled.
    marked = mark_listed(mark_listed(rows, known, "doc_id", "known").filter("known"), known.filter("toxic = 1"), "doc_id", "toxic")
    return marked.select(*rows.columns, F.col("toxic").cast("int").alias("toxic"))


def _count_rows(texts: DataFrame, model: ConvolutionalClassifier) -> None:
    """Weigh each embedding row by the clean and the toxic texts that it occurs in."""
    n_rows = len(model.table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, n_rows), np.int64)
        for batch, block in blocks(batches, "text", limit=SCORED_BYTES):
            rows, tokens, starts = word_rows(block)
            for a, b, toxic in zip(starts[:-1], starts[1:], batch.column(1).to_pylist(), strict=True):
                seen[toxic, rows[tokens[a:b]]] += 1  # numpy adds once to a row that is named repeatedly
        found = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, seen[:, found])], names=["row", "clean", "toxic"])

    counts = texts.select("text", "toxic").mapInArrow(count, "row long, clean long, toxic long")
    rows, clean, toxic = (c.to_numpy() for c in counts.groupBy("row").agg(F.sum("clean"), F.sum("toxic")).toArrow().columns)
    n = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    model.weigh(rows, clean, toxic, n.get(0, 0), n.get(1, 0))


def _learn_epoch(texts: DataFrame, model: ConvolutionalClassifier) -> None:
    """Let each task learn from its texts, and change the model by the mean of what they changed."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    columns = [f"c{i}" for i in range(DIMENSIONS + 1)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = copy.deepcopy(shared.value)
        for batch, block in blocks(batches, "text", limit=SCORED_BYTES):
            own.learn(block, batch.column(1).to_numpy().astype(np.float32))
        changes = own.state() - shared.value.state()
        rows = np.flatnonzero(changes.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), *map(pa.array, changes[rows].T.copy())], names=["row", *columns])

    changed = texts.select("text", "toxic").mapInArrow(learn, ", ".join(["row long", *[f"{c} float" for c in columns]]))
    # An embedding is averaged over the tasks that met its words.
    means = changed.groupBy("row").agg(*[F.avg(c).cast("float").alias(c) for c in columns]).toArrow()
    rows, *changes = (c.to_numpy() for c in means.columns)
    model.change(rows, np.column_stack(changes))
    shared.unpersist()


def _thresholds(texts: DataFrame, model: ToxicityModel) -> dict[str | None, float]:
    """The best threshold of each language with enough texts, some of them clean and some toxic."""
    score = F.round(F.col("toxicity") * SCORE_STEPS) / SCORE_STEPS
    counts = (
        score_toxicity(texts.withColumnRenamed("toxic", "label"), model).filter("lang IS NOT NULL")
        .groupBy("lang", score.alias("score")).agg(F.count_if(F.col("label") == 0).alias("clean"), F.count_if(F.col("label") == 1).alias("toxic"))
        .toPandas().sort_values("score")
    )
    found = {}
    for lang, own in counts.groupby("lang"):
        clean, toxic = own["clean"].to_numpy(), own["toxic"].to_numpy()
        if clean.sum() + toxic.sum() >= LEAST_LABELLED and clean.sum() and toxic.sum():
            found[lang] = best_threshold(own["score"].to_numpy(), clean, toxic)
    return found


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from all labelled documents, which then all set the thresholds too.

    ``labels``: ``doc_id`` and ``toxic``; NULLs in either are passed over, and an id that occurs
    twice counts as toxic if one label says so. Without any labels every score is 0.5.
    """
    spark, model = docs.sparkSession, ToxicityModel()
    ids = labels.select("doc_id").distinct().count()
    order = F.xxhash64("doc_id", F.lit(1))
    mixed = _labelled(docs, labels).repartition(-(-max(1, ids) // TASK_DOCUMENTS), order).sortWithinPartitions(order, "text")
    texts, folder = saved(mixed.select("lang", "text", "toxic"), "labelled-texts")
    if not texts.isEmpty():
        _count_rows(texts, model.classifier)
        for _ in range(EPOCHS):
            _learn_epoch(texts, model.classifier)
        model.thresholds = _thresholds(texts, model)
    discard(spark, folder)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add ``toxicity`` (0 to 1, from the text alone), ``threshold`` and ``toxic`` to each row.

    ``threshold`` is that of the row's language, 0.5 where it has none; ``toxic`` says whether the
    score reaches it. NULL, empty and very long texts are scored like others. Repeated rows stay;
    existing columns of these names are replaced.
    """
    row, names = packed(docs, "toxicity", "threshold", "toxic")
    source = docs.select(row, docs[lang].cast("string").alias("lang"), docs[text].alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        thresholds = shared.value.thresholds
        for batch, texts in blocks(batches, "text", limit=SCORED_BYTES):
            scores = shared.value.classifier.scores(texts)
            limits = np.array([thresholds.get(x, 0.5) for x in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array(limits), pa.array(scores >= limits)],
                names=["row", "toxicity", "threshold", "toxic"],
            )

    added = StructType.fromDDL("toxicity double, threshold double, toxic boolean")
    return source.mapInArrow(score, StructType([source.schema["row"], *added])).select(*unpacked(names), *added.names)
