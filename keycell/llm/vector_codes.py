"""Compressed codes of vectors: each part of a vector is replaced by the nearest codebook entry.

Codebooks are learned by Lloyd's rounds over all vectors, in integers and therefore exactly. A
block of vectors has a tree of boxes over each part, and a codebook has one over its entries. Both
trees are descended together: bounds on the distance between two boxes rule entries out, a box
with one entry left is assigned whole by its stored sums, and only what stays uncertain down to
the leaves is compared point by point.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keycell.llm.shared import discard, packed, saved, unpacked

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
LEAF = 16  # points that a leaf has, twice as many at most
LARGEST = 1 << 27  # of a scaled component; sums of squared distances then fit in 64 bits


class BoxTree:
    """A balanced tree of boxes over integer points; node ``k`` has the children 2k + 1 and 2k + 2."""

    def __init__(self, points: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, sums: np.ndarray):
        self.points, self.order, self.low, self.high, self.sums = points, order, low, high, sums
        self.depth = (len(low) + 1).bit_length() - 2

    def bounds(self, level: int) -> np.ndarray:
        """First point of each node of a level, and the number of points."""
        return len(self.points) * np.arange((1 << level) + 1) >> level

    @classmethod
    def over(cls, points: np.ndarray, leaf: int = LEAF) -> BoxTree:
        """Halve the points again and again along the side in which they spread most."""
        depth = max(0, (len(points) // leaf).bit_length() - 1)
        tree = cls(points, np.arange(len(points)), *[np.empty(((2 << depth) - 1, points.shape[1]), np.int64)] * 3)
        for level in range(depth):
            first, own = tree.bounds(level), tree.points
            spread = np.maximum.reduceat(own, first[:-1]) - np.minimum.reduceat(own, first[:-1])
            node = np.repeat(np.arange(1 << level), np.diff(first))
            order = np.lexsort((own[np.arange(len(own)), spread.argmax(axis=1)[node]], node))
            tree.points, tree.order = own[order], tree.order[order]
        first = tree.bounds(depth)[:-1]
        levels = [[f.reduceat(tree.points, first) for f in (np.minimum, np.maximum, np.add)]]
        for _ in range(depth):
            levels.append([f(x[::2], x[1::2]) for f, x in zip((np.minimum, np.maximum, np.add), levels[-1], strict=True)])
        tree.low, tree.high, tree.sums = (np.concatenate(x) for x in zip(*reversed(levels), strict=True))
        return tree


def spans(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its stop."""
    sizes = stops - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def nearest_entries(tree: BoxTree, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the entry nearest to each point in tree order, and sums and counts by entry.

    Of entries at the same distance the one with the lowest index counts.
    """
    distinct, index = np.unique(codebook, axis=0, return_index=True)  # equal entries can't be told apart
    entries = BoxTree.over(distinct, leaf=1)
    index = index[entries.order]
    edges = [entries.bounds(level) for level in range(entries.depth + 1)]
    first, stop = (np.concatenate([e[cut] for e in edges]) for cut in (slice(None, -1), slice(1, None)))
    codes = np.empty(len(tree.points), np.int64)
    sums, counts = np.zeros(codebook.shape, np.int64), np.zeros(len(codebook), np.int64)
    nodes, others, level = np.zeros(1, np.int64), np.zeros(1, np.int64), 0  # pairs of nodes, sorted
    while len(nodes):
        gap = np.maximum(np.maximum(entries.low[others] - tree.high[nodes], tree.low[nodes] - entries.high[others]), 0)
        reach = np.maximum(entries.high[others] - tree.low[nodes], tree.high[nodes] - entries.low[others])
        begins = np.flatnonzero(np.diff(nodes, prepend=-1))
        closest = np.minimum.reduceat((reach**2).sum(axis=1), begins)
        near = (gap**2).sum(axis=1) <= np.repeat(closest, np.diff(begins, append=len(nodes)))
        nodes, others = nodes[near], others[near]

        decided = (np.diff(nodes, prepend=-1) != 0) & (np.diff(nodes, append=-1) != 0) & (stop[others] - first[others] == 1)
        entry, bounds, place = index[first[others[decided]]], tree.bounds(level), nodes[decided] - (1 << level) + 1
        sizes = bounds[place + 1] - bounds[place]
        codes[spans(bounds[place], bounds[place + 1])] = np.repeat(entry, sizes)
        np.add.at(sums, entry, tree.sums[nodes[decided]])
        np.add.at(counts, entry, sizes)
        nodes, others = nodes[~decided], others[~decided]

        leaf = others >= (1 << entries.depth) - 1
        if level == tree.depth and leaf.all():
            break
        nodes = np.concatenate([nodes, nodes[~leaf]])
        others = np.concatenate([np.where(leaf, others, 2 * others + 1), 2 * others[~leaf] + 2])
        if level < tree.depth:
            nodes, others, level = np.concatenate([2 * nodes + 1, 2 * nodes + 2]), np.tile(others, 2), level + 1
        order = np.lexsort((others, nodes))
        nodes, others = nodes[order], others[order]
    if len(nodes):
        leaves = nodes - (1 << level) + 1
        sizes = stop[others] - first[others]
        open_ = _compare_points(tree, codebook, np.repeat(leaves, sizes), index[spans(first[others], stop[others])], codes)
        np.add.at(sums, codes[open_], tree.points[open_])
        counts += np.bincount(codes[open_], minlength=len(counts))
    return codes, sums, counts


def _compare_points(tree: BoxTree, codebook: np.ndarray, leaves: np.ndarray, entries: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Set the codes of the points in leaves that several entries may be nearest to; their places."""
    bounds = tree.bounds(tree.depth)
    least = np.full(len(codes), np.iinfo(np.int64).max)
    for entry in np.unique(entries):
        own = leaves[entries == entry]
        at = spans(bounds[own], bounds[own + 1])
        distance = ((tree.points[at] - codebook[entry]) ** 2).sum(axis=1)
        closer = distance < least[at]
        least[at[closer]], codes[at[closer]] = distance[closer], entry
    own = np.unique(leaves)
    return spans(bounds[own], bounds[own + 1])


def _usable(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has components, all of them finite."""
    return df.filter(
        (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    )


def _integers(column: pa.Array, width: int) -> np.ndarray:
    scaled = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(scaled) and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"components beyond {LARGEST // SCALE} are too large for exact distances")
    return scaled.astype(np.int64).reshape(-1, width)


def learn_codebooks(
    vectors: DataFrame, vector: str = "embedding", id_column: str = "vec_id",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
) -> np.ndarray:
    """Codebooks of all parts as integers: part, entry, position within the part.

    Components are multiplied by SCALE and rounded down. The codebooks begin as the vectors with
    the least ids; each round assigns all vectors and moves every entry to the mean of its parts,
    rounded down. Unused entries stay. Vectors that ``encode_vectors`` drops are not learned from.
    With fewer vectors than ``entries`` there are fewer entries, and none without any vector.
    """
    spark = vectors.sparkSession
    usable = _usable(vectors.select(F.col(id_column).alias("id"), F.col(vector).alias("vector")), "vector")
    least = usable.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector")
    width = len((least.head() or [[0] * parts])[0])
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    usable = usable.filter(F.size("vector") == width).select("vector")
    first = least.filter(F.size("vector") == width).limit(entries).toArrow()["vector"].combine_chunks()
    books = _integers(first, width).reshape(-1, parts, width // parts).transpose(1, 0, 2)
    if not len(first):
        return books

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = _integers(batch.column(0), width).reshape(-1, parts, width // parts)
                trees = [BoxTree.over(points[:, i]) for i in range(parts)]
                fields = [[getattr(t, name).astype(kind).tobytes() for t in trees] for name, kind in KINDS.items()]
                yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), *[pa.array(f, pa.binary()) for f in fields]], names=["part", *KINDS])

    schema = "part int, " + ", ".join(f"{name} binary" for name in KINDS)
    trees, path = saved(usable.mapInArrow(grow, schema), "vector-trees")
    for _ in range(rounds):
        current = books

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros(current.shape, np.int64), np.zeros(current.shape[:2], np.int64)
            for batch in batches:
                for i in range(batch.num_rows):
                    part = batch.column(0)[i].as_py()
                    stored = [
                        np.frombuffer(batch.column(k)[i].as_py(), kind).reshape(-1, width // parts).astype(np.int64)
                        for k, kind in enumerate(KINDS.values(), 1)
                    ]
                    _, s, n = nearest_entries(BoxTree(stored[0], np.arange(len(stored[0])), *stored[1:]), current[part])
                    sums[part] += s
                    counts[part] += n
            place = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(place), pa.array(counts.reshape(-1)[place]), pa.array(list(sums.reshape(-1, width // parts)[place]), pa.list_(pa.int64()))],
                names=["place", "n", "sums"],
            )

        added = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(width // parts)]
        found = trees.mapInArrow(assign, "place bigint, n bigint, sums array<bigint>").groupBy("place").agg(F.sum("n").alias("n"), *added)
        books = books.copy()
        for row in found.collect():  # one for each entry
            books[divmod(row["place"], len(first))] = [int(row[f"s{i}"]) // row["n"] for i in range(width // parts)]
    discard(spark, path)
    return books


KINDS = {"points": np.int32, "low": np.int32, "high": np.int32, "sums": np.int64}  # of a stored tree


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components as decimal numbers, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, books: np.ndarray, vector: str = "embedding") -> DataFrame:
    """Replace the vector by ``code`` (a byte for each part) and ``error`` (squared distance).

    Rows are dropped whose vector is NULL, empty, of another length than the codebooks, or holds
    NULL or non-finite components. Components beyond LARGEST / SCALE fail the query. Repeated rows
    stay; existing columns of these names are replaced.
    """
    parts, n_entries, length = books.shape
    row, names = packed(vectors, vector, "code", "error")
    source = _usable(vectors.select(row, vectors[vector].alias("vector")), "vector")
    source = source.filter(F.size("vector") == parts * length if n_entries else F.lit(False))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = _integers(batch.column(1), parts * length).reshape(-1, parts, length)
                codes, error = np.empty((len(points), parts), np.uint8), np.zeros(len(points), np.int64)
                for part in range(parts):
                    tree = BoxTree.over(points[:, part])
                    codes[tree.order, part] = nearest_entries(tree, books[part])[0]
                    error += ((points[:, part] - books[part][codes[:, part]]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], names=["row", "code", "error"]
                )

    added = StructType.fromDDL("code binary, error bigint")
    return source.mapInArrow(encode, StructType([source.schema["row"], *added])).select(*unpacked(names), *added.names)
