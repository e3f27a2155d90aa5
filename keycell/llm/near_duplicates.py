"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of five-word shingles, each with a sketch of minwise values. A random tree sends
the sets down paths: a node chooses one or two sketch positions, and sets with equal values there
share a child. Similar sets stay together in most trees, unlike ones part soon. Small nodes are
compared exhaustively by sketch, and what the trees link loosely is confirmed on full sets.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keycell.llm.components import connected_components
from keycell.llm.shared import discard, key_filter, may_contain, packed, saved, unpacked
from keycell.llm.words import blocks, hash_words, shingle_sets

SHINGLE = 5
PATHS = 128  # sketch positions, of four bytes each, that tree nodes choose from
MARKS = 128  # sketch positions, of one byte each, that stand for the set in comparisons
MARKS_PART = 0.1  # part of the pairs that may be missed which marks may miss; trees may miss the rest
NODE_ROWS = 2_000  # larger nodes branch again
SHALLOW = 3  # levels that the first trees are counted for; sets in large nodes there get more trees
DEEPEST = 12  # levels; what is still together then is alike enough to go on to the full sets
CELL_SHINGLES = 1_500_000  # shingles that one confirming task compares at once

_draw = np.random.default_rng(71)
_FACTORS = _draw.integers(0, 2**31, PATHS + MARKS, dtype=np.uint32) * 2 + 1
_OFFSETS = _draw.integers(0, 2**32, PATHS + MARKS, dtype=np.uint32)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Minwise values of non-empty sets of 64-bit hashes, one row of PATHS + MARKS for each."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(sets), PATHS + MARKS), np.uint32)
    for k in range(PATHS + MARKS):
        out[:, k] = np.minimum.reduceat(values * _FACTORS[k] + _OFFSETS[k], starts)
    return out


def agreement(positions: int, similarity: float) -> np.ndarray:
    """Chances that 0, 1, ... of so many sketch positions agree in a pair of that similarity."""
    return np.array([math.comb(positions, k) * similarity**k * (1 - similarity) ** (positions - k) for k in range(positions + 1)])


def trees_for(recall: float, similarity: float, depth: int = SHALLOW) -> int:
    """Trees needed so that a pair of the given similarity meets at ``depth`` in one at least.

    All trees choose from the same positions, so a pair that agrees in few of them is apart in many.
    """
    chances, agree = agreement(PATHS, similarity), np.arange(PATHS + 1) / PATHS
    if chances[0] >= 1 - recall:
        raise ValueError(f"no number of trees finds {recall:%} of the pairs")
    together = np.ones(PATHS + 1)
    for _ in range(depth):
        together = 1 - (1 - agree * together) * (1 - (1 / similarity - 1) * agree * together)
    trees = 1
    while chances @ (1 - together) ** trees > 1 - recall:
        trees += 1
    return trees


def least_marks(recall: float, similarity: float) -> float:
    """Greatest share of equal marks that so many pairs of the given similarity reach."""
    return int(np.searchsorted(np.cumsum(agreement(MARKS, similarity)), 1 - recall, side="right")) / MARKS


def _branches(similarity: float) -> Column:
    """Children of a node for a set: one, and a second one so often that 1 / similarity are met.

    Which sketch positions count is a function of the node, so all its sets branch alike.
    """
    def child(which: int) -> Column:
        position = F.pmod(F.xxhash64("node", F.lit(which)), F.lit(PATHS)).cast("int")
        value = F.col("paths").substr(position * 4 + 1, F.lit(4))
        return F.xxhash64("node", F.lit(which), position, value)

    often = int((1 / similarity - 1) * 1_000_000)
    second = F.pmod(F.xxhash64("node", F.lit(0)), F.lit(1_000_000)) < often
    return F.explode(F.when(second, F.array(child(1), child(2))).otherwise(F.array(child(1))))


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows ``a[i]`` and ``b[i]``, and all linked to them, the same least label."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (nearer := labels[labels]).tobytes() != labels.tobytes():
            labels[:] = nearer


def loose_links(nodes: np.ndarray, marks: np.ndarray, least: float) -> np.ndarray:
    """Labels of rows that are sorted by node: alike if their marks link them within the node."""
    labels = np.arange(len(nodes))
    first = np.arange(len(nodes))
    for step in range(1, len(nodes)):
        first = first[first + step < len(nodes)]
        first = first[nodes[first] == nodes[first + step]]
        if not len(first):
            break
        open_ = first[labels[first] != labels[first + step]]
        for part in np.array_split(open_, len(open_) // 50_000 + 1):
            close = (marks[part] == marks[part + step]).mean(axis=1) >= least
            merge(labels, part[close], part[close] + step)
    return labels


def confirmed_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Labels of sets: alike if a chain of pairs with that Jaccard similarity links them.

    Every pair that is not linked yet is compared on the full sets.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    starts = np.concatenate(([0], np.cumsum(sizes)))
    flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    labels, present = np.arange(len(sets)), np.zeros(flat.max() + 1, np.int32)
    for i in range(len(sets) - 1):
        stop = int(np.searchsorted(sizes, sizes[i] * 100 // percent, side="right"))
        if stop <= i + 1 or (labels[i + 1 : stop] == labels[i]).all():
            continue
        own = flat[starts[i] : starts[i + 1]]
        present[own] = 1
        shared = np.add.reduceat(present[flat[starts[i + 1] : starts[stop]]], starts[i + 1 : stop] - starts[i + 1])
        present[own] = 0
        linked = np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[i + 1 : stop] - shared)) + i + 1
        merge(labels, np.full(len(linked), i), linked)
    out = np.empty(len(sets), np.int64)
    out[order] = order[labels]
    return out


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``key`` so that no group is cut."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        if not len(table):
            continue
        keys = table[key].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        rest = table.slice(last)
        if last:
            yield table.slice(0, last)
    if rest is not None and len(rest):
        yield rest


def _bytes_matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def link_near_duplicates(
    docs: DataFrame, percent: int = 80, recall: float = 0.9999, text: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """Per row: ``n_shingles``, ``component_id``, ``kept`` and ``content``, without the text.

    Two documents are linked if their sets of five-word shingles (ASCII white space between words,
    A-Z lower-cased) have a Jaccard similarity of ``percent`` / 100 or more. ``component_id`` is the
    least id that links lead to, and ``kept`` says whether it is the row's own. A text of fewer than
    five words has its word sequence as only shingle; NULL, empty and blank texts are linked with
    nothing. Rows that repeat an id and a text get the same result each. NULL ids never become a
    component's id unless it has no others. ``content`` is the text's SHA-256. ``recall`` is the
    chance that trees and marks lead a pair at the threshold to the full sets; pairs more alike have
    a better one.
    """
    spark = docs.sparkSession
    least = percent / 100
    row, others = packed(docs, text, "n_shingles", "component_id", "kept", "content")
    content = F.unhex(F.sha2(F.coalesce(docs[text], F.lit("")), 256))
    source = docs.select(
        row, docs[f"`{id_column}`"].alias("id"), content.alias("content"),
        F.xxhash64(docs[f"`{id_column}`"], content).alias("row_key"), docs[text].alias("text"),
    )

    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            sets = shingle_sets(*hash_words(texts), SHINGLE)
            full = [s for s in sets if len(s)]
            drawn = sketches(full) if full else np.zeros((0, PATHS + MARKS), np.uint32)
            paths = iter(drawn[:, :PATHS])
            marks = iter(drawn[:, PATHS:].astype(np.uint8))
            keys = [xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63 if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(i) for i in range(4)],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys, pa.int64()),
                    pa.array([next(paths).tobytes() if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(marks).tobytes() if len(s) else None for s in sets], pa.binary()),
                ],
                names=["row", "id", "content", "row_key", "n_shingles", "set_key", "paths", "marks"],
            )

    added = StructType.fromDDL("n_shingles bigint, set_key bigint, paths binary, marks binary")
    shaped, _ = saved(source.mapInArrow(shapes, StructType([*source.schema.fields[:-1], *added])), "shapes")
    # Equal sets go on as one.
    sets, sets_path = saved(
        shaped.filter("set_key IS NOT NULL").select("set_key", "row_key", "n_shingles", "paths", "marks")
        .dropDuplicates(["set_key"]), "sets",
    )

    loose, loose_paths = _loose_links(sets, least, recall)
    groups = connected_components(loose)
    roots = groups.select(F.col("root").alias("node"), "root").distinct()
    members = groups.unionByName(roots).select(F.col("node").alias("set_key"), F.col("root").alias("group"))
    links, members_path = _confirm(source.select("row_key", "text"), sets, members, percent)
    labels = connected_components(links).withColumnRenamed("node", "set_key")
    discard(spark, sets_path, members_path, *loose_paths)

    least_ids = shaped.filter("set_key IS NOT NULL").groupBy("set_key").agg(F.min("id").alias("least_id"))
    rooted = least_ids.join(labels, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    components = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    results, _ = saved(rooted.join(components, "root").select("set_key", "component_id"), "components")
    component = F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return (
        shaped.drop("paths", "marks").join(results, "set_key", "left")
        .select(
            *unpacked(others), "content", "n_shingles",
            component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"),
        )
    )


def _roots(first: int, trees: int) -> Column:
    return F.sequence(F.lit(first).cast("bigint"), F.lit(first + trees - 1).cast("bigint"))


def _likely(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among the keys, and a few others; nothing is shuffled."""
    bits = df.sparkSession.sparkContext.broadcast(key_filter(keys, key))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_contain(bits.value, batch.column(key).to_numpy())))

    return df.mapInArrow(choose, df.schema)


def _loose_links(sets: DataFrame, least: float, recall: float) -> tuple[DataFrame, list[str]]:
    """Edges that connect, directly or not, all pairs of sets that may be similar, and their folders.

    The deeper a tree, the more pairs it parts. So sets that are in large nodes at level SHALLOW
    also go through new trees, as many as bring their pairs together at the last level.

    Most sets are soon alone in their nodes. Sketches are shuffled only for rows of shared nodes, and
    only sets that are in large nodes go on to the next level, each with one sketch for all trees.
    """
    spark = sets.sparkSession
    limit = least_marks(1 - (1 - recall) * MARKS_PART, least)
    recall = 1 - (1 - recall) * (1 - MARKS_PART)
    trees = trees_for(recall, least)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "node"):
            keys = table["set_key"].to_numpy()
            labels = loose_links(table["node"].to_numpy(), _bytes_matrix(table["marks"], MARKS), limit)
            moved = labels != np.arange(len(labels))
            yield pa.RecordBatch.from_arrays([pa.array(keys[moved]), pa.array(keys[labels[moved]])], names=["u", "v"])

    frontier, frontier_path = sets.select("set_key", "paths", "marks", _roots(1, trees).alias("nodes")), None
    found: list[tuple[DataFrame, str]] = []
    for level in range(1, DEEPEST + 1):
        placed = (
            frontier.select("set_key", "paths", "marks", F.explode("nodes").alias("node"))
            .select("set_key", "marks", _branches(least).alias("node"))
        )
        counts, counts_path = saved(placed.groupBy("node").count().filter("count > 1"), "node-sizes")
        large, large_path = saved(counts.filter(F.col("count") > NODE_ROWS).select("node"), "large-nodes")
        shared = _likely(placed, counts.filter(F.col("count") <= NODE_ROWS), "node").join(large, "node", "left_anti")
        pairs = shared.repartition("node").sortWithinPartitions("node").mapInArrow(compare, "u bigint, v bigint")
        found.append(saved(pairs.distinct(), "loose-links"))
        done = [counts_path, large_path, *([frontier_path] if frontier_path else [])]
        if large.isEmpty():
            discard(spark, *done)
            break
        crowded = placed.select("set_key", "node").join(large, "node")
        if level == DEEPEST:  # Sets that agreed at every level: link them all, for the full sets to decide.
            hubs = crowded.groupBy("node").agg(F.min("set_key").alias("v"))
            found.append(saved(crowded.join(hubs, "node").select(F.col("set_key").alias("u"), "v").distinct(), "loose-links"))
        else:
            nodes, nodes_path = saved(crowded.groupBy("set_key").agg(F.collect_list("node").alias("nodes")), "crowded-nodes")
            going_on = _likely(frontier.drop("nodes"), nodes, "set_key").join(nodes, "set_key")
            if level == SHALLOW:
                more = _roots(trees + 1, trees_for(recall, least, DEEPEST - SHALLOW))
                going_on = going_on.withColumn("nodes", F.concat("nodes", more))
            frontier, frontier_path = saved(going_on, "crowded-sets")
            done.append(nodes_path)
        discard(spark, *done)
    edges = functools.reduce(DataFrame.unionByName, [links for links, _ in found])
    return edges.distinct(), [path for _, path in found]


def _confirm(texts: DataFrame, sets: DataFrame, members: DataFrame, percent: int) -> tuple[DataFrame, str]:
    """Edges between sets of a group that are similar, from their full shingle sets, and a folder they need.

    A group too large for one task is cut into blocks, and each two blocks are compared together.
    Texts are shuffled, since they take less room than their shingles.
    """
    members = members.join(sets.select("set_key", "row_key", "n_shingles"), "set_key")
    sizes = members.groupBy("group").agg(F.ceil(F.sum("n_shingles") / CELL_SHINGLES).cast("int").alias("blocks"))
    members, path = saved(members.join(sizes, "group").select("set_key", "row_key", "group", "blocks"), "group-members")
    bits = texts.sparkSession.sparkContext.broadcast(key_filter(members, "row_key"))

    def member_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # repeated rows
        for batch in batches:
            keys = batch.column(0).to_numpy()
            wanted = may_contain(bits.value, keys)
            for i in np.flatnonzero(wanted).tolist():
                wanted[i] = keys[i] not in seen
                seen.add(keys[i])
            yield batch.filter(pa.array(wanted))

    block = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    cells = (
        texts.mapInArrow(member_texts, texts.schema).join(members, "row_key")
        .select("group", "set_key", "text", block.alias("block"), other)
        .select(F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), "set_key", "text")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "cell"):
            cell, keys = table["cell"].to_numpy(), table["set_key"].to_numpy()
            full = [s for _, rows in blocks(table.to_batches(), "text") for s in shingle_sets(*hash_words(rows), SHINGLE)]
            bounds = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1).tolist(), len(cell)]
            u, v = [], []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                own, first = np.unique(keys[a:b], return_index=True)
                if len(own) > 1:
                    labels = confirmed_links([full[a + i] for i in first.tolist()], percent)
                    moved = labels != np.arange(len(labels))
                    u.append(own[moved])
                    v.append(own[labels[moved]])
            if u:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(u)), pa.array(np.concatenate(v))], names=["u", "v"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "u bigint, v bigint"), path


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, text: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the least id; columns stay.

    Of rows that repeat an id and a text one stays. Texts without words all stay, repeats aside.
    """
    linked = link_near_duplicates(docs.select(id_column, text), percent, text=text, id_column=id_column)
    kept = linked.filter("kept").select(F.xxhash64(id_column, "content").alias("key")).distinct()
    row, names = packed(docs)
    content = F.unhex(F.sha2(F.coalesce(docs[text], F.lit("")), 256))
    keyed = docs.select(row, F.xxhash64(docs[f"`{id_column}`"], content).alias("key"))
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select(*unpacked(names))
