"""Near-duplicate documents by MinHash and an LSH forest, confirmed on whole shingle sets.

1. Every text becomes its set of word shingles, a MinHash signature and a
   fingerprint of the set.  Texts with equal sets are one from here on.
2. The forest: each tree sorts the signatures in another rotation.  Texts that
   share a long common prefix lie next to each other.  A region is a run with a
   common prefix of ``PREFIX`` values; a crowded region is cut at ever longer
   prefixes until its parts are small enough to compare.  Texts whose
   signatures agree well enough form families.
3. Each family is brought together once with its texts, and every link in it is
   decided on the full sets.  A text is compared only as long as it could still
   join two groups, so a large family costs no pair per pair of copies.

A family whose sets exceed ``BLOCK_SHINGLES`` is dealt into blocks, each text
to ``BLOCK_ROUNDS`` of them and the most connected texts to all.  That joins most
of the family into one group.  Each text still outside it then meets the whole
family, block by block, so that splitting a family loses no link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave.llm.mapping import map_texts
from citeweave.llm.text_arrays import mix, text_slices, word_grams, words
from citeweave.operators.components import connected_components
from citeweave.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 80  # percent
VALUES = 64
TREES = 10
PREFIX = 3
ROTATION = 6
REGION = 2048
ESTIMATE_MARGIN = 0.17  # nearly four standard deviations of the estimate at this signature length
BLOCK_SHINGLES = 4_000_000
BLOCK_ROUNDS = 2
CENTRES = 16

_factors = np.random.default_rng(5).integers(0, 1 << 32, VALUES, dtype=np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; the whole sequence is one shingle if it has fewer words."""
    for _, data, offsets in text_slices(texts):
        hashes, _, _, bounds = words(data, offsets)
        grams = word_grams(hashes, size)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if end - start >= size:
                yield np.unique(grams[start:end - size + 1])
            else:
                yield word_grams(hashes[start:end], end - start) if end > start else grams[:0]


def signature(shingles: np.ndarray) -> bytes:
    """MinHash values, cut to 16 bits each."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 8192):
        least = np.minimum(least, (_factors[:, None] * low[start:start + 8192]).min(1))
    return mix(least.astype(np.uint64)).astype(">u2").tobytes()


def _summaries(size: int) -> Callable[[pa.Array], list]:
    def summarise(texts: pa.Array) -> list:
        counts, prints, signatures = [], [], []
        for shingles in shingle_sets(texts, size):
            counts.append(len(shingles))
            prints.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            signatures.append(signature(shingles) if len(shingles) else None)
        return [pa.array(counts, pa.int64()), pa.array(prints, pa.binary()), pa.array(signatures, pa.binary())]
    return summarise


def _tree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each signature once per tree: the tree's number, then the values from the tree's own start."""
    for batch in batches:
        if batch.num_rows:
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, 2 * VALUES)
            for tree in range(TREES):
                keys = np.column_stack([np.full(len(values), tree, np.uint8), np.roll(values, -2 * ROTATION * tree, 1)])
                flat = keys.tobytes()
                width = keys.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([flat[k:k + width] for k in range(0, len(flat), width)], pa.binary()), batch.column(0)],
                    names=["key", "node"])


def join_groups(count: int, near: Callable[[int], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect ``count`` items exactly as all their pairs would.

    ``near(i)`` marks the items linked with item i.  Once a few items are done,
    the largest group is set aside: its members need no look of their own,
    because a link to anything outside is found from the other end.
    """
    group = np.arange(count)
    main = -1
    for i in range(count):
        if group[i] == main:
            continue
        others = np.unique(group[near(i)])
        for other in others[others != group[i]].tolist():
            member = int(np.flatnonzero(group == other)[0])
            yield i, member
            into, gone = (group[i], other) if other != main else (other, group[i])
            group[group == gone] = into
        if main < 0 and i >= 8:
            main = int(np.bincount(group).argmax())


def _region_links(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links of texts that are neighbours in one sorted stretch of a tree and whose signatures agree enough."""
    found = [(batch.column(0).to_pylist(), batch.column(1).to_numpy()) for batch in batches if batch.num_rows]
    if not found:
        return
    nodes = np.concatenate([ids for _, ids in found])
    values = np.frombuffer(b"".join(key for keys, _ in found for key in keys), np.uint8).reshape(len(nodes), -1)
    same = np.logical_and.accumulate(values[1:] == values[:-1], axis=1).sum(1)
    values = np.ascontiguousarray(values[:, 1:]).view(np.uint16)
    links: list[tuple[int, int]] = []
    waiting = [(0, len(nodes), PREFIX)]
    while waiting:
        start, end, depth = waiting.pop()
        cuts = start + 1 + np.flatnonzero(same[start:end - 1] < 1 + 2 * depth)
        for a, b in zip([start, *cuts.tolist()], [*cuts.tolist(), end], strict=True):
            if b - a > REGION and depth < VALUES:
                waiting.append((a, b, depth + 1))
                continue
            for low in range(a, b, REGION):  # more than REGION equal signatures: overlapping pieces
                piece = values[low:min(low + REGION + 1, b)]
                if len(piece) > 1:
                    links += [(low + i, low + j) for i, j in
                              join_groups(len(piece), lambda i, p=piece: (p == p[i]).mean(1) >= least)]
    pairs = np.array(links, np.int64).reshape(-1, 2)
    yield pa.RecordBatch.from_arrays([pa.array(nodes[pairs[:, 0]]), pa.array(nodes[pairs[:, 1]])], names=["a", "b"])


def _confirmed_links(size: int, similarity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links within each run of (family, block, node, text) rows, decided on the full shingle sets."""
    def decide(nodes: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        order = np.argsort([-len(s) for s in sets], kind="stable")
        sizes = np.array([len(sets[k]) for k in order])
        numbers = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)[1]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        present = np.zeros(numbers.max() + 1, bool)

        def near(i: int) -> np.ndarray:
            own = numbers[bounds[i]:bounds[i + 1]]
            present[own] = True
            shared = np.add.reduceat(present[numbers], bounds[:-1], dtype=np.int64)
            present[own] = False
            return 100 * shared >= similarity * (sizes + sizes[i] - shared)

        pairs = np.array(list(join_groups(len(sets), near)), np.int64).reshape(-1, 2)
        ids = np.array(nodes)[order]
        return pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]], pa.int64()), pa.array(ids[pairs[:, 1]], pa.int64())],
                                          names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, nodes, sets = None, [], []
        for batch in batches:
            keys = zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True)
            for (family, block, node), shingles in zip(keys, shingle_sets(batch.column(3), size), strict=True):
                if (family, block) != key:
                    if len(nodes) > 1:
                        yield decide(nodes, sets)
                    key, nodes, sets = (family, block), [], []
                if len(shingles):
                    nodes.append(node)
                    sets.append(shingles)
        if len(nodes) > 1:
            yield decide(nodes, sets)
    return run


def _remaining_blocks(families: DataFrame, groups: DataFrame) -> DataFrame:
    """(component, block, node) in which each text outside its family's largest group meets every text of the family.

    The blocks form a grid: the texts outside lie along its rows, the whole
    family along its columns, and a block holds one part of each.
    """
    half = BLOCK_SHINGLES / 2
    grouped = (families.join(groups.withColumnRenamed("component", "part"), "node", "left")
               .withColumn("part", F.coalesce("part", "node")))
    parts = grouped.groupBy("component", "part").agg(F.sum("size").alias("size"))
    grid = parts.groupBy("component").agg(
        F.max_by("part", F.struct("size", "part")).alias("main"), F.ceil(F.sum("size") / half).alias("columns"),
        F.ceil((F.sum("size") - F.max("size")) / half).alias("rows")).where("rows > 0")
    placed = (grouped.join(grid, "component").withColumn("row", F.pmod(F.xxhash64("node", F.lit("row")), "rows"))
              .withColumn("column", F.pmod(F.xxhash64("node", F.lit("column")), "columns")))
    first = F.lit(0).cast("long")
    along_row = F.transform(F.sequence(first, F.col("columns") - 1), lambda c: F.col("row") * F.col("columns") + c)
    along_column = F.transform(F.sequence(first, F.col("rows") - 1), lambda r: r * F.col("columns") + F.col("column"))
    return (placed.where("part != main").select("component", F.explode(along_row).alias("block"), "node")
            .union(placed.select("component", F.explode(along_column), "node")))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          similarity: int = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``documents``.

    Two documents are linked if their shingle sets overlap by ``similarity``
    percent of their union.  ``component_id`` is the smallest doc_id reachable
    over links, and ``kept`` marks that document.  Empty and null texts have no
    shingles and no links.  Rows with one doc_id count as one document.  A row
    whose doc_id is null stays alone: its component is null and it is kept.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = materialize(map_texts(texts, _summaries(shingle_words), "n_shingles long, print binary, signature binary")
                       .drop("text"), "signatures")
    known = rows.where("doc_id is not null and print is not null")
    distinct = known.groupBy("print").agg(F.min("doc_id").alias("node"), F.min("signature").alias("signature"),
                                          F.min("n_shingles").alias("size"))
    distinct = materialize(distinct, "distinct-sets")
    least = similarity / 100 - ESTIMATE_MARGIN
    trees = distinct.select("node", "signature").mapInArrow(_tree_rows, "key binary, node long")
    close = (trees.repartitionByRange("key").sortWithinPartitions("key")
             .mapInArrow(lambda batches: _region_links(batches, least), "a long, b long"))
    close = materialize(close.distinct(), "close")
    families = materialize(connected_components(close), "families")

    # Families with more shingles than a task should hold are dealt into blocks.
    sized = families.join(distinct.groupBy("node").agg(F.sum("size").alias("size")), "node")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    placed = sized.join(blocks, "component")
    many = placed.where("blocks > 1")
    degree = close.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
    by_degree = Window.partitionBy("component").orderBy(F.desc("degree"), "node")
    centres = many.join(degree, "node").withColumn("place", F.row_number().over(by_degree)).where(f"place <= {CENTRES}")
    dealt = (placed.where("blocks = 1").select("component", F.lit(0).cast("long").alias("block"), "node")
             .union(many.select("component", F.explode(F.array(*[
                 F.pmod(F.xxhash64("node", F.lit(k)), "blocks") for k in range(BLOCK_ROUNDS)])).alias("block"), "node"))
             .union(centres.select("component", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)), "node")))

    def links_within(blocks: DataFrame) -> DataFrame:
        members = (blocks.distinct().join(texts.withColumnRenamed("doc_id", "node"), "node")
                   .select("component", "block", "node", "text"))
        return (members.repartition("component", "block").sortWithinPartitions("component", "block", "node")
                .mapInArrow(_confirmed_links(shingle_words, similarity), "a long, b long"))

    links = materialize(links_within(dealt), "confirmed")
    groups = connected_components(links)
    if not blocks.where("blocks > 1").isEmpty():
        groups = connected_components(links.union(links_within(_remaining_blocks(many, groups))))

    labelled = distinct.join(groups, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return (rows.drop("signature").join(labelled, "print", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
