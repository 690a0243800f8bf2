"""How far the vocabularies of a language's text sources are apart.

Every source gives each term of its language a price: its smoothed frequency in
billionths.  Two sources differ by the sum of the differences of their prices
over all terms.  A price follows from the term's count alone, so terms need not
be compared one by one: each (source, count level) is an indicator column over
the terms, and the product of the transposed columns of one source with those of
another is the joint table of their levels.  Each cell of it is priced once.
Products are taken in blocks of terms and sources, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeweave.llm.text_arrays import text_slices, word_bounds
from citeweave.session import materialize

LEAST_DOCUMENTS = 30
BILLION = 1_000_000_000
SMOOTHING = 5
TERMS, SOURCES = 8192, 256  # rows and sources of a block
COLUMNS = 1024  # level columns that one product may have before its terms are halved
HELD_COUNTS = 1_000_000  # counts that a task gathers before it adds them up

# A term is a run of letters A-Z and of characters outside ASCII.
NO_LETTER = np.ones(256, bool)
NO_LETTER[65:91] = NO_LETTER[97:123] = NO_LETTER[128:] = False


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, count, documents), added up over as many documents as fit in memory."""
    keys, held, size = ["lang", "source", "term"], [], 0

    def added() -> pa.Table:
        total = pa.concat_tables(held).group_by(keys, use_threads=False).aggregate([("count", "sum"), ("documents", "sum")])
        return total.select([*keys, "count_sum", "documents_sum"]).rename_columns([*keys, "count", "documents"])

    for batch in batches:
        langs, sources = batch.column(0).dictionary_encode(), batch.column(1).dictionary_encode()
        group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        for first, data, offsets in text_slices(batch.column(2)):
            starts, ends = word_bounds(data, offsets, NO_LETTER)
            if not len(starts):
                continue
            letters = data[~NO_LETTER[data]]
            letters = np.where(letters < 91, letters | 32, letters)
            places = np.append(0, np.cumsum(ends - starts))
            terms = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(letters)).dictionary_encode()
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
            in_row, counts = np.unique(row * len(terms.dictionary) + terms.indices.to_numpy(), return_counts=True)
            row, term = np.divmod(in_row, len(terms.dictionary))
            in_group, place = np.unique(group[first + row] * len(terms.dictionary) + term, return_inverse=True)
            found, term = np.divmod(in_group, len(terms.dictionary))
            lang, source = np.divmod(found, len(sources.dictionary))
            held.append(pa.table({
                "lang": langs.dictionary.take(pa.array(lang)), "source": sources.dictionary.take(pa.array(source)),
                "term": terms.dictionary.take(pa.array(term)),
                "count": np.bincount(place, counts).astype(np.int64), "documents": np.bincount(place)}))
            size += len(in_group)
            if size > HELD_COUNTS:
                held = [added()]
                size = held[0].num_rows
                if size > HELD_COUNTS // 2:
                    yield from held.pop().to_batches(max_chunksize=100_000)
                    size = 0
    if held:
        yield from added().to_batches(max_chunksize=100_000)


def kept_terms(documents: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, term, total, counts) of the terms in at least ``least`` documents of a language.

    ``counts`` lists the sources that hold the term, each with its count.
    """
    counted = documents.select("lang", "source", "text").mapInArrow(
        _count_terms, "lang string, source string, term string, count long, documents long")
    return (counted.repartition("lang", "term")
            .groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
            .groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("count").alias("total"),
                                         F.collect_list(F.struct("source", "count")).alias("counts"))
            .where(F.col("documents") >= least).drop("documents"))


def _price(count: str, total: str) -> Column:
    """Smoothed frequency in billionths, in whole numbers of up to 38 digits."""
    return F.expr(f"1 + (cast({count} + {SMOOTHING} as decimal(20, 0)) * {BILLION}) div ({total} + {SMOOTHING} * terms)")


def _levels(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (source, price) keys in order, and which of them each entry of ``prices`` has."""
    keys, column = np.unique(prices + (np.arange(prices.shape[1]) << 32), return_inverse=True)
    return keys, column.reshape(prices.shape)


def _indicators(column: np.ndarray, levels: int) -> np.ndarray:
    """A column for each level, with 1 at the terms (rows) that have it."""
    hot = np.zeros((len(column), levels), np.float32)
    hot[np.arange(len(column))[:, None], column] = 1
    return hot


def price_differences(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum over the terms (rows) of the difference of prices, for each pair of a left and a right source (columns).

    Indicator columns are made only once the terms are few enough for them: a
    whole block would have a column for every count of every source.
    """
    total, parts = np.zeros((left.shape[1], right.shape[1]), np.int64), [(left, right)] if len(left) else []
    most = max(COLUMNS, 4 * left.shape[1], 4 * right.shape[1])
    while parts:
        left, right = parts.pop()
        (a, a_column), (b, b_column) = _levels(left), _levels(right)
        if len(left) > 1 and max(len(a), len(b)) > most:
            half = len(left) // 2
            parts += [(left[:half], right[:half]), (left[half:], right[half:])]
            continue
        joint = (_indicators(a_column, len(a)).T @ _indicators(b_column, len(b))).astype(np.int64)  # below 2^24, so exact in single precision
        priced = joint * np.abs((a & 0xFFFFFFFF)[:, None] - (b & 0xFFFFFFFF))
        firsts = [np.searchsorted(keys, np.arange(side.shape[1]) << 32) for keys, side in ((a, left), (b, right))]
        total += np.add.reduceat(np.add.reduceat(priced, firsts[0], 0), firsts[1], 1)
    return total


def _multiply(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Price one pair of blocks after the other; a full block has ``width`` sources."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lang, tiles = batch.column(0)[row].as_py(), [batch.column(k)[row].as_py() for k in (1, 2)]
                entries = [batch.column(k)[row].values for k in (3, 4)]
                absent = [batch.column(k)[row].values.to_numpy() for k in (5, 6)]
                terms = pa.chunked_array([side.field("term") for side in entries]).combine_chunks().dictionary_encode()
                codes = np.split(terms.indices.to_numpy(), [len(entries[0])])
                sides = []
                for side, code, zero in zip(entries, codes, absent, strict=True):
                    prices = np.tile(zero, (len(terms.dictionary), 1))
                    prices[code, side.field("place").to_numpy()] = side.field("price").to_numpy()
                    sides.append(prices)
                order = np.argsort(sides[0].max(1), kind="stable")  # terms of like counts share their levels
                value = price_differences(sides[0][order], sides[1][order])
                left, right = np.indices(value.shape).reshape(2, -1) + np.array(tiles)[:, None] * width
                kept = left < right
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * int(kept.sum()), pa.string()), pa.array(left[kept]), pa.array(right[kept]),
                     pa.array(value.ravel()[kept]), pa.array(np.full(kept.sum(), len(terms.dictionary)))],
                    names=["lang", "left", "right", "value", "seen"])
    return run


def source_divergence(documents: DataFrame, least: int = LEAST_DOCUMENTS, top_terms: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source of a language differs from the others.

    Part ``pair`` ranks all other sources of the language by the summed
    difference of prices.  Part ``term`` ranks up to ``top_terms`` terms that
    the source uses more than the language as a whole, by the difference.  A
    null lang, source or text counts as empty.  A source without kept terms
    has pairs, by smoothing alone, but no terms.
    """
    documents = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = materialize(kept_terms(documents, least), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total"))
    counts = kept.select("lang", "term", "total", F.inline("counts"))
    groups = materialize(
        documents.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("count").alias("source_total")), ["lang", "source"], "left")
        .join(langs, "lang", "left").na.fill(0, ["source_total", "terms", "lang_total"])
        .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
        .withColumn("absent", F.when(F.col("terms") > 0, _price("0", "source_total")).otherwise(0)), "sources")
    priced = (counts.join(groups, ["lang", "source"])
              .withColumns({"price": _price("count", "source_total"), "usual": _price("total", "lang_total")}))

    terms = (priced.where("price > usual")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     (F.col("price") - F.col("usual")).alias("value")))

    tile = F.floor(F.col("number") / SOURCES).cast("int").alias("tile")
    block = F.expr(f"pmod(xxhash64(term), 1 + terms div {TERMS})").alias("block")
    entries = (priced.groupBy("lang", block, tile)
               .agg(F.collect_list(F.struct("term", (F.col("number") % SOURCES).alias("place"), "price")).alias("entries")))
    blocks = (groups.where("terms > 0").groupBy("lang", "terms", tile)
              .agg(F.transform(F.sort_array(F.collect_list(F.struct("number", "absent"))), lambda g: g["absent"]).alias("absent"))
              .withColumn("block", F.explode(F.expr(f"sequence(0L, terms div {TERMS})")))
              .join(entries, ["lang", "block", "tile"], "left")
              .withColumn("entries", F.coalesce("entries", F.array())))
    left, right = (blocks.select("lang", "block", *[F.col(c).alias(f"{side}_{c}") for c in ("tile", "entries", "absent")])
                   for side in ("left", "right"))
    products = (left.join(right, ["lang", "block"]).where("left_tile <= right_tile")
                .select("lang", "left_tile", "right_tile", "left_entries", "right_entries", "left_absent", "right_absent")
                .mapInArrow(_multiply(SOURCES), "lang string, left long, right long, value long, seen long")
                .groupBy("lang", "left", "right").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen")))
    one, other = (groups.select("lang", F.col("number").alias(side), F.col("source").alias(f"{side}_source"),
                                F.col("absent").alias(f"{side}_absent"), *also)
                  for side, also in (("left", ["terms"]), ("right", [])))
    unseen = (F.col("terms") - F.coalesce("seen", F.lit(0))) * F.abs(F.col("left_absent") - F.col("right_absent"))
    pairs = (one.join(other, "lang").where(F.col("left") < F.col("right"))
             .join(products, ["lang", "left", "right"], "left")
             .withColumn("value", F.coalesce("value", F.lit(0)) + unseen)
             .select("lang", "value", F.inline(F.array(
                 F.struct(F.col("left_source").alias("source"), F.col("right_source").alias("item")),
                 F.struct(F.col("right_source").alias("source"), F.col("left_source").alias("item")))))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order)
    return pairs.withColumn("rank", rank).union(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms))
