"""Benchmark items inside documents, also when their numbers, names or units were changed.

Words are put in canonical form: numbers, names and units of measure become
typed placeholders.  The windows of ``WINDOW`` canonical words of all benchmark
items are hash-joined to those of the documents.  A document leaks an item if it
holds at least ``SHARE`` of the item's windows and the slots are consistent:
either their values are the item's own, or each value of the item was replaced
by the same other value throughout.  One consistent occurrence is enough, so a
worksheet with several versions of an item leaks it.

An item with fewer than ``WINDOW`` plain words, such as "Paris" or "12 + 7 = 19",
would match any name or numbers as a template.  Its words are compared as they
are, in windows of up to ``WINDOW`` - 1.

Documents are read once and not shuffled.  A bitmap of fixed size, built from
the benchmark's windows, keeps the windows that cannot match out of the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.llm.text_arrays import mix, text_slices, word_grams, words

WINDOW = 5
SHARE = 0.8
CONSISTENT = 0.75
BITMAP_BITS = 24

# Only letters, digits and non-ASCII bytes form words here.
GAPS = np.ones(256, bool)
GAPS[48:58] = GAPS[65:91] = GAPS[97:123] = GAPS[128:] = False
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[[ord(c) for c in ".!?:\n"]] = True

# Units of measure and money that a rewritten question may swap.
UNITS = ["mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yards", "mile", "miles", "mg", "g", "kg", "grams",
         "kilograms", "pounds", "ounces", "tons", "ml", "l", "liters", "litres", "gallons", "seconds", "minutes",
         "hours", "days", "weeks", "months", "years", "percent", "dollars", "cents", "euros", "usd", "eur", "kmh", "mph",
         "meters", "metres", "kilometers", "kilometres", "celsius", "fahrenheit", "watts", "volts"]

# Words that open a sentence with a capital and are no names.
OPENERS = """a about above according after all also although among an and another any anyone are as assume at
because before below besides between both but by calculate can choose complete compute consider could define describe
despite determine did do does draw due during each either estimate evaluate even every everyone explain express
few finally find first for from given had has have he hence her here his how however if in initially instead into is it its
last later let list many may more most much my name neither next no none nor not note nothing now of on once one only or
other our out over per please prove round select several she should show simplify since sketch so solve some state
still such suppose take that the their then there therefore these they this those though through thus to today together
tomorrow two three four five six seven eight nine ten twelve twice under unless until up use using very was we were what
when whenever where whether which while who whom whose why will with within without would write yes yesterday yet you your
answer question""".split()


def _hashes_of(terms: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(terms).encode(), np.uint8)
    return np.sort(words(data, np.array([0, len(data)]))[0])


_UNIT_HASHES = _hashes_of(UNITS)
_OPENER_HASHES = _hashes_of(OPENERS)
NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))


def template_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(canonical hashes, slot values or 0, row bounds) of the words of a slice.

    A number is a word that begins with a digit; a point or comma between two
    digits belongs to it.  A name is a capital followed by lower-case letters,
    at the start of a sentence only if it is none of ``OPENERS``.
    """
    digit = _DIGIT[data]
    inner = np.zeros(len(data), bool)
    inner[1:-1] = digit[:-2] & digit[2:] & ((data[1:-1] == ord(".")) | (data[1:-1] == ord(",")))
    inner[offsets[offsets < len(data)]] = False
    inner[offsets[offsets > 0] - 1] = False
    data = np.where(inner, np.uint8(255), data)  # no byte of UTF-8 text, and no gap
    hashes, starts, ends, bounds = words(data, offsets, GAPS)
    if not len(hashes):
        return hashes, hashes, bounds
    marks = np.concatenate([[0], np.cumsum(_SENTENCE_END[data])])
    opens = np.ones(len(hashes), bool)
    opens[1:] = marks[starts[1:]] > marks[ends[:-1]]
    opens[bounds[:-1][bounds[:-1] < len(hashes)]] = True
    first, second = data[starts], data[np.minimum(starts + 1, len(data) - 1)]
    name = (first >= 65) & (first <= 90) & (ends - starts > 1) & (second >= 97) & ~(opens & np.isin(hashes, _OPENER_HASHES))
    kind = np.where(_DIGIT[first], NUMBER, np.where(name, NAME, np.where(np.isin(hashes, _UNIT_HASHES), UNIT, np.uint64(0))))
    return np.where(kind > 0, mix(kind), hashes), np.where(kind > 0, hashes, np.uint64(0)), bounds


def _windows(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray | None, names: list[str],
             sizes: list[int]) -> Iterator[pa.RecordBatch]:
    """(row id, window hash, place, slot value of its first word, words) of windows that the bitmap lets pass.

    Windows of ``WINDOW`` words are templates, shorter ones hold the words themselves.
    """
    for batch in batches:
        ids = batch.column(0)
        for first, data, offsets in text_slices(batch.column(1)):
            hashes, slots, bounds = template_words(data, offsets)
            counts = np.diff(bounds)
            row = np.repeat(np.arange(len(counts)), counts)
            literal = np.where(slots > 0, slots, hashes)
            few = np.bincount(row, slots == 0, len(counts)) < WINDOW
            own_size = np.where(few, np.minimum(counts, WINDOW - 1), WINDOW)
            for size in sizes:
                grams = word_grams(hashes if size == WINDOW else literal, size) if len(hashes) >= size else hashes[:0]
                place = np.arange(len(grams))
                keep = place + size <= bounds[1:][row[:len(grams)]]
                if bitmap is None:
                    keep &= own_size[row[:len(grams)]] == size
                else:
                    bit = grams >> np.uint64(64 - BITMAP_BITS)
                    keep &= (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
                place = np.flatnonzero(keep)
                owner = row[place]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(first + owner)), pa.array(grams[place].view(np.int64)),
                     pa.array(place - bounds[owner]), pa.array(slots[place].view(np.int64) * (size == WINDOW)),
                     pa.array(np.full(len(place), size, np.int32))], names=names)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, matched, windows) for each benchmark item that a document holds.

    ``matched`` of the item's ``windows`` template windows occur in the
    document.  Null and empty texts match nothing, rows without an id are left
    out, and rows that repeat an id count as one document or item.
    """
    id_type = dict(documents.dtypes)["doc_id"]
    item_type = dict(benchmark.dtypes)["item_id"]
    items = (benchmark.select("item_id", "text").where("item_id is not null and text is not null")
             .mapInArrow(lambda b: _windows(b, None, ["item_id", "gram", "place", "slot", "size"], list(range(1, WINDOW + 1))),
                         f"item_id {item_type}, gram long, place long, slot long, size int"))
    sizes = sorted(row[0] for row in items.select("size").distinct().collect())  # at most WINDOW values
    bits = (items.groupBy(F.shiftrightunsigned("gram", 70 - BITMAP_BITS).alias("cell"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(gram, {64 - BITMAP_BITS}) & 63 as int))")).alias("bits"))
            .toArrow().to_pandas())  # at most 2 ** (BITMAP_BITS - 6) rows, whatever the benchmark's size
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    bitmap[bits.cell.to_numpy(np.int64)] = bits.bits.to_numpy(np.int64).view(np.uint64)
    shared = documents.sparkSession.sparkContext.broadcast(bitmap)
    found = (documents.select("doc_id", "text").where("doc_id is not null and text is not null")
             .mapInArrow(lambda b: _windows(b, shared.value, ["doc_id", "gram", "at", "value", "size"], sizes),
                         f"doc_id {id_type}, gram long, at long, value long, size int"))
    total = items.groupBy("item_id").agg(F.countDistinct("gram").alias("windows"))
    slot = F.when(F.col("slot") != 0, F.col("slot"))
    sets = {"grams": F.col("gram"), "slots": slot, "same": F.when(F.col("slot") == F.col("value"), slot),
            "mapped": F.when(F.col("slot") != 0, F.struct("slot", "value"))}
    consistent = ((F.size("same") >= CONSISTENT * F.size("slots")) | (F.size("slots") >= CONSISTENT * F.size("mapped")))
    # Matches of one occurrence lie at the same distance from their places in the item.  Words put in or left out
    # shift the rest, so the matches of the whole document are judged together as well.
    pairs = (found.join(items.select("item_id", "gram", "place", "slot"), "gram")
             .groupBy("doc_id", "item_id", (F.col("at") - F.col("place")).alias("offset"))
             .agg(*(F.collect_set(value).alias(name) for name, value in sets.items()))
             .withColumn("whole", F.when(consistent, F.size("grams")).otherwise(0))
             .groupBy("doc_id", "item_id")
             .agg(F.max("whole").alias("whole"), *(F.array_distinct(F.flatten(F.collect_list(name))).alias(name) for name in sets))
             .withColumn("matched", F.size("grams")))
    least = SHARE * F.col("windows")
    return (pairs.join(total, "item_id").where((F.col("matched") >= least) & (consistent | (F.col("whole") >= least)))
            .select("doc_id", "item_id", F.col("matched").cast("long").alias("matched"), "windows"))
