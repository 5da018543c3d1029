"""Benchmark passages inside training documents, found through a positional inverted index.

A benchmark text is cut into windows of consecutive words. Each window is looked up by its two
rarest words, as measured over all documents: the index holds, for the words that some window starts
from, the documents and positions where they occur, and the lists of the two words are intersected
after shifting them by the words' distance in the window. A posting also carries the words around
it, so a candidate is confirmed or refused without reading the document again.

Two filters of fixed size (`FILTER_BITS` bits, whatever the benchmark's size) tell the tasks which
words and word pairs are looked up at all. They may let too much through, never too little.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.tables import read_corpus, settled
from examflow.llm.words import ALPHANUMERIC, WordHasher, by_bytes

FILTER_BITS = 26


def _filter_words(keys: DataFrame) -> np.ndarray:
    """A bit set of the upper `FILTER_BITS` bits of the 64-bit column `key`."""
    bit = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    rows = keys.groupBy(F.shiftright(bit, 6).alias("at")) \
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")).toPandas()
    words = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    words[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return words.view(np.uint64)


def _holds(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys >> np.uint64(64 - FILTER_BITS)
    return (words[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _turn(gap: int) -> int:
    """Bits by which the second word of a pair is rotated, one number for each distance."""
    return gap % 63 + 1


def _pair_key(gap: int) -> Column:
    n = _turn(gap)
    return F.col("term").bitwiseXOR(F.shiftleft("partner", n).bitwiseOR(F.shiftrightunsigned("partner", 64 - n)))


def _windows(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ALPHANUMERIC)
        for batch in by_bytes(batches, "text", 1 << 18):
            words, offsets = hasher(batch.column("text"))
            items, found = [], []
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                runs = [words[s:min(s + width, b)].view(np.int64) for s in range(a, max(b - width + 1, min(a + 1, b)))]
                items.extend([i] * len(runs))
                found.extend(runs)
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(items, pa.int64())), pa.array(found, pa.list_(pa.int64()))],
                                             names=["item_id", "words"])
    return run


def _count_terms(known: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ALPHANUMERIC)
        for batch in by_bytes(batches, "text"):
            words = hasher(batch.column("text"))[0]
            terms, counts = np.unique(words[_holds(known, words)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts, pa.int64())], names=["term", "n"])
    return run


def _index(terms: np.ndarray, pairs: np.ndarray, width: int, slop: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per document with its postings: a looked-up word, its partner, their distance, position, surroundings."""
    reach = width - 1
    around = np.arange(-reach, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ALPHANUMERIC)
        for batch in by_bytes(batches, "text"):
            words, offsets = hasher(batch.column("text"))
            at = np.flatnonzero(_holds(terms, words))
            doc = np.searchsorted(offsets, at, side="right") - 1
            low, high = offsets[doc], offsets[doc + 1]
            found = []
            for gap in range(-reach - slop, width + slop):
                other = at + gap
                inside = np.flatnonzero((other >= low) & (other < high))
                one, two = words[at[inside]], words[other[inside]]
                n = np.uint64(_turn(gap))
                hit = _holds(pairs, one ^ (two << n | two >> np.uint64(64) - n))
                found.append(np.stack([inside[hit], other[inside[hit]], np.full(hit.sum(), gap)]))
            pick, other, gap = np.concatenate(found, axis=1)
            order = np.argsort(pick, kind="stable")
            pick, other, gap = pick[order], other[order], gap[order]
            near = at[pick][:, None] + around
            valid = (near >= low[pick][:, None]) & (near < high[pick][:, None])
            context = np.where(valid, words[np.where(valid, near, 0)], np.uint64(0)) if len(pick) else np.empty((0, len(around)), np.uint64)
            posting = pa.StructArray.from_arrays(
                [pa.array(words[at[pick]].view(np.int64)), pa.array(words[other].view(np.int64)), pa.array(gap, pa.int32()),
                 pa.array(at[pick] - low[pick], pa.int32()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(pick) + 1) * len(around), pa.int32()), pa.array(context.ravel().view(np.int64)))],
                names=["term", "partner", "gap", "position", "context"])
            cuts = np.searchsorted(doc[pick], np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(np.diff(offsets), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), posting)],
                names=["doc_id", "text_key", "n_words", "postings"])
    return run


def _covered(runs: Column) -> Column:
    """Number of words in the union of `(start, length)` runs."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("total"))

    def add(seen: Column, run: Column) -> Column:
        end = run["start"] + run["length"]
        return F.struct(F.greatest(seen["end"], end).alias("end"),
                        (seen["total"] + F.greatest(F.lit(0), end - F.greatest(seen["end"], run["start"]))).alias("total"))
    return F.aggregate(F.array_sort(runs), start, add, lambda seen: seen["total"])


def contamination(docs: DataFrame, items: DataFrame, width: int = 13, slop: int = 2, percent: int = 5) -> DataFrame:
    """How much of each document repeats benchmark items; one row for every row of `docs`.

    Words are runs of letters, digits and non-ASCII characters, with A-Z folded to lower case. A window
    is `width` consecutive words of an item, or all words of a shorter one. Returns doc_id, `text_key` (xxhash64 of the text), `n_words`,
    `n_hit` (words inside an exact occurrence of a window), `item_ids` (items with such a window, sorted as
    text), `n_near` (windows whose two rarest words lie within `slop` words of their distance in the
    window while the phrase does not occur there: edited copies) and `contaminated` (hit words make up
    `percent` per cent or more).

    Null and empty texts have no words and are never contaminated. Items without words are not looked
    for; items without an id count as hits but are not listed. Repeated rows get equal results.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    listed = settled(items.mapInArrow(_windows(width), "item_id string, words array<bigint>").distinct())
    windows = listed.select("words").distinct()
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))

    # The words of the windows, rarest first. A window with a word that no document has cannot occur.
    placed = windows.select("words", F.posexplode("words").alias("offset", "term"))
    known = _filter_words(placed.select(F.col("term").alias("key")))
    counts = texts.select("text").mapInArrow(_count_terms(known), "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    ranked = placed.join(counts, "term").groupBy("words").agg(F.array_sort(F.collect_list(F.struct("n", "offset", "term"))).alias("terms"))
    first, second = F.col("terms")[0], F.col("terms")[F.least(F.lit(1), F.size("terms") - 1)]
    lookups = settled(ranked.filter(F.size("terms") == F.size("words")).select(
        "words", first["term"].alias("term"), second["term"].alias("partner"), first["offset"].alias("offset"),
        (second["offset"] - first["offset"]).alias("distance")))
    terms = _filter_words(lookups.select(F.col("term").alias("key")))
    keys = [F.when(F.col("distance") == d, F.array(*[_pair_key(d + e) for e in range(-slop, slop + 1)])) for d in range(1 - width, width)]
    pairs = _filter_words(lookups.select(F.explode(F.coalesce(*keys)).alias("key")))

    indexed = settled(texts.withColumn("text_key", F.xxhash64("text")).mapInArrow(
        _index(terms, pairs, width, slop), "doc_id bigint, text_key bigint, n_words bigint, "
        "postings array<struct<term: bigint, partner: bigint, gap: int, position: int, context: array<bigint>>>"))
    met = indexed.select("doc_id", "text_key", F.inline("postings")).join(lookups, ["term", "partner"]) \
        .filter(F.abs(F.col("gap") - F.col("distance")) <= slop)
    exact = F.slice("context", F.lit(width) - F.col("offset"), F.size("words")) == F.col("words")
    met = met.select("doc_id", "text_key", "words", (F.col("position") - F.col("offset")).alias("start"), exact.alias("exact"))
    found = settled(met.groupBy("doc_id", "text_key", "words").agg(
        F.collect_set(F.when(F.col("exact"), F.struct("start", F.size("words").alias("length")))).alias("runs")))
    hits = found.groupBy("doc_id", "text_key").agg(
        _covered(F.flatten(F.collect_list("runs"))).alias("n_hit"), F.count(F.when(F.size("runs") == 0, 1)).alias("n_near"))
    named = found.filter(F.size("runs") > 0).join(listed, "words").groupBy("doc_id", "text_key") \
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))

    def of_document(df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"})

    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_key") == F.col("_text_key"))
    out = indexed.select("doc_id", "text_key", "n_words").join(of_document(hits), same, "left").drop("_doc_id", "_text_key") \
        .join(of_document(named), same, "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return out.select("doc_id", "text_key", "n_words", n_hit.alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                      F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                      ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated"))


def run_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of every document with the benchmark, with a digest of the items found in it."""
    found = contamination(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated", "n_near")
