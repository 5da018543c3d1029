"""Importance resampling: draw the documents whose words look most like those of a target corpus.

A document's features are its words and pairs of neighbouring words, hashed into buckets. A bucket's gain is the
scaled logarithm of how much more frequent it is in the target than in the documents, and a document's weight is
the mean gain of its features. Random noise is added to the weights, so that the highest sums are a weighted
random draw without replacement.

Gains are whole numbers, and weights are computed bit by bit: the bit planes of a document's bucket counts are
ANDed with the bit planes of the gains, and each pair of planes adds its number of common bits times a power of
two. All sums are exact, so the result doesn't depend on how the documents are spread over tasks.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.sharding import numbered
from examflow.llm.tables import read_corpus, settled
from examflow.llm.words import ALPHANUMERIC, by_bytes

N_BUCKETS = 10_000
# Bytes of text whose words are held at once.
PIECE_BYTES = 1 << 20
_SPACED = ALPHANUMERIC.tobytes().replace(b"\0", b" ")


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The folded words of a text, some at a time; each list starts with the last word of the list before."""
    text, at, last = text.translate(_SPACED), 0, []
    while at < len(text):
        end = text.find(b" ", at + PIECE_BYTES)
        end = len(text) if end < 0 else end
        words = last + text[at:end].split()
        yield words
        at, last = end, words[-1:]


def bucket_counts(text: bytes) -> tuple[int, np.ndarray]:
    """Number of words in a text, and how many of its words and word pairs fall into each bucket."""
    n_words, counts = 0, np.zeros(N_BUCKETS, np.int64)
    for n, words in enumerate(_pieces(text)):
        new = words[1:] if n and n_words else words
        n_words += len(new)
        features = new + list(map(b" ".join, zip(words, words[1:])))
        counts += np.bincount(np.fromiter(map(zlib.crc32, features), np.int64, len(features)) % N_BUCKETS, minlength=N_BUCKETS)
    return n_words, counts


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    return (text.as_py() or b"" for text in batch.column("text").cast(pa.binary()))


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(N_BUCKETS, np.int64)
    for batch in by_bytes(batches, "text"):
        for text in _texts(batch):
            total += bucket_counts(text)[1]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(N_BUCKETS, dtype=np.int32)), pa.array(total)], names=["bucket", "n"])


def corpus_counts(docs: DataFrame) -> np.ndarray:
    """Features of all texts in each bucket. Each task sends one number per bucket, and so does the cluster."""
    counts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_totals, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(N_BUCKETS, np.int64)
    for bucket, n in counts.collect():
        total[bucket] = n
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket 1000 times the logarithm of its smoothed share in `target` over that in `source`, rounded down."""
    s_all, t_all = float(source.sum()) + N_BUCKETS, float(target.sum()) + N_BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row i holds bit i of every value (which are not negative), as 64-bit words."""
    n = int(values.max(initial=0)).bit_length()
    bits = np.packbits((values >> np.arange(n)[:, None]) & 1, axis=1)
    return np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).view(np.uint64)


def weighted_sum(counts: np.ndarray, planes: np.ndarray) -> int:
    """The sum of counts times the values whose bit planes are given."""
    counted = bit_planes(counts)
    common = np.bitwise_count(counted[:, None] & planes).sum(axis=2, dtype=np.int64)
    return sum(int(n) << (i + j) for (i, j), n in np.ndenumerate(common))


def _weigh(gain: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    more, less = bit_planes(np.maximum(gain, 0)), bit_planes(np.maximum(-gain, 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            rows = []
            for text in _texts(batch):
                n_words, counts = bucket_counts(text)
                n = int(counts.sum())
                rows.append((n_words, n, (weighted_sum(counts, more) - weighted_sum(counts, less)) // n if n else 0))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in zip(*rows))],
                                             names=["doc_id", "n_words", "n_features", "weight"])
    return run


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """`(doc_id, n_words, n_features, weight, score, rank)` for every row of `docs`; drawn documents have a rank, from 1.

    Words are runs of letters, digits and non-ASCII characters, with A-Z folded to lower case. `percent` per cent
    (rounded down) of the documents with at least `min_words` words are drawn: those with the highest scores, ties to the
    smaller id. A score is the weight plus noise that depends on the seed and the document's id alone.

    Null and empty texts have no features and weight 0. Repeated rows are drawn one by one, with equal scores. Rows without
    an id share their noise and come last among equal scores. An empty `target` or no documents give a result as well.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    gain = gains(corpus_counts(docs), corpus_counts(target))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))
    scored = settled(texts.mapInArrow(_weigh(gain), "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
                     .withColumn("score", F.col("weight") + noise))
    n_drawn = scored.filter(F.col("n_words") >= min_words).count() * percent // 100
    ranked = numbered(scored, [F.col("n_words") < min_words, F.col("score").desc(), F.col("doc_id").asc_nulls_last()], "place")
    rank = F.when(F.col("place") < n_drawn, F.col("place") + 1)
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", rank.alias("rank"))


def run_importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the benchmark's texts."""
    found = importance_sample(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
