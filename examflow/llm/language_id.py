"""Language identification by a small byte-level convolutional network.

The network reads fixed-length windows of UTF-8 bytes: filters of several widths, the largest
response of each filter over the window, and a softmax over the languages. It is trained in numpy on
labelled windows, then applied to every window of every whole text; a text's language has the largest
mean probability, windows counting by their bytes.

A filter over bytes is a sum of one table entry for each byte it covers, so applying the network is
table lookups and additions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examflow.llm.tables import read_corpus
from examflow.llm.words import by_bytes, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
UNKNOWN = "und"


@dataclass
class Network:
    """`tables[w][k]` holds, for the k-th byte under a filter of width w, its part of each filter's response."""

    languages: list[str]
    tables: dict[int, np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of windows (n, WINDOW) of bytes, padded with zeros."""
        tops, windows = [], windows.astype(np.intp)
        for width in WIDTHS:
            length = windows.shape[1] - width + 1
            response = self.tables[width][0].take(windows[:, :length], axis=0)
            for k in range(1, width):
                response += self.tables[width][k].take(windows[:, k:k + length], axis=0)
            tops.append(response.max(axis=1))
        return _softmax(np.maximum(np.concatenate(tops, axis=1) + self.bias, 0) @ self.weights + self.offset)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(windows: list[bytes], labels: list[str], steps: int = 600, batch: int = 64, seed: int = 0) -> Network:
    """Fit the network by Adam on random cuts of labelled windows; short cuts teach it short texts.

    Languages weigh alike, however many windows each has.
    """
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    by_language = [[w for w, lang in zip(windows, labels) if lang == name] for name in languages]
    size = FILTERS * len(WIDTHS)
    p = {"embedding": rng.normal(0, 0.5, (256, EMBEDDING)), "bias": np.zeros(size),
         "weights": rng.normal(0, 0.3, (size, len(languages))), "offset": np.zeros(len(languages))}
    p |= {f"filter{w}": rng.normal(0, 1 / np.sqrt(w * EMBEDDING), (w * EMBEDDING, FILTERS)) for w in WIDTHS}
    p = {k: v.astype(np.float32) for k, v in p.items()}
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        truth = rng.integers(0, len(languages), batch)
        length = int(rng.choice([12, 24, 48, 96, WINDOW]))
        cut = np.zeros((batch, max(length, max(WIDTHS))), np.uint8)
        for i, t in enumerate(truth):
            text = by_language[t][rng.integers(len(by_language[t]))]
            start = rng.integers(0, max(1, len(text) - length + 1))
            part = np.frombuffer(text[start:start + length], np.uint8)
            cut[i, :len(part)] = part
        grown = p["embedding"][cut]
        # A window that ends early is zeros from there on; zeros are a fixed input, not a learned one.
        grown[cut == 0] = 0
        spread, where, tops = {}, {}, []
        for w in WIDTHS:
            spread[w] = np.lib.stride_tricks.sliding_window_view(grown, w, axis=1).transpose(0, 1, 3, 2).reshape(batch, -1, w * EMBEDDING)
            response = spread[w] @ p[f"filter{w}"]
            where[w] = response.argmax(axis=1)
            tops.append(np.take_along_axis(response, where[w][:, None], axis=1)[:, 0])
        hidden = np.maximum(np.concatenate(tops, axis=1) + p["bias"], 0)
        error = _softmax(hidden @ p["weights"] + p["offset"])
        error[np.arange(batch), truth] -= 1
        error /= batch
        back = (error @ p["weights"].T) * (hidden > 0)
        slope = {"weights": hidden.T @ error, "offset": error.sum(axis=0), "bias": back.sum(axis=0), "embedding": np.zeros_like(p["embedding"])}
        for n, w in enumerate(WIDTHS):
            part = back[:, n * FILTERS:(n + 1) * FILTERS]
            seen = np.take_along_axis(spread[w], where[w][:, :, None], axis=1)
            slope[f"filter{w}"] = np.einsum("bfe,bf->ef", seen, part)
            to_bytes = (part[:, :, None] * p[f"filter{w}"].T).reshape(batch, FILTERS, w, EMBEDDING)
            positions = where[w][:, :, None] + np.arange(w)
            np.add.at(slope["embedding"], cut[np.arange(batch)[:, None, None], positions], to_bytes)
        for k, g in slope.items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            p[k] -= 0.01 * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-7)
    p["embedding"][0] = 0
    tables = {w: np.stack([p["embedding"] @ p[f"filter{w}"][k * EMBEDDING:(k + 1) * EMBEDDING] for k in range(w)]) for w in WIDTHS}
    return Network(languages, tables, p["bias"], p["weights"], p["offset"])


def labelled_windows(docs: DataFrame, label: str, per_language: int, seed: int = 0) -> tuple[list[bytes], list[str]]:
    """About `per_language` windows for each label, at most twice as many, each from a random place of a random text."""
    rows = docs.filter(F.col("text").rlike(r"\p{L}") & F.col(label).isNotNull()).select(F.col(label).alias("label"), "text")
    counts = rows.groupBy("label").count().collect()
    if not counts:
        return [], []
    share = F.coalesce(*[F.when(F.col("label") == r["label"], F.lit(1.2 * per_language / r["count"])) for r in counts])
    start = F.greatest(F.lit(1), F.ceil(F.rand(seed + 1) * (F.length("text") - WINDOW))).cast("int")
    picked = rows.filter(F.rand(seed) < share).select("label", F.substring("text", start, F.lit(WINDOW)).alias("text")) \
        .limit(2 * per_language * len(counts)).collect()
    picked = sorted((r["label"], r["text"].encode()) for r in picked)
    return [text for _, text in picked], [name for name, _ in picked]


def _predict(network: Network) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = np.array([*network.languages, UNKNOWN], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            sizes = np.diff(offsets)
            parts = -(-sizes // WINDOW)
            doc = np.repeat(np.arange(len(sizes)), parts)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
            start = offsets[doc] + nth * WINDOW
            used = np.minimum(WINDOW, offsets[doc + 1] - start)
            total = np.zeros((len(sizes), len(network.languages)))
            for at in range(0, len(doc), 64):
                some = slice(at, at + 64)
                place = start[some][:, None] + np.arange(WINDOW)
                inside = np.arange(WINDOW) < used[some][:, None]
                windows = np.where(inside, data[np.minimum(place, len(data) - 1)], 0)
                np.add.at(total, doc[some], network.probabilities(windows) * used[some][:, None])
            known = batch.column("has_letter").fill_null(False).to_numpy(zero_copy_only=False).astype(bool) & (len(network.languages) > 0)
            best = np.where(known, total.argmax(axis=1) if total.shape[1] else 0, len(network.languages))
            top = total.max(axis=1) if total.shape[1] else np.zeros(len(sizes))
            score = np.where(known, np.clip(top / np.maximum(sizes, 1), 0, 1), 0.0)
            rest = [c for c in batch.schema.names if c != "has_letter"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(names[best], pa.string()), pa.array(score)],
                                             names=[*rest, "lang_pred", "score"])
    return run


def predict_language(docs: DataFrame, network: Network | None, keep: list[str]) -> DataFrame:
    """The columns `keep` of every row with `lang_pred` and `score` (0 to 1), from column `text` alone.

    Null texts, texts without a letter, and all texts if there is no network get `und` and score 0.
    """
    network = network or Network([], {w: np.zeros((w, 256, FILTERS), np.float32) for w in WIDTHS}, np.zeros(FILTERS * len(WIDTHS)),
                                 np.zeros((FILTERS * len(WIDTHS), 0)), np.zeros(0))
    rows = docs.select(*[c for c in keep if c != "text"], F.col("text").cast("string").alias("text"), F.col("text").rlike(r"\p{L}").alias("has_letter"))
    schema = [f for f in rows.schema.fields if f.name != "has_letter"]
    schema = T.StructType([*schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(_predict(network), schema).select(*keep, "lang_pred", "score")


def fit(docs: DataFrame, per_language: int = 600) -> Network | None:
    """A network trained on a bounded sample of `docs` (`text`, `lang`); None if no text has a language."""
    windows, labels = labelled_windows(docs, "lang", per_language)
    return train(windows, labels) if windows else None


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that training never sees; false without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_languages(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Predict every row's language with a network trained on the labelled rows that are not held out."""
    known = docs.filter(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    return predict_language(docs, fit(known), keep)


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    found = identify_languages(read_corpus(spark, folder, "documents"), ["doc_id"])
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
