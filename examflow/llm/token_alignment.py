"""How the tokens of two tokenizers line up on the same texts, and which token pairs occur most often.

Both tokenizers cut a text's bytes. Where both end a token at the same byte a group ends, so the groups are the smallest
pieces that both cut alike; a token of one is linked with each token of the other whose bytes it overlaps.

Most groups are one token against one token of the same bytes. For these an array gives the second id of each first id, and
their occurrences are counted in a vector as long as the vocabulary. Only the pairs of the other groups are shuffled.

No token of either tokenizer goes on after a single space, so texts are tokenized word by word, and each distinct word of a
block of texts once. A block keeps which words its texts have and which pairs its words have. The corpus-wide counts are then
brought to the blocks in slices of bounded size, and the texts are not tokenized again.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.tables import read_corpus
from examflow.llm.words import by_bytes
from examflow.operators.relational import materialize

# Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20
# Pairs whose counts are sent to the tasks at once: 24 bytes each.
SLICE_PAIRS = 2_000_000

# How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PER_TEXT = ["n_a", "n_b", "n_groups", "n_links"]
_TEXT = ["row", "doc_id", *_PER_TEXT, "groups_sha256"]
_BLOCK = "block binary, pairs array<struct<a: int, b: int, n: bigint>>, same array<bigint>"


def byte_level_tokens(path: str) -> list[bytes]:
    """The bytes of each id in a byte-level vocabulary file, without special tokens."""
    spec = json.loads(Path(path).read_text("utf-8"))
    vocabulary = spec["model"]["vocab"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
    if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"] or merged != sorted(merged):
        raise ValueError(f"{path} is no plain byte-level vocabulary with ids in the order of its merges")
    # Printable bytes stand for themselves in the file, the others for the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {t["id"] for t in spec["added_tokens"]}
    return [bytes(byte[c] for c in token) for token, i in sorted(vocabulary.items(), key=lambda entry: entry[1]) if i not in special]


def piece_tokens(model: bytes) -> list[bytes]:
    """The bytes of each id of a sentence-piece model."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
            for i in range(pieces.get_piece_size()) for p in [pieces.id_to_piece(i)]]


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of `values`, which have the given sizes."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


class _Aligner:
    def __init__(self, a_tokens: list[bytes], b_model: bytes, same: np.ndarray):
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(a_tokens)}, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        self.b_tokens = piece_tokens(b_model)
        self.a_length, self.b_length = (np.array(list(map(len, t)), np.int64) for t in (a_tokens, self.b_tokens))
        self.same = same
        goes_on = any(re.search(r"\S ", t.decode(errors="replace")) for t in (*a_tokens, *self.b_tokens))
        self.cut = re.compile(r"(?!)" if goes_on else r"(?<=\S) (?=\S)")
        # Ids as text with what follows them: a comma, or the end of their side of a group.
        self.a_text, self.b_text = (np.array([f"{i}{mark}" for i in range(n) for mark in ("," + end)], object)
                                    for n, end in ((len(a_tokens), "|"), (len(self.b_tokens), ";")))

    def block(self, batch: pa.RecordBatch, same_counts: np.ndarray) -> pa.RecordBatch:
        """One row with the texts, words and pairs of `batch`; same-bytes groups are added to `same_counts`."""
        index: dict[str, int] = {}
        texts = [[index.setdefault(word, len(index)) for word in self.cut.split(text)] if text else [] for text in batch.column("text").to_pylist()]
        sizes = np.array(list(map(len, texts)), np.int64)
        words = np.fromiter((word for text in texts for word in text), np.int64, sizes.sum())
        del texts

        spelled = [" " + word for word in index]
        a_ids, b_ids = list(map(self.a.encode_ordinary, spelled)), self.b.encode(list(index), num_threads=1)
        lossless = np.array([b"".join(map(self.b_tokens.__getitem__, ids)) == word.encode() for ids, word in zip(b_ids, spelled)], bool)
        for i in np.flatnonzero(~lossless):
            a_ids[i], b_ids[i] = [], []
        lost = _sums(~lossless[words], sizes) > 0
        words, sizes = words[~np.repeat(lost, sizes)], np.where(lost, 0, sizes)

        n_a, n_b = (np.array(list(map(len, ids)), np.int64) for ids in (a_ids, b_ids))
        a, b = (np.fromiter((i for of_word in ids for i in of_word), np.int64, n.sum()) for ids, n in ((a_ids, n_a), (b_ids, n_b)))
        n_words = len(index)
        del index, spelled, a_ids, b_ids  # the largest objects here
        a_end, b_end = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        word_end = np.cumsum(_sums(self.a_length[a], n_a))

        group_end = np.intersect1d(a_end, b_end, assume_unique=True)
        a_group, b_group = np.searchsorted(group_end, a_end), np.searchsorted(group_end, b_end)
        group_word = np.searchsorted(word_end, group_end)
        # Between two neighbouring ends lies exactly one token of each side, and no two such stretches have the same two.
        link_end = np.union1d(a_end, b_end)
        link_a, link_b = a[np.searchsorted(a_end, link_end)], b[np.searchsorted(b_end, link_end)]
        link_group = np.searchsorted(group_end, link_end)
        n_links = np.bincount(group_word[link_group], minlength=n_words)

        occurrences = np.bincount(words, minlength=n_words)[group_word[link_group]]
        same = (np.bincount(link_group, minlength=len(group_end))[link_group] == 1) & (self.same[link_a] == link_b)
        np.add.at(same_counts, link_a[same], occurrences[same])
        pairs, links = np.unique(link_a << 32 | link_b, return_inverse=True)
        counts = np.zeros(len(pairs), np.int64)
        np.add.at(counts, links[~same], occurrences[~same])

        text = np.concatenate([self.a_text[2 * a + np.isin(a_end, group_end)], self.b_text[2 * b + np.isin(b_end, group_end)]])
        text = text[np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")].tolist()
        stops = np.cumsum(n_a + n_b).tolist()
        written = ["".join(text[i:j]) for i, j in zip([0, *stops], stops)]
        ends = np.cumsum(sizes).tolist()
        digests = [hashlib.sha256("".join(map(written.__getitem__, words[i:j]))[:-1].encode()).hexdigest() if i < j else "" for i, j in zip([0, *ends], ends)]

        n_groups = np.bincount(group_word, minlength=n_words)
        columns = {"row": batch.column("row"), "doc_id": batch.column("doc_id"), "n_words": pa.array(sizes, pa.int32())}
        columns |= {name: pa.array(_sums(n[words], sizes)) for name, n in zip(_PER_TEXT, (n_a, n_b, n_groups, n_links))}
        columns |= {"groups_sha256": pa.array(digests, pa.string()), "words": pa.array(words, pa.int32()), "word_links": pa.array(n_links, pa.int32()),
                    "links": pa.array(links, pa.int32()), "pairs": pa.array(pairs)}
        shuffled = np.flatnonzero(counts)
        counted = pa.StructArray.from_arrays([pa.array(pairs[shuffled] >> 32, pa.int32()), pa.array(pairs[shuffled] & 0xFFFFFFFF, pa.int32()),
                                              pa.array(counts[shuffled])], names=["a", "b", "n"])
        return _block_row(_packed(columns), counted, [])


def _packed(columns: dict[str, pa.Array]) -> bytes:
    """Columns of any lengths as compressed bytes, so that Spark carries a block without unfolding it."""
    row = pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns.values()], names=list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, row.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(row)
    return sink.getvalue().to_pybytes()


def _unpacked(block: bytes) -> dict[str, pa.Array]:
    row = pa.ipc.open_stream(block).read_next_batch()
    return {name: column[0].values for name, column in zip(row.schema.names, row.columns)}


def _block_row(block: bytes | None, pairs: pa.Array, same: np.ndarray | list) -> pa.RecordBatch:
    lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in (pairs, pa.array(same, pa.int64()))]
    return pa.RecordBatch.from_arrays([pa.array([block], pa.binary()), *lists], names=["block", "pairs", "same"])


def _blocks(a_tokens: list[bytes], b_model: bytes, same: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(a_tokens, b_model, same)
        same_counts = np.zeros(len(a_tokens), np.int64)
        for batch in by_bytes(batches, "text", BLOCK_BYTES):
            yield aligner.block(batch, same_counts)
        yield _block_row(None, pa.array([], pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])), same_counts)
    return run


def _sum_links(counted: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per text the sums over its links whose pairs are in `counted`: sorted pairs, their counts, and whether these are the highest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, best = counted.value
        for batch in batches:
            for packed in batch.column("block"):
                block = _unpacked(packed.as_py())
                links, of_word, words, of_text, pairs = (block[name].to_numpy() for name in ("links", "word_links", "words", "n_words", "pairs"))
                at = np.searchsorted(keys, pairs)
                found = keys[at] == pairs
                sums = [pa.array(_sums(_sums(np.where(found, values[at], 0)[links], of_word)[words], of_text)) for values in (best, counts)]
                yield pa.RecordBatch.from_arrays([*(block[name] for name in _TEXT), *sums], names=[*_TEXT, "n_best", "count_sum"])
    return run


def align_tokens(docs: DataFrame, byte_level_path: str, piece_model_path: str) -> tuple[DataFrame, DataFrame]:
    """`(texts, pairs)`: how each row of `docs` is cut by both tokenizers, and how often each pair of ids is linked.

    `texts` has doc_id, the numbers of tokens `n_a` and `n_b`, `n_groups`, `n_links`, `groups_sha256` (hash of the groups' ids, written
    `a1,a2|b1;a3|b2`), `count_sum` (the sum over the text's links of how often their pair is linked in all texts) and `n_best` (links whose
    pair is the most frequent one of its second id, ties included). `pairs` has `a`, `b`, `n` and `best`.

    Both tokenizers see the text with a space in front, and special tokens in it as plain text. Texts that are null or empty, or that the
    second tokenizer changes, have no tokens: zeros and an empty hash. Repeated rows are counted one by one. The files are read where
    this function runs; the tasks need neither.
    """
    a_tokens, b_model = byte_level_tokens(byte_level_path), Path(piece_model_path).read_bytes()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Of two ids with the same bytes, a byte's own and a piece's, the piece comes later and is the usual one.
    b_id = {t: i for i, t in enumerate(piece_tokens(b_model))}
    same_ids = np.array([b_id.get(t, -1) for t in a_tokens], np.int32)
    blocks = materialize(rows.mapInArrow(_blocks(a_tokens, b_model, same_ids), _BLOCK))

    same = blocks.select(F.posexplode("same").alias("a", "n")).groupBy("a").agg(F.sum("n").alias("n")).filter("n > 0")
    ids = docs.sparkSession.createDataFrame(pa.table({"a": pa.array(np.arange(len(same_ids)), pa.int32()), "b": same_ids}))
    others = blocks.select(F.inline("pairs"))
    # The vectors add one row per id at most.
    counts = others.unionByName(same.join(ids, "a").select("a", "b", "n")).groupBy("a", "b").agg(F.sum("n").alias("n"))
    counts = materialize(counts)
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    pairs = materialize(counts.join(highest, "b").select("a", "b", "n", (F.col("n") == F.col("highest")).alias("best")))

    n_slices = max(1, -(-pairs.count() // SLICE_PAIRS))
    key = F.shiftleft(F.col("a").cast("bigint"), 32).bitwiseOR(F.col("b"))
    sums = []
    for n in range(n_slices):
        table = pairs.filter(F.pmod(F.xxhash64("a", "b"), F.lit(n_slices)) == n).select(key.alias("key"), "n", F.col("best").cast("bigint").alias("best")).toArrow()
        order = np.argsort(table.column("key").to_numpy())
        # One entry above all pairs, so that every search ends at an entry.
        columns = [np.append(table.column(c).to_numpy()[order], end) for c, end in (("key", np.iinfo(np.int64).max), ("n", 0), ("best", 0))]
        counted = docs.sparkSession.sparkContext.broadcast(columns)
        sums.append(blocks.filter("block is not null").select("block").mapInArrow(_sum_links(counted), "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                                                   "groups_sha256 string, n_best bigint, count_sum bigint"))
    texts = reduce(DataFrame.unionByName, sums).groupBy("row", "doc_id", *_PER_TEXT, "groups_sha256") \
        .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return texts.drop("row"), pairs


def run_token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents, cut by the two 50k and 32k vocabularies in the folder `tokenizers` (default: TOKENIZER_DIR)."""
    vocabularies = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    texts, _ = align_tokens(read_corpus(spark, folder, "documents"), str(vocabularies / "byte_bpe_50k.json"), str(vocabularies / "piece_bpe_32k.model"))
    return texts.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
