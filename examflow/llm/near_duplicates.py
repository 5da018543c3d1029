"""Groups of near-duplicate documents: MinHash bands propose, signatures and full sets decide.

A document is the set of its distinct runs of `width` words. Two documents are linked when their
sets have at least `percent` per cent of their union in common; groups are the connected components
of these links, so a group may hold documents that are linked only through others.

1. Each text gets `bands * rows` minima of universal hash functions over its set.
2. Documents with equal sets are one node from here on, so thousands of copies cost one comparison.
3. Nodes that agree in all rows of a band are tied to the smallest such node. The components of
   these ties are families: linked documents share a family but for a chance of about
   (1 - s ** rows) ** bands at similarity s, which is 4 in 100,000 at 0.85 and falls steeply above.
4. Within a family, links are searched breadth first. Two sets that agree enough share one of their rarest
   runs, so only texts that do are candidates; signatures rule out most of these, the full sets decide on
   the rest. Nodes already reached are not compared again. Neither a large group of copies nor many
   texts made from one template cost all their pairs. Families too large for one task are cut into
   blocks, and each pair of blocks is searched by itself.
5. Components of the confirmed links are the groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.graph import connected_components
from examflow.llm.tables import read_corpus, settled
from examflow.llm.words import SPACED, WordHasher, by_bytes, constants, mix

# Runs of words that are compared within one task at most, unless one text alone has more.
BLOCK_SHINGLES = 2_000_000
# Shingles hashed at once, which keeps the arrays of a hash function in the processor's cache.
SLICE = 1 << 15


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of `width` words; a shorter text is one run. Repeats stay in."""
    counts = np.diff(offsets)
    runs = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    ends = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], runs)
    length = np.repeat(np.minimum(counts, width), runs)
    total = length.astype(np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for k, c in enumerate(constants(width, 11)):
        part = padded[first + k] * c
        total += part if k == 0 else np.where(length > k, part, 0)
    return mix(total), ends


def distinct_sets(column: pa.Array, hasher: WordHasher, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, and the offsets of the sets."""
    hashes, ends = shingle_hashes(*hasher(column), width)
    sets = [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:])]
    return np.concatenate([*sets, np.empty(0, np.uint64)]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def minima(values: np.ndarray, offsets: np.ndarray, n_hashes: int) -> np.ndarray:
    """The smallest value of each hash function `(a x + b) mod 2^64` over each non-empty set (upper 32 bits)."""
    a, b = constants(n_hashes, 23), constants(n_hashes, 29)
    out = np.empty((len(offsets) - 1, n_hashes), dtype=np.uint64)
    start = 0
    while start < len(out):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE, side="right")) - 1)
        part, cuts = values[offsets[start]:offsets[stop]], offsets[start:stop] - offsets[start]
        room = np.empty_like(part)
        for k in range(n_hashes):
            np.multiply(part, a[k], out=room)
            np.add(room, b[k], out=room)
            out[start:stop, k] = np.minimum.reduceat(room, cuts)
        start = stop
    return out >> np.uint64(32)


def _signatures(bands: int, rows: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SPACED)
        weights, salts = constants(rows, 31), constants(bands, 37)
        for batch in by_bytes(batches, "text"):
            values, offsets = distinct_sets(batch.column("text"), hasher, width)
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes)
            low, high = np.zeros(len(sizes), np.uint64), np.zeros(len(sizes), np.uint64)
            keys, marks = [None] * len(sizes), [None] * len(sizes)
            if len(full):
                low[full] = np.add.reduceat(values, offsets[full])
                high[full] = np.add.reduceat(mix(values.copy()), offsets[full])
                least = minima(values, np.append(offsets[full], offsets[-1]), bands * rows)
                grouped = (least.reshape(len(full), bands, rows) * weights).sum(axis=2, dtype=np.uint64)
                band_keys = mix(grouped + salts).view(np.int64)
                signature = (least & np.uint64(255)).astype(np.uint8)
                for i, at in enumerate(full):
                    keys[at], marks[at] = band_keys[i], signature[i].tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(low.view(np.int64)), pa.array(high.view(np.int64)),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
                names=["doc_id", "n_shingles", "low", "high", "bands", "signature"])
    return run


def rarest_runs(codes: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
    """Each set's rarest members that another set also has among its rarest, their offsets, and the sets by such member.

    A set of n members keeps n - ceil(n * percent / 100) + 1 of them. Two sets with at least `percent` per cent of their
    union in common have that share of the larger one in common, so the members left out cannot be all they share.
    """
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    seldom = np.argsort(np.argsort(np.bincount(codes), kind="stable"))[codes]
    order = np.lexsort((seldom, owner))
    early = np.arange(len(codes)) - np.repeat(offsets[:-1], sizes) < np.repeat(sizes + 1 + (-percent * sizes) // 100, sizes)
    member, owner = codes[order][early], owner[early]
    shared = np.bincount(member, minlength=1)[member] > 1
    member, owner = member[shared], owner[shared]
    by_member = np.argsort(member, kind="stable")
    names, first = np.unique(member[by_member], return_index=True)
    sets = dict(zip(names.tolist(), np.split(owner[by_member], first[1:])))
    return member, np.searchsorted(owner, np.arange(len(sizes) + 1)), sets


def _linked_within(percent: int, width: int) -> Callable[[pa.Table], pa.Table]:
    """Search the links among the texts of one block (or pair of blocks); returns (doc_id, linked_to)."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = table.column("doc_id").to_numpy()
        values, offsets = distinct_sets(table.column("text").combine_chunks(), WordHasher(SPACED), width)
        codes = np.unique(values, return_inverse=True)[1]
        sizes = np.diff(offsets)
        marks = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)
        # Six standard deviations of the estimate below the threshold, so no link is ruled out.
        share = percent / 100
        floor = (share - 6 * np.sqrt(share * (1 - share) / marks.shape[1])) * marks.shape[1]
        inside = np.zeros(len(values) + 1, dtype=bool)
        rare, cuts, having = rarest_runs(codes, offsets, percent)
        root, left = np.arange(len(ids)), np.ones(len(ids), dtype=bool)
        for start in range(len(ids)):
            reached = [start] if left[start] else []
            left[start] = False
            while reached:
                one = reached.pop()
                near = [np.empty(0, np.int64)]
                for run in rare[cuts[one]:cuts[one + 1]].tolist():
                    having[run] = having[run][left[having[run]]]
                    near.append(having[run])
                near = np.unique(np.concatenate(near))
                near = near[(marks[near] == marks[one]).sum(axis=1) >= floor]
                near = near[(100 * np.minimum(sizes[near], sizes[one]) >= percent * np.maximum(sizes[near], sizes[one]))]
                if not len(near):
                    continue
                own = codes[offsets[one]:offsets[one + 1]]
                inside[own] = True
                common = np.array([np.count_nonzero(inside[codes[offsets[i]:offsets[i + 1]]]) for i in near])
                inside[own] = False
                near = near[100 * common >= percent * (sizes[near] + sizes[one] - common)]
                root[near] = start
                left[near] = False
                reached.extend(near.tolist())
        return pa.table({"doc_id": pa.array(ids), "linked_to": pa.array(ids[root])})
    return run


def near_duplicates(docs: DataFrame, percent: int = 85, width: int = 5, bands: int = 32, rows: int = 8) -> DataFrame:
    """`(doc_id, n_shingles, component_id, kept)` for every row of `docs` (`doc_id` bigint, `text`).

    `component_id` is the smallest doc_id of the group and `kept` marks that document. Words are split
    at ASCII white space and A-Z is folded to lower case. Null, empty and blank texts have an empty
    set and form groups of their own. Rows that share a doc_id are one document with several texts.
    Rows without a doc_id are returned with null `component_id` and `kept` and link nothing. Other
    columns are ignored.
    """
    plain = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = settled(plain.mapInArrow(_signatures(bands, rows, width),
                                      "doc_id bigint, n_shingles bigint, low bigint, high bigint, bands array<bigint>, signature binary"))
    usable = signed.filter("doc_id is not null and n_shingles > 0")

    # Documents with equal sets are represented by the smallest of them.
    equal = ["low", "high", "n_shingles"]
    firsts = usable.groupBy(*equal).agg(F.min("doc_id").alias("first_id"))
    nodes = usable.join(firsts, equal).filter("doc_id = first_id")

    # Nodes of one band are tied to the smallest; bands of a single node drop out.
    banded = nodes.select("doc_id", F.explode("bands").alias("band"))
    smallest = banded.groupBy("band").agg(F.min("doc_id").alias("smallest_id"), F.max("doc_id").alias("largest_id")) \
        .filter("smallest_id < largest_id").drop("largest_id")
    ties = banded.join(smallest, "band").filter("doc_id <> smallest_id").select("doc_id", "smallest_id").distinct()
    families = connected_components(ties, "doc_id", "smallest_id")

    # Blocks of bounded size; a family of several blocks is searched pair of blocks by pair of blocks.
    members = settled(nodes.join(families, nodes.doc_id == families.node)
                      .select("doc_id", "n_shingles", "signature", F.col("component").alias("family")))
    blocks = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("n_blocks"))
    placed = members.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("doc_id"), "n_blocks").cast("int"))
    others = F.when(F.col("n_blocks") == 1, F.array(F.lit(0))) \
        .otherwise(F.array_except(F.sequence(F.lit(0), F.col("n_blocks") - 1), F.array("block")))
    placed = placed.withColumn("other", F.explode(others)) \
        .select("doc_id", "signature", "family", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    links = placed.join(plain, "doc_id").groupBy("family", "one", "two") \
        .applyInArrow(_linked_within(percent, width), "doc_id bigint, linked_to bigint")
    groups = connected_components(links, "doc_id", "linked_to")

    components = firsts.join(groups, firsts.first_id == groups.node, "left") \
        .select(*equal, F.coalesce("component", "first_id").alias("component"))
    found = signed.select("doc_id", *equal).join(components, equal, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document of the folder."""
    return near_duplicates(read_corpus(spark, folder, "documents"))
