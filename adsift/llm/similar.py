"""Similarity join on word shingles by chosen paths.

A text is the set of its windows of ``SHINGLE`` words. In each run, sets follow a
path of sampled shared tokens (the smallest element under a random order, which two
sets share with the probability of their Jaccard similarity). Sorting by path puts
every bucket of the recursion next to each other; a bucket that is small
enough is compared pair by pair on sketches, a larger one splits at the next
token. Runs repeat for the sets whose expected recall is still below the target.

The sets that were linked this way then meet once more in full, and the exact
similarity decides. No step lists the pairs of a group: tasks return a count and one
link per set, and a group that outgrows a task is compared block against block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from adsift.llm.graphs import components
from adsift.llm.textblock import WORDS, TextBlock, blocks, mix, repeated, windows

SHINGLE = 5
_SKETCH = 64
_LEVELS = 6
_SEEDS = np.random.default_rng(99).integers(1, 1 << 63, _SKETCH, dtype=np.uint64) | np.uint64(1)


@dataclass(frozen=True)
class JoinSettings:
    """How the join works; none of these changes which pairs count as similar."""

    similarity: float = 0.8
    recall: float = 0.999
    runs: int = 6
    small_bucket: int = 32
    sketch_margin: float = 0.2
    block_rows: int = 512


def shingles(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of a block's texts, and the text of each, in text order.

    A text of fewer than ``SHINGLE`` words is one shingle, one without words has none.
    """
    starts, ends, docs = block.runs(WORDS)
    words = block.hashes(starts, ends)
    hashed, first = windows(words, docs, SHINGLE)
    owner = docs[first]
    first_word = np.flatnonzero(np.diff(docs, prepend=-1))
    count = np.diff(np.append(first_word, len(docs)))
    for size in range(1, SHINGLE):
        at = first_word[count == size]
        whole = np.zeros(len(at), np.uint64)
        for k in range(size):
            whole = mix(whole + words[at + k])
        hashed, owner = np.append(hashed, whole), np.append(owner, docs[at])
    order = np.argsort(owner, kind="stable")
    hashed, owner = hashed[order], owner[order]
    _, later = repeated(owner, hashed)
    return hashed[~later], owner[~later]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, block in blocks(batch.column("text")):
            n = block.n_docs
            hashed, owner = shingles(block)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            filled = owner[first]
            size = np.bincount(owner, minlength=n)
            sums = np.zeros((n, 2), np.uint64)
            table = np.zeros((n, _SKETCH), np.uint32)
            if len(first):
                sums[filled, 0] = np.add.reduceat(hashed, first)
                sums[filled, 1] = np.add.reduceat(mix(hashed), first)
                for k, seed in enumerate(_SEEDS):
                    smallest = np.minimum.reduceat((hashed ^ (hashed >> np.uint64(31))) * seed, first)
                    table[filled, k] = smallest >> np.uint64(20) & np.uint64(0xFFFFFFFF)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(start, n),
                    pa.array(size.astype(np.int64)),
                    pa.array(sums[:, 0].view(np.int64)),
                    pa.array(sums[:, 1].view(np.int64)),
                    pa.array([row.tobytes() for row in table], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "sum_a", "sum_b", "sketch"],
            )


def _paths(run: int, settings: JoinSettings):
    """Rows of every set for ``settings.runs`` runs from ``run`` on: its path's keys at each level."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.array(batch.column("sketch").to_pylist(), f"S{4 * _SKETCH}")
            table = np.frombuffer(table.tobytes(), np.uint32).reshape(-1, _SKETCH)
            short = pa.array([row.tobytes() for row in table.astype(np.uint16)], pa.binary())
            for number in range(run, run + settings.runs):
                chosen = np.random.default_rng(number).permutation(_SKETCH)[:_LEVELS]
                key, keys = np.full(len(table), number, np.uint64), []
                for position in chosen:
                    key = mix(key * np.uint64(31) + table[:, position] + np.uint64(1))
                    keys.append(pa.array(key.view(np.int64)))
                names = ["doc_id", "short", *(f"k{d}" for d in range(_LEVELS))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), short, *keys], names=names)

    return expand


def _smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` rows reaches over the links ``a[i]`` - ``b[i]``."""
    root = np.arange(n)
    while True:
        lower = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, lower)
        np.minimum.at(new, b, lower)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _bucket_links(settings: JoinSettings):
    """Compare small buckets of a partition sorted by path; large leaves link to a node of their own."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held) if (held := [b for b in batches if b.num_rows]) else None
        if rows is None:
            return
        rows = rows.combine_chunks()
        ids, n = rows["doc_id"].chunk(0), rows.num_rows
        keys = [rows[f"k{d}"].to_numpy() for d in range(_LEVELS)]
        sketch = np.frombuffer(b"".join(rows["short"].to_pylist()), np.uint16).reshape(n, _SKETCH)
        leaf, depth = np.zeros(n, np.int64), np.zeros(n, np.int32)
        large = np.ones(n, bool)
        for level, key in enumerate(keys):
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            bucket = np.repeat(first, np.diff(np.append(first, n)))
            size = np.repeat(np.diff(np.append(first, n)), np.diff(np.append(first, n)))
            leaf[large] = bucket[large]
            depth[large] = level + 1
            large &= size > settings.small_bucket
        found_a, found_b = [], []
        least = (settings.similarity - settings.sketch_margin) * _SKETCH
        for gap in range(1, min(settings.small_bucket, n)):
            near = np.flatnonzero((leaf[gap:] == leaf[:-gap]) & ~large[gap:])
            if not len(near):
                break
            for part in np.array_split(near, len(near) // 100_000 + 1):
                alike = part[(sketch[part] == sketch[part + gap]).sum(axis=1) >= least]
                found_a.append(alike)
                found_b.append(alike + gap)
        none = np.empty(0, np.int64)
        root = _smallest_linked(n, np.concatenate(found_a or [none]), np.concatenate(found_b or [none]))
        hub = pa.array(keys[-1], mask=~large)
        yield pa.RecordBatch.from_arrays([ids, ids.take(pa.array(root)), hub, pa.array(depth)], names=["doc_id", "root", "hub", "depth"])

    return compare


def _loose_links(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Links (``u, v``) that connect all sets which may be similar enough."""
    id_type = sets.schema["doc_id"]
    names = [f"k{d}" for d in range(_LEVELS)]
    path_schema = StructType([id_type, StructField("short", BinaryType())] + [StructField(k, LongType()) for k in names])
    link_schema = StructType(
        [id_type, StructField("root", id_type.dataType), StructField("hub", LongType()), StructField("depth", IntegerType())]
    )
    active, run, links, missed = sets, 0, None, None
    while True:
        paths = active.select("doc_id", "sketch").mapInArrow(_paths(run, settings), path_schema)
        # The id as last key lets the splitters cut a bucket of any size.
        found = (
            paths.repartitionByRange(*names, "doc_id")
            .sortWithinPartitions(*names, "doc_id")
            .mapInArrow(_bucket_links(settings), link_schema)
            .checkpoint()
        )
        node = lambda column: F.struct(F.lit(0).cast("long").alias("hub"), F.col(column).alias("id"))
        hub = F.struct(F.col("hub"), F.lit(None).cast(id_type.dataType).alias("id"))
        # Hubs are negative or positive keys; documents have hub 0 and sort among themselves.
        new = found.where("root != doc_id").select(node("doc_id").alias("u"), node("root").alias("v"))
        new = new.union(found.where("hub is not null").select(node("doc_id").alias("u"), hub.alias("v")))
        links = new if links is None else links.union(new)
        # A pair at the limit shares a path of this depth with probability similarity ** depth.
        miss = F.sum(F.log(1 - F.pow(F.lit(settings.similarity), F.col("depth")))).alias("miss")
        now = found.groupBy("doc_id").agg(miss)
        missed = now if missed is None else now.union(missed).groupBy("doc_id").agg(F.sum("miss").alias("miss"), F.count("*").alias("n")).where("n > 1").drop("n")
        missed = missed.where(F.col("miss") > float(np.log(1 - settings.recall))).checkpoint()
        run += settings.runs
        if missed.isEmpty():
            return links
        active = sets.join(missed.select("doc_id"), "doc_id", "left_semi")


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, block in blocks(batch.column("text")):
            hashed, owner = shingles(block)
            cuts = np.searchsorted(owner, np.arange(1, block.n_docs))
            members = pa.array([part.tobytes() for part in np.split(hashed, cuts)], pa.binary())
            part = batch.slice(start, block.n_docs)
            columns = [part.column(name) for name in ("doc_id", "cluster", "n_blocks", "block")]
            yield pa.RecordBatch.from_arrays([*columns, members], names=["doc_id", "cluster", "n_blocks", "block", "members"])


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of ``sets`` share (a matrix)."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, frequency = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.zeros((n, n), np.float32)
    # Elements that many sets share go through matrix products, the rest pair by pair.
    often = max(2, n // 8)
    dense = frequency >= often
    number = np.cumsum(dense) - 1
    own = dense[column]
    rows, columns = owner[own], number[column[own]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    for low in range(0, int(dense.sum()), 2048):
        at = slice(*np.searchsorted(columns, [low, low + 2048]))
        table = np.zeros((n, 2048), np.float32)
        table[rows[at], columns[at] - low] = 1
        shared += table @ table.T
    own = ~dense[column] & (frequency[column] > 1)
    order = np.argsort(column[own], kind="stable")
    rows, columns = owner[own][order], column[own][order]
    for gap in range(1, often):
        same = np.flatnonzero(columns[gap:] == columns[:-gap]) if len(columns) > gap else []
        if not len(same):
            break
        pairs = np.bincount(rows[same] * n + rows[same + gap], minlength=n * n).reshape(n, n)
        shared += pairs + pairs.T
    return shared


def _exact_links(similarity: float):
    def compare(table: pa.Table) -> pa.Table:
        ids = pa.concat_arrays(table["doc_id"].chunks)
        first, second, block = (table[c].to_numpy() for c in ("first", "second", "block"))
        sets = [np.frombuffer(members, np.uint64) for members in table["members"].to_pylist()]
        sizes = np.array([len(s) for s in sets], np.float32)
        shared = shared_counts(sets)
        alike = (shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-3) & (shared > 0)
        np.fill_diagonal(alike, False)
        if first[0] != second[0]:  # two blocks: pairs within one are counted elsewhere
            alike &= block[:, None] != block
        a, b = np.nonzero(alike)
        root = _smallest_linked(len(ids), a, b)
        return pa.table(
            {
                "doc_id": ids,
                "root": ids.take(pa.array(root)),
                "n_links": alike.sum(axis=1).astype(np.int64),
                "n_blocks": table["n_blocks"],
            }
        )

    return compare


def similar_texts(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Every row of ``docs`` (``doc_id, text``) with its class of similar texts.

    Two texts are linked when the Jaccard similarity of their shingle sets is at least
    ``settings.similarity``. Returns ``doc_id``, ``class_id`` (the smallest ``doc_id`` that links
    lead to), ``n_links`` (other distinct sets linked to this one) and ``n_copies`` (rows with
    the same set, itself included). Texts without words are copies of each other
    without links. A row with a null ``doc_id`` has a null ``class_id`` and no links. Rows that
    repeat an id are one document, linked to whatever any of them is.

    Needs a checkpoint folder.
    """
    id_type = docs.schema["doc_id"]
    docs = docs.select("doc_id", "text")
    fields = [("n_shingles", LongType()), ("sum_a", LongType()), ("sum_b", LongType()), ("sketch", BinaryType())]
    schema = StructType([id_type, *[StructField(name, kind) for name, kind in fields]])
    sketched = docs.mapInArrow(_sketches, schema).checkpoint()
    digest = ["n_shingles", "sum_a", "sum_b"]
    classes = sketched.where("doc_id is not null").groupBy(*digest).agg(
        F.min("doc_id").alias("rep"), F.count("*").alias("n_copies"), F.first("sketch").alias("sketch")
    )
    sets = classes.where("n_shingles > 0").select(F.col("rep").alias("doc_id"), "sketch")

    clusters = components(_loose_links(sets, settings)).where("node.id is not null")
    clusters = clusters.select(F.col("node.id").alias("doc_id"), F.xxhash64("component").alias("cluster"))
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / settings.block_rows).cast("int").alias("n_blocks"))
    members = clusters.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int"))

    found = docs.join(members, "doc_id").select("doc_id", "cluster", "n_blocks", "block", "text")
    kinds = [("cluster", LongType()), ("n_blocks", IntegerType()), ("block", IntegerType()), ("members", BinaryType())]
    full = found.mapInArrow(_set_rows, StructType([id_type, *[StructField(name, kind) for name, kind in kinds]]))
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    paired = full.withColumn("other", other).select(
        "*", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")
    )
    link_schema = StructType(
        [id_type, StructField("root", id_type.dataType), StructField("n_links", LongType()), StructField("n_blocks", IntegerType())]
    )
    linked = paired.groupBy("cluster", "first", "second").applyInArrow(_exact_links(settings.similarity), link_schema).checkpoint()

    # Within one block the smallest linked id is final; across blocks the links still have to meet.
    across = components(linked.where("n_blocks > 1").select(F.col("doc_id").alias("u"), F.col("root").alias("v")))
    totals = linked.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"), F.min("root").alias("root"))
    totals = totals.join(across.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        F.col("doc_id").alias("rep"), "n_links", F.coalesce("component", "root").alias("class_id")
    )
    described = classes.drop("sketch").join(totals, "rep", "left").select(
        *digest, "n_copies", F.coalesce("class_id", "rep").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    missing = F.col("doc_id").isNull()
    return sketched.drop("sketch").join(described, digest, "left").select(
        "doc_id",
        F.when(~missing, F.col("class_id")).alias("class_id"),
        F.when(missing, F.lit(0)).otherwise(F.col("n_links")).cast("long").alias("n_links"),
        F.when(missing, F.lit(1)).otherwise(F.col("n_copies")).cast("long").alias("n_copies"),
    )
