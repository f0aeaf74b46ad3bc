"""Similarity join of documents on word shingles: every pair of sets with a Jaccard index of at least t.

The join is exact.  It has three steps:

1. *Who could link?*  Two sets that reach the threshold differ in at most D hashes, and D follows from the
   smaller size.  The hash range is cut into more than D parts, so at least one part holds the same hashes
   in both sets.  Documents meet on the hash of such a part; documents that meet, directly or through
   others, form a neighbourhood.  Shingles of widespread passages are left out of the parts, or documents
   that share nothing else would meet; as all sets leave out the same ones, no link is lost.  Rarer passages
   can still chain many documents up: a neighbourhood of more than ``block_sets`` sets is taken apart by its
   sets' rarest shingles.  With a threshold t, two linked sets of n shingles share one of the (1 - t) n + 1
   that come first when all sets are put in the same order.
2. *Who does link?*  Each neighbourhood is arranged as a signature tree.  A node holds the OR of its sets'
   token bitmaps and the range of their sizes.  Two trees (or one with itself) are traversed together; a
   pair of nodes is left as soon as its largest possible overlap is too small, or when both sides are
   already connected.  Only sets whose bitmaps pass are compared hash by hash.
3. *Classes.*  Links are joined up to connected components.

Equal sets are one node throughout, so a group of copies costs as much as one document.  A neighbourhood
that stays larger than ``block_sets`` sets is cut into blocks, and every pair of blocks is a task of its own.
The pairs are worked through in turns, so that few copies of a set are on disk at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.hashing import distinct, mix, powers, shingle_sets, small_batches
from tidemark.llm.scratch import shuffles_freed

BLOCK_SETS = 2000
#: A shingle is common if this share of a batch's different sets has it; at most so many are left out.
COMMON_SHARE = 0.001
MOST_COMMON = 50_000
#: Blocks that a block is compared with in one turn, on either side of it.
BLOCKS_AT_ONCE = 4
_LEAF = 8
_SIZE_STEP = 1.4


@dataclass(frozen=True)
class Threshold:
    """A Jaccard threshold as the fraction ``part / whole``, so that comparisons are exact."""

    part: int
    whole: int

    def reached(self, shared: int, a: int, b: int) -> bool:
        return self.whole * shared >= self.part * (a + b - shared)

    def differing(self, smaller: int) -> int:
        """The most hashes in which a linked pair can differ, given the smaller set's size."""
        return smaller * (self.whole - self.part) // self.part


def size_classes(largest: int) -> list[int]:
    """Lower bounds of the size classes, up to the one that holds ``largest``."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * _SIZE_STEP)))
    return bounds


def meeting_keys(hashes: np.ndarray, threshold: Threshold, common: np.ndarray) -> np.ndarray:
    """Keys of which any two linked sets share at least one.

    A pair belongs to the size class of its smaller set, so a set gives keys for its own class and for each
    lower one from which it can still be reached.  With ``m`` parts and at most D differing hashes, m - D
    parts agree.  Some of these could be empty in both sets, and empty parts must not make documents meet:
    ``spare`` further parts make up for them.  A set with more empty parts than that (a rare case) gives
    keys for its empty parts too, which only meet the keys of other such sets.  ``common``: sorted hashes to
    leave out, the same for all sets.
    """
    size = len(hashes)
    if not size:
        return np.empty(0, np.uint64)
    bounds, keys = size_classes(size), []
    if len(common):
        hashes = hashes[common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] != hashes]
    weighed = mix(hashes ^ np.uint64(0x5851F42D4C957F2D))
    for k in range(len(bounds) - 2, -1, -1):
        largest = bounds[k + 1] - 1
        if threshold.whole * min(largest, size) < threshold.part * size:
            break
        differing = threshold.differing(largest)
        expected_empty = (differing + 1) * np.exp(-bounds[k] / (differing + 1))
        spare = int(np.ceil(expected_empty + 5 * np.sqrt(expected_empty))) if differing else 0
        parts = differing + 1 + spare
        edges = np.searchsorted(hashes, np.arange(parts, dtype=np.uint64) * np.uint64((2**64 - 1) // parts))
        filled = np.diff(np.append(edges, len(hashes))) > 0
        sums = np.add.reduceat(weighed, edges[filled]) if len(hashes) else weighed
        tags = mix(np.arange(parts, dtype=np.uint64) + np.uint64(k << 40))
        keys.append(mix(sums ^ tags[filled]))
        if parts - filled.sum() > spare:
            keys.append(mix(~tags[~filled]))
    return np.concatenate(keys)


def rarest_hashes(hashes: np.ndarray, threshold: Threshold, frequent: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The rarest hashes of a set, so many that any two linked sets share at least one.

    ``frequent``: sorted hashes with their number of sets in ``times``; any others count as rarer.  Both must be
    the same for all sets.
    """
    often = np.zeros(len(hashes), np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
        often = np.where(frequent[at] == hashes, times[at], 0)
    shared = -(-threshold.part * len(hashes) // threshold.whole)
    return hashes[np.lexsort((hashes, often))[:len(hashes) - shared + 1]]


def set_id(hashes: np.ndarray) -> int:
    """A 64-bit identity of the whole set, the same for equal sets; 0 for the empty set."""
    if not len(hashes):
        return 0
    total = (hashes * powers(np.uint64(0xA0761D6478BD642F), len(hashes))).sum(dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(hashes))]))[0].astype(np.int64)) or 1


def _frequent(sets: dict[int, np.ndarray], least: int) -> list[tuple[int, int]]:
    """Hashes that at least so many of the sets have, with their number of sets.  Empties ``sets`` to save memory."""
    ordered = np.concatenate(list(sets.values()))
    sets.clear()
    ordered.sort()
    if len(ordered) < least:
        return []
    found = distinct(ordered[least - 1:][ordered[least - 1:] == ordered[:len(ordered) - least + 1]])
    times = np.searchsorted(ordered, found, side="right") - np.searchsorted(ordered, found)
    return list(zip(found.astype(np.int64).tolist(), times.tolist()))


def _describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Size and identity of each set; the first row of a batch also has the shingles common in the batch."""
    common_type = pa.list_(pa.struct([("hash", pa.int64()), ("times", pa.int64())]))
    for batch in batches:
        sizes, ids, seen = [], [], {}
        for hashes in shingle_sets(batch.column(1), width):
            sizes.append(len(hashes))
            ids.append(set_id(hashes))
            seen[ids[-1]] = hashes
        if not ids:
            continue
        common = [{"hash": h, "times": n} for h, n in _frequent(seen, max(3, math.ceil(len(seen) * COMMON_SHARE)))]
        yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                               pa.array([common] + [None] * (len(ids) - 1), common_type)],
                              names=["doc", "n_shingles", "set_id", "common"])


def _meetings(batches: Iterator[pa.RecordBatch], width: int,
              keys_of: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Rows (key, set_id, met): the sets that give a key; ``met`` names another set already seen with it.

    Sets that meet within a batch are linked on the spot and pass the key on only once, so a key that many
    documents share shrinks before the shuffle.
    """
    for batch in small_batches(batches, 2500):
        keys, owners = [], []
        for hashes in shingle_sets(batch.column(0), width):
            own = keys_of(hashes)
            keys.append(own)
            owners.append(np.full(len(own), set_id(hashes), dtype=np.int64))
        if not keys:
            continue
        key, owner = np.concatenate(keys).astype(np.int64), np.concatenate(owners)
        order = np.lexsort((owner, key))
        key, owner = key[order], owner[order]
        again = np.zeros(len(key), dtype=bool)
        again[1:] = key[1:] == key[:-1]
        first = np.maximum.accumulate(np.where(again, 0, np.arange(len(key))))
        keep = ~again | (owner != owner[first])
        met = pa.array(owner[first], mask=~again)
        yield pa.record_batch([pa.array(key), pa.array(owner), met], names=["key", "set_id", "met"]).filter(
            pa.array(keep))


class _Node:
    """A signature tree's node: OR of token bitmaps, size range, and the most tokens that share a bit."""

    __slots__ = ("bits", "least", "most", "slack", "members", "children")

    def __init__(self, bits, least, most, slack, members, children=()):
        self.bits, self.least, self.most, self.slack = bits, least, most, slack
        self.members, self.children = members, children


def signature_tree(sets: list[np.ndarray], members: list[int], width: int) -> _Node:
    """A tree over ``sets[i]`` for i in ``members``; bitmaps have ``width`` bits (a power of two)."""
    level = []
    for i in sorted(members, key=lambda i: (len(sets[i]), sets[i][:1].tolist())):
        flags = np.zeros(width, dtype=np.uint8)
        flags[(sets[i] & np.uint64(width - 1)).astype(np.int64)] = 1
        bits = int.from_bytes(np.packbits(flags).tobytes(), "big")
        level.append(_Node(bits, len(sets[i]), len(sets[i]), len(sets[i]) - bits.bit_count(), [i]))
    while len(level) > 1:
        joined = []
        for at in range(0, len(level), _LEAF):
            nodes = level[at:at + _LEAF]
            bits = 0
            for node in nodes:
                bits |= node.bits
            joined.append(_Node(bits, min(n.least for n in nodes), max(n.most for n in nodes),
                                max(n.slack for n in nodes), [i for n in nodes for i in n.members], nodes))
        level = joined
    return level[0]


def tree_links(sets: list[np.ndarray], left: list[int], right: list[int] | None,
               threshold: Threshold) -> list[tuple[int, int]]:
    """Links that connect all sets of ``left`` and ``right`` which reach the threshold, without closing circles.

    ``right`` None: the links within ``left``.
    """
    longest = max(len(s) for s in sets)
    width = 1 << min(16, max(9, 3 + longest.bit_length()))
    parent = list(range(len(sets)))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    a = signature_tree(sets, left, width)
    found, stack = [], [(a, a if right is None else signature_tree(sets, right, width))]
    while stack:
        x, y = stack.pop()
        if x is y and not x.children:
            continue
        if threshold.whole * min(x.most, y.most) < threshold.part * max(x.least, y.least):
            continue
        overlap = min((x.bits & y.bits).bit_count() + min(x.slack, y.slack), x.most, y.most)
        if not threshold.reached(overlap, max(x.least, overlap), max(y.least, overlap)):
            continue
        if not x.children and not y.children:
            i, j = x.members[0], y.members[0]
            if find(i) != find(j):
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if threshold.reached(shared, len(sets[i]), len(sets[j])):
                    parent[find(i)] = find(j)
                    found.append((i, j))
        elif len({find(i) for i in x.members} | {find(j) for j in y.members}) == 1:
            continue
        elif x is y:
            stack += [(p, q) for n, p in enumerate(x.children) for q in x.children[n:]]
        elif x.children and (not y.children or len(x.members) >= len(y.members)):
            stack += [(child, y) for child in x.children]
        else:
            stack += [(x, child) for child in y.children]
    return found


def _links_of_task(task: pa.Table, threshold: Threshold) -> pa.Table:
    sets = [np.frombuffer(b, dtype=np.uint64) for b in task.column("hashes").to_pylist()]
    ids, blocks = task.column("set_id").to_pylist(), task.column("block").to_pylist()
    first = min(blocks)
    left = [i for i, b in enumerate(blocks) if b == first]
    right = [i for i, b in enumerate(blocks) if b != first]
    pair = task.column("left")[0].as_py() != task.column("right")[0].as_py()
    links = [] if pair and not right else tree_links(sets, left, right if pair else None, threshold)
    return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()),
                     "b": pa.array([ids[j] for _, j in links], pa.int64())})


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                           threshold: tuple[int, int] = (80, 100), block_sets: int = BLOCK_SETS) -> DataFrame:
    """Class of every document under "reaches the threshold with", followed through any number of links.

    Returns ``id_col``, ``n_shingles`` (size of its set of ``width``-word shingles) and ``component_id``, the
    smallest id in its class.  A text with fewer than ``width`` words has its whole word sequence as one
    shingle.  A null, empty or blank text has an empty set and is alone in its class.  Ids must be distinct
    64-bit integers; other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("body"))
    with shuffles_freed(docs.sparkSession):
        described, classes = _linked_sets(texts, width, Threshold(*threshold), block_sets)
    placed = described.join(classes, F.col("set_id") == F.col("node"), "left").select(
        "doc", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id")).alias("class"))
    smallest = placed.where("class is not null").groupBy("class").agg(F.min("doc").alias("component_id"))
    return placed.join(smallest, "class", "left").select(
        F.col("doc").alias(id_col), "n_shingles", F.coalesce("component_id", "doc").alias("component_id"))


def _linked_sets(texts: DataFrame, width: int, limit: Threshold, block_sets: int) -> tuple[DataFrame, DataFrame]:
    """Every document's set (``doc``, ``n_shingles``, ``set_id``), and the classes (``node``, ``root``) of linked sets."""
    described = texts.mapInArrow(lambda it: _describe(it, width),
                                 "doc long, n_shingles long, set_id long, "
                                 "common array<struct<hash:bigint,times:bigint>>").checkpoint()
    often = described.select(F.inline("common")).groupBy("hash").agg(F.sum("times").alias("times"))
    common, _ = _most_common(often)
    near, crowded = _by_size(_neighbourhoods(texts, width, lambda hashes: meeting_keys(hashes, limit, common)), block_sets)
    first_docs = described.groupBy("set_id").agg(F.min("doc").alias("doc"))

    def sets_of(neighbourhoods: DataFrame) -> DataFrame:
        members = first_docs.join(neighbourhoods, F.col("set_id") == F.col("node")).select("doc", "set_id", "root", "blocks")
        return texts.join(members, "doc").select("body", "set_id", "root", "blocks")

    left, before = crowded.count(), math.inf
    while 0 < left <= before / 2:
        hashes = sets_of(crowded).mapInArrow(lambda it: _all_hashes(it, width), "hash long")
        frequent, times = _most_common(hashes.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1"))
        rarest = partial(rarest_hashes, threshold=limit, frequent=frequent, times=times)
        smaller, crowded = _by_size(_neighbourhoods(sets_of(crowded), width, rarest), block_sets)
        near, before, left = near.union(smaller), left, crowded.count()
    near = near.union(crowded)

    links, most = None, near.agg(F.max("blocks")).first()[0] or 1
    for turn in range(0, most // 2 + 1, BLOCKS_AT_ONCE):
        found = _links_between_blocks(sets_of(near.where(F.col("blocks") >= 2 * turn)), width, limit, turn).checkpoint()
        links = found if links is None else links.union(found)
    return described, connected_components(links)


def _most_common(often: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The hashes with the largest ``times``, sorted, and these times."""
    rows = sorted(often.orderBy(F.desc("times"), "hash").limit(MOST_COMMON).collect(), key=lambda row: row["hash"] % 2**64)
    return (np.array([row["hash"] for row in rows], dtype=np.int64).astype(np.uint64),
            np.array([row["times"] for row in rows], dtype=np.int64))


def _neighbourhoods(texts: DataFrame, width: int, keys_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Sets (``node``) that meet on a key, directly or through others, have the same ``root``; the rest is left out."""
    keyed = texts.select("body").mapInArrow(lambda it: _meetings(it, width, keys_of), "key long, set_id long, met long")
    first = F.min("set_id").over(Window.partitionBy("key").orderBy("set_id"))
    met = keyed.withColumn("first", first).select(
        "set_id", F.explode(F.array("met", "first")).alias("other")).where("set_id != other")
    return connected_components(met.select(F.col("set_id").alias("a"), F.col("other").alias("b")))


def _by_size(near: DataFrame, block_sets: int) -> tuple[DataFrame, DataFrame]:
    """The neighbourhoods that fit in one block and the others, with their number of ``blocks``."""
    sizes = near.groupBy("root").agg(F.ceil(F.count("*") / F.lit(block_sets)).alias("blocks"))
    sized = near.join(sizes, "root").select("node", "root", "blocks").checkpoint()
    return sized.where("blocks = 1"), sized.where("blocks > 1")


def _links_between_blocks(texts: DataFrame, width: int, limit: Threshold, turn: int) -> DataFrame:
    """Links between blocks that are ``turn`` to ``turn + BLOCKS_AT_ONCE - 1`` apart, counted around the circle of blocks."""
    block, blocks = F.pmod(F.xxhash64("set_id"), F.col("blocks")), F.col("blocks")
    steps = F.filter(F.sequence(F.lit(turn), F.lit(turn + BLOCKS_AT_ONCE - 1)), lambda step: 2 * step <= blocks)
    others = F.array_distinct(F.flatten(F.transform(steps, lambda step: F.array(
        F.pmod(F.col("block") + step, blocks), F.pmod(F.col("block") - step, blocks)))))
    tasks = F.transform(others, lambda other: F.struct(
        F.least(other, F.col("block")).alias("left"), F.greatest(other, F.col("block")).alias("right")))
    sets = texts.mapInArrow(lambda it: _with_sets(it, width), "hashes binary, set_id long, root long, blocks long")
    work = sets.withColumn("block", block).select("*", F.inline(tasks))
    return work.groupBy("root", "left", "right").applyInArrow(lambda t: _links_of_task(t, limit), "a long, b long")


def _all_hashes(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        hashes = np.concatenate([np.empty(0, np.uint64), *shingle_sets(batch.column(0), width)])
        yield pa.record_batch([pa.array(hashes.view(np.int64))], names=["hash"])


def _with_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        packed = pa.array([hashes.tobytes() for hashes in shingle_sets(batch.column(0), width)], pa.binary())
        yield pa.record_batch([packed, *batch.columns[1:]], names=["hashes", "set_id", "root", "blocks"])
