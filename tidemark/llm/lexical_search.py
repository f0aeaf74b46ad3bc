"""Ranked lexical search over all documents with early stopping.

A term's impact list holds its documents by falling contribution to a score.  The best position algorithm reads
the lists from the top; each document it meets is looked up in every other list at once, and the places where
it stands there count as seen.  In each list the best position is the last one before which nothing is unseen.
No document still unseen can score more than the contributions at the best positions together, so a query stops
as soon as this bound is below its k-th score.

Tasks index their own documents in blocks and keep the best of every query from block to block, so later blocks
stop early; neither a frequent term's list nor a query's matches are ever brought together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.hashing import text_slices, word_hashes

#: Terms of the queries that one pass over the documents answers; more queries take more passes.
PASS_TERMS = 500_000
#: Postings that a task indexes at a time.
BLOCK_POSTINGS = 1_000_000
FIRST_DEPTH = 16

# Terms are runs of letters and digits of ASCII and of all characters beyond it.
_TERM_BYTES = np.full(256, ord(" "), dtype=np.uint8)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _TERM_BYTES[_first:_last + 1] = np.arange(_first, _last + 1)


def term_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, hashes of all terms, each row's range of them) for slices of ``texts``."""
    for row, _, data, offsets in text_slices(texts):
        yield row, *word_hashes(_TERM_BYTES[data], offsets)


@dataclass(frozen=True)
class Queries:
    """A set of queries: their distinct terms, and each one's terms with the times they occur in it."""

    ids: list
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    times: list[np.ndarray]

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> Queries:
        found = []
        for _, hashes, ranges in term_hashes(pa.array(texts, pa.string())):
            found += [np.unique(hashes[a:b], return_counts=True) for a, b in zip(ranges[:-1], ranges[1:])]
        vocabulary = np.unique(np.concatenate([h for h, _ in found])) if found else np.empty(0, np.uint64)
        return cls(ids, vocabulary, [np.searchsorted(vocabulary, h) for h, _ in found], [n for _, n in found])


def _postings(texts: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (first row, all terms of each row; row, term and frequency of each row's distinct query terms)."""
    for first, hashes, ranges in term_hashes(texts):
        at = np.searchsorted(vocabulary, hashes)
        at[at == len(vocabulary)] = 0
        hit = vocabulary[at] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
        lengths = np.diff(ranges)
        pairs = np.repeat(np.arange(len(lengths)), lengths)[hit] * max(1, len(vocabulary)) + at[hit]
        pairs, frequency = np.unique(pairs, return_counts=True)
        rows, terms = np.divmod(pairs, max(1, len(vocabulary)))
        yield first, lengths, rows, terms, frequency


@dataclass(frozen=True)
class Statistics:
    """Documents with a term, terms of all documents, and documents that hold each query term."""

    documents: int
    terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * int(held) + 1)))
                         for held in self.holding], dtype=np.int64)

    def saturation(self, frequency: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What an occurrence count is worth in a document of ``length`` terms."""
        m = 25 + 75 * length * self.documents // self.terms
        return 1_000_000_000 * frequency // (1000 * frequency + 8 * m)


def _statistics(docs: DataFrame, vocabulary: np.ndarray) -> Statistics:
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, dtype=np.int64)
        for batch in batches:
            for _, lengths, _, terms, _ in _postings(batch["text"], vocabulary):
                total[:size] += np.bincount(terms, minlength=size)[:size]
                total[size:] += [np.count_nonzero(lengths), lengths.sum()]
        at = np.flatnonzero(total)
        yield pa.record_batch({"at": pa.array(at, pa.int64()), "part": pa.array(total[at])})

    total = np.zeros(size + 2, dtype=np.int64)
    for at, n in docs.select("text").mapInArrow(count, "at long, part long").groupBy("at").agg(F.sum("part")).collect():
        total[at] = n
    return Statistics(int(total[size]), int(total[size + 1]), total[:size])


class ImpactLists:
    """The impact lists of a block of documents, readable from the top and by document."""

    def __init__(self, size: int, documents: int, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        by_impact = np.lexsort((docs, -impacts, terms))
        self.docs, self.impacts = docs[by_impact], impacts[by_impact]
        self.starts = np.searchsorted(terms[by_impact], np.arange(size + 1))
        self._documents = documents
        keys = terms[by_impact] * documents + self.docs
        self._places = np.argsort(keys)
        self._keys = keys[self._places]

    def look_up(self, terms: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each document (columns) in each term's list (rows), and whether it stands there."""
        wanted = terms[:, None] * self._documents + docs[None, :]
        at = np.minimum(np.searchsorted(self._keys, wanted), len(self._keys) - 1)
        return self._places[at], self._keys[at] == wanted


def best_positions(lists: ImpactLists, terms: np.ndarray, times: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of the block and their scores, among them the ``k`` best of those that score at least ``floor``.

    ``floor`` is a score that the k-th result already has; documents below it need not be found.
    """
    starts, ends = lists.starts[terms], lists.starts[terms + 1]
    filled = ends > starts
    terms, times, starts, ends = terms[filled], times[filled], starts[filled], ends[filled]
    seen = [np.zeros(end - start + 1, dtype=bool) for start, end in zip(starts, ends)]  # the last place stays unseen
    best = np.zeros(len(terms), dtype=np.int64)  # places seen without a gap
    found, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    low, depth = 0, FIRST_DEPTH
    while len(terms):
        read = np.concatenate([lists.docs[a + low:min(a + depth, b)] for a, b in zip(starts, ends)])
        new = np.setdiff1d(read, found)
        places, there = lists.look_up(terms, new)
        found = np.concatenate([found, new])
        scores = np.concatenate([scores, times @ np.where(there, lists.impacts[places], 0)])
        bound = 0
        for i, start in enumerate(starts):
            seen[i][places[i][there[i]] - start] = True
            best[i] += np.argmin(seen[i][best[i]:])
            if start + best[i] < ends[i]:
                bound += int(times[i]) * int(lists.impacts[start + best[i] - 1])
        kth = max(floor, int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0)
        if bound < kth or not bound:
            break
        low, depth = depth, 2 * depth
    return found, scores


def _best(scores: np.ndarray, docs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((docs, -scores))[:k]
    return scores[order], docs[order]


def _answer(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The best ``k`` documents of every query within each task's documents: ``query, doc, score``."""
    stats = _statistics(docs, queries.vocabulary)
    weights, size = stats.weights(), len(queries.vocabulary)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries.terms]
        ids, parts, held = [], [], 0

        def search_block() -> None:
            nonlocal ids, parts, held
            if held:
                names, (rows, terms, impacts) = np.concatenate(ids), map(np.concatenate, zip(*parts))
                lists = ImpactLists(size, len(names), rows, terms, impacts)
                for q, (own, times) in enumerate(zip(queries.terms, queries.times)):
                    scores, best = top[q]
                    found, new = best_positions(lists, own, times, k, int(scores[-1]) if len(scores) == k else 0)
                    some = new > 0
                    top[q] = _best(np.append(scores, new[some]), np.append(best, names[found[some]]), k)
            ids, parts, held = [], [], 0

        documents = 0
        for batch in batches:
            names = np.asarray(batch["id"], dtype=np.int64)
            for first, lengths, rows, terms, frequency in _postings(batch["text"], queries.vocabulary):
                if held + len(rows) > BLOCK_POSTINGS:
                    search_block()
                    documents = 0
                ids.append(names[first:first + len(lengths)])
                parts.append((rows + documents, terms, weights[terms] * stats.saturation(frequency, lengths[rows])))
                documents, held = documents + len(lengths), held + len(rows)
        search_block()
        for q, (scores, best) in enumerate(top):
            if len(best):
                yield pa.record_batch({"query": pa.array([q] * len(best), pa.int32()), "doc": best, "score": scores})

    return docs.mapInArrow(search, "query int, doc long, score long")


def _passes(queries: DataFrame) -> Iterator[tuple[list, list]]:
    """The queries in groups of a bounded number of terms (a longer single query stands alone)."""
    ids, texts, length = [], [], 0
    for name, text in queries.toLocalIterator():
        terms = len(text or "") // 2 + 1
        if ids and length + terms > PASS_TERMS:
            yield ids, texts
            ids, texts, length = [], [], 0
        ids.append(name)
        texts.append(text)
        length += terms
    if ids:
        yield ids, texts


def search(docs: DataFrame, queries: DataFrame, k: int = 10, doc_col: str = "doc_id", query_col: str = "item_id") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: ``query_col, rank, doc_col, score``.

    Both tables have a ``text``.  Terms ignore the case of A to Z and are compared by 64-bit hashes.  Scores are
    whole numbers: rare terms weigh more, repeats in a document count less and less, and less in long documents.
    Equal scores rank by ascending ``doc_col``, a 64-bit integer.

    Null and empty texts have no terms: such documents are never found, such queries find nothing.  Exact repeats
    of a query count once; different texts under one id are ranked as one query with the terms of all of them.
    Repeated document ids are ranked as documents of their own.
    """
    spark = docs.sparkSession
    corpus = docs.select(F.col(doc_col).cast("long").alias("id"), "text")
    asked = queries.select(F.col(query_col).alias("query"), "text").where("text is not null").distinct().groupBy("query").agg(
        F.concat_ws(" ", F.sort_array(F.collect_list("text"))).alias("text")).orderBy("query")
    kind = queries.schema[query_col].dataType.simpleString()
    results = spark.createDataFrame([], f"`{query_col}` {kind}, rank int, `{doc_col}` long, score long")
    for ids, texts in _passes(asked):
        found = _answer(corpus, Queries.of(ids, texts), k)
        place = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
        ranked = found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(ids)), f"query int, name {kind}")
        results = results.union(ranked.join(F.broadcast(names), "query").select("name", "rank", "doc", "score"))
    return results
