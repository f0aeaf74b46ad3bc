"""Removal of passages that already stand earlier in the corpus, wherever in their lines they begin and end.

Documents are compared by winnowing: of the hashes of all runs of ``min_words / 5`` words within a stretch of
``min_words`` words, the smallest is its fingerprint.  Equal stretches have the same fingerprint, so a passage that
recurs is sure to share one, and most stretches next to each other have it in common, which leaves few.  Around each
fingerprint that stands at several positions, the match is extended both ways, stretch by stretch: every stretch with
an earlier equal is removed, and as those of a longer passage overlap, all of it goes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import mix, powers, text_slices, word_hashes
from tidemark.session import shuffle_partitions

MIN_WORDS = 50
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_BASE = np.uint64(0xDA942042E4DD58B5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


class Stretches:
    """Hashes of any stretches of a sequence of words, from running sums."""

    def __init__(self, words: np.ndarray):
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(_BASE, len(words) + 1)[:-1], dtype=np.uint64)])
        self._shifts = powers(_INVERSE, len(words) + 1)

    def hashes(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[first]) * self._shifts[first])


def _stretches(data: np.ndarray, offsets: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """All stretches of ``min_words`` words in a slice of texts.

    Returns each one's text, first word, hash, and the first word and the hash of its fingerprint; and each text's
    first word.  Words are counted over the whole slice.
    """
    words, ranges = word_hashes(data, offsets)
    counts = np.maximum(0, np.diff(ranges) - min_words + 1)
    text = np.repeat(np.arange(len(counts)), counts)
    first = ranges[text] + np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    if not len(text):
        return text, first, words[:0], first, words[:0], ranges
    run, hashes = max(1, min_words // 5), Stretches(words)
    starts = np.arange(len(words) - run + 1)
    runs = hashes.hashes(starts, starts + run)
    marked = first + np.lib.stride_tricks.sliding_window_view(runs, min_words - run + 1)[first].argmin(axis=1)
    return text, first, hashes.hashes(first, first + min_words), marked, runs[marked], ranges


def _lists(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """The distinct keys, and for each column the list of every key's values."""
    order = np.argsort(keys, kind="stable")
    distinct, starts = np.unique(keys[order], return_index=True)
    bounds = pa.array(np.append(starts, len(keys)), pa.int32())
    return distinct, [pa.ListArray.from_arrays(bounds, pa.array(column[order])) for column in columns]


def _part(docs: np.ndarray, parts: int) -> np.ndarray:
    return (mix(docs.view(np.uint64)) % np.uint64(parts)).astype(np.int32)


def _compared(runs: np.ndarray, docs: np.ndarray, places: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """The stretches in order, and whether each comes after the first of its equals without overlap."""
    order = np.lexsort((places, docs, runs))
    runs, docs, places = runs[order], docs[order], places[order]
    changes = np.append(True, runs[1:] != runs[:-1])[:len(runs)]
    first = np.maximum.accumulate(np.where(changes, np.arange(len(runs)), 0))
    return runs, docs, places, (docs != docs[first]) | (places >= places[first] + min_words)


def _dealt(runs: np.ndarray, docs: np.ndarray, places: np.ndarray, known: bool, parts: int) -> Iterator[pa.RecordBatch]:
    """Places with the hashes of their runs, by part: that of the document if known to count, else that of the hash."""
    part, columns = _lists(_part(docs, parts) if known else runs % parts, runs, docs, places)
    yield pa.record_batch([pa.array(part.astype(np.int32)), pa.array(np.full(len(part), known)), *columns],
                          names=["part", "known", "runs", "docs", "places"])


_DEALT = "part int, known boolean, runs array<long>, docs array<long>, places array<int>"


def _by_document(dealt: DataFrame, parts: int, chosen: Callable[..., tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``doc`` and ``places``: the places known to count and those that ``chosen`` picks among all of a part."""

    def pick(part: pa.Table) -> pa.Table:
        known = part.filter(part.column("known"))
        docs, places = chosen(*(part.filter(pc.invert(part.column("known"))).column(c).combine_chunks().flatten().to_numpy()
                                for c in ("runs", "docs", "places")))
        docs = np.append(docs, known.column("docs").combine_chunks().flatten().to_numpy())
        places = np.append(places, known.column("places").combine_chunks().flatten().to_numpy())
        home, columns = _lists(_part(docs, parts), docs, places)
        return pa.table([pa.array(home), *columns], names=["home", "docs", "places"])

    def gather(home: pa.Table) -> pa.Table:
        docs, places = (home.column(c).combine_chunks().flatten().to_numpy() for c in ("docs", "places"))
        docs, columns = _lists(docs, places)
        return pa.table([pa.array(docs), *columns], names=["doc", "places"])

    found = dealt.groupBy("part").applyInArrow(pick, "home int, docs array<long>, places array<int>")
    return found.groupBy("home").applyInArrow(gather, "doc long, places array<int>")


def _fingerprints(batches: Iterator[pa.RecordBatch], min_words: int, parts: int) -> Iterator[pa.RecordBatch]:
    """The fingerprints of every text, dealt into parts by their hash.

    One that stands twice in the same slice of texts is ``known`` to recur; only the first such place is also
    compared with other slices, so one that very many documents have comes to its part once for each slice.
    """
    for batch in batches:
        for row, _, data, offsets in text_slices(batch.column(1)):
            text, _, _, marked, marks, ranges = _stretches(data, offsets, min_words)
            new = np.append(True, marked[1:] != marked[:-1])[:len(marked)]  # one of several next to each other
            text, marked, marks = text[new], marked[new], marks[new].view(np.int64)
            docs, places = batch.column(0).take(pa.array(row + text)).to_numpy(), (marked - ranges[text]).astype(np.int32)
            _, first, group, times = np.unique(marks, return_index=True, return_inverse=True, return_counts=True)
            first.sort()
            yield from _dealt(marks[first], docs[first], places[first], False, parts)
            recurs = times[group] > 1
            yield from _dealt(marks[recurs], docs[recurs], places[recurs], True, parts)


def _matching(batches: Iterator[pa.RecordBatch], min_words: int, parts: int) -> Iterator[pa.RecordBatch]:
    """The stretches around fingerprints that recur, dealt into parts by their hash.

    A stretch with an earlier equal in the same slice of texts is ``known`` to be a repeat and needs no more
    comparing, so one that very many documents have comes to its part once for each slice.
    """
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            text, first, hashes, marked, _, ranges = _stretches(data, offsets, min_words)
            shared = np.zeros(ranges[-1] + 1, dtype=bool)
            places = batch.column(2).slice(row, end - row)
            shared[np.repeat(ranges[:-1], pc.fill_null(pc.list_value_length(places), 0)) + places.flatten().to_numpy()] = True
            keep = shared[marked]
            text, first, hashes = text[keep], first[keep], hashes[keep].view(np.int64)
            docs = batch.column(0).take(pa.array(row + text)).to_numpy()
            runs, docs, places, later = _compared(hashes, docs, (first - ranges[text]).astype(np.int32), min_words)
            order = np.lexsort((places, docs))  # runs of equal ids compress well
            runs, docs, places, later = runs[order], docs[order], places[order], later[order]
            for known in (False, True):
                mine = later == known
                yield from _dealt(runs[mine], docs[mine], places[mine], known, parts)


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``doc`` and ``repeats``: the first words, counted from 0, of its stretches of ``min_words`` that stand earlier.

    Earlier means a smaller id, or a smaller place in the same text without overlap.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    parts = shuffle_partitions(docs.sparkSession)

    def recurring(runs: np.ndarray, docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, group, times = np.unique(runs, return_inverse=True, return_counts=True)
        return docs[times[group] > 1], places[times[group] > 1]

    def later(runs: np.ndarray, docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, docs, places, repeats = _compared(runs, docs, places, min_words)
        return docs[repeats], places[repeats]

    marks = texts.mapInArrow(lambda it: _fingerprints(it, min_words, parts), _DEALT)
    sharing = _by_document(marks, parts, recurring).withColumnRenamed("doc", "_tm_sharing")
    # An outer join, as in drop_repeated_runs: Spark then shuffles the texts once for both.
    marked = docs.join(sharing, docs[id_col] == F.col("_tm_sharing"), "left").select(
        docs[id_col].cast("long").alias("doc"), F.when(F.col("places").isNotNull(), docs[text_col]).alias("text"), "places")
    stretches = marked.mapInArrow(lambda it: _matching(it, min_words, parts), _DEALT)
    return _by_document(stretches, parts, later).withColumnRenamed("places", "repeats")


def without_stretches(text: str, starts: np.ndarray, min_words: int) -> tuple[str, list[dict[str, int]]]:
    """``text`` without the words of the stretches, and the (first, last) lines, from 0, that lost words.

    A line that loses all its words goes, and so does a blank line inside a stretch.
    """
    lines = text.split("\n")
    spans = [[m.span() for m in _WORD.finditer(line)] for line in lines]
    change = np.zeros((2, sum(map(len, spans)) + 1), dtype=np.int64)
    np.add.at(change[0], starts, 1)
    np.add.at(change[1], starts + 1, 1)
    for row in change:
        np.subtract.at(row, starts + min_words, 1)
    gone, joined = (np.cumsum(change, axis=1) > 0).tolist()  # joined: with the word before, in one stretch
    kept, cut, at = [], [], 0
    for number, (line, places) in enumerate(zip(lines, spans)):
        lost = gone[at:at + len(places)]
        if any(lost) or (not places and joined[at]):
            if cut and cut[-1]["last"] == number - 1 and joined[at]:
                cut[-1]["last"] = number
            else:
                cut.append({"first": number, "last": number})
        if not any(lost):
            if places or not joined[at]:
                kept.append(line)
        elif not all(lost):
            rest, copied = [], 0
            for i, (start, end) in enumerate(places):
                if lost[i] and (i == 0 or not lost[i - 1]):
                    last = all(lost[i:])
                    rest.append(line[copied:places[i - 1][1] if last and i else start])
                if lost[i]:
                    copied = places[i + 1][0] if i + 1 < len(places) else end
            kept.append("".join(rest) + line[copied:])
        at += len(places)
    return "\n".join(kept), cut


def drop_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS,
                       repeats_col: str | None = None) -> DataFrame:
    """``docs`` with every repeated passage cut from the text; all rows stay.

    The first copy of a passage stays whole, so nothing is lost from the corpus.  A text of which all words are
    repeated becomes empty; a null text stays null.  Upper and lower case A-Z and white space make no
    difference; blank lines inside a passage go with it.  ``repeats_col`` names a column to add with the ranges
    of lines that lost words (null where there were none), in place of a column that has this name already.  Ids
    must be distinct 64-bit integers.
    """
    @F.pandas_udf("text string, cut array<struct<first:int,last:int>>")
    def without(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        rows = [(text, None) if starts is None else without_stretches(text, np.asarray(starts), min_words)
                for text, starts in zip(texts, repeats)]
        return pd.DataFrame({"text": pd.Series([r[0] for r in rows], dtype=object), "cut": pd.Series([r[1] for r in rows], dtype=object)})

    # The texts are shuffled once, for both uses, as long as both read the same two columns.
    texts = docs.select(id_col, text_col)
    found = repeated_runs(texts, id_col, text_col, min_words).select(F.col("doc").alias("_tm_doc"), F.col("repeats").alias("_tm_repeats"))
    joined = texts.join(found, texts[id_col] == F.col("_tm_doc"), "left").select(
        texts[id_col].alias("_tm_id"), texts[text_col].alias("_tm_text"), "_tm_repeats")
    kept = [c for c in docs.columns if c != repeats_col]
    others = docs.select([c for c in kept if c != text_col])
    # The other columns are joined before the texts are cut: after Python code Spark would shuffle the texts again.
    joined = joined.join(others, F.col("_tm_id") == others[id_col], "left").withColumn("_tm_left", without("_tm_text", "_tm_repeats"))
    return joined.select(*[F.col("_tm_left.text").alias(c) if c == text_col else F.col(f"`{c}`") for c in kept],
                         *([F.col("_tm_left.cut").alias(repeats_col)] if repeats_col else []))
