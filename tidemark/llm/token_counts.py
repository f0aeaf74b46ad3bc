"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections one by one gives other tokens than the whole text has.  Here the text is encoded once; a
byte-level vocabulary's tokens lie end to end over the text, so their lengths give each token's character
span, and the spans are matched with the sections by position.  A token that crosses a boundary belongs to
the section that holds its first character (or, by choice, its last one).
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import small_batches
from tidemark.llm.unit_cache import UnitCache

#: The pattern by which the vocabulary's texts are split before pairs are joined.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevelEncoder:
    """Token ids and token lengths of whole texts.  ``ranks``: content of a ``.tiktoken`` rank file."""

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.lengths = np.zeros(max(table.values()) + 1, dtype=np.int64)
        self.lengths[list(table.values())] = [len(token) for token in table]
        self._words = UnitCache(lambda word: self._ids(b" " + word))

    def _ids(self, text: bytes) -> bytes:
        return np.array(self._encoding.encode_ordinary(text.decode()), dtype=np.uint32).tobytes()

    def encode(self, text: bytes) -> np.ndarray:
        """Ids of the text.  A single space always opens a new unit with the word after it, so such units are remembered."""
        if b"  " in text:
            return np.frombuffer(self._ids(text), dtype=np.uint32)
        first, *words = text.split(b" ")
        return np.frombuffer(self._ids(first) + b"".join([self._words[word] for word in words]), dtype=np.uint32)


#: A worker keeps the encoder, and the words it remembers, for its next tasks.
encoder_for = functools.lru_cache(maxsize=1)(ByteLevelEncoder)


def count_in_sections(text: bytes, lengths: np.ndarray, sections: list[tuple[int, int]] | None,
                      by_last: bool) -> tuple[list[tuple[int, int, int]], int]:
    """(start, end, tokens) of each section, in characters, and the number of tokens in none.

    ``lengths``: bytes of each token; ``sections`` None: the lines of the text, each with its line feed.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    ends = np.cumsum(lengths)
    at = ends - 1 if by_last else ends - lengths
    lines = np.concatenate([[0], np.flatnonzero(data[:-1] == 10) + 1]) if len(data) else np.empty(0, np.int64)
    size = len(data)
    if not text.isascii():
        character = np.cumsum((data & 0xC0) != 0x80) - 1  # of each byte
        at, lines, size = character[at], character[lines], int(character[-1]) + 1
    if sections is None:
        starts, stops = lines, np.append(lines[1:], size) if len(lines) else lines
    else:
        starts, stops = np.array(sections, dtype=np.int64).reshape(-1, 2).T
    if not len(starts):
        return [], len(at)
    which = np.searchsorted(starts, at, side="right") - 1
    inside = (which >= 0) & (at < stops[which])
    counts = np.bincount(which[inside], minlength=len(starts))
    return list(zip(starts.tolist(), stops.tolist(), counts.tolist())), int((~inside).sum())


def _count(batches: Iterator[pa.RecordBatch], ranks: bytes, by_last: bool) -> Iterator[pa.RecordBatch]:
    encoder = encoder_for(ranks)
    part = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("tokens", pa.int64())])
    for batch in small_batches(batches):
        totals, counts, others = [], [], []
        for text, sections in zip(batch.column(1).cast(pa.binary()).fill_null(b"").to_pylist(), batch.column(2).to_pylist()):
            spans = None if sections is None else sorted((s["start"], s["end"]) for s in sections)
            lengths = encoder.lengths[encoder.encode(text)]
            inside, outside = count_in_sections(text, lengths, spans, by_last)
            totals.append(len(lengths))
            counts.append([{"start": a, "end": b, "tokens": n} for a, b, n in inside])
            others.append(outside)
        yield pa.record_batch([batch.column(0), pa.array(totals, pa.int64()), pa.array(counts, pa.list_(part)),
                               pa.array(others, pa.int64())], names=["doc_id", "n_tokens", "sections", "other_tokens"])


def count_section_tokens(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
                         sections_col: str | None = None, by_last: bool = False) -> DataFrame:
    """Tokens of every document and of each of its sections.

    ``sections_col`` holds an array of structs with ``start`` and ``end`` in characters (end exclusive), not
    overlapping and without nulls inside; without the column, or where it is null, the sections are the lines.
    Returns ``doc_id``, ``n_tokens``, ``sections`` (start, end, tokens) and ``other_tokens`` (in no section).
    A null or empty text has no tokens; given sections stay, with none.
    """
    none = F.lit(None).cast("array<struct<start:bigint,end:bigint>>")
    picked = docs.select(F.col(id_col).cast("long"), F.col(text_col), F.transform(
        F.col(sections_col), lambda s: F.struct(s["start"].cast("long").alias("start"), s["end"].cast("long").alias(
            "end"))) if sections_col else none)
    renamed = picked.toDF("doc", "body", "sections")
    return renamed.mapInArrow(
        lambda it: _count(it, ranks, by_last),
        "doc_id long, n_tokens long, sections array<struct<start:bigint,end:bigint,tokens:bigint>>, other_tokens long")
