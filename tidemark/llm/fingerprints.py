"""Document fingerprints: scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range, so its size follows the text and
two sketches can be merged, or compared for containment, however different in length the texts are.  The fraction
is the same for every text; it is large enough that a text of twenty words has a few hashes in its sketch.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import distinct, shingle_hashes, small_batches, text_slices, word_hashes
from tidemark.llm.ordering import BLOCK, in_id_order, with_id_blocks

#: One shingle hash in so many is kept, whatever the length of the text.
KEPT_FRACTION = 4
_CEILING = np.uint64(2**64 // KEPT_FRACTION)


def trim(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a bag of shingle hashes."""
    return distinct(hashes[hashes < _CEILING])


def sketches(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """The sketch of each text; a null text counts as empty."""
    out = []
    for _, _, data, offsets in text_slices(texts):
        hashes, ranges = shingle_hashes(*word_hashes(data, offsets), width)
        out.extend(trim(hashes[a:b]) for a, b in zip(ranges[:-1], ranges[1:]))
    return out


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    both = np.sort(np.concatenate([a, b]))
    return int((both[1:] == both[:-1]).sum())


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard index of two texts' shingle sets; 0 if neither sketch holds a hash, as they say nothing then."""
    shared = _shared(a, b)
    return shared / max(1, len(a) + len(b) - shared)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second has; 0 if the first sketch is empty."""
    return _shared(a, b) / max(1, len(a))


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two texts' shingles together."""
    return distinct(np.concatenate([a, b]))


def pack(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u8").tobytes()).decode()


def unpack(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), dtype="<u8")


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          width: int = 5) -> DataFrame:
    """``id_col`` and ``fingerprint``, the packed sketch of each whole text (null or blank: an empty one)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([pack(s) for s in sketches(batch.column(1), width)],
                                                             pa.string())], names=[id_col, "fingerprint"])
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, f"`{id_col}` long, fingerprint string")


_CHANGE_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double, kept_of_edited double")


def _edit_and_compare(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    held: list = []  # the last row so far, waiting for the one after it
    for batch in small_batches(batches):
        texts = batch.column("body").fill_null("")
        rows = held + list(zip(batch.column("doc").to_pylist(), texts.to_pylist(),
                               batch.column("guest").to_pylist(), sketches(texts, width)))
        pairs = [(row, after) for row, after in zip(rows, rows[1:]) if not row[2]]
        edited = [text[:len(text) - len(text) // 4] + after[:len(text) // 4] for (_, text, _, _), (_, after, _, _) in pairs]
        out = []
        for (row, after), text, sketch in zip(pairs, edited, sketches(pa.array(edited, pa.large_string()), width)):
            # Equal texts are alike even if they are too short for a hash in their sketch.
            near_edited, near_next, kept = (
                1.0 if row[1] == other else measure(row[3], own)
                for measure, other, own in ((likeness, text, sketch), (likeness, after[1], after[3]), (containment, text, sketch)))
            out.append((row[0], len(row[1]), hashlib.sha256(text.encode()).hexdigest(), pack(row[3]), pack(sketch),
                        near_edited, near_next, kept))
        held = rows[-1:]
        if out:
            yield pa.record_batch([pa.array(column) for column in zip(*out)], names=[
                "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited",
                "near_next", "kept_of_edited"])


def edited_fingerprints(docs: DataFrame, width: int = 5) -> DataFrame:
    """How fingerprints respond to an edit: each text against itself with its last quarter replaced.

    The replacement is the beginning of the next document in id order, as many code points as were cut or all
    it has; the last document takes it from the first.  A null text is empty.  Each block of documents is
    worked through in id order, with the first document of the following block as a guest at its end, so the
    texts are shuffled once and no task holds more than a batch.
    """
    texts = docs.select(F.col("doc_id").alias("doc"), F.col("text").alias("body"))
    blocked, n = with_id_blocks(texts, "doc")
    # One row per block.
    starts = sorted(tuple(row) for row in blocked.groupBy(BLOCK).agg(F.min("doc")).collect())
    if not starts:
        return docs.sparkSession.createDataFrame([], _CHANGE_SCHEMA)
    hosts = {first: starts[i - 1][0] for i, (_, first) in enumerate(starts)}
    host = F.create_map(*[F.lit(x) for pair in hosts.items() for x in pair])[F.col("doc")]
    places = F.array_compact(F.array(
        F.struct(F.col(BLOCK), F.lit(False).alias("guest")),
        F.when(host.isNotNull(), F.struct(host.alias(BLOCK), F.lit(True).alias("guest")))))
    placed = blocked.withColumn("place", F.explode(places)).select("doc", "body", "place.*")
    return in_id_order(placed, n, "guest", "doc").mapInArrow(lambda it: _edit_and_compare(it, width), _CHANGE_SCHEMA)
