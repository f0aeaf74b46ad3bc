"""Language identification by nearest centroid.

A text becomes a vector of hashed letter trigrams (lower case, everything but letters as one gap), weighted
by TF-IDF and scaled to length 1.  Each language has several centroids, found by spherical k-means, and a
text gets the language of the centroid with the largest cosine.  A text that is farther from every centroid
than the training texts of its length are is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.hashing import mix, text_slices
from tidemark.session import shuffle_partitions

FEATURES = 4096
#: Training reads at most this many texts of each language, those with the smallest hash of their id.
SAMPLE_PER_LANGUAGE = 1500
CENTROIDS = 4
UNKNOWN = "und"
#: A text is rejected below this share of the cosine that nearly all training texts of its length reach.
REJECTED_BELOW = 0.35

_LETTER = np.zeros(256, dtype=np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)
_SLOT = (mix(np.arange(2**16, dtype=np.uint64)) & np.uint64(0xFFFFFF)).astype(np.uint32)


def trigram_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, matrix of trigram counts) of consecutive slices of rows."""
    for row, end, data, offsets in text_slices(texts, rows=500):
        letters = _LETTER[data]
        before, after = np.roll(letters, 1), np.roll(letters, -1)
        filled = np.diff(offsets) > 0
        before[offsets[:-1][filled]] = after[offsets[1:][filled] - 1] = 0  # nothing of the neighbouring rows
        slots = (_SLOT[(before << np.uint32(8)) | letters] + after * np.uint32(40503)) % np.uint32(FEATURES)
        counts = np.zeros((end - row, FEATURES), dtype=np.float32)
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            own = slots[a:b][letters[a:b] > 0]
            counts[i] = np.bincount(own, minlength=FEATURES)
        yield row, counts


def _scaled(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    return vectors / np.where(norms > 0, norms, 1)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids as rows of length 1, the language of each, IDF weights, and the least cosine by text length."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the best centroid, its cosine, and whether the text is too far from all."""
        if not self.languages:
            nothing = np.zeros(len(counts))
            return nothing.astype(int), nothing, nothing == 0
        cosines = _scaled(np.sqrt(counts) * self.idf) @ self.centroids.T
        best = cosines.argmax(axis=1)
        score = np.clip(cosines[np.arange(len(best)), best], 0, 1)
        return best, score, score < self.least[_length_class(counts)]


def _length_class(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(1 + counts.sum(axis=1)).astype(int), 15)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means; each start is the vector worst covered by those before it."""
    centres = _scaled(vectors.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        own = (vectors @ centres.T).argmax(axis=1)
        centres = _scaled(np.vstack([vectors[own == c].mean(axis=0) if (own == c).any() else centres[c]
                                     for c in range(len(centres))]))
    return centres


def _count_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [row.astype("<f4").tobytes() for _, counts in trigram_counts(batch.column(1)) for row in counts]
        yield pa.record_batch([batch.column(0), pa.array(packed, pa.binary())], names=["lang", "counts"])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.vstack([np.frombuffer(x, dtype="<f4") for x in column.to_pylist()])


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, centroids: int = CENTROIDS) -> LanguageModel:
    """Fit the model on ``doc_id``, ``text`` and ``lang``.  Rows without language or without a letter do not count.

    Reads a bounded sample (``per_language`` texts of each language); languages are fitted in parallel, and only
    their centroids and document frequencies reach the driver.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    chosen = usable.select("doc_id", "lang", F.xxhash64("doc_id").alias("order"))
    # First within shares of each language, so that no task gets all documents of a frequent one.
    shares = F.pmod(F.xxhash64("order"), F.lit(shuffle_partitions(labelled.sparkSession)))
    for group in (["lang", shares], ["lang"]):
        first = F.row_number().over(Window.partitionBy(*group).orderBy("order", "doc_id"))
        chosen = chosen.withColumn("at", first).where(F.col("at") <= per_language).drop("at")
    chosen = chosen.select("doc_id")
    # At most ``per_language`` ids for each language.
    sample = usable.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text").mapInArrow(
        _count_sample, "lang string, counts binary").checkpoint()

    def frequencies(group: pa.Table) -> pa.Table:
        seen = (_matrix(group.column("counts")) > 0).sum(axis=0)
        return pa.table({"texts": [group.num_rows], "seen": pa.array([seen.tolist()], pa.list_(pa.int64()))})

    found = sample.groupBy("lang").applyInArrow(frequencies, "texts long, seen array<long>").collect()
    if not found:
        return LanguageModel([], np.zeros((0, FEATURES)), np.ones(FEATURES), np.zeros(16))
    texts = sum(row["texts"] for row in found)
    idf = np.log((1 + texts) / (1 + np.sum([row["seen"] for row in found], axis=0))).astype(np.float32) + 1

    def fit(group: pa.Table) -> pa.Table:
        counts = _matrix(group.column("counts"))
        vectors = _scaled(np.sqrt(counts) * idf)
        centres = _cluster(vectors, centroids)
        cosines, classes = (vectors @ centres.T).max(axis=1), _length_class(counts)
        least = [float(np.quantile(cosines[classes == c], 0.01)) if (classes == c).any() else 1.0 for c in range(16)]
        return pa.table({"lang": group.column("lang")[:1], "centres": pa.array([centres.astype("<f4").tobytes()], pa.binary()),
                         "least": pa.array([least], pa.list_(pa.float64()))})

    fitted = sorted(sample.groupBy("lang").applyInArrow(fit, "lang string, centres binary, least array<double>").collect())
    parts = [np.frombuffer(row["centres"], dtype="<f4").reshape(-1, FEATURES) for row in fitted]
    # Longer texts lie nearer to their centroid, so a length's bound also holds for all longer ones' shorter kin.
    least = np.minimum.accumulate(np.min([row["least"] for row in fitted], axis=0)[::-1])[::-1]
    return LanguageModel([row["lang"] for row, part in zip(fitted, parts) for _ in part], np.vstack(parts), idf,
                         REJECTED_BELOW * least)


def _judged(model: LanguageModel, texts: pa.Array, letters: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, score and whether it is rejected for every text of a batch."""
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    has_letter = letters.to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
    found = np.full(len(has_letter), UNKNOWN, dtype=object)
    scores, far = np.zeros(len(found)), ~has_letter
    for row, counts in trigram_counts(texts):
        here = slice(row, row + len(counts))
        best, score, rejected = model.nearest(counts)
        found[here] = names[np.where(has_letter[here], best, len(names) - 1)]
        scores[here] = np.where(has_letter[here], score, 0.0)
        far[here] |= rejected
    return found, scores, far


_HAS_LETTER = r"coalesce(text rlike '\\p{L}', false)"


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine to the nearest centroid) and ``rejected`` for every whole text.

    A null text, and one without a letter, is ``und`` with score 0 and rejected.  So is every text if the model
    was trained on nothing.  Repeated rows are judged one by one; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # languages x centroids x features: a few hundred kB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores, far = _judged(shared.value, batch.column(1), batch.column(2))
            yield pa.record_batch([batch.column(0), pa.array(found, pa.string()), pa.array(scores), pa.array(far)],
                                  names=["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.expr(_HAS_LETTER)).mapInArrow(
        run, "doc_id long, lang_pred string, score double, rejected boolean")


def without_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text :func:`identify` does not reject; nothing is shuffled."""
    shared, text = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = _judged(shared.value, batch.column(text), batch.column(batch.num_columns - 1))[2]
            kept = batch.filter(pa.array(~far))
            yield pa.record_batch(kept.columns[:-1], names=kept.schema.names[:-1])

    return docs.select("*", F.expr(_HAS_LETTER).alias("_tm_letters")).mapInArrow(run, docs.schema)
