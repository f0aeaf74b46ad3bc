"""Token-id files: documents encoded once and stored as Simple-8b words in document order.

The files are Parquet, one row per document in ascending id order, written by as many tasks as there are
ranges of ids (``part``, counted in the same order):

* ``doc_id``, ``part``, ``start_in_part`` (ids of the part before this document), ``n_tokens``;
* ``words``: 64-bit Simple-8b words, little-endian;
* ``chunks``: place of every ``CHUNK``-th id's word in ``words``, and their number at the end.  Chunks decode
  independently, so a reader can start in the middle of a long document.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import simple8b
from tidemark.llm.hashing import small_batches
from tidemark.llm.ordering import BLOCK, in_id_order, with_id_blocks
from tidemark.llm.unit_cache import UnitCache

CHUNK = 4096
_FILE_SCHEMA = "doc_id long, part int, start_in_part long, n_tokens long, words binary, chunks array<int>"
#: A unit with one word of letters only.
_WORD = re.compile(" ?[a-zß-öø-ÿ]+")
#: Texts are encoded in slices of about this many bytes.
SLICE_BYTES = 4_000_000
#: A to Z as lower case, and all white space as spaces.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")
#: Byte-level vocabularies write bytes that are no visible Latin-1 character as those from U+0100 on, in order.
_ALPHABET = np.arange(256, dtype="<u2")
_ALPHABET[[*range(32), *range(127, 161), 173]] = [*range(256, 288), *range(289, 324)]


def _unit_starts() -> np.ndarray:
    """Between which two bytes a text is cut into units: before white space, and where words and punctuation meet.

    An apostrophe stays with what follows, since both may be one token.
    """
    word = np.array([value < 128 and chr(value).isalnum() for value in range(256)])
    mark = np.array([value < 128 and not chr(value).isalnum() for value in range(256)])
    cuts = word[:, None] & mark | mark[:, None] & word
    cuts[[ord("'"), ord(" ")]] = False
    cuts[:, ord(" ")] = True
    return cuts


_CUTS = _unit_starts()


class LowerCaseEncoder:
    """Encodes texts with a byte-level vocabulary that lower-cases and drops white space.

    Such a vocabulary never joins across white space or from a word to punctuation, so a text's ids are those of
    its units in turn.  Each different unit of a slice of texts is looked up once.  The tokenizer is asked only for
    those that the worker does not remember, and for all new plain words together.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the other cores have tasks of their own
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._special = [token.content.encode().translate(_PLAIN)
                         for token in self._tokenizer.get_added_tokens_decoder().values()]
        model = self._tokenizer.model
        self._words = Tokenizer(model)
        self._words.pre_tokenizer = pre_tokenizers.Split(" ", "removed")
        vocabulary = self._words.get_vocab()
        self._lengths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)  # of each token, in bytes of text
        self._lengths[list(vocabulary.values())] = [len(token.removesuffix(model.end_of_word_suffix or ""))
                                                    for token in vocabulary]
        self._found: dict[bytes, bytes] = {}
        self._known = UnitCache(lambda unit: self._found[unit], 500_000)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of words of letters only.  Their tokens lie end to end, so the lengths tell where each word ends."""
        text = _ALPHABET[np.frombuffer(b" ".join(words), np.uint8)].tobytes().decode("utf-16-le")
        ids = np.array(self._words.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = np.searchsorted(np.cumsum(self._lengths[ids]), np.cumsum([len(word) for word in words])) + 1
        return _cut(ids.tobytes(), 4 * np.concatenate([[0], ends]))

    def _encode_units(self, units: list[bytes]) -> list[bytes]:
        """Ids of different units; those of new ones are found ahead, all plain words together."""
        codes, words, others = self._known.recall(units), [], []
        for unit, code in zip(units, codes):
            if code is None:
                (words if _WORD.fullmatch(unit.decode()) else others).append(unit)
        if words:
            self._found.update(zip(words, self._encode_words([word.lstrip(b" ") for word in words])))
        encoded = self._tokenizer.encode_batch_fast([unit.decode() for unit in others], add_special_tokens=False)
        self._found.update((unit, array("I", found.ids).tobytes()) for unit, found in zip(others, encoded))
        codes = [self._known[unit] if code is None else code for unit, code in zip(units, codes)]
        self._found = {}
        return codes

    def _units(self, texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The texts one after another, and where units and texts start in them (with the end)."""
        given = b"".join(texts)
        offsets = np.cumsum([0, *map(len, texts)])
        plain, original = given.translate(_PLAIN), np.frombuffer(given, np.uint8)
        data = np.frombuffer(bytearray(plain), np.uint8)
        starts = np.zeros(len(data) + 1, dtype=bool)
        starts[1:-1] = _CUTS[data[:-1], data[1:]]
        # A capital keeps its case where a combining mark may follow (U+0300 on): J with a caron is two characters
        # and stays two as a small letter, but a small j with a caron would become one.
        before_mark = np.flatnonzero(original[1:] >= 0xCC)
        data[before_mark] = original[before_mark]
        if any(token in plain for token in self._special):
            # Special tokens are told by their case and found before all else, so texts that may have one stay whole.
            for text, a, b in zip(texts, offsets.tolist(), offsets[1:].tolist()):
                if any(token in text.translate(_PLAIN) for token in self._special):
                    data[a:b], starts[a:b] = original[a:b], False
        starts[offsets] = True
        return data.tobytes(), np.flatnonzero(starts), offsets

    def encode_all(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """32-bit ids of all texts one after another, and where each text starts among them (with the end)."""
        data, starts, offsets = self._units(texts)
        units = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1,
                                      [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
        _, bounds, different = units.dictionary.buffers()
        codes = self._encode_units(_cut(different.to_pybytes() if different else b"",
                                        np.frombuffer(bounds, np.int64)[:len(units.dictionary) + 1]))
        ends = np.cumsum([0, *map(len, codes)]) // 4
        found = pa.LargeListArray.from_arrays(ends, np.frombuffer(b"".join(codes), "<u4")).take(units.indices)
        return found.values.to_numpy(), found.offsets.to_numpy()[np.searchsorted(starts, offsets)]

    def __call__(self, text: bytes) -> bytes:
        """32-bit ids of one text, as bytes."""
        return self.encode_all([text])[0].tobytes()


def _cut(data: bytes, bounds: np.ndarray) -> list[bytes]:
    """The parts of ``data`` between each two bounds."""
    at = bounds.tolist()
    return [data[a:b] for a, b in zip(at, at[1:])]


#: A worker keeps the encoder, and the units it remembers, for its next tasks.
lower_case_word_encoder = functools.lru_cache(maxsize=1)(LowerCaseEncoder)


def _encode(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, written = lower_case_word_encoder(tokenizer_json), 0
    for whole in batches:
        rows = max(1, SLICE_BYTES * whole.num_rows // max(SLICE_BYTES, whole.column("body").nbytes))
        for batch in small_batches([whole], rows):
            ids, bounds = encoder.encode_all(batch.column("body").cast(pa.binary()).fill_null(b"").to_pylist())
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            cuts = np.unique(np.concatenate([bounds, *[np.arange(a, b, CHUNK) for a, b in zip(bounds, bounds[1:])
                                                       if b - a > CHUNK]]))
            words, places = simple8b.encode(ids, cuts)
            firsts = np.searchsorted(cuts, bounds)
            chunks = [places[a:b + 1] - places[a] for a, b in zip(firsts, firsts[1:])]
            yield pa.record_batch([
                batch.column("doc"), batch.column(BLOCK), pa.array(written + bounds[:-1]), pa.array(np.diff(bounds)),
                pa.array(_cut(words.astype("<u8").tobytes(), 8 * places[firsts]), pa.binary()),
                pa.array(chunks, pa.list_(pa.int32()))],
                names=["doc_id", "part", "start_in_part", "n_tokens", "words", "chunks"])
            written += int(bounds[-1])


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode every whole text (null: empty), append ``end_id`` and write the files to the new folder ``path``."""
    blocked, n = with_id_blocks(docs.select(F.col("doc_id").cast("long").alias("doc"),
                                            F.col("text").alias("body")), "doc")
    in_id_order(blocked, n, "doc").mapInArrow(lambda it: _encode(it, tokenizer_json, end_id),
                                              _FILE_SCHEMA).write.parquet(path)


def decode_documents(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the batch's documents one after another, and where each document starts (with the end)."""
    words, tokens = batch.column("words").to_pylist(), batch.column("n_tokens").to_pylist()
    cuts, sizes, before = [], [], 0
    for packed, chunks, n in zip(words, batch.column("chunks").to_pylist(), tokens):
        cuts += [before + at for at in chunks[:-1]]
        sizes += [CHUNK] * (len(chunks) - 2) + [n - CHUNK * (len(chunks) - 2)]
        before += len(packed) // 8
    ids = simple8b.decode(np.frombuffer(b"".join(words), dtype="<u8"), np.array([*cuts, before]), np.array(sizes))
    return ids.astype("<u4"), np.concatenate([[0], np.cumsum(tokens)])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        ids, bounds = decode_documents(batch)
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
        yield pa.record_batch([*batch.columns[:3], lists], names=["doc_id", "start", "n_tokens", "ids"])


def _with_starts(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.parquet(path)
    # One row per part, so the running total over parts is small whatever the corpus.
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return files.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "words", "chunks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of each document."""
    return _with_starts(spark, path).mapInArrow(_read, "doc_id long, start long, n_tokens long, ids array<int>")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        ids, bounds = decode_documents(batch)
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])]
        yield pa.record_batch([*batch.columns[:2], pa.array(np.diff(bounds)), pa.array(sums, pa.int64())],
                              names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Place, length and CRC-32 (of 32-bit little-endian ids) of every document, decoded from the files."""
    return _with_starts(spark, path).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
