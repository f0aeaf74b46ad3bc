"""SentencePiece encoding and decoding as the shortest path through a weighted transducer.

The model file is compiled into three parts that are composed with each text:

* the normaliser, which takes a space and the mark U+2581 for the same character and puts one in front;
* the pieces: from each position of the normalised text an arc leads over every piece that matches there;
* the byte fallback: a character that no piece covers leads over the pieces of its UTF-8 bytes.

In the tropical semiring the weight of a path is the sum of its arcs, and the best path is the shortest.  A
unigram model's arcs weigh the negated score of the piece.  A BPE model's arcs depend on the piece before:
they weigh nothing if merging the two pieces' characters by the model's ranks leaves exactly these two, and
are infinite otherwise.  Merges inside two neighbours do not depend on the text around them, so exactly one
path is finite, and it is the BPE segmentation.

No piece continues from one word into the next, so the path of a text is the paths of its words in turn.  Each
worker remembers those of recurring words, and searches all new words of a batch together, with numpy.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import small_batches
from tidemark.llm.unit_cache import UnitCache

MARK = "▁"
_UNIGRAM, _BPE = 1, 2
#: Words and pairs of pieces that a worker remembers, each.
REMEMBERED = 400_000
#: Longer words are searched one by one.
SHORT = 60
#: New words that are searched together.
TOGETHER = 20_000
#: Texts are encoded in slices of about this many bytes.
SLICE_BYTES = 2_000_000
#: Above all numbers of pieces and of characters without a piece; a power of two.
_NUMBERS = 1 << 21


class PieceTransducer:
    """A compiled model.  ``model`` is the content of a SentencePiece ``.model`` file."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        normaliser, kinds = proto.normalizer_spec, proto.SentencePiece
        self._bpe = proto.trainer_spec.model_type == _BPE
        if normaliser.precompiled_charsmap or normaliser.remove_extra_whitespaces:
            raise ValueError("only models that leave characters and white space as they are can be compiled")
        if proto.trainer_spec.model_type not in (_UNIGRAM, _BPE) or not proto.trainer_spec.byte_fallback:
            raise ValueError("only unigram and BPE models with byte fallback can be compiled")
        self._prefix = " " if normaliser.add_dummy_prefix else ""
        self._ids, self._scores, self._bytes, self._texts = {}, {}, {}, []
        for i, piece in enumerate(proto.pieces):
            text = piece.piece.replace(MARK, " ").encode()
            if piece.type == kinds.BYTE:
                value = int(piece.piece[3:5], 16)
                self._bytes[value], text = i, bytes([value])
            elif piece.type == kinds.NORMAL:
                if MARK in piece.piece.lstrip(MARK):
                    raise ValueError("models with pieces of several words can't be compiled")
                self._ids[text.decode()], self._scores[text.decode()] = i, piece.score
            elif piece.type == kinds.CONTROL:
                text = b""
            elif piece.type == kinds.UNKNOWN:
                text = " ⁇ ".encode()
            else:
                raise ValueError("models with user-defined or unused pieces can't be compiled")
            self._texts.append(text)
        self._longest = max(map(len, self._ids), default=1)
        self._reach: dict[str, int] = {}  # by first four characters: length of the longest piece, if more than three
        for piece in self._ids:
            if len(piece) > 3:
                self._reach[piece[:4]] = max(len(piece), self._reach.get(piece[:4], 4))
        self._unknown = 10 - min(self._scores.values(), default=0)
        self._apart = UnitCache(lambda pair: self._merged(pair[0] + pair[1]) == list(pair), REMEMBERED)
        self._whole = {piece for piece in self._ids if self._merged(piece) == [piece]} if self._bpe else self._ids
        self._words, self._found = UnitCache(self._encode_word, REMEMBERED), {}
        self._spelled = pa.array(self._texts, pa.binary())
        self._byte_ids = np.array([self._bytes[value] for value in range(256)], dtype=np.int64)
        self._compile_cuts()
        if self._bpe:
            self._compile_arcs()

    def _compile_cuts(self) -> None:
        """Between which two bytes a text is cut into words.

        No piece reaches over two bytes that stand together in none, so a path can be cut there.  Letters and
        digits stay together, and with the space before them: such words recur most.
        """
        letter = np.array([value > 127 or chr(value).isalnum() for value in range(256)])
        self._cuts = ~(letter[:, None] & letter)
        self._cuts[ord(" ")] = False
        for piece in self._ids:
            text = np.frombuffer(piece.encode(), np.uint8)
            self._cuts[text[:-1], text[1:]] = False

    def _compile_arcs(self) -> None:
        """The pieces as a tree of characters: ``_steps`` are its edges (node and next character), in order."""
        characters = sorted({c for piece in self._ids for c in piece})
        self._letters = np.zeros(0x110000, np.int64)  # by code point; 0: in no piece
        self._letters[[ord(c) for c in characters]] = np.arange(1, len(characters) + 1)
        nodes, steps = {c: i for i, c in enumerate(characters, 1)}, {}
        for piece in self._whole:
            for end in range(2, len(piece) + 1):
                if piece[:end] not in nodes:
                    nodes[piece[:end]] = len(nodes) + 1
                    steps[nodes[piece[:end - 1]] * _NUMBERS + nodes[piece[end - 1]]] = nodes[piece[:end]]
        self._steps = np.array([*sorted(steps), np.iinfo(np.int64).max])
        self._next = np.array([*(steps[step] for step in sorted(steps)), 0])
        self._pieces = np.full(len(nodes) + 1, -1)  # by node
        for piece in self._whole:
            self._pieces[nodes[piece]] = self._ids[piece]
        self._names = {i: piece for piece, i in self._ids.items()}
        self._pairs = np.full(1 << 21, -1)  # the latest pairs of pieces by hash, each with its answer in the last bit

    def _merged(self, text: str) -> list[str]:
        """The characters of ``text`` joined by rank: best-scored pair first, the leftmost of equals."""
        parts, score = list(text), self._scores.get
        pairs = [score(a + b, -math.inf) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) > -math.inf:
            at = pairs.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = score(parts[at - 1] + parts[at], -math.inf)
            if at < len(pairs):
                pairs[at] = score(parts[at] + parts[at + 1], -math.inf)
        return parts

    def _arcs(self, word: str, start: int, longest: int) -> Iterator[str]:
        """The pieces that match at a position, longest first; a character without one stands for itself."""
        for length in range(min(longest, self._reach.get(word[start:start + 4], 3), len(word) - start), 0, -1):
            piece = word[start:start + length]
            if piece in self._whole or (length == 1 and piece not in self._ids):
                yield piece

    def _code(self, piece: str) -> bytes:
        own = self._ids.get(piece)
        return np.array([own] if own is not None else [self._bytes[b] for b in piece.encode()], dtype=np.int32).tobytes()

    def _finite_path(self, word: str) -> list[str]:
        """The one path without an infinite arc, found depth first.

        A position from which the end can't be reached is closed for good: all finite ways to it end in the
        same piece.
        """
        path, at, limit, closed, before = [], 0, self._longest, set(), ""
        whole, reach, ids, apart, size = self._whole, self._reach, self._ids, self._apart, len(word)
        while at < size:
            for end in range(min(size, at + min(limit, reach.get(word[at:at + 4], 3))), at, -1):
                piece = word[at:end]
                if (piece in whole or (end == at + 1 and piece not in ids)) and end not in closed and (
                        not before or apart[before, piece]):
                    path.append(piece)
                    at, limit, before = end, self._longest, piece
                    break
            else:
                closed.add(at)
                limit = len(path[-1]) - 1
                at -= len(path.pop())
                before = path[-1] if path else ""
        return path

    def _lightest_path(self, word: str) -> list[str]:
        """The path with the best sum of scores; every position keeps the best way to reach it."""
        cost, last = [0.0] + [math.inf] * len(word), [""] * (len(word) + 1)
        for start in range(len(word)):
            for piece in self._arcs(word, start, self._longest):
                total = cost[start] - self._scores.get(piece, -self._unknown)
                if total < cost[start + len(piece)]:
                    cost[start + len(piece)], last[start + len(piece)] = total, piece
        path, end = [], len(word)
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def _stand_apart(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Whether each two neighbours stay as they are when their characters are merged."""
        pairs = before * _NUMBERS + pieces
        slots = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(43)).astype(np.int64)
        held = self._pairs[slots]
        apart, new = (held & 1).astype(bool), np.flatnonzero(held >> 1 != pairs)
        if len(new):
            asked, which = np.unique(pairs[new], return_inverse=True)
            names = self._names
            answers = np.array([self._apart[names.get(a) or chr(a - len(self._texts)), names.get(b) or chr(b - len(self._texts))]
                                for a, b in zip((asked // _NUMBERS).tolist(), (asked % _NUMBERS).tolist())])
            apart[new] = answers[which]
            self._pairs[slots[new]] = pairs[new] * 2 + apart[new]
        return apart

    def _finite_paths(self, words: list[str]) -> list[bytes]:
        """Ids of the one path without an infinite arc of each word.

        Exactly one finite path leads to every position of a word.  Its last piece is found for all words
        together, position by position.
        """
        points = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1) - 1
        starts = ends - sizes
        place = np.arange(len(points)) - np.repeat(starts, sizes + 1)
        letters = self._letters[points]
        letters[ends] = 0

        at = np.flatnonzero(place != np.repeat(sizes, sizes + 1))
        node = letters[at]
        single = self._pieces[node]
        arcs = [(at, at + 1, np.where(single < 0, len(self._texts) + points[at], single))]
        at, node = at[node > 0], node[node > 0]
        while len(at):
            step = node * _NUMBERS + letters[at + len(arcs)]
            edge = np.searchsorted(self._steps, step)
            there = self._steps[edge] == step
            at, node = at[there], self._next[edge[there]]
            piece = self._pieces[node]
            arcs.append((at[piece >= 0], at[piece >= 0] + len(arcs) + 1, piece[piece >= 0]))
        begin, end, piece = map(np.concatenate, zip(*arcs))

        order = np.argsort(place[end].astype(np.uint8), kind="stable")
        begin, end, piece = begin[order], end[order], piece[order]
        last, origin = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        for some in np.split(np.arange(len(end)), np.flatnonzero(np.diff(place[end])) + 1):
            fits = place[begin[some]] == 0
            fits[~fits] = self._stand_apart(last[begin[some[~fits]]], piece[some[~fits]])
            some = some[fits]
            last[end[some]], origin[end[some]] = piece[some], begin[some]

        used, at = np.zeros(len(points), bool), ends
        while len(at):
            used[at] = True
            at = origin[at]
            at = at[place[at] > 0]
        ids, before = last[used], np.concatenate([[0], np.cumsum(used)[ends]])
        bare = ids >= len(self._texts)
        if bare.any():  # characters without a piece become the pieces of their bytes
            point = ids[bare] - len(self._texts)
            widths = np.ones(len(ids), np.int64)
            widths[bare] += (point > 0x7F).astype(np.int64) + (point > 0x7FF) + (point > 0xFFFF)
            ids, bare = np.repeat(ids, widths), np.repeat(bare, widths)
            ids[bare] = self._byte_ids[np.frombuffer("".join(map(chr, point.tolist())).encode(), np.uint8)]
            before = np.concatenate([[0], np.cumsum(widths)])[before]
        joined, bounds = ids.astype(np.int32).tobytes(), (4 * before).tolist()
        return [joined[a:b] for a, b in zip(bounds, bounds[1:])]

    def _encode_word(self, word: str) -> bytes:
        return self._found.get(word) or b"".join(
            [self._code(piece) for piece in (self._finite_path(word) if self._bpe else self._lightest_path(word))])

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of different words; those of new ones are found ahead, many at a time."""
        codes = self._words.recall(words)
        new = [word for word, code in zip(words, codes) if code is None and len(word) <= SHORT]
        for at in range(0, len(new) if self._bpe else 0, TOGETHER):
            self._found.update(zip(new[at:at + TOGETHER], self._finite_paths(new[at:at + TOGETHER])))
        codes = [self._words[word] if code is None else code for word, code in zip(words, codes)]
        self._found = {}
        return codes

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Ids of the pieces of every text, as 32-bit integers."""
        prefix = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", self._prefix)
        texts = pc.binary_join_element_wise(prefix, pc.replace_substring(texts, MARK, " "), "")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int32)[:len(texts) + 1]
        text = np.frombuffer(data or b"", np.uint8)[:offsets[-1]]
        starts = np.zeros(len(text) + 1, bool)
        starts[1:-1] = self._cuts[text[:-1], text[1:]]
        starts[offsets] = True
        bounds = np.flatnonzero(starts).astype(np.int32)
        words = pa.Array.from_buffers(pa.string(), len(bounds) - 1, [None, pa.py_buffer(bounds), data]).dictionary_encode()
        codes = self._encode_words(words.dictionary.to_pylist())
        ends = np.cumsum([0, *map(len, codes)]) // 4
        found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(codes), np.int32)))
        found = found.take(words.indices)
        return pa.ListArray.from_arrays(found.offsets.take(pa.array(np.searchsorted(bounds, offsets))), found.values)

    def decode_all(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The UTF-8 bytes of the text of every sequence of ids."""
        spelled = self._spelled.take(ids.values)
        _, offsets, data = spelled.buffers()
        bounds = np.frombuffer(offsets, np.int32)[ids.offsets.to_numpy()]
        texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(bounds), data])
        return pc.if_else(pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts) if self._prefix else texts

    def encode(self, text: str) -> np.ndarray:
        """Ids of the pieces of ``text``, as 32-bit integers."""
        return self.encode_all(pa.array([text])).values.to_numpy()

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; bytes that form no character become U+FFFD."""
        one = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.array(ids, pa.int32()))
        return self.decode_all(one)[0].as_py().decode("utf-8", "replace")


#: A worker keeps the compiled model, and the words it remembers, for its next tasks.
compiled = functools.lru_cache(maxsize=1)(PieceTransducer)


def _with_pieces(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    transducer = compiled(model)
    for whole in batches:
        rows = max(1, SLICE_BYTES * whole.num_rows // max(SLICE_BYTES, whole.column(whole.num_columns - 1).nbytes))
        for batch in small_batches([whole], rows):
            texts = batch.column(batch.num_columns - 1).fill_null("").cast(pa.string())
            ids = transducer.encode_all(texts)
            same = pc.equal(transducer.decode_all(ids), texts.cast(pa.binary()))
            yield pa.record_batch([*batch.columns[:-1], ids, pc.list_value_length(ids).cast(pa.int64()), same],
                                  names=[*batch.schema.names[:-1], "piece_ids", "n_pieces", "restored"])


def encode_pieces(docs: DataFrame, model: bytes, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of each document with the piece ids of its whole text.

    Adds ``piece_ids``, ``n_pieces`` and ``restored``: whether decoding the ids gives the text back (not so
    where the text itself has the mark U+2581, which stands for white space).  A null text is empty.
    """
    picked = docs.select(*[F.col(c) for c in keep], F.col(text_col).alias("_tm_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in picked.schema.fields[:-1])
    return picked.mapInArrow(lambda it: _with_pieces(it, model),
                             f"{fields}, piece_ids array<int>, n_pieces long, restored boolean")
