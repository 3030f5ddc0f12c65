"""SentencePiece encoding and decoding with a unigram model.

Pieces lie in a double-array trie.  The best segmentation of a text is the path with the
highest sum of log scores, found by Viterbi over all pieces that match at each position.
Characters without a piece fall back to their UTF-8 bytes, so decoding gives back the
text exactly, spaces and line breaks included.
"""

from __future__ import annotations

import bisect
import math
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

MARK = "▁"
CACHED_UNITS = 150_000
CACHED_LENGTH = 48
_NORMAL, _BYTE, _USER, _RANKED = 1, 6, 4, 2


class DoubleArray:
    """A trie of byte strings in two arrays: the child of state s by byte c is
    t = base[s] + c + 1 if check[t] == s."""

    def __init__(self, keys: dict[bytes, int]) -> None:
        self.base, self.check, self.value = ([x] * 1024 for x in (0, -1, -1))
        self.check[0] = -2
        words, free, open_from = sorted(keys), 257, 257  # first free state; where states with several children are tried
        stack = [(0, 0, len(words), 0)]
        while stack:
            state, low, high, depth = stack.pop()
            if len(words[low]) == depth:
                self.value[state] = keys[words[low]]
                low += 1
            groups = []
            while low < high:
                c, start = words[low][depth], low
                while low < high and words[low][depth] == c:
                    low += 1
                groups.append((c, start, low))
            if not groups:
                continue
            while self.check[free] != -1:
                free += 1
                self._grow(free + 512)
            first = base = max(0, (free if len(groups) == 1 else open_from) - groups[0][0] - 1)
            self._grow(base + 512)
            while any(self.check[base + c + 1] != -1 for c, _, _ in groups):
                base += 1
                self._grow(base + 512)
            if len(groups) > 1 and base - first > 64:
                open_from = base
            self.base[state] = base
            for c, start, end in groups:
                self.check[base + c + 1] = state
                stack.append((base + c + 1, start, end, depth + 1))

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            for column, empty in ((self.base, 0), (self.check, -1), (self.value, -1)):
                column.extend([empty] * len(column))


class UnigramModel:
    """Pieces with log scores, read from a SentencePiece model file.

    A file of merge ranks instead of log probabilities gets them by Zipf's law from
    the order of its pieces.  The file must have all 256 byte pieces.
    """

    def __init__(self, path: str) -> None:
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        ranked = model.trainer_spec.model_type == _RANKED
        keys, self.scores, self.text = {}, [0.0] * len(model.pieces), [b""] * len(model.pieces)
        bytes_at = {}
        for i, piece in enumerate(model.pieces):
            if piece.type in (_NORMAL, _USER):
                self.text[i] = piece.piece.replace(MARK, " ").encode()
                keys[self.text[i]] = i
                self.scores[i] = -math.log(len(keys)) if ranked else piece.score
            elif piece.type == _BYTE:
                bytes_at[int(piece.piece[3:-1], 16)] = i
                self.text[i] = bytes([int(piece.piece[3:-1], 16)])
        if len(bytes_at) < 256:
            raise ValueError(f"{path} lacks byte pieces")
        if ranked:
            norm = math.log(sum(1 / k for k in range(1, len(keys) + 1)))
            self.scores = [s - norm for s in self.scores]
        self.bytes = [bytes_at[b] for b in range(256)]
        self.unknown = min(self.scores[i] for i in keys.values()) - 10
        self.trie = DoubleArray(keys)
        self.base, self.check, self.value = (np.array(x) for x in (self.trie.base, self.trie.check, self.trie.value))
        self.score = np.array(self.scores)
        # No piece crosses from a word into a space or over a line break, so texts can be cut there.
        apart = not any(re.search(rb"[^ ] |.\n|\n.", k) for k in keys)
        self.units = re.compile(rb"\n| +[^ \n]*|[^ \n]+" if apart else rb"(?s).+")
        self.known: dict[bytes, bytes] = {}

    def segment(self, data: bytes) -> list[int]:
        """Ids of the best path over `data`, by Viterbi."""
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.scores
        n = len(data)
        best, back, pieces = [-math.inf] * (n + 1), [0] * (n + 1), [-1] * (n + 1)
        best[0], start = 0.0, 0
        while start < n:
            lead = data[start]
            after = min(n, start + (1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4))
            so_far, single, state, end = best[start], False, 0, start
            while end < n:  # down the trie, as far as the text leads
                below = base[state] + data[end] + 1
                if check[below] != state:
                    break
                state = below
                end += 1
                piece = value[state]
                if piece >= 0:
                    single = single or end == after
                    if so_far + scores[piece] > best[end]:
                        best[end], back[end], pieces[end] = so_far + scores[piece], start, piece
            if not single and so_far + self.unknown > best[after]:
                best[after], back[after], pieces[after] = so_far + self.unknown, start, -1
            start = after
        out, at = [], n
        while at:
            start = back[at]
            out += [pieces[at]] if pieces[at] >= 0 else [self.bytes[b] for b in reversed(data[start:at])]
            at = start
        return out[::-1]

    def segment_many(self, units: list[bytes]) -> list[bytes]:
        """What `segment` finds for each of many short units, as int32 bytes.  All units
        take each step of Viterbi's algorithm together, in NumPy arrays."""
        sizes = np.array([len(u) for u in units])
        width = int(sizes.max())
        data = np.frombuffer(b"".join(u.ljust(width, b"\0") for u in units), np.uint8).reshape(-1, width).astype(np.int64)
        data[np.arange(width) >= sizes[:, None]] = -1
        step = np.select([data < 0xC0, data < 0xE0, data < 0xF0], [1, 2, 3], 4)
        best = np.full((len(units), width + 1), -np.inf)
        best[:, 0] = 0
        back, pieces = np.zeros(best.shape, np.int64), np.full(best.shape, -1)
        for start in range(width):
            rows = lead = np.flatnonzero((data[:, start] >= 0) & ((data[:, start] & 0xC0) != 0x80))
            single, state = np.zeros(len(units), bool), np.zeros(len(rows), np.int64)
            for end in range(start, width):
                below = self.base[state] + data[rows, end] + 1
                on = self.check[below] == state
                rows, state = rows[on], below[on]
                if not len(rows):
                    break
                piece = self.value[state]
                hit = piece >= 0
                self._improve(best, back, pieces, rows[hit], start, end + 1, piece[hit], self.score[piece[hit]])
                single[rows[hit]] |= end + 1 == start + step[rows[hit], start]
            alone = lead[~single[lead]]
            after = np.minimum(start + step[alone, start], sizes[alone])
            self._improve(best, back, pieces, alone, start, after, -1, self.unknown)
        out = []
        for unit, size, starts, found in zip(units, sizes.tolist(), back.tolist(), pieces.tolist(), strict=True):
            ids, at = [], size
            while at:
                start = starts[at]
                ids += [found[at]] if found[at] >= 0 else [self.bytes[b] for b in reversed(unit[start:at])]
                at = start
            out.append(array("i", ids[::-1]).tobytes())
        return out

    @staticmethod
    def _improve(best, back, pieces, rows, start, ends, piece, score) -> None:
        """Take the step from `start` to `ends` in those rows where it is better than the best so far."""
        total = best[rows, start] + score
        better = total > best[rows, ends]
        rows, ends = rows[better], ends if np.isscalar(ends) else ends[better]
        best[rows, ends], back[rows, ends] = total[better], start
        pieces[rows, ends] = piece if np.isscalar(piece) else piece[better]

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Piece ids of each text; an empty text has none, a null text gives null."""
        cut = [self.units.findall(b" " + t.encode()) if t else [] for t in texts]
        if len(self.known) > CACHED_UNITS:
            self.known.clear()
        known = self.known
        new = sorted({u for units in cut for u in units if u not in known}, key=len)
        short = bisect.bisect_right(new, CACHED_LENGTH, key=len)
        for k in range(0, short, 5_000):
            known.update(zip(new[k:min(short, k + 5_000)], self.segment_many(new[k:min(short, k + 5_000)]), strict=True))
        long = {u: np.array(self.segment(u), np.int32).tobytes() for u in new[short:]}
        get = (lambda u: known.get(u) or long[u]) if long else known.__getitem__
        return [None if t is None else np.frombuffer(b"".join(map(get, units)), np.int32)
                for t, units in zip(texts, cut, strict=True)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids: bytes are joined, markers are spaces, the first one goes."""
        return b"".join(map(self.text.__getitem__, ids.tolist()))[1:].decode(errors="replace")


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """`docs` with piece ids: every column of `docs` (but earlier ones of these names),
    token_ids, n_tokens and decodes, whether the ids decode to exactly the same text.
    A null text has null token_ids, 0 tokens and null decodes."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(UnigramModel(model_path))
    kept = [c for c in docs.columns if c not in ("token_ids", "n_tokens", "decodes")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for k in range(0, batch.num_rows, 200):
                part = batch.slice(k, 200)
                texts = part["text"].to_pylist()
                ids = model.encode_all(texts)
                counts = np.array([0 if x is None else len(x) for x in ids], np.int64)
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32),
                                   mask=np.array([*(x is None for x in ids), False]))
                values = np.concatenate([np.zeros(0, np.int32), *(x for x in ids if x is not None)])
                same = [None if t is None else model.decode(x) == t for t, x in zip(texts, ids, strict=True)]
                yield pa.record_batch([*part.columns, pa.ListArray.from_arrays(offsets, pa.array(values)), pa.array(counts),
                                       pa.array(same, pa.bool_())], [*kept, "token_ids", "n_tokens", "decodes"])

    schema = docs.select(*kept).limit(0).selectExpr("*", "cast(null as array<int>) token_ids", "0L n_tokens", "true decodes").schema
    for field in schema:
        field.nullable = True
    return docs.select(*kept).mapInArrow(run, schema)
