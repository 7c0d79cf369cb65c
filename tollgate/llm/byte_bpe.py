"""Byte-level BPE: texts to token ids and back.

A text is cut into pieces by the vocabulary's split pattern, and each piece is merged on its
own, always joining the adjacent pair of lowest rank, leftmost first.  A segment tree over the
piece's byte positions finds that pair at its root, so a merge costs three updates of
logarithmic depth, and a single piece of a million letters is still quick.  Short pieces are
merged many at a time: their trees are the rows of one array.  Merged pieces are remembered per
Python worker, because most words of a corpus occur again and again.

Null texts encode to no ids and decode to empty bytes.  Strings that look like special tokens
are ordinary text.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files; \p{White_Space} is what \s means there.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

_NO_PAIR = 1 << 30     # above every rank
_CHILDREN = 16         # of a tree node
_POSITION = (1 << 32) - 1
SLICE_ROWS = 500       # rows that a Python worker encodes or decodes at a time


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece.  Every single byte must have a rank."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    end = list(range(1, n + 1))      # the token that starts at i covers piece[i:end[i]]
    before = list(range(-1, n))      # start of the token on its left
    # A leaf holds the rank of the pair that starts there, then its position, so that the least
    # leaf is the leftmost pair of lowest rank; each node above holds the least of its children.
    leaves = [ranks.get(piece[i:i + 2], _NO_PAIR) << 32 | i for i in range(n - 1)]
    leaves.append(_NO_PAIR << 32)    # the last token has no right neighbour
    levels = [leaves]
    while len(levels[-1]) > _CHILDREN:
        level = levels[-1]
        levels.append([min(level[i:i + _CHILDREN]) for i in range(0, len(level), _CHILDREN)])
    root = levels[-1]
    while (least := min(root)) < _NO_PAIR << 32:
        i = least & _POSITION
        gone = end[i]
        right = end[i] = end[gone]
        before[right] = i
        leaves[gone] = _NO_PAIR << 32
        leaves[i] = (ranks.get(piece[i:end[right]], _NO_PAIR) if right < n else _NO_PAIR) << 32 | i
        left = before[i]
        if left >= 0:
            leaves[left] = ranks.get(piece[left:right], _NO_PAIR) << 32 | left
        changed = (gone, i, left if left >= 0 else i)
        for below, above in zip(levels, levels[1:]):
            changed = {j // _CHILDREN for j in changed}
            for j in changed:
                above[j] = min(below[j * _CHILDREN:(j + 1) * _CHILDREN])
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return ids


class _Pairs:
    """The rank of what two adjacent tokens make together, for arrays of tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        made = [(ranks[left] << 32 | ranks[right], rank) for token, rank in ranks.items()
                for i in range(1, len(token))
                if (left := token[:i]) in ranks and (right := token[i:]) in ranks]
        self.pairs, self.ranks = np.array([*sorted(made), (np.iinfo(np.int64).max, _NO_PAIR)]).T.copy()

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.ranks[at], _NO_PAIR)


def merge_together(pieces: list[bytes], width: int, byte_ranks: np.ndarray,
                   pairs: _Pairs) -> list[bytes]:
    """Token ids of pieces of 1 to ``width`` bytes, a power of two; each id is four bytes."""
    n, size = len(pieces), width + 1
    lengths = np.fromiter(map(len, pieces), np.int64, n)
    data = np.frombuffer(b"".join(piece.ljust(size, b"\0") for piece in pieces), np.uint8)
    place = np.arange(size)
    # All arrays are flat: a piece's row begins at a multiple of the width of a row.
    tokens = np.where(place < lengths[:, None], byte_ranks[data].reshape(n, size), -1).ravel()
    after, before = np.tile(place + 1, n), np.tile(place - 1, n)
    # Node 1 of a tree is its root, and the children of node i are 2 i and 2 i + 1.  As in
    # merge_piece, a leaf holds the rank of the pair that starts there, then its position.
    tree = np.full((n, 2 * width), _NO_PAIR << 32)
    grid = tokens.reshape(n, size)
    tree[:, width:] = np.where(grid[:, 1:] >= 0, pairs(grid[:, :-1], grid[:, 1:]), _NO_PAIR) << 32 | place[:-1]
    for i in range(width - 1, 0, -1):
        np.minimum(tree[:, 2 * i], tree[:, 2 * i + 1], out=tree[:, i])
    tree, rows = tree.ravel(), np.arange(n)
    while True:
        least = tree[rows * 2 * width + 1]
        rows, least = rows[(some := least < _NO_PAIR << 32)], least[some]
        if not len(rows):
            break
        row, root = rows * size, rows * 2 * width
        rank, i = least >> 32, least & _POSITION
        gone = after[row + i]
        right = after[row + gone]
        tokens[row + i], tokens[row + gone] = rank, -1
        after[row + i] = right
        inside = right < lengths[rows]
        before[(row + right)[inside]] = i[inside]
        tree[root + width + gone] = _NO_PAIR << 32
        tree[root + width + i] = np.where(inside, pairs(rank, tokens[row + np.minimum(right, width)]),
                                          _NO_PAIR) << 32 | i
        left = before[row + i]
        has_left = left >= 0
        left = np.where(has_left, left, i)
        at = (root + width + left)[has_left]
        tree[at] = pairs(tokens[(row + left)[has_left]], rank[has_left]) << 32 | left[has_left]
        for node in (gone + width, i + width, left + width):
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                below = root + 2 * node
                tree[root + node] = np.minimum(tree[below], tree[below + 1])
    ends = np.cumsum(4 * (grid >= 0).sum(axis=1)).tolist()
    ids = tokens[tokens >= 0].astype(np.int32).tobytes()
    return [ids[start:end] for start, end in zip([0, *ends], ends)]


class _Pieces(dict):
    """Token ids by piece, for the pieces met lately; each id is four bytes, quick to join."""

    LIMIT, WIDTHS = 400_000, (8, 16, 32, 64)

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.pairs = ranks, _Pairs(ranks)
        self.byte_ranks = np.array([ranks[bytes([i])] for i in range(256)])

    def learn(self, pieces: set[str]) -> None:
        """Merge those of ``pieces`` that aren't known; if there are too many, forget others."""
        new = {piece: piece.encode() for piece in pieces if piece not in self}
        if len(self) + len(new) > self.LIMIT:
            kept = {piece: self[piece] for piece in pieces if piece in self}
            self.clear()
            self.update(kept)
        ids = lambda found: b"".join(rank.to_bytes(4, sys.byteorder) for rank in found)
        by_width: dict[int, list[str]] = {width: [] for width in self.WIDTHS}
        for piece, data in new.items():
            if data in self.ranks:
                self[piece] = ids([self.ranks[data]])
            elif len(data) > self.WIDTHS[-1]:
                self[piece] = ids(merge_piece(data, self.ranks))
            else:
                by_width[max(self.WIDTHS[0], 1 << (len(data) - 1).bit_length())].append(piece)
        for width, some in by_width.items():
            if some:
                self.update(zip(some, merge_together([new[piece] for piece in some], width,
                                                     self.byte_ranks, self.pairs)))

    def forget_long(self, pieces: set[str]) -> None:
        """Long pieces hardly occur again."""
        for piece in pieces:
            if len(piece) > self.WIDTHS[-1]:
                del self[piece]


class ByteBpe:
    """A vocabulary with its split pattern; travels to the executors as a broadcast variable."""

    TOGETHER = 1_000_000       # characters of texts whose new pieces are merged together

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self._prepare()

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Read a rank file: one base64 token and its rank per line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank)
                        for token, rank in (line.split() for line in lines if line.strip())},
                       pattern)

    def _prepare(self) -> None:
        self._split = regex.compile(self.pattern)
        self._pieces = _Pieces(self.ranks)
        self._tokens = {rank: token for token, rank in self.ranks.items()}

    def __getstate__(self):
        return self.ranks, self.pattern

    def __setstate__(self, state):
        self.ranks, self.pattern = state
        self._prepare()

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        waiting, length = [], 0
        for text in texts:
            waiting.append(self._split.findall(text or ""))
            length += len(text or "")
            if length >= self.TOGETHER:
                yield from self._merge(waiting)
                waiting, length = [], 0
        yield from self._merge(waiting)

    def _merge(self, texts: list[list[str]]) -> list[np.ndarray]:
        pieces = set(chain.from_iterable(texts))
        self._pieces.learn(pieces)
        ids = [np.frombuffer(b"".join(map(self._pieces.__getitem__, text)), np.int32) for text in texts]
        self._pieces.forget_long(pieces)
        return ids

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self._tokens.__getitem__, ids))


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def in_slices(change: Callable[[pa.Array], pa.Array], batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Apply ``change`` to a few rows at a time, and give back the memory of each batch.

    Python workers outlive their tasks.  What their memory pool keeps is missing in the stages that follow.
    """
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield change(batch.slice(start, SLICE_ROWS))
        del batch
        pa.default_memory_pool().release_unused()


def encoder(spark: SparkSession, codec: ByteBpe):
    """A function from a text column to its token ids, array<int>."""
    shared = spark.sparkContext.broadcast(codec)   # as large as the vocabulary file

    def change(texts: pa.Array) -> pa.Array:
        ids = list(shared.value.encode_all(text.as_py() for text in texts))
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int64)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                        pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_slices(change, batches)

    # Spark repeats a deterministic function for each use of its result.
    return encode.asNondeterministic()


def decoder(spark: SparkSession, codec: ByteBpe):
    """A function from a column of token ids to the bytes they stand for, binary."""
    shared = spark.sparkContext.broadcast(codec)

    def change(ids: pa.Array) -> pa.Array:
        # Through numpy, as turning each id into a Python number by Arrow takes far longer.
        values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
        return pa.array([shared.value.decode(values[start:end].tolist())
                         for start, end in zip(ends, ends[1:])], pa.binary())

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_slices(change, batches)

    return decode


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas, to compare encodings cheaply."""
    return F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256)
