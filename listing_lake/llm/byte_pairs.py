"""Byte-level BPE: texts to token ids and back.

A text is split by a pattern, and every piece is encoded by itself.  A piece
that is a token of the vocabulary is that token.  In any other piece the
neighbouring tokens of lowest joint rank merge, leftmost first, until no two
neighbours form a token.

A segment tree over the byte positions of the piece holds at each position the
rank of the pair of tokens that begins there, so its root is the next merge.  A
merge changes the pairs of three positions, each in logarithmic time, so a run
of a million letters takes no quadratic work.  The many short pieces that a
worker has not met before have their trees side by side in one numpy array, where
each step makes the next merge of every piece.

Encoding is a function of one row: it needs no shuffle.  A null text has no
tokens, like an empty one.  Texts stay whole whatever their length, and control
strings such as ``<|endoftext|>`` are ordinary text.
"""

from __future__ import annotations

from array import array
from base64 import b64decode
from functools import cached_property, lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.operators.computed import with_computed

# Contractions, then words, numbers and other signs with a space before them,
# then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces that a Python worker remembers, and the length of the longest.
REMEMBERED = 1 << 17
REMEMBERED_CHARS = 64
# Texts are split together up to this many characters, and the trees of new
# pieces have this many leaves together, which fit a processor's cache.
GROUP_CHARS = 1 << 19
TREE_LEAVES = 1 << 16
# Above every rank, at any position.
NO_PAIR = 1 << 62


class Pieces(dict):
    """Token ids of pieces, as bytes of 32-bit numbers, worked out when first
    asked for.  When it is full, what was asked for lately stays known."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.older = ranks, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            data = piece.encode("utf-8", "replace")
            rank = self.ranks.get(data)
            ids = array("i", merged(data, self.ranks) if rank is None else (rank,)).tobytes()
        if len(piece) <= REMEMBERED_CHARS:
            self.remember(piece, ids)
        return ids

    def remember(self, piece: str, ids: bytes) -> None:
        if len(self) >= REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        self[piece] = ids


class BytePairEncoder:
    """Encodes with the tokens of a vocabulary, which holds every single byte."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.known = Pieces(ranks)

    @cached_property
    def pairs(self) -> Pairs:
        return Pairs(self.ranks)

    @cached_property
    def tokens(self) -> pa.Array:
        """The bytes of every token, by rank."""
        by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of every text, as bytes of 32-bit numbers."""
        split = [self.split(text) for text in texts]
        self._learn(set().union(*split))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def _learn(self, pieces: set[str]) -> None:
        """Merges the short pieces among ``pieces`` that are new, those of like
        length together."""
        by_leaves: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            if len(piece) <= REMEMBERED_CHARS and piece not in self.known and piece not in self.known.older:
                data = piece.encode("utf-8", "replace")
                if data not in self.ranks:
                    by_leaves.setdefault(1 << (len(data) - 1).bit_length(), []).append((piece, data))
        for leaves, new in by_leaves.items():
            for trees in batched(new, TREE_LEAVES // leaves + 1):
                for (piece, _), ids in zip(trees, merged_together([data for _, data in trees], leaves, self.pairs)):
                    self.known.remember(piece, ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of every list of ids; null for null."""
        taken = self.tokens.take(ids.flatten())
        if taken.null_count:
            raise ValueError("an id is not in the vocabulary")
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])
        _, offsets, data = taken.buffers()
        starts = np.frombuffer(offsets, np.int32) if len(taken) else np.zeros(1, np.int32)
        joined = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(starts[ends]), data or pa.py_buffer(b"")])
        return pc.if_else(ids.is_valid(), joined, None)


class Pairs:
    """The token that two neighbouring tokens form, for arrays of them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 2
        formed = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    formed[left * self.size + right] = rank
        # The last entry lies above all pairs and ends every search.
        self.keys = np.array([*sorted(formed), NO_PAIR])
        self.ranks = np.array([*(formed[key] for key in sorted(formed)), 0])
        self.single = np.array([ranks[bytes([byte])] for byte in range(256)])

    def __call__(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, leaves: int) -> np.ndarray:
        """What a tree holds for the pairs that begin ``at`` these positions.
        A token of -1 forms no pair."""
        keys = np.where(right < 0, -1, left * self.size + right)
        found = self.keys.searchsorted(keys)
        return np.where(self.keys[found] == keys, self.ranks[found] * leaves + at, NO_PAIR)


def merged_together(pieces: list[bytes], leaves: int, pairs: Pairs) -> list[bytes]:
    """Token ids of each piece after all merges, as bytes of 32-bit numbers.
    A piece has at least two bytes and at most ``leaves``, a power of two."""
    count, width = len(pieces), leaves + 1
    lengths = np.fromiter(map(len, pieces), np.int64, count)
    data = np.frombuffer(b"".join(piece.ljust(leaves, b"\0") for piece in pieces), np.uint8).reshape(count, leaves)
    places = np.arange(width)
    # The token that begins at each position, or -1.
    token = np.full((count, width), -1)
    token[:, :-1] = np.where(places[:-1] < lengths[:, None], pairs.single[data], -1)
    tree = np.full((count, 2 * leaves), NO_PAIR)
    tree[:, leaves:] = np.where(token[:, :-1] < 0, NO_PAIR, pairs(token[:, :-1], token[:, 1:], places[:-1], leaves))
    for node in range(leaves - 1, 0, -1):
        np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
    # Where the token that begins at a position ends, and the reverse.
    end, begin = np.tile(places + 1, count), np.tile(places - 1, count)
    nodes_of, token_of = tree.reshape(-1), token.reshape(-1)
    piece = np.arange(count)
    while True:
        top = nodes_of[piece * (2 * leaves) + 1]
        piece, top = piece[top < NO_PAIR], top[top < NO_PAIR]
        if not len(piece):
            break
        row, root = piece * width, piece * (2 * leaves)
        at = top % leaves
        gone = end[row + at]
        after = end[row + gone]
        end[row + at], begin[row + after] = after, at
        new = top // leaves
        token_of[row + at], token_of[row + gone] = new, -1
        own = pairs(new, token_of[row + after], at, leaves)
        # The first token has none before it, so its own pair is set twice.
        before = np.where(at > 0, begin[row + at], 0)
        earlier = np.where(at > 0, pairs(token_of[row + before], new, before, leaves), own)
        nodes = leaves + np.stack([at, gone, before])
        nodes_of[root + nodes] = np.stack([own, np.full_like(own, NO_PAIR), earlier])
        while nodes[0, 0] > 1:
            nodes >>= 1
            children = root + 2 * nodes
            nodes_of[root + nodes] = np.minimum(nodes_of[children], nodes_of[children + 1])
    ids = token[token >= 0].astype(np.int32).tobytes()
    ends = 4 * np.cumsum((token >= 0).sum(axis=1))
    return [ids[low:high] for low, high in zip([0, *ends[:-1].tolist()], ends.tolist())]


def merged(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of ``data`` after all merges, lowest rank and leftmost first."""
    length, get = len(data), ranks.get
    leaves = 1 << (length - 1).bit_length()
    # A node holds rank * length + position, so the smaller one is the pair of
    # lower rank, and of equal ranks the one further left.
    tree = [NO_PAIR] * (2 * leaves)
    for at in range(length - 1):
        if (rank := get(data[at:at + 2])) is not None:
            tree[leaves + at] = rank * length + at
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    # Where the token that begins at a position ends, and the reverse.
    end, begin = list(range(1, length + 1)), list(range(-1, length))
    while (top := tree[1]) != NO_PAIR:
        at = top % length
        gone = end[at]
        end[at] = after = end[gone]
        begin[after] = at
        rank = get(data[at:end[after]]) if after < length else None
        first = middle = leaves + at
        last = leaves + gone
        tree[middle] = NO_PAIR if rank is None else rank * length + at
        tree[last] = NO_PAIR
        if at:
            before = begin[at]
            rank = get(data[before:after])
            first = leaves + before
            tree[first] = NO_PAIR if rank is None else rank * length + before
        # The three paths to the root soon meet.
        while first > 1:
            first, middle, last = first >> 1, middle >> 1, last >> 1
            left, right = tree[2 * first], tree[2 * first + 1]
            tree[first] = left if left < right else right
            if middle != first:
                left, right = tree[2 * middle], tree[2 * middle + 1]
                tree[middle] = left if left < right else right
            if last != middle:
                left, right = tree[2 * last], tree[2 * last + 1]
                tree[last] = left if left < right else right
    ids, at = [], 0
    while at < length:
        ids.append(ranks[data[at:end[at]]])
        at = end[at]
    return ids


def read_vocabulary(path: str) -> bytes:
    """The rank file: one token in base 64 and its rank per line.  It is read
    on the driver and goes to every task; files hold about a megabyte."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(2)
def encoder(vocabulary: bytes, pattern: str = PATTERN) -> BytePairEncoder:
    """The encoder of a rank file, built once per Python worker."""
    pairs = (line.split() for line in vocabulary.splitlines() if line.strip())
    return BytePairEncoder({b64decode(token): int(rank) for token, rank in pairs}, pattern)


def encoded(text: Column, vocabulary: bytes, pattern: str = PATTERN) -> Column:
    """Token ids of a text."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        coder, ids, group, chars = encoder(vocabulary, pattern), [], [], 0
        for text in texts:
            group.append(text.as_py() or "")
            chars += len(group[-1])
            if chars >= GROUP_CHARS:
                ids += coder.encode(group)
                group, chars = [], 0
        ids += coder.encode(group)
        ends = np.cumsum([0, *(len(row) // 4 for row in ids)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return encode(text.cast("string"))


def decoded(ids: Column, vocabulary: bytes) -> Column:
    """The bytes that token ids stand for; null for null."""

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        return encoder(vocabulary).decode(rows)

    return decode(ids)


def tokenized(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id`` of every row with its ``token_ids`` and the ``bytes`` that
    these give back."""
    # The ids are worked out once, although they are returned and decoded.
    ids = with_computed(documents.select("doc_id", "text"), {"token_ids": encoded(F.col("text"), vocabulary)})
    return ids.select("doc_id", "token_ids", decoded(F.col("token_ids"), vocabulary).alias("bytes"))
