"""Sampled subword encoding over the piece lattice of a SentencePiece vocabulary.

Every way to cut a text into pieces is a path through a lattice. A forward pass
sums the probability of all paths to each position; walking back from the end
and drawing pieces by those sums samples a whole segmentation exactly. Draws
come from a hash of the row's key and the place in the text, so a rerun, or
another partitioning, gives the same pieces. Decoding returns the exact text.

No piece goes on after a word into the next blank, so the lattice splits at
blanks, and each distinct word's part is built once per slice of rows.

Spark keeps Python workers for later stages, and what they once needed with them.
So the trie is packed into one array, and slices are small.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_baseline.llm.text import mix, slices, span_hashes, text_udf, utf8

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"
#: Log-weight of a raw byte, which stands only for characters that pieces do not cover.
BYTE_WEIGHT = -40.0
SLICE_BYTES = 1 << 18


@lru_cache(maxsize=2)
def read_pieces(path: str) -> tuple[tuple[bytes, bool], ...]:
    """(bytes, is a single raw byte) of each piece by id; control pieces are empty."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            found.append((bytes([int(piece[3:-1], 16)]), True))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            found.append((b"", False))
        else:
            found.append((piece.replace(BLANK, " ").encode(), False))
    return tuple(found)


def packed(edges: list[tuple[int, int, int]], nodes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A trie's (node, byte, child) edges in one row of places.

    The edge from ``node`` by ``byte`` is at ``base[node] + byte`` if that place's
    owner is ``node``; else there is none. Returns bases, owners and children.
    """
    below: list[list[tuple[int, int]]] = [[] for _ in range(nodes)]
    for node, byte, child in edges:
        below[node].append((byte, child))
    base = np.zeros(nodes, np.int32)
    used = bytearray(256 * (nodes + 2))
    owner, to = np.full(len(used), -1, np.int32), np.zeros(len(used), np.int32)
    count = place = 0
    for node in sorted(range(nodes), key=lambda x: -len(below[x])):
        if not below[node]:
            break
        if len(below[node]) != count:  # fewer children may fit into gaps that were passed
            count, place = len(below[node]), 256
        first, place = below[node][0][0], used.find(0, place)
        while any(used[place - first + byte] for byte, _ in below[node]):
            place = used.find(0, place + 1)
        base[node] = place - first
        for byte, child in below[node]:
            at = place - first + byte
            used[at], owner[at], to[at] = 1, node, child
    size = int(base.max()) + 256
    return base, owner[:size].copy(), to[:size].copy()


class Lattice:
    """A trie of the pieces, with log-weights that fall with a piece's rank (Zipf's law).

    ``sharpness`` above 1 favours frequent pieces, and so longer ones, more strongly.
    """

    def __init__(self, pieces: tuple[tuple[bytes, bool], ...], sharpness: float):
        nodes: dict[bytes, int] = {b"": 0}
        edges, ends = [], {}
        for i, (piece, raw) in enumerate(pieces):
            if raw or not piece:
                continue
            for n in range(1, len(piece) + 1):
                if piece[:n] not in nodes:
                    nodes[piece[:n]] = len(nodes)
                    edges.append((nodes[piece[:n - 1]], piece[n - 1], len(nodes) - 1))
            ends[nodes[piece]] = i
        self.base, self.owner, self.to = packed(edges, len(nodes))
        self.piece = np.full(len(nodes), -1, np.int32)
        self.piece[list(ends)] = list(ends.values())
        rank = np.arange(len(pieces)) + 2.0
        self.weight = sharpness * -np.log(rank * np.log(len(pieces) + 1.0))
        self.byte_piece = np.zeros(256, np.int32)
        for i, (piece, raw) in enumerate(pieces):
            if raw:
                self.byte_piece[piece[0]] = i
                self.weight[i] = BYTE_WEIGHT
        self.bare = self.piece[self.child(np.zeros(256, np.int32), np.arange(256))] < 0  # bytes that are no piece by themselves

    def child(self, node: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The node that ``byte`` leads to from each node, 0 if none."""
        place = self.base[node] + byte
        return np.where(self.owner[place] == node, self.to[place], 0)

    def edges(self, data: np.ndarray, left: np.ndarray):
        """Start, length and piece of every edge; ``left`` is how many bytes a word still has at each place."""
        at, node = np.arange(len(data), dtype=np.int32), np.zeros(len(data), np.int32)
        raw = np.flatnonzero(self.bare[data]).astype(np.int32)
        starts, sizes, found = [raw], [np.ones(len(raw), np.int32)], [self.byte_piece[data[raw]]]
        size = 0
        while len(at):
            node = self.child(node, data[at + size])
            size += 1
            hit = self.piece[node] >= 0
            starts.append(at[hit])
            sizes.append(np.full(hit.sum(), size, np.int32))
            found.append(self.piece[node[hit]])
            on = (node > 0) & (left[at] > size)
            at, node = at[on], node[on]
        return np.concatenate(starts), np.concatenate(sizes), np.concatenate(found)

    def sample(self, data: np.ndarray, lengths: np.ndarray, word: np.ndarray, key: np.ndarray):
        """Draw a segmentation for each occurrence of a word.

        ``data`` holds the distinct words one after another, ``word`` and ``key``
        the word and random key of each occurrence. Returns pieces in order, and
        how many each occurrence has.
        """
        base = (np.cumsum(lengths) - lengths).astype(np.int32)
        owner = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        place = np.arange(len(data), dtype=np.int32) - base[owner]
        begin, size, piece = self.edges(data, lengths[owner] - place)
        reach = place[begin] + size
        begin += owner[begin]
        end = begin + size
        order = np.argsort((reach * np.int64(len(data) + len(lengths) + 1) + end) * 256 - np.minimum(size, 255))  # long pieces first
        begin, end, reach, piece = begin[order], end[order], reach[order], piece[order]
        del owner, place, size, order
        total = np.zeros(len(data) + len(lengths))
        chance, weight = np.empty(len(end)), self.weight[piece]
        steps = np.searchsorted(reach, np.arange(1, reach[-1] + 2))
        groups = np.flatnonzero(np.concatenate(([True], end[1:] != end[:-1])))
        rank = np.zeros(len(total), np.int64)
        rank[end[groups]] = np.arange(len(groups))
        bounds = np.append(groups, len(end))
        cuts = np.searchsorted(groups, steps)
        for lo, hi, a, b in zip(steps[:-1], steps[1:], cuts[:-1], cuts[1:], strict=True):
            value = total[begin[lo:hi]] + weight[lo:hi]
            first = groups[a:b] - lo
            many = np.diff(np.append(first, hi - lo))
            top = np.maximum.reduceat(value, first)
            value = np.exp(value - np.repeat(top, many))
            mass = np.add.reduceat(value, first)
            total[end[groups[a:b]]] = top + np.log(mass)
            chance[lo:hi] = value / np.repeat(mass, many)
        del weight, reach
        rising = np.cumsum(chance)
        rising += np.repeat(np.arange(len(groups)) - (rising[groups] - chance[groups]), np.diff(bounds))
        root = (base + np.arange(len(lengths)))[word]
        now, live, step = root + lengths[word], np.arange(len(word)), 0
        drawn, taken = [], []
        while len(live):
            draw = mix(key[live] + np.uint64(step)) >> np.uint64(11)
            group = rank[now]
            edge, goal = bounds[group], group + draw / 2.0**53
            past = np.flatnonzero((rising[edge] <= goal) & (edge < bounds[group + 1] - 1))
            while len(past):  # mostly the first and longest piece is drawn
                edge[past] += 1
                past = past[(rising[edge[past]] <= goal[past]) & (edge[past] < bounds[group[past] + 1] - 1)]
            drawn.append(piece[edge])
            taken.append(live)
            step += 1
            on = begin[edge] > root[live]
            now, live = begin[edge][on], live[on]
        counts = np.zeros(len(word), np.int64)
        for some in taken:
            counts[some] += 1
        last = np.cumsum(counts) - 1
        pieces = np.empty(counts.sum(), np.int32)
        for i, (some, ids) in enumerate(zip(taken, drawn, strict=True)):
            pieces[last[some] - i] = ids
        return pieces, counts


@lru_cache(maxsize=2)
def lattice(pieces: tuple[tuple[bytes, bool], ...], sharpness: float) -> Lattice:
    """The lattice of a vocabulary, built once."""
    return Lattice(pieces, sharpness)


def encode_slice(model: Lattice, column: pa.Array, keys: np.ndarray) -> pa.Array:
    """Sampled piece ids of each text; null stays null, an empty text has no pieces."""
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    empty = pc.equal(filled, "").to_numpy(zero_copy_only=False)
    none, blank = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    data, offsets = utf8(pc.if_else(pa.array(empty), none, pc.binary_join_element_wise(blank, filled, none)))
    if not len(data):
        counts = np.zeros(len(column), np.int64)
        pieces = np.zeros(0, np.int32)
    else:
        blank = data == 32
        new = blank & ~np.concatenate(([False], blank[:-1]))
        new[offsets[:-1][~empty]] = True
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(data))
        _, first, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        lengths = ends[first] - starts[first]
        from_word = np.repeat(starts[first] - (np.cumsum(lengths) - lengths), lengths)
        row = np.searchsorted(offsets, starts, "right") - 1
        key = mix(mix(keys[row]) + (starts - offsets[row]).astype(np.uint64))
        pieces, sizes = model.sample(data[from_word + np.arange(len(from_word))], lengths, word, key)
        counts = np.bincount(row, sizes, minlength=len(column)).astype(np.int64)
    ends = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    missing = column.is_null() if column.null_count else None
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(pieces), mask=missing)


def encode(text: Column, key: Column, model_path: str, sharpness: float = 1.0, seed: int = 0) -> Column:
    """Piece ids of ``text`` as array<int>, sampled by ``key``: equal keys and texts give equal pieces."""
    model = lattice(read_pieces(model_path), sharpness)

    @text_udf("array<int>")
    def sampled(texts: pa.Array, keys: pa.Array) -> pa.Array:
        hashes, at, done = keys.to_numpy(zero_copy_only=False).view(np.uint64), 0, []
        for part in slices(texts, SLICE_BYTES):
            done.append(encode_slice(model, part, hashes[at:at + len(part)]))
            at += len(part)
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *(x.cast(pa.list_(pa.int32())) for x in done)])

    return sampled.asNondeterministic()(text, F.xxhash64(key, F.lit(seed)))  # the optimizer then never encodes a text twice


def decode(ids: Column, model_path: str) -> Column:
    """The text that piece ids stand for; null stays null. Bytes that form no character become U+FFFD."""
    table = [piece for piece, _ in read_pieces(model_path)]

    @text_udf("string")
    def joined(lists: pa.Array) -> pa.Array:
        flat, offsets = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        valid = lists.is_valid().to_pylist()
        return pa.array([b"".join([table[i] for i in flat[a:b].tolist()])[1:].decode("utf-8", "replace") if ok else None
                         for a, b, ok in zip(offsets[:-1], offsets[1:], valid, strict=True)], pa.string())

    return joined(ids)


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Sampled pieces of every document, and whether decoding them gives the text again."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    coded = docs.select("doc_id", "text", encode(F.col("text"), F.col("doc_id"), path).alias("pieces"))
    return coded.select("doc_id", "pieces", F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"),
                        decode(F.col("pieces"), path).eqNullSafe(F.col("text")).alias("lossless"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Reproducibly sampled SentencePiece encoding of every document."""
    return encode_documents(spark.read.parquet(f"{root}/documents.parquet"))
