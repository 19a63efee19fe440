"""Alignment of two tokenizers' tokens over the same texts, by products of sparse incidence matrices.

For each tokenizer a matrix says which bytes a token covers. The product of one
with the other's transpose has an entry for every two tokens that share bytes.
Where neither has a token across a byte boundary, a new group begins. Products of
the (token, group) matrices then link all tokens of a group with each other.

No token of either vocabulary holds a blank after a printed ASCII character. So a text
falls into chunks, each beginning with such a blank, that are encoded and aligned
on their own, and a slice of rows does that once for each different chunk. Texts are
sums of chunks: one more product gives the links of every document.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sales_baseline.llm.pieces import MODEL_FILE, read_pieces
from sales_baseline.llm.samples import stored
from sales_baseline.llm.text import slices, span_hashes, utf8
from sales_baseline.llm.token_counts import SPLIT_PATTERN

BYTES_FILE = "byte_bpe_50k.json"
#: Text that is aligned at once. Memory grows with it, or with the longest text.
SLICE_BYTES = 1 << 20
#: Different chunks of a slice that are aligned at once.
PART_BYTES = 1 << 16
#: A pair of ids is one number: the first id, shifted by so many bits, and the second.
ID_BITS = 32


@dataclass
class Csr:
    """A sparse matrix by rows: row ``i`` has ``values`` at ``columns`` from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def summed(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int, width: int) -> Csr:
        """From entries in any order; entries at the same place add up."""
        key = rows.astype(np.int64) * width + columns
        if len(key) and (key[1:] < key[:-1]).any():
            order = np.argsort(key, kind="stable")
            key, values = key[order], values[order]
        first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.zeros(0, np.int64)
        key = key[first]
        total = np.add.reduceat(values, first) if len(key) else np.zeros(0, np.int64)
        return cls(np.searchsorted(key, np.arange(height + 1) * width), key % max(width, 1), total, width)

    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Csr:
        return Csr.summed(self.columns, self.rows(), self.values, self.width, len(self.starts) - 1)

    def times(self, other: Csr) -> Csr:
        """Each row of the product is the sum of those rows of ``other`` that the row's entries name, times their values."""
        many = np.diff(other.starts)[self.columns]
        taken = np.repeat(other.starts[self.columns] - (np.cumsum(many) - many), many) + np.arange(many.sum())
        return Csr.summed(np.repeat(self.rows(), many), other.columns[taken], np.repeat(self.values, many) * other.values[taken],
                          len(self.starts) - 1, other.width)


def covered(sizes: np.ndarray) -> Csr:
    """Which bytes each of a row of tokens covers."""
    ends = np.concatenate(([0], np.cumsum(sizes)))
    return Csr(ends, np.arange(ends[-1]), np.ones(ends[-1], np.int64), int(ends[-1]))


def overlaps(first: np.ndarray, second: np.ndarray) -> Csr:
    """How many bytes tokens of two encodings of the same bytes share, from the tokens' sizes."""
    return covered(first).times(covered(second).transposed())


def groups(shared: Csr) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of both encodings. One ends where the next token shares bytes with later tokens only."""
    low, high = shared.columns[shared.starts[:-1]], shared.columns[shared.starts[1:] - 1]
    new = np.concatenate(([0], low[1:] > high[:-1]))
    mine = np.cumsum(new)
    theirs = np.zeros(shared.width, np.int64)
    theirs[shared.columns] = mine[shared.rows()]
    return mine, theirs


@dataclass(frozen=True)
class Tokenizers:
    """Two vocabularies as files' contents: byte-level merges as JSON, and a SentencePiece model."""

    merges: bytes
    model: bytes
    pieces: tuple[tuple[bytes, bool], ...]

    @classmethod
    def read(cls, merges_path: str, model_path: str) -> Tokenizers:
        with open(merges_path, "rb") as merges, open(model_path, "rb") as model:
            return cls(merges.read(), model.read(), read_pieces(model_path))


def byte_letters() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, the rest from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoders:
    """Both encoders, with the bytes and the printed form of every id."""

    def __init__(self, files: Tokenizers):
        known, letters = json.loads(files.merges), byte_letters()
        special = {token["content"] for token in known["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in known["model"]["vocab"].items() if token not in special}
        self.first = tiktoken.Encoding("merges", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=files.model)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self.tokens = (tokens, [piece for piece, _ in files.pieces])
        if any(re.search(rb"[!-~] ", token) for table in self.tokens for token in table):
            raise ValueError("a vocabulary has tokens with a blank after a printed character")
        self.sizes = tuple(np.array([len(token) for token in table]) for table in self.tokens)
        most = max(map(len, self.tokens))
        self.printed = np.array([f"{i}{mark}" for mark in ",|;" for i in range(most)], object).reshape(3, most)

    def encode(self, chunks: list[bytes]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Which chunks both encoders render as they are, and for each encoder the ids of those and the chunk of each id."""
        size = np.fromiter(map(len, chunks), np.int64, len(chunks))
        stops = [i + 1 for i, chunk in enumerate(chunks) if not 33 <= chunk[-1] <= 126]  # the next chunk would run on from this one
        runs = [b"".join(chunks[i:j]).decode() for i, j in zip([0, *stops], [*stops, len(chunks)], strict=True)]
        ids = np.fromiter(chain.from_iterable(map(self.first.encode_ordinary, runs)), np.int64)
        chunk = np.searchsorted(np.cumsum(size), np.cumsum(self.sizes[0][ids]))
        lists = self.second.encode([chunk.decode()[1:] for chunk in chunks], num_threads=1)
        others = np.fromiter(chain.from_iterable(lists), np.int64)
        owner = np.repeat(np.arange(len(chunks)), np.fromiter(map(len, lists), np.int64, len(chunks)))
        same = np.bincount(owner, self.sizes[1][others], len(chunks)) == size
        table = self.tokens[1]
        if not same.all() or b"".join([table[i] for i in others.tolist()]) != b"".join(chunks):
            same = np.array([b"".join([table[i] for i in some]) == chunk for some, chunk in zip(lists, chunks, strict=True)], bool)
        return same, [(x[same[y]], y[same[y]]) for x, y in ((ids, chunk), (others, owner))]


@lru_cache(maxsize=1)
def encoders(files: Tokenizers) -> Encoders:
    """Built once in each worker."""
    return Encoders(files)


@dataclass
class Aligned:
    """Aligned chunks: counts and printed groups of each, and a (chunk, pair of ids) matrix of link counts."""

    counts: np.ndarray
    printed: list[str]
    links: Csr
    pairs: np.ndarray


def align(known: Encoders, chunks: list[bytes]) -> tuple[np.ndarray, Aligned]:
    """Which chunks both encoders render as they are, and the alignment, in which the others have no tokens."""
    same, ((ids, chunk), (other_ids, other_chunk)) = known.encode(chunks)
    mine, theirs = groups(overlaps(known.sizes[0][ids], known.sizes[1][other_ids])) if len(ids) else (ids, other_ids)
    count = int(mine[-1]) + 1 if len(mine) else 0
    of_group = np.zeros(count, np.int64)
    of_group[mine] = chunk

    def kinds(ids: np.ndarray, chunk: np.ndarray, group: np.ndarray) -> tuple[Csr, np.ndarray]:
        """(id within a chunk, group) counts, and the ids with their chunks as numbers."""
        named, kind = np.unique(chunk << ID_BITS | ids, return_inverse=True)
        return Csr.summed(kind, group, np.ones(len(ids), np.int64), len(named), count), named

    (one, named), (two, other_named) = kinds(ids, chunk, mine), kinds(other_ids, other_chunk, theirs)
    linked = one.times(two.transposed())
    row, low = linked.rows(), (1 << ID_BITS) - 1
    pairs, pair = np.unique((named[row] & low) << ID_BITS | other_named[linked.columns] & low, return_inverse=True)
    links = Csr.summed(named[row] >> ID_BITS, pair, linked.values, len(chunks), len(pairs))

    order = np.argsort(np.concatenate((mine * 2, theirs * 2 + 1)), kind="stable")
    group, kind, token = np.concatenate((mine, theirs))[order], (order >= len(mine)).astype(np.int64), np.concatenate((ids, other_ids))[order]
    after = np.concatenate((group[1:], [-1])) if len(group) else group
    mark = np.where(after != group, 2, np.concatenate((kind[1:], [0])) - kind if len(kind) else kind)
    words = known.printed[mark, token].tolist()
    ends = np.searchsorted(of_group[group], np.arange(len(chunks) + 1)).tolist()
    counts = np.stack([np.bincount(x, minlength=len(chunks)) for x in (chunk, other_chunk, of_group)]
                      + [np.bincount(links.rows(), links.values, len(chunks)).astype(np.int64)])
    return same, Aligned(counts, ["".join(words[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], links, pairs)


def align_parts(known: Encoders, chunks: list[bytes], part_bytes: int = PART_BYTES) -> tuple[np.ndarray, Aligned]:
    """As :func:`align`, but aligns about ``part_bytes`` at a time, to hold memory down."""
    part = np.cumsum(np.fromiter(map(len, chunks), np.int64, len(chunks))) // part_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(chunks)]
    same, parts = zip(*[align(known, chunks[a:b]) for a, b in pairwise(cuts)], strict=True)
    pairs, pair = np.unique(np.concatenate([p.pairs for p in parts]), return_inverse=True)
    named = np.split(pair, np.cumsum([len(p.pairs) for p in parts])[:-1])
    many = np.concatenate([np.diff(p.links.starts) for p in parts])
    links = Csr(np.concatenate(([0], np.cumsum(many))), np.concatenate([n[p.links.columns] for n, p in zip(named, parts, strict=True)]),
                np.concatenate([p.links.values for p in parts]), len(pairs))
    return np.concatenate(same), Aligned(
        np.concatenate([p.counts for p in parts], axis=1), list(chain.from_iterable(p.printed for p in parts)), links, pairs)


def cut(column: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different chunks of all texts with a blank before them, the chunks' places in order, and where each text's begin.

    A null or empty text has none.
    """
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    none, blank = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    data, offsets = utf8(pc.if_else(pc.equal(filled, ""), none, pc.binary_join_element_wise(blank, filled, none)))
    if not len(data):
        return [], np.zeros(0, np.int64), np.zeros(len(column) + 1, np.int64)
    new = np.zeros(len(data), bool)
    new[1:] = (data[1:] == 32) & (data[:-1] > 32) & (data[:-1] < 127)
    new[offsets[1:] - 1] = False  # a single blank at the end stays with the chunk before it
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(data))
    _, first, chunk = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    text = data.tobytes()
    return [text[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)], chunk, np.searchsorted(starts, offsets)


BLOCK = pa.schema([
    ("block", pa.string()), ("doc_id", pa.list_(pa.int64())), *((n, pa.list_(pa.int64())) for n in ("n_a", "n_b", "n_groups", "n_links")),
    ("groups_sha256", pa.list_(pa.string())), ("links", pa.binary()), ("pairs", pa.list_(pa.int64())), ("documents", pa.list_(pa.int32()))])


def packed(*arrays: np.ndarray) -> bytes:
    """Arrays of small numbers as one compressed value."""
    lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x.astype(np.int32))) for x in arrays]
    batch, sink = pa.RecordBatch.from_arrays(lists, [str(i) for i in range(len(lists))]), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(value: bytes) -> list[np.ndarray]:
    batch = pa.ipc.open_stream(value).read_next_batch()
    return [column.values.to_numpy() for column in batch.columns]


def align_slice(known: Encoders, ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """One row for all documents of a slice: counts by document, links by chunk, and how many documents have each pair of ids."""
    chunks, chunk, starts = cut(texts)
    same, found = align_parts(known, chunks)
    doc = np.repeat(np.arange(len(texts)), np.diff(starts))
    odd = np.zeros(len(texts), bool)
    odd[doc[~same[chunk]]] = True
    chunk, doc = chunk[~odd[doc]], doc[~odd[doc]]
    starts = np.searchsorted(doc, np.arange(len(texts) + 1))
    holds = Csr.summed(doc, chunk, np.ones(len(doc), np.int64), len(texts), len(chunks)).times(found.links)
    totals = [np.bincount(doc, counts[chunk], len(texts)).astype(np.int64) for counts in found.counts]
    digests = [hashlib.sha256("".join([found.printed[c] for c in chunk[a:b].tolist()])[:-1].encode()).hexdigest() if b > a else ""
               for a, b in zip(starts[:-1], starts[1:], strict=True)]
    documents = np.bincount(holds.columns, minlength=len(found.pairs))
    links = packed(chunk, starts, found.links.values, found.links.columns, found.links.starts)
    values = [uuid.uuid4().hex, ids, *totals, digests, links, found.pairs, documents]
    return pa.RecordBatch.from_arrays([
        pa.array([value], kind.type) if kind.type in (pa.string(), pa.binary()) else pa.ListArray.from_arrays(
            pa.array([0, len(value)], pa.int32()), (value if isinstance(value, pa.Array) else pa.array(value)).cast(kind.type.value_type))
        for value, kind in zip(values, BLOCK, strict=True)], schema=BLOCK)


def aligned_blocks(docs: DataFrame, files: Tokenizers, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Documents aligned slice by slice, as :func:`align_slice` gives them."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoders(files)
        for batch in batches:
            at = 0
            for part in slices(batch.column(1), slice_bytes):
                yield align_slice(known, batch.column(0).slice(at, len(part)), part)
                at += len(part)

    kinds = {pa.string(): "string", pa.binary(): "binary", pa.int64(): "long", pa.int32(): "int"}
    schema = ", ".join(f"{f.name} {kinds[f.type]}" if f.type in kinds else f"{f.name} array<{kinds[f.type.value_type]}>" for f in BLOCK)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(work, schema)


def pair_documents(blocks: DataFrame) -> DataFrame:
    """(pair, count, best): how many documents link the two ids, and whether no other pair of the first id has more."""
    each = blocks.select(F.explode(F.arrays_zip("pairs", "documents")).alias("x")).select("x.*")
    counted = each.groupBy(F.col("pairs").alias("pair")).agg(F.sum("documents").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    return counted.select("pair", "count", (F.col("count") == most).alias("best"))


ROWS = pa.schema([(n, pa.int64()) for n in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")] + [("groups_sha256", pa.string())])


def document_rows(block: pa.Table) -> pa.Table:
    """The documents of one block, with how many of each one's links are best ones, and the sum of its links' counts.

    Takes the block's row with the places, counts and best marks of its pairs.
    """
    row = {name: block[name][0] for name in block.column_names}
    chunk, starts, many, pair, ends = unpacked(row["links"].as_buffer())
    place = row["place"].values.to_numpy()

    def total(value: pa.Array) -> np.ndarray:
        by_pair = np.zeros(len(place), np.int64)
        by_pair[place] = value.to_numpy()
        by_chunk = np.diff(np.concatenate(([0], np.cumsum(by_pair[pair] * many)))[ends])
        return np.diff(np.concatenate(([0], np.cumsum(by_chunk[chunk])))[starts])

    totals = {"count_sum": pa.array(total(row["count"].values)), "n_best": pa.array(total(row["best"].values))}
    return pa.Table.from_arrays([totals[n] if n in totals else row[n].values for n in ROWS.names], schema=ROWS)


def align_documents(docs: DataFrame, merges_path: str | None = None, model_path: str | None = None,
                    slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """How the tokens of a byte-level vocabulary (A) and a SentencePiece model (B) align in every document.

    Returns per row of (doc_id, text) the numbers of tokens ``n_a`` and ``n_b``,
    of groups and of links, and ``groups_sha256`` of the groups' ids. Each token of
    a group links with all of the group's tokens of the other tokenizer. A pair of
    ids counts once for every row that links it: ``count_sum`` adds that count over
    a row's links, and ``n_best`` are the links to the partners that their A id has most often.

    Null and empty texts have no tokens, nor have texts that an encoder does not
    render byte by byte. Rows that share a doc_id stay rows of their own.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    files = Tokenizers.read(merges_path or os.path.join(folder, BYTES_FILE), model_path or os.path.join(folder, MODEL_FILE))
    blocks = stored(aligned_blocks(docs, files, slice_bytes))
    mine = blocks.select("block", F.posexplode("pairs").alias("place", "pair"))
    known = mine.join(pair_documents(blocks), "pair").groupBy("block").agg(
        F.collect_list(F.struct("place", "count", F.col("best").cast("long").alias("best"))).alias("known"))
    none = F.array().cast("array<struct<place:int,count:long,best:long>>")
    whole = blocks.join(known, "block", "left").withColumn("known", F.coalesce("known", none))
    columns = [n for n in ROWS.names if n in whole.columns]
    # Blocks are large: grouped, they reach Python one by one, not many in a batch.
    return whole.select("block", *columns, "links", "known.place", "known.count", "known.best").groupBy("block").applyInArrow(
        document_rows, ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in ROWS))


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of two public tokenizers over every document."""
    return align_documents(spark.read.parquet(f"{root}/documents.parquet"))
