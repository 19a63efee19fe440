"""Vectorised word and shingle hashing over Arrow string columns.

Everything works on the UTF-8 bytes of a slice of rows, so a task works on half a
megabyte of text at a time however large a record batch is. A single longer
text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 19
BATCH_ROWS = 1000
SHINGLE_WORDS = 5

#: Longs of a set's parity bits.
PARITY_LONGS = 16

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Blank and the control characters from tab to carriage return separate words.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: ASCII letters and every byte of a multi-byte character.
LETTERS = ((LOWER >= 97) & (LOWER <= 122)) | (_BYTES >= 128)

_RANDOM = np.random.default_rng(20240501).integers(1, 2**63, 512, dtype=np.uint64)
_BYTE_CODES = _RANDOM[:256]
_PLACE = _RANDOM[256:256 + SHINGLE_WORDS] | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 2)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def text_udf(kind: str):
    """An Arrow function over texts. The session's batches, read or sent to Python, are held to 1,000 rows, since texts can be long."""
    conf = SparkSession.active().conf
    for setting in ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize"):
        if not 0 < int(conf.get(setting)) <= BATCH_ROWS:
            conf.set(setting, str(BATCH_ROWS))
    return F.arrow_udf(kind)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows in a row, and where each row begins and ends; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a text column into pieces of about ``limit`` bytes, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(column):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield column.slice(at, stop - at)
        at = stop


def in_slices(column: pa.Array, work: Callable[[pa.Array], pa.Array], kind: pa.DataType, limit: int = SLICE_BYTES) -> pa.Array:
    """Apply ``work`` to one slice after another and join the results."""
    return pa.concat_arrays([pa.array([], kind), *(work(part).cast(kind) for part in slices(column, limit))])


def span_hashes(data: np.ndarray, starts: np.ndarray, *ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans from ``starts`` to the first ``ends``, then to the next, and so on."""
    powers = np.full(len(data), _BASE)
    powers[0] = 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * np.cumprod(powers))))
    powers[1:] = _INVERSE
    back = np.cumprod(powers)[starts]
    return np.concatenate([mix((sums[e] - sums[starts]) * back + np.uint64(i)) for i, e in enumerate(ends)])


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_SPACE, stems: tuple[int, ...] = ()):
    """Hash, first byte and row of every word (maximal run of ``inside`` bytes within a row), in order.

    Case is ignored for A-Z. For each length in ``stems`` the hashes of all
    words' first bytes follow those of the words; a shorter word's stem is the word.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    keep = inside[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(keep & (first[:-1] | ~np.concatenate(([False], keep[:-1]))))
    ends = np.flatnonzero(keep & (first[1:] | ~np.concatenate((keep[1:], [False])))) + 1
    hashes = span_hashes(LOWER[data], starts, ends, *(np.minimum(starts + n, ends) for n in stems))
    return hashes, starts, np.searchsorted(offsets, starts, "right") - 1


def ngrams(hashes: np.ndarray, rows: np.ndarray, n: int):
    """Hash and row of every run of ``n`` words within a row, and the index of its first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    count = len(hashes) - n + 1
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total += hashes[i:i + count] * _PLACE[i]
    whole = np.flatnonzero(rows[:count] == rows[n - 1:])
    return mix(total[whole] + np.uint64(n)), rows[whole], whole


def shingle_sets(column: pa.Array, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-word shingles of each row, sorted, with the offsets of each row's part.

    A text of fewer than ``n`` words has its whole word sequence as its one
    shingle; a text without words has none. Shingles are 64-bit hashes, so two
    different ones are equal with a chance of 2**-64.
    """
    data, offsets = utf8(column)
    hashes, _, rows = words(data, offsets)
    grams, owner, _ = ngrams(hashes, rows, n)
    counts = np.bincount(rows, minlength=len(column))
    for row in np.flatnonzero((counts > 0) & (counts < n)):
        own = hashes[np.searchsorted(rows, row):np.searchsorted(rows, row, "right")]
        code = mix(np.array([np.sum(own * _PLACE[:len(own)]) + np.uint64(len(own))], np.uint64))
        grams, owner = np.concatenate((grams, code)), np.concatenate((owner, [row]))
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams, owner = grams[new], owner[new]
    return grams, np.searchsorted(owner, np.arange(len(column) + 1))


def parities(grams: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Bits of each row's set: whether an odd number of its members fall into each of 1,024 places."""
    width = 64 * PARITY_LONGS
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    odd = np.bincount(row * width + (grams % np.uint64(width)).astype(np.int64), minlength=width * (len(offsets) - 1)) & 1
    bits = np.packbits(odd.astype(bool)).view(np.int64)
    return pa.ListArray.from_arrays(pa.array((np.arange(len(offsets)) * PARITY_LONGS).astype(np.int32)), pa.array(bits))


def may_be_similar(bits: tuple[str, str], sizes: tuple[str, str], least: int) -> Column:
    """Whether two sets could share ``least`` hundredths of their union, going by their parity bits and sizes.

    A member of one set alone changes one bit, so the sets differ in at least as
    many members as bits. No pair that is similar enough is ruled out.
    """
    one, two = map(F.col, bits)
    different = sum((F.bit_count(one[i].bitwiseXOR(two[i])) for i in range(1, PARITY_LONGS)), F.bit_count(one[0].bitwiseXOR(two[0])))
    return (100 + least) * different <= (100 - least) * (F.col(sizes[0]) + F.col(sizes[1]))
