"""Byte-level BPE: texts to token ids and back.

A text is first cut into pieces (words with the blank before them, numbers,
punctuation, white space, English contractions), then the bytes of each piece
are merged pair by pair in the order of the vocabulary's ranks. The cuts are those
of this pattern, found without running it:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each code point has a class, and each class moves a small automaton that knows
whether an apostrophe would open a contraction here and how many letters one still
needs. Moves compose associatively, so numpy computes the state before every
character of a batch in blocks; a cut then depends on that state and on the classes
left and right. Merged pieces are cached, as most words come again and again.
"""

from __future__ import annotations

import base64
import hashlib
import os
import unicodedata
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StructType

from dailymart.llm.piece_cache import PieceCache
from dailymart.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
TEXT_BYTES_AT_ONCE = 2 << 20

LETTER, NUMBER, BLANK, SPACE, OTHER, SHORT, LONG = range(7)  # SHORT: 's 't 'm 'd; LONG: 're 've 'll
#: Code points with the property White_Space, without the blank.
WHITE_SPACE = [*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# States: an apostrophe would open a contraction; it would join what stands before;
# a contraction needs one letter, or two; a contraction has just ended.
OPEN, JOIN, ONE, TWO, ENDED = range(5)
#: For each class, the state that follows each state.
MOVES = {
    LETTER: (OPEN, OPEN, ENDED, ONE, OPEN),
    NUMBER: (OPEN,) * 5,
    BLANK: (JOIN,) * 5,
    SPACE: (OPEN,) * 5,
    OTHER: (JOIN,) * 5,
    SHORT: (ONE, JOIN, ONE, ONE, ONE),
    LONG: (TWO, JOIN, TWO, TWO, TWO),
}


def _all_moves() -> list[tuple[int, ...]]:
    """The moves of all classes, of a text's start, and everything they compose to."""
    found = [tuple(range(5)), *((s,) * 5 for s in range(5))]
    found += [m for m in dict.fromkeys(MOVES.values()) if m not in found]
    for first in found:  # grows while it runs
        for second in [*MOVES.values()]:
            both = tuple(second[s] for s in first)
            if both not in found:
                found.append(both)
    return found


_MOVES = _all_moves()
_NUMBER_OF = {m: k for k, m in enumerate(_MOVES)}
_OF_CLASS = np.array([_NUMBER_OF[MOVES[c]] for c in range(7)], np.uint8)
_FROM_OPEN = np.array([m[OPEN] for m in _MOVES], np.uint8)
#: A text's first character moves on from OPEN, whatever came before.
_AT_START = np.array([_NUMBER_OF[(m[OPEN],) * 5] for m in _MOVES], np.uint8)


def _composed() -> np.ndarray:
    """Number of the move that does a, then b. A pair outside the closure can't occur."""
    table = np.zeros((len(_MOVES), len(_MOVES)), np.uint8)
    for a, first in enumerate(_MOVES):
        for b, second in enumerate(_MOVES):
            table[a, b] = _NUMBER_OF.get(tuple(second[s] for s in first), 0)
    return table


_THEN = _composed()


def running_moves(moves: np.ndarray, width: int = 64) -> np.ndarray:
    """For each place, all moves up to it in one: a scan in blocks of ``width``."""
    if len(moves) <= 1:
        return moves
    rows = -(-len(moves) // width)
    block = np.zeros(rows * width, np.uint8)
    block[: len(moves)] = moves
    block = np.ascontiguousarray(block.reshape(rows, width).T)
    for k in range(1, width):
        block[k] = _THEN[block[k - 1], block[k]]
    before = np.r_[np.uint8(0), running_moves(block[-1])[:-1]]
    return _THEN[before, block].T.reshape(-1)[: len(moves)]


def code_point_classes() -> np.ndarray:
    """Class of every code point; apostrophes are told apart by what follows them."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8)
    table[WHITE_SPACE] = SPACE
    table[0x20] = BLANK
    return table


def piece_starts(points: np.ndarray, first: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where pieces start in code points of several texts; ``first`` marks each text's first."""
    n = len(points)
    kind = classes[points]
    ends = np.r_[first[1:], True]  # a text's last character
    quote = np.flatnonzero((points == 0x27) & ~ends)
    after = points[quote + 1]
    kind[quote[np.isin(after, [ord(c) for c in "stmd"])]] = SHORT
    more = quote[~ends[quote + 1]]
    pair = points[more + 1].astype(np.int64) << 21 | points[more + 2]
    kind[more[np.isin(pair, [ord(a) << 21 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG

    moves = _OF_CLASS[kind]
    moves[first] = _AT_START[moves[first]]
    state = np.r_[np.uint8(OPEN), _FROM_OPEN[running_moves(moves)][:-1]] if n else kind
    same = np.array([LETTER, NUMBER, SPACE, SPACE, OTHER, OTHER, OTHER], np.uint8)[kind]
    left, blank = np.r_[np.uint8(OTHER), same[:-1]], np.r_[False, kind[:-1] == BLANK]
    last_space = ~ends & np.r_[same[1:] != SPACE, True]
    start = np.where(same == SPACE, (left != SPACE) | last_space, (left != same) & ~blank)
    return (start & (state != ONE) & (state != TWO)) | (state == ENDED) | first


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Token ids of one piece: the pair of lowest rank is merged first, the leftmost of equals."""
    if piece in ranks:
        return (ranks[piece],)
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n))  # of the part that starts here; of the part before it
    heap = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
    heapify(heap)
    while heap:
        _, i, stop = heappop(heap)
        middle = end[i]
        if not middle or middle == n or end[middle] != stop:
            continue  # one of the two parts has been merged otherwise
        end[i], end[middle], before[stop] = stop, 0, i
        for a, b in ((i, end[stop] if stop < n else 0), (before[i], stop)):
            if a >= 0 and b and (rank := ranks.get(piece[a:b])) is not None:
                heappush(heap, (rank, a, b))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return tuple(ids)


class Codec:
    """Encodes and decodes with one vocabulary, given as the lines of a rank file."""

    def __init__(self, lines: bytes) -> None:
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.lengths = np.zeros(max(self.tokens) + 1, np.int32)
        self.lengths[list(self.tokens)] = list(map(len, self.tokens.values()))
        self.classes = code_point_classes()
        self.cache = PieceCache(lambda pieces: (array("i", merge_bytes(p, self.ranks)).tobytes() for p in pieces))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All token ids, where each token ends in its text's bytes, and where each text's tokens start."""
        joined = b"".join(texts)
        if not joined:
            return np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int32)
        text_at = np.cumsum([0, *map(len, texts)])
        points = np.frombuffer(joined.decode().encode("utf-32-le"), np.uint32)
        sizes = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
        at = np.cumsum(sizes) - sizes
        first = np.zeros(len(points), bool)
        first[np.searchsorted(at, text_at[:-1][np.diff(text_at) > 0])] = True
        cuts = np.r_[at[piece_starts(points, first, self.classes)], len(joined)].tolist()
        pieces = [joined[a:b] for a, b in zip(cuts, cuts[1:])]
        ids = np.frombuffer(self.cache.join([pieces])[0], np.int32)
        ends = np.cumsum(self.lengths[ids], dtype=np.int64)
        starts = np.r_[0, np.searchsorted(ends, text_at[1:], "right")]
        starts[1:][text_at[1:] == 0] = 0
        return ids, (ends - np.repeat(text_at[:-1], np.diff(starts))).astype(np.int32), starts.astype(np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_codecs: dict[int, Codec] = {}  # one for each worker process and vocabulary


def _codec(lines: bytes) -> Codec:
    if (key := hash(lines)) not in _codecs:
        _codecs[key] = Codec(lines)
    return _codecs[key]


def _small(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, with a bounded amount of text at once."""
    size = np.cumsum([len(t or b"") for t in batch.column("text").cast(pa.binary()).to_pylist()])
    cut = np.flatnonzero(np.diff(size // TEXT_BYTES_AT_ONCE)) + 1
    for a, b in zip([0, *cut.tolist()], [*cut.tolist(), batch.num_rows]):
        yield batch.slice(a, b - a)


def encoder(lines: bytes):
    """A function on Arrow batches with a ``text`` column: adds ``ids`` and ``ends``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(lines)
        for batch in chain.from_iterable(map(_small, batches)):
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            ids, ends, starts = codec.encode(texts)
            kept = {n: c for n, c in zip(batch.schema.names, batch.columns) if n.lower() not in ("ids", "ends")}
            yield pa.RecordBatch.from_pydict(kept | {"ids": pa.ListArray.from_arrays(starts, ids), "ends": pa.ListArray.from_arrays(starts, ends)})

    return encode_batches


def read_ranks(tokenizer_dir: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The rank file ``name`` of a tokenizer folder (default: TOKENIZER_DIR)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with ``ids``, the token ids of ``text``, and ``ends``, the byte at which
    each token ends in the UTF-8 text, so any run of ids can be placed in it.

    A null or empty text has no ids. Columns of ``docs`` with these names are
    replaced; repeated rows and other columns stay as they are.
    """
    kept = [f for f in docs.schema.fields if f.name.lower() not in ("ids", "ends")]
    numbers = ArrayType(IntegerType())
    return docs.mapInArrow(encoder(read_ranks(tokenizer_dir)), StructType(kept).add("ids", numbers).add("ends", numbers))


def decode(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``encoded`` with ``text`` made anew from ``ids``."""
    lines = read_ranks(tokenizer_dir)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(lines)
        for batch in batches:
            made = [codec.decode(ids or []).decode() for ids in batch.column("ids").to_pylist()]
            kept = {n: c for n, c in zip(batch.schema.names, batch.columns) if n.lower() != "text"}
            yield pa.RecordBatch.from_pydict(kept | {"text": pa.array(made, pa.string())})

    kept = [f for f in encoded.schema.fields if f.name.lower() != "text"]
    return encoded.mapInArrow(texts, StructType(kept).add("text", "string"))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to."""
    lines = read_ranks()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(lines)
        for batch in encoder(lines)(batches):
            rows = [ids.values.to_numpy() for ids in batch.column("ids")]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array(map(len, rows), pa.int64()),
                "ids_sha256": [hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest() for ids in rows],
                "decoded_sha256": [hashlib.sha256(codec.decode(ids.tolist())).hexdigest() for ids in rows],
            })

    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return docs.mapInArrow(digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
