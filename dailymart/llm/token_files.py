"""Token ids as ORC files that a training job can read in parallel or look up in.

Files hold documents in ascending ``doc_id``: ids as lists of integers, which ORC
stores run-length encoded, in stripes that can be read on their own. Row indexes
and a Bloom filter on ``doc_id`` let a reader skip the stripes and row groups that
don't hold the documents it asks for. Each row also knows how many ids stand before
it in its file, so the place of a document in the whole stream of ids takes
one small sum over files.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailymart.llm.piece_cache import PieceCache
from dailymart.session import new_run_dir
from dailymart.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
ROWS_AT_ONCE = 500
LAST_LATIN = "\u024f"  # letters up to here are whole characters, whatever stands beside them
#: How the model spells bytes: printable ones as themselves, the others as letters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
BYTE_LETTERS = {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + k) for k, b in enumerate(_OTHERS)}
FILE_SCHEMA = "doc_id bigint, before bigint, n_tokens bigint, ids array<int>"
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "10000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "maxRecordsPerFile": "0",  # ids are counted by task, so each task has to write one file
}


def _ends_in_letter_or_digit(word: bytes) -> bool:
    """Whether a mark after ``word`` is a piece of its own; after another mark, both are one piece."""
    return word[-1:].isalnum() or (word[-1:] > b"\x7f" and word.decode().lower()[-1].isalnum())


class WordEncoder:
    """Encodes texts with a tokenizer that never looks across white space.

    Such a tokenizer gives a word the same ids wherever it stands, so words are
    encoded once and remembered.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.model = self.tokenizer.model
        self.marks = {mark: self._encode_whole([mark])[0] for mark in (b".", b",")}
        self.cache = PieceCache(self._encode_words)

    def _encode_whole(self, words: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return [array("i", e.ids).tobytes() for e in found]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Words of Latin letters, with or without a mark after them, need no normalising or
        splitting but lower case, and go to the model directly."""
        ids, others = [], []
        for place, word in enumerate(words):
            mark = self.marks.get(word[-1:], b"")
            stem = word[:-1] if mark else word
            known = self.cache.young.get(stem) if mark and _ends_in_letter_or_digit(stem) else None
            if known is None:
                letters = stem.decode().lower()
                if not letters.isalpha() or max(letters) > LAST_LATIN:
                    others.append(place)
                    ids.append(b"")
                    continue
                spelt = letters if letters.isascii() else "".join(map(BYTE_LETTERS.__getitem__, letters.encode()))
                known = array("i", [token.id for token in self.model.tokenize(spelt)]).tobytes()
            ids.append(known + mark)
        for place, found in zip(others, self._encode_whole([words[k] for k in others])):
            ids[place] = found
        return ids

    def encode(self, texts: list[bytes], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by ``end_id``, and where each text's ids start."""
        # The tokenizer joins combining marks to letters before it lowers their case, so texts with such marks wait.
        split = [(text if b"\xcc" in text or b"\xcd" in text else text.lower()).split() for text in texts]
        rows = self.cache.join(split, array("i", [end_id]).tobytes())
        return np.frombuffer(b"".join(rows), np.int32), np.cumsum([0, *map(len, rows)]) // 4


_encoders: dict[int, WordEncoder] = {}  # one for each worker process and tokenizer


def _encoder(definition: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs as many tasks as there are cores
        own = _encoders.get(hash(definition)) or _encoders.setdefault(hash(definition), WordEncoder(definition))
        before = 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                ids, starts = own.encode([t or b"" for t in rows.column("text").cast(pa.binary()).to_pylist()], end_id)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"),
                    "before": pa.array(starts[:-1] + before),
                    "n_tokens": pa.array(np.diff(starts)),
                    "ids": pa.ListArray.from_arrays(starts.astype(np.int32), ids),
                })
                before += len(ids)

    return encode


def write_token_ids(docs: DataFrame, path: str, tokenizer_dir: str | None = None, end_id: int = END_ID) -> None:
    """Write the ids of every text, each closed by ``end_id``, to ORC files under ``path``.

    Null and empty texts have only the closing id. Rows that repeat a ``doc_id``
    all stay, side by side, and a null ``doc_id`` comes first. Other columns of
    ``docs`` are left out. ``path`` must not exist.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    in_order.mapInArrow(_encoder(definition, end_id), FILE_SCHEMA).write.options(**ORC_OPTIONS).orc(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` from files under ``path``."""
    rows = spark.read.schema(FILE_SCHEMA).orc(path).withColumn("file", F.col("_metadata.file_path"))
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("first_id"))
    earlier = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    bases = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "file").select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids")


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token ids, read the files back, and return each document's place and checksum."""
    path = new_run_dir(spark, "token-ids")
    write_token_ids(read_table(spark, base, "documents"), path)

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(ids.values.to_numpy().astype("<u4").tobytes()) for ids in batch.column("ids")]
            kept = {name: batch.column(name) for name in ("doc_id", "start", "n_tokens")}
            yield pa.RecordBatch.from_pydict(kept | {"ids_crc32": pa.array(sums, pa.int64())})

    return read_token_ids(spark, path).mapInArrow(checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
