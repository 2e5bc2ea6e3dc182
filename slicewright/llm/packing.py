"""Pack documents into fixed-length training sequences.

Each document becomes its token ids plus an end token. Whole windows are cut off
a long document at once; what remains is placed online: every partition keeps a
fixed number of open windows, puts a piece into the open window it fills best
and, when none has room, emits the fullest one and opens another. Memory is
therefore bounded by the number of open windows, whatever the input's size. The
windows still open when the partitions end are emptied and their pieces packed
once more, largest first, so that only a few windows stay partly filled.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table, scratch_path

SEQUENCE_TOKENS = 1024
OPEN_WINDOWS = 256
END_ID = 0
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
# Partitions whose open windows one merging task packs again.
PARTITIONS_PER_MERGE = 32
# The split rule that belongs to the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode white space in runs that are long for the split rule.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long")
_PIECE_TYPES = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "ids_crc32": pa.int64(),
                "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}
_STAGED_SCHEMA = PIECE_SCHEMA + ", open boolean, merge_group long"
_ENCODERS: dict = {}


def load_encoder(ranks: bytes, added_tokens: dict[str, int]):
    """A byte-level BPE encoder from the bytes of a rank file and the tokens
    added to its vocabulary, which stand for themselves in texts; one per process."""
    import tiktoken

    key = hash((ranks, *sorted(added_tokens.items())))
    if key not in _ENCODERS:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _ENCODERS[key] = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=table,
                                           special_tokens=added_tokens)
    return _ENCODERS[key]


def token_ids(encoder, text: str) -> Iterator[bytes]:
    """The token ids of ``text``, as little-endian unsigned 32-bit integers.

    The split rule can't be applied to very long runs of white space, so these are
    cut out first. Such a run is one piece, but for its last character if text follows.
    """
    start = 0
    for run in _LONG_SPACE.finditer(text):
        alone = run.end() == len(text) or text.startswith(tuple(encoder.special_tokens_set), run.end())
        end = run.end() if alone else run.end() - 1
        yield encoder.encode_to_numpy(text[start:run.start()], allowed_special="all").astype("<u4", copy=False).tobytes()
        yield np.array(encoder._encode_single_piece(text[run.start():end]), "<u4").tobytes()
        start = end
    yield encoder.encode_to_numpy(text[start:], allowed_special="all").astype("<u4", copy=False).tobytes()


class OpenWindows:
    """A fixed number of windows being filled, ordered by the room they have left."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self._room: list[tuple[int, int]] = []
        self._pieces: dict[int, list] = {}
        self._opened = 0

    def place(self, length: int, piece) -> list | None:
        """Put ``piece``, shorter than a window, into the fullest window with
        room for it. Returns the pieces of the window this closed, if any."""
        closed = None
        at = bisect_left(self._room, (length, -1))
        if at < len(self._room):
            room, window = self._room.pop(at)
        else:
            if len(self._room) >= self.limit:
                closed = self._pieces.pop(self._room.pop(0)[1])
            room, window = self.capacity, self._opened
            self._opened += 1
            self._pieces[window] = []
        self._pieces[window].append(piece)
        if room == length:
            return self._pieces.pop(window)
        insort(self._room, (room - length, window))
        return closed

    def drain(self) -> Iterator[list]:
        yield from self._pieces.values()


def _lay_out(pieces: list, sequence_id: int) -> Iterator[tuple]:
    """The rows of one window: its pieces follow each other from offset 0."""
    offset = 0
    for doc_id, start, length, *rest in pieces:
        yield (doc_id, start, length, *rest, sequence_id, offset)
        offset += length


def _arrow(rows: list[tuple]) -> list[pa.Array]:
    values = list(zip(*rows)) or [[] for _ in _PIECE_TYPES]
    return [pa.array(v, t) for v, t in zip(values, _PIECE_TYPES.values())]


def pack_documents(df: DataFrame, ranks: bytes, added_tokens: dict[str, int], id_col: str = "doc_id", text_col: str = "text",
                   sequence_tokens: int = SEQUENCE_TOKENS, open_windows: int = OPEN_WINDOWS,
                   end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document, with the sequence and offset it takes.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    integers, and ``ids_crc32`` their CRC-32. The pieces of a sequence fill it from offset 0 without gaps and
    add up to at most ``sequence_tokens``. Every token of every document, the
    end token included, is in exactly one piece. A null or empty text is its
    end token alone; a null id stays null; repeated rows are packed as often as
    they occur; an empty table gives no rows. Other columns are not read, so
    their names can't clash.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(ranks)  # the vocabulary file: under a megabyte, whatever the data

    def tokenize_and_place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(shared.value, added_tokens)
        end = end_id.to_bytes(4, "little")
        partition = TaskContext.get().partitionId()
        windows, sequence, rows = OpenWindows(sequence_tokens, open_windows), partition << 36, []

        def staged(is_open: bool) -> pa.RecordBatch:
            marks = [pa.array([is_open] * len(rows), pa.bool_()),
                     pa.array([partition // PARTITIONS_PER_MERGE] * len(rows), pa.int64())]
            return pa.RecordBatch.from_arrays(_arrow(rows) + marks, names=[*_PIECE_TYPES, "open", "merge_group"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = b"".join([*token_ids(encoder, text.as_py() or ""), end])
                total = len(ids) // 4
                for start in range(0, total, sequence_tokens):
                    part = ids[4 * start:4 * (start + sequence_tokens)]
                    length = len(part) // 4
                    piece = (doc_id, start, length, part, zlib.crc32(part), total)
                    closed = [piece] if length == sequence_tokens else windows.place(length, piece)
                    if closed:
                        rows.extend(_lay_out(closed, sequence))
                        sequence += 1
                if len(rows) >= 2000:
                    yield staged(False)
                    rows = []
        yield staged(False)
        rows = []
        for pieces in windows.drain():
            rows.extend(_lay_out(pieces, sequence))
            sequence += 1
        yield staged(True)

    def merge(left: pa.Table) -> pa.Table:
        """Pack the pieces of windows that were left open, largest first, closing none before it is full."""
        left = left.sort_by([("length", "descending"), ("sequence_id", "ascending"), ("offset", "ascending")])
        sequence = (1 << 62) + (left["merge_group"][0].as_py() << 36)
        windows, done, rows = OpenWindows(sequence_tokens, left.num_rows), [], []
        for piece in zip(*(left[c].to_pylist() for c in list(_PIECE_TYPES)[:6])):
            if full := windows.place(piece[2], piece):
                done.append(full)
        for number, pieces in enumerate([*done, *windows.drain()]):
            rows.extend(_lay_out(pieces, sequence + number))
        return pa.Table.from_arrays(_arrow(rows), names=list(_PIECE_TYPES))

    path = scratch_path(spark, "packed")
    (df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
       .mapInArrow(tokenize_and_place, _STAGED_SCHEMA)
       .write.partitionBy("open").parquet(path))
    staged = spark.read.schema(_STAGED_SCHEMA).parquet(path)
    merged = staged.where("open").drop("open").groupBy("merge_group").applyInArrow(merge, PIECE_SCHEMA)
    return staged.where("not open").select(*_PIECE_TYPES).unionByName(merged)


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The rank file in ``tokenizer_dir`` (default: the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


def read_added_tokens(tokenizer_dir: str | None = None) -> dict[str, int]:
    """The tokens that the tokenizer's file in the same folder adds to the vocabulary, with their ids."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return {token["content"]: token["id"] for token in json.load(f)["added_tokens"]}


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document goes, with the checksum of its ids as packed."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), read_ranks(), read_added_tokens())
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
