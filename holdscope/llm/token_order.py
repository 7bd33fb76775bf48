"""Token ids in training order: fixed-stride binary shards that read sequentially.

Documents are tokenised and cut into sequences.  A keyed Feistel permutation
with cycle-walking gives every sequence its slot in the global training order
without a sort or a stored shuffle.  Slots are cut into ranges, one binary
shard each, so slot ``s`` starts at byte ``(s % slots_per_shard) * stride`` of
shard ``s // slots_per_shard``, where a stopped training run resumes.

A slot holds, little-endian: document id (8 bytes), number of the sequence in
its document (4), token count (4), then the 2-byte token ids, filled up with
the end-of-text id, which always closes a slot.  Spark's own file writer
commits the shards, so lost or repeated tasks leave no partial shard.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdscope.llm.words import _IS_SPACE, Slice, SpanHashes, mix, slices
from holdscope.session import ship_package

SEQUENCE_TOKENS = 512
SHARD_BYTES = 16 << 20
HEADER = np.dtype([("doc_id", "<i8"), ("part", "<i4"), ("tokens", "<i4")])
VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Space characters beyond those that end a word, as UTF-8 bytes in one number.
_WIDE_SPACES = np.array([0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080])
_ENCODERS: dict = {}
# Words that a worker process has encoded before, and how many it remembers.
_KNOWN: dict = {}
MOST_KNOWN = 300_000


@dataclass(frozen=True)
class Vocabulary:
    """A byte-pair vocabulary in rank-file form, small enough to travel with the tasks."""

    ranks: bytes

    @staticmethod
    def read(path: str | None = None) -> Vocabulary:
        """Read a rank file; by default the usual one in the folder that TOKENIZER_DIR names."""
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
            return Vocabulary(file.read())

    @property
    def end_of_text(self) -> int:
        return self.ranks.count(b"\n") + (not self.ranks.endswith(b"\n"))

    def encoder(self) -> tuple:
        """The encoder, and the number of bytes of each of its ids."""
        import tiktoken

        if self not in _ENCODERS:
            pairs = (line.split() for line in self.ranks.splitlines())
            ranks = {base64.b64decode(a): int(b) for a, b in pairs}
            encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
            _ENCODERS[self] = encoding, np.array([len(x) for x in sorted(ranks, key=ranks.get)])
        return _ENCODERS[self]


def _odd_spaces(data: np.ndarray) -> np.ndarray:
    two = np.flatnonzero((data[:-1] == 0xC2) & np.isin(data[1:], [0x85, 0xA0]))
    at = np.flatnonzero((data[:-2] >= 0xE1) & (data[:-2] <= 0xE3))
    code = (data[at].astype(np.int64) << 16) | (data[at + 1].astype(np.int64) << 8) | data[at + 2]
    return np.concatenate([two, at[np.isin(code, _WIDE_SPACES)], np.flatnonzero((data >= 28) & (data < 32))])


@dataclass
class _Known:
    """Token ids of words, found by the words' hashes (sorted)."""

    keys: np.ndarray
    start: np.ndarray
    length: np.ndarray
    tokens: np.ndarray

    @staticmethod
    def none() -> _Known:
        return _Known(np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.uint16))

    def missing(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.arange(len(keys))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.flatnonzero(self.keys[at] != keys)

    def add(self, keys: np.ndarray, length: np.ndarray, tokens: np.ndarray) -> None:
        all_keys = np.concatenate([self.keys, keys])
        order = np.argsort(all_keys, kind="stable")
        start = np.concatenate([self.start, (len(self.tokens) + np.cumsum(length) - length).astype(np.int32)])
        self.keys, self.start = all_keys[order], start[order]
        self.length = np.concatenate([self.length, length.astype(np.int32)])[order]
        self.tokens = np.concatenate([self.tokens, tokens])


def _words(part: Slice, vocabulary: Vocabulary) -> tuple[_Known, np.ndarray, np.ndarray]:
    """Known words with all those of a slice, which of them each word is, and the word each text starts with.

    Words met before are looked up, not encoded again.  Cutting before the white
    space that follows a word never changes the tokens.
    """
    encoder, widths = vocabulary.encoder()
    data, bounds = part.data, part.bounds
    space = _IS_SPACE[data]
    cut = np.zeros(len(data), dtype=bool)
    cut[1:] = space[1:] & ~space[:-1]
    # A text with other kinds of space is encoded whole, as those join the white space beside them.
    for i in np.unique(np.searchsorted(bounds, _odd_spaces(data), "right") - 1):
        cut[bounds[i]:bounds[i + 1]] = False
    cut[bounds[:-1][np.diff(bounds) > 0]] = True
    start = np.flatnonzero(cut)
    end = np.append(start, len(data))[1:]
    keys, first, which = np.unique(SpanHashes(data)(start, end), return_index=True, return_inverse=True)
    known = _KNOWN.get(vocabulary)
    if known is None or len(known.keys) > MOST_KNOWN:
        known = _KNOWN[vocabulary] = _Known.none()
    new = known.missing(keys)
    # New words go to the encoder as one text, where their leading white space keeps them apart.
    apart = space[start[first[new]]]
    raw, found = data.tobytes(), []
    for group in (new[apart], *new[~apart][:, None]):
        if len(group):
            lo, hi = start[first[group]], end[first[group]]
            words = b"".join([raw[a:b] for a, b in zip(lo.tolist(), hi.tolist(), strict=True)])
            tokens = np.array(encoder.encode_ordinary(words.decode("utf-8", "replace")), dtype=np.uint16)
            ends = np.searchsorted(np.cumsum(widths[tokens]), np.cumsum(hi - lo)) + 1
            found.append((keys[group], np.diff(ends, prepend=0), tokens))
    if found:
        known.add(*map(np.concatenate, zip(*found, strict=True)))
    return known, np.searchsorted(known.keys, keys)[which], np.searchsorted(start, bounds)


def token_counts(column: pa.Array, vocabulary: Vocabulary) -> Iterator[np.ndarray]:
    """How many tokens each of many texts has, slice by slice."""
    for part in slices(column):
        known, word, text = _words(part, vocabulary)
        yield np.diff(np.append(0, np.cumsum(known.length[word]))[text])


def encode(column: pa.Array, vocabulary: Vocabulary) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Token ids of many texts: (first text, ids, where each text's ids start) for each slice."""
    for part in slices(column):
        known, word, text = _words(part, vocabulary)
        n = known.length[word].astype(np.int64)
        total = np.append(0, np.cumsum(n))
        source = np.repeat(known.start[word] - total[:-1], n) + np.arange(total[-1])
        yield part.first, known.tokens[source], total[text]


def permute(number: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed one-to-one reordering of 0 to ``size - 1``: four Feistel rounds, walked until within range."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    value = number.astype(np.uint64)
    todo = np.arange(len(value))
    while len(todo):
        left, right = value[todo] >> half, value[todo] & mask
        for turn in range(4):
            left, right = right, left ^ (mix(right + mix(np.uint64([key * 4 + turn + 1]))) & mask)
        value[todo] = (left << half) | right
        todo = todo[value[todo] >= size]
    return value.astype(np.int64)


def _sequences(lengths: np.ndarray, room: int) -> np.ndarray:
    return np.maximum(1, -(-lengths // room))


def _count(vocabulary: Vocabulary, room: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(int(_sequences(n, room).sum())
                    for batch in batches for n in token_counts(batch.column(1), vocabulary))
        yield pa.RecordBatch.from_pydict({"task": [TaskContext.get().partitionId()], "sequences": [total]})
    return run


def _lay_out(vocabulary: Vocabulary, length: int, offsets: dict[int, int], counts: dict[int, int], key: int):
    size, room = sum(counts.values()), length - 1
    slot_type = np.dtype([*((n, HEADER[n]) for n in HEADER.names), ("ids", "<u2", (room,))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        number = offsets.get(task, 0)
        for batch in batches:
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, ids, bounds in encode(batch.column(1), vocabulary):
                many = _sequences(np.diff(bounds), room)
                row = np.repeat(np.arange(len(many)), many)
                slots = np.full(len(row), 0, dtype=slot_type)
                slots["ids"] = vocabulary.end_of_text
                slots["doc_id"] = doc_ids[first + row]
                slots["part"] = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
                begin = bounds[row] + slots["part"].astype(np.int64) * room
                slots["tokens"] = np.minimum(bounds[row + 1] - begin, room)
                filled = np.arange(room) < slots["tokens"][:, None]
                slots["ids"][filled] = ids
                slot = permute(np.arange(number, number + len(row)), size, key)
                number += len(row)
                width = slot_type.itemsize
                records = pa.Array.from_buffers(pa.binary(), len(row), [
                    None, pa.py_buffer(np.arange(0, (len(row) + 1) * width, width, dtype=np.int32)),
                    pa.py_buffer(slots.tobytes())])
                yield pa.RecordBatch.from_arrays([pa.array(slot), records], ["slot", "record"])
        if number != offsets.get(task, 0) + counts.get(task, 0):
            raise RuntimeError("the documents changed between two reads; store them before writing shards")
    return run


def write_shards(docs: DataFrame, path: str, vocabulary: Vocabulary, length: int = SEQUENCE_TOKENS,
                 shard_bytes: int = SHARD_BYTES, key: int = 1) -> int:
    """Write the documents' token sequences under ``path`` in training order; returns the number of slots.

    ``docs`` (doc_id, text) must be a stored or checkpointed table, as it is
    read twice: to count sequences and to place them.  Null and empty texts
    take one slot without tokens; rows without an id are left out.  Repeated
    rows each take slots of their own, other columns are ignored, and without
    documents there are no shards.  The order follows from the key and from how
    the table is stored: the same table written anew may be dealt out differently.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    # One row per task.
    counts = {r["task"]: r["sequences"] for r in
              texts.mapInArrow(_count(vocabulary, length - 1), "task long, sequences long").collect()}
    offsets, total = {}, 0
    for task in sorted(counts):
        offsets[task], total = total, total + counts[task]
    stride = HEADER.itemsize + 2 * length
    per_shard = max(1, shard_bytes // stride)
    placed = texts.mapInArrow(_lay_out(vocabulary, length, offsets, counts, key), "slot long, record binary")
    shards = placed.withColumn("shard", F.floor(F.col("slot") / per_shard).cast("int"))
    # The writer ends each record with its separator: here the end-of-text id that closes the slot.
    close = vocabulary.end_of_text.to_bytes(2, "little").decode("latin-1")
    (shards.repartitionById(max(1, -(-total // per_shard)), F.col("shard")).sortWithinPartitions("shard", "slot")
     .select("shard", F.col("record").cast("string").alias("value"))
     .write.partitionBy("shard").option("encoding", "ISO-8859-1").option("lineSep", close).text(path))
    return total


def read_slots(spark: SparkSession, path: str, length: int = SEQUENCE_TOKENS,
               shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``slot, shard, position, doc_id, part, n_tokens, ids`` of every slot, read back from the shards."""
    stride = HEADER.itemsize + 2 * length
    per_shard = max(1, shard_bytes // stride)
    slot_type = np.dtype([*((n, HEADER[n]) for n in HEADER.names), ("ids", "<u2", (length,))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                slots = np.frombuffer(content.as_buffer(), dtype=slot_type)
                for lo in range(0, len(slots), 4096):
                    some = slots[lo:lo + 4096]
                    at = np.arange(lo, lo + len(some))
                    filled = np.arange(length) < some["tokens"][:, None]
                    ends = np.append(0, np.cumsum(some["tokens"])).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(at + shard * per_shard), pa.array(np.full(len(at), shard, np.int32)),
                         pa.array(at * stride), pa.array(some["doc_id"].copy()), pa.array(some["part"].copy()),
                         pa.array(some["tokens"].copy()),
                         pa.ListArray.from_arrays(ends, some["ids"][filled].astype(np.int32))],
                        ["slot", "shard", "position", "doc_id", "part", "n_tokens", "ids"])

    # The shard's number is in its folder's name; without documents there is no such folder.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option(
        "pathGlobFilter", "*.txt").load(path).select(
        F.regexp_extract("path", r"/shard=(\d+)/", 1).cast("int").alias("shard"), "content")
    return files.mapInArrow(run, "slot long, shard int, position long, doc_id long, part int, n_tokens int, "
                                 "ids array<int>")
