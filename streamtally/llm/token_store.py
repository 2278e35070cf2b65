"""A compressed store of token ids that can be searched without unpacking it.

Ids are kept in wavelet matrices. The first bit-plane holds the highest bit of
every id in order. For the next plane the ids are stably sorted by that bit, and so
on down to the lowest bit. With counts of the ones before every 512th bit, a
matrix answers three questions in a few steps per plane: which id stands at a
place, how often an id occurs before a place, and where its n-th occurrence is.

A store is a folder of Parquet files, a file for each shard. Shards hold documents
in ascending order of id. A row of a shard is a segment: some whole documents with
up to about a million tokens, and their matrix.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from streamtally.session import new_run_folder

SEGMENT_TOKENS = 1 << 20
RANK_BITS = 512
#: Texts are split and encoded in groups of about so many bytes, each distinct word of a group once.
GROUP_BYTES = 1 << 24
WORDS_AT_ONCE = 10_000
KNOWN_WORDS = 1_000_000


@dataclass
class WaveletMatrix:
    """``n`` ids as bit-planes, highest first, each with its number of zeros and the
    ones before every 512th bit."""

    n: int
    planes: list[np.ndarray]
    zeros: list[int]
    ranks: list[np.ndarray]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max(initial=0)).bit_length())
        now = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes, zeros, ranks = [], [], []
        for bit in reversed(range(bits)):
            ones = (now >> bit & 1).astype(bool)
            plane = np.packbits(ones, bitorder="little")
            low = np.compress(~ones, now)
            now = np.concatenate((low, np.compress(ones, now)))
            planes.append(plane)
            zeros.append(len(low))
            ranks.append(_ones_before(plane))
        return cls(len(ids), planes, zeros, ranks)

    def to_array(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.n, bitorder="little").astype(bool)
            above = np.empty_like(ids)
            above[np.flatnonzero(~ones)] = ids[:zeros]
            above[np.flatnonzero(ones)] = ids[zeros:] | ids.dtype.type(1 << bit)
            ids = above
        return ids

    def _ones(self, level: int, stop: int) -> int:
        block = stop // RANK_BITS
        rest = self.planes[level][block * RANK_BITS // 8 : (stop + 7) // 8]
        return int(self.ranks[level][block]) + int(np.unpackbits(rest, bitorder="little")[: stop % RANK_BITS].sum())

    def __getitem__(self, place: int) -> int:
        """The id at ``place``."""
        if not 0 <= place < self.n:
            raise IndexError(place)
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit = int(self.planes[level][place // 8] >> place % 8 & 1)
            ones = self._ones(level, place)
            place = zeros + ones if bit else place - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``stop`` lie below the last plane."""
        if token >> len(self.planes):
            return 0, 0
        start = 0
        for level, zeros in enumerate(self.zeros):
            ones = self._ones(level, start), self._ones(level, stop)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, stop = zeros + ones[0], zeros + ones[1]
            else:
                start, stop = start - ones[0], stop - ones[1]
        return start, stop

    def count(self, token: int, stop: int | None = None) -> int:
        """How often ``token`` occurs before the place ``stop``, or at all."""
        start, end = self._range(token, self.n if stop is None else stop)
        return end - start

    def locate(self, token: int, nth: int) -> int:
        """The place of the ``nth`` occurrence of ``token``, from 0."""
        start, stop = self._range(token, self.n)
        if not 0 <= nth < stop - start:
            raise IndexError(nth)
        place = start + nth
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            place = self._select(level, bit, place - self.zeros[level] * bit)
        return place

    def _select(self, level: int, bit: int, nth: int) -> int:
        """The place of the ``nth`` one or zero of a plane."""
        ranks = self.ranks[level].astype(np.int64)
        before = ranks if bit else np.arange(len(ranks)) * RANK_BITS - ranks
        block = int(np.searchsorted(before, nth, "right")) - 1
        bits = np.unpackbits(self.planes[level][block * RANK_BITS // 8 : (block + 1) * RANK_BITS // 8], bitorder="little")
        return block * RANK_BITS + int(np.flatnonzero(bits == bit)[nth - int(before[block])])


def _ones_before(plane: np.ndarray) -> np.ndarray:
    blocks = -(-len(plane) * 8 // RANK_BITS)
    padded = np.zeros(blocks * RANK_BITS // 8, np.uint8)
    padded[: len(plane)] = plane
    ones = np.bitwise_count(padded).reshape(-1, RANK_BITS // 8).sum(1, dtype=np.uint32)
    return np.concatenate(([0], np.cumsum(ones))).astype(np.uint32)


def _kinds() -> bytes:
    """The kind of every byte of a text: ASCII letter, digit, apostrophe, other visible ASCII, ASCII white
    space, start of another visible character, or (0) anything else, which may be white space or not."""
    kinds = bytearray(256)
    for byte in range(128):
        char = chr(byte)
        if "!" <= char <= "~":
            kinds[byte] = LETTER if char.isalpha() else DIGIT if char.isdigit() else APOSTROPHE if char == "'" else SIGN
        elif char in "\t\n\v\f\r ":
            kinds[byte] = BLANK
    for byte in {*range(0xC3, 0xF5)} - {0xE1, 0xE2, 0xE3}:  # the others start Unicode's white space too
        kinds[byte] = OTHER
    return bytes(kinds)


def _cuts() -> bytes:
    """For two kinds in a row, as ``first << 3 | second``: 1 if a word ends between them, and 2 if one ends before both."""
    cuts = bytearray(256)
    for first in (LETTER, DIGIT, APOSTROPHE, SIGN):
        for second in (LETTER, DIGIT, APOSTROPHE, SIGN, BLANK):
            cuts[first << 3 | second] = first != second
    for first, second in ((APOSTROPHE, LETTER), (APOSTROPHE, SIGN), (SIGN, APOSTROPHE)):  # 're, '" and "'
        cuts[first << 3 | second] = 0
    for second in (LETTER, DIGIT, APOSTROPHE, SIGN, OTHER):
        cuts[BLANK << 3 | second] = 2
    return bytes(cuts)


LETTER, DIGIT, APOSTROPHE, SIGN, BLANK, OTHER = range(1, 7)
KINDS, CUTS = _kinds(), _cuts()


def _parts(strings: pa.LargeStringArray) -> tuple[np.ndarray, pa.Buffer]:
    """Where each string starts and the last one ends, and the buffer they stand in."""
    _, offsets, chars = strings.buffers()
    return np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1], chars or pa.py_buffer(b"")


def split_words(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The words of ``texts``, and the number of words before each text and in all.

    A word ends only where the pattern of a byte-level tokenizer always splits a text, so
    that words can be encoded one by one. Where that is in doubt they stay together.
    """
    bounds, chars = _parts(texts)
    first, last = int(bounds[0]), int(bounds[-1])
    if first == last:
        return texts.slice(0, 0), np.zeros(len(bounds), np.int64)
    kinds = np.frombuffer(bytes(chars[first:last]).translate(KINDS), np.uint8)
    found = np.frombuffer((kinds[:-1] << 3 | kinds[1:]).tobytes().translate(CUTS), np.uint8).copy()
    inner = bounds[(bounds > first) & (bounds < last)] - first
    found[inner - 1] = 0  # what follows a text is not part of it
    ends = np.zeros(last - first + 1, bool)
    ends[1:-1] = found == 1
    ends[:-2] |= found == 2
    ends[bounds - first] = True
    places = np.flatnonzero(ends) + first
    words = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places), chars)
    return words, np.searchsorted(places, bounds)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> Callable[[pa.LargeStringArray], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """An encoder of words by the ``tokenizers`` library, from the text of a byte-level tokenizer's JSON
    file. It takes distinct words and gives ids, and for every word the place of its first one and their number.

    Words with a space in front are encoded many at a time, as a text, and told apart by their length in
    bytes. That is much faster than one by one. The first ``KNOWN_WORDS`` words are remembered, for later
    tasks of the same process too: words that are used often are among them.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; idle helper threads would take others
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]  # a character stands for a byte

    def ids_of(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_new(words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bounds, chars = _parts(words)
        data = np.frombuffer(chars, np.uint8)
        spaced = np.diff(bounds) > 1
        at = bounds[:-1][spaced]
        follows = np.frombuffer(data[at + 1].tobytes().translate(KINDS), np.uint8)
        spaced[spaced] = (data[at] == ord(" ")) & (follows != BLANK) & (follows != 0)
        counts, parts = np.zeros(len(words), np.int64), []
        together = words.filter(pa.array(spaced))
        of_spaced = []
        for start in range(0, len(together), WORDS_AT_ONCE):
            ends, joined = _parts(together.slice(start, WORDS_AT_ONCE))
            parts += ids_of([bytes(joined[int(ends[0]) : int(ends[-1])]).decode()])
            of_spaced.append(np.diff(np.searchsorted(np.cumsum(sizes[parts[-1]]), ends - ends[0], "right")))
        alone = ids_of(words.filter(pa.array(~spaced)).to_pylist())
        counts[spaced] = np.concatenate(of_spaced) if of_spaced else 0
        counts[~spaced] = [len(ids) for ids in alone]
        order = np.argsort(~spaced, kind="stable")
        starts = np.empty_like(counts)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate([np.zeros(0, np.uint32), *parts, *alone]), starts, counts

    none = np.zeros(0, np.int64)
    known = [pa.array([], pa.large_string()), none.astype(np.uint32), none, none]

    def encode(words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        old, old_ids, old_starts, old_counts = known
        found = pc.index_in(old, value_set=words).fill_null(-1).to_numpy()
        places = np.full(len(words), -1)
        places[found[found >= 0]] = np.flatnonzero(found >= 0)
        seen = places >= 0
        new = words.filter(pa.array(~seen))
        ids, new_starts, new_counts = encode_new(new)
        ids, new_starts = np.concatenate((old_ids, ids)), new_starts + len(old_ids)
        starts, counts = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        starts[seen], counts[seen] = old_starts[places[seen]], old_counts[places[seen]]
        starts[~seen], counts[~seen] = new_starts, new_counts
        if len(old) + len(new) <= KNOWN_WORDS:
            known[:] = pa.concat_arrays([old, new]), ids, np.concatenate((old_starts, new_starts)), np.concatenate((old_counts, new_counts))
        return ids, starts, counts

    return encode


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.LargeStringArray]]:
    """Ids and texts of documents, about ``GROUP_BYTES`` at a time; null texts are empty."""
    held, size = [], 0

    def group() -> tuple[pa.Array, pa.LargeStringArray]:
        ids, texts = (pa.concat_arrays([b.column(c) for b in held]) for c in range(2))
        return ids, texts.cast(pa.large_string()).fill_null("")

    for batch in batches:
        for start in range(0, batch.num_rows, 32):
            held.append(batch.slice(start, 32))
            size += held[-1].nbytes
            if size >= GROUP_BYTES:
                yield group()
                held, size = [], 0
    if held:
        yield group()


def _segment_schema(docs: DataFrame) -> T.StructType:
    many = T.ArrayType(T.BinaryType())
    return T.StructType([
        T.StructField("shard", T.IntegerType()),
        T.StructField("segment", T.IntegerType()),
        T.StructField("doc_ids", T.ArrayType(docs.schema["doc_id"].dataType)),
        T.StructField("lengths", T.ArrayType(T.LongType())),
        T.StructField("n", T.LongType()),
        T.StructField("zeros", T.ArrayType(T.LongType())),
        T.StructField("planes", many),
        T.StructField("ranks", many),
    ])


def write_tokens(docs: DataFrame, tokenizer_json: str, end_id: int = 0, path: str | None = None) -> str:
    """Encode the texts of ``docs`` with the tokenizer file ``tokenizer_json``, end each
    document with ``end_id``, write the store and return its path.

    Null texts are empty, and rows without an id come first. Special tokens are
    neither added nor recognised.
    """
    spark = docs.sparkSession
    path = path or new_run_folder(spark, "tokens")
    model = "\n".join(r.value for r in spark.read.text(tokenizer_json, wholetext=True).collect())
    shared = spark.sparkContext.broadcast(model)  # the tokenizer file, of fixed size
    schema = _segment_schema(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(shared.value)
        types, shard, number = to_arrow_schema(schema), TaskContext.get().partitionId(), 0
        for doc_ids, texts in _groups(batches):
            words, bounds = split_words(texts)
            words = words.dictionary_encode()
            ids, starts, counts = encode(words.dictionary)
            placed = words.indices.to_numpy()
            before = np.concatenate(([0], np.cumsum(counts[placed])))[bounds] + np.arange(len(bounds))  # with end ids
            at = 0
            while at < len(texts):
                stop = min(max(at + 1, int(np.searchsorted(before, before[at] + SEGMENT_TOKENS))), len(texts))
                here = placed[bounds[at] : bounds[stop]]
                size, ends = counts[here], before[at + 1 : stop + 1] - before[at]
                shift = np.repeat(starts[here] - np.cumsum(size) + size, size)
                found = np.insert(ids[shift + np.arange(len(shift))], ends - np.arange(1, len(ends) + 1), end_id)
                matrix = WaveletMatrix.build(found)
                planes, ranks = ([x.tobytes() for x in xs] for xs in (matrix.planes, matrix.ranks))
                values = (shard, number, doc_ids[at:stop].to_pylist(), np.diff(before[at : stop + 1]), matrix.n, matrix.zeros, planes, ranks)
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, types)], types.names)
                at, number = stop, number + 1

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, schema).write.option("compression", "zstd").parquet(path)
    return path


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` for every document of the store at ``path``. ``start`` is the
    number of tokens in all documents before it; ``ids`` has them as little-endian
    unsigned 32-bit integers."""
    segments = spark.read.parquet(path)
    shards = segments.groupBy("shard").agg(F.sum("n").alias("size"))  # a row per shard
    before = shards.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"))
    offsets = (
        segments.select("shard", "segment", "n")
        .join(before, "shard")
        .select("shard", "segment", (F.sum("n").over(Window.partitionBy("shard").orderBy("segment")) - F.col("n") + F.col("before")).alias("start"))
    )
    out = T.StructType([
        T.StructField("doc_id", segments.schema["doc_ids"].dataType.elementType),
        T.StructField("start", T.LongType()),
        T.StructField("ids", T.BinaryType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, lengths, n, zeros, planes = (batch.column(c)[row] for c in range(6))
                planes = [np.frombuffer(p, np.uint8) for p in planes.as_py()]
                ids = WaveletMatrix(n.as_py(), planes, zeros.as_py(), []).to_array().astype("<u4")
                ends = np.cumsum(lengths.as_py())
                starts = ends - lengths.as_py()
                parts = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                columns = [doc_ids.values, pa.array(starts + start.as_py()), pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    # A few numbers for a million tokens go to every task, so that the segments themselves stay where they are.
    stored = segments.join(F.broadcast(offsets), ["shard", "segment"])
    return stored.select("start", "doc_ids", "lengths", "n", "zeros", "planes").mapInArrow(run, out)
