"""Byte-level BPE encoding and decoding of whole tables, each distinct word once.

Texts are cut before every white-space character that a visible one follows. A
byte-level tokenizer never merges across these places, so the pieces ("words") can
be encoded one by one. Chunks of documents keep their words' positions as numbers
into a list of the chunk's distinct words. The lists are dealt out by a hash of
the word, so that all copies of a word meet in one task, which encodes it once and
sends the ids back to each chunk. There they are put in place by the positions.
There are as many parts of the vocabulary as chunks, so both stay small however
large the table is; a word that makes up a third of a corpus is one entry a chunk.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from streamtally.llm.storage import keep_bucketed

#: How texts are split before merging, as published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BYTES = 16_000_000
#: The characters that Unicode calls white space, which is what the pattern means by it; Python's own ``\\s`` has more.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
PIECE = re.compile(f"[{SPACE}]?[^{SPACE}]+(?:[{SPACE}]+(?![^{SPACE}]))?|[{SPACE}]+(?![^{SPACE}])")
BLANKS = "".join(c for c in map(chr, range(0x3001)) if re.fullmatch(f"[{SPACE}]", c))
#: White space longer than this is encoded apart: the library fails on a million characters of it.
LONG_BLANK = 1000
BARE = re.compile(r" [^\s\0]")
AS_IT_IS = "\0"
SEPARATOR = b"\xff"  # no UTF-8 text holds this byte


def words_of(text: str) -> list[str]:
    """The words of ``text`` without the space before them.

    ``\\0`` in front marks a word that has no such space, unless it starts with
    white space anyway; ``plain_word`` gives the original back.
    """
    if " ".join(text.split()) == text.replace("\n", " ") and text and AS_IT_IS not in text:
        words = text.replace("\n", " \n").split(" ")
        words[0] = AS_IT_IS + words[0]
        return words
    return [p[1:] if BARE.match(p) else AS_IT_IS + p for p in PIECE.findall(text)]


def plain_word(word: str) -> str:
    return word[1:] if word[0] == AS_IT_IS else word if word[0].isspace() else " " + word


def token_bytes(spark: SparkSession, ranks_path: str) -> dict[bytes, int]:
    """The ids of the tokens in a file with a base64 token and its id on every line."""
    lines = (r.value.split() for r in spark.read.text(ranks_path).collect())
    return {base64.b64decode(line[0]): int(line[1]) for line in lines if line}


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers compressed with their bytes of equal weight side by side. What is shuffled
    is mostly these, and shuffles compress lightly."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _chunks(docs: DataFrame, parts: int) -> DataFrame:
    """Chunks of whole documents: their ids, numbers of words, words by number, the
    part of the vocabulary of each distinct word, and the distinct words by part."""
    schema = T.StructType([
        T.StructField("chunk", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(docs.schema["doc_id"].dataType)),
        T.StructField("lengths", T.ArrayType(T.IntegerType())),
        T.StructField("positions", T.BinaryType()),
        T.StructField("part_of", T.BinaryType()),
        T.StructField("lists", T.ArrayType(T.StructType([T.StructField("part", T.IntegerType()), T.StructField("words", T.BinaryType())]))),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, n = TaskContext.get().partitionId() << 32, 0

        def chunk() -> pa.RecordBatch:
            placed = np.concatenate(positions) if positions else np.zeros(0, np.uint32)
            # Frequent words get small numbers, which take less room. Words used once come last,
            # in order of appearance, so 0 is enough to mark each of them.
            uses = np.bincount(placed, minlength=len(number))
            by_use = np.argsort(-uses, kind="stable")
            rank = np.empty(len(number), np.uint32)
            rank[by_use] = np.arange(1, len(number) + 1)
            rank[uses == 1] = 0
            plain = list(number)
            words = [plain[i].encode() for i in by_use]
            part_of = np.fromiter((zlib.crc32(w) % parts for w in words), np.uint32, len(words))
            order = np.argsort(part_of, kind="stable")
            used, starts = np.unique(part_of[order], return_index=True)
            ends = [*starts[1:].tolist(), len(order)]
            lists = [
                {"part": int(p), "words": zstandard.compress(SEPARATOR.join(words[i] for i in order[a:b]))} for p, a, b in zip(used, starts.tolist(), ends)
            ]
            values = [[first + n], [ids], [lengths], [_pack(rank[placed])], [_pack(part_of)], [lists]]
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, to_arrow)], to_arrow.names)

        to_arrow = to_arrow_schema(schema)
        number: defaultdict[str, int] = defaultdict()
        number.default_factory = number.__len__
        ids, lengths, positions, size = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                words = words_of(text) if text else []
                positions.append(np.fromiter(map(number.__getitem__, words), np.uint32, len(words)))
                ids.append(doc_id)
                lengths.append(len(words))
                size += len(text)
                if size >= CHUNK_BYTES:
                    yield chunk()
                    n += 1
                    number.clear()
                    ids, lengths, positions, size = [], [], [], 0
        if ids:
            yield chunk()

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every row of ``docs`` as an array.

    ``ranks`` gives the vocabulary (see ``token_bytes``). Special tokens are not
    recognised; null texts count as empty and have no ids. White space at the end of a
    word is a piece of its own, however long it is.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = keep_bucketed(_chunks(docs, size // CHUNK_BYTES + 1), "word-positions", "chunk")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # the vocabulary file, of fixed size

    def encode_part(table: pa.Table) -> pa.Table:
        import tiktoken

        tokenizer = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=shared.value, special_tokens={})
        known: dict[bytes, list[int]] = {}
        out = []

        def ids_of(word: str) -> list[int]:
            visible = word.rstrip(BLANKS)
            if len(word) - len(visible) <= LONG_BLANK:
                return tokenizer.encode_ordinary(word)
            blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=shared.value, special_tokens={})
            return tokenizer.encode_ordinary(visible) + blanks.encode_ordinary(word[len(visible) :])

        for chunk, part, words in zip(*(table.column(c).to_pylist() for c in ("chunk", "part", "words"))):
            found = []
            for word in zstandard.decompress(words).split(SEPARATOR):
                if word not in known:
                    known[word] = ids_of(plain_word(word.decode()))
                found.append(known[word])
            counts = np.fromiter(map(len, found), np.uint32, len(found))
            flat = np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum()))
            out.append((chunk, part, _pack(counts), _pack(flat)))
        columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.binary(), pa.binary()))]
        return pa.Table.from_arrays(columns, ["chunk", "part", "counts", "ids"])

    encoded = (
        chunks.select("chunk", F.inline("lists"))
        .groupBy("part")
        .applyInArrow(encode_part, "chunk long, part int, counts binary, ids binary")
        .groupBy("chunk")
        .agg(F.sort_array(F.collect_list(F.struct("part", "counts", "ids"))).alias("found"))
    )
    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, lengths, packed, part_of, found = (batch.column(c)[row] for c in range(5))
                found = found.as_py() or []
                counts = np.concatenate([_unpack(f["counts"]) for f in found] or [np.zeros(0, np.uint32)]).astype(np.int64)
                flat = np.concatenate([_unpack(f["ids"]) for f in found] or [np.zeros(0, np.uint32)])
                order = np.argsort(_unpack(part_of.as_py()), kind="stable")
                starts, sizes = np.empty_like(counts), np.empty_like(counts)
                starts[order], sizes[order] = np.cumsum(counts) - counts, counts
                placed = _unpack(packed.as_py()).astype(np.int64) - 1
                once = np.flatnonzero(placed < 0)
                placed[once] = np.arange(len(counts) - len(once), len(counts))
                yield from _put_in_place(doc_ids.values, np.array(lengths.as_py(), np.int64), placed, starts, sizes, flat)

    joined = chunks.select("chunk", "doc_ids", "lengths", "positions", "part_of").join(encoded, "chunk", "left")
    return joined.select("doc_ids", "lengths", "positions", "part_of", "found").mapInArrow(reassemble, schema)


def _put_in_place(doc_ids, lengths, placed, starts, sizes, flat) -> Iterator[pa.RecordBatch]:
    """Batches of ``(doc_id, ids)`` for the documents of a chunk, about a million words each."""
    ends = np.cumsum(lengths)
    at = 0
    while at < len(lengths):
        begin = ends[at] - lengths[at]
        stop = max(at + 1, int(np.searchsorted(ends, begin + 1_000_000, "right")))
        words = placed[begin : ends[stop - 1]]
        size = sizes[words]
        total = np.concatenate(([0], np.cumsum(size)))
        ids = flat[np.repeat(starts[words] - total[:-1], size) + np.arange(total[-1])].astype(np.int32)
        offsets = total[np.concatenate(([0], ends[at:stop] - begin))].astype(np.int32)
        yield pa.RecordBatch.from_arrays([doc_ids.slice(at, stop - at), pa.ListArray.from_arrays(offsets, ids)], ["doc_id", "ids"])
        at = stop


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes of the tokens in ``ids``, one after
    the other. The table of token bytes is of fixed size and goes to every task. Null
    stays null; an id outside the table is an error."""
    table = encoded.sparkSession.sparkContext.broadcast({i: b for b, i in ranks.items()})
    names = encoded.columns
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look = table.value.__getitem__
        for batch in batches:
            ids = batch.column(names.index("ids"))
            texts = [b"".join(map(look, x.values.to_numpy().tolist())) if x.is_valid else None for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*names, "decoded"])

    return encoded.mapInArrow(run, schema)
