"""Byte-pair encoding of whole texts by way of a table of distinct words, and decoding by pieces.

Byte-pair merges never cross a word, so a word has the same ids wherever it stands. Texts are split
into words once, each distinct word of the corpus is encoded once, and the ids are joined back to the
words' places. So that this join needs no row for each word of each text, texts form blocks of a few
MB: a block numbers its distinct words, its texts are lists of these numbers, and only the distinct
words of a block meet the table. Decoding joins each id with its piece of bytes.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entityflow.context import new_work_dir, ship_package
from entityflow.llm.textarrays import pieces

#: Splits text where byte-level vocabularies do: contractions, letters, numbers, signs, white space.
_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Text in a block; a longer text is a block of its own.
_BLOCK_BYTES = 10 << 20
#: Texts decoded at once.
_DECODED_AT_ONCE = 500
#: Words that meet in one part of the table, on average, and words encoded at once.
_PART_WORDS, _ENCODED_AT_ONCE = 100_000, 5_000


def read_vocabulary(path: str) -> str:
    """The tokenizer file's JSON; a few MB, sent to the tasks as it is."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@cache
def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the rest from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class WordSplitter:
    """Cuts texts where the tokenizer does: at its special tokens, then into words."""

    def __init__(self, vocabulary: str):
        import regex

        specials = [t["content"] for t in json.loads(vocabulary).get("added_tokens") or []]
        self._specials = regex.compile("(" + "|".join(map(regex.escape, sorted(specials, key=len, reverse=True))) + ")") if specials else None
        self._split = regex.compile(_WORDS).findall

    def words(self, text: str) -> list[str]:
        if self._specials is None or not self._specials.search(text):
            return self._split(text)
        parts = self._specials.split(text)
        return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else self._split(part))]


def _pack(numbers: np.ndarray) -> bytes:
    """Small numbers, compressed after setting their low, middle and high bytes apart."""
    planes = np.ascontiguousarray(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, decompressed_size=4 * count, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<i4").ravel()


def _pack_words(words: pa.Array) -> tuple[bytes, bytes]:
    """Lengths and letters, each compressed; sorted words take least."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
    letters = words.buffers()[2].slice(int(offsets[0]), int(offsets[-1] - offsets[0]))
    return _pack(np.diff(offsets)), pa.compress(letters, codec="zstd", asbytes=True)


def _unpack_words(lengths: bytes, letters: bytes, count: int) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(_unpack(lengths, count)))).astype(np.int32)
    return pa.StringArray.from_buffers(count, pa.py_buffer(offsets), pa.decompress(letters, decompressed_size=int(offsets[-1]), codec="zstd"))


def _numbered_words(rows: DataFrame, kept: list[T.StructField], vocabulary: str) -> DataFrame:
    """Each text as the numbers that its block gives to words, and a row for each block with its distinct words in order.

    ``rows`` has the columns ``kept``, then the text. Rows of blocks have ``__words``, those of texts ``__places``.
    """
    added = [("__block", T.LongType()), ("__n", T.IntegerType()), ("__places", T.BinaryType()), ("__words", T.ArrayType(T.StringType()))]
    schema = T.StructType([*[T.StructField(f.name, f.dataType) for f in kept], *[T.StructField(n, t) for n, t in added]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter(vocabulary)
        block, held, number = TaskContext.get().partitionId() << 32, 0, {}
        types: list[pa.DataType] = []

        def words_of_block() -> pa.RecordBatch:
            own = [pa.array([block], pa.int64()), pa.array([len(number)], pa.int32()), pa.nulls(1, pa.binary()), pa.array([list(number)], pa.list_(pa.string()))]
            return pa.RecordBatch.from_arrays([*[pa.nulls(1, t) for t in types], *own], names=schema.names)

        for batch in batches:
            for piece in pieces(batch, "__text"):
                texts = piece.column(piece.num_columns - 1)
                types = [c.type for c in piece.columns[:-1]]
                if held and held + texts.nbytes > _BLOCK_BYTES:
                    yield words_of_block()
                    block, held, number = block + 1, 0, {}
                held += texts.nbytes
                places, counts = [], []
                for text in texts.to_pylist():
                    words = splitter.words(text) if text else []
                    for word in set(words).difference(number):
                        number[word] = len(number)
                    places.append(_pack(np.fromiter(map(number.__getitem__, words), np.int32, len(words))))
                    counts.append(len(words))
                own = [pa.array([block] * len(texts), pa.int64()), pa.array(counts, pa.int32()), pa.array(places, pa.binary()), pa.nulls(len(texts), pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays([*piece.columns[:-1], *own], names=schema.names)
        if held:
            yield words_of_block()

    return rows.mapInArrow(run, schema)


def _encoded_words(blocks: DataFrame, vocabulary: str) -> DataFrame:
    """``block, n, numbers, lengths, ids``: the ids of each block's words, each distinct word of all blocks encoded once.

    Words are dealt to parts by a checksum, as few packed rows; a part holds a word once for each
    block that has it.
    """
    n_parts = max(1, -(-(blocks.agg(F.sum("__n")).first()[0] or 0) // _PART_WORDS))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = words.values
                part = np.fromiter((crc32(w.encode()) % n_parts for w in words.to_pylist()), np.int64, len(words))
                order = pc.sort_indices(words).to_numpy()
                order = order[np.argsort(part[order], kind="stable")]
                parts, heads = np.unique(part[order], return_index=True)
                runs = [order[a:b] for a, b in zip(heads, [*heads[1:], len(order)], strict=True)]
                lengths, letters = zip(*[_pack_words(words.take(pa.array(r))) for r in runs], strict=True) if runs else ((), ())
                columns = [parts.astype(np.int32), [block] * len(runs), list(map(len, runs)), list(map(_pack, runs)), lengths, letters]
                types = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["part", "block", "n", "numbers", "lengths", "letters"])

    def encode_part(rows: pa.Table) -> pa.Table:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        packed = zip(*[rows.column(c).to_pylist() for c in ("lengths", "letters", "n")], strict=True)
        met = pa.concat_arrays([_unpack_words(*row) for row in packed]).dictionary_encode()
        table = [pa.array([], pa.list_(pa.int32()))]
        for k in range(0, len(met.dictionary), _ENCODED_AT_ONCE):
            words = met.dictionary.slice(k, _ENCODED_AT_ONCE).to_pylist()
            table.append(pa.array([e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)], pa.list_(pa.int32())))
        found = pa.concat_arrays(table).take(met.indices)
        edges = np.concatenate(([0], np.cumsum(rows.column("n").to_numpy(), dtype=np.int64)))
        own = [found.slice(a, b - a) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        lengths = [_pack(pc.list_value_length(x).to_numpy()) for x in own]
        ids = [_pack(x.flatten().to_numpy()) for x in own]
        return pa.table({"block": rows.column("block"), "n": rows.column("n"), "numbers": rows.column("numbers"), "lengths": pa.array(lengths, pa.binary()), "ids": pa.array(ids, pa.binary())})

    dealt = blocks.select("__block", "__words").mapInArrow(deal, "part int, block long, n int, numbers binary, lengths binary, letters binary")
    return dealt.groupBy("part").applyInArrow(encode_part, "block long, n int, numbers binary, lengths binary, ids binary")


def _ids_of_texts(texts: pa.Table, words: pa.Table) -> pa.ListArray:
    """The ids of each text of a block: those of its words, one after the other."""
    numbers, lengths, ids = [np.empty(0, np.int32)], [np.empty(0, np.int32)], [np.empty(0, np.int32)]
    for n, *packed in zip(*[words.column(c).to_pylist() for c in ("n", "numbers", "lengths", "ids")], strict=True):
        numbers.append(_unpack(packed[0], n))
        lengths.append(_unpack(packed[1], n))
        ids.append(_unpack(packed[2], int(lengths[-1].sum())))
    edges = np.concatenate(([0], np.cumsum(np.concatenate(lengths), dtype=np.int64)))
    table = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.concatenate(ids)))
    place = np.argsort(np.concatenate(numbers))
    counts = texts.column("__n").to_numpy()
    asked = np.concatenate([_unpack(p, n) for p, n in zip(texts.column("__places").to_pylist(), counts.tolist(), strict=True)])
    found = table.take(pa.array(place[asked]))
    edges = found.offsets.to_numpy()[np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))]
    return pa.ListArray.from_arrays(pa.array(edges - edges[0], pa.int32()), found.flatten())


def _stored_by_block(numbered: DataFrame) -> DataFrame:
    """The table written to the shared work folder in buckets of blocks, so that a join by block need not shuffle it again."""
    spark = numbered.sparkSession
    path = new_work_dir(spark, "numbered-words")
    name = path.rsplit("/", 1)[1].replace("-", "_")
    n_buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * numbered.rdd.getNumPartitions())
    n_buckets = min(n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))
    numbered.write.bucketBy(n_buckets, "__block").option("path", path).option("compression", "zstd").saveAsTable(name, format="parquet")
    return spark.table(name)


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the column ``ids``: the token ids of each whole text, as the tokenizer gives them.

    ``vocabulary`` is the JSON of a byte-level BPE tokenizer. No special tokens are added, but their
    strings count as such where a text holds them. Null and empty texts have no ids; repeated rows
    stay, and an empty table gives an empty one. A column named like ``ids`` is replaced; ``keep``
    limits the columns carried along. The numbered words of all texts are stored once in the shared
    work folder.
    """
    ship_package(docs.sparkSession)
    kept = [f for f in docs.schema.fields if f.name.lower() != ids.lower() and (keep is None or f.name in set(keep))]
    rows = docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col(text).cast("string").alias("__text"))
    numbered = _stored_by_block(_numbered_words(rows, kept, vocabulary))
    words = _encoded_words(numbered.filter("__words is not null"), vocabulary)
    schema = T.StructType([*kept, T.StructField(ids, T.ArrayType(T.IntegerType()))])

    def join_back(own: pa.Table, encoded: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()  # of the block before
        return pa.table([*own.columns[: len(kept)], _ids_of_texts(own, encoded)], names=schema.names)

    texts = numbered.filter("__places is not null").drop("__words")
    return texts.groupBy("__block").cogroup(words.groupBy("block")).applyInArrow(join_back, schema)


def piece_table(vocabulary: str) -> pa.Array:
    """The bytes that each id stands for."""
    tokenizer = json.loads(vocabulary)
    names = {i: t for t, i in tokenizer["model"]["vocab"].items()} | {t["id"]: t["content"] for t in tokenizer.get("added_tokens") or []}
    byte = _byte_of_character()
    whole = lambda name: bytes(byte[c] for c in name) if all(c in byte for c in name) else name.encode()
    return pa.array([whole(names[i]) if i in names else b"" for i in range(max(names) + 1)], pa.large_binary())


def decode(encoded: DataFrame, vocabulary: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``encoded`` without ``ids`` and with ``decoded``: the text that the ids spell, special tokens included.

    Bytes that are no UTF-8 become U+FFFD. No ids give an empty text.
    """
    kept = [f for f in encoded.schema.fields if f.name.lower() not in (ids.lower(), decoded.lower())]
    schema = T.StructType([*kept, T.StructField(decoded, T.StringType())])
    rows = encoded.select(*[F.col(f"`{f.name}`") for f in kept], F.col(ids).alias("__ids"))

    def run(batches):
        pieces = piece_table(vocabulary)
        for batch in (b.slice(k, _DECODED_AT_ONCE) for b in batches for k in range(0, b.num_rows, _DECODED_AT_ONCE)):
            column = batch.column(batch.num_columns - 1)
            column = pc.if_else(column.is_null(), pa.scalar([], column.type), column) if column.null_count else column
            offsets = column.offsets.to_numpy()
            joined = pieces.take(column.flatten())
            edges = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1] if len(joined) else np.zeros(1, np.int64)
            data = joined.buffers()[2].to_pybytes() if len(joined) else b""
            edges = edges[offsets - offsets[0]]
            texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=schema.names)

    return rows.mapInArrow(run, schema)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document, how many tokens it has, and SHA-256 digests of its ids and of the decoded text.

    The digests let two runs, or two tokenizer builds, be compared without keeping the ids.
    """
    both = encode(docs, vocabulary, keep=["doc_id"])
    counted = both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        "ids",
    )
    return decode(counted, vocabulary).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
