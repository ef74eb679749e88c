"""Token ids on disk: compressed shards of whole documents, in order of ``doc_id``.

A table of shards is a Parquet folder. Each row is one shard: the ids of its
documents one after the other as a wavelet matrix, with the document ids and
lengths. A shard covers a few megabytes of text, so a reader needs little
memory, and can look up a token or its occurrences in the bit-planes without
unpacking them.

Documents are range-partitioned by ``doc_id``, and file part ``p`` holds
smaller ids than part ``p + 1``; a document's place in the whole corpus is then
its place in its part plus the sizes of the parts before, one number per part.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from ledgerline.llm.tokenizer_file import load_tokenizer, read_tokenizer
from ledgerline.llm.wavelet import WaveletMatrix
from ledgerline.llm.words import distinct_words, gather, slices, split_words, sums

#: Text in one shard, unless a single document is longer; gives about three million tokens.
SHARD_BYTES = 8 << 20
REMEMBERED = 600_000
SHARD = "part int, shard int, first_token long, doc_ids array<long>, lengths array<int>, n_tokens long, planes array<binary>"


class ChunkEncoder:
    """Encodes distinct chunks with the tokenizers library and remembers frequent ones.

    Plain words of Latin letters need no normalising or splitting, so they go to
    the same model in one long line and are told apart by their word-end tokens.
    """

    _plain = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?")
    #: The model's characters for the UTF-8 bytes of small letters that don't stand for themselves.
    _bytes = {"\x9f": "\u0141", "\xa0": "\u0142", "\xad": "\u0143"}

    def __init__(self, tokenizer_text: str):
        self.tokenizer = load_tokenizer(tokenizer_text)
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self.last = np.zeros(self.size, bool)
        self.last[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def encode(self, chunks: list[str]) -> list[bytes]:
        """Ids of each chunk as little-endian unsigned 32-bit integers."""
        known = self.known
        out = [known.get(c) for c in chunks]
        new = [k for k, ids in enumerate(out) if ids is None]
        plain = [k for k in new if self._plain.fullmatch(chunks[k])]
        if plain:
            marks = {m: self._ids([m])[0] for m in ".,"}
            lines = [self._line([chunks[k] for k in plain[i:i + 500]]) for i in range(0, len(plain), 500)]
            ids = np.concatenate([np.array(e.ids, "<u4") for e in self.words.encode_batch_fast(lines, add_special_tokens=False)])
            ends = (np.flatnonzero(self.last[ids]) + 1) * 4
            data = ids.tobytes()
            for k, start, end in zip(plain, [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                out[k] = data[start:end] + marks.get(chunks[k][-1], b"")
        other = [k for k in new if out[k] is None]
        for k, ids in zip(other, self._ids([chunks[k] for k in other])):
            out[k] = ids
        if len(known) + len(new) > REMEMBERED:
            known.clear()
        known.update((chunks[k], out[k]) for k in new[:REMEMBERED] if len(chunks[k]) <= 64)
        return out

    def _line(self, chunks: list[str]) -> str:
        """Plain chunks without their marks, as the model spells them."""
        line = " ".join(chunks).replace(".", "").replace(",", "").lower()
        if not line.isascii():
            line = line.encode().decode("latin-1")
            for byte, character in self._bytes.items():
                line = line.replace(byte, character)
        return line

    def _ids(self, chunks: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]


_encoders: dict[str, ChunkEncoder] = {}


def encoder_for(tokenizer_text: str) -> ChunkEncoder:
    key = hashlib.sha256(tokenizer_text.encode()).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = ChunkEncoder(tokenizer_text)
    return _encoders[key]


def encode_texts(texts: pa.Array, encoder: ChunkEncoder, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, ``end_id`` after each, and the length of each."""
    words, bounds = split_words(texts)
    codes, vocabulary = distinct_words(words)
    encoded = encoder.encode(vocabulary)
    flat = np.frombuffer(b"".join(encoded), "<u4")
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
    starts = np.cumsum(sizes) - sizes
    ids = flat[gather(starts[codes], sizes[codes])]
    lengths = sums(sizes[codes], bounds)
    return np.insert(ids, np.cumsum(lengths), np.uint32(end_id)), lengths + 1


def write_token_files(documents: DataFrame, path: str, end_id: int, tokenizer_path: str | None = None,
                      shard_bytes: int = SHARD_BYTES) -> None:
    """Encode every text (null is empty) and write the shards to a new folder ``path``."""
    shared = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def shards(batches):
        encoder = encoder_for(shared.value)
        bits = max(encoder.size - 1, end_id).bit_length()
        part, number, first = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for texts in slices(batch, "text", shard_bytes):
                ids, lengths = encode_texts(texts.column("text"), encoder, end_id)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "shard": pa.array([number], pa.int32()), "first_token": pa.array([first], pa.int64()),
                    "doc_ids": pa.ListArray.from_arrays(pa.array([0, texts.num_rows], pa.int32()), texts.column("doc_id")),
                    "lengths": pa.array([lengths], pa.list_(pa.int32())), "n_tokens": pa.array([len(ids)], pa.int64()),
                    "planes": pa.array([[p.tobytes() for p in WaveletMatrix.planes_of(ids, bits)]], pa.list_(pa.binary()))})
                number, first = number + 1, first + len(ids)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARD).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Unpack the shards: ``doc_id, start, n_tokens, ids_crc32`` for each document.

    ``start`` counts the tokens of all documents before it; the checksum is over
    the ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(path)
    sizes = shards.groupBy("part").agg(F.sum("n_tokens")).orderBy("part").collect()
    base = dict(zip([r[0] for r in sizes], accumulate([r[1] for r in sizes], initial=0)))

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix.restore(row["n_tokens"], [np.frombuffer(p, np.uint8) for p in row["planes"]])
                data = memoryview(ids.astype("<u4").tobytes())
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(starts + base[row["part"]] + row["first_token"]),
                    "n_tokens": pa.array(ends - starts),
                    "ids_crc32": pa.array([zlib.crc32(data[a * 4:b * 4]) for a, b in zip(starts.tolist(), ends.tolist())], pa.int64())})

    return shards.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def load_shard(row) -> WaveletMatrix:
    """The wavelet matrix of one row of a table of shards, for lookups without unpacking."""
    return WaveletMatrix(row["n_tokens"], [np.frombuffer(p, np.uint8) for p in row["planes"]])
