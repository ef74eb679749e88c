"""Benchmark decontamination: find and remove benchmark passages in training texts.

Every run of ten words of a benchmark item is a window (a shorter item is one
window). The windows are a broadcast hash set; each document is scanned once,
hits are verified word by word, and the hit words or the whole documents go.
No shuffle takes place. A benchmark above ``BLOCK_BYTES`` is split into blocks
that are broadcast and scanned one after the other, so no broadcast outgrows
its bound.

A null or empty text has no words and is never contaminated. An item without
an id is searched like any other but can't be listed.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import LOWER_ASCII, recode, slices, split_words
from ledgerline.sources.storage import materialize

WINDOW_WORDS = 10
#: Benchmark text that one broadcast index may hold.
BLOCK_BYTES = 32 << 20
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Lower case for A-Z, a space for every ASCII character that is no letter or digit.
_WORD_BYTES = LOWER_ASCII.copy()
for _b in range(128):
    if not WORD.match(chr(_WORD_BYTES[_b])):
        _WORD_BYTES[_b] = 32

_UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def lower_ascii(text: str) -> str:
    return text.translate(_UPPER_TO_LOWER)


class WindowIndex:
    """All windows of some benchmark items, grouped by their length in words."""

    def __init__(self, items: list[tuple[object, str | None]], window: int = WINDOW_WORDS):
        self.items = [None if i is None else str(i) for i, _ in items]
        texts = [WORD.findall(lower_ascii(t or "")) for _, t in items]
        known = sorted({w for words in texts for w in words})
        self.vocabulary = pa.array(known, pa.string())
        code = {w: k + 1 for k, w in enumerate(known)}
        owners: dict[int, dict[tuple[int, ...], set[int]]] = {}
        for item, words in enumerate(texts):
            codes = [code[w] for w in words]
            n = min(window, len(codes))
            for i in range(len(codes) - n + 1 if n else 0):
                owners.setdefault(n, {}).setdefault(tuple(codes[i:i + n]), set()).add(item)
        self.factor = np.uint64(0x9E3779B97F4A7C15)
        while not all(len(np.unique(self._hash(np.array(list(w)))) ) == len(w) for w in owners.values()):
            self.factor += np.uint64(2)
        self.groups = []
        for n, windows in sorted(owners.items()):
            table = np.array(list(windows))
            hashes = self._hash(table)
            order = np.argsort(hashes)
            holders = [sorted(x) for x in windows.values()]
            self.groups.append((n, hashes[order], table[order], [holders[k] for k in order]))

    def _hash(self, windows: np.ndarray) -> np.ndarray:
        out = np.zeros(len(windows), np.uint64)
        for column in windows.T:
            out = (out + column.astype(np.uint64)) * self.factor
            out ^= out >> np.uint64(29)
        return out

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[set[int]]]:
        """First word of each text in the run of all words, which words are hit, and the items found per text."""
        words, bounds = split_words(recode(texts, _WORD_BYTES))
        hit = np.zeros(len(words) + 1, np.int64)
        found: list[set[int]] = [set() for _ in range(len(texts))]
        codes = pc.fill_null(pc.index_in(words, value_set=self.vocabulary), -1).to_numpy(zero_copy_only=False) + 1
        known = np.concatenate([[0], np.cumsum(codes > 0)])
        for n, hashes, table, holders in self.groups:
            at = np.flatnonzero(known[n:] - known[:-n] == n)
            if not len(at):
                continue
            runs = codes[at[:, None] + np.arange(n)]
            hashed = self._hash(runs)
            place = np.minimum(np.searchsorted(hashes, hashed), len(hashes) - 1)
            text = np.searchsorted(bounds, at, side="right") - 1
            same = (hashes[place] == hashed) & (at + n <= bounds[text + 1])
            same[same] = (table[place[same]] == runs[same]).all(axis=1)
            np.add.at(hit, at[same], 1)
            np.add.at(hit, at[same] + n, -1)
            for t, w in set(zip(text[same].tolist(), place[same].tolist())):
                found[t].update(holders[w])
        return bounds, np.cumsum(hit[:-1]) > 0, found


def index_blocks(benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES):
    """Indexes that together hold the whole benchmark, each of about ``block_bytes`` of text at most."""
    items = benchmark.select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield block == blocks - 1, WindowIndex([tuple(r) for r in rows], window)


def leak_report(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``doc_id, n_words``, the positions of its ``hit_words`` and the ids of its ``items``."""
    found = documents.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                             F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<string>").alias("items"))
    spark = documents.sparkSession
    for last, index in index_blocks(benchmark, window, block_bytes):
        shared = spark.sparkContext.broadcast(index)

        def scan(batches, shared=shared, last=last):
            index = shared.value
            for batch in batches:
                for part in slices(batch, "text"):
                    bounds, hit, items = index.scan(part.column("text"))
                    hits, ids = [], []
                    for k, (before, listed) in enumerate(zip(part.column("hit_words").to_pylist(), part.column("items").to_pylist())):
                        now = np.flatnonzero(hit[bounds[k]:bounds[k + 1]]).tolist() if items[k] else []
                        hits.append(sorted({*before, *now}) if before else now)
                        ids.append(sorted({*listed, *(index.items[i] for i in items[k])} - {None}))
                    columns = {"doc_id": part.column("doc_id"), "text": part.column("text"), "n_words": pa.array(np.diff(bounds)),
                               "hit_words": pa.array(hits, pa.list_(pa.int32())), "items": pa.array(ids, pa.list_(pa.string()))}
                    if last:
                        del columns["text"]
                    yield pa.RecordBatch.from_pydict(columns)

        found = found.mapInArrow(scan, (found.drop("text") if last else found).schema)
        if not last:
            found = materialize(found)
    return found


def without_words(text: str, drop: np.ndarray) -> str:
    """``text`` without the marked words; each removed run takes the characters between its words with it."""
    kept, at, open_run = [], 0, False
    for word, gone in zip(WORD.finditer(lower_ascii(text)), drop):
        if gone and not open_run:
            kept.append(text[at:word.start()])
        if gone:
            at = word.end()
        open_run = bool(gone)
    return "".join([*kept, text[at:]])


def remove_leaks(documents: DataFrame, benchmark: DataFrame, remove: str = "documents",
                 window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``documents`` without benchmark passages, all other columns as they are.

    ``remove="documents"`` drops every document that holds a window,
    ``remove="spans"`` cuts the hit words out and keeps the rest of the text.
    The words are cut after the last block, so every block sees the whole text.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    spark, columns = documents.sparkSession, documents.columns
    noted = "hit_words" + "_" * max(map(len, columns))  # no column of the documents
    if remove == "spans":
        documents = documents.withColumn(noted, F.array().cast("array<int>"))
    for last, index in index_blocks(benchmark, window, block_bytes):
        shared = spark.sparkContext.broadcast(index)

        def clean(batches, shared=shared, last=last):
            for batch in batches:
                for part in slices(batch, "text"):
                    bounds, hit, items = shared.value.scan(part.column("text"))
                    leaked = np.array([bool(x) for x in items])
                    if remove == "documents":
                        yield part.filter(pa.array(~leaked))
                        continue
                    hits = part.column(noted).to_pylist()
                    for k in np.flatnonzero(leaked):
                        hits[k] = sorted({*hits[k], *np.flatnonzero(hit[bounds[k]:bounds[k + 1]]).tolist()})
                    name, values = noted, hits
                    if last:
                        name, values = "text", part.column("text").to_pylist()
                        for k, words in enumerate(hits):
                            if words:
                                values[k] = without_words(values[k], np.isin(np.arange(bounds[k + 1] - bounds[k]), words))
                    at = part.schema.get_field_index(name)
                    yield part.set_column(at, part.schema.field(at), pa.array(values, part.schema.field(at).type))

        documents = documents.mapInArrow(clean, documents.schema)
        if not last:
            documents = materialize(documents)
    return documents.select(*columns)
