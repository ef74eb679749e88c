"""Token counts without tokens: greedy longest-match word pieces in one pass.

The vocabulary is a trie. When a word can't go on below a node, a failure link
leads to the node for what is left after the longest piece (or pieces) at the
front has been taken off, and each node knows how many pieces that pops. One
step per character then gives the number of greedy pieces of a word, and no
piece is ever built.
"""

from __future__ import annotations

import hashlib
import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.tokenizer_file import WORD_END, WordSplitter, read_tokenizer
from ledgerline.llm.words import distinct_words, slices, split_words, sums

REMEMBERED = 400_000
#: Stands for the end of a word in the trie; it can't occur in one.
END = "\n"


class LongestMatchAutomaton:
    """Counts the pieces that greedy longest-match-first segmentation would give."""

    def __init__(self, pieces: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.fail: list[int] = [-1]
        self.popped: list[int] = [0]
        whole = [False]
        for piece in pieces:
            node = 0
            for c in piece:
                if c not in self.children[node]:
                    self.children[node][c] = len(whole)
                    self.children.append({})
                    whole.append(False)
                node = self.children[node][c]
            whole[node] = node != 0
        self.fail += [-1] * (len(whole) - 1)
        self.popped += [0] * (len(whole) - 1)
        level = [0]
        while level:  # shorter strings first: their links are needed for longer ones
            below = []
            for parent in level:
                for c, node in self.children[parent].items():
                    below.append(node)
                    if whole[node]:
                        self.fail[node], self.popped[node] = 0, 1
                        continue
                    left, popped = self.fail[parent], self.popped[parent]
                    while left >= 0 and c not in self.children[left]:
                        popped += self.popped[left]
                        left = self.fail[left]
                    if left >= 0:
                        self.fail[node], self.popped[node] = self.children[left][c], popped
            level = below

    def count(self, word: str) -> int:
        """Pieces of ``word``; a word that the vocabulary can't spell is one unknown piece."""
        children, fail, popped = self.children, self.fail, self.popped
        node = pieces = 0
        for c in word:
            while c not in children[node]:
                pieces += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = children[node][c]
        while node > 0:
            pieces += popped[node]
            node = fail[node]
        return pieces if node == 0 else 1


class PieceCounter:
    def __init__(self, tokenizer_text: str):
        vocabulary = json.loads(tokenizer_text)["model"]["vocab"]
        self.splitter = WordSplitter(tokenizer_text)
        self.automaton = LongestMatchAutomaton([t.removesuffix(WORD_END) + END if t.endswith(WORD_END) else t for t in vocabulary])
        self.counts: dict[str, int] = {}

    def count(self, chunk: str) -> int:
        n = self.counts.get(chunk)
        if n is None:
            n = sum(1 if isinstance(w, int) else self.automaton.count(w + END) for w in self.splitter.split(chunk))
            if len(chunk) <= 64:
                if len(self.counts) >= REMEMBERED:
                    self.counts.clear()
                self.counts[chunk] = n
        return n


_counters: dict[str, PieceCounter] = {}


def counter_for(tokenizer_text: str) -> PieceCounter:
    key = hashlib.sha256(tokenizer_text.encode()).hexdigest()
    if key not in _counters:
        _counters.clear()
        _counters[key] = PieceCounter(tokenizer_text)
    return _counters[key]


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id, n_chunks, n_tokens``: white-space separated chunks and greedy word pieces of every text.

    A null or empty text has none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def run(batches):
        counter = counter_for(shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                words, bounds = split_words(part.column("text"))
                codes, vocabulary = distinct_words(words)
                pieces = np.fromiter(map(counter.count, vocabulary), np.int64, len(vocabulary))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "n_chunks": pa.array(np.diff(bounds)), "n_tokens": pa.array(sums(pieces[codes], bounds))})

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_chunks long, n_tokens long")
