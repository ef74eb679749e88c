"""BPE encoding and decoding with an automaton built from the merge list.

The automaton reads tokens. It starts with one state that accepts every
character, and each merge ``(a, b)`` adds a gadget: after ``a`` the arc ``b``
is taken away, and an arc ``ab`` leads to where ``b`` led. When all merges are
in, exactly the BPE segmentation of a word is left as a path, so a word is
encoded by following arcs from left to right, without ever applying a merge.
Decoding emits the labels of the arcs.

The state after a token only depends on which tokens end it and for how long
each of them was the last one while the gadgets were added. The same holds for
the arc a token is, and what begins it. Both are short lists made while the
merges go in, and they tell whether the arc is still there, so the automaton
takes space for its merges and not for all pairs of tokens.
"""

from __future__ import annotations

import hashlib
import json
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from ledgerline.llm.tokenizer_file import WORD_END, WordSplitter, read_tokenizer
from ledgerline.llm.words import distinct_words, gather, slices, split_words, sums

#: Chunks, words and transitions remembered per Python worker; beyond it they are worked out again.
REMEMBERED = 250_000
#: Text that is encoded at once; its ids and labels take a multiple of it.
PIECE_BYTES = 3 << 20
NEVER = 1 << 60
PREFIX = 3
#: Stands for the end of a word; it can't occur in one.
END = "\n"


def _marked(token: str) -> str:
    return token.removesuffix(WORD_END) + END if token.endswith(WORD_END) else token


class MergeAutomaton:
    """Deterministic automaton whose arcs are tokens and whose paths are BPE segmentations."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        ids = {_marked(t): i for t, i in vocabulary.items()}
        #: Gadgets by left and right token.
        self.gadgets: dict[str, dict[str, int]] = {t: {} for t in ids}
        # per token: the tokens that end (begin) it, longest first, each with the number of the gadget that made it
        ends = {t: ((self.gadgets[t], -1),) for t in ids}
        begins = {t: ((t, -1),) for t in ids}
        for k, (a, b) in enumerate((_marked(a), _marked(b)) for a, b in merges):
            if a not in ids or b not in ids or a + b not in ids:
                raise ValueError(f"merge {k} uses a token that the vocabulary lacks")
            self.gadgets[a][b] = k
            ends[a + b] = ((self.gadgets[a + b], k), *ends[b])
            begins[a + b] = ((a + b, k), *begins[a])
        self.tokens = {t: (i, begins[t], ends[t]) for t, i in ids.items()}
        #: The longest token that begins with these ``PREFIX`` characters.
        self.reach: dict[str, int] = {}
        for t in ids:
            if len(t) >= PREFIX:
                self.reach[t[:PREFIX]] = max(len(t), self.reach.get(t[:PREFIX], 0))
        #: The transition table as far as texts have used it: whether one token may follow another.
        self.arcs: dict[int, bool] = {}

    @staticmethod
    def has_arc(ends: tuple, begins: tuple) -> bool:
        """Whether the token with these ``begins`` may follow the one with these ``ends``.

        Goes back in time through the pairs that stood side by side while the
        gadgets were added, and looks for one that took the arc away.
        """
        i = j = 0
        left_until = right_until = NEVER
        (after, left_made), (token, right_made) = ends[0], begins[0]
        while True:
            k = after.get(token)
            # of overlapping pairs the left one merges first, hence < and <=
            if k is not None and k < left_until and k <= right_until:
                return False
            if left_made == right_made == -1:
                return True
            made = left_made
            if left_made >= right_made:
                i, left_until = i + 1, left_made
                after, left_made = ends[i]
            if right_made >= made:
                j, right_until = j + 1, right_made
                token, right_made = begins[j]

    def encode(self, word: str) -> list[int]:
        """Ids on the path that spells ``word`` and its end mark.

        Takes the longest arc that leads on, and a shorter one where the path
        ends early. Only one path reaches a place, so no place is tried twice.
        """
        text, tokens, arcs, reach = word + END, self.tokens, self.arcs, self.reach
        path, starts, blocked = [], [], set()
        at, before, stop = 0, None, min(len(text), reach.get(text[:PREFIX], PREFIX))
        while at < len(text):
            while stop > at:
                token = tokens.get(text[at:stop])
                if token and stop not in blocked:
                    if before is None:
                        break
                    pair = before[0] << 32 | token[0]
                    open_ = arcs.get(pair)
                    if open_ is None:
                        if len(arcs) >= REMEMBERED:
                            arcs.clear()
                        open_ = arcs[pair] = self.has_arc(before[2], token[1])
                    if open_:
                        break
                stop -= 1
            if stop > at:
                path.append(token)
                starts.append(at)
                before, at = token, stop
                stop = min(len(text), at + reach.get(text[at:at + PREFIX], PREFIX))
            elif path:
                blocked.add(at)
                path.pop()
                before = path[-1] if path else None
                at, stop = starts.pop(), at - 1
            else:
                raise ValueError(f"no segmentation of {word[:40]!r}")
        return [token[0] for token in path]


class BpeCodec:
    """Encodes white-space separated chunks; remembers the frequent ones."""

    def __init__(self, tokenizer_text: str):
        model = json.loads(tokenizer_text)
        if model["model"]["type"] != "BPE" or model["model"].get("end_of_word_suffix") != WORD_END or model.get("decoder"):
            raise ValueError("only BPE files with word ends and without a decoder are supported")
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["model"]["merges"]]
        self.splitter = WordSplitter(tokenizer_text)
        self.automaton = MergeAutomaton(model["model"]["vocab"], merges)
        self.labels = {i: t for t, i in [*model["model"]["vocab"].items(), *self.splitter.special.items()]}
        self.chunks: dict[str, tuple[int, str, str]] = {}
        self.packed: dict[str, bytes] = {}
        self.words: dict[str, tuple[int, ...]] = {}

    def encode_chunk(self, chunk: str) -> list[int]:
        out = []
        for piece in self.splitter.split(chunk):
            ids = [piece] if isinstance(piece, int) else self.words.get(piece)
            if ids is None:
                ids = tuple(self.automaton.encode(piece))
                if len(piece) <= 64:
                    if len(self.words) >= REMEMBERED:
                        self.words.clear()
                    self.words[piece] = ids
            out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        """The arc labels joined by a space, as for any file without a decoder."""
        return " ".join([self.labels[i] for i in ids])

    def chunk(self, chunk: str) -> tuple[int, str, str]:
        """Number of tokens, their ids as text, and their labels."""
        found = self.chunks.get(chunk)
        if found is None:
            ids = self.encode_chunk(chunk)
            found = len(ids), " ".join(map(str, ids)), self.decode(ids)
            if len(chunk) <= 64:
                if len(self.chunks) >= REMEMBERED:
                    self.chunks.clear()
                self.chunks[chunk] = found
        return found

    def pack(self, chunk: str) -> bytes:
        """The ids alone, as 32-bit numbers; they take a fraction of the memory of their text and labels."""
        found = self.packed.get(chunk)
        if found is None:
            found = array("i", self.encode_chunk(chunk)).tobytes()
            if len(chunk) <= 64:
                if len(self.packed) >= REMEMBERED:
                    self.packed.clear()
                self.packed[chunk] = found
        return found


_codecs: dict[str, BpeCodec] = {}


def codec_for(tokenizer_text: str) -> BpeCodec:
    """One codec per Python worker and tokenizer, kept between tasks."""
    key = hashlib.sha256(tokenizer_text.encode()).hexdigest()
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = BpeCodec(tokenizer_text)
    return _codecs[key]


def _per_text(texts: pa.Array, codec: BpeCodec):
    """Number of tokens, ids and labels of each text."""
    words, bounds = split_words(texts)
    codes, vocabulary = distinct_words(words)
    counts, ids, labels = (np.array(x, dtype=kind) for x, kind in zip(
        zip(*[codec.chunk(w) for w in vocabulary]) if vocabulary else ([], [], []), (np.int64, object, object)))
    if len(counts) and not counts.all():  # chunks of other white space only
        filled = counts[codes] > 0
        bounds = np.concatenate([[0], np.cumsum(filled)])[bounds]
        codes = codes[filled]
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        own = codes[start:end]
        yield int(counts[own].sum()), " ".join(ids[own].tolist()), " ".join(labels[own].tolist())


def round_trip(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode every text, decode the ids, and return ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The ids are hashed as decimal numbers joined by a space. A null or empty
    text has no tokens.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def run(batches):
        codec = codec_for(shared.value)
        for batch in batches:
            for part in slices(batch, "text", PIECE_BYTES):
                rows = [(n, hashlib.sha256(i.encode()).hexdigest(), hashlib.sha256(t.encode()).hexdigest())
                        for n, i, t in _per_text(part.column("text"), codec)]
                counts, ids, decoded = zip(*rows)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "n_tokens": pa.array(counts, pa.int64()),
                    "ids_sha256": pa.array(ids, pa.string()), "decoded_sha256": pa.array(decoded, pa.string())})

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_texts(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``documents`` with ``token_ids`` and what they decode to, ``decoded``, in place of ``text``; others stay."""
    shared = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    source = documents.drop("token_ids", "decoded")
    kept = [f for f in source.schema if f.name != "text"]
    schema = StructType(list(kept)).add("token_ids", ArrayType(IntegerType())).add("decoded", StringType())

    def run(batches):
        codec = codec_for(shared.value)
        for batch in batches:
            for part in slices(batch, "text", PIECE_BYTES):
                words, bounds = split_words(part.column("text"))
                codes, vocabulary = distinct_words(words)
                found = list(map(codec.pack, vocabulary))
                flat = np.frombuffer(b"".join(found), np.int32)
                counts = np.fromiter(map(len, found), np.int64, len(found)) // flat.itemsize
                starts = np.cumsum(counts) - counts
                ids = flat[gather(starts[codes], counts[codes])]
                ends = np.concatenate([[0], np.cumsum(sums(counts[codes], bounds))])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                decoded = [codec.decode(ids[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([*[part.column(f.name) for f in kept], lists, pa.array(decoded, pa.string())], names=schema.names)

    return source.mapInArrow(run, schema)
