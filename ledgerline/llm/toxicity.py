"""Toxic spans by a linear-chain conditional random field, and a score per document.

Labels exist for documents only. Their tokens get labels first: a word form
(the word or its first letters) that stands in toxic documents far more often
than chance allows marks the tokens that carry it. The field then learns from
these labelled tokens: word forms speak for or against a toxic token, and
transitions say how spans start and go on. Forward-backward gives every token a
probability; their sum, calibrated on documents the field has not seen, is
the document's score, and likely tokens are its offending offsets.

Fitting takes at most ``SAMPLE`` documents of each label, chosen by a hash of
their ids, and of these the texts of up to ``LONGEST`` bytes. Everything else
runs over all documents and whole texts.
"""

from __future__ import annotations

import re
import zlib
from array import array
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import distinct_words, gather, slices, split_words, sums

SAMPLE, LONGEST = 3000, 1 << 16
#: Bytes of text that are scored at once; every word of it takes many times its size in numbers.
SCORED_BYTES = 2 << 20
BUCKETS = 1 << 20
#: In fitting, longer texts are several chains, and so many tokens are handled at a time.
CHAIN_TOKENS, BLOCK_TOKENS = 512, 400_000
FORM_LENGTHS = (4, 5, 6, 7)
REMEMBERED = 100_000
LIKELY = 0.5
THRESHOLD = 0.7
_EDGES = re.compile(r"^\W+|\W+$")
_TOKEN = re.compile(r"[^\x20\x09-\x0D]+")


def word_forms(token: str) -> list[str]:
    """The bare word in lower case and its first letters, longest last."""
    word = _EDGES.sub("", token.lower())
    return [word + "$", *[word[:n] for n in FORM_LENGTHS if len(word) >= n]] if word else []


def _buckets(token: str) -> list[int]:
    return [zlib.crc32(f.encode()) % BUCKETS for f in word_forms(token)]


def chain(odds: np.ndarray, bounds: np.ndarray, start: float, stay: float):
    """Forward and backward odds of the toxic label at every token, one chain per text.

    ``odds`` holds each token's own odds, ``start`` and ``stay`` the factors for
    entering a toxic span and for going on with it. All texts advance together.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = bounds[:-1][order], lengths[order]
    forward, backward = np.empty_like(odds), np.empty_like(odds)
    active = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), side="right")
    before = np.zeros(len(lengths))
    for step, n in enumerate(active.tolist()):
        at = first[:n] + step
        before = before[:n]
        before = odds[at] * (start + stay * before) / (1 + before)
        forward[at] = before
    last = first + lengths - 1
    after = np.ones(len(lengths))
    for step, n in enumerate(active.tolist()):
        at, after = last[:n] - step, after[:n]
        if step:
            ahead = odds[at + 1] * after
            after = (1 + stay * ahead) / (1 + start * ahead)
        backward[at] = after
    return forward, backward


@dataclass
class ToxicityModel:
    weights: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS))
    bias: float = -6.0
    start: float = 0.0
    stay: float = 0.0
    calibration: tuple[float, float] = (0.0, -3.0)
    odds: dict[str, float] = field(default_factory=dict)

    def token_odds(self, token: str) -> float:
        found = self.odds.get(token)
        if found is None:
            found = float(np.exp(np.clip(self.bias + sum(self.weights[b] for b in _buckets(token)), -20, 20)))
            if len(token) <= 64:
                if len(self.odds) >= REMEMBERED:
                    self.odds.clear()
                self.odds[token] = found
        return found

    def tag(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each token is toxic, and where each text's tokens begin."""
        words, bounds = split_words(texts)
        codes, vocabulary = distinct_words(words)
        odds = np.fromiter(map(self.token_odds, vocabulary), np.float64, len(vocabulary))[codes]
        forward, backward = chain(odds, bounds, np.exp(self.start), np.exp(self.stay))
        joint = forward * backward
        return joint / (1 + joint), bounds

    def score(self, marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        slope, offset = self.calibration
        return 1 / (1 + np.exp(-(offset + slope * _evidence(marginals, bounds))))


def _evidence(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.log(sums(marginals ** 2, bounds) + 0.01) - np.log(0.01)  # squared: many faint doubts are no evidence


def distinct_samples(rows: list[tuple[str, int]]) -> list[tuple[str, int]]:
    """``rows`` without texts that mostly repeat five-word runs of earlier ones."""
    seen: set[int] = set()
    out = []
    for text, label in rows:
        words = text.split()
        runs = {h for i in range(max(1, len(words) - 4)) if (h := zlib.crc32(" ".join(words[i:i + 5]).encode())) % 8 == 0}
        if len(runs & seen) * 3 <= len(runs) and not (runs and runs <= seen):
            out.append((text, label))
        seen |= runs
    return out


def telling_forms(forms: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Which word forms stand in toxic texts too often for chance; ``forms`` has those of each text.

    The bound holds over all forms together: under fair dealing not one form in
    a hundred such samples would pass.
    """
    hits, clean = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for own, label in zip(forms, labels):
        (hits if label else clean)[own] += 1
    share, seen = labels.mean(), hits + clean
    rate = np.clip(hits / np.maximum(seen, 1), 1e-9, 1 - 1e-9)
    # Chernoff bound on so many toxic texts among all that hold the form
    surprise = seen * (rate * np.log(rate / share) + (1 - rate) * np.log((1 - rate) / (1 - share)))
    return (rate >= 0.9) & (surprise > np.log(100 * (np.count_nonzero(seen) + 1)))


def fit(rows: list[tuple[str, int]], steps: int = 40, rate: float = 0.5) -> ToxicityModel:
    """Fit the field to ``(text, toxic)`` rows; every fifth one only calibrates the score."""
    rows = distinct_samples(rows)
    model = ToxicityModel()
    learn, check = [r for i, r in enumerate(rows) if i % 5], rows[::5]
    labels = np.array([label for _, label in learn])
    if len(set(labels.tolist())) < 2:
        return model
    words, bounds = split_words(pa.array([t for t, _ in learn]))
    codes, vocabulary = distinct_words(words)
    flat, sizes = array("i"), np.zeros(len(vocabulary), np.int64)
    for k, word in enumerate(vocabulary):
        own = _buckets(word)
        flat.extend(own)
        sizes[k] = len(own)
    bucket_of = np.frombuffer(flat, np.int32)
    starts = np.cumsum(sizes) - sizes
    word_of = np.repeat(np.arange(len(vocabulary), dtype=np.int32), sizes)
    del words, vocabulary, learn, rows

    def forms(own: np.ndarray) -> np.ndarray:
        own = np.unique(own)
        return np.unique(bucket_of[gather(starts[own], sizes[own])])

    telling = telling_forms([forms(codes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], labels)
    marked = np.bincount(word_of, telling[bucket_of], len(sizes)) > 0
    gold = marked[codes] & np.repeat(labels == 1, np.diff(bounds))
    chains = np.unique(np.concatenate([bounds, *[np.arange(a, b, CHAIN_TOKENS) for a, b in zip(bounds[:-1], bounds[1:])]]))
    cuts = np.unique([*np.searchsorted(chains, np.arange(0, len(codes), BLOCK_TOKENS)), len(chains) - 1])

    values = np.concatenate([model.weights, [model.bias, 0.0, 0.0]])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, (bias, start, stay) = values[:BUCKETS], values[BUCKETS:]
        odds = np.exp(np.clip(bias + np.bincount(word_of, weights[bucket_of], len(sizes)), -20, 20))
        by_word, moves = np.zeros(len(sizes)), np.zeros(2)
        for first, end in zip(cuts[:-1], cuts[1:]):
            block = slice(chains[first], chains[end])
            error, moved = _errors(odds[codes[block]], gold[block], chains[first:end + 1] - chains[first], np.exp(start), np.exp(stay))
            by_word += np.bincount(codes[block], error, len(sizes))
            moves += moved
        slope = np.concatenate([np.bincount(bucket_of, by_word[word_of], BUCKETS), [by_word.sum(), *moves]]) / max(1, int(gold.sum())) + 1e-4 * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        values = values - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    model.weights = values[:BUCKETS]
    model.bias, model.start, model.stay = values[BUCKETS:].tolist()
    marginals, at = model.tag(pa.array([t for t, _ in check]))
    model.calibration = _logistic(_evidence(marginals, at), np.array([label for _, label in check]))
    model.odds = {}
    return model


def _errors(odds: np.ndarray, gold: np.ndarray, bounds: np.ndarray, start: float, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """Expected minus true labels of each token, and the same for both kinds of transition."""
    forward, backward = chain(odds, bounds, start, stay)
    joint = forward * backward
    inner = np.ones(len(odds), bool)  # tokens with one after them in the same chain
    inner[bounds[1:] - 1] = False
    at = np.flatnonzero(inner)
    ahead = odds[at + 1] * backward[at + 1]
    into, on = start * ahead, forward[at] * stay * ahead
    total = 1 + into + forward[at] + on
    true = np.array([np.sum(~gold[at] & gold[at + 1]), np.sum(gold[at] & gold[at + 1])])
    return joint / (1 + joint) - gold, np.array([(into / total).sum(), (on / total).sum()]) - true


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic curve, by Newton steps."""
    design = np.stack([x, np.ones_like(x)], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        beta -= np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 0.05 * np.eye(2), design.T @ (p - y) + 0.05 * beta)
    return float(beta[0]), float(beta[1])


def fit_from_tables(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit from ``labels`` (``doc_id, toxic``), with at most ``sample`` documents of each label."""
    rows = []
    for label in (0, 1):
        ids = labels.where(F.col("toxic") == label).select(F.col("doc_id").alias("_id")).distinct()
        ids = ids.orderBy(F.xxhash64("_id"), "_id").limit(sample)
        texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.octet_length("text") <= LONGEST)
        found = texts.join(F.broadcast(ids), F.col("doc_id") == F.col("_id")).select("doc_id", "text")
        rows += [(i, text, label) for i, text in found.collect()]
    rows.sort(key=lambda r: (zlib.crc32(str(r[0]).encode()), r[0]))
    return fit([(text, label) for _, text, label in rows])


def toxic_spans(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` and the character ``spans`` of likely toxic tokens; an empty text has none."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", SCORED_BYTES):
                marginals, bounds = shared.value.tag(part.column("text"))
                likely = marginals > LIKELY
                texts, spans = part.column("text"), [[] for _ in range(part.num_rows)]
                for k in np.flatnonzero(sums(likely, bounds)).tolist():
                    tokens = zip(_TOKEN.finditer(texts[k].as_py()), likely[bounds[k]:bounds[k + 1]])
                    spans[k] = [{"start": m.start(), "end": m.end()} for m, is_toxic in tokens if is_toxic]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "score": pa.array(shared.value.score(marginals, bounds)),
                    "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))})

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, spans array<struct<start:int,end:int>>")


def remove_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` without those that score ``threshold`` or more, all columns as they are."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", SCORED_BYTES):
                yield part.filter(pa.array(shared.value.score(*shared.value.tag(part.column("text"))) < threshold))

    return documents.mapInArrow(run, documents.schema)
