"""Language-model scores of whole documents: a gated recurrent network over corpus-wide word counts.

Word counts come from all training documents. The network gives the next
word's class, and for frequent words the word; a rare word's share within its
class follows its count, and each class keeps room for one unseen word. Both
parts together are a probability distribution over the next word.

The network learns from every training document. In each pass all tasks start
from the same weights and read their own documents; the mean of what they
learnt, weighted by their tokens, is where the next pass starts. Words that make up a millionth of all tokens or more, of which there
are a million at most, go to every task with their counts; occurrences of all
other words meet their counts in a join, where no word can be hot.

A-Z are lower-cased, ASCII white space separates words, and every document ends
with one end token. A null or empty text is that token alone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.gru import FREQUENT, PASSES, RARE_CLASSES, GatedNetwork, pace
from ledgerline.llm.words import LOWER_ASCII, recode, slices, split_words, sums
from ledgerline.sources.storage import materialize

#: A word is shared when it has at least one in so many tokens; also the most words that can be shared.
SHARED_WORDS = 1_000_000
#: Tokens that a task learns from, about; far fewer make poor weights.
TASK_TOKENS = 2_000_000
#: Bytes of text in one row of codes, so that rows can be dealt evenly to the tasks.
CODED_BYTES = 1 << 20
#: Bytes of codes that are learnt from at a time, two for each token.
PIECE_BYTES = 4 << 20
#: Parts in which the weights are averaged.
WEIGHT_PARTS = 32
#: Marks a document's last code.
LAST = 1 << 15
SMOOTHING = 0.1
#: The end token in the table of counts; no word can hold white space.
END = "\n"


def tokens_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(recode(texts, LOWER_ASCII))


def rare_class(words: pa.Array) -> np.ndarray:
    """Class of a rare word, from its first two bytes."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
    data = np.concatenate([np.frombuffer(words.buffers()[2] or b"", np.uint8), [0, 0]]).astype(np.int64)
    second = np.where(np.diff(offsets) > 1, data[offsets[:-1] + 1], 0)
    return (data[offsets[:-1]] * 7 + second * 13) % RARE_CLASSES


def count_words(documents: DataFrame) -> DataFrame:
    """``word, n``: how often each word and the end token occur in ``documents``."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                counted = pc.value_counts(tokens_of(part.column("text"))[0])
                yield pa.RecordBatch.from_pydict({
                    "word": pa.concat_arrays([counted.field("values"), pa.array([END])]),
                    "n": pa.concat_arrays([counted.field("counts"), pa.array([part.num_rows], pa.int64())])})

    return documents.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """``shared``: frequent words, most frequent first, and ``counts``; the end token is among them."""

    shared: pa.Array
    counts: np.ndarray
    total: int
    distinct: int
    class_mass: np.ndarray
    network: GatedNetwork

    def look_up(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """All tokens with each text's end token, the bounds of the texts, and the rank (-1: not shared) and code of each."""
        words, bounds = tokens_of(texts)
        ends = bounds[1:]
        ranks = pc.fill_null(pc.index_in(words, value_set=self.shared), -1).to_numpy(zero_copy_only=False)
        codes = np.where((ranks >= 0) & (ranks < FREQUENT), ranks, FREQUENT + rare_class(words))
        end_rank = pc.index_in(pa.scalar(END), value_set=self.shared).as_py()
        end_rank = -1 if end_rank is None else end_rank
        end_code = end_rank if 0 <= end_rank < FREQUENT else FREQUENT + int(rare_class(pa.array([END]))[0])
        return words, bounds + np.arange(len(bounds)), np.insert(ranks, ends, end_rank), np.insert(codes, ends, end_code)


def coded(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``codes``: the codes of all tokens of ``documents`` as 16-bit numbers, many documents in a row."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", CODED_BYTES):
                _, bounds, _, codes = shared.value.look_up(part.column("text"))
                codes = codes.astype(np.uint16)
                codes[bounds[1:] - 1] |= LAST
                yield pa.RecordBatch.from_pydict({"codes": pa.array([codes.tobytes()], pa.binary())})

    return documents.select("text").mapInArrow(run, "codes binary")


def learn_pass(codes: DataFrame, network: GatedNetwork, rate: float) -> int:
    """Let ``network`` learn once from all ``codes``; returns how many there were."""
    shared = codes.sparkSession.sparkContext.broadcast(network)

    def pieces(batches):
        for batch in batches:
            for part in slices(batch, "codes", PIECE_BYTES):
                flat = np.frombuffer(b"".join(part.column("codes").to_pylist()), np.uint16)
                yield (flat & (LAST - 1)).astype(np.int64), flat >= LAST

    def learn(batches):
        own = GatedNetwork()
        own.set_weights(shared.value.flat_weights())
        n = own.learn(pieces(batches), rate)
        if n:
            parts = np.array_split(own.flat_weights(), WEIGHT_PARTS)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(range(WEIGHT_PARTS), pa.int32()), "n": pa.array([n] * WEIGHT_PARTS, pa.int64()),
                "weights": pa.array([p.tobytes() for p in parts], pa.binary())})

    def average(batches):
        total: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for part, n, weights in zip(*(c.to_pylist() for c in batch.columns)):
                before, added = total.get(part, (0, 0.0))
                total[part] = before + n, added + n * np.frombuffer(weights, np.float32).astype(np.float64)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(total, pa.int32()), "n": pa.array([n for n, _ in total.values()], pa.int64()),
            "weights": pa.array([(w / n).astype(np.float32).tobytes() for n, w in total.values()], pa.binary())})

    schema = "part int, n long, weights binary"
    rows = sorted(codes.mapInArrow(learn, schema).repartition("part").mapInArrow(average, schema).collect())
    if not rows:
        return 0
    network.set_weights(np.frombuffer(b"".join(r.weights for r in rows), np.float32))
    return rows[0].n


def fit(documents: DataFrame, counts: DataFrame) -> LanguageModel:
    """Fit to training ``documents`` whose word ``counts`` are given."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    rows = sorted(counts.where((F.col("n") * SHARED_WORDS >= total) | (F.col("word") == END)).collect(), key=lambda r: (-r.n, r.word))
    frequent = [r.word for r in rows[:FREQUENT]]

    def masses(batches):
        known = pa.array(frequent, pa.string())
        for batch in batches:
            rare = pc.invert(pc.is_in(batch.column("word"), value_set=known))
            words, n = batch.column("word").filter(rare), batch.column("n").filter(rare).to_numpy()
            mass = np.bincount(rare_class(words), n + SMOOTHING, RARE_CLASSES)
            yield pa.RecordBatch.from_pydict({"rare": pa.array(np.arange(RARE_CLASSES)), "mass": pa.array(mass)})

    mass = np.full(RARE_CLASSES, SMOOTHING)
    for rare, found in counts.mapInArrow(masses, "rare long, mass double").groupBy("rare").agg(F.sum("mass")).collect():
        mass[rare] += found
    model = LanguageModel(pa.array([r.word for r in rows], pa.string()), np.array([r.n for r in rows], np.float64), total, distinct, mass, GatedNetwork())
    codes = materialize(coded(documents, model).repartition(max(1, math.ceil(total / TASK_TOKENS))))
    for number in range(PASSES if total else 0):
        learn_pass(codes, model.network, pace(number))
    return model


def score_documents(documents: DataFrame, is_training: Column) -> DataFrame:
    """Score every document after learning from those where ``is_training`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``:
    ``base_score`` is the log10 probability under smoothed word counts alone,
    ``score`` that of the model.
    """
    training = documents.where(is_training)
    counts = materialize(count_words(training))
    model = fit(training, counts)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    ln10 = math.log(10)

    def run(batches):
        model = shared.value
        weight = np.append(np.log10(model.counts + SMOOTHING), 0.0)  # the last is for words that aren't shared
        log_mass = np.log10(model.class_mass)
        for batch in batches:
            for part in slices(batch, "text"):
                words, bounds, ranks, codes = model.look_up(part.column("text"))
                rare = codes >= FREQUENT
                within = np.where(rare, weight[ranks] - log_mass[np.where(rare, codes - FREQUENT, 0)], 0.0)
                score = model.network.score(codes, bounds) / ln10 + sums(within, bounds)
                own = np.ones(len(codes), bool)
                own[bounds[1:] - 1] = False  # end tokens
                apart = ranks[own] < 0
                offsets = np.concatenate([[0], np.cumsum(apart)])[bounds - np.arange(len(bounds))]
                yield pa.RecordBatch.from_pydict({
                    "row": part.column("row"), "doc_id": part.column("doc_id"), "n_tokens": pa.array(np.diff(bounds)),
                    "known": pa.array(sums(ranks >= 0, bounds)), "base": pa.array(sums(weight[ranks], bounds)), "model": pa.array(score),
                    "others": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.filter(pa.array(apart)))})

    scored = materialize(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        run, "row long, doc_id long, n_tokens long, known long, base double, model double, others array<string>"))
    found = scored.select("row", F.explode("others").alias("word")).join(counts, "word", "left")
    rest = found.groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("weight"))
    weight = F.coalesce("weight", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base") + weight - F.col("n_tokens") * math.log10(model.total + SMOOTHING * (model.distinct + 1))).alias("base_score"),
        (F.col("model") + weight).alias("score"))
