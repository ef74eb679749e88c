import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerline.llm import gru
from ledgerline.llm import language_model, quality, toxicity
from ledgerline.llm.gru import FREQUENT, GatedNetwork

WORDS = ["river", "stone", "cloud", "paper", "green", "walks", "under", "seven"]


def prose(rng, n=60):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n)) + "."


def test_quality_separates_shouting_from_prose(spark, documents, nothing):
    rng = random.Random(1)
    rows = [(i, prose(rng).upper().replace(" ", "!! ") if i % 4 == 0 else prose(rng), int(i % 4 != 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    statistics = quality.document_statistics(table)
    model = quality.fit(statistics.join(table.where("doc_id < 300").select("doc_id", "label"), "doc_id"))
    scores = {r.doc_id: r.score for r in quality.score(statistics, model).collect()}
    assert np.mean([(scores[i] >= 0.7) == label for i, _, label in rows[300:]]) > 0.95
    assert all(0 <= r.score <= 1 for r in quality.score(quality.document_statistics(documents), model).collect())
    assert quality.score(quality.document_statistics(nothing), quality.fit(statistics.withColumn("label", F.lit(None).cast("int")))).count() == 0


def test_toxic_words_are_learned_from_document_labels(spark, documents):
    rng = random.Random(2)
    rows = []
    for i in range(900):  # "grumblet" stands for an insult, made up for this test
        words = prose(rng).split()
        if i % 3 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), "Grumblet" + rng.choice(["s", "ed", "ing"]) + ",")
        rows.append((" ".join(words), int(i % 3 == 0)))
    model = toxicity.fit(rows[:700])
    table = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows[700:])], "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.toxic_spans(table, model).collect()}
    assert np.mean([(found[i].score >= 0.7) == label for i, (_, label) in enumerate(rows[700:])]) > 0.97
    spans = [rows[700 + i][0][s.start:s.end] for i, r in found.items() for s in r.spans]
    assert len(spans) > 100 and np.mean([s.startswith("Grumblet") for s in spans]) > 0.95
    assert toxicity.toxic_spans(documents, model).count() == documents.count()
    assert toxicity.remove_toxic(documents, toxicity.fit([])).count() == documents.count()


def test_chain_marginals_equal_enumeration():
    odds, start, stay = np.array([0.3, 2.0, 0.1, 1.5]), 0.2, 3.0
    forward, backward = toxicity.chain(odds, np.array([0, 0, 4, 4]), start, stay)
    joint = forward * backward
    total, ones = 0.0, np.zeros(4)
    for code in range(16):
        y = [code >> k & 1 for k in range(4)]
        weight = np.prod([o for o, on in zip(odds, y) if on]) * np.prod([(stay if a else start) if b else 1 for a, b in zip([0, *y], y)])
        total, ones = total + weight, ones + weight * np.array(y)
    assert np.allclose(joint / (1 + joint), ones / total)


def test_network_is_a_distribution_and_learns_an_order():
    network, codes = GatedNetwork(), np.tile([5, 900, FREQUENT + 3, 70], 4000)
    network.fit(codes, np.zeros(len(codes), bool), streams=8)
    state = np.ones((1, 16), np.float32)
    every, _ = network.log_probability(np.repeat(state, FREQUENT + 32, axis=0), np.arange(FREQUENT + 32))
    assert abs(np.exp(every.astype(float)).sum() - 1) < 1e-4
    right, wrong = network.score(np.array([5, 900, FREQUENT + 3, 70, 5, 70, 900, 5]), np.array([0, 4, 8]))
    assert right > wrong


def test_language_model_counts_match_a_direct_count(documents, nothing, monkeypatch):
    monkeypatch.setattr(language_model, "SHARED_WORDS", 1000)  # most words then go through the join
    rows = {r.doc_id: r for r in language_model.score_documents(documents, F.col("doc_id") != 3).collect()}
    words, bounds = language_model.tokens_of(pa.array([r.text for r in documents.orderBy("doc_id").collect()], pa.string()))
    texts = [words[a:b].to_pylist() + ["\n"] for a, b in zip(bounds[:-1], bounds[1:])]
    counts = {}
    for word in (w for i, t in enumerate(texts) if i != 3 for w in t):
        counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for i, text in enumerate(texts):
        base = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in text)
        assert np.isclose(rows[i].base_score, base) and rows[i].train_tokens == total
        assert (rows[i].n_tokens, rows[i].n_known) == (len(text), sum(w in counts for w in text))
    assert language_model.score_documents(nothing, F.lit(True)).count() == 0


def test_network_learns_from_every_training_document(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TASK_TOKENS", 20_000)  # several tasks
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.concat(F.lit("river stone "), F.col("id").cast("string")).alias("text")).repartition(3)
    learnt, learn_pass = [], language_model.learn_pass
    monkeypatch.setattr(language_model, "learn_pass", lambda *a: learnt.append(learn_pass(*a)))
    model = language_model.fit(docs, language_model.count_words(docs))
    assert learnt == [6000 * 4] * 3
    assert not np.allclose(model.network.flat_weights(), GatedNetwork().flat_weights())


def test_slopes_of_the_network_equal_small_differences():
    rng, net = np.random.default_rng(3), gru.GatedNetwork()
    net.weights = {k: w.astype(np.float64) for k, w in net.weights.items()}
    net.weights["class_bias"][:2] = 90, -90  # so far apart that exponentials need a top for each row
    states, codes = rng.standard_normal((12, gru.HIDDEN)), np.array([0, 1, 64, 65, 700, 700, 2047, 2048, 2079, 3, 64, 1])
    slopes = {k: np.zeros_like(w) for k, w in net.weights.items()}
    before, slope = net.log_probability(states, codes, slopes)
    assert np.allclose(before, net.log_probability(states, codes)[0])

    def change(array, at):
        array[at] += 1e-5
        after = net.log_probability(states, codes)[0].sum()
        array[at] -= 1e-5
        return (before.sum() - after) / 1e-5

    assert np.isclose(change(states, (4, 2)), slope[4, 2], atol=1e-3)
    for name, at in {"classes": (3, 1), "class_bias": 10, "words": (1, 5, 0), "word_bias": (10, 60)}.items():
        assert np.isclose(change(net.weights[name], at), slopes[name][at], atol=1e-3)
