"""Each operator applied to a folder of tables, returning one row per document.

Texts, spans and files are the operators' own outputs; these jobs condense
them to counts and digests, so that two runs can be compared without storing
the corpus twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    clusters, copies, language_model, leaks, lines, merge_automaton, near_copies, personal_data, piece_counts, quality,
    token_files, toxicity,
)
from ledgerline.sources.raw import read_raw
from ledgerline.sources.storage import materialize, work_dir

#: Ends every document in the token files.
END_OF_DOCUMENT = 2


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = leaks.leak_report(read_raw(spark, root, "documents"), read_raw(spark, root, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that each document loses because an earlier document holds them."""
    documents = read_raw(spark, root, "documents").select("doc_id", "text")
    kept = lines.apply_drops(documents, lines.dropped_lines(documents))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The document that stands for each group of equal texts."""
    return copies.copy_groups(read_raw(spark, root, "documents"))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """BPE ids of each text and what they decode to."""
    return merge_automaton.round_trip(read_raw(spark, root, "documents"))


def token_layout(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files, read them back, and say where each document lies."""
    path = work_dir(spark, "tokens")
    token_files.write_token_files(read_raw(spark, root, "documents"), path, END_OF_DOCUMENT)
    return token_files.read_token_files(spark, path)


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of greedy word pieces of each text."""
    return piece_counts.count_tokens(read_raw(spark, root, "documents"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of texts that share four fifths of their word pairs."""
    return near_copies.near_copy_groups(read_raw(spark, root, "documents"), size=2)


def _part(folds: int):
    """Splits documents into ``folds`` parts by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each text is a good one; a quarter of the labels is held out from fitting."""
    statistics = materialize(quality.document_statistics(read_raw(spark, root, "documents")))
    held_out = _part(4) == 2
    labels = read_raw(spark, root, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(statistics.join(labels, "doc_id"))
    return quality.score(statistics, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each text is toxic; a third of the labels is held out from fitting."""
    documents = read_raw(spark, root, "documents")
    held_out = _part(3) == 1
    model = toxicity.fit_from_tables(documents, read_raw(spark, root, "labels").where(~held_out))
    return toxicity.toxic_spans(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of each text under word counts and under the recurrent model; a tenth is held out."""
    held_out = _part(10) == 0
    scored = language_model.score_documents(read_raw(spark, root, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of each embedding vector, and how tight the clusters are."""
    found = clusters.cluster_vectors(read_raw(spark, root, "embeddings"))
    numbers = range(len(found.centroids))

    def of_cluster(values: list, kind: str):
        return F.element_at(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster") + 1) if values else F.lit(None).cast(kind)

    return found.assigned.select(
        "vec_id", "cluster", "distance", of_cluster(found.inertia, "bigint").alias("cluster_inertia"),
        F.lit(sum(found.inertia)).cast("bigint").alias("inertia"),
        of_cluster([found.digest(i) for i in numbers], "string").alias("centroid_sha256"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each text holds personal data: counts and digest of the usual spellings, and all spans with the unusual ones."""
    documents = read_raw(spark, root, "documents")
    found = personal_data.personal_data(documents, personal_data.fit(documents))

    def listed(spans):
        kinds = F.array(*map(F.lit, personal_data.KINDS))
        in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s.start, F.array_position(kinds, s.kind), s.end, s.kind.alias("kind"))))
        return F.array_join(F.transform(in_order, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(F.col("found")), 256).alias("base_sha256"),
                        listed(F.concat("found", "added")).alias("spans"))
