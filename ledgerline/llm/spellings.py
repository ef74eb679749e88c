"""Spelling variants of words over a whole corpus, with DataFrame functions only.

Two words are near when one inserted, deleted or replaced letter turns one into
the other. A word is cut into two disjoint chunks, its halves. One edit leaves
one of them as it is and moves it by one place at most, so the other word holds
that chunk among its positional grams: the first half where it was, the second
moved by the difference in length. Only words that share such a chunk meet, and
only pairs that are really one edit apart stay.

Words are counted before they are compared, so a frequent word is one row like
any other. Texts and words that are null or empty have no words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.storage import materialize

#: Letters as they stand in words: A-Z, a-z and the Latin-1 letters.
WORD = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT = 6, 5
#: A word's usual form is so many times as frequent.
RATIO = 5


def lower_ascii(word: Column) -> Column:
    """``word`` with A-Z in lower case; other letters keep their case."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def words_of(documents: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of letters in ``text``, A-Z in lower case."""
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    return runs.select("doc_id", lower_ascii(F.col("word")).alias("word"))


def count_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` for words with so many letters and occurrences."""
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= min_count)


def near_words(counts: DataFrame) -> DataFrame:
    """``a, a_n, b, b_n`` for every two words of ``counts`` that are one edit apart, each pair once.

    ``a`` is the shorter word, or the smaller one of equal length.
    """
    sized = counts.select("word", "n", F.length("word").alias("size")).where("size > 0")

    def parts(size: Column, moved: Column) -> Column:
        """Both halves of a word of ``size`` letters, as they stand in this word."""
        half = F.floor(size / 2).cast("int")
        first, second = F.substring("word", F.lit(1), half), F.substring("word", half + moved + 1, size - half)
        return F.array(*[F.struct(size.alias("size"), F.lit(k).alias("half"), text.alias("chunk"))
                         for k, text in enumerate((first, second))])

    none = F.lit(0)
    chunks = sized.select(F.explode(parts(F.col("size"), none)).alias("part"), F.col("word").alias("a"), F.col("n").alias("a_n"))
    grams = sized.select(
        F.explode(F.concat(parts(F.col("size"), none), parts(F.col("size") - 1, F.lit(1)))).alias("part"),
        F.col("word").alias("b"), F.col("n").alias("b_n"))
    half = F.floor(F.col("part.size") / 2).cast("int")
    # a pair that shares both chunks already met by the first
    once = (F.col("part.half") == 0) | (F.substring("a", F.lit(1), half) != F.substring("b", F.lit(1), half))
    ordered = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    return chunks.join(grams, "part").where(once & ordered & (F.levenshtein("a", "b", 1) == 1)).drop("part")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``word, form`` links, followed to their end.

    Each step doubles the links that a row spans. A form is ``RATIO`` times as
    frequent as its word, so no path is long.
    """
    reached = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = materialize(reached.join(ahead, "root", "left").select("word", "root", "further"))
        reached = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where("further IS NOT NULL").isEmpty():
            return reached


def spelling_variants(counts: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``counts`` (``word, n``; each word once).

    ``form`` is the most frequent near word, of equals the first in code-point
    order, if it is ``ratio`` times as frequent; ``root`` is where forms of
    forms end, the word itself without a form.
    """
    counts = materialize(counts.select("word", "n"))
    pairs = near_words(counts).select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), (-F.col("b_n")).alias("rank"), F.col("b").alias("near")),
        F.struct(F.col("b").alias("word"), (-F.col("a_n")).alias("rank"), F.col("a").alias("near")),
    )).alias("pair")).select("pair.*")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct("rank", "near")).alias("best"))
    usual = -F.col("best.rank") >= ratio * F.col("n")
    found = materialize(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n")))
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
