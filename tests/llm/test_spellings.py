import random
import re
from collections import Counter

import pytest

from ledgerline.llm import spellings


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts, ratio):
    out = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit_apart(word, other))
        usual = near and -near[0][0] >= ratio * n
        out[word] = (near[0][1] if usual else None, len(near), -near[0][0] if usual else None)
    rows = {}
    for word, (form, near, form_n) in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        rows[word] = (form, root, counts[word], near, form_n)
    return rows


def variants(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


@pytest.mark.parametrize("letters", ["ab", "aéz"])
def test_variants_equal_all_pairs(spark, letters):
    rng = random.Random(letters)
    words = {"".join(rng.choice(letters) for _ in range(rng.randrange(1, 9))) for _ in range(150)}
    counts = {word: rng.choice([5, 25, 25, 125, 700, 4000]) for word in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert variants(spellings.spelling_variants(table)) == brute_force(counts, spellings.RATIO)


def test_forms_are_followed_through_a_long_chain(spark):
    words = ["b" * i + "a" * (12 - i) for i in range(12)]
    counts = {word: 5 ** (i + 1) for i, word in enumerate(words)}
    found = variants(spellings.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")))
    assert {row[1] for row in found.values()} == {words[-1]} and found[words[0]][0] == words[1]


def test_words_are_counted_over_whole_texts(documents, nothing):
    texts = [r.text or "" for r in documents.collect()]
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    counted = Counter(w.translate(lower) for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", t))
    got = spellings.count_words(spellings.words_of(documents), min_length=2, min_count=2)
    assert {r.word: r.n for r in got.collect()} == {w: n for w, n in counted.items() if len(w) >= 2 and n >= 2}
    assert spellings.spelling_variants(spellings.count_words(spellings.words_of(nothing))).count() == 0
