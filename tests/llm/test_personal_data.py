import random
import re

import numpy as np
import pytest

from ledgerline.llm import personal_data as pii
from ledgerline.llm.span_tagger import SpanTagger, code_points

#: The usual spellings as plain patterns, without care for running time.
PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
         r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if kind == pii.IP and max(int(p) for p in m.group().split(".")) > 255 or kind == pii.PHONE and not 10 <= len(digits) <= 15:
                continue
            if kind == pii.CARD and not (14 <= len(digits) <= 19 and pii.luhn(digits)):
                continue
            found.append((m.start(), kind, m.end()))
    return [(kind, start, end) for start, kind, end in sorted(found)]


def person(rng):
    """One made-up item of each kind, by kind."""
    digits = "".join(rng.choice("0123456789") for _ in range(15))
    return [f"{rng.choice(['ada', 'li.wei', 'josé'])}{rng.randrange(99)}@mail{rng.randrange(9)}.example.com",
            ".".join(str(rng.randrange(256)) for _ in range(4)),
            next(digits + c for c in "0123456789" if pii.luhn(digits + c)),
            f"+{rng.randrange(1, 60)} ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"]


def test_patterns_equal_their_plain_form():
    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choice(["@", ".", "+", "-", " ", "(", "a", "é", "é.b@c.d", "1", "42", "256", "7.7.7.7", "+1 555", "4111 1111"])
                       for _ in range(rng.randrange(30)))
        assert pii.pattern_spans(text) == plain_spans(text)
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")


def test_very_long_texts_take_time_in_proportion():
    assert pii.pattern_spans("a" * 300_000 + " " + "1" * 300_000 + "." * 3 + "@" * 1000) == []


@pytest.fixture(scope="module")
def corpus(spark):
    rng, words = random.Random(8), "the river runs under a green bridge and nobody knows why token version".split()
    rows = []
    for i in range(240):
        text = [rng.choice(words) for _ in range(60)]
        if i % 2:
            text.insert(rng.randrange(60), person(rng)[i // 2 % 4])
        else:
            text.insert(rng.randrange(60), rng.choice(["3.0", "17", "2024", '"7fcb6e114d01bf57"']))
        rows.append((i, " ".join(text), "clash"))
    return spark.createDataFrame(rows, "doc_id long, text string, kind string").repartition(3)


@pytest.fixture(scope="module")
def tagger(corpus):
    return pii.fit(corpus)


def test_unusual_spellings_are_learned_from_usual_ones(spark, corpus, tagger):
    rng, rows, want = random.Random(9), [], {}
    for i in range(200):
        kind = i % 4
        data = pii._rewritten(rng, kind, person(rng)[kind]) if i % 8 < 4 else pii._other_number(rng)
        before = "nobody knows the green river " + "é" * (i % 3)
        rows.append((i, f"{before} {data} under a bridge"))
        want[i] = (pii.KINDS[kind], len(before) + 1, len(before) + 1 + len(data)) if i % 8 < 4 else None
    found = {r.doc_id: [tuple(s) for s in r.added] for r in pii.personal_data(
        spark.createDataFrame(rows, "doc_id long, text string"), tagger).collect()}
    # digits of rewritten cards are drawn anew, so few of them can be real numbers
    hidden = [i for i in want if want[i] and pii.is_sound(i % 4, rows[i][1][want[i][1]:want[i][2]])]
    assert len(hidden) > 60 and np.mean([want[i] in found[i] for i in hidden]) > 0.8
    assert np.mean([found[i] == [] for i in want if want[i] is None]) > 0.95


def test_every_row_is_kept_and_findings_stay(documents, nothing, corpus, tagger):
    texts = {r.doc_id: r.text for r in corpus.collect()}
    for row in pii.personal_data(corpus, tagger).collect():
        spans = [(pii.KINDS.index(s.kind), s.start, s.end) for s in row.found]
        assert spans == plain_spans(texts[row.doc_id])
        assert not any(a.start < f.end and f.start < a.end for a in row.added for f in row.found)
    assert pii.personal_data(documents, tagger).count() == documents.count()
    assert pii.fit(nothing) is None and pii.personal_data(nothing, None).count() == 0


def test_spans_do_not_depend_on_where_windows_end(tagger):
    data = "(415) 555-0132"
    for shift in range(0, 70, 7):
        text = "the river runs 17 " + "1 river " * 8 + "x" * shift + f" call {data} under the bridge"
        added = pii._added(tagger, [text], [[]])[0]
        assert [text[a:b] for kind, a, b in added if kind == pii.PHONE] == [data]


def test_slopes_equal_differences_of_the_loss():
    tagger, rng = SpanTagger(1, seed=3), np.random.default_rng(0)
    tagger.weights = {name: w.astype(np.float64) for name, w in tagger.weights.items()}
    tagger.weights["next"] = rng.normal(0, 1, (3, 3))
    windows, gold = rng.integers(0, 5, (4, 7)), rng.integers(0, 3, (4, 7))

    def loss():
        w, scores, total = tagger.weights, tagger._read(windows)[0].astype(float), 0.0
        for own, tags in zip(scores, gold):
            ahead, true = w["first"] + own[0], w["first"][tags[0]] + own[0, tags[0]]
            for t in range(1, 7):
                ahead = np.logaddexp.reduce(ahead[:, None] + w["next"], axis=0) + own[t]
                true += w["next"][tags[t - 1], tags[t]] + own[t, tags[t]]
            total += np.logaddexp.reduce(ahead) - true
        return total

    scores, read = tagger._read(windows)
    errors, first, moves, _ = tagger._field(scores, gold)
    slopes = tagger._slopes(errors, read) | {"first": first, "next": moves}
    for name, values in tagger.weights.items():
        for _ in range(8):
            at = tuple(int(rng.integers(0, min(size, 5) if name == "symbol" and axis == 1 else size)) for axis, size in enumerate(values.shape))
            old, step = values[at], 1e-3
            values[at] = old + step
            above = loss()
            values[at] = old - step
            assert abs((above - loss()) / (2 * step) - slopes[name][at]) < 1e-4
            values[at] = old


def test_best_path_equals_the_best_of_all_paths():
    tagger, rng = SpanTagger(1), np.random.default_rng(2)
    tagger.weights["next"] = rng.normal(0, 1, (3, 3))
    bounds = np.array([0, 5, 5, 6, 10])
    scores = rng.normal(0, 1, (10, 3))
    found = tagger._best_path(scores, bounds)
    for a, b in zip(bounds[:-1], bounds[1:]):
        paths = [p for p in np.ndindex(*[3] * (b - a)) if all(y != 2 or (i and p[i - 1] > 0) for i, y in enumerate(p))]
        value = lambda p: sum(scores[a + i, y] for i, y in enumerate(p)) + sum(tagger.weights["next"][x, y] for x, y in zip(p, p[1:]))
        assert tuple(found[a:b]) == max(paths, key=value)
    assert len(code_points("a\U0001f600é")) == 3
