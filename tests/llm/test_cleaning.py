import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerline.llm import copies, leaks, lines, near_copies, toxicity
from ledgerline.llm.components import connected_components
from conftest import TEXTS


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_copies_name_the_smallest_id_and_only_the_first_row_stays(documents, nothing):
    groups = by_id(copies.copy_groups(documents, run_rows=1))
    same = {}
    for i, text in enumerate(TEXTS):
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    for ids in same.values():
        assert all((groups[i].keep_id, groups[i].group_size, groups[i].kept) == (ids[0], len(ids), i == ids[0]) for i in ids)
    kept = copies.keep_first_copies(documents)
    assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == sorted(ids[0] for ids in same.values())
    assert copies.copy_groups(nothing).count() == 0


def test_rows_with_one_id_are_told_apart(spark):
    a, b = "one two three four five six seven", "quite another text with seven other words"
    docs = spark.createDataFrame([(3, a), (5, a), (5, b), (7, b), (7, b), (None, a)], "doc_id long, text string")
    for keep in (copies.keep_first_copies, near_copies.keep_one_of_each):
        assert sorted((r.doc_id or 0, r.text) for r in keep(docs).collect()) == [(0, a), (3, a), (5, b)]


def test_a_row_without_id_never_stands_for_one_with_an_id(spark):
    docs = spark.createDataFrame([(None, "same"), (4, "same"), (9, "same")], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in copies.copy_groups(docs).collect()} == {
        (None, 4, 3, False), (4, 4, 3, True), (9, 4, 3, False)}


def test_repeated_lines_stay_in_the_first_document_only(documents, nothing):
    kept = by_id(lines.apply_drops(documents, lines.dropped_lines(documents, run_rows=1)))
    assert kept[6].text == TEXTS[6] and kept[6].n_dropped == 0
    assert (kept[7].text, kept[7].n_lines, kept[7].n_dropped) == ("short\nshort", 4, 2)
    assert (kept[0].text, kept[0].n_lines, kept[11].text) == ("", 1, "one")
    assert lines.dropped_lines(nothing).count() == 0


def brute_lines(rows):
    """``doc_id, text`` rows after removing each line that a smaller ``doc_id`` has too."""
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})
    first = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(i, first.get(key(line), i))
    return sorted((i, "\n".join(x for x in (text or "").split("\n") if len(key(x)) < 10 or first[key(x)] == i)) for i, text in rows)


def test_repeated_lines_equal_a_plain_count(spark):
    rng = random.Random(6)
    line = lambda: rng.choice(["  Line number {}", "line NUMBER {}\t", "s{}", "Ünique line {}"]).format(rng.randrange(12))
    rows = [(rng.randrange(40), "\n".join(line() for _ in range(rng.randrange(90)))) for _ in range(60)]  # some ids repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for run_rows in (1, 20, 1000):
        kept = lines.apply_drops(docs, lines.dropped_lines(docs, run_rows=run_rows))
        assert sorted((r.doc_id, r.text) for r in kept.collect()) == brute_lines(rows)


def test_copies_meet_where_they_are_sorted_unless_very_common(spark):
    rows = [(i, f"text number {i // 3} of many") for i in range(90)] + [(i, "a very common text") for i in range(100, 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4).withColumn("row", F.monotonically_increasing_id())
    found = by_id(copies.sorted_copies(docs, run_rows=20))
    assert all(found[i].slice_first == i // 3 * 3 for i in range(90))
    assert 5 < len({found[i].slice_first for i in range(100, 300)}) <= 10
    marked = lines.sorted_lines(docs, run_rows=20).collect()
    assert sum(r.later for r in marked if r.doc_id < 100) == 60 and 190 <= sum(r.later for r in marked if r.doc_id >= 100) < 199


def test_columns_named_like_the_library_s_own_stay(spark):
    names = ["_row", "row", "_id", "fields", "first", "hit_words", "_hit_words", "slice", "slices", "hash", "text_id", "dropped"]
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text, *names), (2, text, *names)], ["doc_id", "text", *names])
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([(1, "three four")], "item_id long, text string")
    for clean in (copies.keep_first_copies, near_copies.keep_one_of_each, lambda d: leaks.remove_leaks(d, benchmark, "spans"),
                  lambda d: toxicity.remove_toxic(d, toxicity.fit_from_tables(d, labels)),
                  lambda d: lines.apply_drops(d, lines.dropped_lines(d)).drop("n_lines", "n_dropped")):
        row = clean(docs).first()
        assert [row[name] for name in names] == names


def test_lines_dropped_beyond_the_first_block_of_64(spark):
    many = "\n".join(f"line with number {i}" for i in range(150))
    docs = spark.createDataFrame([(1, "line with number 149\nline with number 3"), (2, many)], "doc_id long, text string")
    row = by_id(lines.apply_drops(docs, lines.dropped_lines(docs)))[2]
    assert row.n_dropped == 2 and row.text == "\n".join(x for i, x in enumerate(many.split("\n")) if i not in (3, 149))


def test_leaks_are_found_across_blocks_and_removed(spark, documents, nothing):
    items = [(7, "QUICK brown fox, jumps over the lazy dog near the old river"), (8, "one"), (9, None), (None, "stop now")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 40):
        found = by_id(leaks.leak_report(documents, benchmark, block_bytes=block_bytes))
        assert (found[3].n_words, found[3].hit_words, found[3].items) == (15, list(range(1, 13)), ["7"])
        assert [i for i, r in found.items() if "8" in r.items] != [] and found[10].hit_words == [0] and found[0].n_words == 0
        assert found[5].items == [] and len(found[5].hit_words) == 0
    clean = by_id(leaks.remove_leaks(documents, benchmark, remove="spans"))
    assert clean[3].text == "The  bank today." and clean[8].text == TEXTS[8] and clean[3].content == "clash"
    assert not {3, 4, 9, 10, 11} & set(by_id(leaks.remove_leaks(documents, benchmark)))
    assert leaks.leak_report(nothing, benchmark).count() == 0


def test_cut_words_do_not_depend_on_the_size_of_blocks(spark):
    benchmark = spark.createDataFrame([(i, f"w{i} w{i + 1} w{i + 2}") for i in range(8)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "start " + " ".join(f"w{i}" for i in range(10)) + " end")], "doc_id long, text string")
    for block_bytes in (1 << 20, 20):
        assert leaks.remove_leaks(docs, benchmark, "spans", window=3, block_bytes=block_bytes).first().text == "start  end"


def brute_components(texts, size, percent):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append(set(zip(*[words[k:] for k in range(size)])) if len(words) >= size else {tuple(words)} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_near_copies_match_all_pairs_also_when_a_group_spans_blocks(spark, documents, nothing, monkeypatch):
    rng = random.Random(3)
    base = [f"w{rng.randrange(500)}" for _ in range(80)]
    texts = list(TEXTS)
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randrange(0, 9)):
            copy[rng.randrange(80)] = f"z{rng.randrange(10_000)}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = brute_components(texts, 2, 80)
    for block in (1000, 12):
        monkeypatch.setattr(near_copies, "BLOCK", block)
        found = by_id(near_copies.near_copy_groups(docs, size=2))
        assert [found[i].component_id for i in range(len(texts))] == want
    assert near_copies.near_copy_groups(nothing).count() == 0
    assert near_copies.keep_one_of_each(documents).columns == documents.columns


def test_no_task_compares_more_than_about_two_blocks(spark, monkeypatch):
    rng = random.Random(5)
    base = [f"w{k}" for k in range(60)]
    # filled-in templates, made up for the test: alike, but most pairs are below the limit
    texts = [" ".join(f"z{rng.randrange(10_000)}" if rng.random() < 0.07 else w for w in base) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    largest, confirm = [], near_copies.confirmed_links

    def watched(placed, *args):
        keys = [c for c in ("cluster", "block", "guests") if c in placed.columns]
        largest.append(max(r["count"] for r in placed.groupBy(*keys).count().collect()))
        return confirm(placed, *args)

    monkeypatch.setattr(near_copies, "BLOCK", 15)
    monkeypatch.setattr(near_copies, "confirmed_links", watched)
    found = by_id(near_copies.near_copy_groups(docs, size=2))
    assert [found[i].component_id for i in range(len(texts))] == brute_components(texts, 2, 80)
    assert len(largest) == 2 and largest[1] <= 4 * 15


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}}


def test_long_batches_are_sketched_in_parts():
    class Texts:
        """Hands out the function that tasks run."""

        def select(self, *_):
            return self

        def mapInArrow(self, run, _schema):
            return run

    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "text": [f"{word} " * 300_000 for word in ("one", "two", "six")]})
    parts = list(near_copies.sketches(Texts(), 5)([batch]))
    assert [part.column("doc_id").to_pylist() for part in parts] == [[1], [2], [3]]


def test_shingle_sets_hold_the_words_themselves_in_little_memory():
    texts = [None, "", " \t\n", "a", "A", "a b", "b a", "A \x0b B", "é É", "a b a b a b a", "b c a b a b a", "a b c d e", "a b c d e f"]

    def shared(size):
        flat, sizes = near_copies._shingle_sets(texts, size)
        ends = np.cumsum(sizes)
        sets = [set(flat[end - n:end].tolist()) for end, n in zip(ends, sizes)]
        return [[len(a & b) for b in sets] for a in sets]

    def plain(size):
        words = [tuple((text or "").encode().lower().split()) for text in texts]
        sets = [{w[k:k + size] for k in range(max(1, len(w) - size + 1))} for w in words]
        return [[len(a & b) for b in sets] for a in sets]

    assert [shared(size) for size in (1, 2, 5)] == [plain(size) for size in (1, 2, 5)]

    several = [" ".join(f"w{text * k % 9973}" for k in range(300)) for text in range(1, 301)]
    tracemalloc.start()
    near_copies._shingle_sets(several, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150 * 300 * len(several)
