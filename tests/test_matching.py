"""Linked groups, table differences, identifying columns and suggested spellings against plain Python versions."""

import datetime as dt
import random
import re
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.vocab import STATUS_MAP
from ledgerline.jobs import quality, reporting
from ledgerline.operators import keys
from ledgerline.operators.differences import table_differences
from ledgerline.operators.keys import identifying_columns, smallest_outside
from ledgerline.operators.linked import linked_groups
from ledgerline.operators.spelling import suggest_spellings


def plain_groups(values):
    group = {node: node for node, _ in values}
    changed = True
    while changed:
        changed = False
        for value in {v for _, v in values if v is not None}:
            nodes = [n for n, v in values if v == value]
            least = min(group[n] for n in nodes)
            changed |= any(group[n] != least for n in nodes)
            group.update({n: least for n in nodes})
    return group


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_groups_equal_repeated_merging(spark, seed):
    rng = random.Random(seed)
    values = [(rng.randrange(150), rng.choice([None, f"v{rng.randrange(160)}"])) for _ in range(220)]
    got = linked_groups(spark.createDataFrame(values, "id long, value string"), "id", "value")
    assert {r.id: r.group for r in got.collect()} == plain_groups(values)


def test_a_long_chain_and_a_very_common_value_are_one_group_each(spark):
    ids = list(range(60))
    random.Random(4).shuffle(ids)
    chain = [(i, f"c{k + d}") for k, i in enumerate(ids) for d in (0, 1)]
    common = [(i, "everyone") for i in range(100, 900)]
    got = {r.id: r.group for r in linked_groups(spark.createDataFrame(chain + common, "id long, value string"), "id", "value").collect()}
    assert got == {**{i: 0 for i in range(60)}, **{i: 100 for i in range(100, 900)}}


def test_accounts_of_one_person(spark, tmp_path):
    now, day = dt.datetime(2026, 1, 1), dt.date(2026, 1, 1)
    people = [  # made up: accounts 1-2-3 are linked through an e-mail and a name
        (1, "Ana  Rao", "ana@example.com", "Pune"), (2, "A. Rao", " ANA@example.com ", "Delhi"), (3, "a. rao", "x@example.com", "delhi"),
        (4, "A. Rao", "y@example.com", "Pune"), (5, "José", "j1@example.com", "Surat"), (6, "Jose", "j2@example.com", "Surat"),
        (7, "", "", "Surat"), (8, "", "", "Surat"), (9, "Eve", "e1@example.com", "Atlantis"), (10, "Eve", "e2@example.com", "Atlantis"),
        (11, "Ana Rao", "t@qa.example.com", "Pune")]
    rows = [(i, name, email, city, day, now, day) for i, name, email, city in people]
    spark.createDataFrame(rows, "customer_id long, customer_name string, email string, city string, signup_date date, "
                                "updated_at timestamp, ingest_date date").write.parquet(str(tmp_path / "raw_customers.parquet"))
    got = {r.customer_id: (r.person_id, r.accounts) for r in reporting.duplicate_customers(spark, str(tmp_path)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), **{i: (i, 1) for i in range(4, 11)}}


def test_differences_name_every_changed_value(spark):
    schema = "id long, day date, price decimal(10,2), note string"
    day = dt.date(2026, 1, 1)
    same = [(i, day, Decimal(i), "x") for i in range(100, 5000, 7)]
    old = spark.createDataFrame([(1, day, Decimal(1), None), (2, day, Decimal(2), "a"), (3, None, Decimal(3), "a"), *same], schema)
    new = spark.createDataFrame([(1, day, None, "b"), (3, None, Decimal(3), "a"), (9000, day, Decimal(4), None), *same], schema)
    want = {(1, "changed", "price", "1.00", None), (1, "changed", "note", None, "b"), (2, "removed", None, None, None), (9000, "added", None, None, None)}
    for size in (2, 1000, 10 ** 9):
        assert {tuple(r) for r in table_differences(old, new, "id", size).collect()} == want
    swapped = {(i, {"added": "removed", "removed": "added"}.get(c, c), n, b, a) for i, c, n, a, b in want}
    assert {tuple(r) for r in table_differences(new, old, "id").collect()} == swapped
    assert table_differences(old, old, "id").count() == 0


def test_a_value_that_moves_to_the_next_column_is_a_difference(spark):
    old, new = (spark.createDataFrame([row], "id long, a string, b string") for row in ((1, None, "x"), (1, "x", None)))
    assert table_differences(old, new, "id").count() == 2


def plain_keys(rows, columns):
    rows = set(rows)
    unique = [set(s) for n in range(len(columns) + 1) for s in combinations(range(len(columns)), n)
              if len({tuple(r[i] for i in s) for r in rows}) == len(rows)]
    return {frozenset(columns[i] for i in s) for s in unique if not any(t < s for t in unique)}


@pytest.mark.parametrize("seed", range(4))
def test_identifying_columns_equal_trying_all_sets(spark, seed):
    rng, columns = random.Random(seed), list("abcde")
    rows = [tuple(rng.choice([None, *range(rng.choice([2, 4, 9]))]) for _ in columns) for _ in range(25 + 10 * seed)]
    rows += rows[:3]
    table = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in columns))
    assert set(identifying_columns(table)) == plain_keys(rows, columns)


def test_key_search_shuffles_keys_and_counts_only(spark, monkeypatch):
    monkeypatch.setattr(keys, "WITNESSES", 1)  # one proof a turn must do
    rng, columns = random.Random(7), list("abcde")
    rows = [tuple(rng.randrange(3) for _ in columns) for _ in range(40)]
    table = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in columns))
    assert set(identifying_columns(table)) == plain_keys(rows, columns)
    digests = table.select(*[F.xxhash64(F.lit(seed), c).alias(f"{c}_{seed}") for c in columns for seed in (1, 2)])
    plan = keys.shared_values(digests, columns, [frozenset("ab"), frozenset("cde")])._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"partial_(\w+)", plan)) == {"count"}


def test_one_row_needs_no_columns(spark):
    table = spark.createDataFrame([(1, 2), (1, 2)], "a int, b int")
    assert identifying_columns(table) == identifying_columns(table.limit(0)) == [frozenset()]
    assert smallest_outside("abc", [frozenset("ab"), frozenset("bc")]) == {frozenset("ac")}


def test_unknown_spellings_name_their_nearest_value(spark):
    values = ["delivred", " Delivred ", "RTO", "", None, "?", "placd", "CANCELLED", "cancelledd", "shipped\tx"]
    got = suggest_spellings(spark.createDataFrame([(v,) for v in values], "status string"), "status", "t", STATUS_MAP)
    assert {r.spelling: (r.rows, r.suggestion, r.distance) for r in got.collect()} == {
        "delivred": (2, "Delivered", 1), "rto": (1, None, 6), "": (1, None, 6), "?": (1, None, 6), "placd": (1, "Placed", 1),
        "cancelledd": (1, "Cancelled", 1), "shipped x": (1, "Shipped", 2)}


def test_build_differences_follow_the_newest_nights(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    changes = quality.build_differences(spark, root)
    back = quality.build_differences(spark, root, "2026-07-01", "2026-06-01").groupBy("change").count().collect()
    ahead = quality.build_differences(spark, root, "2026-06-01", "2026-07-01").groupBy("change").count().collect()
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {r.change: r["count"] for r in ahead} == {swap[r.change]: r["count"] for r in back} and ahead
    assert changes.where(F.col("change") != "changed").where("column_name IS NOT NULL").count() == 0
