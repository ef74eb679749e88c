"""Near-duplicate documents by MinHash, with every link confirmed on the full texts.

1. Each document becomes the set of its word shingles, a digest of that set and
   160 universal-hash minima. Documents with equal sets are one from here on.
2. Minima are grouped into 32 bands of 5. Documents that agree in a band are
   compared by their signatures; those that might reach the similarity fall
   into one cluster. The margin is five standard deviations and two texts at the
   limit share a band with probability 1 - 3e-6, so clusters hold the true links.
3. Inside a cluster the shingle sets themselves are compared, and only pairs
   that aren't connected yet, so a thousand copies cost about a thousand tests.
4. Components come from alternating large-star and small-star steps.

Groups of any size are dealt into blocks of ``BLOCK`` documents. Links between
blocks are found in a second pass: the documents outside the largest component
of a cluster are dealt into blocks of guests, and each of these meets each block
of the cluster in a task of its own, which so holds about two blocks at most.

Only ASCII white space separates words and A-Z are lower-cased. A text with
fewer words than a shingle is one shingle; a text without words has none and is
linked with nothing. Rows without ``doc_id`` are never removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.copies import numbered
from ledgerline.llm.words import LOWER_ASCII, distinct_words, gather, recode, slices, split_words
from ledgerline.sources.storage import materialize

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, ROWS = 32, 5
BLOCK = 1000
#: Bytes of text that are sketched at once; their shingles take tens of times that in numbers.
SKETCHED_BYTES = 2 << 20

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_hashes(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's shingles."""
    words, bounds = split_words(recode(texts, LOWER_ASCII))
    codes, vocabulary = distinct_words(words)
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in vocabulary), np.uint64, len(vocabulary))[codes]
    grams = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        grams = _mixed(grams + hashes[k:k + len(grams)])
    out = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= size:
            out.append(np.unique(grams[start:end - size + 1]))
        else:
            whole = hashlib.blake2b(hashes[start:end].tobytes(), digest_size=8).digest()
            out.append(np.frombuffer(whole if end > start else b"", np.uint64))
    return out


def sketches(documents: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, digest, signature, bands``; without shingles the last three are null."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", SKETCHED_BYTES):
                sets = shingle_hashes(part.column("text"), size)
                filled = [s for s in sets if len(s)]
                signatures, keys = np.zeros((0, BANDS * ROWS), np.uint32), np.zeros((0, BANDS), np.int64)
                if filled:
                    starts = np.cumsum([0, *map(len, filled[:-1])])
                    values = (np.concatenate(filled) >> np.uint64(32)).astype(np.uint32)
                    hashed, minima = np.empty_like(values), []
                    for factor, shift in zip(_FACTORS, _SHIFTS):
                        np.multiply(values, factor, out=hashed)
                        np.add(hashed, shift, out=hashed)
                        minima.append(np.minimum.reduceat(hashed, starts))
                    signatures = np.stack(minima, axis=1)
                    keys = np.zeros((len(filled), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
                    for row in range(ROWS):
                        keys = _mixed(keys + signatures[:, row::ROWS])
                    keys = keys.view(np.int64)
                short = iter(signatures.astype(np.uint8))
                bands = iter(keys)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    "signature": pa.array([next(short).tobytes() if len(s) else None for s in sets], pa.binary()),
                    "bands": pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64()))})

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, signature binary, bands array<long>")


def _groups(batches, keys: list[str]) -> Iterator[list[dict]]:
    """Rows with equal ``keys``, from batches sorted by them."""
    group: list[dict] = []
    for batch in batches:
        for row in (r for at in range(0, batch.num_rows, BLOCK) for r in batch.slice(at, BLOCK).to_pylist()):
            if group and any(row[k] != group[0][k] for k in keys):
                yield group
                group = []
            group.append(row)
    if group:
        yield group


class Joined:
    """Union-find over the rows of one block."""

    def __init__(self, labels: list):
        first: dict = {}
        self.root = np.array([first.setdefault(x, i) for i, x in enumerate(labels)])

    def merge(self, i: int, others: np.ndarray) -> list[int]:
        """Connect ``i`` with ``others``; returns one member of each part that is new to it."""
        new = np.unique(self.root[others], return_index=True)
        links = [int(others[k]) for root, k in zip(*new) if root != self.root[i]]
        self.root[np.isin(self.root, new[0])] = self.root[i]
        return links


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def candidate_clusters(reps: DataFrame, percent: int) -> DataFrame:
    """``node, component`` of the documents that may have a link, by bands and signatures."""
    share = percent / 100
    least = int(BANDS * ROWS * (share - 5 * (share * (1 - share) / (BANDS * ROWS)) ** 0.5))
    banded = reps.select("doc_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where("n > 1")
    members = materialize(banded.join(buckets, "band"))

    def compare(batches):
        for group in _groups(batches, ["band"]):
            signatures = np.frombuffer(b"".join(r["signature"] for r in group), np.uint8).reshape(len(group), -1)
            joined, pairs = Joined(range(len(group))), []
            for i in range(1, len(group)):
                open_ = np.flatnonzero(joined.root[:i] != joined.root[i])
                close = open_[(signatures[open_] == signatures[i]).sum(axis=1) >= least]
                if len(close):
                    pairs += [(group[i]["doc_id"], group[j]["doc_id"]) for j in joined.merge(i, close)]
            yield _links(pairs)

    small = members.where(F.col("n") <= BLOCK).join(reps.select("doc_id", "signature"), "doc_id")
    compared = small.select("band", "doc_id", "signature").repartition("band").sortWithinPartitions("band").mapInArrow(compare, "a long, b long")
    # a bucket too large for one task is one cluster: the texts decide later
    large = members.where(F.col("n") > BLOCK).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    return connected_components(compared.unionByName(large))


def _shingle_sets(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of all texts in a row as numbers, and how many each text has.

    Equal numbers mean equal words, not only equal hashes. Arrays hold them, as an
    object for each shingle of two blocks would take hundreds of megabytes.
    """
    words, bounds = split_words(recode(pa.array(texts, pa.string()), LOWER_ASCII))
    coded = words.dictionary_encode()
    codes = np.append(coded.indices.to_numpy(zero_copy_only=False), 0).astype(np.int64)
    counts = np.maximum(np.diff(bounds) - size + 1, 1)
    places, ends = gather(bounds[:-1], counts), np.repeat(bounds[1:], counts)
    base = len(coded.dictionary) + 1
    grams, below = np.zeros(len(places), np.int64), 1
    for k in range(size):
        if below * base >= 1 << 62:
            grams, below = np.unique(grams, return_inverse=True)[1], len(grams)
        inside = places + k < ends
        grams = grams * base + np.where(inside, codes[np.where(inside, places + k, 0)] + 1, 0)  # 0: the text has fewer words
        below *= base
    grams = np.unique(grams, return_inverse=True)[1]
    owners = np.repeat(np.arange(len(texts)), counts)
    owners, grams = np.divmod(np.unique(owners * len(grams) + grams), len(grams))
    return grams, np.bincount(owners, minlength=len(texts))


def confirmed_links(placed: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that connect what the full sets connect, within each ``cluster, block, guests``.

    Rows carry ``doc_id, text, label`` and ``asks``: rows with one label are
    connected already, and only rows that ask are compared with the others.
    """

    keys = ["cluster", "block", "guests"]

    def confirm(batches):
        for group in _groups(batches, keys):
            flat, sizes = _shingle_sets([r["text"] for r in group], size)
            starts = np.cumsum(sizes) - sizes
            marked = np.zeros(int(flat.max()) + 1, bool)
            joined, pairs = Joined([r["label"] for r in group]), []
            for i, row in enumerate(group):
                if not row["asks"] or (joined.root == joined.root[i]).all():
                    continue
                own = flat[starts[i]:starts[i] + sizes[i]]
                marked[own] = True
                common = np.add.reduceat(marked[flat], starts, dtype=np.int64)
                marked[own] = False
                near = np.flatnonzero((100 * common >= percent * (sizes + sizes[i] - common)) & (joined.root != joined.root[i]))
                if len(near):
                    pairs += [(row["doc_id"], group[j]["doc_id"]) for j in joined.merge(i, near)]
            yield _links(pairs)

    rows = placed.select(*keys, "doc_id", "text", "label", "asks")
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(confirm, "a long, b long")


def near_copy_groups(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their shingle sets share at least ``percent`` of
    their union; ``component_id`` is the smallest ``doc_id`` that links lead to.
    """
    sketched = materialize(sketches(documents, size))
    equal = sketched.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("rep"))
    named = sketched.select("doc_id", "n_shingles", "digest").join(equal, "digest", "left")
    reps = sketched.join(equal.select(F.col("rep").alias("doc_id"), F.col("digest").alias("_digest")), "doc_id", "left_semi")
    clusters = candidate_clusters(reps, percent)

    members = clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    members = members.unionByName(members.select(F.col("cluster").alias("doc_id"), "cluster").distinct())
    blocks = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = members.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    placed = materialize(members.join(documents.select("doc_id", "text"), "doc_id"))
    links = materialize(confirmed_links(placed.withColumns({"guests": F.lit(0), "label": F.col("doc_id"), "asks": F.lit(True)}), size, percent))

    split = placed.where("blocks > 1")
    found = connected_components(links)
    if not split.isEmpty():
        labelled = split.join(found, F.col("doc_id") == F.col("node"), "left").withColumn("label", F.coalesce("component", "doc_id"))
        sizes = labelled.groupBy("cluster", "label").count()
        rank = Window.partitionBy("cluster").orderBy(F.desc("count"), "label")
        main = sizes.withColumn("rank", F.row_number().over(rank)).where("rank = 1").select("cluster", F.col("label").alias("main"))
        labelled = labelled.join(main, "cluster").select("cluster", "block", "blocks", "doc_id", "text", "label", (F.col("label") != F.col("main")).alias("asks"))
        parties = labelled.where("asks").groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parties"))
        labelled = labelled.join(parties, "cluster")
        # another seed than that of the blocks, so that a party's guests come from all of them
        guests = labelled.where("asks").withColumn("guests", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("parties")).cast("int"))
        guests = guests.withColumn("to", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        guests = guests.where("to != block").drop("block").withColumnRenamed("to", "block")
        # only guests ask: two documents that both travel meet where either of them is at home
        hosts = labelled.withColumns({"guests": F.explode(F.sequence(F.lit(0), F.col("parties") - 1)), "asks": F.lit(False)})
        across = confirmed_links(hosts.unionByName(guests), size, percent)
        found = connected_components(links.unionByName(across))

    components = found.select(F.col("node").alias("rep"), "component")
    component = F.coalesce("component", "rep", "doc_id")
    return named.join(components, "rep", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def keep_one_of_each(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``documents`` with the smallest ``doc_id`` of each group of near copies, all columns as they are.

    Rows are told apart by a stored number, as a ``doc_id`` may occur more than once.
    """
    rows = numbered(documents)
    known = rows.where("fields.doc_id is not null")
    groups = near_copy_groups(known.select(F.col("row").alias("doc_id"), "fields.text"), size, percent)
    members = known.select("row", F.col("fields.doc_id").alias("id")).join(groups.select(F.col("doc_id").alias("row"), "component_id"), "row")
    members = materialize(members)
    first = members.groupBy("component_id").agg(F.min(F.struct("id", "row")).alias("first"))
    gone = members.join(first, "component_id").where("row != first.row").select("row")
    return rows.join(gone, "row", "left_anti").select("fields.*")
