import json
import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from conftest import TEXTS

import corpus_pipeline
from ledgerline.llm import merge_automaton, piece_counts, token_files
from ledgerline.llm.tokenizer_file import load_tokenizer, read_tokenizer
from ledgerline.llm.wavelet import WaveletMatrix


@pytest.fixture(scope="module")
def expected():
    tokenizer = load_tokenizer(read_tokenizer())
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    return ids, [tokenizer.decode(x, skip_special_tokens=False) for x in ids]


def test_automaton_encodes_and_decodes_like_the_library(documents, nothing, expected):
    rows = {r.doc_id: r for r in merge_automaton.encode_texts(documents).collect()}
    assert [rows[i].token_ids for i in range(len(TEXTS))] == expected[0]
    assert [rows[i].decoded for i in range(len(TEXTS))] == expected[1]
    assert {r.doc_id: r.n_tokens for r in merge_automaton.round_trip(documents).collect()} == dict(enumerate(map(len, expected[0])))
    assert merge_automaton.encode_texts(nothing).count() == 0


def test_remembered_ids_take_little_memory():
    codec = merge_automaton.BpeCodec(read_tokenizer())
    words = [f"word{i}" for i in range(20_000)]
    tracemalloc.start()
    packed = [codec.pack(w) for w in words]
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert [np.frombuffer(p, np.int32).tolist() for p in packed[:50]] == [codec.encode_chunk(w) for w in words[:50]]
    assert kept < 300 * len(words)


def test_pipeline_hands_few_rows_to_python_at_once(spark, documents):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    try:
        dict(corpus_pipeline.STAGES)["bpe_tokens"](spark, documents, "")
        sizes = spark.range(5000).coalesce(1).mapInArrow(
            lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n long").collect()
    finally:
        spark.conf.set(setting, before)
    assert sum(r.n for r in sizes) == 5000 and max(r.n for r in sizes) <= corpus_pipeline.BATCH_ROWS


def test_overlapping_merges_take_the_left_pair():
    automaton = merge_automaton.MergeAutomaton({"a": 0, "a</w>": 1, "aa": 2, "aa</w>": 3}, [("a", "a"), ("a", "a</w>")])
    assert [automaton.encode("a" * n) for n in (1, 2, 3, 4)] == [[1], [3], [2, 1], [2, 3]]


def test_token_files_give_back_every_document_in_order(spark, documents, nothing, expected, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(documents, path, end_id=2, shard_bytes=200)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.doc_id)
    start = 0
    for row, ids in zip(rows, expected[0], strict=True):
        data = np.array([*ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(data), zlib.crc32(data.tobytes()))
        start += len(data)
    token_files.write_token_files(nothing, str(tmp_path / "none"), end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_wavelet_matrix_answers_access_rank_and_select():
    ids = np.random.default_rng(1).integers(0, 40, 1003)
    matrix = WaveletMatrix.build(ids, 6)
    assert np.array_equal(WaveletMatrix.restore(len(ids), matrix.planes), ids)
    assert [matrix.access(i) for i in range(len(ids))] == ids.tolist()
    for token in (0, 7, 39, 50, 200):
        at = np.flatnonzero(ids == token)
        assert matrix.rank(token) == len(at) and matrix.rank(token, 500) == np.sum(at < 500)
        assert [matrix.select(token, k) for k in range(len(at) + 1)] == [*at.tolist(), -1]


def test_piece_counts_equal_greedy_longest_match(documents):
    vocabulary = set(json.loads(read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))["model"]["vocab"])
    splitter = piece_counts.PieceCounter(read_tokenizer()).splitter

    def greedy(word):
        pieces = 0
        while word:
            end = next(e for e in range(len(word), 0, -1) if word[:e] + ("</w>" if e == len(word) else "") in vocabulary)
            word, pieces = word[end:], pieces + 1
        return pieces

    counted = {r.doc_id: r.n_tokens for r in piece_counts.count_tokens(documents).collect()}
    for i, text in enumerate(TEXTS):
        words = [w for chunk in (text or "").split(" ") for line in chunk.splitlines() for part in line.split("\t") for w in splitter.split(part)]
        assert counted[i] == sum(1 if isinstance(w, int) else greedy(w) for w in words)


def test_a_word_outside_the_vocabulary_is_one_unknown_piece():
    automaton = piece_counts.LongestMatchAutomaton(["ab", "abcd", "c\n", "b\n"])
    assert [automaton.count(w + "\n") for w in ("abc", "abb", "abcx", "ac", "")] == [2, 2, 1, 1, 1]
