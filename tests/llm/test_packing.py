import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from downrange.llm import tokenizing
from downrange.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from downrange.llm.queries import packed_pieces, read_table, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"


def expected_pieces(rows: list[tuple], tokenizer: str, capacity: int) -> list[tuple]:
    encoder = Tokenizer.from_file(tokenizer_file(tokenizer))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*encoder.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            pieces.append((doc_id, start, len(piece), len(ids), piece.tobytes()))
    return sort_rows(pieces)


def check_sequence_lengths(pieces) -> list[int]:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        pieces, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@settings(max_examples=300)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_first_fit_decreasing_matches_linear_scan(sizes):
    bin_loads, expected = [0] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + sizes[item] <= 20
        )
        expected[item] = (bin_index, bin_loads[bin_index])
        bin_loads[bin_index] += sizes[item]
    assert dict(enumerate(zip(*first_fit_decreasing(sizes, 20)))) == expected


@pytest.mark.parametrize("tokenizer", [BY_WORD, BY_BYTE])
def test_packs_each_token_exactly_once_for_edge_cases(spark, tokenizer):
    pieces = pack_documents(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)),
        tokenizer_file(tokenizer),
        end_id=1,
        capacity=256,
        by_word=tokenizer == BY_WORD,
        group_bytes=50_000,
    ).toArrow()
    actual = collect_sorted_rows(
        pieces, "doc_id", "start", "length", "doc_tokens", "ids"
    )
    assert actual == expected_pieces(EDGE_CASE_ROWS, tokenizer, 256)
    assert max(check_sequence_lengths(pieces)) == 256


def test_packs_all_sample_tokens_with_minimal_padding(spark, sample_dir):
    pieces = packed_pieces(spark, sample_dir).toArrow()
    docs = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in expected_pieces(docs, BY_WORD, 2048)
    ]
    assert (
        collect_sorted_rows(
            pieces, "doc_id", "start", "length", "doc_tokens", "ids_crc32"
        )
        == expected
    )
    assert 0.99 * 2048 < np.mean(check_sequence_lengths(pieces)) <= 2048


def test_packing_depends_on_seed_but_not_partitioning(spark):
    docs = documents(
        spark, [(doc_id, make_text(doc_id, doc_id % 9)) for doc_id in range(200)]
    )

    def pack_and_collect(df, seed):
        options = {"capacity": 64, "group_bytes": 5000}
        return collect_sorted_rows(
            pack_documents(df, tokenizer_file(BY_WORD), end_id=1, seed=seed, **options)
        )

    assert (
        pack_and_collect(docs, 1)
        == pack_and_collect(docs.repartition(5), 1)
        != pack_and_collect(docs, 2)
    )


def test_duplicate_rows_are_distributed_across_groups(spark):
    docs = documents(spark, [(1, "")] * 600)
    pieces = pack_documents(docs, tokenizer_file(BY_WORD), end_id=1, group_bytes=12_800)
    sequence_lengths = check_sequence_lengths(pieces)
    assert sum(sequence_lengths) == 600 and max(sequence_lengths) < 200


def test_sequences_contain_ordered_pieces_followed_by_padding(spark):
    docs = documents(spark, [(1, "a b c"), (2, None)])
    pieces = pack_documents(docs, tokenizer_file(BY_WORD), end_id=1, capacity=8)
    [(ids, lengths)] = collect_sorted_rows(
        assemble_sequences(pieces, pad_id=300, capacity=8), "ids", "lengths"
    )
    assert (np.frombuffer(ids, "<u4").tolist()[3:], lengths) == (
        [1, 1, 300, 300, 300],
        [4, 1],
    )


def test_word_encoder_matches_text_encoder_when_cache_overflows(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 2000)
    tokenizer_json = Tokenizer.from_file(tokenizer_file(BY_WORD)).to_str()
    word_encoder = tokenizing.WordEncoder(tokenizer_json)
    text_encoder = tokenizing.TextEncoder(tokenizer_json)
    for seed in range(10):
        texts = pa.array([make_text(seed, 30, vocabulary=80), None, "ΟΔΟΣ ́a b 's"])
        assert word_encoder.encode(texts) == text_encoder.encode(texts)
    with pytest.raises(ValueError, match="white space"):
        tokenizing.WordEncoder(Tokenizer.from_file(tokenizer_file(BY_BYTE)).to_str())


def test_word_encoder_matches_text_encoder_under_unicode_normalization():
    # Generate words from characters that compose, decompose, reorder or expand when normalized.
    chars = "aE'1.🚀\u00a0\u2003\u0301\u0323\u0344\u0f73\u0958"
    chars += "\u1100\u1161\u11a8\u212b\u0130\u03a3\ufb2c"
    rng = random.Random(1)
    parts = [*chars, *"   ", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(3000)]
    tokenizer_json = Tokenizer.from_file(tokenizer_file(BY_WORD)).to_str()
    word_encoder = tokenizing.WordEncoder(tokenizer_json)
    text_encoder = tokenizing.TextEncoder(tokenizer_json)
    assert word_encoder.encode(pa.array(texts)) == text_encoder.encode(pa.array(texts))


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(
        documents(spark, []), tokenizer_file(BY_WORD), end_id=1
    ).isEmpty()
