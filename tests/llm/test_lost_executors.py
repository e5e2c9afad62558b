"""Test that operators that shuffle return the same results when stages are retried."""

import pytest

from downrange.llm.exact_dedup import find_exact_duplicates
from downrange.llm.packing import pack_documents
from downrange.llm.queries import tokenizer_file
from downrange.llm.substring_dedup import remove_repeats
from tests.llm import test_exact_dedup, test_packing, test_substring_dedup
from tests.llm.corpus import documents, make_text
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("losing_executors")

ROWS = [
    (doc_id % 140, make_text(doc_id % 70, doc_id % 35, vocabulary=3))
    for doc_id in range(150)
]


def test_exact_dedup_tolerates_executor_loss(spark):
    result = find_exact_duplicates(documents(spark, ROWS))
    assert collect_sorted_rows(
        result, *test_exact_dedup.RESULT_COLUMNS
    ) == test_exact_dedup.brute_force(ROWS)


def test_substring_dedup_tolerates_executor_loss(spark):
    result = remove_repeats(
        documents(spark, ROWS), window=8, first_length=4, block_bytes=2000
    )
    assert test_substring_dedup.collect_results(
        result
    ) == test_substring_dedup.brute_force(ROWS, 8)


def test_packing_tolerates_executor_loss(spark):
    tokenizer = test_packing.BY_WORD
    sizes = {"capacity": 32, "group_bytes": 5000}
    pieces = pack_documents(
        documents(spark, ROWS), tokenizer_file(tokenizer), end_id=1, **sizes
    )
    pieces = pieces.toArrow()
    actual = collect_sorted_rows(
        pieces, "doc_id", "start", "length", "doc_tokens", "ids"
    )
    assert actual == test_packing.expected_pieces(ROWS, tokenizer, 32)
    assert max(test_packing.check_sequence_lengths(pieces)) == 32
