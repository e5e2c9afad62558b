import re
import string

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from downrange.llm.queries import read_table, tokenizer_file
from downrange.llm.token_counts import PieceAutomaton, count_tokens, read_vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, with_clashing_columns
from tests.support import collect_sorted_rows

PUNCTUATION = re.escape(string.punctuation)


def extract_words(text: str | None) -> list[str]:
    return re.findall(f"[^ \t-\r{PUNCTUATION}]+|[{PUNCTUATION}]", text or "")


def count_greedy_pieces(word: str, vocabulary: set[str]) -> int:
    start = piece_count = 0
    while start < len(word):
        ends = range(min(len(word), start + 20), start, -1)
        match_ends = (
            end for end in ends if "##" * (start > 0) + word[start:end] in vocabulary
        )
        start, piece_count = next(match_ends, None), piece_count + 1
        if start is None:
            return 0
    return piece_count


@settings(max_examples=500)
@given(
    st.sets(st.from_regex(r"(##)?[abé]{1,4}", fullmatch=True), max_size=25),
    st.lists(st.text("abé", min_size=1, max_size=12), min_size=5, max_size=20),
)
def test_automaton_counts_match_greedy_longest_match(vocabulary, words):
    automaton = PieceAutomaton(vocabulary)
    for word in words:
        assert automaton.pieces_in(word.encode()) == count_greedy_pieces(
            word, vocabulary
        )


def test_edge_cases_match_brute_force(spark):
    vocabulary = set(read_vocabulary(tokenizer_file("piece_bpe_32k.model")))
    counts_df = count_tokens(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), vocabulary
    )
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        piece_counts = [
            count_greedy_pieces(word, vocabulary) for word in extract_words(text)
        ]
        expected.append(
            (doc_id, sum(piece_counts) + piece_counts.count(0), piece_counts.count(0))
        )
    assert collect_sorted_rows(
        counts_df, "doc_id", "n_tokens", "n_unknown"
    ) == sort_rows(expected)


def test_counts_match_wordpiece_tokenizer(spark, data_root):
    vocabulary = read_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    token_to_id = {
        token: token_id for token_id, token in enumerate(["[UNK]", *vocabulary])
    }
    model = WordPiece(token_to_id, unk_token="[UNK]", max_input_chars_per_word=10**6)
    docs = read_table(spark, str(data_root / "sf0.001"), "documents")
    for text, n_tokens in collect_sorted_rows(
        count_tokens(docs, vocabulary), "text", "n_tokens"
    ):
        assert n_tokens == sum(
            len(model.tokenize(word)) for word in extract_words(text)
        )


def test_handles_plain_text_vocabulary_and_empty_inputs(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##able\n##a\n,\n", encoding="utf-8")
    vocabulary = read_vocabulary(str(tmp_path / "vocab.txt"))
    docs = documents(spark, [(1, "unable,x")])
    assert collect_sorted_rows(
        count_tokens(docs, vocabulary), "n_tokens", "n_unknown"
    ) == [(4, 1)]
    assert collect_sorted_rows(count_tokens(docs, []), "n_tokens", "n_unknown") == [
        (3, 3)
    ]
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()


def test_null_type_text_column_has_zero_tokens(spark):
    counts_df = count_tokens(spark.range(2).selectExpr("null as text"), ["a"])
    assert collect_sorted_rows(counts_df.drop("text")) == [(0, 0), (0, 0)]
