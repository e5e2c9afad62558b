"""WordPiece token counting with a linear-time longest-match automaton (Song et al., EMNLP 2021).

Greedy WordPiece tokenization backtracks after each longest match. Here the vocabulary is a trie
in which every node stores a failure link, followed when no edge matches, and the number of pieces
emitted along that link. Each character is read once and the pieces are never materialized.
"""

import re
import string
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from downrange.llm.arrays import to_struct_array, iter_blocks, list_sums, to_utf8_bytes
from downrange.llm.frames import with_struct_fields
from downrange.llm.words import Words

CONTINUATION = "##"

_BLOCK_BYTES = 8 << 20
_WORD_START, _INSIDE_WORD, _UNKNOWN = range(3)
_PUNCTUATION = re.escape(string.punctuation)
_WORD = re.compile(f"[^{_PUNCTUATION}]+|[{_PUNCTUATION}]".encode())


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add each text's WordPiece token count (`n_tokens`) and unknown token count (`n_unknown`).

    Words are split on ASCII whitespace, and each ASCII punctuation mark is a separate word.
    Continuation pieces have a `##` prefix in the vocabulary. A word that cannot be tokenized counts
    as one unknown token. There is no limit on word length. Null and empty texts have no tokens.
    """
    automaton = PieceAutomaton(vocabulary)

    @arrow_udf("n_tokens long, n_unknown long")
    def token_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_blocks(batches, _BLOCK_BYTES):
            words = Words.split(texts)
            dict_encoded = words.values().dictionary_encode()
            counts = np.fromiter(
                map(automaton.count, to_utf8_bytes(dict_encoded.dictionary)),
                (np.int64, 2),
            )
            n_tokens, n_unknown = counts[dict_encoded.indices.to_numpy()].T
            yield to_struct_array(
                n_tokens=list_sums(n_tokens, words.offsets),
                n_unknown=list_sums(n_unknown, words.offsets),
            )

    return with_struct_fields(docs, token_counts("text"))


def read_vocabulary(path: str) -> list[str]:
    """Read word pieces from a SentencePiece `.model` or a text file with one piece per line.

    SentencePiece marks word-initial pieces, so its unmarked pieces are treated as continuations.
    """
    if not path.endswith(".model"):
        with open(path, encoding="utf-8") as vocab_file:
            return [line.rstrip("\n") for line in vocab_file]
    model = SentencePieceProcessor(model_file=path)
    pieces = (
        model.id_to_piece(piece_id)
        for piece_id in range(model.vocab_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    )
    return [
        piece[1:] if piece.startswith("▁") else CONTINUATION + piece for piece in pieces
    ]


class PieceAutomaton:
    """A byte trie of the pieces, with a failure link and a count of popped pieces at each node."""

    def __init__(self, vocabulary: Iterable[str]):
        children: list[dict[int, int]] = [{}, {}, {}]
        terminal_nodes = set()
        for piece in filter(None, vocabulary):
            is_continuation = piece.startswith(CONTINUATION) and piece != CONTINUATION
            node = _INSIDE_WORD if is_continuation else _WORD_START
            for byte in (
                piece[len(CONTINUATION) :] if is_continuation else piece
            ).encode():
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            terminal_nodes.add(node)
        self.children = children
        self.failure = [_UNKNOWN] * len(children)
        self.popped = [0] * len(children)
        self._link(terminal_nodes)

    def _link(self, terminal_nodes: set[int]) -> None:
        """Build failure links breadth-first, since each depends on those of shorter prefixes."""
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for byte, node in self.children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.failure[node], self.popped[node] = _INSIDE_WORD, 1
                    continue
                fallback = self.failure[parent]
                popped = self.popped[parent]
                while fallback != _UNKNOWN and byte not in self.children[fallback]:
                    fallback, popped = (
                        self.failure[fallback],
                        popped + self.popped[fallback],
                    )
                if fallback != _UNKNOWN:
                    self.failure[node], self.popped[node] = (
                        self.children[fallback][byte],
                        popped,
                    )

    def count(self, text: bytes) -> tuple[int, int]:
        """Return the total and unknown token counts for a text that contains no whitespace."""
        n_tokens = n_unknown = 0
        for word in _WORD.findall(text):
            n_pieces = self.pieces_in(word)
            n_tokens += n_pieces or 1
            n_unknown += not n_pieces
        return n_tokens, n_unknown

    def pieces_in(self, word: bytes) -> int:
        """Return the number of greedily matched pieces in a word, or 0 if tokenization fails."""
        children = self.children
        failure = self.failure
        popped = self.popped
        node, n_pieces = _WORD_START, 0
        for byte in word:
            while (next_node := children[node].get(byte)) is None:
                if node == _UNKNOWN:
                    return 0
                node, n_pieces = failure[node], n_pieces + popped[node]
            node = next_node
        while node not in (_INSIDE_WORD, _UNKNOWN):
            node, n_pieces = failure[node], n_pieces + popped[node]
        return n_pieces if node == _INSIDE_WORD else 0
