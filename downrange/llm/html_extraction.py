"""Main-text extraction from web pages using boosted trees over DOM nodes.

The model predicts the log odds that each element and text block contains main text. Independent
predictions can be inconsistent, such as a well-written comment selected inside a rejected sidebar,
or a selected article with no content. Decoding finds the most likely consistent labelling per page.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from downrange.llm.arrays import to_binary_array, iter_blocks, mix64, to_utf8_bytes
from downrange.llm.boosting import BoostedTrees
from downrange.llm.dom import Forest

_BLOCK_BYTES = 1 << 20


def train_extractor(
    labelled_df: DataFrame, *, max_nodes: int = 40_000, trees: int = 40, depth: int = 5
) -> BoostedTrees:
    """Train a node classifier on pages with `html` and `main_text` (one text block per line).

    A node is a positive example if its subtree contains one of those lines. Pages with a null in
    either column are ignored. Executors compute features for all nodes; up to `max_nodes` of them
    are sampled by hash and collected to the driver for fitting.
    """

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, _BLOCK_BYTES):
            forest = _parse_html(block["text"])
            main_lines = [
                set(text.split("\n")) for text in block["main_text"].to_pylist()
            ]
            is_main = np.array(
                [text in main_lines[i] for text, i in zip(forest.texts, forest.page)]
            )
            node_idx = np.arange(len(forest.page)) - forest.roots[forest.page]
            yield pa.record_batch(
                {
                    "lot": mix64(block["lot"].to_numpy()[forest.page] + node_idx).view(
                        np.int64
                    ),
                    "label": forest.subtree_sums(is_main & forest.is_text) > 0,
                    "features": to_binary_array(
                        forest.features(), np.arange(len(node_idx) + 1)
                    ),
                }
            )

    pages = labelled_df.select(col("html").alias("text"), "main_text").dropna()
    nodes = pages.withColumn("lot", xxhash64("text")).mapInArrow(
        build_examples, "lot long, label boolean, features binary"
    )
    sample = nodes.orderBy("lot").limit(max_nodes).collect()
    if not sample:
        raise ValueError("there is no labelled page to learn from")
    features = np.frombuffer(b"".join(node["features"] for node in sample), np.float32)
    labels = np.array([node["label"] for node in sample])
    return BoostedTrees.fit(
        features.reshape(len(sample), -1), labels, trees=trees, depth=depth
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add a `text` column with the main text extracted from each row's full `html`.

    Character references are decoded, whitespace within a block is collapsed to one space, and the
    selected blocks are joined with newlines in document order. A `<br>` ends a block. A page that
    is null, empty or has no main text yields an empty string. Malformed HTML is parsed on a
    best-effort basis, with no nesting limit. Rows are processed independently, so duplicates get
    identical results, and empty input produces empty output.
    """

    @arrow_udf("string")
    def extract_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html in iter_blocks(batches, _BLOCK_BYTES):
            forest = _parse_html(html)
            is_selected = decode(forest, model.log_odds(forest.features()))
            lines = [[] for _ in range(len(html))]
            for node in np.flatnonzero(is_selected & forest.is_text):
                lines[forest.page[node]].append(forest.texts[node])
            yield pa.array(map("\n".join, lines), pa.string())

    return pages.withColumn("text", extract_text("html"))


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return the node selection mask that maximizes the total log odds.

    A selected node requires its parent, and a selected element requires at least one child. A
    bottom-up pass computes each subtree's best score, and a top-down pass selects the nodes.
    """
    scores = log_odds.astype(np.float64)
    is_selected = np.zeros(len(scores), bool)
    for level in reversed(forest.levels):
        ranked_nodes = level[np.lexsort((-scores[level], forest.parent[level]))]
        _, best_child_idx = np.unique(forest.parent[ranked_nodes], return_index=True)
        is_selected[level] = scores[level] > 0
        is_selected[ranked_nodes[best_child_idx]] = True
        np.add.at(scores, forest.parent[level], scores[level] * is_selected[level])
    is_selected[forest.roots] = scores[forest.roots] > 0
    for level in forest.levels:
        is_selected[level] &= is_selected[forest.parent[level]]
    return is_selected


def _parse_html(pages: pa.Array) -> Forest:
    return Forest(
        html.decode("utf-8-sig", errors="replace") for html in to_utf8_bytes(pages)
    )
