"""HTML extraction tests. All pages, reader comments and malformed markup are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from downrange.llm.boosting import BoostedTrees
from downrange.llm.dom import Forest
from downrange.llm.html_extraction import decode, extract_main_text, train_extractor
from tests.llm.corpus import LONG_TEXT, make_text, with_clashing_columns
from tests.support import make_df, get_physical_plan, collect_sorted_rows

LABELLED_SCHEMA = "html string, main_text string"
FRAGMENTS = (
    "<div> </div> <p> </p> <li> <a> </a> <br> <script> </script> <![ ]> <!-- & &# < x y"
)


def page(seed: int, *more_blocks: str) -> tuple[str, str]:
    rng = random.Random(seed)

    def random_text() -> str:
        return make_text(rng.randrange(10**6), rng.randint(1, 40))

    blocks = [random_text() for _ in range(rng.randint(2, 7))] + list(more_blocks)
    open_tag, close_tag = rng.choice(
        [("<article>", "</article>"), ('<div id="postBody">', "</div>")]
    )
    body = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}"
        + f'<div class="ad-slot">{random_text()}</div>' * (rng.random() < 0.2)
        for block in blocks[1:]
    )
    sections = [
        open_tag + body + close_tag,
        f'<div><a href="/">{random_text()}</a></div>',
        f"<aside><p>{random_text()}</p></aside>",
        f'<div class="comments"><article><p>{random_text()}</p></article></div>',
        f"<footer>{random_text()}</footer>",
    ]
    return "".join(rng.sample(sections, len(sections))), "\n".join(blocks)


@pytest.fixture(scope="module")
def model(spark):
    pages = make_df(
        spark, [*map(page, range(300)), (None, "a"), ("<p>a", None)], LABELLED_SCHEMA
    )
    return train_extractor(pages, max_nodes=5000, trees=15)


def extract_texts(html: str) -> list[str]:
    return [text for text in Forest([html]).texts if text]


def test_extracts_main_text_from_held_out_pages_without_shuffle(spark, model):
    extracted = extract_main_text(
        make_df(spark, [*map(page, range(1000, 1200))], LABELLED_SCHEMA), model
    )
    assert (
        np.mean(
            [a == b for a, b in collect_sorted_rows(extracted, "text", "main_text")]
        )
        >= 0.99
    )
    assert "Exchange" not in get_physical_plan(extracted)


def test_text_blocks_are_unescaped_and_normalized():
    html = (
        "<title>no</title><style>p{}</style><script>a='</p>'</script><!-- no -->"
        "<p> a &amp;\n\tb&#233;<b>c</b>&nbsp;d &amp;lt; <br>e<p>f<ul><li>g<li>h</ul>i"
    )
    assert extract_texts(html) == ["a & béc d &lt;", "e", "f", "g", "h", "i"]
    assert Forest(["<ul><li><p>a<li>b</ul>"]).depth.tolist() == [0, 1, 2, 3, 4, 2, 3]


@settings(max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS.split()), max_size=14), st.randoms())
def test_decode_finds_optimal_consistent_labels(fragments, rng):
    forest = Forest(["".join(fragments)])
    num_nodes = len(forest.texts)
    assert np.isfinite(forest.features()).all()
    log_odds = np.array([rng.uniform(-3, 3) for _ in range(num_nodes)])

    def is_consistent(labels) -> bool:
        parents = {forest.parent[node] for node in range(1, num_nodes) if labels[node]}
        return parents == {node for node in set(forest.parent[1:]) if labels[node]}

    best_score = max(
        log_odds @ labels
        for labels in product((0, 1), repeat=num_nodes)
        if is_consistent(labels)
    )
    decoded = decode(forest, log_odds)
    assert is_consistent(decoded) and log_odds @ decoded == pytest.approx(best_score)


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    trees = BoostedTrees.fit(features[:2000], labels[:2000], trees=20, depth=3)
    assert np.mean((trees.log_odds(features[2000:]) > 0) == labels[2000:]) > 0.95


def test_edge_case_pages(spark, model):
    html, main_text = page(2000, LONG_TEXT)
    rows = [
        (None, ""),
        ("", ""),
        ("<script>never closed", ""),
        ("</div><![odd]><footer>small print", ""),
        (html, main_text),
        (html, main_text),
    ]
    pages = with_clashing_columns(make_df(spark, rows, LABELLED_SCHEMA)).selectExpr(
        "*", "1 as text"
    )
    extracted = extract_main_text(pages, model)
    assert extracted.columns == pages.columns
    assert collect_sorted_rows(extracted, "html", "text") == collect_sorted_rows(
        pages, "html", "main_text"
    )
    assert extract_texts("<div>" * 5000 + "deep") == ["deep"]


def test_empty_tables(spark, model):
    assert extract_main_text(make_df(spark, [], LABELLED_SCHEMA), model).isEmpty()
    with pytest.raises(ValueError, match="no labelled page"):
        train_extractor(make_df(spark, [], LABELLED_SCHEMA))
