"""Tests for HTML block parsing, LSTM gradients and main text extraction on unseen pages."""

import html
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fairstream.llm import lstm, queries
from fairstream.llm.html_blocks import VECTOR_SIZE, block_vectors, read_blocks
from fairstream.llm.html_extraction import (
    extract_main_text,
    fit_block_labeller,
    extract_main_text_batch,
)
from fairstream.llm.html_layouts import generate_labelled_layout
from fairstream.llm.tables import read_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    generate_text,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import data_dir, frame

# The article and the page layouts that wrap it are synthetic test data.
TITLE = "Harbour bridge reopens"
FIRST_PARAGRAPH = (
    "The old harbour bridge opened to traffic again on Monday, two years after engineers found "
    "cracks in three of its piers, and the first buses crossed it shortly before dawn."
)
SECOND_PARAGRAPH = (
    "Shop owners on both banks said that trade had fallen by a third during the closure, and that "
    "they now hope for a busy summer with many more visitors."
)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About us</a></ul>"
READER_COMMENT = "I have lived here for forty years and I think that it was about time they fixed it."
PAGES = {
    "semantic tags": f"""<header><h1>Daily Post</h1><nav>{NAV_LINKS_HTML}</nav></header>
        <div id="cookie-banner"><p>We use cookies to improve your visit.</p>
        <button>OK</button></div>
        <main><article>{ARTICLE_HTML}<div class="share-bar"><a>Share</a> <a>Print</a></div></article>
        <section id="comments"><h2>Comments</h2><article><p>{READER_COMMENT}</p></article>
        <form><label>Name</label><textarea>Your reply</textarea></form></section></main>
        <aside><h3>Most read</h3><p>{READER_COMMENT}</p></aside>
        <footer><p>Imprint and terms</p></footer>""",
    "class names": f"""<body class="has-sidebar"><div id="siteHeader">Daily Post</div>
        <div class="main-menu">{NAV_LINKS_HTML}</div><div class="wrap"><div class="post tag-ads">
        <h1>{TITLE}</h1><div class="entry-content"><p>{FIRST_PARAGRAPH}</p>
        <div class="ad-slot">Buy two pairs of boots and get a third for free.</div><p>{SECOND_PARAGRAPH}</p>
        </div></div><ol class="comment-list"><li><div class="comment-content"><p>{READER_COMMENT}</p></div>
        </ol><div class="right-sidebar"><p>{READER_COMMENT}</p></div></div>
        <div id="footer">Imprint</div>""",
    "anonymous": f"""<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div></div>
        <div>&copy; Daily Post</div>""",
    "unmarked comments": f"<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><div><p>{READER_COMMENT}</p></div>",
    "misleading wrappers": f"""<form><nav>{NAV_LINKS_HTML}</nav><div class="content-sidebar-wrap">
        <article>{ARTICLE_HTML}</article><aside>{NAV_LINKS_HTML}</aside></div><footer>Imprint</footer></form>""",
    "capitals": f"""<DIV CLASS="menu">Home News</DIV><DIV ID="content">{ARTICLE_HTML}</DIV>
        <DIV CLASS="comments"><P>{READER_COMMENT}</P></DIV><P STYLE="DISPLAY: NONE">{READER_COMMENT}</P>""",
    "compound names": f"""<div id="topnav">Home News</div><div id="maincontent">{ARTICLE_HTML}</div>
        <div id="rightsidebar"><p>{READER_COMMENT}</p></div><div id="pagefooter">Imprint</div>""",
    "title outside": f"""<nav>{NAV_LINKS_HTML}</nav><div><h1 id="social-side-of-the-bridge">{TITLE}</h1>
        <div class="article-body"><p>{FIRST_PARAGRAPH}</p><p><a name="trade">{SECOND_PARAGRAPH}</a></p></div></div>""",
    "stock phrases": f"""<div><p>We use cookies to improve your visit.</p></div><div>{NAV_LINKS_HTML}</div>
        <div>{ARTICLE_HTML}</div><div><h3>2 Comments</h3><div>Kim says:<p>{READER_COMMENT}</p></div></div>
        <div>Daily Post. All rights reserved.</div>""",
    "one table": f"""<table><tr><td><a href=/>Home</a> | <a href=/news>News</a></td></tr>
        <tr><td><a href=/a>Sport</a><br><a href=/b>Weather</a></td><td>{ARTICLE_HTML}</td></tr>
        <tr><td>Copyright Daily Post</td></tr></table>""",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_block_labeller(read_table(spark, data_dir("sf0.001"), "pages"))


def extract_article_text(page: str) -> str:
    article = page[page.index("<article>") : page.index("</article>")]
    blocks = (
        re.sub("<[^>]*>", "", block) for block in re.split("</?(?:p|h1)>", article)
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a <b>b</b>c<br>d\n\t e<P>f", ["a bc d e", "f"]),
        (
            "&lt;p&gt; &amp;amp;<hr>&#233;&#x41;&nbsp;&bogus;",
            ["<p> &amp;", "éA &bogus;"],
        ),
        (
            '<title>t</title><script>a="</p>"</SCRIPT ><style>p{}</style><!-- <p>c -->ok',
            ["ok"],
        ),
        (
            "<a title='>' href=\"a>b\">1 < 2</a></span></p><![if x]>3<img alt=it's>",
            ["1 < 2", "3"],
        ),
        (
            "<p hidden>a</p><div style='display: none'><p>b</div><svg/><p title='a hidden'>c",
            ["c"],
        ),
        ("<ul><li hidden>a<li>b</ul><select><option>c</select>d<!-- open", ["b", "d"]),
        ("&#" + "9" * 5000, ["�"]),
    ],
    ids=range(7),
)
def test_read_blocks_handles_markup_edge_cases(page, texts):
    assert [block.text for block in read_blocks(page)] == texts


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>", "</p>", "<a x='", "<!--", "<script ", "<", '<i "']
)
def test_pathological_markup_is_parsed_in_linear_time(piece):
    assert read_blocks("text " + piece * 100_000 + ">")[0].text.startswith("text")


@given(
    st.lists(
        st.sampled_from([*"<p> </p> <li> <a> </a> <hr> < &".split(), "é ", "\xa0"])
    )
)
def test_block_vectors_are_always_finite(fragments):
    blocks = read_blocks("".join(fragments))
    vectors = block_vectors(blocks)
    assert vectors.shape == (len(blocks), VECTOR_SIZE)
    assert np.isfinite(vectors).all()


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    params = {name: v.astype(float) for name, v in lstm.init_parameters(3, rng).items()}
    sequences = [rng.normal(size=(length, 3)) for length in (5, 2, 1)]
    labels = [np.array([1, 0, lstm.UNLABELLED, 1, 0]), np.array([0, 1]), np.array([1])]

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed = params | {name: params[name] + delta}
        logits = np.concatenate(
            [lstm.predict(perturbed, [sequence])[0] for sequence in sequences]
        )
        targets = np.concatenate(labels)
        return ((np.logaddexp(0, logits) - targets * logits) * (targets >= 0)).sum()

    for name, gradient in lstm.compute_gradient(params, sequences, labels).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert central_difference == pytest.approx((gradient * delta).sum(), rel=1e-5)


def test_query_extracts_exact_article_text(spark):
    rows_by_id = collect_by_id(
        queries.html_extraction(spark, data_dir("sf0.1")), "page_id"
    )
    for page in load_sample_table("pages", "sf0.1"):
        text = extract_article_text(page["html"])
        assert rows_by_id.pop(page["page_id"])[1:] == (page["url"], text, len(text))
    assert not rows_by_id


@pytest.mark.parametrize("design", PAGES)
def test_extracts_article_from_unseen_layouts(labeller, design):
    assert extract_main_text_batch([PAGES[design]], labeller) == [
        f"{TITLE}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    ]


def test_keeps_article_text_containing_boilerplate_phrases(labeller):
    lines = [
        TITLE,
        FIRST_PARAGRAPH,
        "The mayor's comments on copyright made it into the newsletter.",
        SECOND_PARAGRAPH,
    ]
    page = f"<nav>{NAV_LINKS_HTML}</nav><article><h1>{TITLE}</h1><p>{'<p>'.join(lines[1:])}</article>"
    assert extract_main_text_batch([page], labeller) == ["\n".join(lines)]


def test_page_context_reduces_error_rate_on_held_out_layouts(labeller):
    rng = random.Random(99)
    words = generate_text(rng, 2000).split()
    pages = [generate_labelled_layout(words, rng) for _ in range(300)]
    sequences = [block_vectors(blocks) for blocks, _ in pages]
    true_labels = np.concatenate([labels for _, labels in pages])

    def compute_error_rate(inputs) -> float:
        return np.mean(
            (np.concatenate(lstm.predict(labeller, inputs)) > 0) != true_labels
        )

    assert compute_error_rate(sequences) < 0.02
    assert (
        compute_error_rate(sequences)
        < compute_error_rate(np.concatenate(sequences)[:, None]) / 2
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, labeller):
    lines = [
        generate_text(random.Random(seed), 1 + seed % 30) for seed in range(10_000)
    ]
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article><p>{'<p>'.join(lines)}</article><footer>Imprint</footer>"
    pages = [
        None,
        "",
        "<html></html>",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        long_page,
        long_page,
    ]
    pages_df = with_conflicting_columns(
        frame(spark, [(page, "old") for page in pages], "html string, text string")
    )
    actual = extract_main_text(pages_df, labeller).collect()
    assert [row.text for row in actual] == [""] * 4 + ["\n".join(lines)] * 2
    assert_conflicting_columns_preserved(actual)
