"""Test leaf block extraction on handwritten cases and the block labeller on held-out pages."""

import html
import random
import re
from itertools import compress

import pytest

from order_insights.llm import plans
from order_insights.llm.corpus import read_corpus
from order_insights.llm.html_blocks import extract_leaf_blocks, label_main_content
from order_insights.llm.html_extraction import extract_main_text, train_block_labeller
from tests.llm.support import generate_text, read_arrow_table, with_conflicting_columns
from tests.support import make_df

PAGES_SCHEMA = "page_id long, url string, html string"
LAYOUTS = (
    "<header>{0}</header><nav>{menu}</nav><article>{main}</article><footer>{1}</footer>",
    '<div class="cookie-notice">{0}</div><ul id="menu">{menu}</ul><div class="post">{main}'
    '<div class="ad">{1}</div></div><div id="comments"><div class="content">{2}</div></div>',
    '<form><div>{menu}</div><main>{main}<aside>{0}</aside></main><div class="sidebar">{1}</div>',
)
# Layouts that differ from the generated pages. ``other`` is boilerplate resembling article text.
FOREIGN_LAYOUTS = (
    '<nav>{menu}</nav><article>{main}</article><section id="comments">{other}</section>',
    '<div class="x1">{other}</div><article>{main}</article><div class="x2">{other}</div>',
    '<ul>{menu}</ul><div class="cookie">{other}</div><div>{main}</div><footer>{other}</footer>',
    '<div class="has-sidebar"><div id="content">{main}</div><div id="sidebar">{other}</div></div>',
    '<article class="comments-open">{main}<div class="advert">{other}</div></article>',
    '<main><article>{main}</article>Top<div class="related"><article>{other}</article></div>',
    "<article>{main}<section><article>{other}</article></section></article>",
    '<div class="sidebar"><article>{other}</article></div><article>{main}</article>',
    '<article>{main}<div class="commentList">{other}</div><div role="dialog">{other}</div>',
)


def invented_page(seed):
    """Generate a synthetic page and return its HTML and main text."""
    rng = random.Random(seed)
    paragraphs = [
        generate_text(rng.random(), rng.randint(25, 80))
        for _ in range(rng.randint(1, 6))
    ]
    markup = rng.choice(LAYOUTS).format(
        *(generate_text(rng.random(), rng.randint(2, 8)) for _ in range(3)),
        menu="".join(
            f'<li><a href="/">{word}</a>' for word in generate_text(seed, 5).split()
        ),
        main="".join(f"<p>{text}</p>" for text in paragraphs),
    )
    return markup, "\n\n".join(paragraphs)


@pytest.fixture(scope="module")
def extract(spark):
    def extract_texts(markups):
        pages = with_conflicting_columns(
            make_df(spark, PAGES_SCHEMA, [(None, None, markup) for markup in markups])
        )
        return [row.text for row in extract_main_text(pages, labeller).collect()]

    training_rows = [(seed, "", invented_page(seed)[0]) for seed in range(80)]
    labeller = train_block_labeller(
        make_df(spark, PAGES_SCHEMA, [*training_rows, (None, None, None)])
    )
    return extract_texts


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        (None, []),
        ("<title>t</title><style>p{}</style><script>x='</p>'</script><!-- c -->", []),
        ("<p>a<b>b</b>\n &amp;&#233;&nbsp;c<br>d<p>1 < 2", ["ab &é c d", "1 < 2"]),
        ("a<div>b<script>x</script>c</span></div>d</p><hr>e", ["a", "bc", "d", "e"]),
        ("<![odd[ x ]]><table><tr><td>a<td>b<tr><td>c", ["a", "b", "c"]),
        (
            "a<span hidden>x<span>y</span>z</span>b<p><i style='display: none'>x</p>c",
            ["ab", "c"],
        ),
        ("<p>a <button>x</button><picture><img></picture><video>y</video> b", ["a b"]),
        (
            '<p>a <span class="ad">x</span> <span class="comment">// b</span>',
            ["a // b"],
        ),
        pytest.param("<div>" * 20_000 + "deep", ["deep"], id="deep"),
    ],
)
def test_extracts_leaf_blocks(markup, texts):
    assert [block.text for block in extract_leaf_blocks(markup)] == texts


@pytest.mark.parametrize(
    "markup",
    [
        '<article><h2 id="related-work">a</h2><p>b</p><h2 class="related">x</h2></article>',
        "<article><blockquote>a<footer>b</footer></blockquote><footer>x</footer></article>",
        "<article><p>a</p><article>x</article><p>b</p></article>",
        "<article><h1>a</h1><article>b</article></article>",
        "<article><article>a</article><article>b</article></article>",
        "<article>a</article><article><article>b</article></article>",
        '<article><header><h1>a</h1></header>b</article><div id="sideBar"><article>xxx</article>',
        '<div class="top-content">x</div><div class="sidebar-wrap"><article><p>a<p>b</article>',
    ],
)
def test_markup_labels_separate_main_content_from_boilerplate(markup):
    blocks = extract_leaf_blocks(markup)
    assert [block.text for block in compress(blocks, label_main_content(blocks))] == [
        "a",
        "b",
    ]


def test_plan_extracts_exact_article_text(spark, sample):
    def extract_article_text(markup):
        blocks = re.search("(?s)<article>(.*)</article>", markup)[1].split("<p>")
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = {
        page["page_id"]: page for page in read_arrow_table(sample, "pages").to_pylist()
    }
    for page_id, url, text, n_chars in plans.page_texts(spark, sample).collect():
        page = pages.pop(page_id)
        assert (url, text, n_chars) == (
            page["url"],
            extract_article_text(page["html"]),
            len(text),
        )
    assert not pages


def test_extracts_unseen_pages_with_and_without_semantic_markup(extract):
    markups, texts = zip(*map(invented_page, range(100, 150)))
    assert extract(markups) == list(texts)
    plain_markups = [
        re.sub(r"<(/?)(?!a\b|li\b)\w+[^>]*>", r"<\1div>", markup) for markup in markups
    ]
    assert (
        sum(
            actual == expected
            for actual, expected in zip(extract(plain_markups), texts)
        )
        >= 45
    )


def test_labeller_trained_on_one_template_generalizes_to_other_layouts(spark, sample):
    labeller = train_block_labeller(read_corpus(spark, sample, "pages"))
    pages, texts = [], []
    for seed, layout in enumerate(FOREIGN_LAYOUTS * 5):
        paragraphs = [generate_text(seed + 100 * i, 40) for i in range(1 + seed % 5)]
        markup = layout.format(
            menu='<li><a href="/">Home</a><li><a href="/news">News</a>',
            main="".join(f"<p>{text}</p>" for text in paragraphs),
            other=f"<p>{generate_text(seed + 50, 40)}</p>",
        )
        pages.append((seed, "", markup))
        texts.append("\n\n".join(paragraphs))
    result = extract_main_text(make_df(spark, PAGES_SCHEMA, pages), labeller)
    assert [row.text for row in result.collect()] == texts


def test_handles_edge_case_pages(extract):
    blocks = [generate_text(seed, 30) for seed in range(3000)]
    long_page = "<article><p>" + "<p>".join(blocks)
    menu = '<nav><a href="/">Home</a></nav>'
    result = extract([None, "", menu, blocks[0], long_page, long_page])
    assert result == ["", "", "", blocks[0], *["\n\n".join(blocks)] * 2]


def test_keeps_all_blocks_without_training_data(spark):
    labeller = train_block_labeller(make_df(spark, PAGES_SCHEMA, []))
    page = make_df(spark, PAGES_SCHEMA, [(1, "u", "<nav>a</nav>b")])
    assert extract_main_text(page, labeller).first().text == "a\n\nb"
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, []), labeller).isEmpty()
