"""Tests that main text extraction recovers the exact article from synthetic HTML pages."""

import html
import math
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from starcast.llm import jobs
from starcast.llm.main_text import (
    TagPath,
    extract_main_text,
    main_text,
    score_blocks,
    smooth_path_features,
)
from starcast.sources.tables import create_local_df
from tests.helpers import assert_same_rows, get_physical_plan, collect_tuples
from tests.llm.made_up import generate_text, with_conflicting_columns

LAYOUTS = {
    "semantic": "<header><h1>Site</h1>{notice}</header><nav>{menu}</nav><main><article>{article}<footer>{legal}"
    '</footer></article><section id="comments">{comments}</section></main><aside>{teasers}</aside>'
    "<form>{notice}<input></form>",
    "named": '<div class="page has-sidebar"><div class="topMenu">{menu}</div><p class="cookie-bar">{notice}</p><div '
    'class="post">{article}</div><div class="comment-list">{comments}</div><div id="sidebar">{teasers}</div></div>',
    "obfuscated": '<div class="c1">{menu}</div><div class="c2">{notice}</div><div class="c3"><div class="c4">{article}'
    '</div><div class="c5">{comments}</div></div><div class="c6">{teasers}</div><div class="c7"><p>{legal}</p></div>',
    "nameless": "<div>{menu}</div><div>{notice}</div><div>{article}</div><div>{comments}</div><div>{teasers}</div>"
    "<div><p>{legal}</p></div>",
    "table": "<table><tr><td colspan=3>{notice}<tr><td>{menu}<td>{article}<td>{teasers}<tr><td>{legal}</table>",
    "in a form": '<form id="all"><div class="ad-frame"><div class="a">{menu}</div><div class="b">{article}</div></div>',
}
HTML_FRAGMENTS = "< > / ! -- = \" ' & # 1 x <p <div </div> <td> <li> <h1> <a href <b> </b> <script".split()


def generate_sentence(rng, min_words, max_words):
    return " ".join(
        generate_text(rng.randrange(10**6), rng.randint(min_words, max_words)).split()
    )


def build_page(layout, seed):
    """Return an HTML page and its expected article blocks: headline, paragraphs, subheading, list, quote and table."""
    rng = random.Random(seed)
    short_texts = [generate_sentence(rng, 1, 6) for _ in range(8)]
    long_texts = [
        generate_sentence(rng, 40, 120) + " <&>" for _ in range(rng.randint(3, 8))
    ]
    lead, *paragraphs = map(html.escape, long_texts)
    article = (
        f'<h1>{short_texts[0]}</h1><p>{lead.replace(" ", " <a href=/x>", 1).replace(",", "</a>,", 1)}<h2>{short_texts[1]}</h2>'
        f"<ul><li>{short_texts[2]}<li><em>{short_texts[3]}</em></ul><blockquote><p>{short_texts[4]}</blockquote>"
        f'<div class="z9"><p>{generate_sentence(rng, 5, 15)}</p></div><script>if (a < b) x = "</p>";</script>'
        f'<div class="z8"><table><tr><td>{short_texts[5]}<td>{short_texts[6]}</table></div>'
        + "".join(
            f"<p>\n  {paragraph} </p><!-- <p>unseen</p> -->" for paragraph in paragraphs
        )
        + f"<p>{short_texts[7]}</p>"
    )
    boilerplate = {
        "menu": "<ul>"
        + "".join(
            f'<li><a href="/">{generate_sentence(rng, 1, 3)}</a>' for _ in range(30)
        )
        + "</ul>",
        "comments": "".join(
            f'<div class="k"><h4>Sam</h4><p>{generate_sentence(rng, 5, 30)}</p></div>'
            for _ in range(5)
        ),
        "teasers": "".join(
            f'<h3><a href="/">More</a></h3><p>{generate_sentence(rng, 10, 20)}</p>'
            for _ in range(3)
        ),
        "notice": generate_sentence(rng, 15, 30),
        "legal": generate_sentence(rng, 10, 20),
    }
    head = "<!DOCTYPE html><html><head><title>Title</title><style>p > a {}</style></head><body>"
    return head + layout.format(article=article, **boilerplate), [
        short_texts[0],
        long_texts[0],
        *short_texts[1:7],
        *long_texts[1:],
        short_texts[7],
    ]


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    for seed in range(40):
        page, blocks = build_page(layout, seed)
        assert main_text(page).split("\n\n") == blocks


def test_threshold_filters_boilerplate_without_markup_hints():
    page, blocks = build_page(LAYOUTS["obfuscated"], 0)
    assert len(main_text(page, threshold=0).split("\n\n")) > len(blocks) + 15


@pytest.mark.parametrize("tag, n_words", [("article", 10), ("div", 50)])
def test_prefers_short_article_with_headline_over_longer_unmarked_comments(
    tag, n_words
):
    rng = random.Random(2)
    text = generate_sentence(rng, n_words, n_words)
    comments = "".join(
        f'<div class="k"><p>{generate_sentence(rng, 20, 40)}</p></div>'
        for _ in range(5)
    )
    assert (
        main_text(
            f'<{tag}><h1>News</h1><p>{text}</{tag}><div class="j">{comments}</div>'
        )
        == f"News\n\n{text}"
    )


@pytest.mark.parametrize("n_comments", [2, 10, 300])
@pytest.mark.parametrize(
    "comment",
    [
        '<div class="k"><a href="/sam">Sam</a> wrote<p>{}</p></div>',
        "<div><p>{}</p><div>Sam, 3 May</div></div>",
        '<li><h4><a href="/sam">Sam</a></h4><p>{}</li>',
        "<li>Sam, 2 days ago<p>{}</li>",
    ],
)
def test_drops_unmarked_comments_regardless_of_count(comment, n_comments):
    rng = random.Random(n_comments)
    text = generate_sentence(rng, 40, 40)
    thread = "".join(
        comment.format(generate_sentence(rng, 20, 60)) for _ in range(n_comments)
    )
    assert (
        main_text(f"<div><h1>News</h1><p>{text}</div><div><h3>Talk</h3>{thread}</div>")
        == f"News\n\n{text}"
    )


@pytest.mark.parametrize(
    "section",
    [
        '<div class="s"><h3>Step 1</h3><p>{}</div>',
        '<div class="s"><h2><a href="/shop">Kettle</a></h2><p>{}</div>',
        '<div class="s"><p>{}<figure><figcaption>Figure 2</figcaption></figure></div>',
        '<div class="s"><p>{}<ul><li>200 g of flour</ul></div>',
    ],
)
def test_repeated_sections_of_unmarked_article_are_not_treated_as_comments(section):
    lead, *paragraphs = (
        generate_sentence(random.Random(seed), 60, 60) for seed in range(9)
    )
    blocks = main_text(
        f'<div class="a"><p>{lead}</div>' + "".join(map(section.format, paragraphs))
    ).split("\n\n")
    assert set(paragraphs) <= set(blocks)


@pytest.mark.parametrize(
    "frame",
    ["<article><h1>Live</h1><p>{lead}</p>{posts}</article>", "<h1>Forum</h1>{posts}"],
)
def test_keeps_thread_when_it_is_the_main_content(frame):
    lead, *posts = (
        generate_sentence(random.Random(seed), 20, 60) for seed in range(12)
    )
    page = frame.format(
        lead=lead,
        posts="".join(f'<div class="k">10:15<p>{post}</div>' for post in posts),
    )
    assert set(posts) <= set(main_text(page).split("\n\n"))


def test_drops_banner_but_keeps_link_only_paragraph():
    text = generate_sentence(random.Random(3), 80, 80)
    assert (
        main_text(f'<div>{text}</div><div><a href="/buy">Buy</a></div><div>End</div>')
        == f"{text}\n\nEnd"
    )
    assert main_text(f'<p>{text}<p><a href="/source">Source</a>') == f"{text}\n\nSource"


def test_keeps_article_lead_and_all_sections():
    lead, *paragraphs = (
        generate_sentence(random.Random(seed), n_words, n_words)
        for seed, n_words in enumerate([60, 90, 80, 4])
    )
    sections = "".join(
        f"<section><h2>Part</h2><p>{paragraph}</section>" for paragraph in paragraphs
    )
    page = f'<article><header><h1>News</h1></header><div class="lead">{lead}</div>{sections}</article>'
    assert main_text(page) == "\n\nPart\n\n".join([f"News\n\n{lead}", *paragraphs])


def test_punctuation_distinguishes_prose_from_keyword_list():
    text = generate_sentence(random.Random(1), 200, 200)
    keywords = re.sub("[.,]", "", text)[: len(text) * 2 // 3]
    assert (
        main_text(f'<div class="a">{keywords}</div><div class="b">{text}</div>') == text
    )
    assert (
        main_text(f'<div class="a">{text}</div><div class="b">{text}</div>')
        == f"{text}\n\n{text}"
    )


def test_smoothing_matches_brute_force_sum_over_path_pairs():
    rng = random.Random(0)
    paths = [
        TagPath(),
        *(
            TagPath("p", rng.randrange(n), rng.random(), rng.random())
            for n in range(1, 40)
        ),
    ]
    features = [rng.random() for _ in paths]
    ancestors = [set()]
    for index, path in enumerate(paths[1:], start=1):
        ancestors.append(ancestors[path.parent] | {index})

    def compute_decay(source, target):
        return math.prod(paths[i].up for i in source - target) * math.prod(
            paths[i].down for i in target - source
        )

    expected = [
        sum(x * compute_decay(source, target) for x, source in zip(features, ancestors))
        for target in ancestors
    ]
    assert smooth_path_features(paths, features) == approx(expected)


@pytest.mark.parametrize(
    "page, text",
    [
        ("plain 1 < 2 text", "plain 1 < 2 text"),
        (
            "<P>a&amp;lt;b &eacute;&#233;&#xE9; &am &#0000000065;&#99999999999;</P>",
            "a&lt;b ééé &am A\ufffd",
        ),
        (
            "<p> one\t<b>tw</b>o<br/>three&nbsp; four<hr>five<p>six",
            "one two three four\n\nfive\n\nsix",
        ),
        ("<p><b>open<br><p>next</b></i></div></p>", "open\n\nnext"),
        ('<p title="a > b" data-x=it\'s>kept<svg/>.<a href="cut', "kept."),
        ("<p>kept<script>never closed <p>lost", "kept"),
        (
            '<p>a <span class="ad">buy</span><button>ok</button>b<p hidden>c<p style="display: none">d',
            "a b",
        ),
        (
            '<pre>x = 1 <span class="comment"># one</span></pre><h2 id="related-work">Work</h2>',
            "x = 1 # one\n\nWork",
        ),
        (
            '<div class="ad">A long, long advert. Buy now!</div><article><h1>Hi</h1><p>Hi.</article>',
            "Hi\n\nHi.",
        ),
        (
            '<nav>Home</nav><article></article><div class="ad">Buy.</div><p><a href="/">Top</a><footer>Ours.',
            "",
        ),
    ],
)
def test_handles_small_and_malformed_pages(page, text):
    assert main_text(page) == text


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_input_yields_whitespace_normalized_blocks(fragments):
    assert all(
        block == " ".join(block.split())
        for block in main_text("".join(fragments)).split("\n\n")
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>deep. ", "<b>x</p>", "<a b='", "<!--", "<", "&#1", "1", "<p a", "</b><li>x"],
)
def test_pathological_pages_parse_in_linear_time(piece):
    start = time.process_time()
    main_text("&#" + piece * 50_000)
    assert time.process_time() - start < 10


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_text(1, 300_000).split())
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>no id"),
        *[(3, "<p>twice")] * 2,
        (4, f"<nav>x</nav><p>{long_text}<p>end"),
    ]
    pages_df = with_conflicting_columns(
        create_local_df(spark, rows, "page_id bigint, html string").selectExpr(
            "*", "7 AS text"
        )
    )
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == pages_df.columns
    expected = [
        (1, ""),
        (2, ""),
        (None, "no id"),
        *[(3, "twice")] * 2,
        (4, f"{long_text}\n\nend"),
    ]
    assert_same_rows(extracted_df.select("page_id", "text"), expected)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_job_extracts_article_from_every_sample_page(spark, medium_data):
    expected = []
    for page_id, url, page in collect_tuples(
        spark.read.parquet(f"{medium_data}/pages.parquet")
    ):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<br>", " "),
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    texts_df = jobs.page_texts(spark, medium_data)
    assert_same_rows(texts_df, expected)
    assert "Exchange" not in get_physical_plan(texts_df)


@pytest.mark.parametrize(
    "broken",
    [
        "<a href=/>Home <a href=/news>News</a>",
        "<a href=/><p>Home</a>",
        "<button><p>Accept</button>",
        "<video><p>Your browser cannot play this.</video>",
        '<span class="ad"><p>Buy now!</span>',
    ],
)
def test_keeps_article_after_link_or_control_with_missing_end_tag(broken):
    paragraphs = [generate_sentence(random.Random(seed), 40, 60) for seed in range(3)]
    page = broken + "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    assert main_text(page).split("\n\n") == paragraphs


def test_mismatched_end_tags_split_blocks_like_a_browser():
    assert (
        main_text("<div><h2>Title</h3>One.</p>Two.</div>", threshold=0)
        == "Title\n\nOne.\n\nTwo."
    )


def test_filtering_scored_blocks_by_threshold_matches_main_text(spark):
    pages = [None, "", *(build_page(layout, 1)[0] for layout in LAYOUTS.values())]
    rows = [(index, page, "clash", "extra") for index, page in enumerate(pages)]
    pages_df = create_local_df(
        spark, rows, "page_id bigint, html string, score string, `a.b` string"
    )
    scored_df = score_blocks(pages_df)
    assert scored_df.columns == [
        "page_id",
        "a.b",
        "place",
        "tag",
        "path",
        "score",
        "text",
    ]
    assert "Exchange" not in get_physical_plan(scored_df)
    blocks = sorted(
        collect_tuples(scored_df.select("page_id", "place", "score", "text"))
    )
    for threshold in (0, 0.1, 0.4, 0.9):
        for index, page in enumerate(pages):
            selected_texts = [
                text
                for page_id, _, score, text in blocks
                if page_id == index and score > threshold
            ]
            assert "\n\n".join(selected_texts) == main_text(page or "", threshold)
    assert score_blocks(pages_df.union(pages_df)).count() == 2 * len(blocks)
    assert score_blocks(pages_df.limit(0)).isEmpty()
