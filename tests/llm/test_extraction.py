"""Tests for wrapper induction on synthetic sites and text extraction from the sample pages."""

import html
import random
import re

import pytest

from highstreet.llm import wrappers
from highstreet.llm.extraction import extract_main_text, page_main_texts
from highstreet.llm.page_trees import parse_page
from highstreet.llm.wrappers import Slot, extract_articles, match_trees
from tests.llm.corpora import create_corpus_df, prose, load_sample_rows
from tests.support.comparing import assert_rows

# Synthetic site layouts. Some use semantic markup; others need page comparison to find boilerplate.
LAYOUTS = {
    "nameless": "<div>{fixed}</div><div><div><h1>{title}</h1>{body}</div><div>{noise}</div></div>"
    "<div><p>All rights reserved</p></div>",
    "table": "<table><tr><td colspan=2>{fixed}<tr><td><a href=/>Home</a> <a href=/n>{noise}</a>"
    "<td><h1>{title}</h1>{body}<tr><td>Imprint</table>",
    "flat": "<div>{fixed}</div><h1>{title}</h1>{body}<div>Imprint</div>",
    "headline apart": "<div class=top><h1>Site</h1></div><div class=c1><h1>{title}</h1>"
    "<div class=text>{body}</div><div class=x9><p>{noise}</p></div></div><div>{fixed}</div>",
    "long comments": "<p>{noise}</p><div><div><h1>{title}</h1>{body}</div><div>"
    + "<div><b>Reader</b><p>{noise} {noise}</p></div>" * 12
    + "</div></div>",
    "named": "<form><header><h1>Site</h1></header><div id=cookieBar>{noise}</div>"
    "<div class='page has-sidebar'><main><article><header><h1>{title}</h1></header>{body}"
    "<aside>{noise}</aside><div class=ad-slot>{noise}</div></article>"
    "<section id=comments><article>{noise} {fixed}</article></section></main></div></form>",
}


def article(article_id: int) -> list[str]:
    paragraphs = [prose((article_id, index), 25) for index in range(1 + article_id % 4)]
    return [f"Headline {article_id}", *paragraphs]


def page(layout: str, article_id: int, extra_html: str = "") -> str:
    title, *paragraphs = article(article_id)
    body = "".join(f"<p>{text}</p>" for text in paragraphs) + extra_html
    boilerplate = prose("legal notice", 300)
    noise = prose(("noise", article_id), 6)
    content = LAYOUTS[layout].format(
        title=title, body=body, fixed=boilerplate, noise=noise
    )
    return f"<html><head><title>{title}</title></head><body>{content}</body></html>"


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("count", [2, 12])
def test_removes_site_boilerplate(layout, count):
    texts = extract_articles([page(layout, i) for i in range(count)])
    assert texts == ["\n".join(article(i)) for i in range(count)]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_line_is_boilerplate_only_if_in_nearly_all_articles(layout):
    pages = [page(layout, i, "<p>Follow us</p>") for i in range(8)]
    assert extract_articles(pages)[0] == "\n".join(article(0))
    assert extract_articles([*pages[:5], page(layout, 5), page(layout, 6)])[0].endswith(
        "Follow us"
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_duplicate_articles_are_not_treated_as_boilerplate(layout):
    article_ids = [3] * 9 + [5]
    texts = extract_articles([page(layout, article_id) for article_id in article_ids])
    assert texts == ["\n".join(article(article_id)) for article_id in article_ids]


def test_removes_rotating_ads_within_articles():
    ads = [f"<div class=x{i}>{prose(('advert', i % 3), 8)}</div>" for i in range(9)]
    texts = extract_articles([page("nameless", *entry) for entry in enumerate(ads)])
    assert texts == ["\n".join(article(i)) for i in range(9)]


@pytest.mark.parametrize("tags", [("div", "div"), ("h2", "p")])
@pytest.mark.parametrize("pool", [1, 3])
def test_removes_boilerplate_block_in_middle_of_long_articles(tags, pool):
    articles = [
        [prose((article_id, i), 10) for i in range(200)] for article_id in range(9)
    ]
    pages = []
    for article_id, texts in enumerate(articles):
        blocks = [f"<{tag}>{text}</{tag}>" for tag, text in zip(tags * 100, texts)]
        blocks.insert(
            100, f"<div class=box>{prose(('box', article_id % pool), 8)}</div>"
        )
        pages.append(f"<div>Menu</div><div>{''.join(blocks)}</div><div>End</div>")
    assert extract_articles(pages) == ["\n".join(texts) for texts in articles]


@pytest.mark.parametrize("seed", range(10))
def test_finds_maximum_matching_for_wide_trees(seed, monkeypatch):
    def to_slot(node) -> Slot:
        slot = Slot(node.label, children=[to_slot(child) for child in node.children])
        slot.texts.update(node.texts)
        return slot

    rng = random.Random(seed)
    blocks = [
        "<div>{}</div>",
        "<h2>{}</h2>",
        "<div><p>{}</p></div>",
        "<div><h3>a</h3>{}</div>",
    ]
    left, right = (
        parse_page(
            "".join(rng.choice(blocks).format(rng.randrange(99)) for _ in range(90))
        )[1]
        for _ in range(2)
    )
    size, _ = match_trees(to_slot(left), right)
    monkeypatch.setattr(wrappers, "_match_many", wrappers._match_small_trees)
    assert size == match_trees(to_slot(left), right)[0]


@pytest.mark.parametrize(
    "block", ["<div>{}</div>", "<div class=par><p>{}</p></div>", "{}<hr>"]
)
def test_extracts_paragraphs_with_nonstandard_markup(block):
    bodies = ("".join(map(block.format, article(i)[1:])) for i in range(8))
    texts = extract_articles(
        [f"<div>Menu</div><div>{body}</div><div>End</div>" for body in bodies]
    )
    assert texts == ["\n".join(article(i)[1:]) for i in range(8)]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p> a &amp;\n b&#x21; &lt;p&gt;&eacute;<p>c<br>d<b>e</b>f",
            "a & b! <p>é\nc def",
        ),
        ("<p>a<script>x = '</p>'</script> b<!-- c --><span class=ad>d</span>", "a b"),
        ("<div>a<p>b</p>c<hr>d</div></div></p>", "a\nb\nc\nd"),
        ("<article><ul><li>a<li>b<ul><li>c</ul></ul><p>a</article>", "a\nb\nc\na"),
        (
            "<article><p>a <a href=x>b</a><ul>" + "<li><a href=x>c</a>" * 3 + "</ul>",
            "a b",
        ),
        (
            "<p>a<p hidden>b<p style='display: none'>c<p>d<span class=ad>e<p>f",
            "a\nd\nf",
        ),
        ("<div>advert</div><article></article>", ""),
        (
            "<section><p>long long long long</section><section><p>b",
            "long long long long\nb",
        ),
        ("<![if x]><p>a<![unknown[ b ]]><p", "a"),
        (f"just text &#{'9' * 5000}; 1 < 2", "just text \ufffd 1 < 2"),
        ("<div>x" * 3000, "\n".join("x" * 3000)),
        ("<article>" + "<h2>x</h2><p>y</p>" * 3000, "\n".join("xy" * 3000)),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_single_page(markup, text):
    assert extract_articles([markup]) == [text]


def test_tree_matching_preserves_order_and_prefers_larger_subtree():
    wrapper = Slot(
        "body", children=[Slot("div"), Slot("div", children=[Slot("h1")]), Slot("p")]
    )
    _, tree = parse_page("<p>a</p><div><h1>b</h1></div>")

    size, pairs = match_trees(wrapper, tree)
    assert size == 3
    assert [(slot, node) for slot, node, _ in pairs] == [
        (wrapper.children[1], tree.children[1])
    ]


def test_job_extracts_articles_from_sample_pages(spark, large_sample_dir):
    def extract_article_tag_text(markup: str) -> str:
        inner = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            re.sub("<.*?>", "", block) for block in re.split("</?(?:p|h1)>", inner)
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(text).split()) for text in blocks))
        )

    pages = load_sample_rows(large_sample_dir, "pages")
    texts = [extract_article_tag_text(row["html"]) for row in pages]
    expected = [
        (row["page_id"], row["url"], text, len(text)) for row, text in zip(pages, texts)
    ]
    assert_rows(page_main_texts(spark, large_sample_dir), expected)


def test_boilerplate_detection_uses_all_pages_of_host(spark):
    def make_page_with_ad(i: int) -> str:
        markup = page("nameless", i, f"<div>{prose(('advert', i % 100), 8)}</div>")
        return markup.replace("<body>", "<body><div>Sale</div>") if i % 2 else markup

    def make_div_only_page(i: int) -> str:
        return f"<div>Menu</div><div><div>{'</div><div>'.join(article(i))}</div></div>"

    sites = {
        "adverts": [(make_page_with_ad(i), article(i)) for i in range(600)],
        "often": [
            (
                page("nameless", i, "<p>Bye</p>" * is_shown),
                article(i) + ["Bye"] * is_shown,
            )
            for i, is_shown in enumerate([True] * 260 + [False] * 40)
        ],
        "copies": [(make_div_only_page(i), article(i)) for i in range(3, 400, 4)] * 3,
    }
    cases = [
        (f"//{host}.example", *case) for host, pages in sites.items() for case in pages
    ]
    rows = [(i, url, markup) for i, (url, markup, _) in enumerate(cases)]
    extracted_df = extract_main_text(create_corpus_df(spark, rows, "pages")).select(
        "page_id", "text"
    )
    assert_rows(extracted_df, [(i, "\n".join(case[2])) for i, case in enumerate(cases)])


def test_handles_edge_case_rows_and_host_with_many_cohorts(spark):
    urls = [
        "http://big.example/a",
        "HTTPS://WWW.Big.example:8080?b",
        "//user@big.example#c",
    ]
    rows = [
        (i, urls[i % 3], page("nameless", i), "\n".join(article(i))) for i in range(200)
    ]
    rows += rows[:1] * 40
    rows += [
        (None, None, None, ""),
        (1, urls[0], "", ""),
        (1, "no url", "<p>alone 😀", "alone 😀"),
        (None, None, "<p>alone 😀<p>too", "alone 😀\ntoo"),
    ]
    extracted_df = extract_main_text(
        create_corpus_df(spark, [row[:3] for row in rows], "pages")
    )
    assert_rows(
        extracted_df,
        [(page_id, url, text, len(text)) for page_id, url, _, text in rows],
    )
    assert extract_main_text(create_corpus_df(spark, [], "pages")).collect() == []
