"""Tests for exact article extraction from synthetic sites, with and without semantic markup."""

import random
import re
from functools import reduce
from html import escape, unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callmart.llm import queries
from callmart.llm.html_extraction import extract_articles, infer_wrappers
from callmart.llm.html_tokens import parse_page
from callmart.llm.main_text import extract_article_blocks
from callmart.llm.wrappers import Pattern
from callmart.operators.frames import small_frame
from tests.llm.support import (
    read_column_by_key,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

COOKIE_NOTICE = "We use small files to remember you. By reading on, you agree to this and to our terms."
LAYOUTS = {
    "semantic": """<header><h1>The Daily</h1><nav>{links}</nav></header><div class="cookie-bar">{notice}</div><main>
        <article><header><h1>{title}</h1></header>{opening}<div class=ad>{advert}</div>{rest}<form><p>Sign up</form>
        </article><section id=comments>{comments}</section></main><aside><p>{teaser}</aside>
        <footer>{notice}</footer>""",
    "named": """<form><div class="page sidebar-left"><div id=topMenu>{links}</div><div class=story-{n}><h1>{title}</h1>
        {opening}{rest}</div><div class=sidebar><p>{teaser}</div>
        <div class=comment-list>{comments}</div></div></form>""",
    "unnamed": """<div class=a>{links}</div><div class=b><p>{notice}</div><div class=c><div class=d><h1>{title}</h1>
        <div class=e>{opening}<div class=f>{notice}</div>{rest}<div class=g>{links}</div></div></div>
        <div class=h><h3>Also</h3><p>{teaser}</div><div class=i>{comments}</div></div><div class=j>{advert}</div>""",
    "bare": """<div><h1>The Daily</h1>{links}</div><div><h1>{title}</h1>{opening}{rest}<p class=k>{notice}</p>
        <div>{comments}</div></div><div><p>{notice}</p></div>""",
    "table": """<table><tr><td colspan=2>{notice}<tr><td>{links}<td><h1>{title}</h1>{opening}{rest}<td><p>{teaser}
        </table><center>{advert}</center>""",
    "sections": """<div class=top>{links}</div><div class=x><h1>{title}</h1><section>{opening}</section>
        <section>{rest}</section></div><div class=y>{comments}</div>""",
    "flat": """<div class=p>{links}</div><div class=q><h1>{title}</h1></div><div class=r>{opening}
        <div class=s>{advert}</div>{rest}</div><div class=t>{replies}</div>""",
    "grid": """<div class=row><div class=col>{advert}</div></div><div class=row><div class="col tag-social">
        <h1 class=page-header>{title}</h1>{opening}{rest}</div><div class=col><p>{teaser}</div></div>""",
    "boxes": """<div class=u>{links}</div><div class=v><h1>{title}</h1><div class=w>{opening}</div>
        <aside>{advert}</aside><div class=w>{rest}</div></div><div class=z>{teaser}</div>""",
}


def generate_page(layout: str, seed: int) -> tuple[str, str]:
    rng = random.Random(seed)

    def random_text(max_words: int) -> str:
        return " ".join(
            generate_words(rng.randint(max_words // 3, max_words), rng.getrandbits(32))
        )

    title = random_text(9)
    paragraphs = [
        f"{random_text(40)} & <{random_text(9)}>" for _ in range(rng.randint(2, 7))
    ]
    blocks = [
        f"<p>{escape(text).replace('&amp;', '<a href=/x>&#38;</a>')}\n</p>"
        for text in paragraphs
    ]
    comment_template = "<div class=m><div class=n>{}</div><p>{}</p></div>"
    body = LAYOUTS[layout].format(
        n=seed,
        title=title,
        opening=blocks[0],
        rest="".join(blocks[1:]),
        notice=COOKIE_NOTICE,
        advert=random_text(12),
        teaser=random_text(40),
        links="<ul>"
        + "".join(
            f"<li><a href='/{k}'>{random_text(6)}</a>" for k in range(rng.randint(3, 9))
        )
        + "</ul>",
        replies="".join(f"<p>{random_text(60)}" for _ in range(rng.randint(2, 9))),
        comments="".join(
            comment_template.format(random_text(3), random_text(60))
            for _ in range(rng.randint(0, 9))
        ),
    )
    head = f"<head><title>{title}</title><style>p {{}}</style><script>a = '</p><p>' < 1</script></head>"
    return (
        f"<!DOCTYPE html><html>{head}<body><!-- <p>old -->{body}</body></html>",
        "\n\n".join([title, *paragraphs]),
    )


def induce_wrapper(pages) -> Pattern:
    return Pattern.loads(
        reduce(Pattern.absorb, (Pattern.of(parse_page(html)) for html in pages)).dumps()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_articles_from_unseen_pages(layout):
    wrapper = induce_wrapper(generate_page(layout, seed)[0] for seed in range(12))
    for html, article in (generate_page(layout, seed) for seed in range(100, 140)):
        assert "\n\n".join(extract_article_blocks(parse_page(html), wrapper)) == article


def test_wrapper_generalizes_mismatches_to_text_slots_optionals_and_repeats():
    pages = [
        "<h1>Shop</h1><p>one</p><dl><dt>a<dd>1</dl>",
        "<h1>Shop</h1><h2>Sale</h2><p>two<p>three</p><dl><dt>b<dd>2<dt>c<dd>3</dl>",
    ]
    expected = "<body><h1>#fixed</>(<h2>#text</>)?(<p>#text</>)+<dl>(<dt>#text</><dd>#text</>)+</></>"
    assert (
        str(induce_wrapper(pages)) == str(induce_wrapper(reversed(pages))) == expected
    )


def test_wrapper_preserves_all_nodes_and_text():
    pages = [
        "<article>"
        + "".join(f"<p class={word}>{word}" for word in generate_words(400, n))
        for n in range(3)
    ]
    wrapper = induce_wrapper(pages)
    n_nodes = sum(len(list(Pattern.of(parse_page(html)).walk())) for html in pages)
    assert sum(node.n_pages for node in wrapper.walk()) == n_nodes
    assert extract_article_blocks(parse_page(pages[2]), wrapper) == generate_words(
        400, 2
    )


def test_removes_boilerplate_for_host_with_large_wrapper(spark):
    # The site and its notice are synthetic test data.
    menu = (
        "<nav>"
        + "".join(f"<p class={word}>{word}</p>" for word in generate_words(600, 0))
        + "</nav>"
    )
    notice = "<p class=x1>This text may not be copied without written permission.</p>"
    articles = [
        [" ".join(generate_words(40, 10 * n + i)) for i in range(1, 4)]
        for n in range(8)
    ]
    bodies = [
        "".join(f"<p>{paragraph}</p>" for paragraph in article) for article in articles
    ]
    rows = [
        (n, f"//a.example/{n}", f"{menu}<article>{body}{notice}</article>")
        for n, body in enumerate(bodies)
    ]
    pages_df = small_frame(
        spark, rows, "page_id long, url string, html string"
    ).coalesce(2)
    extracted = sorted(
        extract_articles(pages_df, infer_wrappers(pages_df, fan_in=3)).collect()
    )
    assert [row.text for row in extracted] == [
        "\n\n".join(article) for article in articles
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("just  text, 1 < 2 &amp;&nbsp;so&#x20;on", ["just text, 1 < 2 & so on"]),
        (
            "<p>un<b>bro</b>ken<br>line<br> <br>next<P>last<b><p>open",
            ["unbroken line", "next", "last", "open"],
        ),
        (
            "<p title='a>b'>seen<span hidden>no</span> <button>no</button>too<svg/>!",
            ["seen too!"],
        ),
        (
            "<article><p>a<ul><li>b<li>c</ul><blockquote>d</blockquote><table><tr><td>e<td>f</table>g",
            list("abcdefg"),
        ),
        ("<nav>menu</nav><article></article><footer>imprint</footer>", []),
        ("<div>" * 5_000 + "deep" + "</div>" * 5_000, ["deep"]),
        ("<pre>x = 1 <span class=comment># one</span></pre>", ["x = 1 # one"]),
        ("a&#" + "9" * 5_000 + ";b", ["a\ufffdb"]),
        ("<p>cut<script>never closed", ["cut"]),
        ("<p>many" * 20_000, ["many"] * 20_000),
    ],
    ids=range(10),
)
def test_extracts_blocks_from_edge_case_markup(html, blocks):
    assert (
        extract_article_blocks(parse_page(html), None)
        == extract_article_blocks(parse_page(html), induce_wrapper([html]))
        == blocks
    )


_TAGS = "p div h1 ul li td tr table b a form nav article svg br script".split() + [
    "div hidden",
    "span class=ad",
]
_HTML_FRAGMENTS = st.sampled_from(
    [
        *(f"<{prefix}{tag}>" for tag in _TAGS for prefix in ("", "/")),
        "x",
        "y z",
        "<",
        "<!--",
        "&",
    ]
)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.lists(_HTML_FRAGMENTS, min_size=8, max_size=40).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_malformed_html_yields_subsequence_of_page_blocks(pages):
    page = parse_page(pages[0])
    remaining_texts = (node.text for node in page.walk())
    assert all(
        block in remaining_texts
        for block in extract_article_blocks(page, induce_wrapper(pages))
    )


def test_extract_articles_handles_skewed_sites_and_edge_case_rows(spark, as_if_large):
    page_counts = dict.fromkeys(LAYOUTS, 8) | {"unnamed": 70}
    cases = [
        (n, f"https://{site}.example/{n}", *generate_page(site, n))
        for site in page_counts
        for n in range(page_counts[site])
    ]
    cases += [
        cases[0],
        (None, None, None, ""),
        (1, "", "", ""),
        (2, "no url", "<p>kept", "kept"),
    ]
    pages_df = small_frame(
        spark, [row[:3] for row in cases], "page_id long, url string, html string"
    ).coalesce(3)
    wrappers_df = infer_wrappers(with_conflicting_columns(pages_df), fan_in=9)
    assert_same_rows(
        extract_articles(with_conflicting_columns(pages_df), wrappers_df),
        [(*row[:2], row[3]) for row in cases],
    )
    assert_same_rows(infer_wrappers(pages_df.repartition(2), fan_in=9), wrappers_df)
    assert (
        extract_articles(pages_df.limit(0), infer_wrappers(pages_df.limit(0))).collect()
        == []
    )


def test_page_articles_query_returns_article_element_text(spark, sample_folder):
    def extract_expected_text(html: str) -> str:
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<[^>]*>", " ", part)).split())
                    for part in parts
                ),
            )
        )

    articles = {
        page_id: extract_expected_text(html)
        for page_id, html in read_column_by_key(
            sample_folder, "pages", "page_id", "html"
        ).items()
    }
    result_df = queries.page_articles(spark, sample_folder)
    assert result_df.columns == ["page_id", "url", "text", "n_chars"]
    assert_same_rows(
        result_df.drop("url"),
        [(page_id, text, len(text)) for page_id, text in articles.items()],
    )
