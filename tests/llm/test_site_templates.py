"""Tests for main text extraction and boilerplate removal. All pages and hosts are synthetic."""

import html
import re

import pytest

from claimsift.llm import queries
from claimsift.llm.joins import BROADCAST_LIMIT_SETTING
from claimsift.llm.page_outline import Outline
from claimsift.llm.site_templates import extract_main_text
from tests.llm.corpus import assert_rows, generate_text, read_rows, table


def collect_main_texts(spark, pages: list[tuple[str, str]]) -> list[str]:
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    return [
        row.text
        for row in sorted(extract_main_text(table(spark, "pages", rows)).collect())
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a\n  b&nbsp;&amp; <b>c</b>d &#233;&lt;i&gt;<p> </p><p>e<br>f",
            "a b & cd é<i>\ne\nf",
        ),
        (
            "<title>t</title><script>var p='</p>x'</script><style>p{}</style><!-- c -->a",
            "a",
        ),
        (
            "<header>h</header><nav>n</nav>a<aside>s</aside><form>f</form><footer>f</footer>",
            "a",
        ),
        (
            '<p class="ad-top">x<p id="cookieNotice">y<p class="loaded">a<p hidden>z',
            "a",
        ),
        (
            "x<article><header><h1>T</h1></header>a<div class=comments>c</div></article>y",
            "T\na",
        ),
        (
            "<main><p>A long story.</p><article>Teaser</article></main>x",
            "A long story.\nTeaser",
        ),
        (
            '<form><div class="with-sidebar"><main>a</main><div>s</div></div></form>',
            "a",
        ),
        (
            "<div><a href=/>Home</a> <a href=/a>About</a></div><p>See <a href=/>it</a>.",
            "See it.",
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table></div>f",
            "a\nb\nc\nd\ne\nf",
        ),
        ("<![if x]>a<![odd>b &#" + "9" * 5000 + ";", "ab \N{REPLACEMENT CHARACTER}"),
        (
            '<P title="a > b">1 < 2<svg/><span class=ad><span>x</span>y</span>!<a b="',
            "1 < 2!",
        ),
        (
            "<div class=a><h1>Title</h1>Text</div><div class=a>b</div><div id=c>c",
            "Title\nText\nb",
        ),
        ('<div class="post tag-cookies has-comments">a</div>', "a"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(14),
)
def test_extracts_main_text_using_markup_only(page, text):
    assert Outline(page).text() == text


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_removes_unmarked_boilerplate_only_on_hosts_where_it_repeats(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def make_page(seed: int) -> str:
        return f"<div><p>Welcome to us</p><p>Day {seed // 5}</p></div><div><p>{generate_text(seed)}</div>"

    urls = ["https://Big.test:443/a", "http://me@big.test?b"] * 5 + [
        "http://small.test",
        None,
    ]
    texts = collect_main_texts(
        spark, [(url, make_page(seed)) for seed, url in enumerate(urls)]
    )
    assert texts[:10] == [generate_text(seed) for seed in range(10)]
    assert texts[10:] == [
        f"Welcome to us\nDay 2\n{generate_text(seed)}" for seed in (10, 11)
    ]


def test_article_text_is_boilerplate_only_if_on_nearly_all_pages(spark):
    bodies = [
        [generate_text(seed), *["A common saying."] * (seed % 2)] for seed in range(10)
    ]
    template = (
        "<article><p>{}<p>Tell a friend.</article><footer><p>A common saying.</footer>"
    )
    pages = [("http://a.test", template.format("<p>".join(body))) for body in bodies]
    assert collect_main_texts(spark, pages) == ["\n".join(body) for body in bodies]


def test_detects_separate_templates_for_small_sections_of_large_host(spark):
    sections = [
        ("http://a.test/shop/item", "<main>{}<p>Prices may change.</main>"),
        ("http://a.test/item", '<html lang="de"><main>{}<p>Ohne Gewähr.</main>'),
        ("http://a.test/item", "<main class=wiki>{}<p>Anyone may edit.</main>"),
    ]
    sections = sections * 6 + [("http://a.test/item", "<main>{}</main>")] * 60
    bodies = [
        [generate_text(seed), *["A common saying."] * (seed % 2)]
        for seed in range(len(sections))
    ]
    bodies[-1] += ["Prices may change.", "Ohne Gewähr."]
    pages = [
        (url, template.format("<p>" + "<p>".join(body)))
        for (url, template), body in zip(sections, bodies)
    ]
    assert collect_main_texts(spark, pages) == ["\n".join(body) for body in bodies]


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    pages = [
        ("http://a.test", f"<p class=ad>{n}<article>{generate_text(0)}</article>")
        for n in range(20)
    ]
    assert set(collect_main_texts(spark, pages)) == {generate_text(0)}


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def build_expected_row(page: dict) -> dict:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        return {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }

    pages = read_rows(sample_dir, "pages")
    assert_rows(
        queries.page_texts(spark, sample_dir),
        [build_expected_row(page) for page in pages],
    )


def test_handles_edge_case_pages_and_empty_input(spark, odd_corpus, empty_corpus):
    texts = [(1, ""), (2, ""), (4, ""), (None, "x"), (None, "x")]
    expected = [
        {"page_id": page_id, "text": text, "n_chars": len(text)}
        for page_id, text in texts
    ]
    assert_rows(queries.page_texts(spark, odd_corpus), expected)
    assert_rows(queries.page_texts(spark, empty_corpus), [])
