import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bipush.llm import dom, extract_articles
from bipush.sources.tables import create_local_table
from tests.helpers import collect_multiset
from tests.llm.corpus import random_text, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"

# All pages in this file, including the malformed ones, are synthetic.
BLOCK_CASES = {
    "<p>a &amp;\n b&nbsp;&#x1F600; &lt;i&gt;</p>": ["a & b 😀 <i>"],
    "<P>un<b>closed<br>line<p>next</b> <a href='>'>link</a>": [
        "unclosed line",
        "next link",
    ],
    "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->1 < 2": [
        "1 < 2"
    ],
    "before<div>in<hr>side</div>after</p></div>end": [
        "before",
        "in",
        "side",
        "after",
        "end",
    ],
    "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><td>f</table>": list(
        "abcdef"
    ),
    "<header>h</header><nav>n</nav><aside>s</aside><form>f</form><footer>f</footer>x": [
        "x"
    ],
    "<div class='cookieNotice'>c</div><div id=comments><article>c</article></div>x": [
        "x"
    ],
    "<p>a <span class=ad>b <span>c</span> d</span>e<button>f</button><i hidden>g</i>": [
        "a e"
    ],
    "<ul><li><a>a</a><li><a>b</a><li><a>c</a></ul><p><a>d</a> <a>e</a> <a>f</a>": [
        "d e f"
    ],
    "<form><div class=sidebar-layout><article><header><h1>h</h1></header>x": ["h", "x"],
    "<div>" * 5000 + "deep<p class='cut": ["deep"],
}


def extract_texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    articles = extract_articles(
        create_local_table(spark, rows, PAGES_SCHEMA).coalesce(2)
    )
    return [row.text for row in sorted(articles.collect())]


def to_html_paragraphs(texts: list[str]) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize(
    ("page", "blocks"), BLOCK_CASES.items(), ids=range(len(BLOCK_CASES))
)
def test_parse_html_extracts_text_blocks(page, blocks):
    assert [node.text for node in dom.parse_html(page) if node.text] == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ / p li td h1 svg a div nav script = ' x &# <!--".split()
        )
    )
)
def test_self_alignment_is_identity_for_arbitrary_markup(fragments):
    nodes = dom.parse_html("".join(fragments))
    assert dom.align(nodes, nodes) == {i: i for i in range(len(nodes))}


def test_alignment_preserves_order_and_prefers_equal_text():
    page = dom.parse_html("<h1>t</h1><p>a<p>b<p>same<div><p>x<p>y</div>")
    pivot = dom.parse_html("<p>c<p>same<ul><li>z</ul><div><p>y<p>w</div>")
    aligned_texts = {
        page[i].text: pivot[j].text for i, j in dom.align(page, pivot).items()
    }
    assert (
        aligned_texts["same"] == "same"
        and "t" not in aligned_texts
        and "z" not in aligned_texts.values()
    )


def test_alignment_covers_every_node_in_long_child_list():
    def build_tree(seed: str, shared_index: int) -> list[dom.Node]:
        sections = [
            [random_text(3, (seed, n)), random_text(3, (n, seed))] for n in range(200)
        ]
        sections[shared_index][1] = "same"
        return dom.parse_html(
            "".join(f"<div>{to_html_paragraphs(section)}</div>" for section in sections)
        )

    page = build_tree("page", 20)
    pivot = build_tree("pivot", 110)
    alignment = dom.align(page, pivot)
    assert sorted(alignment) == sorted(alignment.values()) == list(range(len(page)))
    assert {page[i].text: pivot[j].text for i, j in alignment.items()}["same"] == "same"


def test_removes_boilerplate_paragraph_from_long_articles(spark):
    bodies = [[random_text(8, (n, i)) for i in range(150 + 9 * n)] for n in range(6)]
    page_blocks = [
        [*b[: 60 + 7 * n], "Support us.", *b[60 + 7 * n :]]
        for n, b in enumerate(bodies)
    ]
    pages = [
        (f"https://a.example/{n}", to_html_paragraphs(blocks))
        for n, blocks in enumerate(page_blocks)
    ]
    assert extract_texts(spark, pages) == ["\n".join(body) for body in bodies]


def test_learns_templates_per_host_and_layout_without_markup_hints(spark):
    about_text, support_text, pages, expected = (
        random_text(300, "about"),
        "Please support us.",
        [],
        [],
    )
    for n in range(8):
        title, *body = [random_text(4 + 10 * i, (n, i)) for i in range(2 + n)]
        article = f"<div class=b><h1>{title}</h1>{to_html_paragraphs([*body, support_text])}</div>"
        teaser = f"<div class=c>{to_html_paragraphs([random_text(8, (n, 'teaser')), 'More'])}</div>"
        cells = f"<td>{about_text}<td><h1>{title}</h1><div>{to_html_paragraphs(body)}</div><div>{support_text}</div>"
        pages += [
            (
                f"https://a.example/{n}",
                f"<div class=a>{about_text}</div><div>{article}{teaser}</div>",
            ),
            (f"HTTP://A.example/old/{n}", f"<table><tr>{cells}</table>"),
            (
                f"//b{n // 2}.example/",
                f"<div>{about_text}</div>{to_html_paragraphs(body)}<div>{support_text}</div>",
            ),
            (f"https://c{n}.example/", to_html_paragraphs([*body, about_text])),
        ]
        expected += [[title, *body], [title, *body], body, [*body, about_text]]
    assert extract_texts(spark, pages) == ["\n".join(blocks) for blocks in expected]


def test_excludes_unlabeled_comments_ads_and_sidebars(spark):
    rng, pages, expected = random.Random(0), [], []
    layouts = [
        "{menu}<div><div class=c3>{story}</div><div class=c4>{talk}</div></div>{side}{end}",
        "{menu}{side}<div><div>{story}</div><div>{talk}</div></div>{end}",
        "{menu}<main><div id=post-{n}000>{story}</div><section>{talk}</section></main>{end}",
        "<table><tr><td>{menu}<tr><td>{side}<td><div class=c7ad4>{story}</div>{talk}</table>{end}",
        "{menu}<article>{story}</article><article>{talk}</article>{side}{end}",
    ]
    for host, layout in enumerate(layouts):
        for n in range(30):
            word_counts = [5, *(rng.randint(5, 60) for _ in range(rng.randint(1, 6)))]
            title, *body = [
                random_text(n_words, rng.random()) for n_words in word_counts
            ]
            comments = [
                random_text(rng.randint(5, 80), rng.random())
                for _ in range(rng.randint(0, 8))
            ]
            ad = f"<div class=c8>{random_text(9, rng.randrange(3))}</div>"
            ad_position = rng.randint(0, 6)
            page = layout.format(
                n=n,
                menu=f"<div class=c1><a>Home</a> {random_text(5, host)}</div>",
                story=f"<h1>{title}</h1>{to_html_paragraphs(body[:ad_position])}{ad}{to_html_paragraphs(body[ad_position:])}",
                talk="".join(
                    f"<div class=c5><b>{text[:4]}</b><p>{text}</div>"
                    for text in comments
                ),
                side=f"<div class=c6><h3>Popular</h3><p>{random_text(25, rng.random())}</div>",
                end=f"<div class=c9><p>{random_text(200, host)}</div>",
            )
            pages.append((f"https://h{host}.example/{n}", page))
            expected.append("\n".join([title, *body]))
    assert extract_texts(spark, pages) == expected


def test_duplicate_and_near_duplicate_articles_are_not_treated_as_boilerplate(spark):
    body = [random_text(30, n) for n in range(4)]
    versions = [body] * 20 + [[*body, "An update."], [*body[:2], "A correction."]]
    pages = [
        (
            "https://a.example/",
            f"<div class=ad>{n}</div><div>{to_html_paragraphs(version)}</div>",
        )
        for n, version in enumerate(versions)
    ]
    assert extract_texts(spark, pages) == ["\n".join(version) for version in versions]


def test_parses_long_number_in_class_name_in_linear_time():
    page = (
        f"<div class={'1' * 50_000}x>kept</div><div class=ad{'1' * 50_000}>advert</div>"
    )
    start_time = time.process_time()
    assert [node.text for node in dom.parse_html(page) if node.text] == ["kept"]
    assert time.process_time() - start_time < 5


def test_extraction_handles_edge_case_rows(spark):
    long_body = [f"é {n}" for n in range(20_000)]
    cases = [
        (None, None, "<p>one", "one"),
        (1, "no url", None, ""),
        (2, "http://a.example", "", ""),
        *[(3, "http://a.example", "<p>two", "two")] * 2,
        (3, "http://a.example", "<p>three", "three"),
        (4, "http://b.example", to_html_paragraphs(long_body), "\n".join(long_body)),
    ]
    pages = create_local_table(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    articles = extract_articles(
        with_clashing_columns(pages.withColumn("text", pages.url))
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert collect_multiset(articles) == {row: expected.count(row) for row in expected}
