"""Test main-text extraction on synthetic sites, and the suffix array against brute force."""

import html
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithgraph.llm.html_extraction import extract_main_text
from kithgraph.llm.kernels import ragged
from kithgraph.llm.kernels.markup import Page
from kithgraph.llm.kernels.suffixes import (
    max_covering_counts,
    count_containing_streams,
    build_suffix_array,
)
from tests.building import frame
from tests.comparing import assert_rows
from tests.llm.corpora import random_text

BOILERPLATE_TEXT = "Sign up today and never miss one of our fine stories again"


def make_pages_df(spark, pages):
    rows = [(n, *page) for n, page in enumerate(pages)]
    return frame(spark, "page_id bigint, url string, html string", rows).repartition(3)


def extract_page_texts(spark, pages, **options):
    rows = sorted(extract_main_text(make_pages_df(spark, pages), **options).collect())
    assert all(row.n_chars == len(row.text) for row in rows)
    return [row.text for row in rows]


def random_article(rng):
    return [
        random_text(rng, 5),
        *(
            f"{random_text(rng, rng.randint(15, 50))} & <more>"
            for _ in range(rng.randint(2, 5))
        ),
    ]


def render_body(blocks):
    return f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{html.escape(block)}</p>" for block in blocks[1:]
    )


def make_non_semantic_page(rng, blocks):
    """Build a page without semantic markup, so only repetition across the host identifies its boilerplate."""
    sidebar = "".join(f"<p>{random_text(random.Random(n), 150)}</p>" for n in range(8))
    return (
        f"<div><div><a href=/>Home</a> <a href=/a>About</a></div><div>{sidebar}</div>"
        f"<div>{render_body(blocks)}<p>{BOILERPLATE_TEXT}</p></div><div><p>{random_text(rng, 6)}</p><p>{random_text(rng, 6)}</p></div></div>"
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=25), min_size=1, max_size=5),
    st.integers(2, 7),
)
def test_suffix_array_and_per_token_stream_counts_match_brute_force(streams, length):
    tokens = [token for stream in streams for token in stream]
    suffix_array, _ = build_suffix_array(np.array(tokens, np.int64), length)
    assert [tokens[pos : pos + length] for pos in suffix_array] == sorted(
        tokens[pos : pos + length] for pos in range(len(tokens))
    )

    ngrams_by_stream = [
        [tuple(stream[pos : pos + length]) for pos in range(len(stream) - length + 1)]
        for stream in streams
    ]
    expected = [
        max(
            [
                1,
                *(
                    sum(ngram in other for other in ngrams_by_stream)
                    for ngram in ngrams[max(pos - length + 1, 0) : pos + 1]
                ),
            ]
        )
        for stream, ngrams in zip(streams, ngrams_by_stream)
        for pos in range(len(stream))
    ]
    bounds = ragged.lengths_to_bounds([len(stream) for stream in streams])
    assert (
        max_covering_counts(
            count_containing_streams(np.array(tokens, np.int64), bounds, length), length
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>b</b>c\n &amp; &#233;&eacute;<br>d<p>e", ["a bc & éé d", "e"]),
        (
            '<title>t</title><script>x = "</p><p>no"</script><style>p{}</style><!-- <p>no --><p>yes',
            ["yes"],
        ),
        (
            "<nav><ul><li>a<li>b</nav>c<aside>d</aside><form>e</form><footer>f</footer>",
            ["c"],
        ),
        (
            '<div class="cookie-notice">a</div><div id=userComments><p>b</div><p hidden>c<p class=lead>d',
            ["d"],
        ),
        (
            '<div class="page has-sidebar">a</div><form><main>b</main></form>',
            ["a", "b"],
        ),
        (
            "<header><h1>site</h1></header><article><header><h1>a</h1>by</header>b<article>c</article>",
            ["a", "b"],
        ),
        ("<table><tr><td>a<td>b</table></div></b>1 < 2", ["a", "b", "1 < 2"]),
        ("a<br>b<br> <br>c", ["a b", "c"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=[
        "inline",
        "code",
        "furniture",
        "hints",
        "wrappers",
        "headers",
        "broken",
        "breaks",
        "deep",
    ],
)
def test_splits_pages_into_blocks(markup, blocks):
    assert Page(markup).blocks == blocks


@pytest.mark.parametrize(
    "group_bytes", [4 << 20, 200_000], ids=["whole host", "split host"]
)
def test_extracts_article_and_removes_boilerplate_without_semantic_markup(
    spark, group_bytes
):
    rng = random.Random(100)
    articles = [random_article(rng) for _ in range(80)]
    pages = [
        (f"https://Plain.example:8080/{n}", make_non_semantic_page(rng, blocks))
        for n, blocks in enumerate(articles)
    ]
    assert extract_page_texts(spark, pages, group_bytes=group_bytes) == [
        "\n\n".join(blocks) for blocks in articles
    ]


@pytest.mark.parametrize(
    "group_bytes",
    [4 << 20, 30_000, 1_000],
    ids=["whole", "large groups", "tiny groups"],
)
def test_boilerplate_threshold_applies_per_host_regardless_of_group_size(
    spark, group_bytes
):
    rng = random.Random(5)
    clean_texts = [random_text(rng, 40) for _ in range(150)]
    with_boilerplate = [f"{text} {BOILERPLATE_TEXT}" for text in clean_texts]
    # Inside an article, an n-gram is removed if it appears on at least 120 of the 150 distinct pages.
    cases_by_host = {
        "just-enough": (with_boilerplate[:120] + clean_texts[120:], clean_texts),
        "one-short": (
            with_boilerplate[:119] + clean_texts[119:],
            with_boilerplate[:119] + clean_texts[119:],
        ),
        "copies-add-nothing": (
            with_boilerplate[:119] + clean_texts[119:] + with_boilerplate[:40],
            with_boilerplate[:119] + clean_texts[119:] + with_boilerplate[:40],
        ),
        "copies-dilute-nothing": (
            with_boilerplate[:120] + clean_texts[120:] * 2,
            clean_texts + clean_texts[120:],
        ),
        "one-page": (with_boilerplate[:1] * 150, with_boilerplate[:1] * 150),
        "blank": ([""] * 150, [""] * 150),
    }
    pages = [
        (f"//{host}/", f"<article>{text}</article>")
        for host, (texts, _) in cases_by_host.items()
        for text in texts
    ]
    assert extract_page_texts(spark, pages, group_bytes=group_bytes) == [
        text for _, texts in cases_by_host.values() for text in texts
    ]


def test_removes_frequent_notices_from_each_template_of_large_host(spark):
    rng = random.Random(7)
    pages, expected = [], []
    quote = random_text(rng, 12)
    original = random_article(rng)
    templates = [
        ("div", 100, True),
        ("div", 99, False),
        ("article", 160, True),
        ("article", 159, False),
    ]
    for tag, count, is_removed in templates * 2:
        notice = random_text(rng, 12)
        sidebar = f"<p>{random_text(rng, 900)}<p>{random_text(rng, 900)}" * is_removed
        for n in range(count):
            blocks = random_article(rng)
            if tag == "article":
                blocks[0] = BOILERPLATE_TEXT if n % 2 else blocks[0]
                blocks.insert(rng.randint(1, len(blocks)), quote)
            copies = 1 + (n < 20)
            pages += [
                f"<div>{sidebar}</div><{tag}>{render_body(blocks)}<p>{notice}</p></{tag}>"
            ] * copies
            expected += [blocks if is_removed else [*blocks, notice]] * copies
    versions = [[*original, f"update {n}"] for n in range(110)]
    pages += [f"<div>{render_body(blocks)}</div>" for blocks in versions]
    actual = extract_page_texts(spark, [("//editions/", page) for page in [*pages, ""]])
    assert actual == ["\n\n".join(blocks) for blocks in [*expected, *versions, []]]


@pytest.mark.parametrize(
    ("group_bytes", "script"), [(4 << 20, 0), (4 << 20, 30_000), (100_000, 0)]
)
def test_extracts_articles_from_multi_template_hosts_of_any_size(
    spark, group_bytes, script
):
    rng, pages, expected = random.Random(8), [], []
    for num_templates, count in [(2, 200), (3, 150), (10, 40)]:
        sidebars = [
            f"<p>{random_text(rng, 900)}<p>{random_text(rng, 900)}"
            for _ in range(num_templates)
        ]
        for n in range(count):
            expected.append(random_article(rng))
            page = f"<div>{sidebars[n % num_templates]}</div><div>{render_body(expected[-1])}</div>"
            pages.append(
                (f"//of{num_templates}/", f"<script>{'x' * script}</script>{page}")
            )
    assert extract_page_texts(spark, pages, group_bytes=group_bytes) == [
        "\n\n".join(blocks) for blocks in expected
    ]


def test_class_and_id_hints_remove_boilerplate_but_keep_article_text(spark):
    rng = random.Random(9)
    long_text = random_text(rng, 200)
    blocks_by_markup = {
        f'<section id="social-history"><p>{long_text}</section>': [long_text],
        '<h2 id="related-work">Related work</h2><section id=advertising><p>It sells.</section>': [
            "Related work",
            "It sells.",
        ],
        '<p>It closed at <span class="share-price">12</span> today.': [
            "It closed at 12 today."
        ],
        '<pre>x = 1 <span class="hljs-comment"># one</span></pre>': ["x = 1 # one"],
        "<p><a href=/a>The first source</a><p><a href=/b>The second</a>": [
            "The first source",
            "The second",
        ],
        f'<div class="ad">Buy it</div><section id="comments"><p>{long_text}</section>': [],
        f'<ol class="comment-list"><li>{long_text}</ol><div class="share"><p><a href=/s>Pass it on</a></div>': [],
    }
    pages = [
        f"<article><h1>Title</h1><p>Opening words.</p>{markup}</article>"
        for markup in blocks_by_markup
    ]
    expected = [
        ["Title", "Opening words.", *blocks] for blocks in blocks_by_markup.values()
    ]
    for blocks in (["Title", "Short."], ["Title", long_text]):
        pages.append(
            f'<p>Elsewhere</p><article class="post comments-open">{render_body(blocks)}</article>'
        )
        expected.append(blocks)
    pages += [
        f'<p>Elsewhere</p><article class="post comments-open"><p>{long_text}</article>',
        "<div>a<p>b</div><div>c<p>d",
    ]
    expected += [[long_text], ["a", "b"]]
    rows = [(f"//site{n}/", page) for n, page in enumerate(pages)]
    for blocks in (random_article(rng), random_article(rng)):
        rows.append(
            (
                "//two/",
                f'<article>{render_body(blocks)}<div class="legal-notice">{BOILERPLATE_TEXT}</div></article>',
            )
        )
        expected.append(blocks)
    assert extract_page_texts(spark, rows) == [
        "\n\n".join(blocks) for blocks in expected
    ]


@pytest.mark.parametrize(
    "group_bytes", [4 << 20, 6_000], ids=["whole hosts", "split hosts"]
)
def test_extraction_matches_ngram_count_reference(spark, group_bytes):
    rng, pages, expected = random.Random(10), [], []
    for host in range(6):
        shared_passages = [
            (random_text(rng, rng.randint(5, 14)), probability)
            for probability in (1, 0.9, 0.8, 0.5)
        ]

        def make_block(passage, probability):
            prefix = random_text(rng, rng.choice([0, 1, 10]))
            suffix = random_text(rng, rng.randint(0, 9))
            return (
                f"{prefix} {passage * (rng.random() < probability)} {suffix}".split()
                or ["word"]
            )

        articles = [
            [make_block(*args) for args in shared_passages]
            for _ in range(rng.randint(4, 40))
        ]
        streams = [
            [token for words in article for token in (*words, None)]
            for article in articles
        ]
        page_counts = Counter(
            ngram
            for stream in streams
            for ngram in set(zip(*(stream[offset:] for offset in range(8))))
        )
        min_pages = max(5, 0.8 * len(streams))
        for article, stream in zip(articles, streams):
            starts = [
                pos
                for pos in range(len(stream))
                if page_counts[tuple(stream[pos : pos + 8])] >= min_pages
            ]
            covered, kept_blocks, block_start = (
                {pos + offset for pos in starts for offset in range(8)},
                [],
                0,
            )
            is_near_duplicate = sum(
                stream[pos] is not None for pos in covered
            ) >= 0.8 * sum(map(len, article))
            for words in article:
                uncovered_words = [
                    word
                    for pos, word in enumerate(words, block_start)
                    if pos not in covered
                ]
                kept_blocks.append(
                    words
                    if is_near_duplicate
                    or (uncovered_words and len(words) - len(uncovered_words) < 8)
                    else uncovered_words
                )
                block_start += len(words) + 1
            pages.append(
                (
                    f"//host{host}/",
                    "<article>" + "".join(f"<p>{' '.join(words)}" for words in article),
                )
            )
            expected.append(
                "\n\n".join(" ".join(words) for words in kept_blocks if words)
            )
    assert extract_page_texts(spark, pages, group_bytes=group_bytes) == expected
    assert sum(map(len, expected)) < 0.8 * sum(len(page) for _, page in pages)


def test_parses_pages_of_split_host_once(spark):
    rng = random.Random(6)
    pages_df = make_pages_df(
        spark,
        [
            ("//large/", make_non_semantic_page(rng, random_article(rng)))
            for _ in range(20)
        ]
        + [("//small/", "text")],
    )
    extracted_df = extract_main_text(pages_df, group_bytes=50_000)
    assert len(extracted_df.collect()) == 21
    final_plan = (
        extracted_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert (
        final_plan.count("MapInArrow") == 2
    ), "one parser for whole hosts and one for split hosts"
    assert (
        final_plan.count("FlatMapCoGroupsInArrow") == 2
    ), "one pass to count and one to extract"
    assert "Window" not in final_plan


def test_aggregates_ngram_block_and_position_counts_across_group_bands(spark):
    rng, pages, expected = random.Random(11), [], []
    quote = random_text(rng, 12)
    for count, is_removed in [(160, True), (159, False)]:
        notice = random_text(rng, 12)
        for n in range(count):
            title, first, *rest = random_article(rng)
            if n % 3:
                rest.insert(rng.randint(0, len(rest)), quote)
            pages.append(
                f"<article>{render_body([title, f'{first} {BOILERPLATE_TEXT} {title}', *rest, notice])}</article>"
            )
            # Every article paragraph has the same suffix, so it is removed along with the boilerplate that follows it.
            expected.append(
                [
                    title,
                    f"{first.removesuffix(' & <more>')} {title}",
                    *rest,
                    *[notice] * (not is_removed),
                ]
            )
    assert sum(map(len, pages)) > 2 * 256 * 400
    actual = extract_page_texts(
        spark, [("//banded/", page) for page in pages], group_bytes=400
    )
    assert actual == ["\n\n".join(blocks) for blocks in expected]


def test_extracts_articles_from_single_pages_with_varied_layouts(spark):
    rng = random.Random(4)
    blocks = [random_text(rng, 6), *(random_text(rng, 40) for _ in range(4))]
    title, *paragraphs = (
        f"<{tag}>{block}</{tag}>" for tag, block in zip(["h1", *"pppp"], blocks)
    )
    first_half = "".join(paragraphs[:2])
    second_half = "".join(paragraphs[2:])
    body = render_body(blocks)
    comments = (
        "<div>"
        + "".join(
            f"<div><h4>reader {n}</h4><p>{random_text(rng, 60)}</p></div>"
            for n in range(9)
        )
        + "</div>"
    )
    links = (
        "<ul>"
        + "".join(f"<li><a href=/{n}>{random_text(rng, 7)}</a>" for n in range(5))
        + "</ul>"
    )
    layouts = [
        f"<div>{links}</div><div>{body}</div>{comments}",
        f"<div>{title}<div class=text>{first_half}{second_half}</div></div>{comments}",
        f"<main>{title}<section>{first_half}</section><div class=ad>buy</div><section>{second_half}</section>{comments}</main>",
        f"<form><div class='layout sidebar-left'><div class=sidebar>{random_text(rng, 300)}</div><div>{body}</div></div>",
        f"<table><tr><td>{links}<td>{'<br><br>'.join(blocks)}<td><p>a<p>b</table>",
        f"<article><h2>teaser</h2><p>{random_text(rng, 20)}</article><div>{body}</div>",
        f"<article>{body}{links}</article><article><p>{random_text(rng, 900)}</article>",
    ]
    pages = [(f"https://site{n}.example/", layout) for n, layout in enumerate(layouts)]
    assert extract_page_texts(spark, pages) == ["\n\n".join(blocks)] * len(layouts)


def test_removes_inline_boilerplate_only_on_host_that_repeats_it(spark):
    rng = random.Random(1)
    clean_texts = [random_text(rng, 30) for _ in range(7)]
    pages = [
        (
            f"http://{'lone' if n == 6 else 'busy'}.example/{n}",
            f"<article><p>{text} {BOILERPLATE_TEXT}</p></article>",
        )
        for n, text in enumerate(clean_texts)
    ]
    assert extract_page_texts(spark, pages) == [
        *clean_texts[:6],
        f"{clean_texts[6]} {BOILERPLATE_TEXT}",
    ]


def test_keeps_duplicate_articles_and_infrequent_quotes(spark):
    rng = random.Random(2)
    original = random_article(rng)
    articles_by_host = {
        "copies": [original] * 8,
        "versions": [[*original, f"update {n}"] for n in range(8)],
        "quotes": [
            random_article(rng) + [BOILERPLATE_TEXT] * (n < 4) for n in range(10)
        ],
    }
    host_article_pairs = [
        (host, blocks)
        for host, articles in articles_by_host.items()
        for blocks in articles
    ]
    pages = [
        (
            f"//{host}/",
            f"<p>{random_text(rng, 9)}<article>{render_body(blocks)}</article>",
        )
        for host, blocks in host_article_pairs
    ]
    assert extract_page_texts(spark, pages) == [
        "\n\n".join(blocks) for _, blocks in host_article_pairs
    ]


def test_returns_one_result_per_edge_case_row(spark):
    long_text = random_text(random.Random(3), 200_000)
    rows = [
        (1, None, "😀"),
        (1, None, "😀"),
        (None, "::", None),
        (2, "", ""),
        (3, "x", "<nav>a"),
        (4, "y", long_text),
    ]
    pages_df = frame(spark, "page_id bigint, url string, html string", rows).selectExpr(
        "*", "1 AS host", "2 AS text"
    )
    expected = zip(rows, ["😀", "😀", "", "", "", long_text])
    assert_rows(
        extract_main_text(pages_df),
        [(*row[:2], text, len(text), 0) for row, text in expected],
    )
