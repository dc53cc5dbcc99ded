"""All sites, pages and reader comments in these tests are synthetic."""

from functools import cache

from hypothesis import given
from hypothesis import strategies as st

from shoptally.llm.dom import Node, parse_page
from shoptally.llm.html_extraction import extract_main_text, induce_wrappers
from shoptally.llm.tree_matching import match_trees
from tests.compare import assert_same_rows
from tests.llm.corpora import generate_text, table, with_clashing_columns


def create_pages_df(spark, rows):
    return table(spark, rows, "page_id long, url string, html string")


def assert_extracted_text(spark, cases):
    """Check the extracted text for each (host, html, expected_text) case."""
    rows = [
        (n, f"https://{host}.example/{n}", html)
        for n, (host, html, _) in enumerate(cases)
    ]
    result_df = extract_main_text(create_pages_df(spark, rows)).select(
        "page_id", "text"
    )
    assert_same_rows(
        result_df, [(page_id, case[2]) for page_id, case in enumerate(cases)]
    )


def make_page_without_markup_hints(page_id, paragraphs):
    """Build a page where only cross-page comparison separates the article from the longer boilerplate."""
    banner = "<table><tr><td>Sale today</table>" if page_id % 3 == 0 else ""
    article = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return (
        f"{banner}<div><p>{generate_text(150, 'about us')}</div>"
        f"<div>{article}<p>Follow us for more.</p><center>{generate_text(9, page_id % 2)}</center></div>"
        f"<div>Printed at 10:{page_id}</div><div>{generate_text(200, 'terms')}</div>"
    )


@st.composite
def trees(draw):
    nodes = [Node(-1, "body", "")]
    for tag, names in draw(
        st.lists(st.tuples(*[st.sampled_from("ab")] * 2), max_size=9)
    ):
        nodes.append(Node(draw(st.integers(0, len(nodes) - 1)), tag, names))
    return tuple(nodes)


@given(trees(), trees())
def test_tree_matching_weight_equals_recursive_optimum(left, right):
    def get_children(tree, parent):
        return tuple(index for index, node in enumerate(tree) if node.parent == parent)

    def pair_weight(left_id, right_id):
        return 1 + (left[left_id].names == right[right_id].names)

    @cache
    def max_weight(left_ids, right_ids):
        if not left_ids or not right_ids:
            return 0
        candidates = [
            max_weight(left_ids[1:], right_ids),
            max_weight(left_ids, right_ids[1:]),
        ]
        if left[left_ids[0]].tag == right[right_ids[0]].tag:
            children_weight = max_weight(
                get_children(left, left_ids[0]), get_children(right, right_ids[0])
            )
            candidates.append(
                pair_weight(left_ids[0], right_ids[0])
                + children_weight
                + max_weight(left_ids[1:], right_ids[1:])
            )
        return max(candidates)

    matches = match_trees(left, right)
    assert sum(pair_weight(*pair) for pair in matches.items()) == max_weight((0,), (0,))
    assert all(
        matches.get(left[left_id].parent, -1) == right[matches[left_id]].parent
        for left_id in matches
    )


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <b> </b> <li> <td> <div> </div> </ul> <br/> w".split()
        )
    )
)
def test_preserves_text_in_malformed_html(fragments):
    blocks = parse_page("".join(fragments)).blocks
    assert "".join(block.text for block in blocks).replace(
        " ", ""
    ) == "w" * fragments.count("w")


def test_drops_constant_and_rotating_nodes_and_keeps_varying_content(spark):
    articles = [
        [generate_text(30, (n, i)) for i in range(1 + n % 4)] for n in range(12)
    ] + [["Hi."]]
    cases = [
        ("plain", make_page_without_markup_hints(n, body), " ".join(body))
        for n, body in enumerate(articles)
    ]
    other_host_case = (
        "other",
        f"<div>{generate_text(200, 'terms')}</div>",
        generate_text(200, "terms"),
    )
    assert_extracted_text(spark, [*cases, other_host_case])


def test_drops_unmarked_comments_and_teasers_and_keeps_all_article_sections(spark):
    def make_case(layout, section_template, page_id):
        sections = [generate_text(60, (page_id, n)) for n in range(2 + page_id % 3)]
        replies = [
            f"<div><div>u{n}</div><p>{generate_text(45, (n, -page_id))}</div>"
            for n in range(page_id)
        ]
        page = layout.format(
            headline=f"<h1>Story {page_id}</h1>",
            article="".join(map(section_template.format, sections)),
            replies="".join(replies),
            teaser=f"<h3>Also</h3><p>{generate_text(20, (page_id, 'teaser'))}",
        )
        return f"site{len(layout)}", page, " ".join([f"Story {page_id}", *sections])

    layouts = {
        "{headline}<div>{article}</div><div>{replies}</div><div>{teaser}</div>": "<p>{}",
        "<table><tr><td>{teaser}<td>{headline}{article}<tr><td>{replies}</table>": "{}<br>",
        "<div class=k>{headline}{article}</div><div>{teaser}</div>": "<div class=z>{}</div>",
    }
    assert_extracted_text(
        spark,
        [
            make_case(*layout, page_id)
            for layout in layouts.items()
            for page_id in range(1, 11)
        ],
    )


def test_rare_layout_on_large_host_gets_separate_template(spark):
    common_layout = "<main><article><p>{}</article></main>"
    rare_layout = f"<section><div><p>{generate_text(200, 'terms')}</div><div class=k><p>{{}}</div></section>"
    layouts = enumerate([common_layout] * 200 + [rare_layout] * 2)
    assert_extracted_text(
        spark,
        [
            ("large", layout.format(generate_text(30, n)), generate_text(30, n))
            for n, layout in layouts
        ],
    )


def test_induced_wrappers_apply_to_unseen_pages(spark):
    rows = [
        (
            n,
            "http://Plain.example:80/",
            make_page_without_markup_hints(n, [generate_text(40, n)]),
        )
        for n in range(11)
    ]
    result_df = extract_main_text(
        create_pages_df(spark, rows[10:]),
        induce_wrappers(create_pages_df(spark, rows[:10])),
    )
    assert_same_rows(result_df.select("text"), [(generate_text(40, 10),)])


def test_drops_marked_boilerplate_and_keeps_duplicate_articles(spark):
    def make_page(page_id, body):
        return (
            f"<html><head><title>t{page_id}</title><script>x='</p>'</script></head><body>"
            f"<form><div class='with-sidebar'><header><h1>Site {page_id}</h1></header>"
            f"<article>{body}<div class=ad>{generate_text(50, -page_id)}</div></article>"
            f"<div id='userComments'><article><p>{generate_text(300, page_id)}</article></div>"
            f"<aside>{generate_text(99, (page_id, 1))}</aside></div></form><footer>&copy; {page_id}"
        )

    story = generate_text(80, "story")
    article_html = (
        "<h1>A &amp; B</h1><p>un<b>bro</b>ken<br>line\n &#8364;5 &lt;b&gt; 1 < 2<!-- <p>no -->"
        "<p title='a>b'>next<span hidden>no</span><ul><li>one<li>two</ul>"
        "<ul><li><a href=/a/>More</a><li><a href=b>links</a></ul>"
    )
    assert_extracted_text(
        spark,
        [
            (
                "single",
                make_page(0, article_html),
                "A & B unbroken line €5 <b> 1 < 2 next one two",
            ),
            (
                "teaser",
                f"<div><p>{story}</div><article><p>Read this next</article>",
                story,
            ),
            *(("copies", make_page(n, f"<p>{story}"), story) for n in range(1, 7)),
            *(
                ("edits", make_page(n, f"<p>{story}<p>v{n}"), f"{story} v{n}")
                for n in range(1, 7)
            ),
        ],
    )


def test_drops_deeply_nested_boilerplate_and_template_nodes(spark):
    semantic_layout = (
        "<nav>Home {0}</nav><article><p>{1}<div class=ad>Buy {0}</div></article>"
        "<div class=comments>Reply {0}</div><footer>Page {0}</footer>"
    )
    stories = list(enumerate(generate_text(40, seed) for seed in range(10)))
    cases = [
        ("declared", semantic_layout.format(n, story), story) for n, story in stories
    ]
    cases += [
        ("plain", make_page_without_markup_hints(n, [story]), story)
        for n, story in stories
    ]
    assert_extracted_text(
        spark, [(host, "<div>" * 3000 + html, story) for host, html, story in cases]
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, nothing_fits):
    paragraphs = [generate_text(10, seed) for seed in range(3000)]
    cases = [
        (1, "https://a.example/", None, ""),
        (2, "https://a.example/", "", ""),
        (3, None, "<p>no address", "no address"),
        (None, "not a url", "just text &#" + "9" * 5000, "just text �"),
        *[(4, "https://b.example/", "<p>twice</p><script>unclosed", "twice")] * 2,
        (5, "https://c.example/", "<div>" * 5000 + "deep", "deep"),
        (
            6,
            "https://d.example/",
            "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs),
            " ".join(paragraphs),
        ),
    ]
    pages_df = with_clashing_columns(
        create_pages_df(spark, [case[:3] for case in cases]), "host", "text"
    )
    assert_same_rows(
        extract_main_text(pages_df), [(*case[:2], case[3]) for case in cases]
    )


def test_handles_empty_input(spark):
    assert_extracted_text(spark, [])
