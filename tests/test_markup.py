"""Check the raw HTML jobs against an ``HTMLParser`` reference tree and hand-written cases."""

import re
from dataclasses import dataclass
from html.parser import HTMLParser
from random import Random

import pytest

from pagetrail.functions.markup import VOID_TAGS
from pagetrail.jobs import pages as jobs
from pagetrail.page import DIALOG_FAMILIES, REVEAL_DEFAULTS
from pagetrail.sources.markup import element_scan, count_nesting_repairs
from pagetrail.sources.tables import read_table
from tests import awkward
from tests.building import make_df, read_stored_rows, write_tables
from tests.comparing import collect_sorted_tuples


@dataclass(eq=False)
class Element:
    ord: int
    end_ord: int
    tag: str
    attrs: dict[str, str]
    ancestors: list["Element"]
    needs_end_tag: bool = False

    @property
    def classes(self):
        return list(
            dict.fromkeys(re.findall(r"[^\t\n\f\r ]+", self.attrs.get("class", "")))
        )


class ReferenceTreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.elements, self.open, self.stray = [], [], 0
        self.feed(html or "")

    def handle_startendtag(self, tag, attrs):
        scope_tags = {"p": ("p",), "li": ("li", "ul", "ol")}.get(tag, ())
        nearest = self.innermost(*scope_tags)
        if nearest and nearest.tag == tag:
            self.open = list(nearest.ancestors)
        attr_values = {name: value or "" for name, value in reversed(attrs)}
        ordinal = len(self.elements)
        self.elements.append(
            Element(ordinal, ordinal, tag, attr_values, list(self.open))
        )
        for ancestor in self.open:
            ancestor.end_ord = ordinal

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_TAGS:
            self.elements[-1].needs_end_tag = True
            self.open.append(self.elements[-1])

    def handle_endtag(self, tag):
        if element := self.innermost(tag):
            element.needs_end_tag = False
            self.open = list(element.ancestors)
        else:
            self.stray += 1

    def innermost(self, *tags):
        return next(
            (element for element in reversed(self.open) if element.tag in tags), None
        )


def path_matches(path, element):
    if not path:
        return False
    *prefix, step = path
    return (
        step["tag"] in (None, element.tag)
        and step["class_name"] in (None, *element.classes)
        and (
            not step["attr_name"]
            or step["attr_text"] in element.attrs.get(step["attr_name"], "")
        )
        and (
            not prefix
            or any(path_matches(prefix, ancestor) for ancestor in element.ancestors)
        )
    )


def generate_tag_soup(rng):
    """Generate a synthetic page of complete tags in random order."""
    names = ["div", "P", "p", "li", "ul", "ol", "nav", "a", "br", "section"]
    attributes = [
        "",
        " hidden",
        " href=#a",
        " HREF='a&amp;😀' href=b",
        ' title="a > b <i>"',
        ' class="img-card\tframe img-card"',
        "\nclass = 'porfolio-model learn&#45;more-btn'",
        " class=service-modal",
    ]
    other_content = [
        "text 😀 1 < 2 ",
        "<!-- <p> -->",
        "<script>'<li>😀'</script>",
        "<style><a></style>",
    ]

    def generate_fragment():
        name = rng.choice(names)
        attribute = rng.choice(attributes)
        start_tag = f"<{name}{attribute}{rng.choice(['>', '>', '>', ' />'])}"
        return rng.choice(
            [start_tag, start_tag, start_tag, f"</{name}>", rng.choice(other_content)]
        )

    return "".join(generate_fragment() for _ in range(rng.randrange(60)))


@pytest.fixture(scope="module", params=["ordinary", "soup"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    if request.param == "ordinary":
        return sample_dir
    rng = Random(11)
    pages = [
        (0, "url", None),
        *((n, "url", generate_tag_soup(rng)) for n in range(1, 200)),
    ]
    rules = awkward.generate_tables(seed=1)["reveal_rules"]
    output_dir = tmp_path_factory.mktemp("soup")
    return write_tables(output_dir, site_pages=pages, pages=pages, reveal_rules=rules)


@pytest.fixture(scope="module")
def trees(data_dir):
    return {
        page["page_id"]: ReferenceTreeBuilder(page["html"])
        for page in read_stored_rows(data_dir, "site_pages")
    }


def test_element_scan(spark, data_dir, trees, tmp_path):
    expected = [
        (page_id, e.ord, e.end_ord, e.tag, " ".join(e.classes))
        for page_id, tree in trees.items()
        for e in tree.elements
    ]
    assert collect_sorted_tuples(
        jobs.element_scan(spark, data_dir, tmp_path)
    ) == sorted(expected)
    written_rows = read_table(spark, str(tmp_path), "page_elements").collect()
    assert all(
        row.attrs == trees[row.page_id].elements[row.elem_ord].attrs
        for row in written_rows
    )


def test_element_attribute_scan(spark, data_dir, trees):
    expected = [
        (page_id, element.ord, name, value)
        for page_id, tree in trees.items()
        for element in tree.elements
        for name, value in element.attrs.items()
    ]
    assert collect_sorted_tuples(
        jobs.element_attribute_scan(spark, data_dir)
    ) == sorted(expected)


def test_markup_repair_report(spark, data_dir, trees):
    expected = [
        (
            page_id,
            len(tree.elements),
            sum(element.needs_end_tag for element in tree.elements),
            tree.stray,
            max((len(element.ancestors) + 1 for element in tree.elements), default=0),
        )
        for page_id, tree in trees.items()
    ]
    assert collect_sorted_tuples(jobs.markup_repair_report(spark, data_dir)) == sorted(
        expected
    )


def test_page_load_reveal_plan(spark, data_dir, trees):
    expected = []
    for raw_rule in read_stored_rows(data_dir, "reveal_rules"):
        rule = raw_rule | {
            k: default for k, default in REVEAL_DEFAULTS.items() if raw_rule[k] is None
        }
        options = [
            rule[name] for name in ("duration_ms", "origin", "distance", "resets")
        ]
        for page_id, tree in trees.items():
            matches = [
                e
                for e in tree.elements
                if any(path_matches(p, e) for p in rule["paths"])
            ]
            for position, element in enumerate(matches):
                start_ms = rule["delay_ms"] + position * rule["interval_ms"]
                expected.append(
                    (page_id, element.ord, rule["rule_id"], start_ms, *options)
                )
    assert collect_sorted_tuples(jobs.page_load_reveal_plan(spark, data_dir)) == sorted(
        expected
    )


def test_page_load_menu_wiring(spark, data_dir, trees):
    expected = []
    for page_id, tree in trees.items():
        links = [
            e.attrs.get("href")
            for e in tree.elements
            if e.tag == "a"
            and any("nav-items" in ancestor.classes for ancestor in e.ancestors)
        ]
        reached = True
        for ordinal, section in enumerate(
            e for e in tree.elements if e.tag == "section"
        ):
            name = section.attrs.get("id", "null").strip(" \t\n\f\r")
            is_valid = all(c.isalnum() or c in "-_" for c in name if c.isascii())
            is_valid &= name.removeprefix("-")[:1] not in "0123456789"
            link = next(
                (pair for pair in enumerate(links) if name in (pair[1] or "")), None
            )
            status = "bad_selector" if not is_valid else "ok" if link else "no_link"
            link = link if status == "ok" else (None, None)
            expected.append(
                (page_id, ordinal, section.attrs.get("id"), status, *link, reached)
            )
            reached &= status == "ok"
    assert collect_sorted_tuples(jobs.page_load_menu_wiring(spark, data_dir)) == sorted(
        expected
    )


def test_invalid_css_identifier_stops_menu_wiring(spark, as_if_huge, tmp_path):
    statuses = dict.fromkeys([" top\t", "--", "-a", "_1", "é😀"], "ok") | {
        "Top": "no_link"
    }
    statuses |= dict.fromkeys(
        ["2nd", "-2", "-", "", "a.b", "a b", "top\x0b"], "bad_selector"
    )
    sections = (
        "".join(f"<section id='{name}'></section>" for name in statuses) + "<section>"
    )
    menu = f"<a href=#Top></a><p class=nav-items><a></a><a href='null{''.join(statuses).lower()}'>"
    data_dir = write_tables(
        tmp_path, site_pages=[(1, "url", sections + menu), (2, "url", None)]
    )
    wiring = jobs.page_load_menu_wiring(spark, data_dir)
    assert collect_sorted_tuples(
        wiring, "section_ord", "section_id", "status", "link_ord", "reached"
    ) == [
        (ordinal, name, status, 1 if status == "ok" else None, ordinal <= 5)
        for ordinal, (name, status) in enumerate([*statuses.items(), (None, "ok")])
    ]


def test_page_load_dialog_wiring(spark, data_dir, trees):
    expected = []
    for page_id, tree in trees.items():
        for family in DIALOG_FAMILIES:
            dialogs = (e.ord for e in tree.elements if family.dialog_class in e.classes)
            triggers = (
                e.ord for e in tree.elements if family.trigger_class in e.classes
            )
            for position, trigger in enumerate(triggers):
                expected.append(
                    (page_id, family.name, position, trigger, next(dialogs, None))
                )
    assert collect_sorted_tuples(
        jobs.page_load_dialog_wiring(spark, data_dir)
    ) == sorted(expected)


def test_crawl_menu_links(spark, data_dir):
    expected = []
    for page in read_stored_rows(data_dir, "pages"):
        anchors = [
            element
            for element in ReferenceTreeBuilder(page["html"]).elements
            if element.tag == "a"
        ]
        links = [
            a for a in anchors if any(ancestor.tag == "nav" for ancestor in a.ancestors)
        ]
        expected += [
            (page["page_id"], n, a.ord, a.attrs.get("href"))
            for n, a in enumerate(links)
        ]
    assert collect_sorted_tuples(jobs.crawl_menu_links(spark, data_dir)) == sorted(
        expected
    )


# Synthetic, deliberately malformed HTML, mapped to the expected "tag:end_ord" of each element.
NESTING_CASES = {
    None: "",
    "1 < 2 <3> </>": "",
    "<div><p>a<br><p>b</div><i>": "div:3 p:2 br:2 p:3 i:4",
    "<ul><li><ol><li><li></ol><li></ul><b>": "ul:5 li:4 ol:4 li:3 li:4 li:5 b:6",
    "<p><div><p/><b>": "p:1 div:1 p:2 b:3",
    "<DIV><b></Div junk='>'><i>": "div:1 b:1 i:2",
    "<div/><a href=x/><b>": "div:0 a:2 b:2",
    "<div / ><b>": "div:1 b:1",
    "<!-- <a> --><b><!-- <i>": "b:0",
    "<!--><b><!DOCTYPE html><?xml?>": "b:0",
    "<script>'<a></scripts><!--'</SCRIPT ><b>": "script:0 b:1",
    "<style><a></script><b>": "style:0",
    "<script/><b><scripted><i>": "script:0 b:3 scripted:3 i:3",
    "<b title='<!--'><i>": "b:1 i:1",
    '<b><a title="cut > <i> off': "b:0",
    "<b><i": "b:0",
}
ATTRIBUTE_CASES = {
    "<a ID=One id=two hidden>": {"id": "One", "hidden": ""},
    "<a x = '1 > \"0\"' y\n=\t2 z=>": {"x": '1 > "0"', "y": "2", "z": ""},
    '<a x="1"y="2"/z>': {"x": "1", "y": "2", "z": ""},
    "<a x=it's y=a=b/>": {"x": "it's", "y": "a=b/"},
    "<a x='&amp;lt; &#45;&#x2D; &eacute; &nope; &'>": {"x": "&lt; -- é &nope; &"},
    "<a href='?a=1&copy=2&para'>": {"href": "?a=1&copy=2¶"},
}


def create_pages_df(spark, sources):
    return make_df(
        spark, "site_pages", [(n, "url", html) for n, html in enumerate(sources)]
    )


def test_malformed_markup_follows_nesting_rules(spark):
    rows = collect_sorted_tuples(
        element_scan(create_pages_df(spark, NESTING_CASES)),
        "page_id",
        "elem_ord",
        "tag",
        "end_ord",
    )
    actual = {
        html: " ".join(
            f"{tag}:{end}" for page_id, _, tag, end in rows if page_id == index
        )
        for index, html in enumerate(NESTING_CASES)
    }
    assert actual == NESTING_CASES


def test_parses_attributes_in_every_quoting_style(spark):
    elements = (
        element_scan(create_pages_df(spark, ATTRIBUTE_CASES))
        .orderBy("page_id")
        .collect()
    )
    assert [element.attrs for element in elements] == list(ATTRIBUTE_CASES.values())


def test_classes_split_on_ascii_whitespace_only(spark):
    (element,) = element_scan(
        create_pages_df(spark, ["<a class=' b\ta&#32;B\nb x y '>"])
    ).collect()
    assert element.classes == ["b", "a", "B", "x y"]


def test_pages_without_start_tags_produce_no_elements(spark):
    assert element_scan(create_pages_df(spark, [None, "", "text", "</b>"])).isEmpty()


def test_pathological_pages_parse_in_linear_time_without_recursion(spark):
    size = 200_000
    pathological_pages = [
        "<div>" * size + "</b>" * size,
        "<a " * size,
        "<a " + "x=1 " * size + ">",
        "<!--" * size,
        "<script>" * size,
        "<a b='" * size,
    ]
    assert collect_sorted_tuples(
        count_nesting_repairs(create_pages_df(spark, pathological_pages))
    ) == [
        (0, size, size, size, size),
        (1, 0, 0, 0, 0),
        (2, 1, 1, 0, 1),
        (3, 0, 0, 0, 0),
        (4, 1, 1, 0, 1),
        (5, 0, 0, 0, 0),
    ]


def test_decodes_numeric_character_references_of_any_length_per_html_spec(spark):
    expected = {
        f"&#{'0' * 40}65;": "A",
        f"&#x{'0' * 5000}1F600": "😀",
        "&#1;&#x81;&#128;&#xFFFF;": "\x01\x81€\uffff",
        f"&#0;&#xD800;&#x110000;&#{'9' * 5000};": "\ufffd" * 4,
    }
    html = "".join(f'<a title="{source}">' for source in expected)
    elements = element_scan(make_df(spark, "site_pages", [(1, "url", html)])).orderBy(
        "elem_ord"
    )
    assert [row.attrs["title"] for row in elements.collect()] == list(expected.values())
