import random
from collections import defaultdict

from pyspark.sql.functions import substring_index

from pagetrail.llm.boilerplate import (
    line_occurrences,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.comparing import collect_sorted_tuples
from tests.llm.samples import generate_text, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, source string"


def test_removes_only_lines_meeting_distinct_site_threshold(spark, as_if_huge):
    long_text = "\n".join(f"own {i}\nnotice" for i in range(30_000))
    cases = [
        (1, "notice\nfirst\n\nfooter\npair", "a", "first\n\nfooter\npair", 1),
        (2, "second \r\n \tnotice\r\n\npair\nnotice", "b", "second \r\n\npair", 2),
        (3, "notice", None, "", 1),
        (3, "notice", None, "", 1),
        (3, "same id\nnotice", None, "same id", 1),
        (4, "Notice\n\nfooter\n", "a", "Notice\n\nfooter\n", 0),
        (5, "footer\nfooter", "a", "footer\nfooter", 0),
        (6, None, "c", None, 0),
        (7, "", "d", "", 0),
        (8, long_text, "a", long_text.replace("\nnotice", ""), 30_000),
        (None, "no id\nnotice", "a", "no id", 1),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([case[:3] for case in cases], SCHEMA)
    )
    cleaned_df = remove_boilerplate(docs, min_sites=3)
    assert cleaned_df.columns == [*docs.columns, "lines_removed"]
    assert collect_sorted_tuples(
        cleaned_df, "doc_id", "text", "lines_removed", "cuts"
    ) == [
        (doc_id, text, lines_removed, "mine")
        for doc_id, _, _, text, lines_removed in cases
    ]


def test_exact_recount_corrects_sketch_errors_near_threshold(spark):
    rows = [(n, f"line {n}", f"{n}/{site}") for n in range(1, 200) for site in range(n)]
    lines_df = line_occurrences(spark.createDataFrame(rows, SCHEMA))
    boilerplate_df = find_boilerplate_lines(lines_df, min_sites=60, sketch_bits=6).join(
        lines_df, "line_hash"
    )
    counts = collect_sorted_tuples(
        boilerplate_df.select("document.id", "sites", "is_exact").distinct()
    )
    assert [true_count for true_count, _, _ in counts] == list(range(60, 200))
    assert all(
        true_count == site_count
        for true_count, site_count, is_exact in counts
        if is_exact
    )
    assert any(
        true_count != site_count
        for true_count, site_count, is_exact in counts
        if not is_exact
    )


def test_copy_share_preserves_duplicate_articles_but_removes_their_boilerplate(
    spark, as_if_huge
):
    article = "the first paragraph\n\nthe second paragraph"
    long_article = generate_text(random.Random(1), 300)
    original_cases = [
        (n, f"notice\ntext of {n}", site, f"text of {n}") for n, site in enumerate("ab")
    ]
    original_cases += 3 * [(2, "notice\ntext of 2", None, "text of 2")]
    other_cases = [
        (3, article, "a", article),
        (4, f"notice\n{article}", "b", article),
        # The text is so short that one extra word exceeds the tolerance for a byline.
        (5, f"{article}\nedited", "c", "\nedited"),
        (6, "notice", "d", ""),
        (7, None, "d", None),
        (8, long_article, "a", long_article),
        (9, f"notice\n{long_article}", "b", long_article),
        (10, f"{long_article}\nedited", "c", f"{long_article}\nedited"),
        (None, "", "d", ""),
        (None, article, "c", ""),
    ]
    cases = original_cases + other_cases
    docs = with_conflicting_columns(
        spark.createDataFrame([case[:3] for case in cases], SCHEMA)
    )
    cleaned_df = remove_boilerplate(docs, min_sites=3, copy_share=0.5)
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text") == [
        (case[0], case[3]) for case in cases
    ]
    assert (
        remove_boilerplate(docs, min_sites=3).where("text LIKE '%paragraph%'").isEmpty()
    )


def test_site_accepts_column_expression(spark):
    rows = [(1, "menu\na", "x/1"), (2, "menu\nb\nad", "x/2"), (3, "ad\nc", "y/1")]
    site = substring_index("source", "/", 1)
    cleaned_df = remove_boilerplate(
        spark.createDataFrame(rows, SCHEMA), site, min_sites=2
    )
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text") == [
        (1, "menu\na"),
        (2, "menu\nb"),
        (3, "c"),
    ]


def test_boilerplate_removal_matches_reference_implementation(spark):
    rng = random.Random(2)
    sites_by_line = defaultdict(set)
    line_pool = [
        "",
        " ",
        *(f"{indent}line {n}" for n in range(250) for indent in ("", "\t")),
    ]
    rows = [
        (n, rng.choices(line_pool, k=6), rng.choice([*"abcdefg", None]))
        for n in range(250)
    ]
    for _, lines, site in rows:
        for line in filter(None, map(str.strip, lines)):
            sites_by_line[line].add(site)
    docs = spark.createDataFrame(
        [(n, "\n".join(lines), site) for n, lines, site in rows], SCHEMA
    )
    assert collect_sorted_tuples(remove_boilerplate(docs), "doc_id", "text") == [
        (n, "\n".join(line for line in lines if len(sites_by_line[line.strip()]) < 5))
        for n, lines, _ in rows
    ]


def test_breaks_duplicate_ties_by_id_and_prefers_original_over_edited_copies(spark):
    passage = "a passage that both versions carry"
    article = "first line\nsecond line\nthird line"
    cases = [
        (doc_id, f"{passage}\nlate", f"site {doc_id}", "late") for doc_id in (2, 3)
    ]
    cases += [
        (doc_id, f"{passage}\nearly", f"site {doc_id}", f"{passage}\nearly")
        for doc_id in (1, 4)
    ]
    cases += [(10, article, "home", article)]
    for doc_id, line in enumerate(article.split("\n"), 11):
        cases.append(
            (
                doc_id,
                article.replace(line, f"edit {doc_id}"),
                f"site {doc_id}",
                f"edit {doc_id}",
            )
        )
    docs = spark.createDataFrame([case[:3] for case in cases], SCHEMA)
    cleaned_df = remove_boilerplate(docs, min_sites=3, copy_share=0.5)
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text") == sorted(
        (case[0], case[3]) for case in cases
    )
