from gridpulse.llm import queries
from gridpulse.llm.line_dedup import (
    find_frequent_lines,
    explode_line_hashes,
    remove_boilerplate,
    build_site_sketches,
)
from gridpulse.session import materialize
from tests.compare import collect_sorted_rows
from tests.llm import made_up


def test_query_matches_reference_sql(spark, sample_dir, assert_matches_sql):
    cleaned = queries.line_dedup(spark, sample_dir)
    assert_matches_sql(cleaned, queries.LINE_DEDUP_SQL, sample_dir)
    assert not cleaned.filter("n_removed > 0").isEmpty()


def test_edge_case_documents_with_shared_footer_match_reference_sql(
    spark, tmp_path, assert_matches_sql
):
    edge_cases = made_up.make_edge_case_documents()
    with_boilerplate = [
        (doc_id, f" Menu\r\n{text}\n\nFooter\n", *rest)
        for doc_id, text, *rest in edge_cases
    ]
    folder = made_up.write_corpus(
        tmp_path,
        documents=[
            *edge_cases,
            *with_boilerplate,
            (7, "Footer\nmine\n" * 50_000),
            (8, "Menu"),
        ],
    )
    assert_matches_sql(
        queries.line_dedup(spark, folder), queries.LINE_DEDUP_SQL, folder
    )


def test_threshold_counts_distinct_sites_not_occurrences(documents, cluttered):
    texts = {"a": "three\ntwo\none", "b": "two\n\nthree", None: "three"}
    docs = documents(
        (n, texts[site], None, site) for n, site in enumerate(["b", None] + ["a"] * 600)
    )
    cleaned = remove_boilerplate(cluttered(docs, "removed_lines"), min_sites=3)
    assert collect_sorted_rows(
        cleaned.groupBy("text", "removed_lines", "row_key", "site").count()
    ) == [
        ("", [0], "mine", "mine", 1),
        ("two\n", [2], "mine", "mine", 1),
        ("two\none", [0], "mine", "mine", 600),
    ]


def test_keep_first_retains_one_copy_of_duplicated_text(documents):
    docs = documents(
        (doc_id, "first\nsecond", None, f"site{doc_id}") for doc_id in (None, 4, 5)
    )
    cleaned = remove_boilerplate(docs, min_sites=3, keep_first=True)
    assert collect_sorted_rows(cleaned, "doc_id", "text") == [
        (None, ""),
        (4, "first\nsecond"),
        (5, ""),
    ]


def test_lines_near_threshold_use_exact_counts_despite_sketch_error(spark):
    site_counts = spark.range(280, 320).union(spark.range(20, 3000, 1490))
    sites_expr = "explode(sequence(id * 9999 + 1, id * 10000))"
    docs = site_counts.selectExpr(
        "id AS doc_id", "string(id) AS text", f"{sites_expr} AS source"
    )
    lines = materialize(explode_line_hashes(docs))
    estimates = build_site_sketches(lines, sketch_bits=6).selectExpr(
        "first_doc_id", "hll_sketch_estimate(sketch)"
    )
    assert any(
        (exact_count >= 300) != (estimate >= 300)
        for exact_count, estimate in collect_sorted_rows(estimates)
    )
    frequent_lines = find_frequent_lines(lines, 300, sketch_bits=6).filter(
        "n_sites >= 300"
    )
    actual = collect_sorted_rows(frequent_lines, "first_doc_id", "is_exact", "n_sites")
    assert actual[:-1] == [(n, True, n) for n in range(300, 320)] and actual[-1][
        :2
    ] == (1510, False)
