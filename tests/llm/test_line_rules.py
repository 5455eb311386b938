from pyspark.sql.functions import col, concat_ws, lit, translate, when

from bipush.llm import LineLimits, apply_line_rules
from bipush.llm.line_rules import text_statistics
from bipush.sources.tables import create_local_table
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    random_text,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Expected counts: words, code points in words, symbols, duplicate lines, words in repeated n-grams.
STATISTICS_CASES = {
    "": (0, 0, 0, 0, 0),
    "a😀\xa0b\x0b#$ <x>": (3, 9, 4, 0, 0),
    "a\n \n \na\na \n\na": (4, 4, 0, 2, 0),
    "a a a a a": (5, 5, 0, 0, 0),
    "a a a a a a": (6, 6, 0, 0, 6),
    "a b c d e f x a b c\nd e f y A b c d e": (19, 19, 0, 0, 12),
}


def test_text_statistics_match_expected_counts(spark):
    stats_df = documents(spark, STATISTICS_CASES).withColumn(
        "counts", text_statistics(col("text"))
    )
    assert list(map(tuple, collect_by_doc_id(stats_df, "counts"))) == list(
        STATISTICS_CASES.values()
    )


def test_removes_lines_with_high_document_frequency_per_host(spark):
    notice = random_text(60, "notice")
    bodies = [random_text(20, n) for n in range(9)]
    cases = [
        (f"Page 1 of 20\n{bodies[0]}\n\n{notice}", "a", f"{bodies[0]}\n", True),
        (f"{bodies[1]}\n  PAGE 22  of 7\n{notice}", "a", bodies[1], True),
        (f"page 3 of 4\n{notice}\nlittle else", "a", "little else", False),
        (f"page 3 of 4\n{notice}\n{bodies[2]}\n{notice}", "a", bodies[2], False),
        *(
            (f"page 3 of 4\n{text}", None, f"page 3 of 4\n{text}", True)
            for text in bodies[3:6]
        ),
        *[(bodies[6], "a", bodies[6], True)] * 6,
    ]
    docs = create_local_table(
        spark,
        [(n, text, host) for n, (text, host, *_) in enumerate(cases)],
        DOCUMENTS_SCHEMA,
    )
    rows = sorted(apply_line_rules(docs).collect())
    assert [(row.text, row.kept) for row in rows] == [case[2:] for case in cases]
    assert (rows[0].n_removed_lines, rows[0].n_removed_words, rows[2].base_failed) == (
        2,
        64,
        False,
    )
    lenient_df = apply_line_rules(docs, limits=LineLimits(max_share=0.9))
    assert collect_by_doc_id(lenient_df, "n_removed_lines") == [0] * len(cases)


def test_removes_lines_above_document_count_limit_regardless_of_host_size(spark):
    row_id = col("id")
    unique_line = translate(row_id.cast("string"), "0123456789", "abcdefghij")
    boilerplate_line = when(row_id < 101, "above the limit").when(
        row_id < 201, "at the limit"
    )
    docs = spark.range(60_000).withColumns(
        {"text": concat_ws("\n", unique_line, boilerplate_line), "source": lit("large")}
    )
    modified_df = apply_line_rules(docs).filter("n_removed_lines > 0").select("id")
    assert sorted(row.id for row in modified_df.collect()) == list(range(101))


def test_line_rules_handle_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, random_text(30, 0))
    result_df = apply_line_rules(docs, host="a.b")
    assert result_df.columns[: len(docs.columns)] == docs.columns
    assert collect_by_doc_id(result_df, "kept") == [
        True,
        False,
        False,
        False,
        True,
        True,
        True,
        True,
    ]
    assert collect_by_doc_id(result_df, "text") == collect_by_doc_id(docs, "text")
