from collections import Counter

from bipush.operators.matching import make_term_filter
from bipush.sources.tables import create_local_table
from tests.helpers import collect_multiset

TERMS = ["vora", "vora", "VORA", "#Vora", "red  fox", "ΟΔΟΣ", "café", "a_1", "#", ""]
EXPECTED_MATCH_COUNTS = {
    "See #VORA!": 3,
    "voracious": 0,
    "fox, red fox and vora": 4,
    "red": 0,
    "ΟΔΟΣ.Α": 1,
    "café": 1,
    "café cafe": 0,
    "😀a_1😀": 1,
    "a 1 #": 0,
    "filler " * 3000 + "fox red": 1,
    "": 0,
    None: 0,
}


def test_counts_matching_terms_and_preserves_duplicate_rows(spark):
    term_filter = make_term_filter(
        create_local_table(spark, [(term,) for term in TERMS], "term string")
    )
    messages_df = create_local_table(
        spark, [(1, text) for text in EXPECTED_MATCH_COUNTS] * 2, "id int, text string"
    )
    assert collect_multiset(term_filter(messages_df)) == Counter(
        {(1, text, n): 2 for text, n in EXPECTED_MATCH_COUNTS.items() if n}
    )


def test_filter_is_unaffected_by_terms_table_overwrite(spark, tmp_path):
    path = str(tmp_path / "terms")
    spark.range(500).selectExpr("concat('w', id) AS term").write.parquet(path)
    term_filter = make_term_filter(spark.read.parquet(path))
    spark.range(1).selectExpr("'other' AS term").write.mode("overwrite").parquet(path)
    messages_df = create_local_table(spark, [("w7 w499",), ("other",)], "text string")
    assert collect_multiset(term_filter(messages_df)) == {("w7 w499", 2): 1}


def test_term_without_tokens_matches_nothing(spark):
    term_filter = make_term_filter(create_local_table(spark, [("#",)], "term string"))
    assert (
        term_filter(create_local_table(spark, [("# x",)], "text string")).count() == 0
    )
