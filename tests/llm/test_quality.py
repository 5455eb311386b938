import random

import pytest
from pyspark.sql.functions import lit

from bipush.llm import score_quality, with_site
from bipush.llm.quality import prior_strength, with_site_rates
from bipush.sources.tables import create_local_table
from tests.llm.corpus import collect_by_doc_id, make_edge_case_documents, random_text

LABELS_SCHEMA = "doc_id bigint, label int"


@pytest.mark.parametrize("strength", [4, 40])
def test_recovers_strength_of_known_beta_prior(spark, strength):
    rng = random.Random(strength)
    rates = [rng.betavariate(0.7 * strength, 0.3 * strength) for _ in range(2000)]
    sizes = [rng.randint(1, 200) for _ in rates]
    groups = [
        (n, float(sum(rng.random() < p for _ in range(n))))
        for n, p in zip(sizes, rates)
    ]
    estimate = prior_strength(
        create_local_table(spark, groups, "n bigint, good double"), []
    )
    assert estimate == pytest.approx(strength, rel=0.15)


def test_with_site_extracts_host_and_top_level_directory(spark):
    sites = {
        "https://News.example/Sport/1?from=/x/": ("news.example", "Sport"),
        "http://news.example/index.html": ("news.example", None),
        "not a url": (None, None),
        None: (None, None),
    }
    rows = with_site(create_local_table(spark, zip(sites), "url string")).collect()
    assert {row.url: (row.host, row.path) for row in rows} == sites


def test_sparse_site_rates_shrink_toward_parent_rates(spark):
    sites = {(1, 1): (0.9, 200), (1, 2): (0.2, 100), (1, 3): (0.0, 2)}
    sites |= {(2, 1): (0.1, 200), (3, 1): (1.0, 1)}
    rows = [(*site, score) for site, (score, n) in sites.items() for _ in range(n)]
    scored_df = with_site_rates(
        create_local_table(spark, rows, "host int, path int, text_score double")
    )
    rates = {(row.host, row.path): row for row in scored_df.collect()}
    assert rates[1, 1].path_rate == pytest.approx(0.9, abs=0.01)
    assert rates[1, 2].path_rate == pytest.approx(0.2, abs=0.01)
    assert 0.25 < rates[1, 3].path_rate < rates[1, 3].host_rate
    global_mean = sum(row[2] for row in rows) / len(rows)
    assert rates[3, 1].path_rate == pytest.approx(global_mean, abs=0.001)


def test_site_prior_determines_prediction_for_ambiguous_text(spark):
    def make_text(category: str, seed: int) -> str:
        return random_text(40, seed).replace(
            " ", " ### ", {"good": 0, "unclear": 8, "junk": 40}[category]
        )

    categories_by_host = {
        "news": ["good"] * 60 + ["unclear"] * 20 + ["junk"],
        "spam": ["junk"] * 60 + ["unclear"] * 20 + ["good"],
    }
    cases = list(
        enumerate(
            (host, category)
            for host, categories in categories_by_host.items()
            for category in categories
        )
    )
    rows = [
        (n, make_text(category, n % 20), host, None) for n, (host, category) in cases
    ]
    labels = [
        category == "good" or (host, category) == ("news", "unclear")
        for _, (host, category) in cases
    ]
    docs = create_local_table(
        spark, rows, "doc_id bigint, text string, host string, path string"
    )
    scored_df = score_quality(
        docs, create_local_table(spark, enumerate(map(int, labels)), LABELS_SCHEMA)
    )
    assert collect_by_doc_id(scored_df, "kept") == labels
    assert collect_by_doc_id(scored_df, "text_score")[60] == pytest.approx(
        0.5, abs=0.15
    )


@pytest.mark.parametrize("labels", [[], [(4, 1), (4, 0), (1, 0), (2, None), (None, 1)]])
def test_quality_scoring_handles_edge_case_rows(spark, labels):
    docs = make_edge_case_documents(spark, random_text(30, 0)).withColumn(
        "path", lit(None).cast("string")
    )
    scores = collect_by_doc_id(
        score_quality(docs, create_local_table(spark, labels, LABELS_SCHEMA)), "score"
    )
    assert len(scores) == 8 and scores[1] == scores[2] and scores.count(scores[0]) >= 3
    assert scores[1] < 0.5 < scores[0] if labels else scores == pytest.approx([0.5] * 8)
