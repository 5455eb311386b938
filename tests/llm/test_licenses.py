import random
import re

import pytest

from bipush.llm import LicenseScan, Template, scan_licenses
from bipush.llm.license_texts import build_common_license_templates
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    random_text,
    replace_words,
)


def shingles(text: str) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def brute_force_license_matches(templates: list[Template], text: str) -> list[str]:
    """Return the best-matching licenses by computing each template's containment in the full text."""
    text_shingles = shingles(text)
    containment = {
        t: len(shingles(t.text) & text_shingles) / len(shingles(t.text))
        for t in templates
    }
    return sorted(
        {
            t.license
            for t, score in containment.items()
            if score == max(0.8, *containment.values())
        }
    )


@pytest.mark.parametrize("sizes", [[1, 50], [2], [30, 400]])
def test_lsh_bands_meet_target_recall_for_every_template(sizes):
    scan = LicenseScan(max_hashes=64)
    bands = scan.bands(sizes)
    assert (
        min(bands.collision_probability(scan.least_similarity(n)) for n in sizes)
        >= scan.recall
    )
    assert (bands.rows > 1) == (1 not in sizes)


def test_detects_common_license_notices_at_any_offset(spark):
    templates = build_common_license_templates()
    texts = [
        f"{random_text(n_before, n)}\n{template.text.upper()}. {random_text(n_after, -n)}"
        for n, template in enumerate(templates)
        for n_before, n_after in [(0, 0), (1, 9), (2, 0), (30, 30)]
    ]
    actual = collect_by_doc_id(scan_licenses(documents(spark, texts)), "licenses")
    assert actual == [brute_force_license_matches(templates, text) for text in texts]
    assert actual == [[template.license] for template in templates for _ in range(4)]


def test_scan_of_edited_notices_matches_exact_containment(spark):
    rng = random.Random(0)
    # These licenses are synthetic.
    templates = [
        Template(f"L{n}", "permissive", random_text(n, n)) for n in (20, 45, 120)
    ]
    texts = [
        f"{random_text(n, -n)} {replace_words(t.text, *rng.sample(range(20), n % 8))} {random_text(40, n + 0.5)}"
        for t in templates
        for n in range(24)
    ]
    result_df = scan_licenses(
        documents(spark, texts), templates, LicenseScan(block_chars=600)
    )
    expected = [brute_force_license_matches(templates, text) for text in texts]
    assert collect_by_doc_id(result_df, "licenses") == expected
    assert 20 < expected.count([]) < 50


def test_reports_most_restrictive_terms_for_edge_case_rows(spark):
    docs = make_edge_case_documents(
        spark, "Released under the MIT License. Images: CC BY-NC 4.0."
    )
    rows = scan_licenses(docs).orderBy("doc_id", "terms").collect()
    assert [row.terms for row in rows] == [
        "restricted",
        *[None] * 4,
        *["restricted"] * 3,
    ]
    assert rows[-1].licenses == ["CC-BY-NC-4.0", "MIT"]
    assert rows[-1].matches[1].word == pytest.approx(30_001, abs=4)
    assert collect_by_doc_id(scan_licenses(docs, []), "licenses") == [[]] * 8


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            documents(spark, ["text"]), [Template("MIT", "permissive", "MIT License")]
        )
