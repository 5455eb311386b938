import random

import pytest

from bipush.llm import Tolerance, drop_contaminated, find_leaks, qgrams
from bipush.llm.qgrams import PassageIndex
from bipush.sources.tables import create_local_table
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    random_text,
    replace_words,
)

ITEM = random_text(20, "item")
ITEMS_SCHEMA = "item_id bigint, text string"


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from `pattern` to any substring of `text`, using the full DP table."""
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_char != text_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def add_typos(text: str, n_edits: int, rng: random.Random) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "c"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("hits_at_once", [1 << 20, 200])
def test_search_matches_brute_force_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(hits_at_once)

    def random_letters(max_length: int, min_length: int = 0) -> str:
        return "".join(rng.choices("abc", k=rng.randint(min_length, max_length)))

    items = [random_letters(90, min_length=32) for _ in range(4)]
    texts = [
        random_letters(30)
        + add_typos(rng.choice(items), rng.randint(0, 14), rng)
        + random_letters(30)
        for _ in range(60)
    ]
    actual = {}
    for match in sorted(
        PassageIndex(items, Tolerance()).search(texts), key=lambda m: -m.edits
    ):
        actual[match.text_no, match.item_no] = match.edits
        span = texts[match.text_no][match.start : match.end]
        assert substring_edit_distance(items[match.item_no], span) == match.edits
    distances = {
        (text_no, item_no): substring_edit_distance(item, text)
        for text_no, text in enumerate(texts)
        for item_no, item in enumerate(items)
    }
    assert actual == {
        pair: n for pair, n in distances.items() if n <= len(items[pair[1]]) // 10
    }
    assert 15 < len(actual) < 55


@pytest.mark.parametrize("size", [100, 101, 150, 199, 200, 333])
def test_finds_passage_length_quote_at_any_offset(size):
    item = random_text(80, size).replace(" ", "")[:size]
    quotes = [item[start : start + 100] for start in range(size - 99)]
    index = PassageIndex([ITEM, item], Tolerance())
    for texts in (
        quotes,
        [f"{random_text(9, 0)} {quote} {random_text(9, 1)}" for quote in quotes],
    ):
        assert [match[:2] for match in index.search(texts)] == [
            (n, 1) for n in range(len(texts))
        ]
    assert not index.search([quote[:80] for quote in quotes])


@pytest.mark.parametrize("n_typos", [10, 11])
def test_max_edit_distance_is_independent_of_quote_offset(n_typos):
    item = random_text(80, "typos").replace(" ", "")[:333]
    # The typos are synthetic.
    typo_positions = range(4, 9 * n_typos, 9)
    quotes = [
        "".join(
            "0" if pos in typo_positions else item[start + pos] for pos in range(100)
        )
        for start in range(len(item) - 99)
    ]
    actual = [
        (m.text_no, m.edits) for m in PassageIndex([item], Tolerance()).search(quotes)
    ]
    assert actual == [(n, 10) for n in range(len(quotes)) if n_typos == 10]


def test_search_for_edited_quotes_matches_brute_force_alignment():
    rng = random.Random(0)
    tolerance = Tolerance(passage_chars=40)
    item = "".join(rng.choices("abc", k=100))
    passages = [
        item[:50],
        item[50:],
        *(item[start : start + 40] for start in range(61)),
    ]
    quotes = (item[rng.randint(0, 60) :][: rng.randint(35, 70)] for _ in range(60))
    texts = [add_typos(quote, rng.randint(0, 12), rng) for quote in quotes]
    expected = {
        text_no
        for text_no, text in enumerate(texts)
        if any(
            substring_edit_distance(passage, text) <= len(passage) // 10
            for passage in passages
        )
    }
    assert {
        match.text_no for match in PassageIndex([item], tolerance).search(texts)
    } == expected
    assert 15 < len(expected) < 55


def test_long_item_yields_one_match_per_occurrence():
    item = random_text(300, "long item")
    text = f"{item} {random_text(30, 0)} {item}"
    matches = PassageIndex([item], Tolerance()).search([text])
    assert [(text[match.start : match.end], match.edits) for match in matches] == [
        (item, 0)
    ] * 2


def test_matches_do_not_cross_text_boundaries():
    assert not list(PassageIndex([ITEM], Tolerance()).search([ITEM[:70], ITEM[70:]]))


def test_tolerance_rejects_settings_that_cause_false_negatives():
    with pytest.raises(ValueError, match="lower q"):
        Tolerance(error_rate=0.2)


def test_finds_edited_and_partial_items_across_multiple_blocks(spark):
    long_item = random_text(80, "long item")
    texts = [
        f"😀 Ünï\n\n  {ITEM}! And on.",
        ITEM.upper().replace(" ", " ,\n"),
        replace_words(ITEM, 7),
        f"{random_text(50, 1)} {long_item[:280]}",
        f"Yes. {ITEM[:50]} {random_text(50, 2)}",
    ]
    items = create_local_table(
        spark,
        [(7, ITEM), (8, long_item), (9, "Yes"), (10, None), (11, "")],
        ITEMS_SCHEMA,
    )
    leaks = find_leaks(documents(spark, texts), items, block_chars=200)
    assert collect_by_doc_id(leaks, "item_ids") == [[7], [7], [7], [8], []]
    decontaminated_df = drop_contaminated(
        documents(spark, texts), items, block_chars=200
    )
    assert collect_by_doc_id(decontaminated_df, "text") == texts[-1:]
    (span,) = collect_by_doc_id(leaks, "spans")[0]
    assert (texts[0][span.start : span.end], span.edits) == (ITEM, 0)


def test_item_index_is_built_on_executors(spark, monkeypatch):
    docs = documents(spark, [ITEM, random_text(20, 0)])
    items = create_local_table(spark, [(7, ITEM)], ITEMS_SCHEMA)
    assert collect_by_doc_id(find_leaks(docs, items.limit(0)), "item_ids") == [[], []]
    # This patch only affects the driver, since tasks run in separate worker processes.
    monkeypatch.setattr(
        PassageIndex, "__init__", lambda *_: pytest.fail("not built in a task")
    )
    assert collect_by_doc_id(find_leaks(docs, items), "item_ids") == [[7], []]


def test_decontamination_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, ITEM)
    items = create_local_table(spark, [(None, ITEM)] * 2, ITEMS_SCHEMA)
    assert collect_by_doc_id(find_leaks(docs, items), "contaminated") == [
        True,
        *[False] * 4,
        *[True] * 3,
    ]
    decontaminated_df = drop_contaminated(docs, items)
    assert (
        decontaminated_df.columns == docs.columns
        and collect_by_doc_id(decontaminated_df, "document") == ["document"] * 4
    )
    assert drop_contaminated(docs, items.limit(0)).count() == 8
    assert find_leaks(docs.limit(0), items).count() == 0
