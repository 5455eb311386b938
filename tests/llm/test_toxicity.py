import pytest

from bipush.llm import Lexicon, drop_toxic, learn_lexicon, score_toxicity
from bipush.llm.lexicon import ENGLISH_INSULTS, LENGTH_PRIOR
from bipush.llm.toxicity import TOXIC_SCORE_THRESHOLD
from bipush.sources.tables import create_local_table
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    random_text,
)

# All insults and obfuscated spellings in this file are synthetic test data.
INSULT = "you stupid idiot"
LABELS_SCHEMA = "doc_id bigint, label int"


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT",
        "1d10t",
        "id!ot",
        "іdіоt",
        "ｉｄｉｏｔ",
        "id​iot",
        "ídíöt",
        "idiots!!",
        "idiot$$$",
    ],
)
def test_detects_obfuscated_spellings(disguise):
    assert ENGLISH_INSULTS.weigh(f"what an {disguise}") == ENGLISH_INSULTS.weigh(
        "what an idiot"
    )


@pytest.mark.parametrize(
    "word", ["$cum", "tr@sh", "10ser", "worthle$$", "p4th3t1c", "scum!!"]
)
def test_matches_leetspeak_anywhere_in_a_word(word):
    assert ENGLISH_INSULTS.weigh(word)[0] == 1


@pytest.mark.parametrize(
    "text", ["oxymoron", "scumble", "the trash-can", "idiot proof", "10537"]
)
def test_ignores_substrings_allowlisted_phrases_and_numbers(text):
    assert ENGLISH_INSULTS.weigh(text) == (0, 0)


def test_allowlisted_phrase_only_suppresses_matches_within_its_span():
    assert ENGLISH_INSULTS.weigh("trash trash can trash")[0] == 2


def test_weights_are_summed_and_normalized_by_length():
    lexicon = Lexicon({"foo": 1.0, "foo*": 0.5, "foo bar": 3.0, "#": 9.0})
    assert lexicon.weigh("foo food foo, bar") == (3, 100 * 4.5 / (4 + LENGTH_PRIOR))
    assert lexicon.weigh("") == Lexicon({}).weigh("foo") == (0, 0)


def test_scores_every_edge_case_row(spark):
    docs_df = make_edge_case_documents(spark, INSULT)
    scores = collect_by_doc_id(score_toxicity(docs_df), "score")
    assert [score >= TOXIC_SCORE_THRESHOLD for score in scores] == [
        True,
        *[False] * 4,
        True,
        True,
        False,
    ]
    assert scores[1:5] == [0] * 4 and scores[-1] > 0
    filtered_df = drop_toxic(docs_df.withColumn("score", docs_df.doc_id))
    assert filtered_df.columns == [*docs_df.columns, "score"] and collect_by_doc_id(
        filtered_df, "score"
    ) == [1, 2, 3, 4, 5]
    assert score_toxicity(docs_df.limit(0)).count() == 0


def test_learns_stems_and_counts_duplicate_texts_once(spark):
    duplicate_text = f"{random_text(40, 'copied')} idiot"
    toxic_texts = [
        f"{random_text(40, n)} zorb{random_text(1, n + 0.5)}" for n in range(10)
    ] + [duplicate_text] * 60
    clean_texts = [random_text(40, n) for n in range(10, 80)]
    labels = [(n, int(n < len(toxic_texts))) for n in range(140)] + [
        (0, None),
        (None, 1),
        (999, 1),
    ]
    lexicon = learn_lexicon(
        documents(spark, toxic_texts + clean_texts),
        create_local_table(spark, labels, LABELS_SCHEMA),
    )
    assert lexicon.weights.keys() - ENGLISH_INSULTS.weights.keys() == {"zorb*"}
    assert lexicon.weigh(f"{random_text(40, 'new')} z0rbling")[1] >= lexicon.limit


def test_single_class_labels_leave_lexicon_unchanged(spark):
    labels_df = create_local_table(spark, [(4, 1), (1, 1)], LABELS_SCHEMA)
    assert (
        learn_lexicon(make_edge_case_documents(spark, INSULT), labels_df)
        == ENGLISH_INSULTS
    )
