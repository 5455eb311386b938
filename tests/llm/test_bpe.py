import os
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bipush.llm import decode_tokens, encode_texts
from bipush.llm.bpe import TOKEN_DTYPE, Vocabulary
from bipush.llm.merges import Merges, TrieEncoder
from bipush.sources.tables import create_local_table
from tests.llm.corpus import make_edge_case_documents

EDGE_CASE_TEXTS = [
    "It's 1,234.5 o'clock; THEY'LL say ''s!",
    "ΟΔΟΣ İstanbul ẞ é Å ǅ 한국어 하 中文",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    " tabs\tand  \n\n spaces \x1c\x85\xa0᠎​ 　\x00 ",
    "😀👩‍👩‍👧 \U0001e900 \U00011f04",
    "a" * 3001 + " " + "ab" * 2000 + "!" * 777,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def file(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def assert_as_library(file):
    reference_tokenizer = Tokenizer.from_file(file)
    vocabulary = Vocabulary(file)

    def assert_matches_reference(texts: list[str]) -> None:
        expected = [
            encoding.ids
            for encoding in reference_tokenizer.encode_batch(
                texts, add_special_tokens=False
            )
        ]
        encoded = vocabulary.encode(texts)
        for text, packed_ids, expected_ids in zip(texts, encoded, expected):
            assert (
                np.frombuffer(packed_ids, TOKEN_DTYPE).tolist() == expected_ids
            ), ascii(text)
        assert vocabulary.decode(encoded) == reference_tokenizer.decode_batch(
            expected, skip_special_tokens=False
        )

    return assert_matches_reference


def test_edge_case_texts_match_reference_tokenizer(assert_as_library):
    assert_as_library(["", *EDGE_CASE_TEXTS])


@settings(deadline=None)
@given(st.lists(st.text() | st.text("aeinrst' \n.1"), min_size=1))
def test_arbitrary_texts_match_reference_tokenizer(assert_as_library, texts):
    assert_as_library(texts)


def test_splitting_matches_reference_tokenizer_across_unicode_scripts(
    assert_as_library,
):
    code_points = [
        *range(0x3400),
        *range(0xF900, 0x10000),
        *range(0x10000, sys.maxunicode, 499),
    ]
    assert_as_library(
        [f"a{chr(code_point)}.{chr(code_point)}́" for code_point in code_points]
    )


def test_trie_encoder_encodes_shared_prefixes_once():
    encoder = TrieEncoder(Merges([0, 1], {(0, 1): 2, (1, 0): 3, (2, 2): 4}))
    words = {"abab": [0, 1, 0, 1], "aba": [0, 1, 0], "abba": [0, 1, 1, 0]}
    assert dict(encoder.encode(words.items())) == {
        "abab": [4],
        "aba": [2, 0],
        "abba": [2, 3],
    }
    cache_stats = encoder._step.cache_info()
    assert cache_stats.hits + cache_stats.misses == len(
        {"a", "ab", "aba", "abab", "abb", "abba"}
    )


def test_edge_case_rows_round_trip_through_encode_and_decode(spark):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = make_edge_case_documents(spark, " ".join(EDGE_CASE_TEXTS))
    encoded_df = encode_texts(docs, tokenizer_path, keep=docs.columns)
    rows = decode_tokens(encoded_df, tokenizer_path, keep=encoded_df.columns).collect()
    assert [row.decoded for row in rows] == [row.text or "" for row in docs.collect()]
    assert all(
        len(row.token_ids) == 4 * row.n_tokens and row["row"] == "row" for row in rows
    )


def test_decode_handles_null_unknown_and_truncated_token_ids(spark, file):
    token_ids = [72, 4_000_000, 127]
    rows = [(1, None), (2, np.array(token_ids, TOKEN_DTYPE).tobytes())]
    decoded_df = decode_tokens(
        create_local_table(spark, rows, "doc_id int, token_ids binary"), file
    )
    assert dict(decoded_df.collect()) == {
        1: "",
        2: Tokenizer.from_file(file).decode(token_ids),
    }
