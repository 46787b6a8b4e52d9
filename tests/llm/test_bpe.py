import hashlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickledger.llm import bpe, queries
from clickledger.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from clickledger.llm.tokens import read_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, read_texts

both_tokenizers = pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
FRAGMENTS = [
    *" \n\t\u00a0\u2003.,'!-0aeé\u0301",
    "the",
    "aaa",
    "'s",
    "<|endoftext|>",
    "</w>",
]


@cache
def codecs(name):
    return bpe.Codec(read_tokenizer(name)), Tokenizer.from_str(read_tokenizer(name))


def reference_tokenize(name, text):
    tokenizer = codecs(name)[1]
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return (
        np.array(ids, "<u4").tobytes(),
        tokenizer.decode(ids, skip_special_tokens=False),
        len(ids),
    )


@both_tokenizers
@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4)
)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    codec = codecs(name)[0]
    ids = codec.encode(pa.array(texts, pa.string()))
    actual = list(zip(ids.to_pylist(), codec.decode(ids).to_pylist()))
    assert actual == [reference_tokenize(name, text)[:2] for text in texts]


@both_tokenizers
def test_encodes_edge_case_rows_and_empty_input(spark, name):
    actual = bpe.encode_documents(
        make_documents_df(spark, EDGE_CASE_ROWS), name, decode=True
    ).collect()
    assert Counter(actual) == Counter(
        (i, *reference_tokenize(name, text)) for i, text in EDGE_CASE_ROWS
    )
    assert bpe.encode_documents(make_documents_df(spark, []), name).count() == 0


def test_byte_level_encoding_round_trips(spark):
    encoded = bpe.encode_documents(
        make_documents_df(spark, EDGE_CASE_ROWS), BYTE_TOKENIZER
    )
    decoded = bpe.decode_documents(encoded, BYTE_TOKENIZER).collect()
    assert Counter(decoded) == Counter((i, text or "") for i, text in EDGE_CASE_ROWS)


def test_token_digests_match_reference_tokenizer(spark, sample):
    expected = []
    for doc_id, text in read_texts(sample).items():
        ids, decoded, n_tokens = reference_tokenize(WORD_TOKENIZER, text)
        digests = (
            hashlib.sha256(value).hexdigest() for value in (ids, decoded.encode())
        )
        expected.append((doc_id, n_tokens, *digests))
    assert sorted(queries.token_digests(spark, sample).collect()) == sorted(expected)
