import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickledger.llm import packing, queries
from clickledger.llm.queries import BYTE_TOKENIZER
from clickledger.llm.tokens import read_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, read_texts


def encode_texts(texts):
    tokenizer = Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


def get_sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that pieces and sequence IDs are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert sorted(lengths) == list(range(len(lengths)))
    return [lengths[sequence_id] for sequence_id in sorted(lengths)]


@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 7), max_size=6),
    st.integers(0, 90),
)
def test_subset_sum_minimises_unused_capacity(length_counts, capacity):
    sums = {0}
    for length in Counter(length_counts).elements():
        sums |= {total + length for total in sums if total + length <= capacity}
    selected = packing.solve_subset_sum(length_counts, capacity)
    assert selected <= Counter(length_counts) and sum(selected.elements()) == max(sums)


def test_packs_every_token_once_with_little_padding(spark, sample):
    texts = read_texts(sample)
    token_ids_by_doc = dict(zip(texts, encode_texts(texts.values())))
    packed_counts = defaultdict(int)
    pieces = queries.packed_pieces(spark, sample).collect()
    for piece in sorted(pieces):
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        piece_token_ids = np.array(
            token_ids[piece.start : piece.start + piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(piece_token_ids)
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert (
        max(get_sequence_lengths(pieces)) == 2048
        and np.mean(get_sequence_lengths(pieces)) > 0.995 * 2048
    )


def test_equal_length_documents_are_split_only_to_satisfy_max_slack(spark):
    docs = make_documents_df(spark, [(n, " the" * 39) for n in range(100)])
    split_pieces = packing.pack_documents(
        docs, BYTE_TOKENIZER, capacity=64, max_slack=2
    ).collect()
    assert get_sequence_lengths(split_pieces) == [64] * 62 + [32]
    repartitioned_pieces = packing.pack_documents(
        docs.repartition(7), BYTE_TOKENIZER, capacity=64, max_slack=2
    )
    assert sorted(repartitioned_pieces.collect()) == sorted(split_pieces)
    unsplit_pieces = packing.pack_documents(
        docs, BYTE_TOKENIZER, capacity=64, max_slack=64
    )
    assert get_sequence_lengths(unsplit_pieces.collect()) == [40] * 100


def test_padded_sequences_include_all_edge_case_rows(spark):
    pieces = packing.pack_documents(
        make_documents_df(spark, EDGE_CASE_ROWS), BYTE_TOKENIZER
    )
    sequences = packing.assemble_sequences(pieces, pad_id=60_000).collect()
    token_ids = np.array([np.frombuffer(row.ids, "<u4") for row in sequences])
    assert token_ids.shape == (len(get_sequence_lengths(pieces.collect())), 2048)
    expected = np.concatenate(encode_texts(text for _, text in EDGE_CASE_ROWS))
    assert Counter(token_ids[token_ids != 60_000].tolist()) == Counter(
        expected.tolist()
    )
