import hashlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from clickledger.llm import hash_blocks
from clickledger.llm.manifest import Manifest, build_manifest, verify_documents
from clickledger.operators import skew
from tests.helpers import make_df
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    return digest(
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )


def reference_merkle_tree(nodes):
    """Return the Merkle root and each leaf's proof: its left and right siblings at every level."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + 16] for start in range(0, len(nodes), 16)
        ]
        for leaf, proof in enumerate(proofs):
            group, offset = divmod(leaf // leaves_per_node, 16)
            proof.append(
                (
                    "".join(sibling_groups[group][:offset]),
                    "".join(sibling_groups[group][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest(group) for group in sibling_groups
        ], leaves_per_node * 16
    return nodes[0], proofs


def reference_manifest(rows):
    """Return each row with its leaf hash, per-source subroot, Merkle root and proof."""

    def sort_key(row):
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0],
            hash_leaf(row),
        )

    source_groups = [
        list(source_rows)
        for _, source_rows in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    trees = [
        reference_merkle_tree([hash_leaf(row) for row in source_rows])
        for source_rows in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree([subroot for subroot, _ in trees])
    return [
        (row, hash_leaf(row), subroot, root, (*proof, *subroot_proof))
        for source_rows, (subroot, proofs), subroot_proof in zip(
            source_groups, trees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]


def make_manifest_input(spark, rows):
    return make_df(spark, rows, DOCUMENT_SCHEMA).selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    )


@pytest.mark.parametrize("levels", [1, 2, 3, 4, 5])
def test_node_index_follows_van_emde_boas_layout(levels):
    def build_layout(depth, position, levels):
        if levels == 1:
            return [(depth, position)]
        top_levels = levels // 2
        roots = range(position * 16**top_levels, (position + 1) * 16**top_levels)
        bottom_nodes = (
            node
            for root in roots
            for node in build_layout(depth + top_levels, root, levels - top_levels)
        )
        return [*build_layout(depth, position, top_levels), *bottom_nodes]

    index_by_node = {
        node: index for index, node in enumerate(build_layout(0, 0, levels))
    }
    for depth in range(levels):
        actual = hash_blocks.node_index(levels, depth, np.arange(16**depth))
        assert actual.tolist() == [
            index_by_node[depth, position] for position in range(16**depth)
        ]


@pytest.mark.parametrize("block_height, broadcast", [(1, True), (3, False)])
def test_roots_and_proofs_match_reference_merkle_tree(
    spark, monkeypatch, block_height, broadcast
):
    if not broadcast:
        monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    sizes = {
        "": 1,
        "é": 2,
        "😀": 16,
        "\uffff": 17,
        "-": 256,
        "b": 257,
        "hot": 16**block_height + 1,
    }
    sizes |= {f"small{n}": 1 for n in range(9)}
    rows = [
        (n * 7 - 50, source, "xa", n, f"T{n}")
        for source in sizes
        for n in range(sizes[source])
    ]
    rows += [(doc_id, None, None, None, text) for doc_id, text in EDGE_CASE_ROWS]
    docs = make_manifest_input(spark, rows).repartition(5)
    actual = verify_documents(
        docs, build_manifest(docs, block_height=block_height)
    ).collect()
    expected = [
        (row[0], *entry, entry[2], True) for row, *entry in reference_manifest(rows)
    ]
    assert Counter(
        (*r[:4], tuple(map(tuple, r.proof)), *r[5:]) for r in actual
    ) == Counter(expected)


def test_modified_missing_and_added_rows_fail_verification_against_stored_manifest(
    spark, destination
):
    rows = [(n, f"s{n % 2}", "xa", 4, "Text") for n in range(40)]
    build_manifest(make_manifest_input(spark, rows), destination)
    # These rows are corrupted on purpose.
    corrupted_rows = [
        (1, "s1", "xa", 4, "text"),
        (2, "s0", None, 4, "Text"),
        (99, "new", "xa", 0, ""),
    ]
    docs = make_manifest_input(spark, corrupted_rows + rows[3:])
    actual = verify_documents(docs, Manifest.load(spark, destination)).collect()
    failed = {
        r.doc_id: (bool(r.leaf), bool(r.folded_root)) for r in actual if not r.verified
    }
    assert len(actual) == 41
    assert failed == {
        0: (True, False),
        1: (True, True),
        2: (True, True),
        99: (False, False),
    }


@pytest.mark.parametrize("rows", [[], [(None,) * 5]])
def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark, rows):
    docs = make_manifest_input(spark, rows)
    manifest = build_manifest(docs)
    leaves = [hash_leaf(row) for row in rows]
    assert [manifest.root] == (leaves or [None])
    actual = verify_documents(docs, manifest).collect()
    assert actual == [(None, leaf, leaf, leaf, [], leaf, True) for leaf in leaves]
