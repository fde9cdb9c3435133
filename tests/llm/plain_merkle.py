"""Pure-Python reference implementation of the Merkle manifest. Each parent is hashed from all of its children."""

import hashlib
from collections import defaultdict

DOC_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_tree(nodes, fanout):
    """Return the Merkle root and each input node's proof, as its left and right siblings at each level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % fanout
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + fanout]),
                )
            )
        nodes = [
            digest(*nodes[start : start + fanout])
            for start in range(0, len(nodes), fanout)
        ]
        positions = [position // fanout for position in positions]
    return nodes[0], proofs


def manifest(rows, fanout=3):
    """Return a (row, leaf hash, source subroot, root, proof) tuple for each row."""
    rows_by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))):
        rows_by_source[row[1] is not None, (row[1] or "").encode()].append(row)
    source_groups = [rows_by_source[source] for source in sorted(rows_by_source)]
    subtrees = [
        build_tree([*map(leaf_of, source_rows)], fanout)
        for source_rows in source_groups
    ]
    root, subroot_proofs = build_tree([subroot for subroot, _ in subtrees], fanout)
    return [
        (row, leaf_of(row), subroot, root, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]


def folded(node_hash, proof):
    for left, right in proof:
        node_hash = digest(left, node_hash, right)
    return node_hash
