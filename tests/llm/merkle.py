"""Pure-Python reference implementation of the Merkle manifest, used to verify the distributed version."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: Sequence) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def compute_root_and_siblings(
    leaves: list[str], fan_out: int
) -> tuple[str, list[list[str]]]:
    level, indices, siblings = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for proof_path, index in zip(siblings, indices):
            start = index - index % fan_out
            proof_path += level[start:index] + level[index + 1 : start + fan_out]
        level = [
            digest(*level[start : start + fan_out])
            for start in range(0, len(level), fan_out)
        ]
        indices = [index // fan_out for index in indices]
    return level[0], siblings


def proofs(rows: Sequence[Sequence], fan_out: int = 2) -> list[tuple]:
    """Return a proof ``(id, leaf, subroot, root, siblings)`` for each ``(id, source, language, length, text)`` row."""

    def nulls_first(value):
        return value is not None, value

    subtrees = []
    for lang in sorted({row[2] for row in rows}, key=nulls_first):
        members = sorted(
            (nulls_first(row[0]), hash_leaf(row)) for row in rows if row[2] == lang
        )
        subtrees.append(
            (
                members,
                *compute_root_and_siblings([leaf for _, leaf in members], fan_out),
            )
        )
    root, subroot_paths = compute_root_and_siblings(
        [subroot for _, subroot, _ in subtrees], fan_out
    )
    return [
        (doc_id, leaf, subroot, root, leaf_path + subroot_path)
        for (members, subroot, leaf_paths), subroot_path in zip(subtrees, subroot_paths)
        for ((_, doc_id), leaf), leaf_path in zip(members, leaf_paths)
    ]
