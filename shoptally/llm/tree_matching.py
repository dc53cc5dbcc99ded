"""Align two trees using simple tree matching (Yang, Software: Practice and Experience, 1991).

Two nodes can match if their tags are equal and their parents match. Child order is preserved, so
the optimal matching of two child lists is a weighted longest common subsequence.
"""

from functools import lru_cache
from itertools import chain, product

import numpy as np
from xxhash import xxh3_64_intdigest

from shoptally.llm.dom import PARAGRAPH_TAGS, Node

Tree = tuple[Node, ...]

_NO_MATCH = (0, ())


def match_trees(left: Tree, right: Tree) -> dict[int, int]:
    """Return a maximum-weight matching from left nodes to right nodes.

    Each pair has weight 1, or 2 if the nodes' names are equal.
    """
    # Identical subtrees share an ID, so a list of repeated records is scored only once.
    subtree_ids: dict[tuple, int] = {}
    (left_ids, left_children), (right_ids, right_children) = (
        _index_subtrees(tree, subtree_ids) for tree in (left, right)
    )
    subtrees = list(subtree_ids)
    tags = [tag for tag, _, _ in subtree_ids]

    # Enumerate pairs level by level and score them bottom-up to avoid the recursion limit.
    levels = [{(left_ids[0], right_ids[0])}]
    while levels[-1]:
        levels[-1] = {
            (left_id, right_id)
            for left_id, right_id in levels[-1]
            if tags[left_id] == tags[right_id]
        }
        next_level = set()
        for left_id, right_id in levels[-1]:
            rows, columns = subtrees[left_id][2], subtrees[right_id][2]
            prefix_len = _common_prefix_length(rows, columns)
            next_level.update(
                zip(rows[:prefix_len], columns),
                product(set(rows[prefix_len:]), set(columns[prefix_len:])),
            )
        levels.append(next_level)

    best_matches: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}
    for left_id, right_id in dict.fromkeys(chain.from_iterable(reversed(levels))):
        (_, left_names, rows), (_, right_names, columns) = (
            subtrees[left_id],
            subtrees[right_id],
        )
        prefix_len = _common_prefix_length(rows, columns)
        weights = {
            row: [
                best_matches.get((row, column), _NO_MATCH)[0]
                for column in columns[prefix_len:]
            ]
            for row in set(rows[prefix_len:])
        }
        suffix_pairs = _max_weight_common_subsequence(
            [weights[row] for row in rows[prefix_len:]], len(columns) - prefix_len
        )
        pairs = [
            *zip(range(prefix_len), range(prefix_len)),
            *((prefix_len + r, prefix_len + c) for r, c in suffix_pairs),
        ]
        child_weight = sum(
            best_matches[rows[row], columns[column]][0] for row, column in pairs
        )
        best_matches[left_id, right_id] = (
            1 + (left_names == right_names) + child_weight,
            pairs,
        )

    matches, stack = {}, [(0, 0)]
    while stack:
        left_node, right_node = stack.pop()
        matches[left_node] = right_node
        _, pairs = best_matches.get(
            (left_ids[left_node], right_ids[right_node]), _NO_MATCH
        )
        stack += [
            (left_children[left_node][r], right_children[right_node][c])
            for r, c in pairs
        ]
    return matches


@lru_cache(1024)
def slots(tree: Tree, exemplar: Tree) -> list[int]:
    """Return a slot ID per node, shared by corresponding nodes on other pages of the same host.

    A container is identified by the exemplar node it matches. Paragraphs, whose count varies, and
    nodes missing from the exemplar are identified by their parent, tag and names.
    """
    matches = match_trees(tree, exemplar)
    slot_ids = [0]
    for index, (parent, tag, names) in enumerate(tree[1:], 1):
        node_key = (
            (tag, names) if tag in PARAGRAPH_TAGS else matches.get(index, (tag, names))
        )
        slot_ids.append(
            xxh3_64_intdigest(ascii((slot_ids[parent], node_key)).encode()) >> 1
        )
    return slot_ids


def _index_subtrees(
    tree: Tree, subtree_ids: dict[tuple, int]
) -> tuple[list[int], list[list[int]]]:
    ids_by_node = [0] * len(tree)
    children = [[] for _ in tree]
    for index, node in enumerate(tree[1:], 1):
        children[node.parent].append(index)
    for index in reversed(range(len(tree))):
        _, tag, names = tree[index]
        child_ids = tuple(ids_by_node[child] for child in children[index])
        ids_by_node[index] = subtree_ids.setdefault(
            (tag, names, child_ids), len(subtree_ids)
        )
    return ids_by_node, children


def _common_prefix_length(rows: tuple[int, ...], columns: tuple[int, ...]) -> int:
    """Count the identical leading children.

    These are matched directly, which keeps long lists out of the dynamic programming table.
    """
    length = 0
    while length < min(len(rows), len(columns)) and rows[length] == columns[length]:
        length += 1
    return length


def _max_weight_common_subsequence(
    weights: list[list[int]], num_columns: int
) -> list[tuple[int, int]]:
    table = np.zeros((len(weights) + 1, num_columns + 1), np.int32)
    for prev_row, row, row_weights in zip(table, table[1:], weights):
        row[1:] = np.maximum.accumulate(
            np.maximum(prev_row[1:], prev_row[:-1] + row_weights)
        )
    pairs, row, column = [], len(weights), num_columns
    while row and column:
        if table[row, column] == table[row - 1, column]:
            row -= 1
        elif table[row, column] == table[row, column - 1]:
            column -= 1
        else:
            row, column = row - 1, column - 1
            pairs.append((row, column))
    return pairs
