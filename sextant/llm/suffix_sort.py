"""Deep-shallow sorting of byte strings, with the length of what neighbours share.

Strings are first sorted by multikey quicksort, eight bytes at a time, down to a shallow
depth. Strings that still agree there tend to agree much further; comparing them symbol
by symbol would go over the same bytes again and again. Such a group goes into a blind
trie, whose inner nodes keep only the depth at which strings part. A new string follows
the trie without comparing, meets one string in full, and is placed by what it shares with it.
"""

from __future__ import annotations

SHALLOW = 16
SYMBOL = 8


def shared_prefix(a: bytes, b: bytes) -> int:
    """Number of leading bytes that two strings share."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differing.bit_length() + 7) // 8


def _trie_order(strings: list[bytes], members: list[int]) -> tuple[list[int], list[int]]:
    """Order of ``members`` and the prefix that each shares with the one before it (0 for the first).

    A node is ``[depth, children]``; children are found by the byte at that depth, -1 if the
    string ends there. Leaves are lists of equal strings' positions, as ``[None, positions]``.
    """
    root = [None, [members[0]]]
    for m in members[1:]:
        s = strings[m]
        node = root
        while node[0] is not None:
            depth, children = node
            node = children.get(s[depth] if depth < len(s) else -1) or next(iter(children.values()))
        other = strings[node[1][0]]
        shared = shared_prefix(s, other)
        if shared == len(s) == len(other):
            node[1].append(m)
            continue
        parent, edge, node = None, None, root
        while node[0] is not None and node[0] < shared:
            parent, edge = node, s[node[0]]
            node = node[1][edge]
        mine = s[shared] if shared < len(s) else -1
        if node[0] == shared:
            node[1][mine] = [None, [m]]
            continue
        split = [shared, {other[shared] if shared < len(other) else -1: node, mine: [None, [m]]}]
        if parent is None:
            root = split
        else:
            parent[1][edge] = split
    order, shared_before, stack = [], [], [(root, 0)]
    while stack:
        (depth, below), before = stack.pop()
        if depth is None:
            order += below
            shared_before += [before] + [len(strings[below[0]])] * (len(below) - 1)
        else:
            first, *others = sorted(below)
            stack += [(below[edge], depth) for edge in reversed(others)]
            stack.append((below[first], before))
    return order, shared_before


def deep_shallow_sort(strings: list[bytes], shallow: int = SHALLOW) -> tuple[list[int], list[int]]:
    """``(order, shared)``: positions in ascending order, and the bytes each string shares with the one before it."""
    order, shared = [], []
    stack = [(list(range(len(strings))), 0)] if strings else []
    while stack:
        members, depth = stack.pop()
        if len(members) > 1 and depth < shallow:
            # Shorter strings are smaller than those that go on with zeros, so the length takes part.
            symbols = [(strings[m][depth:depth + SYMBOL], m) for m in members]
            pivot = symbols[len(symbols) // 2][0]
            less = [m for s, m in symbols if s < pivot]
            same = [m for s, m in symbols if s == pivot]
            more = [m for s, m in symbols if s > pivot]
            ended = len(pivot) < SYMBOL
            stack += [(part, d) for part, d in ((more, depth), (same, shallow if ended else depth + SYMBOL), (less, depth)) if part]
            continue
        part, within = _trie_order(strings, members) if len(members) > 1 else (members, [0])
        if order:
            within[0] = shared_prefix(strings[order[-1]], strings[part[0]])
        order += part
        shared += within
    return order, shared
