"""Token counts that follow edits without encoding whole documents again.

A document's text is cut into leaves of some hundred characters, each starting where
a pre-token starts in any surroundings. A segment tree over the leaves sums their
characters and tokens. An edit re-encodes only the leaves it touches, together with
the characters next to it that decide where pre-tokens end, and updates the sums
above them. The trees are ordinary columns, so they can be stored with the documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from sextant.llm.common import add_columns
from sextant.llm.secret_scan import RULES, Rule, Scanner
from sextant.llm.tokens import WORD_START, TokenIds, default_ranks

LEAF_CHARS = 512
TREE_TYPE = "struct<chars:array<int>,tokens:array<int>>"
EDITS_TYPE = "array<struct<start:int,end:int,replacement:string>>"


class TokenTree:
    """Sums of characters and tokens over the leaves; node k has the children 2k and 2k + 1."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens, self.leaves = chars, tokens, len(chars) // 2

    @classmethod
    def of_text(cls, text: str, ids: TokenIds) -> TokenTree:
        bounds = [0]
        while found := WORD_START.search(text, bounds[-1] + LEAF_CHARS):
            bounds.append(found.start())
        bounds.append(len(text))
        leaves = 1 << (len(bounds) - 2).bit_length()
        tree = cls(np.zeros(2 * leaves, np.int32), np.zeros(2 * leaves, np.int32))
        for i, (start, end) in enumerate(zip(bounds, bounds[1:])):
            tree.chars[leaves + i] = end - start
            tree.tokens[leaves + i] = len(ids.of_text(text[start:end])) // 4
        for node in range(leaves - 1, 0, -1):
            tree._add_up(node)
        return tree

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def find(self, position: int) -> tuple[int, int]:
        """The leaf's node that holds a character, and where that leaf starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if position - start >= self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def edit(self, text: str, start: int, end: int, replacement: str, ids: TokenIds) -> tuple[str, int]:
        """Replace a span; returns the new text and how many characters were encoded again."""
        new = text[:start] + replacement + text[end:]
        if not text:
            self.chars[self.leaves], self.tokens[self.leaves] = len(new), len(ids.of_text(new)) // 4
            changed = {self.leaves}
            encoded = len(new)
        else:
            # The characters before and after the span decide whether pre-tokens still end there.
            first, begin = self.find(max(start - 1, 0))
            last, last_begin = self.find(min(end, len(text) - 1))
            finish = last_begin + int(self.chars[last]) + len(new) - len(text)
            changed, encoded = set(range(first, last + 1)), finish - begin
            self.chars[first:last + 1] = self.tokens[first:last + 1] = 0
            self.chars[first], self.tokens[first] = encoded, len(ids.of_text(new[begin:finish])) // 4
        while changed := {node // 2 for node in changed} - {0}:
            for node in changed:
                self._add_up(node)
        return new, encoded

    @property
    def total(self) -> int:
        return int(self.tokens[1])


def with_token_trees(docs: DataFrame, ranks: str | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``tree``; its ``tokens[1]`` is the document's token count. Null texts count as empty."""
    ranks = ranks or default_ranks()

    def make():
        ids = TokenIds(ranks)

        def work(batch):
            trees = (TokenTree.of_text(text or "", ids) for text in batch[text_col].to_pylist())
            return {"tree": [{"chars": t.chars, "tokens": t.tokens} for t in trees]}
        return work

    return add_columns(docs, f"tree {TREE_TYPE}", make)


def with_redactions(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``edits`` that replaces each secret by its kind in brackets."""
    def make():
        scanner = Scanner(rules)

        def edits(spans):
            out, at = [], 0
            for start, end, kind in spans:
                if end > at:  # of overlapping secrets, the later one adds what it has beyond the earlier
                    out.append({"start": max(start, at), "end": end, "replacement": f"[{kind}]" if start >= at else ""})
                    at = end
            return out

        def work(batch):
            found = scanner.scan([t or "" for t in batch[text_col].to_pylist()])
            return {"edits": [edits(spans) for spans in found]}
        return work

    return add_columns(docs, f"edits {EDITS_TYPE}", make)


def apply_edits(docs: DataFrame, ranks: str | None = None, text_col: str = "text") -> DataFrame:
    """Apply the column ``edits`` to the texts and to their stored trees.

    Edits are spans in code points of the text as it stands, without overlaps, in
    ascending order; null or empty edits change nothing, and a null text is edited as
    an empty one. The column is replaced by ``reencoded_chars``, the number of
    characters that were encoded again.
    """
    ranks = ranks or default_ranks()

    def make():
        ids = TokenIds(ranks)

        def work(batch):
            texts, trees, encoded = [], [], []
            for text, tree, edits in zip(*(batch[c].to_pylist() for c in (text_col, "tree", "edits"))):
                sums, n = tree, 0
                if edits:
                    text = text or ""
                    kept = TokenTree(*(np.array(tree[c], np.int32) for c in ("chars", "tokens")))
                    for e in reversed(edits):  # from the end, so that earlier spans stay where they are
                        text, again = kept.edit(text, e["start"], e["end"], e["replacement"], ids)
                        n += again
                    sums = {"chars": kept.chars, "tokens": kept.tokens}
                texts.append(text)
                trees.append(sums)
                encoded.append(n)
            return {text_col: texts, "tree": trees, "reencoded_chars": encoded}
        return work

    return add_columns(docs, f"`{text_col}` string, tree {TREE_TYPE}, reencoded_chars long", make).drop("edits")
