"""Words as bytes in one array, and the vocabulary's tokens within them."""

from __future__ import annotations

import numpy as np

from trawl.llm.merge_rules import MergeRules


def join_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all words one after another, and where each word ends."""
    coded = [word.encode("utf-8", "surrogatepass") for word in words]
    return np.frombuffer(b"".join(coded), np.uint8), np.cumsum([len(word) for word in coded])


def tokens_from(rules: MergeRules, text: np.ndarray, at: np.ndarray, end: np.ndarray):
    """Walk the vocabulary's prefix tree from every position ``at``, none past its ``end``.

    Yields, for each length from one byte on, which walks are at a token and the token's number.
    """
    walk, node, length = np.arange(len(at)), np.ones(len(at), np.int64), 0
    while len(walk):
        node = rules.child[np.minimum(node, rules.leaf), text[at + length]]
        length += 1
        alive = node > 0
        walk, at, end, node = walk[alive], at[alive], end[alive], node[alive]
        token = rules.token[node]
        found = token >= 0
        yield walk[found], length, token[found]
        more = (at + length < end) & (node < rules.leaf)
        walk, at, end, node = walk[more], at[more], end[more], node[more]
