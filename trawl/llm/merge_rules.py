"""Merge rules of a byte-level BPE vocabulary as arrays, for work on many words at once."""

from __future__ import annotations

import functools
import json

import numpy as np

REMEMBERED_PAIRS = 1 << 20


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others follow from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeRules:
    """A vocabulary with its merges.

    ``rank`` holds when a token is made (single bytes: -1), and ``left`` and ``right`` the two
    tokens it is made of. Tokens that end up next to each other in an encoding are those that no
    merge would have joined across their border; because of that, a sequence of tokens is the
    encoding of its text exactly if every two neighbours are.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.text = [b""] * size
        for token, number in vocab.items():
            self.text[number] = bytes(letters[c] for c in token)
        for token, number in self.special.items():
            self.text[number] = token.encode()
        self.byte_token = np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64)
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        keys, self.merged = np.empty((2, len(spec["model"]["merges"])), np.int64)
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            made = self.merged[rank] = vocab[a + b]
            if self.rank[made] < 0:
                self.rank[made], self.left[made], self.right[made] = rank, vocab[a], vocab[b]
            keys[rank] = vocab[a] * size + vocab[b]
        self.size, self.order = size, np.argsort(keys)
        self.keys = keys[self.order]
        self.pairs = np.full(REMEMBERED_PAIRS, -1, np.int64)
        self.pair_holds = np.zeros(REMEMBERED_PAIRS, bool)
        self._build_tree()

    def _build_tree(self) -> None:
        """``child[node, byte]`` and ``token[node]`` of the prefix tree of all tokens; 0 is no node, 1 the root.

        Nodes without children come last and share the all-zero row ``leaf``.
        """
        tree: list[dict[int, int]] = [{}, {}]
        ends = [-1, -1]
        for number, text in enumerate(self.text):
            if not text or number in self.special.values():
                continue
            node = 1
            for byte in text:
                if byte not in tree[node]:
                    tree[node][byte] = len(tree)
                    tree.append({})
                    ends.append(-1)
                node = tree[node][byte]
            ends[node] = number
        inner = [n for n, kids in enumerate(tree) if kids or n < 2]
        place = np.empty(len(tree), np.int32)
        place[inner] = np.arange(len(inner))
        outer = np.array([n for n, kids in enumerate(tree) if not kids and n >= 2], np.int64)
        place[outer] = np.arange(len(inner), len(tree))
        self.leaf = len(inner)
        self.child = np.zeros((len(inner) + 1, 256), np.int32)
        for n in inner:
            for byte, kid in tree[n].items():
                self.child[place[n], byte] = place[kid]
        self.token = np.empty(len(tree), np.int64)
        self.token[place] = ends

    def merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """When ``a`` followed by ``b`` is merged; a very large number if never."""
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], np.iinfo(np.int64).max)

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether token ``a`` followed by token ``b`` is how their joint text is encoded."""
        key = a * self.size + b
        slot = (key * 0x9E3779B1 >> 7) % REMEMBERED_PAIRS
        new = np.flatnonzero(self.pairs[slot] != key)
        out = self.pair_holds[slot]
        if len(new):
            fresh, at = np.unique(key[new], return_inverse=True)
            solved = self._compare(fresh // self.size, fresh % self.size)
            out[new] = solved[at]
            place = (fresh * 0x9E3779B1 >> 7) % REMEMBERED_PAIRS
            place, first = np.unique(place, return_index=True)
            self.pairs[place], self.pair_holds[place] = fresh[first], solved[first]
        return out

    def _compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Walk back through the merges on both sides of the border, latest first.

        ``until`` is when the two pieces at the border stop being neighbours. A merge of the two
        that comes earlier joins them. Of equal merges the one further left comes first, hence
        the added one for the right side.
        """
        apart = np.ones(len(a), bool)
        open_, until = np.arange(len(a)), np.full(len(a), np.iinfo(np.int64).max)
        while len(open_):
            joined = self.merge_rank(a, b) < until
            apart[open_[joined]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            go = ~joined & ((rank_a >= 0) | (rank_b >= 0))
            open_, a, b, rank_a, rank_b = open_[go], a[go], b[go], rank_a[go], rank_b[go]
            back = rank_a > rank_b
            until = np.where(back, rank_a, rank_b + 1)
            a, b = np.where(back, self.right[a], a), np.where(back, b, self.left[b])
        return apart


@functools.lru_cache(maxsize=2)
def load_rules(path: str) -> MergeRules:
    """The rules in a ``tokenizer.json``, once per process."""
    return MergeRules(path)
