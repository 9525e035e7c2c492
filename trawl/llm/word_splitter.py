"""A finite-state machine that cuts text into the words of a byte-level tokenizer.

It reads one symbol per character and tells where a word starts. Tapes are cut into chunks of
equal length. For each chunk the machine is run from every state at once, which gives the
chunk's state map; maps compose associatively, so a parallel prefix scan finds the state in which
each chunk begins, and all chunks are then read side by side.
"""

from __future__ import annotations

import functools
import re
import sys
import unicodedata

import numpy as np

CHUNK = 256
# Characters with the Unicode property White_Space.
WHITE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)

LETTER, NUMBER, OTHER, SPACE = range(4)
# Symbols: what a character is and, where that decides on words, what follows it. BREAK ends a text.
BREAK, A_LETTER, A_NUMBER, A_SIGN, SHORT_FORM, LONG_FORM, LAST_BLANK, LAST_SPACE, MORE_SPACE = range(9)
# States: what the current word is. FRESH: the next character starts a word. JOINED: the word is one
# blank so far. ONE_LEFT, TWO_LEFT: letters that an ending such as 's or 're still lacks.
FRESH, LETTERS, NUMBERS, SIGNS, SPACES, JOINED, ONE_LEFT, TWO_LEFT = range(8)


@functools.lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    table[list(WHITE_SPACE)] = SPACE
    return table


@functools.lru_cache(maxsize=1)
def machine() -> tuple[np.ndarray, np.ndarray]:
    """The next state, and whether a word starts, by ``8 * symbol + state``."""
    after, starts = np.zeros((9, 8), np.uint8), np.ones((9, 8), bool)
    for symbol, within in ((A_LETTER, LETTERS), (A_NUMBER, NUMBERS), (A_SIGN, SIGNS)):
        after[symbol] = within
        starts[symbol, [within, JOINED]] = False
    after[SHORT_FORM], after[LONG_FORM] = ONE_LEFT, TWO_LEFT
    for symbol in (SHORT_FORM, LONG_FORM):  # within signs, or after a blank, an apostrophe is one more sign
        after[symbol, [SIGNS, JOINED]] = SIGNS
        starts[symbol, [SIGNS, JOINED]] = False
    after[LAST_BLANK], after[LAST_SPACE], after[MORE_SPACE] = JOINED, FRESH, SPACES
    starts[MORE_SPACE, SPACES] = False
    after[A_LETTER, ONE_LEFT], after[A_LETTER, TWO_LEFT] = FRESH, ONE_LEFT
    starts[A_LETTER, [ONE_LEFT, TWO_LEFT]] = False
    return after.ravel(), starts.ravel()


def symbols(tape: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """The symbol of each character; ``breaks`` are the positions that end a text."""
    kind = character_kinds()[tape]
    kind[breaks] = SPACE  # nothing joins the end of a text
    out = np.array([A_LETTER, A_NUMBER, A_SIGN, MORE_SPACE], np.uint8)[kind]
    last = (kind == SPACE) & (np.append(kind[1:], SPACE) != SPACE)
    out[last] = np.where(tape[last] == 0x20, LAST_BLANK, LAST_SPACE)
    quotes = np.flatnonzero(tape == 0x27)
    ahead = np.append(tape, [0, 0])
    one, two = ahead[quotes + 1], ahead[quotes + 2]
    out[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_FORM
    double = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    out[quotes[double]] = LONG_FORM
    out[breaks] = BREAK
    return out


def word_starts(read: np.ndarray) -> np.ndarray:
    """Positions at which the machine starts a word, from a tape of symbols."""
    after, starts = machine()
    rows = -(-len(read) // CHUNK)
    tape = np.full(rows * CHUNK, BREAK, np.uint8)
    tape[:len(read)] = read
    columns = np.ascontiguousarray(tape.reshape(rows, CHUNK).T).astype(np.intp) * 8
    maps = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for column in columns:
        maps = after[column[:, None] + maps]
    step = 1
    while step < rows:  # prefix scan: maps[i] becomes the map of chunks 0 to i
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step], axis=1)
        step *= 2
    state = np.append(np.uint8(FRESH), maps[:-1, FRESH])
    found = np.empty((CHUNK, rows), bool)
    for i, column in enumerate(columns):
        found[i] = starts[column + state]
        state = after[column + state]
    return np.flatnonzero(found.T.ravel()[:len(read)])


def split_texts(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """All words of ``texts`` in order, and how many each text has. The words of a text make up the text."""
    joined = "\0".join(texts) + "\0"
    tape = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    breaks = np.cumsum([len(text) + 1 for text in texts]) - 1
    at = word_starts(symbols(tape, breaks))
    cuts = at.tolist()
    is_break = np.isin(at, breaks, assume_unique=True)
    words = [joined[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
    kept = np.flatnonzero(~is_break[:-1])
    words = [words[i] for i in kept.tolist()]
    return words, np.diff(np.searchsorted(at[kept], np.append(0, breaks + 1)))


def split_around(texts: list[str], special: dict[str, int]) -> tuple[list[str], np.ndarray]:
    """As ``split_texts``, with each special token that a text holds as a word of its own."""
    if not any(token in text for token in special for text in texts):
        return split_texts(texts)
    cut = re.compile("(" + "|".join(map(re.escape, special)) + ")")
    pieces = [cut.split(text) for text in texts]
    parts = [part for pieces_of in pieces for part in pieces_of]
    plain, per_part = split_texts(["" if part in special else part for part in parts])
    words, at = [], 0
    for part, n in zip(parts, per_part.tolist(), strict=True):
        words += [part] if part in special else plain[at:at + n]
        at += n
    owner = np.repeat(np.arange(len(texts)), [len(pieces_of) for pieces_of in pieces])
    own = np.where([part in special for part in parts], 1, per_part)
    return words, np.bincount(owner, own, len(texts)).astype(np.int64)
