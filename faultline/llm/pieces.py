"""Where a byte-level tokenizer's pieces start, found without a regular expression.

The split pattern of the byte-level vocabularies cuts a text into contractions,
letters, numbers and other characters with a leading space, and white space.
An automaton over character classes says the same. Each character is a
function from the automaton's state before it to the state after it; such
functions compose associatively, and only a few dozen different ones arise, so
a whole buffer is scanned in blocks side by side with one table look-up a
character.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np

OTHER, LETTER, NUMBER, WHITE = range(4)

# Unicode White_Space, the meaning of \s in the split pattern.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# What follows the apostrophe in the contractions of the pattern.
SUFFIXES = ("s", "t", "m", "d", "re", "ve", "ll")

# States: a piece may start; after a space that the next piece takes; inside a run of
# letters, numbers, others; one or two letters of a contraction left; inside white space.
FRESH, JOINED, IN_LETTERS, IN_NUMBERS, IN_OTHERS, LAST_OF_SUFFIX, SUFFIX, IN_WHITE = range(8)

# Symbols: classes, contractions by suffix length, and white space by what follows it.
SHORT, LONG, WHITE_INSIDE, SPACE_LAST, WHITE_LAST = range(3, 8)
SYMBOLS = 8


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after ``symbol``, and whether a piece starts at it."""
    if symbol == WHITE_INSIDE:
        return IN_WHITE, state != IN_WHITE
    if symbol == SPACE_LAST:
        return JOINED, True
    if symbol == WHITE_LAST:
        return FRESH, True
    if state == SUFFIX:
        return LAST_OF_SUFFIX, False
    if state == LAST_OF_SUFFIX:
        return FRESH, False
    if symbol in (SHORT, LONG):
        if state in (JOINED, IN_OTHERS):
            return IN_OTHERS, False
        return (LAST_OF_SUFFIX if symbol == SHORT else SUFFIX), True
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS}[symbol]
    return run, state not in (JOINED, run)


@lru_cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For symbols and, from SYMBOLS on, the same at a text's start: the id of their function;
    then each function's states, the composition of two functions, and the starts by state."""
    functions = [tuple(_step(state, symbol)[0] for state in range(8)) for symbol in range(SYMBOLS)]
    functions += [(f[FRESH],) * 8 for f in functions]
    known: dict[tuple[int, ...], int] = {}
    for f in functions:
        known.setdefault(f, len(known))
    queue = list(known)
    while queue:  # all products of the symbols' functions
        f = queue.pop()
        for g in list(known):
            for product in (tuple(g[s] for s in f), tuple(f[s] for s in g)):
                if product not in known:
                    known[product] = len(known)
                    queue.append(product)
    all_functions = list(known)
    compose = np.array([[known[tuple(g[s] for s in f)] for g in all_functions] for f in all_functions], np.int16)
    starts = np.array([[_step(state, symbol)[1] for symbol in range(SYMBOLS)] for state in range(8)])
    return np.array([known[f] for f in functions], np.int16), np.array(all_functions, np.uint8), compose, starts


def class_table(found: Callable[[str, str], str]) -> np.ndarray:
    """The class of every code point up to U+3FFFF, beyond which there are only others.

    ``found(pattern, text)`` gives the characters of ``text`` that match, by the Unicode
    tables of the library whose tokens are wanted: they differ by Unicode version.
    """
    table = np.zeros(0x110000, np.uint8)
    for first in range(0, 0x40000, 0x4000):
        block = "".join(map(chr, (c for c in range(first, first + 0x4000) if not 0xD800 <= c < 0xE000)))
        for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER)):
            table[[ord(c) for c in found(pattern, block)]] = kind
    table[WHITE_SPACE] = WHITE
    return table


def _symbols(points: np.ndarray, first: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """A symbol for each code point; ``first`` marks the starts of texts, which end look-ahead."""
    n = len(points)
    symbols = classes[points]
    padded = np.concatenate([points, np.zeros(3, points.dtype)])
    ends = np.concatenate([first[1:], [True]])
    white = symbols == WHITE
    before_solid = white & ~ends & ~np.concatenate([white[1:], [False]])
    symbols[white] = WHITE_INSIDE
    symbols[before_solid] = WHITE_LAST
    symbols[before_solid & (points == 0x20)] = SPACE_LAST
    quotes = np.flatnonzero(points == ord("'"))
    if len(quotes):
        stops = np.concatenate([first, [True] * 3])
        inside = ~stops[quotes + 1]
        one, two = padded[quotes + 1], padded[quotes + 2]
        for suffix in SUFFIXES:
            if len(suffix) == 1:
                symbols[quotes[inside & (one == ord(suffix))]] = SHORT
            else:
                symbols[quotes[inside & ~stops[quotes + 2] & (one == ord(suffix[0])) & (two == ord(suffix[1]))]] = LONG
    assert len(symbols) == n
    return symbols


def _states_before(functions: np.ndarray, steps: int = 256) -> np.ndarray:
    """The automaton's state before each character, by an associative scan of their functions."""
    _, states, compose, _ = _tables()
    n, size = len(functions), len(states)
    blocks = -(-n // steps)
    padded = np.zeros(blocks * steps, np.int16)
    padded[:n] = functions
    by_step = np.ascontiguousarray(padded.reshape(blocks, steps).T)
    flat = compose.ravel()
    scanned = np.empty_like(by_step)
    scanned[0] = by_step[0]
    for k in range(1, steps):  # all blocks side by side
        np.take(flat, scanned[k - 1].astype(np.int32) * size + by_step[k], out=scanned[k])
    totals, shift = scanned[-1].copy(), 1
    while shift < blocks:  # then the blocks' products, by doubling
        totals[shift:] = flat[totals[:-shift].astype(np.int32) * size + totals[shift:]]
        shift *= 2
    entered = np.concatenate([[FRESH], states[totals[:-1], FRESH]]).astype(np.uint8)
    before = np.empty((steps, blocks), np.uint8)
    before[0] = entered
    before[1:] = states.ravel()[scanned[:-1].astype(np.int32) * 8 + entered]
    return before.T.ravel()[:n]


def piece_starts(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Byte positions in ``data`` at which pieces start, of texts that start at ``offsets[:-1]``."""
    if not len(data):
        return np.zeros(0, np.int64)
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    first = np.zeros(len(points), bool)
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[np.searchsorted(leads, begins)] = True
    symbols = _symbols(points, first, classes)
    functions, _, _, starts = _tables()
    before = _states_before(functions[symbols + SYMBOLS * first])
    return leads[starts[before, symbols] | first]
