"""Grammar compression of token-id sequences (Re-Pair, many pairs a pass).

Each pass counts all neighbouring pairs of symbols and gives those that repeat a
new symbol (a nonterminal).  Where two of them overlap, the more frequent one
wins.  Passes go on until no pair occurs twice.  The rules and the length that each
symbol expands to are kept, so any part of the body can be decoded alone.
"""

from __future__ import annotations

import numpy as np

_SLICE = 1 << 20


def gather(index: np.ndarray, starts: np.ndarray, lengths: np.ndarray, flat: np.ndarray) -> np.ndarray:
    """Concatenate ``flat[starts[i]:starts[i] + lengths[i]]`` for i in index."""
    parts = []
    for at in range(0, len(index), _SLICE):
        part = index[at:at + _SLICE]
        size = lengths[part]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        parts.append(flat[np.repeat(starts[part] - (ends - size), size) + np.arange(total)])
    return np.concatenate(parts) if parts else flat[:0]


def _ordered(codes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of ``width`` bits in ascending order, and where each stood."""
    bits = len(codes).bit_length()
    if width + bits > 63:
        order = np.argsort(codes)
        return codes[order], order
    # Codes and places sort several times faster as one number.
    both = codes << bits | np.arange(len(codes))
    both.sort()
    return both >> bits, both & ((1 << bits) - 1)


def _ranks(codes: np.ndarray, width: int) -> np.ndarray:
    """For each code, 0 if it occurs once, else its place among those that repeat: the
    more frequent, the higher."""
    ordered, order = _ordered(codes, width)
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    counts = np.diff(starts, append=len(codes))
    repeated = np.flatnonzero(counts > 1)
    rank = np.zeros(len(counts), np.int32)
    # Short numbers are sorted digit by digit.
    common = np.minimum(counts[repeated], 65535).astype(np.uint16)
    rank[repeated[np.argsort(common, kind="stable")]] = np.arange(1, len(repeated) + 1)
    out = np.empty(len(codes), np.int32)
    out[order] = np.repeat(rank, counts)
    return out


def _overlapping(places: np.ndarray) -> np.ndarray:
    """Marks every other place of each run of neighbours, from its second on."""
    order = np.arange(len(places))
    first = np.maximum.accumulate(np.where(np.diff(places, prepend=-2) == 1, 0, order))
    return (order - first) % 2 == 1


def compress(ids: np.ndarray, first_symbol: int, barrier: int) -> tuple[np.ndarray, np.ndarray]:
    """Body and rules (one pair of symbols per row) of a sequence.

    Symbols from ``first_symbol`` on are nonterminals; rule k defines symbol
    ``first_symbol + k``.  The id ``barrier`` never takes part in a pair, so
    what it ends can be cut out of the body."""
    body, rules, symbols = ids.astype(np.int32), [np.zeros((0, 2), np.int32)], first_symbol
    # Places whose pair may repeat.  A pair met once never comes back: new ones hold new symbols.
    at = np.arange(len(body) - 1)
    while len(at):
        left, right = body[at], body[at + 1]
        free = (left != barrier) & (right != barrier)
        at, left, right = at[free], left[free], right[free]
        # In a run of one symbol, every other pair counts; the rest overlap with them.
        same = np.flatnonzero(left == right)
        same = same[_overlapping(at[same])]
        skipped = at[same]
        if len(same):
            at, left, right = np.delete(at, same), np.delete(left, same), np.delete(right, same)
        if not len(at):
            break
        width = symbols.bit_length()
        rank = _ranks(left.astype(np.int64) << width | right, 2 * width)
        # The highest rank wins everywhere, so each pass replaces at least one pair.
        wins, apart = rank > 0, np.diff(at) > 1
        wins[1:] &= apart | (rank[1:] > rank[:-1])
        wins[:-1] &= apart | (rank[:-1] > rank[1:])
        won = np.flatnonzero(wins)
        uses = np.bincount(rank[won])
        won = won[uses[rank[won]] > 1]
        if not len(won):
            break
        used = np.flatnonzero(uses > 1)
        uses[used] = np.arange(len(used))
        number = uses[rank[won]]
        example = np.empty(len(used), np.int64)
        example[number] = won
        rules.append(np.stack([left[example], right[example]], axis=1))
        chosen = at[won]
        alive = np.zeros(len(body), bool)
        alive[at[rank > 0]] = alive[skipped] = alive[np.maximum(chosen - 1, 0)] = True
        body[chosen] = symbols + number
        keep = np.ones(len(body), bool)
        keep[chosen + 1] = False
        # What followed a replaced pair now follows its symbol.
        body, alive = body[keep], alive[keep]
        at = np.flatnonzero(alive[:-1])
        symbols += len(used)
    return body.astype(np.uint32), np.concatenate(rules).astype(np.uint32)


def expansion_lengths(rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """How many ids each nonterminal stands for.  Rules hold only symbols defined before them."""
    sizes = np.ones(first_symbol + len(rules), np.int64)
    newest = np.maximum.accumulate(rules.max(axis=1)) if len(rules) else np.zeros(0, np.int64)
    done = 0
    while done < len(rules):  # all rules up to the first that needs one of these
        upto = int(np.searchsorted(newest, first_symbol + done))
        sizes[first_symbol + done:first_symbol + upto] = sizes[rules[done:upto]].sum(axis=1)
        done = upto
    return sizes[first_symbol:].astype(np.uint32)


class Decoder:
    """Expands any slice of a body under its rules.

    Only what the slice holds is unfolded, each symbol straight to its place, so
    memory follows the ids that come out, however deep the rules are nested."""

    def __init__(self, rules: np.ndarray, lengths: np.ndarray, first_symbol: int):
        self.first_symbol = first_symbol
        self.left, self.right = (np.ascontiguousarray(side) for side in rules.T)
        self.sizes = np.concatenate([np.ones(first_symbol, np.uint32), lengths.astype(np.uint32)])

    def expand(self, body: np.ndarray) -> np.ndarray:
        ends = np.cumsum(self.sizes[body], dtype=np.int64)
        out = np.empty(ends[-1] if len(ends) else 0, np.uint32)
        symbols, places = body, ends - self.sizes[body]
        while len(symbols):  # once per level of nested rules
            nested = symbols >= self.first_symbol
            plain = ~nested
            out[places[plain]] = symbols[plain]
            rule, places = symbols[nested] - self.first_symbol, places[nested]
            left = self.left[rule]
            symbols = np.concatenate([left, self.right[rule]])
            places = np.concatenate([places, places + self.sizes[left]])
        return out
