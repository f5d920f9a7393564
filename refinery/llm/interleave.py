"""Equal windows in many strings, found by merging Burrows-Wheeler transforms of shards.

Strings are cut into shards, and each shard's rotations are sorted once. Their transforms are then
merged by refining one interleaving: it says from which shard each place of the merged order comes,
and every pass sorts it stably by the symbols that the transforms hold, which makes it right for
that many more characters. Places that no pass has told apart by then begin equally, so common
prefixes and repeated intervals follow from the passes and no suffix of the whole is sorted again.
"""

from __future__ import annotations

import numpy as np

SHARD_BYTES = 1 << 18
MAX_SYMBOLS = 1 << 16


class Rotations:
    """The strings with an end mark each; position i goes on cyclically within its string."""

    def __init__(self, data: np.ndarray, lengths: np.ndarray, depth: int):
        ends = np.cumsum(lengths + 1)
        self.starts, self.lengths = ends - lengths - 1, lengths
        used = np.zeros(256, dtype=bool)
        used[data] = True
        ranks = np.cumsum(used).astype(np.int64)  # 0 is the end mark
        symbols = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.int64)
        inside = np.ones(len(symbols), dtype=bool)
        inside[ends - 1] = False
        symbols[inside] = ranks[data]
        self.next = np.arange(1, len(symbols) + 1)
        self.next[ends - 1] = self.starts
        self.width = 1
        # several characters make one symbol while there are few enough different ones
        while depth % (2 * self.width) == 0 and self.width < 4:
            pairs = symbols * (int(symbols.max(initial=0)) + 1) + symbols[self.next]
            seen = np.zeros(int(pairs.max(initial=0)) + 1, dtype=bool)
            seen[pairs] = True
            if np.count_nonzero(seen) > MAX_SYMBOLS:
                break
            symbols = (np.cumsum(seen) - 1)[pairs]
            self.next = self.next[self.next]
            self.width *= 2
        self.symbols = symbols.astype(np.uint16)
        self.before = np.empty_like(self.next)
        self.before[self.next] = np.arange(len(self.next))


def sorted_rotations(text: Rotations, first: int, last: int) -> np.ndarray:
    """Positions of strings ``first`` to ``last - 1`` in the order of their rotations."""
    begin = int(text.starts[first])
    end = int(text.starts[last - 1] + text.lengths[last - 1] + 1)
    rank, onward = text.symbols[begin:end].astype(np.int64), text.next[begin:end] - begin
    known, longest = text.width, int(text.lengths[first:last].max()) + 1
    while True:
        keys = rank * (int(rank.max()) + 1) + rank[onward]
        order = np.argsort(keys)
        keys = keys[order]
        new = np.cumsum(np.append(False, keys[1:] != keys[:-1]))
        known *= 2
        if known >= longest or new[-1] == len(new) - 1:
            return order + begin
        rank[order] = new
        onward = onward[onward]


def merge(transforms: list[np.ndarray], passes: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave sorted shards by their transforms, right for ``passes`` symbols.

    Returns for each place of the merged order its place in the shards laid end to end, and the
    number of leading symbols it has in common with the place before (``passes`` if that many).
    """
    symbols = np.concatenate(transforms)
    count = len(symbols)
    kind = np.uint8 if len(transforms) <= 256 else np.uint16 if len(transforms) <= MAX_SYMBOLS else np.int64
    shard = np.repeat(np.arange(len(transforms), dtype=kind), [len(t) for t in transforms])
    place = np.arange(count)
    block = np.zeros(count, dtype=np.int32)
    common = np.full(count, passes, dtype=np.int16)
    common[:1] = 0
    for done in range(passes):
        symbol = symbols[place]
        order = np.argsort(symbol, kind="stable")
        shard, symbol, block = shard[order], symbol[order], block[order]
        differs = np.zeros(count, dtype=bool)
        differs[1:] = (symbol[1:] != symbol[:-1]) | (block[1:] != block[:-1])
        common[differs & (common == passes)] = done
        block = np.cumsum(differs, dtype=np.int32)
        first = 0
        for i, transform in enumerate(transforms):
            place[np.flatnonzero(shard == i)] = np.arange(first, first + len(transform))
            first += len(transform)
    return place, common


def equal_windows(data: np.ndarray, lengths: np.ndarray, width: int, shard_bytes: int = SHARD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of ``width`` bytes that occur twice or more in the strings laid end to end in ``data``.

    Returns a class for each such window, equal for equal bytes, its string and its offset there.
    """
    nothing = np.empty(0, np.int64)
    if not len(lengths):
        return nothing, nothing, nothing
    text = Rotations(data, lengths, width)
    shards, first = [], 0
    while first < len(lengths):
        last = max(first + 1, int(np.searchsorted(text.starts, text.starts[first] + shard_bytes)))
        shards.append(sorted_rotations(text, first, last))
        first = last
    place, common = merge([text.symbols[text.before[s]] for s in shards], width // text.width)
    position = np.concatenate(shards)[place]
    group = np.cumsum(common < width // text.width)
    string = np.searchsorted(text.starts, position, side="right") - 1
    offset = position - text.starts[string]
    whole = np.flatnonzero(offset + width <= text.lengths[string])
    group, string, offset = group[whole], string[whole], offset[whole]
    again = np.zeros(len(group), dtype=bool)
    again[1:] = group[1:] == group[:-1]
    again[:-1] |= again[1:]
    return group[again], string[again], offset[again]
