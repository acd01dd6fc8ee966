"""A minimal acyclic transducer from words to token ids.

Words that end alike share states, so the automaton of a lexicon is far
smaller than its words.  Every arc knows how many words sort before the ones
it leads to; their sum along a word's path is the word's number, under which
its ids are stored.  All is one flat file that processes of a machine map into
memory together.
"""

from __future__ import annotations

import numpy as np

_HEAD = 4


def build(entries: dict[bytes, bytes]) -> np.ndarray:
    """The automaton of non-empty words and their ids (little-endian 32-bit
    integers), as one array of 32-bit integers."""
    words = sorted(entries)
    states: dict[tuple, int] = {}
    arcs: list[tuple] = []  # of every state: (label, target, words below the target)
    sizes: list[int] = []
    finals: list[bool] = []

    def close(final: bool, out: list[tuple[int, int]]) -> int:
        """The number of the one state with these arcs."""
        known = states.setdefault((final, *out), len(arcs))
        if known == len(arcs):
            arcs.append(tuple(out))
            finals.append(final)
            sizes.append(final + sum(sizes[target] for _, target in out))
        return known

    path: list[list] = [[False, []]]  # the states of the last word, still open
    last = b""
    for word in [*words, b""]:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        while len(path) > shared + 1:
            final, out = path.pop()
            path[-1][1].append((last[len(path) - 1], close(final, out)))
        path.extend([False, []] for _ in word[shared:])
        if word:
            path[-1][0] = True
        last = word
    root = close(*path[0])

    keys, targets, before = [], [], []
    for state, out in enumerate(arcs):
        passed = int(finals[state])
        for label, target in out:
            keys.append(state << 8 | label)
            targets.append(target)
            before.append(passed)
            passed += sizes[target]
    ids = [entries[w] for w in words]
    ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
    flat = np.frombuffer(b"".join(ids), "<u4")
    return np.concatenate([[len(arcs), len(keys), len(words), root], finals, keys, targets, before, ends, flat]).astype("<u4")


class Lexicon:
    """Looks up many words at once in a built (and mapped) automaton."""

    def __init__(self, data: np.ndarray):
        states, arcs, words, self.root = (int(x) for x in data[:_HEAD])
        cuts = np.cumsum([_HEAD, states, arcs, arcs, arcs, words + 1])
        self.final, self.keys, self.targets, self.before, self.ends = (data[a:b] for a, b in zip(cuts, cuts[1:]))
        self.ids = data[cuts[-1] :]

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """The ids of each word as little-endian 32-bit integers; None where
        the lexicon lacks it."""
        out: list[bytes | None] = [None] * len(words)
        if not words or not len(self.keys):
            return out
        length = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        at = np.cumsum(length) - length
        live, state, number = np.arange(len(words)), np.full(len(words), self.root, np.int64), np.zeros(len(words), np.int64)
        step = 0
        while len(live):
            done = length[live] == step
            accepted = done & (self.final[state] > 0)
            for word, n in zip(live[accepted].tolist(), number[accepted].tolist()):
                out[word] = self.ids[self.ends[n] : self.ends[n + 1]].tobytes()
            live, state, number = live[~done], state[~done], number[~done]
            key = (state << 8 | text[at[live] + step]).astype(np.uint32)
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            there = self.keys[arc] == key
            live, arc = live[there], arc[there]
            state, number = self.targets[arc].astype(np.int64), number[there] + self.before[arc]
            step += 1
        return out
