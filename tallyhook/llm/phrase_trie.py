"""A trie of hash tables that counts phrases in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

Words = tuple[str, ...]


class _Node(dict):
    """An inner node: next word -> inner node or table (a plain dict of the text that follows -> count)."""


class PhraseTrie:
    """Counts phrases (tuples of words without blanks, all of them longer than ``depth``).

    The first word of a phrase leads to a hash table of what follows.  A table that
    outgrows ``burst`` entries bursts into one table per next word, up to ``depth``
    levels of words.  :meth:`add` may leave more than ``room`` entries; the caller then
    takes whole subtrees out by :meth:`spill`, largest first.
    """

    def __init__(self, depth: int = 2, burst: int = 4096, room: int = 1_000_000):
        self.depth, self.burst, self.room = depth, burst, room
        self.root = _Node()
        self.sizes: dict[str, int] = {}

    @property
    def size(self) -> int:
        """Number of phrases held."""
        return sum(self.sizes.values())

    def add(self, phrase: Words, count: int) -> None:
        """Count ``phrase`` ``count`` more times."""
        node, level = self.root, 1
        table = node.get(phrase[0])
        while type(table) is _Node:
            node, table = table, table.get(phrase[level])
            level += 1
        rest = phrase[level] if len(phrase) == level + 1 else " ".join(phrase[level:])
        if table is None:
            table = node[phrase[level - 1]] = {}
        if rest in table:
            table[rest] += count
            return
        table[rest] = count
        self.sizes[phrase[0]] = self.sizes.get(phrase[0], 0) + 1
        if len(table) > self.burst and level < self.depth:
            burst = node[phrase[level - 1]] = _Node()
            for text, times in table.items():
                word, _, after = text.partition(" ")
                burst.setdefault(word, {})[after] = times

    def spill(self, left: int = 0) -> Iterator[tuple[str, str, int]]:
        """Take out whole subtrees, largest first, until ``left`` entries remain.

        Each comes as a sorted run of first word, the words after it, and count.
        """
        held = self.size
        for word in sorted(self.sizes, key=lambda w: (-self.sizes[w], w)):
            if held <= left:
                return
            held -= self.sizes.pop(word)
            for text, count in _sorted_run("", self.root.pop(word)):
                yield word, text, count


def _sorted_run(path: str, subtree: dict) -> Iterator[tuple[str, int]]:
    for text in sorted(subtree):
        if type(subtree) is _Node:
            yield from _sorted_run(f"{path}{text} ", subtree[text])
        else:
            yield path + text, subtree[text]
