"""Sorted runs of byte strings, front-coded, and their merge by a tree of losers.

A front-coded run holds, for each string, how much of the one before it begins it
and the bytes that follow.  The merge knows of every waiting string how long a
prefix it shares with the last one put out; of two strings the one that shares more
comes first, and only equal shares need a comparison, from the share on.
"""

from __future__ import annotations

from collections.abc import Iterator


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that are equal up to ``known``."""
    end = min(len(a), len(b))
    apart = int.from_bytes(a[known:end], "big") ^ int.from_bytes(b[known:end], "big")
    return end - (apart.bit_length() + 7) // 8


def front_code(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Shares with the string before, and what follows them, of a sorted run."""
    shares, before = [], b""
    for string in strings:
        shares.append(common_prefix(before, string))
        before = string
    return shares, [string[share:] for string, share in zip(strings, shares)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int, bytes]]:
    """Merge front-coded runs; yields run, position in it, share with the string before, string."""
    size = 1
    while size < len(runs):
        size *= 2
    heads: list[bytes | None] = [None] * size
    shares, places = [0] * size, [-1] * size

    def advance(run: int) -> None:
        places[run] += 1
        if run < len(runs) and places[run] < len(runs[run][0]):
            share, rest = runs[run][0][places[run]], runs[run][1][places[run]]
            heads[run], shares[run] = (heads[run] or b"")[:share] + rest, share
        else:
            heads[run], shares[run] = None, -1

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's share becomes that with the winner."""
        if shares[a] != shares[b]:
            return (a, b) if shares[a] > shares[b] else (b, a)
        if heads[a] is None:
            return a, b
        share = common_prefix(heads[a], heads[b], shares[a])
        first, last = (a, b) if heads[a][share:share + 1] <= heads[b][share:share + 1] else (b, a)
        shares[last] = share
        return first, last

    for run in range(size):
        advance(run)
    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1] if size > 1 else 0
    while heads[winner] is not None:
        yield winner, places[winner], shares[winner], heads[winner]
        advance(winner)
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
