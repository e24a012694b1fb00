"""Front coding and longest common prefix (LCP) aware merging for sorted runs of byte strings."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

# Sentinel LCP for an exhausted run, which loses every comparison in the loser tree.
_ENDED = -1


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the LCP length, skipping the first ``known`` bytes, which are assumed to match."""
    if one[known : known + 1] != other[known : known + 1]:
        return known
    stop = min(len(one), len(other))
    if one[known : known + 8] != other[known : known + 8]:
        stop = min(stop, known + 8)
    diff_bits = int.from_bytes(one[known:stop]) ^ int.from_bytes(other[known:stop])
    return stop - (diff_bits.bit_length() + 7) // 8


def common_prefix_lengths(strings: Sequence[bytes]) -> list[int]:
    """Return the LCP length of each string with its predecessor."""
    return [
        common_prefix(previous, string)
        for previous, string in pairwise([b"", *strings])
    ]


def front_encode(strings: Sequence[bytes]) -> tuple[list[int], bytes]:
    """Encode sorted strings as LCP lengths and concatenated suffixes."""
    lcps = common_prefix_lengths(strings)
    return lcps, b"".join([string[lcp:] for string, lcp in zip(strings, lcps)])


def front_decode(
    lcps: Iterable[int], lengths: Iterable[int], tails: bytes
) -> Iterator[bytes]:
    """Reconstruct the original strings from their lengths and the output of ``front_encode``."""
    string, start = b"", 0
    for lcp, length in zip(lcps, lengths):
        stop = start + length - lcp
        string = string[:lcp] + tails[start:stop]
        start = stop
        yield string


def merge_runs(runs: Sequence[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs of (LCP with the previous string, string, payload) into a single run.

    Each node of a loser tree stores the loser of its comparison and that loser's LCP with the
    winner (Ng and Kakehi, 2008; Bingmann, Eberle and Sanders, 2017). When a winner is emitted, its
    LCP with its successor and with every loser on its path to the root is already known. Of two
    such strings, the one with the longer LCP sorts first, so the remaining bytes are compared only
    when the LCPs are equal.
    """
    num_runs = len(runs)
    strings = [b""] * num_runs
    payloads = [None] * num_runs
    losers = [None] * num_runs
    loser_lcps = [0] * num_runs

    def advance(run: int) -> tuple[int | None, int]:
        lcp, strings[run], payloads[run] = next(runs[run], (_ENDED, b"", None))
        node = (num_runs + run) // 2
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                losers[node], loser_lcps[node] = run, lcp
                return None, _ENDED
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp != _ENDED:
                string = strings[run]
                other_string = strings[other_run]
                loser_lcps[node] = end = common_prefix(string, other_string, lcp)
                if other_string[end : end + 1] < string[end : end + 1]:
                    losers[node], run = run, other_run
            node //= 2
        return run, lcp

    winner, lcp = None, _ENDED
    for run in range(num_runs):
        winner, lcp = advance(run)
    while lcp != _ENDED:
        yield lcp, strings[winner], payloads[winner]
        winner, lcp = advance(winner)
