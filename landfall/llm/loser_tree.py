"""Front coding and k-way merging with an LCP-aware loser tree (Bingmann, Eberle and Sanders, 2017).

Both use a sorted run's longest common prefix (LCP) array: the prefix length each string shares with its predecessor.
"""

from __future__ import annotations

from collections.abc import Sequence

from landfall.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_EXHAUSTED = -1


def front_decode(
    suffixes: bytes, lcps: Sequence[int], lengths: Sequence[int]
) -> list[bytes]:
    """Decode a front-coded run, which stores only the bytes after each string's common prefix."""
    strings, previous, offset = [], b"", 0
    for lcp, length in zip(lcps, lengths, strict=True):
        end = offset + length - lcp
        previous = previous[:lcp] + suffixes[offset:end]
        offset = end
        strings.append(previous)
    return strings


def merge_runs(
    strings: Sequence[bytes], lcps: Sequence[int], offsets: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Merge sorted, non-empty runs delimited by ``offsets``. Return the sorted string indices and their LCP array.

    Each node stores the loser of its last comparison and that string's LCP with the winner. Along the path of the last
    emitted string, all stored LCPs are relative to that string, as is the LCP of the next string in its run. The
    longer LCP therefore wins without comparing bytes, and ties are compared starting after the common prefix.
    """
    n_runs = len(offsets) - 1
    cursors, ends = list(offsets[:-1]), offsets[1:]
    losers, loser_lcps = [None] * n_runs, [0] * n_runs
    pending_runs = list(range(n_runs))
    sorted_indices, merged_lcps = [], []
    run = None
    while len(sorted_indices) < len(strings):
        if pending_runs:
            run, lcp = pending_runs.pop(), 0
        else:
            cursors[run] += 1
            lcp = lcps[cursors[run]] if cursors[run] < ends[run] else _EXHAUSTED
        node = (run + n_runs) >> 1
        while node:
            node_run = losers[node]
            node_lcp = loser_lcps[node]
            if node_run is None:
                losers[node] = run
                break
            if node_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = run, lcp, node_run, node_lcp
            elif node_lcp == lcp != _EXHAUSTED:
                key = strings[cursors[run]]
                node_key = strings[cursors[node_run]]
                max_lcp = min(len(key), len(node_key))
                while node_lcp < max_lcp and key[node_lcp] == node_key[node_lcp]:
                    node_lcp += 1
                loser_lcps[node] = node_lcp
                if (
                    node_key[node_lcp] < key[node_lcp]
                    if node_lcp < max_lcp
                    else len(node_key) < len(key)
                ):
                    losers[node], run = run, node_run
            node >>= 1
        else:
            sorted_indices.append(cursors[run])
            merged_lcps.append(lcp)
    return sorted_indices, merged_lcps
