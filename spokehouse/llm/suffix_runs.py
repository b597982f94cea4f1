"""Sorted, front-coded string runs and their k-way merge using longest common prefixes (LCP).

The merge uses the LCP loser tree from Bingmann, Eberle and Sanders, "Engineering Parallel String
Sorting" (2017), applied across machines as in Bingmann, Sanders and Schimek,
"Communication-Efficient String Sorting" (2020).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from spokehouse.llm.arrays import RaggedArray, make_list_array, make_struct_array

# Per string: its index in the unsorted run, its LCP with the previous string, and the remaining bytes.
RUN_TYPE = "array<struct<record: int, shared: int, tail: binary>>"

_EXHAUSTED = -1


def build_sorted_runs(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, run_bounds: np.ndarray
) -> pa.Array:
    """Sort and front-code the strings ``data[start:start + length]`` within each run.

    Run i contains the strings from index ``run_bounds[i]`` up to ``run_bounds[i + 1]``, exclusive.
    """
    width = int(lengths.max()) + 1
    rows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]
    valid_mask = np.arange(width) < lengths[:, None]
    run_ids = np.repeat(np.arange(len(run_bounds) - 1), np.diff(run_bounds))
    sort_keys = pa.table(
        {
            "run": run_ids,
            "string": RaggedArray.of_lengths(rows[valid_mask], lengths).to_binary(),
        }
    )
    order = pc.sort_indices(
        sort_keys, [("run", "ascending"), ("string", "ascending")]
    ).to_numpy()
    rows, valid_mask = rows[order], valid_mask[order]

    shared = np.zeros(len(rows), np.int64)
    shared[1:] = np.argmin(
        (rows[1:] == rows[:-1]) & valid_mask[1:] & valid_mask[:-1], axis=1
    )
    shared[run_bounds[:-1]] = 0
    tail_mask = valid_mask & (np.arange(width) >= shared[:, None])
    tails = RaggedArray.of_lengths(rows[tail_mask], lengths[order] - shared).to_binary()
    record_ids = order.astype(np.int64) - run_bounds[run_ids]
    return make_list_array(
        run_bounds, make_struct_array(record=record_ids, shared=shared, tail=tails)
    )


def merge_runs(runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``runs`` and return the global sort order and each string's LCP with its predecessor.

    Strings are indexed in the order they were passed to :func:`build_sorted_runs`, run after run.
    """
    record_ids, shared, tails = runs.flatten().flatten()
    ids_by_run = RaggedArray.of_lengths(
        record_ids.to_numpy(), runs.value_lengths().to_numpy()
    )
    merged = _tournament_merge(
        shared.to_numpy().tolist(), tails.to_pylist(), ids_by_run.offsets.tolist()
    )
    order, lcps = np.fromiter(merged, (np.int64, 2), len(record_ids)).T
    return (ids_by_run.values + ids_by_run.starts[ids_by_run.owners()])[order], lcps


def _tournament_merge(
    shared: list[int], tails: list[bytes], run_bounds: list[int]
) -> Iterator[tuple[int, int]]:
    """Merge the runs with a loser tree, yielding (position, LCP) pairs in sorted order.

    Each node stores the losing run and its LCP with the winner. After a string is emitted, only its
    leaf-to-root path is replayed. All LCPs on that path are relative to the emitted string, so the
    longer LCP wins without comparing bytes. Only equal LCPs need a comparison, which skips the
    common prefix.
    """
    n_runs = len(run_bounds) - 1
    positions = run_bounds[:-1]
    heads = [tails[position] for position in positions]
    winners = [0] * n_runs + list(range(n_runs))
    losers, lcps = [0] * n_runs, [0] * n_runs

    def play_match(node: int, run: int, other_run: int, known: int) -> int:
        lcps[node], in_order = _compare(heads[run], heads[other_run], known)
        winner, losers[node] = (run, other_run) if in_order else (other_run, run)
        return winner

    for node in range(n_runs - 1, 0, -1):
        winners[node] = play_match(node, winners[2 * node], winners[2 * node + 1], 0)

    run, lcp = winners[1], 0
    while lcp != _EXHAUSTED:
        yield positions[run], lcp
        positions[run] = position = positions[run] + 1
        if position < run_bounds[run + 1]:
            lcp = shared[position]
            heads[run] = heads[run][:lcp] + tails[position]
        else:
            lcp = _EXHAUSTED
        node = n_runs + run
        while node := node // 2:
            if lcps[node] > lcp:
                run, losers[node] = losers[node], run
                lcp, lcps[node] = lcps[node], lcp
            elif lcps[node] == lcp != _EXHAUSTED:
                run = play_match(node, run, losers[node], lcp)


def _compare(left: bytes, right: bytes, known: int) -> tuple[int, bool]:
    """Return the LCP and whether ``left <= right``, given a common prefix of ``known`` bytes."""
    end = min(len(left), len(right))
    if known < end and left[known] != right[known]:
        return known, left[known] < right[known]
    diff_bits = int.from_bytes(left[known:end]) ^ int.from_bytes(right[known:end])
    lcp = end - (diff_bits.bit_length() + 7) // 8
    return lcp, left[lcp : lcp + 1] <= right[lcp : lcp + 1]
