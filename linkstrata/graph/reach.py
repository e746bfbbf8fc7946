"""HyperLogLog sketches of reachable pages, merged hop by hop for a block of pages."""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from linkstrata.graph.link_blocks import Block, kept
from linkstrata.runtime.ragged import find_runs

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sketches are large, so keep blocks small and decompress one band of registers at a time.
BLOCK_LINKS = 500_000
BAND_WIDTH = 256
SKETCHES_PER_LOOKUP = 512
HOP_SCHEMA = "block int, sender int, band int, sketches binary, revision_year int, others array<double>"


def _is_small_isolated_block(block: Block, num_registers: int) -> bool:
    """Return whether the block has no cross-block links and no more pages than registers."""
    peer_blocks = np.concatenate([block.target_homes, block.readers])
    return len(block.pages) <= num_registers and bool(
        (peer_blocks == block.number).all()
    )


def _hash_to_registers(
    page_ids: np.ndarray, precision: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each page's register index and value, derived from the SplitMix64 hash of its id."""
    hashes = page_ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(
        0x9E3779B97F4A7C15
    )
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        hashes = (hashes ^ hashes >> np.uint64(shift)) * np.uint64(factor)
    bit_length = np.frexp((hashes >> np.uint64(precision)).astype(float))[1]
    return hashes.astype(np.int64) % (1 << precision), (
        65 - precision - bit_length
    ).astype(np.uint8)


def _sum_registers(sketches: np.ndarray, num_registers: int) -> np.ndarray:
    """Sum 2^-value over the registers of each sketch.

    An empty register adds ``num_registers`` instead. This exceeds the sum of all non-empty
    registers, so the number of empty ones can be recovered from the total.
    """
    lookup = np.append(num_registers, 0.5 ** np.arange(1, 256))
    pair_lookup = np.add.outer(lookup, lookup).ravel()
    register_pairs = sketches.view(np.uint16)
    chunks = np.array_split(
        register_pairs, math.ceil(len(register_pairs) / SKETCHES_PER_LOOKUP)
    )
    return np.concatenate([pair_lookup.take(chunk).sum(axis=1) for chunk in chunks])


def _sizes(register_sums: np.ndarray, num_registers: int, exact: bool) -> np.ndarray:
    """Estimate cardinalities from `_sum_registers` with the improved estimator of Ertl (2017)."""
    num_empty, nonempty_sum = np.divmod(register_sums, num_registers)
    if exact:
        return num_registers - num_empty
    empty_fraction = np.arange(num_registers) / num_registers
    sigma = empty_fraction + sum(
        empty_fraction ** (2.0**k) * 2.0 ** (k - 1) for k in range(1, 40)
    )
    return (
        num_registers**2
        / (2 * math.log(2))
        / (num_registers * sigma[num_empty.astype(int)] + nonempty_sum)
    )


def _split_link_layers(block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split links into ``(sources, targets)`` layers, where layer n holds each page's nth link."""
    source_order = np.argsort(block.sources, kind="stable")
    _, offsets = find_runs(block.sources[source_order])
    layer_ids = np.arange(len(source_order)) - np.repeat(offsets[:-1], np.diff(offsets))
    layers = np.split(
        source_order[np.argsort(layer_ids, kind="stable")],
        np.bincount(layer_ids).cumsum(),
    )
    return [(block.sources[indices], block.targets[indices]) for indices in layers[:-1]]


def _gather_target_sketches(
    block: Block, rows: pa.Table, band: int, width: int
) -> np.ndarray:
    senders, offsets = find_runs(block.target_homes)
    sketches = np.zeros((offsets[-1], width), np.uint8)
    for row_idx in np.flatnonzero(rows["band"].to_numpy() == band):
        sender_idx = np.searchsorted(senders, rows["sender"][row_idx].as_py())
        sender_sketches = sketches[offsets[sender_idx] : offsets[sender_idx + 1]]
        decompressed = pa.decompress(
            rows["sketches"][row_idx].as_buffer(), sender_sketches.size, "zstd"
        )
        sender_sketches[:] = np.frombuffer(decompressed, np.uint8).reshape(
            sender_sketches.shape
        )
    return sketches


def _build_sketch_messages(block: Block, sketches: np.ndarray, band: int) -> pa.Table:
    receivers, offsets = find_runs(block.readers)
    rows = []
    for receiver, start, end in zip(receivers, offsets, offsets[1:]):
        compressed = pa.compress(
            sketches[block.wanted[start:end]].ravel(), "zstd", asbytes=True
        )
        rows.append(
            {
                "block": receiver,
                "sender": block.number,
                "band": band,
                "sketches": compressed,
            }
        )
    return pa.Table.from_pylist(rows)


def take_hop(
    block: Block, rows: pa.Table, precision: int, last: bool
) -> list[pa.Table]:
    """Merge each page's singleton sketch with its targets' sketches from the previous hop.

    Appends to ``others`` the number of other reachable pages, summed over the block's pages.
    """
    num_registers = 1 << precision
    reach_totals = kept(rows, "others")
    width = min(BAND_WIDTH, num_registers)
    exact = _is_small_isolated_block(block, num_registers)
    register_indices, register_values = _hash_to_registers(block.pages, precision)
    if exact:
        register_indices = np.arange(len(block.pages))
    layers = _split_link_layers(block) if len(reach_totals) else []
    register_sums, messages = 0, []
    for band in range(num_registers // width):
        sketches = np.zeros((len(block.pages), width), np.uint8)
        in_band = np.flatnonzero(register_indices // width == band)
        sketches[in_band, register_indices[in_band] % width] = register_values[in_band]
        target_sketches = _gather_target_sketches(block, rows, band, width)
        for sources, targets in layers:
            sketches[sources] = np.maximum(sketches[sources], target_sketches[targets])
        register_sums += _sum_registers(sketches, num_registers)
        if not last:
            messages.append(_build_sketch_messages(block, sketches, band))
    total = (_sizes(register_sums, num_registers, exact) - 1).sum()
    return [block.keep(others=np.append(reach_totals, total)), *messages]
