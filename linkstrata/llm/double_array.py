"""A double-array trie over byte strings (Aoe, 1989), with vectorised search from many positions."""

from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np

_ALPHABET_SIZE = 256


class DoubleArrayTrie:
    """A trie rooted at 0, where node ``s`` has child ``t = base[s] + byte`` iff ``check[t] == s``.

    ``value[t]`` is the integer stored for the key that ends at ``t``, or -1 if there is none.
    """

    def __init__(self, values: Mapping[bytes, int]):
        base, check, value = {}, {}, {}
        occupied = bytearray(b"\x01")
        # The scan for a free base resumes where the previous scan for the same first byte ended.
        scan_starts = list(range(_ALPHABET_SIZE))
        stack = [(0, 0, sorted(values))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[node], keys = values[keys[0]], keys[1:]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if children:
                base[node] = self._claim(occupied, list(children), scan_starts)
            for byte, group in children.items():
                check[base[node] + byte] = node
                stack.append((base[node] + byte, depth + 1, group))
        size = len(occupied) + _ALPHABET_SIZE
        self.base = self._as_array(base, size, 0)
        self.check = self._as_array(check, size, -1)
        self.value = self._as_array(value, size, -1)

    @staticmethod
    def _claim(occupied: bytearray, labels: list[int], scan_starts: list[int]) -> int:
        """Find a base with free cells for all ``labels`` (sorted ascending) and reserve them."""
        occupied.extend(
            bytes(max(0, occupied.rfind(1) + 3 * _ALPHABET_SIZE - len(occupied)))
        )
        first_label = labels[0]
        cell = occupied.find(0, scan_starts[first_label])
        while any(occupied[cell - first_label + label] for label in labels):
            cell = occupied.find(0, cell + 1)
        scan_starts[first_label] = cell
        for label in labels:
            occupied[cell - first_label + label] = 1
        return cell - first_label

    @staticmethod
    def _as_array(cells: dict[int, int], size: int, fill_value: int) -> np.ndarray:
        array = np.full(size, fill_value, np.int32)
        array[list(cells)] = list(cells.values())
        return array

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Find all keys that start at any index ``i`` of ``data`` and end by ``limits[i]``.

        For each length from 1 up, yields the length and the matches' end offsets and values.
        """
        ends = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        length = 0
        while len(ends):
            children = self.base[nodes] + data[ends]
            active = np.flatnonzero(self.check[children] == nodes)
            ends = ends[active] + 1
            nodes = children[active]
            limits = limits[active]
            length = length + 1
            values = self.value[nodes]
            yield length, ends[values >= 0], values[values >= 0]
            active = np.flatnonzero(ends < limits)
            ends = ends[active]
            nodes = nodes[active]
            limits = limits[active]
