"""Variable-length rows backed by a flat NumPy array, for vectorised processing of text batches."""

import numpy as np
import pyarrow as pa


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each ``(start, length)`` pair."""
    lengths = np.asarray(lengths, np.int64)
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the ascending ``sorted_values``, or -1 if missing."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into Arrow lists, reinterpreting uint64 hashes as signed longs for Spark."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self.values = values
        self.lengths = np.asarray(lengths, np.int64)
        self.offsets = np.append(0, np.cumsum(self.lengths))

    @classmethod
    def from_arrow(cls, lists: pa.ListArray | pa.ChunkedArray) -> "Ragged":
        if isinstance(lists, pa.ChunkedArray):
            lists = lists.combine_chunks()
        return cls(lists.flatten().to_numpy(), lists.value_lengths().to_numpy())

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build one row of UTF-8 bytes per text. ``texts`` must not contain nulls."""
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)
        )

    @classmethod
    def stack(cls, arrays: list["Ragged"]) -> "Ragged":
        return cls(
            np.concatenate([array.values for array in arrays]),
            np.concatenate([array.lengths for array in arrays]),
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def owners(self) -> np.ndarray:
        """Return the row index of every value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def owners_of(self, indices: np.ndarray) -> np.ndarray:
        """Map indices into the flat ``values`` array to row indices."""
        return np.searchsorted(self.offsets, indices, "right") - 1

    def sums(self, counts: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``counts``, an integer array aligned with ``values``."""
        return np.diff(np.append(0, np.cumsum(counts))[self.offsets])

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(
            self.values[indices], np.diff(np.searchsorted(indices, self.offsets))
        )

    def take(self, rows: np.ndarray) -> "Ragged":
        lengths = self.lengths[rows]
        return Ragged(self.values[concat_ranges(self.offsets[rows], lengths)], lengths)

    def to_arrow(self) -> pa.ListArray:
        return to_list_array(self.values, self.lengths)
