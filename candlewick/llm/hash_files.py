"""Tables of hashes as sorted arrays, one set of files for each range of hashes.

Spark deals hashes out by range and merges each range in a task of its own,
which writes it here.  Workers map the files into memory to look hashes up, so
no worker holds a whole table.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from candlewick.llm.rows import open_folder


class HashFiles(NamedTuple):
    """Where a table is.  ``files`` is a power of two.

    The leading bits of a hash tell its file.  With ``short``, the file keeps
    only the next 32 bits: as files grow in number with the table, one unknown
    hash in about a thousand is then taken for a stored one, at any size.
    """

    folder: str
    name: str
    files: int
    short: bool = False

    @property
    def kind(self) -> type:
        return np.uint32 if self.short else np.uint64

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """What a file keeps of each hash."""
        if not self.short:
            return hashes
        return ((hashes << np.uint64(self.files.bit_length() - 1)) >> np.uint64(32)).astype(np.uint32)

    def edges(self, hashes: np.ndarray) -> np.ndarray:
        """Where each file's part of sorted ``hashes`` starts, and the end."""
        starts = np.arange(self.files, dtype=np.uint64) * np.uint64((1 << 64) // self.files % (1 << 64))
        return np.append(np.searchsorted(hashes, starts), len(hashes))

    def pack(self, hashes: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
        """A record for each file with the bytes of its part of sorted ``hashes`` and of their values."""
        edges, keys = self.edges(hashes), self.keys(hashes)
        used = np.flatnonzero(np.diff(edges))
        cut = lambda x: pa.array([x[edges[i]:edges[i + 1]].tobytes() for i in used], pa.binary())
        return pa.record_batch({"file": pa.array(used, pa.int64()), "keys": cut(keys), **{k: cut(v) for k, v in values.items()}})

    def write(self, file: int, keys: np.ndarray, **columns: np.ndarray) -> None:
        """Write one file's sorted keys and values, unsigned numbers in the fewest bytes.  A task run again writes the same bytes."""
        store, base = open_folder(self.folder)
        store.create_dir(base, recursive=True)
        for column, values in {"keys": keys, **columns}.items():
            if column != "keys" and values.dtype.kind == "u":
                values = values.astype(np.min_scalar_type(values.max(initial=0)))
            with store.open_output_stream(f"{base}/{self.name}-{file:06d}.{column}.npy") as out:
                np.save(out, values)

    def look_up(self, hashes: np.ndarray, **columns: type) -> dict[str, np.ndarray]:
        """Which hashes are stored (``found``), and their columns as the given types; zero where a hash is not."""
        order = np.argsort(hashes)
        edges, keys = self.edges(hashes[order]), self.keys(hashes[order])
        out = {c: np.zeros(len(hashes), kind) for c, kind in columns.items()} | {"found": np.zeros(len(hashes), bool)}
        for file in np.flatnonzero(np.diff(edges)).tolist():
            part = slice(edges[file], edges[file + 1])
            stored = _array(self, file, "keys")
            if stored is None or not len(stored):
                continue
            at = np.minimum(np.searchsorted(stored, keys[part]), len(stored) - 1)
            same = stored[at] == keys[part]
            out["found"][order[part]] = same
            for column in columns:
                out[column][order[part][same]] = _array(self, file, column)[at[same]]
        return out


@lru_cache(maxsize=512)
def _array(table: HashFiles, file: int, column: str) -> np.ndarray | None:
    """A stored array: mapped into memory where the shared folder is mounted, else read; None where no hash fell into the file."""
    store, base = open_folder(table.folder)
    path = f"{base}/{table.name}-{file:06d}.{column}.npy"
    if store.get_file_info(path).size is None:
        return None
    if store.type_name == "local":
        return np.load(path, mmap_mode="r")
    with store.open_input_file(path) as stored:
        return np.load(pa.PythonFile(stored) if not hasattr(stored, "readinto") else stored)


def unpack(table: pa.Table, column: str, kind: type) -> np.ndarray:
    """The values of packed records, one after the other."""
    return np.frombuffer(b"".join(x.as_py() for x in table[column]), kind)


def files_for(volume: int, file_bytes: int) -> int:
    """How many files hold what comes from ``volume`` bytes of text: a power of two."""
    return 1 << max(0, -(-volume // file_bytes) - 1).bit_length()


def sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys, sorted, and the sum of each value array for them."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)
