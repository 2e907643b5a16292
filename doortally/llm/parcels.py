"""Batch many small records for a shuffle: one row per sender and destination, with a binary column per field."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from doortally.llm.arrays import to_binary_column, flatten_binary_column, run_offsets


class PackedRecordType:
    """A record type defined by field names and NumPy dtypes. Group its packed rows by the destination column ``to``."""

    def __init__(self, **fields: str) -> None:
        self._fields = fields
        self.schema = pa.schema(
            {"to": pa.int64(), "sender": pa.int64()}
            | dict.fromkeys(fields, pa.binary())
        )

    def pack(
        self, destinations: np.ndarray, sender: int, **values: np.ndarray
    ) -> pa.Table:
        sort_keys = np.sort(
            destinations.astype(np.int64) << 32 | np.arange(len(destinations))
        )
        destinations = sort_keys >> 32
        order = sort_keys & 0xFFFFFFFF
        offsets = run_offsets(destinations)
        columns = [
            to_binary_column(values[name][order].astype(dtype), offsets)
            for name, dtype in self._fields.items()
        ]
        return pa.table(
            [destinations[offsets[:-1]], np.full(len(offsets) - 1, sender), *columns],
            schema=self.schema,
        )

    def unpack(self, table: pa.Table) -> SimpleNamespace:
        """Return one array per field, plus each record's ``sender``. Rows of another record type yield no records."""
        records = {}
        for name, dtype in self._fields.items():
            records[name], offsets = flatten_binary_column(table[name], dtype)
        return SimpleNamespace(
            sender=table["sender"].to_numpy().repeat(np.diff(offsets)), **records
        )
