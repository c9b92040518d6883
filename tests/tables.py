"""Helpers for writing input tables from test rows."""

from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lendmart.schemas import INPUT_SCHEMAS


def add_files(input_dir: Path | str, **tables: Iterable[Sequence[object]]) -> str:
    """Append one Parquet file to each named table in ``input_dir`` and return the directory path."""
    for name, rows in tables.items():
        schema = to_arrow_schema(INPUT_SCHEMAS[name])
        table_dir = Path(input_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        pq.write_table(pa.Table.from_pylist(records, schema), part_file)
    return str(input_dir)


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
