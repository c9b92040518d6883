"""Helpers for inspecting Spark query plans."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def get_explain_output(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total row count across its shuffle stages."""
    df.collect()
    counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", get_explain_output(df, "formatted")
    )
    return round(sum(map(float, counts)))


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the query plan of every Parquet write inside the ``with`` block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_explain_output(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans
