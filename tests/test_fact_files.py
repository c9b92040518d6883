"""Partitioning and sort order of the fact table's Parquet files."""

from pathlib import Path

import pyarrow.parquet as pq

from lendmart.mart import store
from lendmart.sources.tables import read_sources
from tests.plans import written_plans
from tests.small_library import LOANS, RUN_TIME, write_small_library


def test_fact_table_is_written_in_date_order_without_shuffle(spark, tmp_path, target):
    mart = store.Mart(spark, target)
    with written_plans() as plans:
        mart.build_star(
            read_sources(spark, write_small_library(tmp_path, loans=LOANS[::-1])),
            RUN_TIME,
        )
    assert store.LOAN_MONTH in plans[-1] and "Exchange" not in plans[-1]
    files = sorted(Path(mart.path(store.FACT)).glob("loan_month=*/*.parquet"))
    date_keys = [
        pq.ParquetFile(file).read()["loan_date_key"].to_pylist() for file in files
    ]
    assert date_keys == [[20240203, 20240205, 20240229], [20240310, 20240313]]
