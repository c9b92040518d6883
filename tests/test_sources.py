"""Test CSV and JDBC I/O, warehouse tables and the data generator. All values are synthetic."""

import uuid
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lendmart.errors import LendmartError, MissingTableError, TableExistsError
from lendmart.functions.text import is_valid_isbn
from lendmart.operators.frames import create_local_df
from lendmart.quality.audits import find_constraint_violations, find_inconsistent_loans
from lendmart.quality.gate import run_quality_gate
from lendmart.quality.jobs import clean_books
from lendmart.schemas import BOOKS, LOANS
from lendmart.sources import bucketed
from lendmart.sources.bucketed import BucketedTable
from lendmart.sources.csv import NULL_TOKENS, read_csv, write_csv
from lendmart.sources.jdbc import Database
from lendmart.sources.scratch import new_scratch_path, get_checkpoint_folder
from lendmart.sources.synthetic import SyntheticLibrary
from lendmart.sources.tables import read_table
from lendmart.sources.warehouse import Warehouse
from tests.compare import assert_results_equal, rows_of, sorted_rows


def test_csv_round_trip_preserves_values_except_empty_strings(spark, target):
    values = [
        *[
            " pad ",
            "a,b",
            '"',
            '""',
            '\\"',
            "end\\",
            "#",
            "NA",
            "null",
            "0812",
            "é📘",
            "\ufeffx",
        ],
        *["a\nb", "a\r\nb", "\r", "\n\n", "\x00", "\t", "x" * 100_000, "", None],
    ]
    records = [(value, index, value) for index, value in enumerate(values)]
    df = create_local_df(spark, records, "a string, n int, z string")
    for _ in range(2):
        write_csv(df, target)
    actual_df = read_csv(spark, target, df.schema).orderBy("n")
    assert rows_of(actual_df) == [
        (value or None, index, value or None) for index, value in enumerate(values)
    ]


def test_read_csv_parses_null_tokens_and_infers_schema(spark, tmp_path):
    file = tmp_path / "books.csv"
    file.write_text('book_id,title\n007,NA\n8,"A ""B"""\n')
    actual_df = read_csv(
        spark, str(file), None, null_words=NULL_TOKENS, multiline=False
    )
    assert rows_of(actual_df) == [(7, None), (8, 'A "B"')]


def test_read_csv_rejects_header_schema_mismatch(spark, target):
    write_csv(
        create_local_df(spark, [("a", "b")], "title string, book_id string"), target
    )
    expected_schema = create_local_df(spark, [], "book_id string, title string").schema
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, target, expected_schema).collect()


def test_csv_extract_is_deduplicated_in_file_order(spark, tmp_path):
    extract_dir = tmp_path / "landed_books.csv"
    extract_dir.mkdir()
    lines_by_file = {
        "1.csv": ['B1,"z\nz",a,,,,1', "B1,second,a,,,,1"],
        "2.csv": ["B1,a,a,,,,1"] * 9,
    }
    for name, lines in lines_by_file.items():
        (extract_dir / name).write_bytes(
            "\r\n".join([",".join(BOOKS.schema.names), *lines]).encode()
        )
    assert rows_of(clean_books(spark, f"csv:{tmp_path}").select("title")) == [("z\nz",)]


def test_csv_lines_are_numbered_in_order_across_file_splits(spark, tmp_path):
    deliveries_dir = tmp_path / "deliveries"
    deliveries_dir.mkdir()
    lines = ["book_id,title", "", *(f'B{number},"a, b"' for number in range(40, 0, -1))]
    for name in ("b.csv", "a.csv"):
        (deliveries_dir / name).write_bytes("\r\n".join(lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "150")
    file_lines = [(name, line) for name in ("a.csv", "b.csv") for line in lines]
    expected = [(number, *line) for number, line in enumerate(file_lines, 1)]
    assert (
        sorted_rows(read_table(session, f"csv:{tmp_path}", "book_csv_lines"))
        == expected
    )


@pytest.fixture(scope="module")
def database(spark):
    """Yield a process-local in-memory database whose loan ids are edge cases for partition bounds."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    ids = [
        "",
        " ",
        "it's",
        "it''s",
        "L1 ",
        "l1",
        "é",
        "\\",
        *(f"L{n}" for n in range(12)),
    ]
    rows = [
        (loan_id, "B1", " P1", "", "soon", None, "On Loan")
        for loan_id in [*ids, None, "L1", "L1"]
    ]
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    columns_ddl = ", ".join(f"{name} VARCHAR(20)" for name in LOANS.schema.names)
    connection.createStatement().execute(f"CREATE TABLE loans ({columns_ddl})")
    insert = connection.prepareStatement(
        "INSERT INTO loans VALUES (?, ?, ?, ?, ?, ?, ?)"
    )
    for row in rows:
        for index, value in enumerate(row, 1):
            insert.setString(index, value)
        insert.execute()
    yield SimpleNamespace(
        url=url, loans=create_local_df(spark, rows, LOANS.raw_schema())
    )
    connection.close()


def test_jdbc_partitions_are_balanced(spark, database):
    df = Database(spark, database.url).read("loans", "loan_id", slices=3)
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 3 and max(partition_sizes) <= 10


def test_jdbc_options_default_to_session_config_unless_overridden(spark, database):
    session = spark.newSession()
    session.conf.set("spark.lendmart.jdbc.numPartitions", "2")
    for properties, num_partitions in (({}, 2), ({"numPartitions": "3"}, 3)):
        df = Database(session, database.url, properties).read("loans", "loan_id")
        assert len(set(rows_of(df.select(F.spark_partition_id())))) == num_partitions


def test_database_works_as_source_and_sink(spark, database):
    assert_results_equal(read_table(spark, database.url, "loans"), database.loans)
    sink = Database(spark, database.url)
    for mode, count in (("replace", 23), ("append", 46), ("replace", 23)):
        sink.write("copied", database.loans, mode)
        assert sink.count("copied") == count
    with pytest.raises(Exception, match="copied"):
        sink.write("copied", database.loans, "fail")


def test_fail_mode_reports_existing_table_and_leaves_it_unchanged(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.write("numbers", spark.range(3), "fail")
    with pytest.raises(TableExistsError, match="numbers"):
        warehouse.write("numbers", spark.range(9), "fail")
    assert Warehouse(spark, target).read("numbers").count() == 3


def make_failing_df(spark):
    return spark.range(9).selectExpr(
        "id", "if(id < 8, 0L, raise_error('made-up fault')) AS square"
    )


def test_partially_written_table_is_treated_as_missing(spark, target):
    warehouse = Warehouse(spark, target)
    with pytest.raises(Exception, match="made-up fault"):
        warehouse.write("numbers", make_failing_df(spark))
    with pytest.raises(MissingTableError, match="numbers"):
        warehouse.read("numbers")


@pytest.fixture
def squares(spark, target):
    table = BucketedTable(Warehouse(spark, target), "squares", ["id"], buckets=4)
    table.create(spark.range(40).selectExpr("nullif(id, 0) AS id", "id * id AS square"))
    return table


def test_upsert_rewrites_only_affected_buckets(spark, squares):
    files_before = set(squares.read().inputFiles())
    squares.upsert(create_local_df(spark, [(None, -1)], "id long, square long"))
    assert len(files_before - set(squares.read().inputFiles())) == 1
    assert sorted_rows(squares.read()) == [
        (None, -1),
        *((n, n * n) for n in range(1, 40)),
    ]


def test_buckets_can_be_left_empty(spark, squares):
    keys_df = create_local_df(
        spark, [(None,), *((n,) for n in range(2, 40))], "id long"
    )
    empty_df = create_local_df(spark, [], "id long, square long")
    squares.replace(keys_df, empty_df)
    assert rows_of(squares.read()) == [(1, 1)]
    squares.replace(spark.range(2), empty_df)
    assert rows_of(squares.read()) == []


def test_failed_update_leaves_table_unchanged(spark, squares):
    snapshot = squares.read().toArrow()
    with pytest.raises(Exception, match="made-up fault"):
        squares.replace(spark.range(9), make_failing_df(spark))
    assert_results_equal(squares.read(), snapshot)


def test_interrupted_overwrite_is_completed_on_reopen(spark, squares, target):
    original_overwrite = bucketed._overwrite

    def overwrite_partially_then_fail(df, path, mode):
        if mode == "static":
            return original_overwrite(df, path, mode)
        original_overwrite(df.dropDuplicates(["bucket"]), path, mode)
        raise OSError("made-up outage")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="made-up outage"
    ):
        patch.setattr(bucketed, "_overwrite", overwrite_partially_then_fail)
        squares.upsert(spark.range(30, 50).selectExpr("id", "id * id AS square"))
    assert squares.read().count() < 40

    reopened = BucketedTable(Warehouse(spark, target), "squares", ["id"])
    assert sorted_rows(reopened.read()) == [
        (None, 0),
        *((n, n * n) for n in range(1, 50)),
    ]


def test_existing_table_preserves_bucket_count(spark, squares, target):
    reopened = BucketedTable(Warehouse(spark, target), "squares", ["id"], buckets=7)
    reopened.upsert(spark.range(1, 3).selectExpr("id", "0L AS square"))
    assert reopened.read().count() == 40
    assert len(list(Path(target, "squares").glob("bucket=*"))) == 4


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert Path(new_scratch_path(spark)).is_relative_to(get_checkpoint_folder(spark))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LendmartError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_generated_tables_meet_all_rules_and_constraints(spark):
    now = datetime(2025, 3, 9, 2, 30)
    tables = SyntheticLibrary(spark, now, loan_count=4000).tables()
    assert dict(run_quality_gate(tables)) == {
        "books": 500,
        "patrons": 500,
        "loans": 4000,
    }
    for entity, df in tables.items():
        assert df.schema.simpleString() == entity.raw_schema().simpleString()
    numbered_tables = {
        entity: df.withColumn("row_no", F.lit(0)) for entity, df in tables.items()
    }
    assert find_constraint_violations(numbered_tables).isEmpty()
    assert tables[BOOKS].filter(~is_valid_isbn("isbn")).isEmpty()
    findings_df = find_inconsistent_loans(*tables.values(), now).join(
        tables[LOANS], "loan_id"
    )
    # The audit compares at day granularity, so it also flags loans due later on the run date.
    other_findings_df = findings_df.filter(
        "finding <> 'loan_before_membership'"
    ).select("finding", "due_date")
    assert set(rows_of(other_findings_df)) == {("stale_on_loan", "2025-03-09")}


def test_generated_loans_match_distribution_and_are_deterministic_per_seed(spark):
    def generate_loans(seed):
        return SyntheticLibrary(
            spark, datetime(2025, 1, 1), loan_count=8000, seed=seed
        ).loans()

    stats_df = generate_loans(1).selectExpr(
        "avg(int(status = 'Returned'))",
        "avg(int(datediff(return_date, loan_timestamp) <= 14))",
        "min(datediff(due_date, loan_timestamp))",
        "max(datediff(due_date, loan_timestamp))",
    )
    assert tuple(stats_df.first()) == pytest.approx((0.8, 0.9, 7, 30), abs=0.02)
    assert (
        rows_of(generate_loans(1))
        == rows_of(generate_loans(1))
        != rows_of(generate_loans(2))
    )
