"""Write the cleaned tables, the rejected rows and the cleaning report."""

import logging

from pyspark.sql import DataFrame

from lendmart.operators.frames import cached
from lendmart.quality import cleaning
from lendmart.schemas import BOOKS, LOANS, PATRONS
from lendmart.session import run_together
from lendmart.sources import files
from lendmart.sources.tables import Tables
from lendmart.sources.warehouse import Warehouse

CLEAN_BOOKS = "clean_books"
CLEAN_PATRONS = "clean_patrons"
CLEAN_LOANS = "clean_loans"
REJECTED_LOANS = "rejected_loans"
CLEANING_REPORT = "cleaning_report.json"

log = logging.getLogger(__name__)


def store_clean_tables(extracts: Tables, warehouse: Warehouse) -> Tables:
    """Clean and write the three extracts, and return the persisted tables."""
    books, patrons, loans = run_together(
        warehouse.spark,
        lambda: warehouse.write(CLEAN_BOOKS, cleaning.cleaned_books(extracts[BOOKS])),
        lambda: warehouse.write(
            CLEAN_PATRONS, cleaning.cleaned_patrons(extracts[PATRONS])
        ),
        lambda: store_clean_loans(extracts, warehouse),
    )
    return {BOOKS: books, PATRONS: patrons, LOANS: loans}


def store_clean_loans(extracts: Tables, warehouse: Warehouse) -> DataFrame:
    """Write the valid loans and record the number of orphan loans removed."""
    with cached(_flag_rejected_loans(extracts)) as flagged_loans:
        valid_loans = warehouse.write(
            CLEAN_LOANS, cleaning.get_valid_loans(flagged_loans)
        )
        orphan_count = cleaning.count_orphans(flagged_loans)
    log.info("Cleaning removed %d loans of unknown books or patrons", orphan_count)
    report = {"orphan_loans_removed": orphan_count}
    files.write_records(warehouse.spark, warehouse.path(CLEANING_REPORT), [report])
    return valid_loans


def store_rejected_loans(extracts: Tables, warehouse: Warehouse) -> DataFrame:
    """Write the rejected loans with all raw columns and the rejection reason."""
    return warehouse.write(
        REJECTED_LOANS, cleaning.get_rejected_loans(_flag_rejected_loans(extracts))
    )


def _flag_rejected_loans(extracts: Tables) -> DataFrame:
    return cleaning.with_rejection_reason(
        extracts[BOOKS], extracts[PATRONS], extracts[LOANS]
    )
