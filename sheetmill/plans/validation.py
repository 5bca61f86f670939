"""Parse all-string tables into typed columns and quarantine rows that fail validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, expr, trim, when

from sheetmill.functions.values import is_n_digits, read_amount, read_date
from sheetmill.scratch import stage
from sheetmill.sinks.tables import write_split
from sheetmill.sinks.warehouse import Warehouse

# Maps each typed amount column of an arrears row to the string column it is parsed from.
_AMOUNT_COLUMNS = {
    "due": "total_due",
    "main": "sub_total_main",
    "late_fee": "sub_total_late_fee",
    "fine": "sub_total_fine",
}


def check_register(register: DataFrame) -> DataFrame:
    """Add `clean_bin`, `registered_on` and `problems`, an array of the checks that the row fails.

    The checks are `bin`, `date`, `name`, `oked` and `kato` for invalid values, and `superseded` when a
    later record in the same snapshot has the same company number.
    """
    trimmed_bin = trim("bin")
    typed = register.withColumns(
        {
            "clean_bin": when(is_n_digits(trimmed_bin, 12), trimmed_bin),
            "registered_on": read_date(trim("registration_date")),
        }
    )
    # Duplicate keys are rare, so joining only those usually avoids shuffling the wide rows.
    dedup_keys = ["snapshot_date", "clean_bin"]
    last_records = typed.groupBy(*dedup_keys).agg(
        F.max("record_id").alias("last_id"), count("*").alias("records")
    )
    duplicates = stage(
        last_records.filter("records > 1").drop("records"), "repeated-numbers"
    )
    checks = {
        "bin": expr("clean_bin IS NOT NULL"),
        "date": expr("registered_on <= snapshot_date"),
        "name": expr("trim(full_name_ru) <> ''"),
        "oked": is_n_digits(trim("oked_1"), 5),
        "kato": is_n_digits(trim("kato"), 9),
        "superseded": expr("last_id IS NULL OR record_id = last_id"),
    }
    failed_checks = array(
        *(
            when(condition, None).otherwise(check_name)
            for check_name, condition in checks.items()
        )
    )
    return typed.join(duplicates, dedup_keys, "left").select(
        *typed.columns, array_compact(failed_checks).alias("problems")
    )


def check_arrears(arrears: DataFrame) -> DataFrame:
    """Add decimal amounts, the `difference` between the total and its components, and a validation `status`."""
    status_expr = """CASE
        WHEN difference IS NULL THEN 'unreadable'
        WHEN least(due, main, late_fee, fine) < 0 THEN 'negative'
        WHEN difference <> 0 THEN 'unbalanced'
        ELSE 'ok' END"""
    return (
        arrears.withColumns(
            {
                name: read_amount(col(source_col))
                for name, source_col in _AMOUNT_COLUMNS.items()
            }
        )
        .withColumn(
            "difference", expr("CAST(due - main - late_fee - fine AS decimal(18,2))")
        )
        .withColumn("status", expr(status_expr))
    )


def validate_register(register: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Split the register into `register_typed` and `register_quarantine`, and return each row's validation result."""
    result_cols = ["record_id", "clean_bin", "registered_on", "problems"]
    return _write_valid_and_quarantine(
        check_register(register), "size(problems) = 0", warehouse, "register"
    ).select(*result_cols)


def validate_arrears(arrears: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Split the debtor lists into `arrears_typed` and `arrears_quarantine`, and return each row's validation result."""
    result_cols = ["arrear_id", *_AMOUNT_COLUMNS, "difference", "status"]
    return _write_valid_and_quarantine(
        check_arrears(arrears), "status = 'ok'", warehouse, "arrears"
    ).select(*result_cols)


def _write_valid_and_quarantine(
    checked_df: DataFrame, valid_condition: str, warehouse: Warehouse, table_prefix: str
) -> DataFrame:
    """Write the typed and quarantine tables and return their union. Both keep the raw strings and typed columns."""
    typed_table = warehouse.table(f"{table_prefix}_typed")
    quarantine_table = warehouse.table(f"{table_prefix}_quarantine")
    write_split(checked_df, expr(valid_condition), typed_table, quarantine_table)
    return typed_table.read().unionByName(quarantine_table.read())
