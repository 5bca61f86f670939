"""Test queries against empty input tables, which are common on a first run."""

import pytest

from sheetmill.queries import (
    catalog,
    learning,
    loads,
    quality,
    register,
    sheets,
    streams,
    taxpayers,
)
from tests.support.odd_tables import write_tables


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["empty"])
def data_dir(empty_dir) -> str:
    return empty_dir


@pytest.mark.parametrize(
    "query",
    [
        loads.load_all_tables,
        loads.refresh_table,
        catalog.update_jobs,
        sheets.number_rows,
        quality.validate_register,
        register.register_history,
        register.register_changes,
        taxpayers.pseudo_company_distance,
        streams.refresh_on_arrival,
        learning.learn_skip_rows,
    ],
)
def test_empty_input_returns_no_rows(result, query):
    assert result.column_names and len(result) == 0
