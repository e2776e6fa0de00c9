"""Tests that every query handles empty input tables, as in a new deployment."""

from datetime import date

import pytest

from litsieve import queries
from tests.odd_tables import classifier_files
from tests.support import write_tables


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    setup_run = {
        "run_id": 1,
        "as_of": date(2024, 1, 1),
        "run_kind": "setup",
        "run_status": "done",
    }
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        run_log=[setup_run],
        classifier_files=classifier_files(),
    )


@pytest.mark.parametrize("name", sorted(queries.get_query_registry()))
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert len(queries.get_query_registry()[name](spark, empty_dir).collect()) == (
        1 if name == "run_summary" else 0
    )
