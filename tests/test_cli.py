from __future__ import annotations

import pytest

from rollbook import cli
from rollbook.sources.tables import SCHEMAS
from tests.support import FEB, to_multiset, write_data_folder, table, voter


def test_runs_job_with_typed_options(spark, tmp_path):
    input_dir = write_data_folder(
        tmp_path / "in", voter=[voter("1", FEB, res_address1="1 ELM")]
    )
    cli.main(
        [
            "address_directory",
            input_dir,
            "--day",
            str(FEB),
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "result")), "address1"
    ) == to_multiset([("1 ELM",)])


def test_sql_command_registers_data_and_lookup_tables(spark, store, tmp_path, capsys):
    store.publish("voter", table(spark, "voter", [voter("1")]))
    parquet_dir = write_data_folder(
        tmp_path / "in", voter=[voter("2", county_code="LEE")]
    )
    for input_dir, county in ((store.root, "Manatee"), (parquet_dir, "Lee")):
        cli.main(
            [
                "sql",
                input_dir,
                "SELECT definition FROM voter NATURAL JOIN county_code_lu",
            ]
        )
        assert county in capsys.readouterr().out


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ())
    )


@pytest.mark.parametrize("name", cli.all_jobs())
def test_every_job_handles_empty_tables(spark, empty_dir, name):
    assert cli.all_jobs()[name](spark, empty_dir).collect() == []
