"""Round-trip tests using text files on disk. The malformed lines are synthetic."""

from __future__ import annotations

import pytest

from rollbook.jobs import county_files
from rollbook.layouts import VOTER
from tests.support import FEB, JAN, to_multiset, record, settings, table, voter

VOTERS = [
    voter("1", name_last='O"NEIL\\', email="é"),
    voter("2", county_code="", name_first=" A"),
]


def test_tab_separated_files_round_trip(spark, store, tmp_path):
    input_dir = tmp_path / "files"
    (input_dir / "history").mkdir(parents=True)
    text = "\r\n\n".join("\t".join(row[:-1]) for row in VOTERS).replace(
        "NEIL", "NE\rIL"
    )
    (input_dir / "MAN 1+.txt").write_bytes(text.encode() + b"\nMAN\t3\nMAN\t\xe9")
    (input_dir / "history" / "MAN_H_1.txt").write_text("MAN\t1\t10/30/2018\tGEN\tY\n")
    options = {"folder": str(input_dir), "delivery_date": JAN, "out": store.root}
    assert to_multiset(
        county_files.read_voter_files(spark, "", **options)
    ) == to_multiset([*VOTERS, voter("3")])
    assert to_multiset(
        county_files.read_history_files(spark, "", **options)
    ) == to_multiset([record("1", "10/30/2018")])
    quarantined_df = store.read("quarantined_voter_lines")
    assert to_multiset(quarantined_df, "filename", "raw_line") == to_multiset(
        [("MAN 1+.txt", b"MAN\t\xe9")]
    )


def test_fixed_width_files_round_trip(spark, tmp_path):
    lines = [
        "".join(v.ljust(f.width) for v, f in zip(row, VOTER.fields)) for row in VOTERS
    ]
    (tmp_path / "MAN_1.dat").write_text(
        f"{lines[0]}surplus\r\n\n{lines[1].rstrip()}", "utf-8"
    )
    voters_df = county_files.read_fixed_width(
        spark, "", folder=str(tmp_path), delivery_date=JAN
    )
    assert to_multiset(voters_df) == to_multiset(VOTERS)


def test_line_numbers_are_correct_across_input_partitions(spark, tmp_path):
    bad_line_numbers = [1, 777, 4000, 5000]
    lines = [
        b"\xff" if n in bad_line_numbers else b"MAN\t%d" % n for n in range(1, 5001)
    ]
    for filename in ("MAN_1.txt", "ALA_1.txt"):
        (tmp_path / filename).write_bytes(b"\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        quarantined_df = county_files.quarantine_bad_lines(
            spark, "", folder=str(tmp_path), delivery_date=JAN
        )
    assert to_multiset(quarantined_df, "line_no") == to_multiset(
        zip(bad_line_numbers * 2)
    )


def test_folder_option_requires_delivery_date(spark, tmp_path):
    with pytest.raises(ValueError):
        county_files.read_voter_files(spark, "", folder=str(tmp_path))


def test_reads_code_files_from_folder(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"ALA\r\n\r\nAlachua\r\n\r\nBAK\nnote\nBaker")
    (tmp_path / "b.txt").write_bytes(b"X\n\n\nY\n\n")
    codes_df = county_files.read_code_stanzas(spark, "", folder=str(tmp_path))
    assert to_multiset(codes_df.drop("file_id")) == to_multiset(
        [
            ("a.txt", 1, "ALA", "Alachua"),
            ("a.txt", 2, "BAK", "Baker"),
            ("b.txt", 1, "X", ""),
        ]
    )


@pytest.mark.parametrize(
    ("job", "ending", "quarantine"),
    [
        (county_files.read_voter_files, "_1.txt", "quarantined_voter_lines"),
        (
            county_files.read_history_files,
            "_H_1.txt",
            "quarantined_voter_history_lines",
        ),
        (county_files.read_fixed_width, "_1.dat", "quarantined_fixed_width_lines"),
        (county_files.quarantine_bad_lines, "_1.txt", "quarantine_report"),
    ],
)
def test_quarantine_is_idempotent_per_delivery(
    spark, store, tmp_path, job, ending, quarantine
):
    (tmp_path / "in").mkdir()
    for county in ("MAN", "ALA"):
        (tmp_path / "in" / f"{county}{ending}").write_bytes(b"\xff")
    for delivery_date in (JAN, FEB, JAN):
        job(
            spark,
            "",
            folder=str(tmp_path / "in"),
            delivery_date=delivery_date,
            out=store.root,
        )
    assert to_multiset(store.read(quarantine), "delivery_date") == to_multiset(
        zip([JAN, FEB] * 2)
    )
    assert len(to_multiset(store.read(quarantine), "delivery_date", "line_id")) == 4
