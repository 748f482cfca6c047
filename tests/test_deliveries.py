"""Test ZIP ingestion against a line-by-line reference parser. The corrupt input is synthetic."""

from __future__ import annotations

import io
import re
import zipfile
from collections import defaultdict
from datetime import date, datetime
from fnmatch import fnmatchcase
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook.jobs import streams
from rollbook.sources import codes
from rollbook.sources.tables import read_table
from rollbook.sources.unzip import iter_archive_blocks
from tests.messy_roll import write_messy_roll
from tests.support import (
    NOON,
    to_multiset,
    write_data_folder,
    settings,
    make_zip,
)

OCT, NOV = date(2020, 10, 14), date(2020, 11, 3)
FIELD_COUNTS = {"voter": 38, "voter_history": 5}


@pytest.fixture(scope="module", params=["sample", "messy"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    return write_messy_roll(tmp_path_factory.mktemp("messy"), seed=2)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def members(content):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return None
    return [
        (
            info.filename,
            [line.rstrip(b"\n").replace(b"\r", b"") for line in archive.open(info)],
        )
        for info in archive.infolist()
        if info.filename.endswith(".txt")
    ]


def parse_fields(line):
    try:
        return line.decode().split("\t")
    except UnicodeDecodeError:
        return None


def parse_label_date(label):
    try:
        return (
            re.match("[A-Z][a-z]{2}_", label)
            and datetime.strptime(label, "%b_%d_%Y").date()
        )
    except ValueError:
        return None


def loaded_lines(data_dir):
    """Yield (label, date, table, fields) for each line accepted by a full import."""
    archives_by_label = defaultdict(list)
    for archive in read_rows(data_dir, "delivery_archives"):
        if archive["content"] and parse_label_date(archive["delivery"]):
            archives_by_label[archive["delivery"]].append(archive)
    for label, archives in archives_by_label.items():
        archives_by_kind = {
            kind: [
                a for a in archives if fnmatchcase(a["archive_name"], f"*{kind}*.zip")
            ]
            for kind in ("History", "Registration", "Detail")
        }
        archives_by_table = {
            "voter": archives_by_kind["Registration"] or archives_by_kind["Detail"],
            "voter_history": archives_by_kind["History"],
        }
        for table_name, field_count in FIELD_COUNTS.items():
            member_lines = [
                lines
                for a in archives_by_table[table_name]
                for _, lines in members(a["content"]) or []
            ]
            for line in (line for lines in member_lines for line in lines if line):
                if (fields := parse_fields(line)) and len(fields) <= field_count:
                    yield label, parse_label_date(label), table_name, fields + [""] * (
                        field_count - len(fields)
                    )


def get_archive_kind(archive):
    kinds = ("History", "Registration", "Detail")
    return next(
        (k for k in kinds if fnmatchcase(archive["archive_name"], f"*{k}*.zip")), None
    )


def county_counts(lines):
    ids_by_group = defaultdict(list)
    for label, delivery_date, table_name, fields in lines:
        ids_by_group[label, delivery_date, table_name, fields[0]].append(fields[1])
    return to_multiset(
        (*key, len(ids), len(set(ids))) for key, ids in ids_by_group.items()
    )


def test_streaming_ingest_matches_batch_reference(spark, data_dir):
    expected = county_counts(loaded_lines(data_dir))
    assert to_multiset(streams.stream_ingest_archives(spark, data_dir)) == expected


def delivered(folder: Path, *archives) -> str:
    rows = [
        (n, label, name, NOON, content)
        for n, (label, name, content) in enumerate(archives)
    ]
    return write_data_folder(folder, delivery_archives=rows)


@given(st.integers(0, 400), st.binary(min_size=1, max_size=4))
def test_corrupt_archive_is_flagged_or_yields_intact_lines(offset, noise):
    valid_zip = make_zip({"a.txt": b"one\n" * 50, "b.txt": b"two\n" * 50})
    corrupt_zip = valid_zip[:offset] + noise + valid_zip[offset + len(noise) :]
    texts = [block.text for block in iter_archive_blocks(io.BytesIO(corrupt_zip))]
    expected_texts = {b"\n".join([word] * 50) for word in (b"one", b"two")}
    assert texts[-1:] == [None] or set(texts) <= expected_texts


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_detects_corruption_for_each_compression_method(method):
    valid_zip = make_zip({"a.txt": bytes(range(256)) * 9}, method)
    corrupt_zip = valid_zip[:50] + bytes(20) + valid_zip[70:]
    assert list(iter_archive_blocks(io.BytesIO(corrupt_zip))) == [(None, None, None)]


@given(st.text("ab\r\n").map(str.encode), st.integers(1, 9))
def test_blocks_preserve_line_boundaries_and_numbers(content, block_bytes):
    numbered_lines = [
        pair
        for block in iter_archive_blocks(
            io.BytesIO(make_zip({"a.txt": content})), block_bytes
        )
        if block.text is not None
        for pair in enumerate(block.text.split(b"\n"), block.first_line)
    ]
    assert numbered_lines == list(
        enumerate((line.removesuffix(b"\n") for line in io.BytesIO(content)), 1)
    )
