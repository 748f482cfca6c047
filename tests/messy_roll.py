"""Generate a small synthetic dataset with edge-case values and key skew.

One voter ID accounts for a third of the rows. Values are sampled from short lists to force
collisions, and some text is deliberately corrupted.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import product
from pathlib import Path

from rollbook.layouts import VOTER
from tests.support import NOON, write_data_folder, make_zip

DATES = [
    date(2018, 10, 9),
    date(2018, 11, 13),
    date(2019, 3, 12),
    date(2019, 6, 11),
    date(2019, 7, 9),
    date(2019, 8, 13),
    date(2019, 9, 10),
]
BLANKS = [None, "", " ", "  ", "*"]
DATE_STRINGS = [
    "02/29/1960",
    "09/10/1989",
    "09/11/1954",
    "02/30/1990",
    "1/2/1980",
    "10/30/2018 ",
    "01/01/2090",
]
ELECTIONS = ["10/28/2014", "10/25/2016", "07/24/2018", "10/30/2018", "07/09/2019"]
EDGE_CASE_ELECTIONS = ["02/30/2016", "01/01/0001", "10/10/1582", "12/31/9999"]
STREETS = [
    "1 OAK ST",
    " 1  oak st",
    "1 OAK STREET",
    "0 LOT 4",
    "0 0 LOT",
    "2 CAÑADA",
    "0 " + "W" * 90,
]
ZIP_CODES = ["34205", "342051234", "00501", "3420", "A1A 1A1", "99999"]
FIELD_VALUES = {
    "county_code": ["MAN", "MAN", "MAN", "ALA", "LEE", "man", "M/N"],
    "name_last": ["LEE", "lee ", "LEA", "LE", "LÉE", "ELE", "\U0001d40bEE", "\uff2cEE"],
    "name_first": ["ANN", "ANN", "ann", "ANNE", "A  N"],
    "is_suppressed": ["N"] * 30 + ["Y", " y"],
    "res_address1": STREETS,
    "mail_address1": STREETS + [""] * 6,
    "res_address2": ["", "", "APT 1", "apt  1", "\tB"],
    "res_zipcode": ZIP_CODES,
    "mail_zipcode": ZIP_CODES,
    "mail_address2": [""],
    "mail_address3": [""],
    "mail_country": ["USA", "UNITED STATES", "usa", "CANADA"],
    "birth_date": DATE_STRINGS,
    "registration_date": DATE_STRINGS + ["07/24/2018", "10/31/2018"],
    "voter_status": ["ACT", "ACT", "ACT", "INA", "act", "PURGED 2001-01-01"],
    "day_phone_number": ["5550100", "5550101", "0000000", "555010"],
    "email": [
        "a@example.com",
        "A@EXAMPLE.COM ",
        *(f"{n}@example.com" for n in range(20)),
    ],
}
CODES = {
    "county_code": ["MAN", "ALA", "LEE", "BAY"],
    "party_affiliation": ["1"],
    "race": ["1", "2"],
    "gender": ["2"],
    "voter_status": ["ACT", "INA"],
    "history_code": ["A", "E", "Y"],
}
LINES = [
    b"",
    b"\r",
    b"  ",
    b"\t7",
    b'MAN\t1\t"\\x09',
    b"MAN\t2\ta\tb\tc\r",
    b"ALA\t3\ta\tb\tc\t",
    b"LEE\t\xc3\r\xa9",
    b"MAN\t4\xff",
    b"MAN\t5" + b"\tx" * 36,
    b"MAN\t6" + b"\t" * 37,
    "MAN é".encode() * 150,
]
HREFS = [
    "",
    "a.txt",
    "MAN_20190209.txt",
    "/download/",
    "/download/x",
    "sub/",
    "20190209_VoterDetail/",
]


def _sample_or_blank(rng: random.Random, values: list) -> str | None:
    return rng.choice(BLANKS if rng.random() < 0.08 else values)


def _sample_field(rng: random.Random, name: str) -> str | None:
    return _sample_or_blank(rng, FIELD_VALUES.get(name, ["1", "1", "1", "2"]))


def _generate_voters(rng: random.Random, voter_ids: list[str]) -> list[tuple]:
    rows = []
    for voter_id in voter_ids:
        record = {name: _sample_field(rng, name) for name in VOTER.names}
        for snapshot_date in DATES:
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                changed_fields = rng.sample(VOTER.names, rng.choice([0, 0, 2, 8]))
                record.update(
                    {name: _sample_field(rng, name) for name in changed_fields},
                    voter_id=voter_id,
                )
                rows.append((*record.values(), snapshot_date))
    return rng.sample(rows, len(rows))


def _generate_history(rng: random.Random, voter_ids: list[str]) -> list[tuple]:
    return [
        (
            _sample_field(rng, "county_code"),
            rng.choice([*voter_ids, "stranger"]),
            _sample_or_blank(rng, ELECTIONS * 8 + EDGE_CASE_ELECTIONS),
            _sample_or_blank(rng, ["GEN", "GEN", "GEN", "PRI"]),
            _sample_or_blank(rng, list("AAEEYYNBa")),
            rng.choice([*DATES, date(2019, 1, 8)]),
        )
        for _ in range(3000)
    ]


def _generate_archives(rng: random.Random) -> list[tuple]:
    labels = [
        "Oct_14_2020",
        "Aug_4_2020",
        "Aug_04_2020",
        "Oct_9_2018",
        "oct_14_2020",
        "Feb_30_2020",
    ]
    names = [
        "History.zip",
        "Registration.zip",
        "Detail.zip",
        "Detail_History.zip",
        "history.zip",
    ]
    rows = []
    for archive_id, (label, name, _) in enumerate(product(labels, names, range(3))):
        text = b"\n".join(rng.choices(LINES, k=8))
        valid_zip = make_zip(
            {"in/a.txt": text, "b.txt": text + b"\n", "c.txt": b"", "d.TXT": text}
        )
        content = (
            rng.choice([valid_zip, valid_zip[:-30], b"", None])
            if archive_id % 3
            else valid_zip
        )
        if (label, name) == ("Aug_4_2020", "Registration.zip"):
            content = rng.choice([b"", None])
        rows.append((archive_id, label, f"{rng.randrange(3)}{name}", NOON, content))
    return rows


def _generate_page(rng: random.Random, page_id: int) -> tuple:
    tags = ['<li><a href="{}">', '<li><a href="{}" id="x">\n', '<LI><a href="{}">']
    html = "".join(rng.choice(tags).format(href) for href in rng.choices(HREFS, k=5))
    folder = rng.choice(
        ["", "sub/", "sub/sub/", "20190209_VoterDetail/", "20190210_VoterHistory/"]
    )
    site = f"https://{rng.randrange(5)}.example"
    return (page_id, site, "20190131", folder, NOON, _sample_or_blank(rng, [html]))


def write_messy_roll(output_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    voter_ids = [*map(str, range(70)), "07", " "] + [""] * 36
    voters = _generate_voters(rng, voter_ids)
    files = [f"import_{snapshot_date:%Y%m%d}.db" for snapshot_date in DATES]
    misnamed_files = [
        "import_20190231.db",
        "Import_20190108.db",
        "import_20190108.db\n",
    ]
    stored_dates = [None, "", "2018-10-09", "2018-10-09 "]
    filenames = ["MAN_1.txt", "MAN_H_1.txt", "MAN_1.dat", "MAN_1.TXT"]
    code_lines = ["", "", "A", " ", "b c\r", "\u2028"]
    return write_data_folder(
        output_dir,
        voter=voters,
        voter_history=_generate_history(rng, voter_ids),
        legacy_voter=[
            (
                rng.choice(files[:2] + misnamed_files),
                *row[:-1],
                rng.choice(stored_dates),
            )
            for row in voters[:100]
        ],
        delivery_archives=_generate_archives(rng),
        corrected_archives=[],
        extract_lines=[
            (line_id, rng.choice(DATES[:2]), rng.choice(filenames), rng.choice(LINES))
            for line_id in {
                rng.randrange(-(2**bits), 2**bits) for bits in [6, 17, 41, 62] * 100
            }
        ],
        listing_pages=[_generate_page(rng, page_id) for page_id in range(40)],
        held_files=[
            ("https://0.example", "20190131", "MAN_20190209.txt", None, NOON),
            ("https://1.example", "20190131", "A.txt", 0, NOON),
        ],
        code_texts=[
            (
                text_id,
                "codes.txt",
                _sample_or_blank(
                    rng, ["\n".join(rng.choices(code_lines, k=text_id % 12))]
                ),
            )
            for text_id in range(120)
        ],
        code_lookup=[
            (field, code, f"{field} {code}") for field in CODES for code in CODES[field]
        ],
        snapshot_files=[
            (name, 1, NOON + timedelta(rng.randrange(3)))
            for name in files[:-1] + misnamed_files
        ],
        merge_log=[
            (3, DATES[1], files[1], NOON, "ok"),
            (9, None, files[2], NOON, ""),
            (4, DATES[3], files[3], NOON, None),
            (5, None, "gone.db", NOON, None),
        ],
        voter_action_log=[
            (NOON, "MERGE", None, files[1]),
            (NOON, "MERGE", None, files[1]),
            (NOON, "MERGE", None, files[3]),
            (NOON, "merge", None, files[4]),
            (NOON, "MERGE", None, None),
        ],
    )
