"""Record layouts of the published county files, and column groups shared across jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DateType, StringType, StructField, StructType


@dataclass(frozen=True)
class Field:
    """A positional text field. Its width is declared by the publisher but not enforced."""

    name: str
    width: int
    personal: bool = False


@dataclass(frozen=True)
class Layout:
    """The fields of a county file type, in file order, and its target table."""

    table: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def columns(self) -> list[str]:
        """The table's columns: the file's fields plus the snapshot date."""
        return [*self.names, "extract_date"]

    @property
    def schema(self) -> StructType:
        text_fields = [
            StructField(
                f.name,
                StringType(),
                metadata={"width": f.width, "personal": f.personal},
            )
            for f in self.fields
        ]
        return StructType([*text_fields, StructField("extract_date", DateType())])


# The publisher's voter record. Personal fields are withheld for suppressed voters.
VOTER = Layout(
    "voter",
    (
        Field("county_code", 3),
        Field("voter_id", 10),
        Field("name_last", 30, personal=True),
        Field("name_suffix", 5, personal=True),
        Field("name_first", 30, personal=True),
        Field("name_middle", 30, personal=True),
        Field("is_suppressed", 1),
        Field("res_address1", 50, personal=True),
        Field("res_address2", 40, personal=True),
        Field("res_city", 40, personal=True),
        Field("res_state", 2, personal=True),
        Field("res_zipcode", 10, personal=True),
        Field("mail_address1", 40, personal=True),
        Field("mail_address2", 40, personal=True),
        Field("mail_address3", 40, personal=True),
        Field("mail_city", 40, personal=True),
        Field("mail_state", 2, personal=True),
        Field("mail_zipcode", 12, personal=True),
        Field("mail_country", 40, personal=True),
        Field("gender", 1),
        Field("race", 1),
        Field("birth_date", 10, personal=True),
        Field("registration_date", 10),
        Field("party_affiliation", 3),
        Field("precinct", 6),
        Field("precinct_group", 3),
        Field("precinct_split", 6),
        Field("precinct_suffix", 3),
        Field("voter_status", 3),
        Field("cong_dist", 3),
        Field("house_dist", 3),
        Field("senate_dist", 3),
        Field("county_comm_dist", 3),
        Field("school_brd_dist", 2),
        Field("day_phone_area_code", 3, personal=True),
        Field("day_phone_number", 7, personal=True),
        Field("day_phone_ext", 4, personal=True),
        Field("email", 100, personal=True),
    ),
)

# The publisher's voting history record.
HISTORY = Layout(
    "voter_history",
    (
        Field("county_code", 3),
        Field("voter_id", 10),
        Field("election_date", 10),
        Field("election_type", 10),
        Field("history_code", 1),
    ),
)

LAYOUTS = (VOTER, HISTORY)

RESIDENCE = ["res_address1", "res_address2", "res_city", "res_state", "res_zipcode"]
STATE_DISTRICTS = ["cong_dist", "house_dist", "senate_dist"]
COUNTY_DISTRICTS = ["county_comm_dist", "school_brd_dist"]
DISTRICTS = [*STATE_DISTRICTS, *COUNTY_DISTRICTS]

# History codes of counted ballots: by mail, early and on election day.
COUNTED_CODES = ["A", "E", "Y"]

# The publisher's placeholder for a withheld value.
WITHHELD = "*"

HOME_STATE = "FL"
HOME_COUNTRY = "USA"
HOME_COUNTRY_NAMES = [HOME_COUNTRY, "UNITED STATES"]
