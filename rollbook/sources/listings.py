"""Parse stored directory listings of the sites that publish deliveries. Nothing is downloaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    substring,
    when,
)

from rollbook.operators.keyed import null_safe_join
from rollbook.sources.codes import listed_codes

# The HTML pattern of a listing entry, and the root path of all deliveries.
LINK_PATTERN = '<li><a href="([^"]*+)"'
DOWNLOAD_ROOT = "/download/"

# County file type -> (folder suffix, filename infix between county and date).
COUNTY_FILES = {"voter": ("_VoterDetail/", "_"), "history": ("_VoterHistory/", "_H_")}

_DOWNLOADED_FILE_KEY = ["site", "delivery", "filename"]


def page_links(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per link, with ``link_no``, ``href`` and ``is_folder``.

    Empty links and links to a parent folder are excluded.
    """

    def is_child_link(href: Column) -> Column:
        return (href != "") & ~(href.startswith(DOWNLOAD_ROOT) & href.endswith("/"))

    links = F.filter(regexp_extract_all("html", lit(LINK_PATTERN), 1), is_child_link)
    return (
        pages.select("*", posexplode(links).alias("link_no", "href"))
        .withColumns(
            {"link_no": col("link_no") + 1, "is_folder": col("href").endswith("/")}
        )
        .drop("html")
    )


def _download_url() -> Column:
    return concat(
        "site", lit(DOWNLOAD_ROOT), "delivery", lit("/"), "folder", "filename"
    )


def download_manifest(pages: DataFrame, downloaded: DataFrame) -> DataFrame:
    """List files not yet downloaded from each delivery's root page and the folders it links to."""
    is_root = col("folder") == ""
    page_key = ["site", "delivery", "folder"]
    reachable_pages = (
        page_links(pages.filter(is_root))
        .withColumn("folder", when(col("is_folder"), col("href")).otherwise(""))
        .select(page_key)
        .distinct()
    )
    file_links = page_links(pages).filter(~col("is_folder"))
    files = file_links.select(*page_key, col("href").alias("filename"))
    missing_files = files.join(downloaded, _DOWNLOADED_FILE_KEY, "left_anti").distinct()
    return null_safe_join(missing_files, reachable_pages, page_key, "left_semi").select(
        *page_key, "filename", _download_url().alias("url")
    )


def expected_files(
    pages: DataFrame, lookup: DataFrame, downloaded: DataFrame
) -> DataFrame:
    """List the two files expected per county and published delivery; ``held`` flags downloads.

    File names use the date of their folder, which often differs from the delivery date.
    """
    suffix_pattern = "|".join(suffix for suffix, _ in COUNTY_FILES.values())
    deliveries = (
        pages.filter(col("folder").rlike(rf"\A[0-9]{{8}}({suffix_pattern})\z"))
        .select("site", "delivery", substring("folder", 1, 8).alias("stamp"))
        .distinct()
    )
    file_structs = [
        struct(
            lit(file_type).alias("kind"),
            concat("stamp", lit(suffix)).alias("folder"),
            concat("county_code", lit(infix), "stamp", lit(".txt")).alias("filename"),
        )
        for file_type, (suffix, infix) in COUNTY_FILES.items()
    ]
    counties = deliveries.withColumn(
        "county_code", explode(listed_codes(lookup, "county_code"))
    )
    expected = counties.select("*", inline(array(*file_structs)))
    return expected.join(
        downloaded.select(*_DOWNLOADED_FILE_KEY, lit(True).alias("held")),
        _DOWNLOADED_FILE_KEY,
        "left",
    ).select(
        "site",
        "delivery",
        "county_code",
        "kind",
        "filename",
        _download_url().alias("url"),
        col("held").isNotNull().alias("held"),
    )
