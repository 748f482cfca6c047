"""Test physical plan properties that affect performance on a large voter roll."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, lit, md5, when

from rollbook.analytics import duplicates, turnout
from rollbook.layouts import HISTORY, VOTER
from rollbook.models import linkage
from rollbook.operators import corrections, counties, diff, keyed, merge, similarity
from rollbook.operators.addresses import address_directory
from rollbook.operators.snapshots import (
    get_latest_snapshot,
    deduplicate_voters,
    snapshot,
)
from rollbook.sources.tables import read_roll, read_table
from rollbook.storage.scratch import stage
from tests.support import FEB, JAN, final_plan, settings, table, voter

# Scale the skew thresholds down to the test data and disable automatic broadcast joins.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Return skewed voter and history tables where a third of the rows have a blank voter ID."""
    data_dir = tmp_path_factory.mktemp("crowded")
    row_id = col("id")
    overrides = {
        "voter_id": when(row_id % 3 == 0, "").otherwise(row_id.cast("string")),
        "county_code": lit("MAN"),
        "election_date": lit("10/30/2018"),
        "is_suppressed": lit("Y"),
        "extract_date": when(row_id % 2 == 0, JAN).otherwise(FEB),
    }
    filler = md5(row_id.cast("string"))
    for layout in (VOTER, HISTORY):
        df = spark.range(30_000).select(
            [overrides.get(c, filler).alias(c) for c in layout.columns]
        )
        df.repartition(8).write.parquet(str(data_dir / f"{layout.table}.parquet"))
    return read_roll(spark, str(data_dir))


JOINS_BY_ID = {
    "merge": lambda voters, history: merge.get_latest_rows_per_key(
        voters, merge.VOTER_KEY
    ),
    "purge": lambda voters, history: merge.mark_purged(voters, voters),
    "new voters": lambda voters, history: diff.flag_new_voters(voters),
    "redaction": lambda voters, history: corrections.redact_suppressed(voters),
    "county history": lambda voters, history: counties.county_history(
        history, voters, "MAN"
    ),
    "county split": lambda voters, history: counties.route_history(history, voters),
    "as of": turnout.ballots_with_precinct,
}


@pytest.mark.parametrize("name", JOINS_BY_ID)
@pytest.mark.parametrize("hashed_rows", [0, keyed.HASHED_ROWS_PER_TASK])
def test_skewed_join_key_is_split_across_tasks(
    spark, crowded, monkeypatch, name, hashed_rows
):
    monkeypatch.setattr(keyed, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(keyed, "HASHED_ROWS_PER_TASK", hashed_rows)
    with settings(spark, CLUSTER_LIKE_CONF):
        plan = final_plan(JOINS_BY_ID[name](*crowded))
    assert "skew=true" in plan
    assert not re.search("Broadcast|Cartesian", plan)


def test_snapshot_diff_skips_skewed_id_with_unchanged_county(
    spark, crowded, either_size
):
    with settings(spark, CLUSTER_LIKE_CONF):
        diff_df = diff.snapshot_diff(
            snapshot(crowded[0], FEB), snapshot(crowded[0], JAN)
        )
        assert diff_df.count() == diff_df.filter("voter_id != ''").count() == 10_000


def test_county_and_date_filters_are_pushed_down(spark, sample_dir):
    df = counties.county_voters(
        get_latest_snapshot(read_table(spark, sample_dir, "voter")), "MAN"
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", final_plan(df))[1]
    assert (
        "EqualTo(extract_date" in pushed_filters
        and "EqualTo(county_code,MAN)" in pushed_filters
    )


def test_deduplicate_voters_prunes_trailing_columns(spark, sample_dir):
    df = deduplicate_voters(read_table(spark, sample_dir, "voter"), ["county_code"])
    assert "name_last" not in final_plan(df)


def test_top_per_group_applies_partial_limit_before_shuffle(spark, crowded):
    top_df = keyed.top_per_group(crowded[0], ["county_code"], ["email"], 10, "place")
    assert re.search(r"(?s)Exchange.*WindowGroupLimit[^\n]*Partial", final_plan(top_df))


def test_duplicate_registrations_avoids_window_functions(spark, sample_dir):
    df = duplicates.duplicate_registrations(read_table(spark, sample_dir, "voter"))
    assert "Window" not in final_plan(df)


def numbered_streets(spark, count):
    return spark.range(count).selectExpr(
        "id % 2 AS block", "concat(id, ' ELM ST') AS value"
    )


def test_one_edit_pairs_does_not_broadcast_deletion_variants(spark):
    plan = final_plan(similarity.one_edit_pairs(numbered_streets(spark, 40), ["block"]))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_linkage_does_not_broadcast_blocks_or_value_counts(spark):
    person = {"name_last": "LEE", "name_first": "ANN", "birth_date": "02/03/1970"}
    voters = table(spark, "voter", [voter(voter_id, **person) for voter_id in "12"])
    people = stage(linkage.person_records(voters))
    plan = final_plan(linkage.compare_pairs(linkage.candidate_pairs(people), people))
    assert "SortMergeJoin" in plan
    assert not re.search(r"BroadcastHashJoin.*\b(slice|field)#", plan)


def test_trigram_pairs_avoids_broadcast_and_scales_partitions_with_input(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "TRIGRAMS_PER_TASK", 20)
    partition_counts = []
    for count in (40, 400):
        streets = numbered_streets(spark, count)
        plan = final_plan(similarity.trigram_pairs(streets, ["block"], 0.5))
        assert "Broadcast" not in plan
        partition_counts.append(
            int(re.search(r", (\d+)\), REPARTITION_BY_NUM", plan)[1])
        )
    assert (
        partition_counts[0] < partition_counts[1]
        and partition_counts[1] >= 400 * len("0 ELM ST") / 20
    )
