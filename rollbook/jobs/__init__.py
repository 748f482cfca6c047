"""Job entry points. Each takes a SparkSession and a data directory, and returns its main result.

Jobs that write take ``out``, the directory of the output store. Reuse the same directory to
append to, resume or overwrite an earlier run; omit it for a trial run in scratch space. The
other defaults match the deliveries that the jobs were originally configured for.

Where a job's default output can be expressed in SQL, ``sql/<job>.sql`` holds a reference query in
DuckDB's dialect, and the tests validate the job against it.
"""

from __future__ import annotations

from importlib.resources import files

# Once caught up, these streaming jobs return the same result as a batch job, so they reuse its SQL.
BATCH_EQUIVALENTS = {
    "stream_ingest_lines": "import_county_files",
    "stream_track_addresses": "track_addresses",
    "stream_track_persons": "track_persons",
}


def job_sql() -> dict[str, str]:
    """Return the reference SQL query for each job that has one, keyed by job name."""
    scripts = sorted(
        files(__name__).joinpath("sql").iterdir(), key=lambda script: script.name
    )
    queries = {
        script.name.removesuffix(".sql"): script.read_text("utf-8")
        for script in scripts
    }
    return queries | {
        stream: queries[batch] for stream, batch in BATCH_EQUIVALENTS.items()
    }
