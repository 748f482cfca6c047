"""Command-line interface: ``python -m rollbook JOB DATA_DIR [options]``.

Each job in ``rollbook.jobs`` is a subcommand, with its keyword-only arguments as options. The
``sql`` subcommand runs a Spark SQL statement against the tables in a data directory.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from rollbook import jobs
from rollbook.session import build_session
from rollbook.sources.views import run_sql
from rollbook.storage.scratch import temporary_stages

OPTION_HELP = {
    "as_of": "the last snapshot that the model may know",
    "county": "a county code",
    "current": "the snapshot to report on",
    "day": "the date to report on",
    "delivery": "the label of the delivery",
    "delivery_date": "the date of the files in --folder",
    "draws": "voters to draw from each county",
    "election_day": "the day of the election",
    "first_only": "read only the first voter and the first history archive",
    "folder": "read text files from this folder instead of the table",
    "horizon": "the snapshot by which a voter would be gone",
    "kinds": "the number of segments",
    "landing": "read LABEL/ARCHIVE.zip files from this folder instead of the table",
    "offset": "rows to skip before the second page",
    "out": "the store to publish to; without it, scratch space",
    "passes": "how often to adjust by every margin",
    "places": "addresses to list for each county",
    "prefix": "what stands before the date in the name of a snapshot file",
    "previous": "the snapshot before the current one",
    "redo": "import the deliveries that already have a snapshot",
    "seed": "the snapshot that a master starts from, or the seed of a random choice",
    "share": "the share of all uses from which an address must be listed",
    "strict": "publish nothing if any line or archive is rejected",
    "suffix": "what stands after the date in the name of a snapshot file",
    "threshold": "the least similarity, from 0 to 1",
    "training_elections": "how many past general elections to train on",
}


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions defined in the ``rollbook.jobs`` modules, keyed by name."""
    jobs_by_name = {}
    for info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        for name, job in vars(importlib.import_module(info.name)).items():
            if (
                inspect.isfunction(job)
                and job.__module__ == info.name
                and name[0] != "_"
            ):
                jobs_by_name[name] = job
    return jobs_by_name


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    hints = typing.get_type_hints(job)
    for name, default in (job.__kwdefaults__ or {}).items():
        flag = f"--{name.replace('_', '-')}"
        option_type, *_ = typing.get_args(hints[name]) or [hints[name]]
        help_text = OPTION_HELP[name] + (f" (default: {default})" if default else "")
        if option_type is bool:
            subparser.add_argument(flag, action="store_true", help=help_text)
        else:
            converter = date.fromisoformat if option_type is date else option_type
            subparser.add_argument(
                flag, type=converter, default=default, help=help_text
            )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="rollbook", description="Run a job on an electoral roll."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in {**all_jobs(), "sql": run_sql}.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="a folder of NAME.parquet tables, or a store"
        )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print if not saving"
        )
        _add_options(subparser, job)
    subparsers.choices["sql"].add_argument("statement", help="a query in Spark SQL")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and print or save its result."""
    options = vars(build_parser().parse_args(argv))
    job, data_dir, save, show = (
        options.pop(name) for name in ("job", "data_dir", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    spark = build_session()
    with temporary_stages(spark):
        result = job(spark, data_dir, **options)
        if save:
            result.write.parquet(save)
        else:
            result.show(show, truncate=False)
