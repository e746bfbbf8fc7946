"""CLI entry point. Run ``python -m linkstrata <command>`` or pass this file to ``spark-submit``."""

import argparse
import importlib
import sys
from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from linkstrata.operators.history import DEFAULT_YEARS, YearRange
from linkstrata.operators.text_features import VOCABULARY_SIZE
from linkstrata.plans.authorship_job import run_authorship_job
from linkstrata.plans.export_job import REVISIONS_PER_ELEMENT, write_export
from linkstrata.plans.graph_job import run_both_jobs, run_graph_job
from linkstrata.plans.snapshot_job import (
    SnapshotBuild,
    convert_export,
    read_snapshots,
    run_snapshot_job,
)
from linkstrata.runtime.session import build_session
from linkstrata.sources.dump import read_export_files
from linkstrata.sources.tables import SCHEMAS, collect_stop_words


def _read_dump_pages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.format == "xml":
        return read_export_files(spark, args.input)
    return spark.read.schema(SCHEMAS["dump_pages"]).parquet(args.input)


def _stop_words(spark: SparkSession, args: argparse.Namespace) -> list[str]:
    if args.stop_words:
        return collect_stop_words(spark.read.parquet(args.stop_words))
    return StopWordsRemover.loadDefaultStopWords("english")


def _build_snapshot_kwargs(spark: SparkSession, args: argparse.Namespace) -> dict:
    return {
        "records": _read_dump_pages(spark, args),
        "stop_words": _stop_words(spark, args),
        "output": args.output,
        "overwrite": args.overwrite,
        "bounds": YearRange(*args.years),
        "vocabulary_size": args.vocabulary_size,
    }


def _get_exit_code(build: SnapshotBuild) -> int:
    if build.duplicate_titles:
        print(
            f"stopped: {build.duplicate_titles} titles are not unique; see duplicate_titles",
            file=sys.stderr,
        )
        return 1
    return 0


def _snapshots(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build yearly snapshots from an XML history export."""
    return _get_exit_code(run_snapshot_job(**_build_snapshot_kwargs(spark, args)))


def _rankings(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build the snapshots and then the link graph."""
    build, _ = run_both_jobs(**_build_snapshot_kwargs(spark, args))
    return _get_exit_code(build)


def _revisions(spark: SparkSession, args: argparse.Namespace) -> int:
    """Convert an XML history export into a flat revision table."""
    convert_export(_read_dump_pages(spark, args), args.output, args.overwrite)
    return 0


def _export(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish a flat revision table as XML history export files."""
    revisions = spark.read.schema(SCHEMAS["page_revisions"]).parquet(args.input)
    write_export(revisions, args.output, args.overwrite, args.revisions_per_element)
    return 0


def _authors(spark: SparkSession, args: argparse.Namespace) -> int:
    """Report who wrote the current text of each page in an XML history export."""
    run_authorship_job(
        _read_dump_pages(spark, args),
        _stop_words(spark, args),
        args.output,
        args.overwrite,
    )
    return 0


def _graph(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build the scored link graph, reports, exports and ranks from stored snapshots."""
    run_graph_job(read_snapshots(spark, args.input), args.output, args.overwrite)
    return 0


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run one query over a folder of input tables and write its result as Parquet."""
    module_name, _, function_name = args.name.rpartition(".")
    query = getattr(
        importlib.import_module(f"linkstrata.queries.{module_name}"), function_name
    )
    query(spark, args.input).write.parquet(
        args.output, "overwrite" if args.overwrite else "errorifexists"
    )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linkstrata")
    subparsers = parser.add_subparsers(required=True)
    for handler in (
        _snapshots,
        _graph,
        _rankings,
        _revisions,
        _export,
        _authors,
        _query,
    ):
        command = subparsers.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__
        )
        command.set_defaults(run=handler)
        if handler is _query:
            command.add_argument(
                "name", help="module and function, such as graph.core_numbers"
            )
        command.add_argument("input")
        command.add_argument("output")
        command.add_argument(
            "--overwrite", action="store_true", help="replace existing output"
        )
        if handler in (_snapshots, _rankings, _revisions, _authors):
            command.add_argument("--format", choices=["xml", "parquet"], default="xml")
        if handler is _export:
            command.add_argument(
                "--revisions-per-element", type=int, default=REVISIONS_PER_ELEMENT
            )
        if handler in (_snapshots, _rankings, _authors):
            command.add_argument(
                "--stop-words", help="Parquet table of words; English by default"
            )
        if handler in (_snapshots, _rankings):
            command.add_argument("--years", nargs=2, type=int, default=DEFAULT_YEARS)
            command.add_argument("--vocabulary-size", type=int, default=VOCABULARY_SIZE)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    return args.run(SparkSession.getActiveSession() or build_session(), args)


if __name__ == "__main__":
    sys.exit(main())
