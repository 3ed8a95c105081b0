"""Run pipeline stages and reports on a rights-declaration data lake. Exits with status 1 if any stage fails."""

from __future__ import annotations

import argparse
from collections.abc import Iterator, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from claimlake.catalog import discover_jobs
from claimlake.plans.full_run import STAGES, PipelineInputs, rerun, iter_stage_reports
from claimlake.plans.reconcile import reconcile
from claimlake.plans.restore import restore_contributors
from claimlake.plans.stage import StageReport, send_back
from claimlake.session import build_session
from claimlake.sources.csv_exports import LEGACY_EXPORT, REGISTRY_EXPORT
from claimlake.sources.extract import Extract
from claimlake.sources.lake import Lake

COMMANDS = {
    "ingest": "archive and index the new files of the inbox",
    "parse": "rebuild silver and quarantine for lots with new files",
    "audit": "measure silver and file a report",
    "registry": "replace the snapshot of registered ISRCs",
    "rules": "rebuild gold for lots with parsed files",
    "load": "load ruled files into the target",
    "returns": "write the status documents of loaded messages",
    "reconcile": "list the gaps between the layers",
    "compare": "hold gold against the old system's output",
    "run": "all of the above, in order",
    "rerun": "run all stages again, and fail if that changes any layer",
    "send-back": "set files back to RECEIVED, so that their lots are rebuilt",
    "restore": "append the contributors that target rows have lost",
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the subcommand and its options."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--base", required=True, help="the lake's folder, as a path or URI"
    )
    common_parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't name one"
    )
    input_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    input_parser.add_argument(
        "--inbox", help="the folder that holds the lot folders (default: BASE/inbox)"
    )
    input_parser.add_argument(
        "--registry",
        help=f"the registry's CSV file or folder (default: INBOX/{REGISTRY_EXPORT})",
    )
    input_parser.add_argument(
        "--legacy",
        help=f"the old system's CSV file or folder (default: INBOX/{LEGACY_EXPORT})",
    )
    input_parser.add_argument(
        "--extract",
        help="take deliveries, registry and legacy rows from these Parquet tables",
    )
    input_parser.add_argument(
        "--export-to",
        help="the folder of the files that partners receive (default: BASE/partners)",
    )

    parser = argparse.ArgumentParser(prog="claimlake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    parsers = {
        name: commands.add_parser(name, help=help_text, parents=[input_parser])
        for name, help_text in COMMANDS.items()
    }
    parsers["reconcile"].add_argument(
        "--lots", nargs="+", help="check only these lots, and ledger against target"
    )
    parsers["send-back"].add_argument("file_ids", nargs="+", metavar="FILE_ID")

    report_parser = commands.add_parser(
        "report", help="run one report on a lake or an extract, changing neither"
    )
    report_commands = report_parser.add_subparsers(required=True, metavar="NAME")
    for name, job in discover_jobs().items():
        job_parser = report_commands.add_parser(
            name,
            help=job.__doc__.splitlines()[0].replace("%", "%%"),
            parents=[common_parser],
        )
        job_parser.add_argument(
            "--output",
            help="a new folder for the whole result as Parquet (default: show its start)",
        )
        job_parser.set_defaults(job=job)
    return parser.parse_args(argv)


def _run_stages(
    spark: SparkSession, options: argparse.Namespace
) -> Iterator[StageReport]:
    lake = Lake(spark, options.base)
    lake.prepare()
    if options.extract:
        inputs = PipelineInputs.from_extract(Extract(spark, options.extract))
    else:
        inputs = PipelineInputs.from_inbox(
            spark, options.inbox or lake.inbox, options.registry, options.legacy
        )
    inputs = replace(inputs, export_folder=options.export_to or lake.partners)

    if options.command == "send-back":
        yield send_back(
            lake,
            spark.createDataFrame(
                [(file_id,) for file_id in options.file_ids], "file_id string"
            ),
        )
    elif options.command == "rerun":
        yield rerun(lake, inputs)
    elif options.command == "restore":
        yield restore_contributors(lake)
    elif options.command == "reconcile":
        yield reconcile(lake, options.lots, inputs.export_folder)
    elif options.command == "run":
        yield from iter_stage_reports(lake, inputs)
    else:
        yield STAGES[options.command](lake, inputs)


def execute(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a command in an existing SparkSession, print the results, and return the exit status."""
    if options.command == "report":
        result_df = options.job(spark, options.base)
        if options.output:
            result_df.write.parquet(options.output)
        else:
            result_df.show(truncate=False)
        return 0
    all_ok = True
    for report in _run_stages(spark, options):
        print(report, *report.findings(), sep="\n    ")
        all_ok &= report.ok
    return 0 if all_ok else 1


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments and run the command in its own SparkSession."""
    options = parse_arguments(argv)
    with build_session(options.master) as spark:
        return execute(spark, options)
