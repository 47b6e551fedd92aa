"""Command-line interface to run a job by name, query a warehouse, or list its unused folders."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery.jobs import Job, all_jobs
from smeltery.plans.gate import DeliveryBlockedError
from smeltery.plans.layers import list_stored_layers
from smeltery.plans.loads import LoadError
from smeltery.plans.publishing import register_warehouse, unused_folders
from smeltery.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# argparse options for each job parameter type. Unlisted types are parsed as strings.
ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
}

OPTION_HELP = {
    "target": "the warehouse to write to; by default the one that is read, or else a temporary one",
    "as_of": "the load time; by default now",
    "by_day": "partition the fact by order date",
    "resume": "continue the last load instead of starting a new one",
    "strict": "exit with status 1 if the newest delivery failed; on by default",
}


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def build_parser(now: datetime) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and an option per job parameter. ``--as-of`` defaults to ``now``."""
    parser = argparse.ArgumentParser(prog="smeltery", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="otherwise print this many rows",
    )

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="Run Spark SQL over a stored warehouse."
    )
    sql_parser.add_argument("warehouse")
    sql_parser.add_argument("statement")
    unused_parser = subparsers.add_parser(
        "unused", help="List the folders of superseded and failed loads."
    )
    unused_parser.add_argument("warehouse")

    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        job_parser = subparsers.add_parser(
            name, parents=[output_parser], help=summary, description=description
        )
        job_parser.add_argument(
            "folder", help="the delivered files, raw tables or warehouse to read"
        )
        for param in _get_job_parameters(job):
            job_parser.add_argument(
                "--" + param.name.replace("_", "-"),
                default={"as_of": now, "strict": True}.get(param.name, param.default),
                help=OPTION_HELP.get(param.name, "default: %(default)s"),
                **ARGPARSE_KWARGS_BY_TYPE.get(param.annotation, {}),
            )
    return parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "sql":
        register_warehouse(Warehouse(spark, args.warehouse))
        return spark.sql(args.statement)
    job = all_jobs()[args.command]
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_job_parameters(job)
    }
    if (
        "target" in job_kwargs
        and not job_kwargs["target"]
        and list_stored_layers(spark, args.folder)
    ):
        job_kwargs["target"] = args.folder
    return job(spark, args.folder, **job_kwargs)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Spark config comes from the usual sources, such as ``spark-submit``."""
    args = build_parser(datetime.now().replace(microsecond=0)).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("smeltery").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"smeltery {args.command}").getOrCreate()
    if args.command == "unused":
        for folder in unused_folders(Warehouse(spark, args.warehouse)):
            print(folder)
        return 0
    try:
        result = _run_job(spark, args)
    except (LoadError, DeliveryBlockedError) as error:
        log.error("%s", error)
        return 1
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0
