"""Command-line interface with one subcommand per function in ``commands`` and one option per parameter."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException

from dealsift.commands import COMMANDS, CRAWLS, MONITORS
from dealsift.operators.scorer import ModelError
from dealsift.session import build_session

# Option definitions are shared, so an option has the same meaning in every command.
OPTIONS = {
    "pages": {"help": "Parquet fetch log"},
    "files": {
        "help": "snapshot files: a Parquet table of them, or a folder of *.json files"
    },
    "records": {"help": "Parquet table of raw records"},
    "leads": {"help": "cleaned leads, as Parquet or CSV"},
    "lines": {
        "help": "scored leads to load: a Parquet table of staged lines, or CSV files"
    },
    "csv": {"help": "folder of lead CSV files, each with a header"},
    "dumps": {"help": "folder of *.json, *.jsonl or *.ndjson files with raw records"},
    "requests": {"help": "Parquet log of search requests"},
    "outbox": {"help": "root folder of the saved searches and their alerts"},
    "sites": {"help": "Parquet list of the news sites"},
    "snapshots": {"help": "output folder of the scrape command"},
    "source": {"help": "Parquet file or folder to read as a stream"},
    "tables": {"help": "folder with the input tables as <name>.parquet"},
    "output": {"help": "folder that gets a new version with the results"},
    "store": {"help": "root folder of the lead table, the archive and the models"},
    "initial_leads": {
        "help": "Parquet leads that the table starts with; they are read in place"
    },
    "initial_archive": {
        "help": "Parquet archive that the store starts with; a large one is copied into buckets"
    },
    "checkpoint": {"help": "folder where the stream keeps its progress"},
    "interval": {
        "help": "keep running, with a micro-batch every INTERVAL, such as '1 minute'"
    },
    "files_per_batch": {
        "type": int,
        "help": "work a backlog off in steps of about this many files",
    },
    "json_folder": {
        "action": "store_true",
        "help": "the arriving files are *.json snapshots, not Parquet",
    },
    "crawls": {
        "choices": list(CRAWLS),
        "help": "only the site crawls, or only browser pages (default: all)",
    },
    "trust_file_times": {
        "action": "store_true",
        "help": "take a log file of the same size and time as unchanged",
    },
    "legacy": {"action": "store_true", "help": "apply the older rules"},
    "saved_model": {
        "action": "store_true",
        "help": "score with the last saved model instead of training",
    },
    "data_files": {
        "type": int,
        "help": "how many files to write (default: by the table's size)",
    },
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "the run's wall-clock time (default: now)",
    },
    "run_date": {"type": date.fromisoformat, "help": "the run's date (default: today)"},
    "through": {
        "type": date.fromisoformat,
        "help": "the last day that is complete (default: yesterday)",
    },
    "sector": {},
    "funding_round": {},
    "city": {},
    "lead_priority": {},
    "min_score": {"type": int},
    "page": {"type": int},
    "page_size": {"type": int},
    "lead_id": {},
    "article_url": {},
    "url": {
        "help": "JDBC URL; pass user and password as --conf spark.dealsift.jdbc.user=..."
    },
    "table": {"help": "name of the database table"},
    "kind": {"choices": list(MONITORS)},
    "name": {"help": "a query that list-queries shows"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dealsift",
        description="Turn startup-funding news into ranked sales leads.",
    )
    parser.add_argument(
        "--master", help="Spark master (default: that of spark-submit, else local)"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **kwargs,
                **OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger = logging.getLogger("dealsift")
    logger.setLevel(logging.INFO)
    spark_conf = dict(setting.partition("=")[::2] for setting in args.pop("conf"))
    spark = build_session(args.pop("master"), spark_conf)
    try:
        args.pop("command")(spark, **args)
    except (AnalysisException, FileNotFoundError, LookupError, ModelError) as error:
        logger.error("%s", error)
        return 1
    return 0
