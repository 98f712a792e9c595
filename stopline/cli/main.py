"""Parse CLI arguments, run the selected command, and display or save its result."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stopline.cli import batch, live, reports
from stopline.session import build_session
from stopline.sources.storage import StageScope

# Shared argparse settings. Each command's signature determines which options it accepts and their defaults.
OPTIONS = {
    "source": {
        "help": "a folder that Parquet files arrive in, or kafka://servers/topic for frames"
    },
    "registry": {
        "nargs": "+",
        "help": "the registry's folder, then the targets of later jobs on it, oldest first",
    },
    "store": {"help": "the document store"},
    "archive": {"help": "the archive of frame records"},
    "rejects": {"help": "the table of unusable records; by default beside the store"},
    "target": {"help": "the folder to write to"},
    "checkpoint": {
        "help": "the folder in which the stream keeps its progress and state"
    },
    "every": {
        "help": "keep running, with a batch this often, such as '2 seconds'; 'once' works off the backlog"
    },
    "batch_limit": {
        "type": int,
        "help": "the most Kafka records, or MiB of files, in one batch",
    },
    "to": {"help": "kafka://servers/topic"},
    "footage": {
        "help": "a Parquet table of frame files, or with --pictures a folder of <camera>/<number> pictures"
    },
    "pictures": {
        "action": "store_true",
        "help": "the footage is a folder of picture files",
    },
    "light": {"help": "the light to send with picture files"},
    "first_offset": {
        "type": int,
        "help": "the offset to start from, when adding to a topic",
    },
    "signals": {"help": "the Parquet log of signal changes"},
    "edits": {"help": "the Parquet table of submitted edits"},
    "readings": {"help": "the Parquet table of raw plate readings"},
    "exports": {"help": "the folder of text exports, or a jdbc: URL"},
    "export": {"help": "the JSON-lines export of a document store"},
    "dialect": {"choices": ["json", "csv"], "help": "the format of the exports"},
    "model": {"help": "the folder of a trained plate reader"},
    "recognizer": {
        "help": "module:function that loads your own plate recogniser on an executor"
    },
    "decoder": {
        "type": resolve_name,
        "help": "module:function that turns bytes other than PNG into RGB pixels",
    },
    "encoder": {
        "type": resolve_name,
        "help": "module:function that turns RGB pixels into bytes, instead of PNG",
    },
    "busy_cameras": {
        "nargs": "+",
        "help": "cameras whose frames are shared among several cores",
    },
    "fields": {"help": "the edit as JSON, with the columns of registry_edits"},
    "violation_id": {"help": "the document's id"},
    "file": {"help": "the file to write"},
    "ids": {"nargs": "+", "help": "only these documents"},
    "loose_files": {
        "action": "store_true",
        "help": "also write every picture as a file",
    },
    "camera": {"help": "only this camera"},
    "group": {"help": "only this camera group"},
    "color": {"help": "only cars of this colour"},
    "license_part": {"help": "only licences that contain this text"},
    "between": {
        "type": int,
        "nargs": 2,
        "metavar": "MILLIS",
        "help": "only these epoch times, both included",
    },
    "limit": {"type": int, "help": "how many documents; 0 means all"},
    "view": {"choices": sorted(reports.VIEWS), "help": "what kind of table it is"},
    "table": {"help": "the folder that the job writes to"},
    "name": {
        "choices": sorted(reports.QUERIES),
        "metavar": "NAME",
        "help": "one of the queries below",
    },
    "tables": {"help": "a folder that holds each table as <name>.parquet"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per command function."""
    parser = argparse.ArgumentParser(
        prog="stopline", description="Road-camera analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*live.COMMANDS, *batch.COMMANDS, *reports.COMMANDS):
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        _add_options(subparser, command)
        if command is reports.query:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = "\n".join(
                f"{name}\n    {query.__doc__}"
                for name, query in reports.QUERIES.items()
            )
        if command in reports.COMMANDS:
            subparser.add_argument(
                "--output",
                help="write the whole result here as Parquet instead of showing it",
            )
            subparser.add_argument(
                "--rows", type=int, default=50, help="how many rows to show"
            )
    return parser


@StageScope.around
def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command selected by ``argv``, creating a SparkSession if none is provided."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    output_path = args.pop("output", None)
    num_rows = args.pop("rows", None)
    if args.get("every") == "once":
        args["every"] = None
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stopline").setLevel(logging.INFO)

    result = command(spark or build_session(f"stopline {command.__name__}"), **args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(num_rows, truncate=60)


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    for name, parameter in inspect.signature(command).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}", **OPTIONS[name], **kwargs
            )
