"""The command line: list the ready-made jobs, or run one."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence

from wearline.queries import Query, catalog
from wearline.session import get_session, remove_intermediates
from wearline.sources.files import write_parquet


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Query] | None = None
) -> None:
    """Run the CLI. ``queries`` defaults to the fleet job catalog."""
    parser, queries = _build_parser(), queries or catalog()
    args = parser.parse_args(argv)
    if args.command == "list":
        summaries = {
            name: inspect.getdoc(query).splitlines()[0]
            for name, query in queries.items()
        }
        print(
            "".join(f"{name:26}{summaries[name]}\n" for name in sorted(summaries)),
            end="",
        )
        return

    if args.name not in queries:
        parser.error(f"there is no job {args.name!r}; see 'wearline list'")
    query = queries[args.name]
    options = dict(args.options)
    valid_options = list(inspect.signature(query).parameters)[2:]
    if unknown_options := sorted(set(options) - set(valid_options)):
        parser.error(
            f"{args.name} takes the options {valid_options}, not {unknown_options}"
        )

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wearline").setLevel(logging.INFO)
    result = query(get_session(), args.tables, **options)
    if args.result:
        write_parquet(result, args.result)
    else:
        result.show()
    if args.clean_up:
        remove_intermediates(result.sparkSession)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wearline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every job")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("name")
    run_parser.add_argument("tables", help="the folder of the Parquet tables")
    run_parser.add_argument(
        "options",
        nargs="*",
        type=_parse_option,
        metavar="NAME=VALUE",
        help="the job's own options, such as out=FOLDER, user_id=7 or strict=true",
    )
    run_parser.add_argument(
        "--result", help="a new folder for the result; by default its start is shown"
    )
    run_parser.add_argument(
        "--clean-up",
        action="store_true",
        help="delete the run's intermediate results at its end",
    )
    return parser


def _parse_option(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to the raw string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
