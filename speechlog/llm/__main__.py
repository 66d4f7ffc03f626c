"""Apply one corpus operator to a corpus folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from speechlog.llm import queries
from speechlog.session import build_session

COMMANDS = (
    queries.page_archive,
    queries.page_texts,
    queries.document_languages,
    queries.toxicity_scores,
    queries.quality_ledger,
    queries.near_copy_classes,
    queries.benchmark_contamination,
    queries.source_mix,
    queries.chat_perspectives,
    queries.token_store_manifest,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="python -m speechlog.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for query in COMMANDS:
        name = query.__name__.replace("_", "-")
        help_text = query.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--corpus", required=True, help="the folder with the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
