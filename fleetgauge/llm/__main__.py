"""Run one corpus query over a data folder, and store its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from fleetgauge.llm import queries
from fleetgauge.session import build_session

QUERIES = (
    queries.near_duplicates,
    queries.repeated_passages,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.languages,
    queries.language_model_scores,
    queries.toxicity_scores,
    queries.contamination,
    queries.token_counts,
    queries.piece_encodings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser("fleetgauge.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = commands.add_parser(
            query.__name__, help=inspect.getdoc(query).split("\n")[0]
        )
        command.set_defaults(query=query)
        command.add_argument("data_dir", help="the folder with documents.parquet")
        command.add_argument("output", help="a new folder for the result")
        if query is queries.token_counts:
            command.add_argument(
                "--cache", help="the folder that keeps counts between runs"
            )

    options = vars(parser.parse_args(argv))
    query, master, output = map(options.pop, ("query", "master", "output"))
    query(build_session(master), **options).write.parquet(output)


if __name__ == "__main__":
    main()
