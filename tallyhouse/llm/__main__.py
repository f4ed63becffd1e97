"""Run one corpus query over a folder of tables and store its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from tallyhouse.llm import queries
from tallyhouse.session import build_session, get_submitted_settings
from tallyhouse.sources.scratch import temporary_pins

QUERIES = (
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.archived_pages,
    queries.near_duplicates,
    queries.token_counts,
    queries.chat_windows,
    queries.packed_pieces,
    queries.document_languages,
    queries.embedding_neighbours,
    queries.without_boilerplate,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m tallyhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--data-dir", required=True, help="folder of <table>.parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(args.query.__name__, get_submitted_settings())
    with temporary_pins():
        args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
