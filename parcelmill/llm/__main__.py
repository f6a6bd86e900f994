"""Run a corpus query on a data directory and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from parcelmill.llm import queries
from parcelmill.session import build_session
from parcelmill.sources.parquet import write_parquet

_QUERIES = (
    queries.quality_ledger,
    queries.quality_rule_ablations,
    queries.quality_scores,
    queries.license_scan,
    queries.near_duplicate_groups,
    queries.repeated_span_removal,
    queries.benchmark_contamination,
    queries.source_mixture,
    queries.stratified_shards,
    queries.token_frames,
    queries.reply_ordered_chats,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="parcelmill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "data_dir", help="folder with the input tables as <name>.parquet"
        )
        subparser.add_argument("output", help="new Parquet folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    write_parquet(args.query(build_session(), args.data_dir), args.output)


if __name__ == "__main__":
    main()
