"""Run a predefined corpus query and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from quadpulse.llm import queries
from quadpulse.session import build_session
from quadpulse.sources.scratch import clear_scratch

QUERIES = {
    "language": queries.language_ids,
    "quality": queries.quality_scores,
    "toxicity": queries.toxicity_scores,
    "line-dedup": queries.line_dedup,
    "jaccard-join": queries.jaccard_classes,
    "embedding-dedup": queries.embedding_duplicates,
    "neighbours": queries.nearest_neighbours,
    "bpe": queries.bpe_round_trip,
    "token-counts": queries.token_counts,
    "packing": queries.length_buckets,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quadpulse.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument("--to", required=True, help="a new folder to write to")
    args = parser.parse_args(argv)
    spark = build_session()
    with clear_scratch(spark):
        QUERIES[args.query](spark, args.data).write.parquet(args.to)


if __name__ == "__main__":
    main()
