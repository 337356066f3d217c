"""Run a predefined corpus query and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.llm import queries
from tillhouse.session import build_session

COMMANDS = {
    "articles": queries.page_articles,
    "toxicity": queries.document_toxicity,
    "quality": queries.document_quality,
    "likelihoods": queries.document_likelihoods,
    "near-duplicates": queries.near_duplicate_documents,
    "near-duplicate-embeddings": queries.near_duplicate_embeddings,
    "nearest-embeddings": queries.nearest_embeddings,
    "chats": queries.formatted_chats,
    "mix": queries.source_mix,
    "tokens": queries.document_tokens,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm", description=__doc__
    )
    parser.add_argument("query", choices=COMMANDS)
    parser.add_argument(
        "folder", help="where the corpus tables are, as <table>.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    result = COMMANDS[args.query](spark or build_session(), args.folder)
    result.write.parquet(args.output)


if __name__ == "__main__":
    main()
