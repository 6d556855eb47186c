"""Run a corpus query and write the result to Parquet: ``python -m apolaris.llm page_articles corpus/ articles/``."""

import argparse

from apolaris.catalogue import discover_queries
from apolaris.session import build_session

if __name__ == "__main__":
    queries = discover_queries(["llm"])
    parser = argparse.ArgumentParser(
        "apolaris.llm", description="Run one step of corpus preparation."
    )
    parser.add_argument("name", choices=queries)
    parser.add_argument("data_dir", help="folder of Parquet tables")
    parser.add_argument("output", help="new folder for the result")
    options = parser.parse_args()
    queries[options.name](build_session(), options.data_dir).write.parquet(
        options.output
    )
