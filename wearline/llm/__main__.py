"""CLI entry point for the corpus queries: ``python -m wearline.llm``."""

from wearline.cli import main
from wearline.llm import queries
from wearline.queries import discover_queries

if __name__ == "__main__":
    main(queries=discover_queries(queries))
