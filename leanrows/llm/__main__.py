"""Command-line interface for the corpus queries: ``python -m leanrows.llm query <name> --input <tables>``."""

import sys

from leanrows.cli import main
from leanrows.cli.queries import build_query_command
from leanrows.llm import queries

COMMANDS = [
    build_query_command({query.__name__: query for query in queries.ALL_QUERIES})
]

if __name__ == "__main__":
    sys.exit(main(commands=COMMANDS))
