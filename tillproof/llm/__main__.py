"""Command-line entry point for corpus queries: ``python -m tillproof.llm QUERY DATA_DIR``."""

import sys

from tillproof.cli import main
from tillproof.llm import queries

COMMANDS = (
    queries.repetition_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.secret_findings,
    queries.token_round_trips,
    queries.token_length_totals,
    queries.packed_sequences,
)

if __name__ == "__main__":
    sys.exit(main(jobs={query.__name__: query for query in COMMANDS}))
