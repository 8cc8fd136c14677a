"""CLI entry point for the corpus jobs: ``python -m jobtide.llm JOB DATA``."""

from jobtide.cli import main
from jobtide.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
