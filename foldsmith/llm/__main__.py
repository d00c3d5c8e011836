"""Entry point for `python -m foldsmith.llm`, which lists or runs the corpus jobs."""

from foldsmith.cli import main
from foldsmith.llm import jobs

if __name__ == "__main__":
    main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
