"""Entry point for `python -m foldsmith` and `spark-submit`."""

from foldsmith.cli import main

if __name__ == "__main__":
    main()
