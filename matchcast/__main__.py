"""CLI entry point for ``python -m matchcast`` and ``spark-submit``."""

from matchcast.cli import main

if __name__ == "__main__":
    main()
