"""CLI entry point. Run ``python -m orderlake``, or pass this file to ``spark-submit``."""

from orderlake.cli import main

if __name__ == "__main__":
    main()
