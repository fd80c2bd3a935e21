"""CLI entry point for ``python -m riskpanel`` and ``spark-submit``."""

from riskpanel.cli import main

if __name__ == "__main__":
    main()
