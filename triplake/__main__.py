"""Entry point for ``python -m triplake`` and for ``spark-submit``."""

from triplake.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
