"""Entry point for ``python -m plantroom`` and ``spark-submit``."""

from plantroom.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
