"""Entry point for ``python -m forkprint`` and ``spark-submit``."""

from forkprint.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
