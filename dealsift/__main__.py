"""CLI entry point for ``python -m dealsift``."""

from dealsift.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
