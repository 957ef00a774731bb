"""Entry point for ``spark-submit``. Takes a command and its options as arguments."""

from dealsift.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
