"""Entry point for `python -m vaultloom` and spark-submit."""

from vaultloom.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
