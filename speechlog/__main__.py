"""CLI entry point for ``python -m speechlog`` and ``spark-submit``."""

from speechlog.cli import main

if __name__ == "__main__":
    main()
