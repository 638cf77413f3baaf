"""Entry point for ``python -m bandwatch`` and ``spark-submit``."""

from bandwatch.cli import main

if __name__ == "__main__":
    main()
