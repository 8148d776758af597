"""Entry point for ``python -m reelbasket`` and ``spark-submit``."""

from reelbasket.cli import main

if __name__ == "__main__":
    main()
