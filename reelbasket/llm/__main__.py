"""Entry point for ``python -m reelbasket.llm`` and ``spark-submit``."""

from reelbasket.llm.cli import main

if __name__ == "__main__":
    main()
