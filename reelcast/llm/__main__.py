"""Entry point for ``python -m reelcast.llm`` and ``spark-submit``."""

from reelcast.llm.cli import main

if __name__ == "__main__":
    main()
