"""Entry point for ``python -m herdline.llm`` and ``spark-submit``."""

from herdline.llm.cli import main

if __name__ == "__main__":
    main()
