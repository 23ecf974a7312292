"""Entry point for ``python -m herdline`` and ``spark-submit``."""

from herdline.cli import main

if __name__ == "__main__":
    main()
