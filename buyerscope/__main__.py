"""Entry point for ``python -m buyerscope`` and ``spark-submit``."""

from buyerscope.cli import main

if __name__ == "__main__":
    main()
