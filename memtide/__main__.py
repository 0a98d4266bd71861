"""Entry point for ``python -m memtide`` and ``spark-submit``."""

from memtide.cli import main

if __name__ == "__main__":
    main()
