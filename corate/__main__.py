"""Entry point for ``python -m corate`` and ``spark-submit``."""

from corate.cli import main

if __name__ == "__main__":
    main()
