"""Entry point for ``python -m strikeline`` and ``spark-submit``."""

from strikeline.cli import main

if __name__ == "__main__":
    main()
