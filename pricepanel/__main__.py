"""Entry point for ``python -m pricepanel`` and ``spark-submit``."""

from pricepanel.cli import main

if __name__ == "__main__":
    main()
