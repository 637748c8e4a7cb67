"""Run a corpus job: ``python -m pricepanel.llm <command>``."""

from pricepanel.llm.cli import main

if __name__ == "__main__":
    main()
