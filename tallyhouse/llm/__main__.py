"""Entry point for ``python -m tallyhouse.llm`` and ``spark-submit``."""

from tallyhouse.cli import main
from tallyhouse.llm.jobs import COMMANDS

if __name__ == "__main__":
    main(commands=COMMANDS, program="tallyhouse.llm")
