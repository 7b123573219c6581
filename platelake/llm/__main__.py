"""`python -m platelake.llm`, or the script to give to spark-submit."""

import sys

from platelake.cli import main
from platelake.llm.commands import COMMANDS

sys.exit(
    main(commands=COMMANDS, description="Jobs that prepare a text corpus for training.")
)
