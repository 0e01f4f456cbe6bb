import sys

from threadmill.cli import main
from threadmill.llm.jobs import COMMANDS

if __name__ == "__main__":
    sys.exit(main(commands=COMMANDS))
