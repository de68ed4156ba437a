"""``python -m flowtally.llm query <name> <data folder>``"""

from flowtally.cli.main import main
from flowtally.llm import queries

if __name__ == "__main__":
    main(command_groups={"query": (queries.__doc__, [queries])})
