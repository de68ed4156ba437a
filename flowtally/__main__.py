"""Entry point for ``python -m flowtally``; can also be passed to ``spark-submit``."""

from flowtally.cli.main import main

if __name__ == "__main__":
    main()
