"""CLI entry point: ``python -m tallyhouse --help``."""

from tallyhouse.cli.main import main

if __name__ == "__main__":
    main()
