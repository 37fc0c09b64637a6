"""CLI entry point for ``spark-submit``, which requires a script file."""

from isotherm.cli import main

if __name__ == "__main__":
    main()
