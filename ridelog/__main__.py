"""Entry point for `python -m ridelog` and `spark-submit`."""

from ridelog.cli import main

if __name__ == "__main__":
    main()
