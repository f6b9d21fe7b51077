"""Run a corpus job from the command line: `python -m ridelog.llm JOB DATA_DIR`."""

from ridelog.cli import get_module_jobs, main
from ridelog.llm import queries

if __name__ == "__main__":
    main(offered=get_module_jobs(queries))
