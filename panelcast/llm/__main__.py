"""Command-line entry point: ``python -m panelcast.llm JOB --source FOLDER [--output FOLDER] [job options]``."""

from panelcast.__main__ import main
from panelcast.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
