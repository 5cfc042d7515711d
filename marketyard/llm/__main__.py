"""CLI entry point: `python -m marketyard.llm <job> --input <folder> [--save <folder>]`."""

from marketyard.cli import get_module_jobs, main
from marketyard.llm import jobs

if __name__ == "__main__":
    main(offered=get_module_jobs(jobs))
