"""Entry point for ``python -m riskloom.llm`` and ``spark-submit``."""

from riskloom.cli import main
from riskloom.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, program="riskloom.llm")
