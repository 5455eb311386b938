"""``python -m bipush.llm JOB DATA_DIR`` applies a corpus operator to a directory of tables."""

from __future__ import annotations

from collections.abc import Sequence

from bipush.cli import run_job
from bipush.jobs import get_module_jobs
from bipush.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    run_job(
        "bipush.llm", "Apply an operator to a text corpus.", get_module_jobs(jobs), argv
    )


if __name__ == "__main__":
    main()
