"""``python -m bipush JOB DATA_DIR`` runs a built-in job."""

from __future__ import annotations

from collections.abc import Sequence

from bipush.cli import run_job
from bipush.jobs import discover_jobs


def main(argv: Sequence[str] | None = None) -> None:
    description = (
        "Run a job. Unless spark.bipush.uri is set, nothing leaves the cluster."
    )
    run_job("bipush", description, discover_jobs(), argv)


if __name__ == "__main__":
    main()
