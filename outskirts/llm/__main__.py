"""Run a corpus job from the command line: ``python -m outskirts.llm --help``."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from outskirts import cli
from outskirts.llm import jobs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the named job, and save its result or show its first rows."""
    cli.main(argv, spark, cli.get_module_jobs(jobs))


if __name__ == "__main__":
    main()
