"""Command-line interface for the corpus jobs: `python -m ratebook.llm JOB --source FOLDER`."""

import argparse
import inspect
from collections.abc import Sequence

from ratebook.llm import queries
from ratebook.session import build_session

JOBS = (
    queries.html_main_text,
    queries.license_scan,
    queries.pseudonymised_texts,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.language_model_scores,
    queries.line_dedup,
    queries.simhash_groups,
    queries.benchmark_overlap,
    queries.packed_documents,
    queries.source_divergence,
    queries.document_proofs,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either show its first rows or write the full result."""
    parser = argparse.ArgumentParser(prog="ratebook.llm")
    commands = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        command = commands.add_parser(
            job.__name__, help=summary, description=description
        )
        command.add_argument(
            "--source", required=True, help="folder of the corpus tables"
        )
        command.add_argument(
            "--output", help="new folder to write the result to, as Parquet"
        )
        command.set_defaults(job=job)
    options = parser.parse_args(argv)
    result = options.job(build_session(), options.source)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
