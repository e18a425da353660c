"""Command-line entry point for the corpus jobs: ``python -m cashtide.llm JOB --data FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from cashtide.llm import jobs
from cashtide.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.archived_pages,
        jobs.url_verdicts,
        jobs.document_languages,
        jobs.toxicity_scores,
        jobs.quality_scores,
        jobs.deduplicated_lines,
        jobs.spelling_variants,
        jobs.text_duplicates,
        jobs.embedding_duplicates,
        jobs.nearest_embeddings,
        jobs.benchmark_matches,
        jobs.source_mix,
        jobs.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and write or show its result."""
    parser = argparse.ArgumentParser(
        prog="cashtide.llm",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="\n".join(
            f"{name}: {inspect.getdoc(job)}" for name, job in JOBS.items()
        ),
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", help="new folder for the result (default: print the first rows)"
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    args = parser.parse_args(argv)
    result_df = JOBS[args.job](build_session(args.master), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
