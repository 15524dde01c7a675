"""Run one corpus job over a directory of Parquet tables and write the full result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tallyhouse.llm import queries
from tallyhouse.session import build_session

JOBS = {
    "toxicity": queries.toxicity_scores,
    "line-dedup": queries.deduplicated_lines,
    "warc": queries.archive_round_trip,
    "quality-classifier": queries.quality_scores,
    "pii": queries.personal_data,
    "near-dedup": queries.near_duplicates,
    "quality-rules": queries.cleaning_verdicts,
    "token-counts": queries.word_piece_counts,
    "decontamination": queries.benchmark_overlap,
    "bpe": queries.bpe_round_trip,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    job_help = "\n".join(f"{name}: {job.__doc__}" for name, job in JOBS.items())
    parser = argparse.ArgumentParser(
        "tallyhouse.llm",
        description=__doc__,
        epilog=job_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and what else the job reads",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder to write the result to, as Parquet",
    )
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
