"""Run one corpus job over a folder of Parquet tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from shelfline.llm import jobs
from shelfline.session import build_session

JOBS = (
    jobs.quality_rule_verdicts,
    jobs.quality_scores,
    jobs.language_model_scores,
    jobs.near_duplicates,
    jobs.repeated_passage_removal,
    jobs.boilerplate_removal,
    jobs.benchmark_contamination,
    jobs.personal_data_spans,
    jobs.source_mix,
    jobs.token_checksums,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m shelfline.llm", description=__doc__
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument(
        "--source", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    jobs_by_name[args.job](build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
