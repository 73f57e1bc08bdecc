"""Run one corpus job and save its result. See `python -m rosterline.llm --help`."""

from __future__ import annotations

import argparse

from rosterline.llm import jobs
from rosterline.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.line_dedup,
        jobs.near_duplicates,
        jobs.fingerprints,
        jobs.languages,
        jobs.personal_data,
        jobs.license_report,
        jobs.source_mix,
        jobs.shard_manifest,
        jobs.packed_pieces,
        jobs.nearest_vectors,
    )
}


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="python -m rosterline.llm",
        epilog="\n".join(f"{name}: {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet or embeddings.parquet"
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    args = parser.parse_args()
    JOBS[args.job](build_session(args.master), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
