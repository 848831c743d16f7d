"""Run a training data job on a corpus directory and show or save the result."""

import argparse

from spinmart.llm import jobs
from spinmart.session import get_session

JOBS = (
    jobs.archive_pages,
    jobs.judge_page_urls,
    jobs.identify_languages,
    jobs.score_toxicity,
    jobs.fingerprint_documents,
    jobs.group_near_copies,
    jobs.group_embeddings,
    jobs.mix_sources,
    jobs.expand_conversations,
    jobs.encode_documents,
)


def main() -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser("spinmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.add_argument("--data", required=True, help="the corpus folder")
        subparser.add_argument(
            "--output", help="a new folder in which to save the result as Parquet"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args()
    result = args.job(get_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
