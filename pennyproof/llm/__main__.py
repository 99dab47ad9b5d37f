"""Apply one training-data operator to the tables of a folder, and write its whole result as Parquet."""

import argparse
import json
from collections.abc import Sequence
from pathlib import Path

from pennyproof.llm import queries
from pennyproof.session import build_session


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


# Maps each job to its command-line options.
JOBS = {
    queries.quality_verdicts: {},
    queries.quality_scores: {},
    queries.languages: {},
    queries.token_counts: {
        "--vocabulary": {"help": "a .tiktoken file or a list of word pieces"}
    },
    queries.duplicate_classes: {},
    queries.texts_without_repeats: {},
    queries.benchmark_leaks: {},
    queries.source_mixture: {},
    queries.shard_manifest: {
        "--shards": {"type": int, "default": queries.SHARDS, "help": "how many shards"}
    },
    queries.chat_transcripts: {
        "--tools": {
            "type": _json_file,
            "required": True,
            "help": "a JSON file with the schema of each tool by name",
        }
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser("python -m pennyproof.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, options in JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument(
            "data_dir",
            metavar="DATA",
            help="folder with the tables, each as <table>.parquet",
        )
        subparser.add_argument(
            "target", metavar="TARGET", help="new folder for the result"
        )
        for flag, settings in options.items():
            subparser.add_argument(flag, **settings)
        subparser.set_defaults(job=job)
    args = vars(parser.parse_args(argv))
    job, target = args.pop("job"), args.pop("target")
    job(build_session(), **args).write.parquet(target)


if __name__ == "__main__":
    main()
