"""Run one corpus job with its production settings, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from instep.llm import queries
from instep.session import build_session

JOBS = {
    "shard": queries.shard_assignments,
    "repetition": queries.repetition_verdicts,
    "passages": queries.passage_removals,
    "boilerplate": queries.texts_without_boilerplate,
    "near-duplicates": queries.near_duplicate_groups,
    "pack": queries.packed_pieces,
    "mix": queries.source_mix,
    "toxicity": queries.toxicity_scores,
    "search": queries.nearest_embeddings,
    "extract": queries.page_texts,
    "audit-filters": queries.filter_interactions,
    "perplexity": queries.language_model_scores,
    "resample": queries.importance_sample,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="instep.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(job))
        subparser.add_argument("--input", required=True, help="the corpus folder")
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
