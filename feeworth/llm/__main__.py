"""Command-line entry point: `python -m feeworth.llm NAME --input FOLDER --output FOLDER`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from feeworth.llm import queries
from feeworth.session import build_session

COMMANDS = (
    queries.document_shards,
    queries.document_languages,
    queries.packed_sequences,
    queries.benchmark_leaks,
    queries.document_quality,
    queries.personal_data_spans,
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.document_licenses,
    queries.repaired_conversations,
    queries.similar_documents,
    queries.corpus_manifest,
)
# Commands that write additional output, mapped to the subdirectory it is written to.
EXTRA_OUTPUTS = {
    queries.document_shards: "shards",
    queries.benchmark_leaks: "benchmark",
    queries.corpus_manifest: "manifest",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query and write its result as Parquet to `<output>/<name>`, which must not exist yet."""
    parser = argparse.ArgumentParser(
        prog="feeworth.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--input", required=True, help="folder that holds documents.parquet"
        )
        subparser.add_argument("--output", required=True, help="folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    extra_subdir = EXTRA_OUTPUTS.get(args.query)
    options = {"output_dir": f"{args.output}/{extra_subdir}"} if extra_subdir else {}
    result_df = args.query(build_session(), args.input, **options)
    result_df.write.parquet(f"{args.output}/{args.query.__name__}")


if __name__ == "__main__":
    main()
