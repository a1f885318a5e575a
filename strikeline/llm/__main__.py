"""Command-line interface for the corpus reports: ``python -m strikeline.llm REPORT --input DATA --output TABLE``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from strikeline.llm import queries
from strikeline.llm.staging import write_and_reload
from strikeline.session import build_session
from strikeline.sources.files import HadoopFileSystem

REPORTS = {
    "quality": queries.quality_verdicts,
    "languages": queries.predicted_languages,
    "licenses": queries.license_findings,
    "near-duplicates": queries.near_duplicates,
    "repeats": queries.repeated_bytes,
    "mix": queries.source_mix,
    "pieces": queries.piece_ids,
    "proofs": queries.membership_proofs,
    "spellings": queries.spelling_variants,
    "perplexity": queries.language_model_scores,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus report and write the result to a new Parquet table."""
    parser = argparse.ArgumentParser(
        prog="python -m strikeline.llm",
        description="\n".join(
            f"{name:16} {report.__doc__.splitlines()[0]}"
            for name, report in REPORTS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument(
        "--input", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the table to write, which must not exist yet"
    )
    args = parser.parse_args(argv)

    spark = build_session()
    if HadoopFileSystem(spark).exists(args.output):
        parser.error(f"{args.output} exists already")
    result = write_and_reload(REPORTS[args.report](spark, args.input), args.output)
    print(f"{result.count()} rows are in {args.output}")


if __name__ == "__main__":
    main()
