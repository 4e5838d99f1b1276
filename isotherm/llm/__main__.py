"""Run a text job over a folder: `python -m isotherm.llm JOB INPUT OUTPUT`."""

from argparse import ArgumentParser

from pyspark.sql import SparkSession

from isotherm.llm import derivatives, plans, warc
from isotherm.session import build_session

PLANS = {
    "language-id": plans.language_id,
    "toxicity": plans.toxicity_scores,
    "line-dedup": plans.line_dedup,
    "substring-dedup": plans.substring_dedup,
    "simhash-dedup": plans.simhash_dedup,
    "embedding-dedup": plans.embedding_dedup,
    "neighbours": plans.nearest_neighbours,
    "mixing": plans.source_mixing,
    "packing": plans.sequence_packing,
}
DERIVATIVES_COMMAND = "warc-derivatives"


def run(spark: SparkSession, job: str, input_dir: str, output_dir: str) -> None:
    """Generate WARC derivatives, or run the named plan and write its result as Parquet."""
    if job == DERIVATIVES_COMMAND:
        warc.write_records(
            derivatives.derive_records(warc.read_records(spark, input_dir)), output_dir
        )
    else:
        PLANS[job](spark, input_dir).write.parquet(output_dir)


if __name__ == "__main__":
    parser = ArgumentParser(prog="isotherm.llm", description=__doc__)
    parser.add_argument("job", choices=[DERIVATIVES_COMMAND, *PLANS])
    parser.add_argument(
        "input", help="the folder that holds the WARC files or the tables"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.job, args.input, args.output)
