"""Test retries of tasks that fail after producing all their output, including files. The documents are synthetic."""

from __future__ import annotations

import multiprocessing
from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor

import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from strikeline.llm import queries
from strikeline.session import build_session
from tests.llm.corpus import (
    to_documents_table,
    replace_words,
    normalize_rows,
    generate_sentence,
)

RETRY_QUERIES = (queries.stored_token_ids, queries.repeated_bytes, queries.piece_ids)


def run_calmly_and_with_failures(folder: str) -> list[list[list[str]]]:
    """Run the queries normally, then with injected task failures.

    Requires a separate process because the shared test session does not retry tasks.
    """
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": f"{folder}/shared",
    }
    spark = build_session("local[4,2]", spark_conf)
    map_in_arrow = DataFrame.mapInArrow
    spark.sparkContext.setLogLevel("OFF")

    def map_with_injected_failure(df, task, schema):
        def fail_first_attempt(batches):
            yield from task(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("lost")

        return map_in_arrow(df, fail_first_attempt, schema)

    results = []
    for mapper in (map_in_arrow, map_with_injected_failure):
        DataFrame.mapInArrow = mapper
        with ThreadPoolExecutor() as pool:
            results.append(
                list(
                    pool.map(
                        lambda query: normalize_rows(query(spark, folder).collect()),
                        RETRY_QUERIES,
                    )
                )
            )
    spark.stop()
    return results


def test_task_retries_do_not_change_results(tmp_path):
    texts = [
        *(generate_sentence(200, n % 20) for n in range(30)),
        replace_words(generate_sentence(200, 15), 1, 0),
        generate_sentence(8000, "long"),
        None,
    ]
    pq.write_table(to_documents_table(enumerate(texts)), tmp_path / "documents.parquet")
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        baseline, retried = pool.submit(
            run_calmly_and_with_failures, str(tmp_path)
        ).result()
    assert retried == baseline and all(len(rows) == len(texts) for rows in baseline)
    shard_file_counts = sorted(
        len(list(ids_dir.glob("*.bin")))
        for ids_dir in tmp_path.glob("shared/token-store-*/ids")
    )
    # This small input uses the minimum shard count, and each failed attempt leaves one orphaned file.
    assert shard_file_counts == [2, 4]
