"""Turns raw documents into training text: five stages, each written before the next reads it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from streetflow.llm.benchmark_leaks import drop_leaks
from streetflow.llm.language_codes import drop_undetermined
from streetflow.llm.near_duplicates import keep_one_of_each
from streetflow.llm.piece_tokens import add_pieces
from streetflow.llm.pseudonyms import hide_personal_data
from streetflow.llm.store import read_table
from streetflow.session import run_dir

# Each function takes (spark, docs, data_dir) and returns the documents it keeps.
STAGES = [
    ("languages", drop_undetermined),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_leaks),
    ("personal data", hide_personal_data),
    ("pieces", add_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return what the last one wrote."""
    docs, out = read_table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(out, name.replace(" ", "_"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
