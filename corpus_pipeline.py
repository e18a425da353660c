"""Filter, deduplicate, mix and pack raw documents into training sequences.

spark-submit --conf spark.checkpoint.dir=hdfs:///work corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cashtide import build_session
from cashtide.llm.frames import materialise_and_cleanup
from cashtide.llm.jobs import (
    duplicate_stage,
    language_stage,
    mixing_stage,
    pack_stage,
    read_corpus_table,
    toxicity_stage,
)

STAGES = [
    ("language", language_stage),
    ("toxicity", toxicity_stage),
    ("near_duplicates", duplicate_stage),
    ("mixing", mixing_stage),
    ("packing", pack_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the segments of the packed sequences.

    Each stage's output is checkpointed as Parquet in the session's shared directory and read back by the
    next stage, so losing an executor only reruns tasks of the current stage. Once the output is written,
    the stage's intermediate tables and the previous checkpoint are removed.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = materialise_and_cleanup(partial(stage, spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.remove()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
