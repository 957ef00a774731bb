"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate, mix and pack.

Each stage takes a SparkSession, the previous stage's output DataFrame, and the input table directory.
"""

from pyspark.sql import DataFrame, SparkSession

from dealsift.llm.corpus import working_space
from dealsift.llm.queries import (
    decontaminate,
    deduplicate,
    filter_quality,
    mix_domains,
    pack_tokens,
)
from dealsift.sources.scratch import materialize
from dealsift.sources.tables import table_path

STAGES = [
    ("quality_filter", filter_quality),
    ("near_deduplication", deduplicate),
    ("decontamination", decontaminate),
    ("domain_mixing", mix_domains),
    ("token_packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences.

    Each stage's output is materialized as Parquet under ``spark.checkpoint.dir``, so losing an executor recomputes
    at most part of one stage. The first stage drops null and empty texts. Duplicate rows are removed during
    deduplication, which keeps the smallest id. Very long texts are evaluated in full and split only for packing.
    Extra columns pass through every stage except the last, and an empty table produces no sequences.
    """
    docs_df = spark.read.parquet(table_path(sf_dir, "documents"))
    *filter_stages, (_, last_stage) = STAGES
    with working_space(spark) as persist_result:
        for _, stage in filter_stages:
            docs_df = materialize(stage(spark, docs_df, sf_dir))
        return persist_result(last_stage(spark, docs_df, sf_dir))
