"""Five-stage pipeline that turns raw documents into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from instep.llm import pipeline

STAGES = [
    ("toxicity", pipeline.drop_toxic),
    ("line_dedup", pipeline.drop_boilerplate),
    ("simhash_near_dedup", pipeline.drop_near_copies),
    ("source_mixing", pipeline.mix_sources),
    ("packing", pipeline.pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Set ``work_dir`` to make the run resumable."""
    return pipeline.run_stages(spark, sf_dir, STAGES, work_dir)
