"""Run pipeline stages over a corpus in sequence, with checkpoints so that an interrupted run can resume.

Each stage writes a new Parquet directory, then a small manifest that points to it. A directory without a manifest
is left over from a failed attempt and is never read. A stage's scratch tables are deleted when it ends.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wattshed.files import FileSystemClient
from wattshed.llm.corpus import read_table
from wattshed.session import new_scratch_path, short_lived_scratch

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    input_dir: str,
    checkpoint_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Run the ``documents`` table in `input_dir` through the stages and return their persisted outputs by name.

    Outputs are written to `checkpoint_dir`, or to a new scratch directory by default. Completed stages are
    skipped, so the input must not change between runs. Raises ValueError if the checkpoints belong to different
    stages or a different input directory.
    """
    fs = FileSystemClient(spark)
    work_dir = (checkpoint_dir or new_scratch_path(spark, "stages")).rstrip("/")
    docs = read_table(spark, input_dir, "documents")
    source = input_dir.rstrip("/")
    results = {}
    for stage_number, (name, stage) in enumerate(stages, 1):
        manifest_path = f"{work_dir}/stage-{stage_number}.json"
        if not fs.exists(manifest_path):
            output_name = f"{name}-{uuid.uuid4().hex}"
            with short_lived_scratch():
                stage(spark, docs, input_dir).write.parquet(f"{work_dir}/{output_name}")
            fs.publish_text(
                manifest_path,
                json.dumps({"stage": name, "input": source, "output": output_name}),
            )
        manifest = json.loads(fs.read_text(manifest_path))
        if (manifest["stage"], manifest["input"]) != (name, source):
            raise ValueError(
                f"{manifest_path} records {manifest['stage']} of {manifest['input']}, not {name} of {source}"
            )
        source = manifest["output"]
        docs = results[name] = spark.read.parquet(f"{work_dir}/{source}")
    return results
