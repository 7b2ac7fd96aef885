"""Run a study as an end-to-end pipeline of exploration, transformation and training."""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from wattloom.functions.lines import ExportFormat
from wattloom.jobs.exploration import explore
from wattloom.jobs.training import CANDIDATE_LEARNERS, train_best
from wattloom.jobs.transformation import read_training_table, transform
from wattloom.models.base import Learner, evaluate
from wattloom.models.examples import FROM_TRAINING_TABLE, with_calendar_features
from wattloom.operators.cards import CardMetadata
from wattloom.operators.loaded_tables import as_readings
from wattloom.sources import files
from wattloom.sources.exports import list_files
from wattloom.sources.tables import create_small_dataframe
from wattloom.sources.workspace import scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """The result of a completed stage. ``run_id`` changes each time the stage is rerun."""

    name: str
    folder: str
    run_id: str
    outcome: dict
    resumed: bool


def run_stage(
    spark: SparkSession,
    output_dir: str,
    name: str,
    inputs: object,
    work: Callable[[str], dict],
) -> Stage:
    """Run ``work`` in the stage directory, unless it already completed with the same ``inputs``.

    ``inputs`` is a JSON-serialisable cache key that changes when the stage must be rerun. The
    completion marker is cleared before any output is modified, and populated only after all
    outputs are written. Scratch tables are removed when ``work`` exits.
    """
    stage_dir = f"{output_dir}/{name}"
    inputs = json.dumps(inputs)
    marker_path = f"{stage_dir}/stage.json"
    state = (
        files.read_json(spark, marker_path) if files.exists(spark, marker_path) else {}
    )
    resumed = state.get("inputs") == inputs
    log.info("Stage %s: %s", name, "finished earlier" if resumed else "starting")
    if not resumed:
        files.write_json(spark, marker_path, {})
        with scratch_scope():
            state = {
                "inputs": inputs,
                "outcome": work(stage_dir),
                "run_id": uuid.uuid4().hex,
            }
        files.write_json(spark, marker_path, state)
    return Stage(name, stage_dir, state["run_id"], state["outcome"], resumed)


def fingerprint(rows: DataFrame | None) -> list | None:
    """Return the row count and an order-independent checksum of a DataFrame."""
    if rows is None:
        return None
    checksum = F.sum(xxhash64("*").cast("decimal(38, 0)")).cast("string")
    return list(rows.agg(count("*"), checksum).first())


def run_study(
    spark: SparkSession,
    pattern: str,
    output_dir: str,
    metadata: CardMetadata = CardMetadata(),
    dictionary: DataFrame | None = None,
    form: ExportFormat = ExportFormat(),
    candidates: Sequence[Learner] = CANDIDATE_LEARNERS,
    file_sites: DataFrame | None = None,
) -> DataFrame:
    """Run all three stages on the export files matching ``pattern`` and return a per-stage report.

    The run resumes from the first stage that is incomplete or whose inputs have changed. The report
    contains each stage's output row count and, for training, the selected model's test metrics.

    ``file_sites`` maps ``file_name`` to ``site_id``, so that lags can span files. ``candidates``
    are linear or tree models, optionally from :func:`wattloom.models.tuning.tune`. They keep their
    hyperparameters and are trained on all features written by the transformation stage.
    """
    candidates = [learner.for_task(FROM_TRAINING_TABLE) for learner in candidates]

    def run_exploration(stage_dir: str) -> dict:
        totals = explore(spark, pattern, stage_dir, metadata, dictionary, form)
        return {
            "row_count": totals.where(col("output_name") == "readings")
            .first()
            .row_count
        }

    def run_transformation(stage_dir: str) -> dict:
        readings = as_readings(
            spark.read.parquet(f"{exploration.folder}/readings"), file_sites
        )
        card_metadata = replace(metadata, name=f"{metadata.name}_training_table")
        return {"row_count": transform(readings, stage_dir, card_metadata).count()}

    def run_training(stage_dir: str) -> dict:
        examples = with_calendar_features(
            read_training_table(spark, transformation.folder)
        )
        predictions = train_best(examples, stage_dir, candidates)
        metrics = evaluate(predictions)
        best_model_name = predictions.agg(F.max("model_name")).first()[0]
        return {
            "row_count": metrics["test_count"],
            "model_name": best_model_name,
            **metrics,
        }

    source_inputs = [
        fingerprint(list_files(spark, pattern)),
        fingerprint(dictionary),
        asdict(metadata),
    ]
    exploration = run_stage(
        spark,
        output_dir,
        "exploration",
        [*source_inputs, asdict(form)],
        run_exploration,
    )
    transformation_inputs = [exploration.run_id, fingerprint(file_sites)]
    transformation = run_stage(
        spark, output_dir, "transformation", transformation_inputs, run_transformation
    )
    hyperparameters = {
        learner.name: learner.hyperparameters() for learner in candidates
    }
    training = run_stage(
        spark,
        output_dir,
        "training",
        [transformation.run_id, hyperparameters],
        run_training,
    )

    report_fields = ("row_count", "model_name", "mae", "rmse", "r2")
    return create_small_dataframe(
        spark,
        (
            (
                stage_no,
                stage.name,
                stage.resumed,
                *map(stage.outcome.get, report_fields),
            )
            for stage_no, stage in enumerate((exploration, transformation, training), 1)
        ),
        "stage_no int, stage_name string, resumed boolean, row_count bigint, model_name string, "
        "mae double, rmse double, r2 double",
    )
