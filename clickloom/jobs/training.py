"""Jobs that train a model on a folder of sample files."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from clickloom.jobs.evaluation import evaluate_lines
from clickloom.jobs.models import ModelSource, get_source_paths, load_model
from clickloom.operators.batches import (
    Batch,
    FileGroups,
    group_files,
    store_batches,
    with_batch_ids,
)
from clickloom.operators.samples import drop_slots
from clickloom.operators.training import fit
from clickloom.plans.lineage import ScratchSpace, reliable_checkpoint
from clickloom.settings import DEFAULT_TRAINING, Training
from clickloom.sources.lines import LineSource, TextFile, resolve_line_source
from clickloom.sources.model_text import write_model
from clickloom.sources.sample_text import check_sample_lines
from clickloom.sources.storage import (
    Paths,
    check_no_path_overlap,
    check_outputs,
    subfolder,
)
from clickloom.sources.versions import Version, VersionedTable

# Small batches are parsed together to keep the cluster busy. These limits cap how far parsing runs
# ahead of training, which bounds cache and scratch space usage.
_PREFETCH_BYTES_PER_CORE = 512 * 2**20
_BATCHES_AHEAD = 256


class TrainingReport(NamedTuple):
    """A model and the number of batches and samples it was trained on."""

    model: DataFrame | None
    batches: int = 0
    samples: int = 0

    def after(
        self, batches: Sequence[Batch], training: Training, scratch: ScratchSpace
    ) -> TrainingReport:
        """Train on ``batches`` and return an updated report. Its model must be written before ``scratch`` closes."""
        model = fit(batches, self.model, training.settings, training.sharding, scratch)
        return TrainingReport(
            model,
            self.batches + len(batches),
            self.samples + sum(batch.size for batch in batches),
        )

    def made_durable(self) -> TrainingReport:
        return self._replace(model=reliable_checkpoint(self.model))


def train_model(
    spark: SparkSession,
    train: LineSource | Paths,
    model_folder: str,
    training: Training = DEFAULT_TRAINING,
    *,
    start_model: ModelSource | None = None,
    versions: VersionedTable | None = None,
    quarantine: str | None = None,
    replace: bool = False,
) -> TrainingReport:
    """Train on a folder's files in batches, ordered by file name, and write the model as text.

    With ``versions``, the model and progress are checkpointed after each batch. A restarted job
    reads only the remaining batches and produces the same model as an uninterrupted run.
    """
    source = resolve_line_source(spark, train)
    check_no_path_overlap(
        spark,
        [model_folder, quarantine, versions and versions.root],
        [source.path, get_source_paths(start_model)],
    )
    # A resumable run must tolerate quarantine output left by an earlier attempt.
    check_outputs(spark, [model_folder, None if versions else quarantine], replace)
    overwrite_quarantine = replace or versions is not None

    groups = group_files(
        source.files(), training.files_per_batch, training.max_batch_bytes
    )
    with ScratchSpace(spark) as model_scratch, ThreadPoolExecutor(1) as pool:
        if checkpoint := versions and versions.latest():
            groups, report = _resume_from_checkpoint(checkpoint, groups, training)
            start_model = None
        else:
            report = None
        # The initial model is not needed until the first samples are parsed, so load it concurrently.
        load = inheritable_thread_target(spark)(load_model)
        model_future = pool.submit(
            load,
            start_model,
            model_scratch,
            subfolder(quarantine, "model"),
            overwrite_quarantine,
        )

        for chunk in _chunk_file_groups(
            groups, _PREFETCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        ):
            with ScratchSpace(spark) as scratch:
                overwrite = overwrite_quarantine and 1 in chunk
                batches = load_batches(
                    source,
                    chunk,
                    training,
                    scratch,
                    subfolder(quarantine, "samples"),
                    overwrite,
                )
                report = report or TrainingReport(model_future.result())
                if versions:
                    for batch in batches:
                        report = _publish_checkpoint(
                            report.after([batch], training, scratch),
                            batch,
                            groups,
                            training,
                            versions,
                        )
                else:
                    report = report.after(batches, training, scratch).made_durable()
        report = (
            report
            or TrainingReport(model_future.result())
            .after([], training, model_scratch)
            .made_durable()
        )

    write_model(report.model, model_folder, replace)
    return report


def train_and_evaluate(
    spark: SparkSession,
    train: LineSource | Paths,
    model_folder: str,
    training: Training = DEFAULT_TRAINING,
    *,
    start_model: ModelSource | None = None,
    test: LineSource | Paths | None = None,
    result_folder: str | None = None,
    versions: VersionedTable | None = None,
    quarantine: str | None = None,
    replace: bool = False,
) -> tuple[TrainingReport, Row | None]:
    """Train and save a model, then evaluate it on ``test``, if given, without applying the blocklist."""
    if (test is None) != (result_folder is None):
        raise ValueError("evaluation needs both a test folder and a result folder")
    train_quarantine = subfolder(quarantine, "training")
    eval_quarantine = subfolder(quarantine, "evaluation")
    inputs = [get_source_paths(source) for source in (train, start_model, test)]
    check_outputs(
        spark, [model_folder, result_folder, eval_quarantine], replace, inputs
    )

    options = {
        "start_model": start_model,
        "versions": versions,
        "quarantine": train_quarantine,
        "replace": replace,
    }
    if test is None:
        return train_model(spark, train, model_folder, training, **options), None
    with ExitStack() as stack, ThreadPoolExecutor(1) as pool:
        # Training on batches sequentially leaves cores idle, so parse the test lines concurrently.
        enter_context = inheritable_thread_target(spark)(stack.enter_context)
        lines_future = pool.submit(
            enter_context, resolve_line_source(spark, test).checked(check_sample_lines)
        )
        report = train_model(spark, train, model_folder, training, **options)
        options = {
            "has_bias": training.settings.has_bias,
            "quarantine": eval_quarantine,
            "replace": replace,
        }
        return report, evaluate_lines(
            report.model, lines_future.result(), result_folder, **options
        )


def load_batches(
    source: LineSource,
    groups: FileGroups,
    training: Training,
    scratch: ScratchSpace,
    quarantine: str | None = None,
    replace: bool = False,
) -> list[Batch]:
    """Parse file groups into stored batches, dropping blocked slots. Groups with no samples are skipped."""
    with source.checked(
        check_sample_lines, [file for files in groups.values() for file in files]
    ) as lines:
        samples = lines.with_rows(with_batch_ids(lines.rows, groups)).set_aside(
            quarantine, replace, by=["batch_id"]
        )
        return store_batches(
            drop_slots(samples, training.blocked_slots), "batch_id", scratch
        )


def _chunk_file_groups(groups: FileGroups, max_bytes: int) -> Iterator[FileGroups]:
    chunk, chunk_bytes = {}, 0
    for batch_id, files in groups.items():
        chunk[batch_id] = files
        chunk_bytes += sum(file.size for file in files)
        if chunk_bytes >= max_bytes or len(chunk) == _BATCHES_AHEAD:
            yield chunk
            chunk, chunk_bytes = {}, 0
    if chunk:
        yield chunk


def _publish_checkpoint(
    report: TrainingReport,
    batch: Batch,
    groups: FileGroups,
    training: Training,
    versions: VersionedTable,
) -> TrainingReport:
    version = versions.publish(
        report.model,
        batch_id=batch.number,
        final_batch_id=max(groups),
        files=groups[batch.number],
        batches=report.batches,
        samples=report.samples,
        training=training.describe(),
    )
    return report._replace(model=version.rows)


def _resume_from_checkpoint(
    version: Version, groups: FileGroups, training: Training
) -> tuple[FileGroups, TrainingReport]:
    """Validate the checkpoint and return the remaining file groups and the restored training report."""
    metadata = version.notes
    if metadata["training"] != training.describe():
        raise ValueError(
            f"the stored run was started with other options: {metadata['training']}"
        )
    if groups.get(metadata["batch_id"]) != [
        TextFile(*file) for file in metadata["files"]
    ]:
        raise ValueError(
            f"the training files have changed since batch {metadata['batch_id']} was learnt"
        )
    remaining_groups = {
        batch_id: files
        for batch_id, files in groups.items()
        if batch_id > metadata["batch_id"]
    }
    return remaining_groups, TrainingReport(
        version.rows, metadata["batches"], metadata["samples"]
    )
