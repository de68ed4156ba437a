"""I/O for edge-list files and the partitioned in-degree counts derived from them."""

import logging
import posixpath
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import TypeVar
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.text import or_empty
from flowtally.plans.actions import run_concurrently
from flowtally.plans.scratch import materialize
from flowtally.sources.files import create_empty_df
from flowtally.sources.filesystem import exists, list_subfolders

log = logging.getLogger(__name__)

Result = TypeVar("Result")

_PARTITION_PREFIX = "dataset="
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMPRESSION_EXTENSIONS = (".gz", ".bz2")
_READ_ERROR_MARKERS = (
    "FAILED_READ_FILE",
    "PATH_NOT_FOUND",
    "AccessDenied",
    "Permission denied",
)


def _get_read_failure_reason(error: Exception) -> str:
    """Return the message line describing a read failure; re-raise any other error."""
    for line in str(error).splitlines():
        if any(marker in line for marker in _READ_ERROR_MARKERS):
            return line
    raise error


def _skip_if_unreadable(name: str, work: Callable[[], Result]) -> list[Result]:
    """Return ``[work()]``, or log a warning and return an empty list on a read failure."""
    try:
        return [work()]
    except (PySparkException, Py4JJavaError) as error:
        log.warning(
            "%s is unreadable and is left out: %s",
            name,
            _get_read_failure_reason(error),
        )
        return []


@dataclass(frozen=True)
class EdgeFiles:
    """Input ``paths`` by dataset. Unreadable datasets are skipped entirely; others are unaffected."""

    spark: SparkSession
    paths: Mapping[str, Sequence[str]]

    def _lines(self, name: str) -> DataFrame:
        text_df = self.spark.read.text(list(self.paths[name]))
        return text_df.select(
            F.lit(name).alias("dataset"), F.col("value").alias("line")
        )

    def each(
        self, work: Callable[[DataFrame], Result], in_turn: bool = False
    ) -> dict[str, Result]:
        """Apply ``work`` to each dataset's ``dataset, line`` rows, concurrently unless ``in_turn``.

        ``work`` must finish all reads before it returns. A dataset with any unreadable part is
        logged and omitted from the result.
        """

        def process_dataset(name: str) -> tuple[str, Result]:
            return name, work(self._lines(name))

        tasks = [
            partial(_skip_if_unreadable, name, partial(process_dataset, name))
            for name in self.paths
        ]
        outcomes = (
            [task() for task in tasks]
            if in_turn
            else run_concurrently(self.spark, tasks)
        )
        return dict(result for outcome in outcomes for result in outcome)

    def compute(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` to the lines of all readable datasets and materialize the result.

        Runs as a single job, falling back to one job per dataset if a file is unreadable.
        """
        empty_df = create_empty_df(self.spark, "dataset string, line string")
        try:
            return materialize(
                transform(
                    reduce(DataFrame.union, map(self._lines, self.paths), empty_df)
                )
            )
        except (PySparkException, Py4JJavaError) as error:
            log.info(
                "taking the datasets one by one: %s", _get_read_failure_reason(error)
            )
        results_by_dataset = self.each(lambda lines: materialize(transform(lines)))
        return reduce(DataFrame.union, results_by_dataset.values(), transform(empty_df))


def _dataset_name(path: str) -> str:
    stem, extension = posixpath.splitext(posixpath.basename(path.rstrip("/")))
    return posixpath.splitext(stem)[0] if extension in _COMPRESSION_EXTENSIONS else stem


def _discover_datasets(spark: SparkSession, path: str) -> dict[str, str]:
    if not exists(spark, path):
        log.warning("edge file %s is missing", path)
        return {}
    partition_dirs = [
        name
        for name in list_subfolders(spark, path)
        if name.startswith(_PARTITION_PREFIX)
    ]
    names = (
        unquote(name.removeprefix(_PARTITION_PREFIX)).replace(
            _HIVE_DEFAULT_PARTITION, ""
        )
        for name in partition_dirs
    )
    partition_paths = {
        name: posixpath.join(path, folder)
        for name, folder in zip(names, partition_dirs)
    }
    return partition_paths or {_dataset_name(path): path}


def open_edge_files(spark: SparkSession, paths: Sequence[str]) -> EdgeFiles:
    """Discover the datasets in ``paths``, logging and skipping missing inputs.

    Each path is either a single dataset named after the path (a file or a directory of part
    files), or a directory of ``dataset=<name>`` partitions. Files may be compressed.
    """
    paths_by_dataset = defaultdict(list)
    for path in paths:
        for datasets in _skip_if_unreadable(
            path, partial(_discover_datasets, spark, path)
        ):
            for name, dataset_path in datasets.items():
                paths_by_dataset[name].append(dataset_path)
    return EdgeFiles(spark, dict(paths_by_dataset))


def write_degree_folders(degrees_df: DataFrame, folder: str) -> None:
    """Write ``node<TAB>count`` lines partitioned by dataset, overwriting only those partitions."""
    (
        degrees_df.select(
            "dataset", F.concat_ws("\t", "node", "in_degree").alias("value")
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dataset")
        .text(folder)
    )


def read_degree_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``dataset, node, in_degree`` from the output of :func:`write_degree_folders`."""
    # Node IDs are arbitrary tokens, so quoting is disabled and no token is treated as null.
    degrees_df = spark.read.schema("node string, in_degree bigint, dataset string").csv(
        folder, sep="\t", quote=""
    )
    return degrees_df.select(or_empty("dataset").alias("dataset"), "node", "in_degree")
