"""Atomic, versioned publishing of a job's tables and models.

Each run writes to a new version directory under the output directory and adds a commit marker
last. Readers see only committed versions, so a failed run has no visible effect and a rerun adds
no duplicates. No file is ever renamed, overwritten or deleted, which also suits object stores.

    output/
        v00000000/1f0c9a2e/   _COMPLETE  _MANIFEST  features/  scores/
        v00000001/77b3d410/   features/                                (uncommitted; ignored)

Versions are numbered consecutively and looked up by number, so the output directory is never
listed. They are rolled up as in a Fenwick tree: every second version covers the previous one, every
fourth the previous three, and so on. Its manifest lists them, and a stream stores their running
totals in it. A logarithmic number of versions therefore covers a stream's entire history.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Self, TypeVar

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwright.session import run_concurrently, generate_temp_path, unless_set
from tabwright.sources import files

# Identifies each row's target table when several tables are written in a single pass.
PARTITION_COLUMN = "part"

_COMMIT_MARKER = "_COMPLETE"
_MANIFEST = "_MANIFEST"
_COLUMNS = "_COLUMNS"

Storable = TypeVar("Storable", bound=MLWritable)


@dataclass(frozen=True)
class OutputVersion:
    """The tables and models written by one run or one streaming micro-batch."""

    spark: SparkSession
    path: str

    @property
    def number(self) -> int:
        """The zero-based version number within the output directory."""
        return int(self.path.split("/")[-2].removeprefix("v"))

    def path_of(self, name: str) -> str:
        """Return the path of the named table or model."""
        return f"{self.path}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back, so that downstream steps don't recompute it."""
        (df.coalesce(1) if df.isLocal() else df).write.parquet(self.path_of(name))
        return self.read(name, df.schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently."""
        write_jobs = (partial(self.write, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *write_jobs)))

    def write_parts(
        self, df: DataFrame, columns_by_table: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Partition rows by ``part`` into tables with the given columns, in a single pass.

        Returns all rows read back from storage. Can be called only once per version.
        """
        # Concurrent output writers avoid sorting the rows by the partition column.
        with unless_set(
            df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "16"}
        ):
            df.write.partitionBy(PARTITION_COLUMN).parquet(self.path_of("parts"))
        for name, columns in columns_by_table.items():
            schema_path = self.path_of(f"parts/{PARTITION_COLUMN}={name}/{_COLUMNS}")
            files.write_text(
                self.spark, schema_path, df.select(*columns).schema.toDDL()
            )
        return self.read("parts", df.schema)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the named table from this version."""
        return _read_versions([self], name, schema)

    def save(self, name: str, model: Storable) -> Storable:
        """Save a fitted model and return the reloaded copy, verifying that it loads."""
        model.save(self.path_of(name))
        return type(model).load(self.path_of(name))


@dataclass(frozen=True)
class OutputFolder:
    """An output directory containing a job's published versions."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> Self:
        """Open the directory at ``path``, defaulting to a new one in the shared directory."""
        return cls(spark, path or generate_temp_path(spark, "output"))

    def version(self, number: int) -> OutputVersion | None:
        """Return the committed version with this number, or None if there is none."""
        markers = files.glob_paths(
            self.spark, f"{self.path}/v{number:08d}", f"*/{_COMMIT_MARKER}"
        )
        return (
            OutputVersion(self.spark, markers[0].removesuffix(f"/{_COMMIT_MARKER}"))
            if markers
            else None
        )

    def has(self, number: int) -> bool:
        """Return whether the version with this number is committed."""
        return self.version(number) is not None

    def count(self) -> int:
        """Count the committed versions using exponential search."""
        step = 1
        while self.has(step - 1):
            step *= 2
        n_versions = step = step // 2
        while step := step // 2:
            n_versions += step if self.has(n_versions + step - 1) else 0
        return n_versions

    def latest(self) -> OutputVersion:
        """Return the latest committed version."""
        if n_versions := self.count():
            return self.version(n_versions - 1)
        raise FileNotFoundError(f"no complete output in {self.path}")

    def covering(self, stop: int, start: int = 0) -> list[OutputVersion]:
        """Return the versions whose rollups cover the range ``[start, stop)``, oldest first."""
        if stop <= start:
            return []
        return [*self.covering(stop & (stop - 1), start), self.version(stop - 1)]

    def absorbed_by(self, number: int) -> list[OutputVersion]:
        """Return the versions that ``number`` rolls up and replaces in every later ``covering``."""
        return self.covering(number, start=number & (number + 1))

    def versions(self) -> list[OutputVersion]:
        """Return all committed versions, oldest first."""
        names = self._manifest(self.covering(self.count()))
        return [OutputVersion(self.spark, f"{self.path}/{name}") for name in names]

    def read_across(
        self, versions: Sequence[OutputVersion], name: str, schema: StructType
    ) -> DataFrame:
        """Return the union of the named table across zero or more versions."""
        return (
            _read_versions(versions, name, schema)
            if versions
            else self.spark.createDataFrame([], schema)
        )

    def read_all(self, name: str) -> DataFrame:
        """Read a stream's append-only table across all committed versions."""
        return _read_versions(self.versions() or [self.latest()], name, None)

    @contextmanager
    def new_version(self, number: int | None = None) -> Iterator[OutputVersion]:
        """Yield a new version and commit it only if the block exits without an error."""
        number = self.count() if number is None else number
        name = f"v{number:08d}/{uuid.uuid4().hex[:8]}"
        version = OutputVersion(self.spark, f"{self.path}/{name}")
        yield version
        manifest = "\n".join([*self._manifest(self.absorbed_by(number)), name])
        files.write_text(self.spark, version.path_of(_MANIFEST), manifest)
        files.write_text(self.spark, version.path_of(_COMMIT_MARKER), "")

    def _manifest(self, versions: Sequence[OutputVersion]) -> list[str]:
        manifests = (
            files.read_text(self.spark, version.path_of(_MANIFEST))
            for version in versions
        )
        return [name for manifest in manifests for name in manifest.splitlines()]


def publish(
    spark: SparkSession, output_dir: str | None
) -> AbstractContextManager[OutputVersion]:
    """Open the next version in a job's output directory."""
    return OutputFolder.at(spark, output_dir).new_version()


def _read_versions(
    versions: Sequence[OutputVersion], name: str, schema: StructType | str | None
) -> DataFrame:
    spark = versions[0].spark
    partition_dir = f"parts/{PARTITION_COLUMN}={name}"
    if not schema and files.exists(spark, versions[0].path_of(partition_dir)):
        name, schema = partition_dir, files.read_text(
            spark, versions[0].path_of(f"{partition_dir}/{_COLUMNS}")
        )
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(
        *(files.escape_glob(version.path_of(name)) for version in versions)
    )
