"""RFC 4180 CSV I/O, and the file layouts of the raw report and user data."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldsmith.functions.labels import TEST, TRAIN
from foldsmith.sources.tables import SCHEMAS

# Spark's defaults escape quotes with a backslash and trim fields when writing; both would alter free text.
_RFC_4180_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class FileLayout:
    """Layout of a source file: the columns of `table` in order, with `label` omitted from the test split."""

    name: str
    table: str
    split: str
    has_header: bool

    @property
    def schema(self) -> StructType:
        fields = StructType.fromDDL(SCHEMAS[self.table]).fields
        return StructType(
            [field for field in fields if self.split == TRAIN or field.name != "label"]
        )


REPORT_FILES = (
    FileLayout("train.csv", "hazard_reports", TRAIN, has_header=True),
    FileLayout("test.csv", "hazard_reports", TEST, has_header=True),
)
USER_FILES = (
    FileLayout("train.txt", "user_profiles", TRAIN, has_header=False),
    FileLayout("apply_new.txt", "user_profiles", TEST, has_header=False),
)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    header: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV, applying `schema` by column position or, if it is omitted, inferring types in an extra pass.

    Empty fields are read as null. `multiline` allows line breaks in quoted fields but limits each file to one task.
    """
    reader = spark.read.options(
        **_RFC_4180_OPTIONS, header=header, multiLine=multiline, mode="FAILFAST"
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def write_csv(
    df: DataFrame, path: str, *, header: bool = True, partition_by: Sequence[str] = ()
) -> None:
    """Write `df` as a directory of CSV part files. `path` must not exist."""
    df.write.options(**_RFC_4180_OPTIONS, header=header).partitionBy(*partition_by).csv(
        path
    )


def read_split_files(
    spark: SparkSession,
    input_dir: str,
    layouts: Sequence[FileLayout],
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read well-formed source files and union them by column name, adding a `split` column to identify each.

    A malformed record fails the read; use `foldsmith.sources.uploads` to quarantine such records instead.
    """
    split_dfs = [
        read_csv(
            spark,
            f"{input_dir}/{layout.name}",
            layout.schema,
            header=layout.has_header,
            multiline=multiline,
        ).withColumn("split", F.lit(layout.split))
        for layout in layouts
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), split_dfs
    )
