"""Reading extracts with their declared schemas and consolidating companies."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.sources.schemas import SOURCE_TABLES, source_schema


class MissingColumnError(ValueError):
    """An extract lacks a column of its declared schema."""


def conform(df: DataFrame, schema: T.StructType, table: str = "extract") -> DataFrame:
    """Select the declared columns of ``df`` in declared order and types.

    Extra columns are dropped; a missing declared column raises
    :class:`MissingColumnError`.  Only the declared columns reach the scan,
    so Parquet reads no more than the schema names.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in found]
    if missing:
        raise MissingColumnError(f"{table}: missing declared columns {missing}")
    return df.select(
        *[
            F.col(f.name) if found[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def extract_path(source_dir: str, table: str) -> str:
    """Location of one extract table under a landing folder."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def file_schemas(df: DataFrame) -> list[T.StructType]:
    """The different schemas among the files that ``df`` reads.

    Spark takes the schema of one file for all and fills in NULL elsewhere, so
    a column missing from another file goes unnoticed.  Only footers are read,
    several at a time and without a Spark job for each; Spark then reads one
    file of every kind.  Columns that no file holds come from the folder names.
    """
    files = df.inputFiles()
    if len(files) < 2:
        return [df.schema]
    spark = df.sparkSession
    parquet, hadoop = spark._jvm.org.apache.parquet.hadoop, spark._jvm.org.apache.hadoop
    settings = spark._jsc.hadoopConfiguration()

    def written_schema(file: str) -> str:
        place = hadoop.fs.Path(spark._jvm.java.net.URI(file))
        reader = parquet.ParquetFileReader.open(parquet.util.HadoopInputFile.fromPath(place, settings))
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    with ThreadPoolExecutor(16) as pool:
        kinds = dict(zip(pool.map(written_schema, files), files))
    found = [spark.read.parquet(file).schema for file in kinds.values()]
    stored = {name for schema in found for name in schema.names}
    folders = [field for field in df.schema if field.name not in stored]
    return [T.StructType([*schema, *folders]) for schema in found]


def read_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one Parquet extract of ``table`` with its declared schema.

    When the files already carry every declared column with its declared
    type, the declared schema is handed to the reader directly; otherwise
    columns are selected and cast one by one.
    """
    declared = source_schema(table)
    raw = spark.read.parquet(path)
    for schema in file_schemas(raw):
        missing = [name for name in declared.names if name not in schema.names]
        if missing:
            raise MissingColumnError(f"{table}: a file lacks the declared columns {missing}")
    found = {f.name: f.dataType for f in raw.schema.fields}
    if all(found.get(f.name) == f.dataType for f in declared.fields):
        return spark.read.schema(declared).parquet(path)
    return conform(raw, declared, table)


class Extracts(Mapping[str, DataFrame]):
    """The extracts of a landing folder by table name, each opened when it is first asked for."""

    def __init__(self, spark: SparkSession, source_dir: str, tables: Iterable[str]) -> None:
        self._spark, self._source_dir, self._tables = spark, source_dir, tuple(tables)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            raise KeyError(table)
        if table not in self._opened:
            self._opened[table] = read_extract(self._spark, extract_path(self._source_dir, table), table)
        return self._opened[table]

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)


def load_extracts(spark: SparkSession, source_dir: str, tables: Iterable[str] = SOURCE_TABLES) -> Mapping[str, DataFrame]:
    """The extracts under ``source_dir`` (one ``<table>.parquet`` each); only tables that are used are opened."""
    return Extracts(spark, source_dir, tables)


def consolidate(frames: Mapping[str, DataFrame], table: str) -> DataFrame:
    """Union one table of several company databases, tagging each row.

    ``frames`` maps a company code to that company's copy of ``table`` (for
    example one JDBC read per database).  Rows keep their duplicates; columns
    are matched by name after conforming each frame to the declared schema,
    so databases whose column order differs still line up.
    """
    if not frames:
        raise ValueError("consolidate needs at least one company frame")
    schema = source_schema(table)
    tagged = []
    for company, frame in frames.items():
        if "source_company" in frame.columns:
            frame = frame.drop("source_company")
        frame = frame.withColumn("source_company", F.lit(company))
        tagged.append(conform(frame, schema, f"{table}[{company}]"))
    return reduce(DataFrame.unionByName, tagged)


def load_company_folders(
    spark: SparkSession, folders: Mapping[str, str], tables: Iterable[str] = SOURCE_TABLES
) -> dict[str, DataFrame]:
    """Read per-company landing folders and consolidate each table.

    ``folders`` maps a company code to the folder holding that company
    database's ``<table>.parquet`` files (which need no ``source_company``
    column).  Each table becomes one DataFrame over all companies.
    """
    return {
        t: consolidate({co: spark.read.parquet(extract_path(folder, t)) for co, folder in folders.items()}, t)
        for t in tables
    }


def read_jdbc_company_table(
    spark: SparkSession,
    url: str,
    table: str,
    company: str,
    properties: Mapping[str, str] | None = None,
    id_bounds: tuple[int, int] | None = None,
    num_partitions: int = 16,
) -> DataFrame:
    """Read one company's copy of ``table`` from its database over JDBC.

    With ``id_bounds`` the read is split into ``num_partitions`` id ranges
    that run in parallel.  The result is tagged with ``company`` and
    conformed to the declared schema.  Parallel reads do not share one
    snapshot, so land the table once (for example from a replica) and build
    from the landed copy.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if id_bounds is not None:
        reader = (
            reader.option("partitionColumn", "id")
            .option("lowerBound", str(id_bounds[0]))
            .option("upperBound", str(id_bounds[1]))
            .option("numPartitions", str(num_partitions))
        )
    frame = reader.load()
    return consolidate({company: frame}, table)
