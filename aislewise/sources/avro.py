"""Read and write Avro, the landing format for topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aislewise.sources import storage
from aislewise.sources.csv_files import Locations, normalize_locations

# Spark ships this class, but registers the short name "avro" only with an optional module.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def read_avro(
    spark: SparkSession, locations: Locations, schema: StructType
) -> DataFrame:
    """Recursively read all Avro files under ``locations`` using ``schema``."""
    reader = (
        spark.read.format(AVRO_FORMAT)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    return reader.load(normalize_locations(locations))


def write_new_avro(df: DataFrame, folder: str) -> None:
    """Atomically write ``df`` as Avro to ``folder``, which must not already exist."""
    storage.write_new_folder(df.sparkSession, folder, df.write.format(AVRO_FORMAT).save)
