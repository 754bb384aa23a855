"""Publishing tables as Snappy-compressed Avro files with a schema file, and
registering them as external tables whose columns come from that file.

Writing Avro needs the ``spark-avro`` module on the classpath (the ``avro``
data source) or a Hive-enabled session (``STORED AS AVRO``); without either,
``publish_avro`` raises ``AvroUnavailable`` with what to deploy.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import types as T


class AvroUnavailable(RuntimeError):
    pass


_PRIMITIVE = {
    T.StringType: "string",
    T.IntegerType: "int",
    T.LongType: "long",
    T.DoubleType: "double",
    T.FloatType: "float",
    T.BooleanType: "boolean",
    T.BinaryType: "bytes",
    T.ShortType: "int",
    T.ByteType: "int",
}


def avro_type(dt: T.DataType):
    """The Avro type of a Spark column type (dates as the date logical type)."""
    if isinstance(dt, T.DateType):
        return {"type": "int", "logicalType": "date"}
    if isinstance(dt, T.TimestampType):
        return {"type": "long", "logicalType": "timestamp-micros"}
    for cls, name in _PRIMITIVE.items():
        if isinstance(dt, cls):
            return name
    raise TypeError(f"no Avro mapping for {dt.simpleString()}")


def avro_schema(schema: T.StructType, name: str, namespace: str = "staffwise") -> str:
    """Avro record schema (JSON) for a Spark schema; every field is nullable."""
    fields = [
        {"name": f.name, "type": ["null", avro_type(f.dataType)], "default": None} for f in schema.fields
    ]
    return json.dumps({"type": "record", "name": name, "namespace": namespace, "fields": fields}, indent=2)


def _write_avro(df: DataFrame, schema_json: str, data_dir: str) -> bool:
    """Write with the ``avro`` data source; False when the module is missing."""
    try:
        df.write.format("avro").option("compression", "snappy").option("avroSchema", schema_json).save(data_dir)
    except AnalysisException as exc:
        if "Failed to find data source: avro" in str(exc):
            return False
        raise
    return True


def publish_avro(spark: SparkSession, df: DataFrame, database: str, name: str, folder: str) -> DataFrame:
    """Write ``df`` as Snappy Avro under ``folder/data``, publish its schema as
    ``folder/schema`` (one .avsc text file), and register ``database.name`` as an
    external Avro table over the data whose columns come from the schema file.
    ``folder`` must be new. Returns the registered table."""
    schema_json = avro_schema(df.schema, name)
    schema_dir = f"{folder}/schema"
    data_dir = f"{folder}/data"
    spark.createDataFrame([(schema_json,)], "value string").coalesce(1).write.text(schema_dir)
    schema_file = spark.read.text(schema_dir).inputFiles()[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    # An earlier table stays until the new files are complete.
    if _write_avro(df, schema_json, data_dir):
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.sql(f"CREATE TABLE `{database}`.`{name}` USING avro OPTIONS (path '{data_dir}', avroSchemaUrl '{schema_file}')")
    elif spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive":
        spark.sql("SET hive.exec.compress.output=true")
        spark.sql("SET avro.output.codec=snappy")
        spark.sql(
            f"CREATE EXTERNAL TABLE `{database}`.`{name}_arriving` STORED AS AVRO LOCATION '{data_dir}' "
            f"TBLPROPERTIES ('avro.schema.url'='{schema_file}')"
        )
        df.write.insertInto(f"{database}.{name}_arriving", overwrite=False)
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.sql(f"ALTER TABLE `{database}`.`{name}_arriving` RENAME TO `{database}`.`{name}`")
    else:
        raise AvroUnavailable(
            "Avro output needs the spark-avro module (org.apache.spark:spark-avro) on the classpath "
            "or a Hive-enabled session; neither is available in this session"
        )
    return spark.table(f"{database}.{name}")
