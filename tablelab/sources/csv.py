"""CSV readers.

Files carry a header row and quote text with doubled quotes.  A read either
declares its schema (no inference pass) or infers types and then casts to the
caller's target types.  The null token is per read: unset, an empty field is
null; set (for example ``"NA"``), that unquoted token is null as well.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    null_token: str | None = None,
    cast_to: T.StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a headed CSV file or folder.

    ``multi_line`` accepts line breaks inside quoted text; each file is then
    read by one task, so large tables should come in several files.

    ``schema`` declares the column types and skips inference.  Without it the
    types are inferred (one extra pass over the data) and, when ``cast_to`` is
    given, each inferred column is cast to the type named there, so that a
    small integer column still comes back as BIGINT.  Columns that are text
    there are read as text, so digits in them keep their leading zeros.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if null_token is not None:
        reader = reader.option("nullValue", null_token)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True).option("preferDate", True)
    wants_ntz = schema is None and cast_to is not None and any(isinstance(f.dataType, T.TimestampNTZType) for f in cast_to.fields)
    if wants_ntz:
        # Infer wall-clock timestamps as TIMESTAMP_NTZ: parsing them in a
        # session time zone could shift times that fall in a DST gap.  The
        # inference pass runs inside ``csv()``, so the setting is only needed
        # around that call.
        previous = spark.conf.get("spark.sql.timestampType", None)
        spark.conf.set("spark.sql.timestampType", "TIMESTAMP_NTZ")
        try:
            df = reader.csv(path)
        finally:
            if previous is None:
                spark.conf.unset("spark.sql.timestampType")
            else:
                spark.conf.set("spark.sql.timestampType", previous)
    else:
        df = reader.csv(path)
    if schema is None and cast_to is not None:
        texts = {f.name for f in cast_to.fields if isinstance(f.dataType, T.StringType)}
        inferred = [T.StructField(f.name, T.StringType() if f.name in texts else f.dataType) for f in df.schema]
        df = reader.schema(T.StructType(inferred)).csv(path)
        df = df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in cast_to.fields])
    return df


def load_catalog(
    spark: SparkSession,
    prefix: str,
    names: list[str],
    suffix: str = "",
    schemas: Mapping[str, T.StructType] | None = None,
    null_tokens: Mapping[str, str | None] | None = None,
) -> dict[str, DataFrame]:
    """Load ``prefix + name + suffix`` for each name and register it as a view.

    Each table is a lazy scan; registering it under its name lets SQL refer to
    it.  Returns the tables by name.
    """
    schemas = schemas or {}
    null_tokens = null_tokens or {}
    catalog: dict[str, DataFrame] = {}
    for name in names:
        df = read_csv(spark, f"{prefix}{name}{suffix}", schema=schemas.get(name), null_token=null_tokens.get(name))
        df.createOrReplaceTempView(name)
        catalog[name] = df
    return catalog
