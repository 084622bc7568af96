"""Raw tables as the extraction jobs produce them: display text plus scrape time.

Raw tables are declared, never inferred: every value column is nullable
text, so malformed cells survive ingestion and are judged by the cleaning
step. Tables are read from Parquet (the default between stages) or from CSV
with a header and doubled quotes, which keeps ``5' 11"`` intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


_SCRAPED = StructField("scraped_at", TimestampType(), True)

RAW_SCHEMAS: dict[str, StructType] = {
    "event_details": StructType(_text("event", "url", "date", "location") + [_SCRAPED]),
    "fight_details": StructType(_text("event", "bout", "url") + [_SCRAPED]),
    "fight_results": StructType(
        _text(
            "event", "bout", "outcome", "weightclass", "method", "round", "time",
            "time_format", "referee", "details", "url",
        )
        + [_SCRAPED]
    ),
    "fight_stats": StructType(
        _text(
            "event", "bout", "round", "fighter", "kd", "sig_str", "sig_str_pct",
            "total_str", "td", "td_pct", "sub_att", "rev", "ctrl", "head", "body",
            "leg", "distance", "clinch", "ground",
        )
        + [_SCRAPED]
    ),
    "fighter_details": StructType(_text("first", "last", "nickname", "url") + [_SCRAPED]),
    "fighter_tott": StructType(
        _text("fighter", "height", "weight", "reach", "stance", "dob", "url") + [_SCRAPED]
    ),
    "web_pages": StructType(
        [
            StructField("url", StringType(), True),
            StructField("fetched_at", TimestampType(), True),
            StructField("html", StringType(), True),
        ]
    ),
    "upcoming_bouts": StructType(_text("card", "fighter", "opponent", "date")),
}

_OUTCOME = StructType(
    [StructField("name", StringType(), True), StructField("price", DoubleType(), True)]
)
_MARKET = StructType(
    [
        StructField("key", StringType(), True),
        StructField("last_update", TimestampType(), True),
        StructField("outcomes", ArrayType(_OUTCOME), True),
    ]
)
_BOOK = StructType(
    [
        StructField("key", StringType(), True),
        StructField("title", StringType(), True),
        StructField("last_update", TimestampType(), True),
        StructField("markets", ArrayType(_MARKET), True),
    ]
)
RAW_SCHEMAS["odds_feed"] = StructType(
    [
        StructField("id", StringType(), True),
        StructField("sport_key", StringType(), True),
        StructField("commence_time", TimestampType(), True),
        StructField("home_team", StringType(), True),
        StructField("away_team", StringType(), True),
        StructField("bookmakers", ArrayType(_BOOK), True),
    ]
)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared schema of raw table ``name``."""
    schema = RAW_SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Parsing display text is the costliest map-side work and runs before the
    first shuffle, so a table stored as one large row group would be parsed
    by a single task. A large table split into many files is left as read.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored as Parquet under ``base``, as declared."""
    return spread(conform(spark.read.parquet(table_path(base, name)), name))


def read_raw_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a raw table written as CSV with a header row and doubled quotes."""
    return (
        spark.read.schema(RAW_SCHEMAS[name])
        .option("header", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as header CSV, quoting with doubled quotes.

    Leading and trailing spaces are kept: raw text is written as scraped, and
    the cleaning step decides what white space means.
    """
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read any Parquet table ``name`` under ``base`` as stored."""
    return spark.read.parquet(table_path(base, name))
