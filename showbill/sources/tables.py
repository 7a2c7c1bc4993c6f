"""Declared schemas of the landed inputs and a loader that applies them.

Every input is read with its declared schema rather than an inferred one, so a
file whose physical types drift fails at read time instead of silently
changing the meaning of a column.  Columns are read lazily: Catalyst prunes
the ones a query does not touch and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VENUES = T.StructType(
    [
        T.StructField("venue_id", T.LongType()),
        T.StructField("venue", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("layout", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("venue_order", T.IntegerType()),
    ]
)

SITE_PAGES = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

SEARCH_RESPONSES = T.StructType(
    [
        T.StructField("query", T.StringType()),
        T.StructField("searched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

RELATED_RESPONSES = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

EVENT_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("start_param", T.StringType()),
        T.StructField("end_param", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

_NAME = T.StructType([T.StructField("name", T.StringType())])

# One ticketing event as the catalog stores it (and as API bodies carry it).
EVENT_RECORD = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField(
            "dates",
            T.StructType(
                [T.StructField("start", T.StructType([T.StructField("localDate", T.StringType())]))]
            ),
        ),
        T.StructField(
            "classifications",
            T.ArrayType(T.StructType([T.StructField("genre", _NAME)])),
        ),
        T.StructField(
            "priceRanges",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("type", T.StringType()),
                        T.StructField("currency", T.StringType()),
                        T.StructField("min", T.DoubleType()),
                        T.StructField("max", T.DoubleType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "_embedded",
            T.StructType(
                [
                    T.StructField(
                        "venues",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("name", T.StringType()),
                                    T.StructField("city", _NAME),
                                    T.StructField("state", _NAME),
                                    T.StructField(
                                        "address",
                                        T.StructType([T.StructField("line1", T.StringType())]),
                                    ),
                                    T.StructField(
                                        "location",
                                        T.StructType(
                                            [
                                                T.StructField("latitude", T.StringType()),
                                                T.StructField("longitude", T.StringType()),
                                            ]
                                        ),
                                    ),
                                ]
                            )
                        ),
                    )
                ]
            ),
        ),
        T.StructField("info", T.StringType()),
    ]
)

EVENT_CATALOG = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("classification", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("start_ts", T.TimestampType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("event", EVENT_RECORD),
    ]
)

URL_REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("reviewed_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "venues": VENUES,
    "site_pages": SITE_PAGES,
    "search_responses": SEARCH_RESPONSES,
    "related_responses": RELATED_RESPONSES,
    "event_responses": EVENT_RESPONSES,
    "event_catalog": EVENT_CATALOG,
    "url_reviews": URL_REVIEWS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one input table under ``data_dir`` (``<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass
class Inputs:
    """The landed tables of one data folder, loaded on first use."""

    spark: SparkSession
    data_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        # An object that repeats a key is valid JSON; its last value counts.
        self.spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def replace(self, **tables: DataFrame) -> "Inputs":
        """A copy whose named tables are the given DataFrames (e.g. a subset of pages)."""
        copy = Inputs(self.spark, self.data_dir)
        copy._cache.update(self._cache)
        copy._cache.update(tables)
        return copy

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    @property
    def venues(self) -> DataFrame:
        return self.table("venues")

    @property
    def site_pages(self) -> DataFrame:
        return self.table("site_pages")

    @property
    def search_responses(self) -> DataFrame:
        return self.table("search_responses")

    @property
    def related_responses(self) -> DataFrame:
        return self.table("related_responses")

    @property
    def event_responses(self) -> DataFrame:
        return self.table("event_responses")

    @property
    def event_catalog(self) -> DataFrame:
        return self.table("event_catalog")
