"""Read the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from examflow import schemas


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table `<base_dir>/<name>.parquet`, read with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the tables of one data folder; each is scanned only when a plan uses it.

    Sets `spark.sql.variant.allowDuplicateKeys` in the session: the documents may repeat a member name, and the last one counts.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def deliveries(self) -> DataFrame:
        return self._read("deliveries")

    @cached_property
    def ui_events(self) -> DataFrame:
        return self._read("ui_events")

    @cached_property
    def roster(self) -> DataFrame:
        return self._read("roster")

    @cached_property
    def countries(self) -> DataFrame:
        return self._read("countries")

    @cached_property
    def codebook(self) -> DataFrame:
        return self._read("codebook")

    @cached_property
    def form_assembly(self) -> DataFrame:
        return self._read("form_assembly")

    @cached_property
    def item_mapping(self) -> DataFrame:
        return self._read("item_mapping")

    @cached_property
    def speaking_ratings(self) -> DataFrame:
        return self._read("speaking_ratings")

    @cached_property
    def audio_objects(self) -> DataFrame:
        return self._read("audio_objects")

    @cached_property
    def crashes(self) -> DataFrame:
        return self._read("crashes")

    @cached_property
    def crash_vehicles(self) -> DataFrame:
        return self._read("crash_vehicles")

    @cached_property
    def crash_people(self) -> DataFrame:
        return self._read("crash_people")
