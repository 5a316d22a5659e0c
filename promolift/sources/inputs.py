"""Locations and readers for a campaign's three input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from promolift.sources.tables import read_table_at, resolve_table_location


@dataclass(frozen=True)
class Inputs:
    """Locations of imported feeds, or of Parquet tables with unique offer and member IDs."""

    portfolio: str
    profiles: str
    transcript: str

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "Inputs":
        return cls(
            *(
                resolve_table_location(spark, data_dir, name)
                for name in ("portfolio", "member_profiles", "transcript")
            )
        )

    def read_portfolio(self, spark: SparkSession) -> DataFrame:
        return read_table_at(spark, self.portfolio, "portfolio")

    def read_profiles(self, spark: SparkSession) -> DataFrame:
        return read_table_at(spark, self.profiles, "member_profiles")

    def read_transcript(self, spark: SparkSession) -> DataFrame:
        return read_table_at(spark, self.transcript, "transcript")
