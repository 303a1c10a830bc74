"""Lazy access to the stored tables and logs under one root folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from parley.sources.tables import scan_table


class Tables:
    """The chat tables under ``root``, each read under its declared schema on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.root, name)

    @cached_property
    def rooms(self) -> DataFrame:
        return self._read("rooms")

    @cached_property
    def users(self) -> DataFrame:
        return self._read("users")

    @cached_property
    def messages(self) -> DataFrame:
        return self._read("messages")

    @cached_property
    def frames(self) -> DataFrame:
        return self._read("frames")

    @cached_property
    def connection_events(self) -> DataFrame:
        return self._read("connection_events")

    @cached_property
    def auth_events(self) -> DataFrame:
        return self._read("auth_events")

    @cached_property
    def requests(self) -> DataFrame:
        return self._read("requests")

    @cached_property
    def signups(self) -> DataFrame:
        return self._read("signups")

    @cached_property
    def room_changes(self) -> DataFrame:
        return self._read("room_changes")

    @cached_property
    def common_passwords(self) -> DataFrame:
        return self._read("common_passwords")
