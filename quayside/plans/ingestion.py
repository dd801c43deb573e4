"""Ingestion jobs for a deployment: set up the source, prepare the target, load tables and record state."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.errors import SettingsError
from quayside.functions.names import TableName, normalize_schema
from quayside.functions.stamps import stamp, utc_now
from quayside.plans.crawling import Crawler
from quayside.plans.deployment_state import DeploymentState
from quayside.plans.full_load import LoadTask, StopCondition
from quayside.plans.incremental import IncrementalRun, load_new_rows
from quayside.plans.mapping import TableMapping
from quayside.plans.publishing import publish_copies
from quayside.plans.seeding import set_up_table
from quayside.plans.target import Target
from quayside.redaction import describe_error
from quayside.settings import SeedSettings, Settings
from quayside.sources.base import Database
from quayside.storage.folders import Folder

log = logging.getLogger(__name__)

SUCCESS = 0
FAILURE = 1


class Ingestion:
    """Ingestion pipeline for one deployment. Every stage is safe to rerun, so a failed run can be retried."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self._spark = spark
        self.settings = settings
        self.source = settings.open_source(spark)
        self.target = Target(Folder(spark, settings.target))
        self.state = DeploymentState(Folder(spark, settings.state))
        self.warehouse = settings.open_warehouse(spark)
        self.secrets = [
            *self.source.secrets,
            *(self.warehouse.secrets if self.warehouse else []),
        ]

    def task(self) -> LoadTask:
        return LoadTask(
            self.source,
            TableMapping.read(self._spark, self.settings.mapping),
            self.target,
            self.settings.open_format(),
            stamp_column=self.settings.stamp_column,
            concurrent_tables=self.settings.concurrent_tables,
            withdraw_vanished=self.settings.withdraw_vanished,
        )

    def run(
        self,
        start_type: str | None = None,
        started_at: datetime | None = None,
        stop_when: StopCondition | None = None,
        take_over: bool = False,
    ) -> int:
        """Run the stages in order until one fails, recording each in the state, and return the exit code."""
        now = started_at or utc_now()
        try:
            self.state.stamp(now)
            self.set_up_source(now)
            self.state.merge(now, "database", endpoint=self.source.identity)
            self.target.prepare()
            self.state.merge(now, "storage", folder=self.target.folder.path)
            run = self.task().run(start_type, now, stop_when, take_over)
            if not run.watched:
                self.state.merge(
                    now,
                    "replication",
                    run_no=str(run.run_no),
                    stop_reason=run.stop_reason,
                )
            run.raise_unless_succeeded()
        except Exception as error:
            log.error("the ingestion failed: %s", describe_error(error, self.secrets))
            return FAILURE
        return SUCCESS

    def set_up_source(self, now: datetime) -> None:
        """Create the seed table if it does not exist, and populate it if it is empty."""
        seed = self.settings.seed
        if seed is not None:
            seed_df = self._seed_rows(seed, now)
            was_populated = set_up_table(
                self._database(), seed.name, normalize_schema(seed_df.schema), seed_df
            )
            log.info(
                "%s %s",
                seed.name,
                "was filled" if was_populated else "has rows already",
            )

    def declare_source(self) -> None:
        """Create the seed table without populating it, so a catalog with no metastore can find its existing data."""
        seed = self.settings.seed
        if seed is not None:
            self._database().create_if_missing(
                seed.name, normalize_schema(self._seed_rows(seed, utc_now()).schema)
            )

    def clear_source(self) -> None:
        """Truncate the seed table so that the next run repopulates it."""
        if self.settings.seed is None:
            raise SettingsError("only a seeded source table can be cleared")
        self.declare_source()
        self._database().clear(self.settings.seed.name)

    def load_new_rows(self) -> dict[TableName, IncrementalRun]:
        """Incrementally load each selected table, appending rows with a timestamp later than its bookmark."""
        return load_new_rows(self.task(), self.settings.bookmark_column or {})

    def crawl(self, refresh: bool = False) -> dict[str, str]:
        """Publish the source tables to the catalog; see `Crawler.crawl`."""
        crawl_settings = self.settings.crawl
        if crawl_settings is None:
            raise SettingsError("the settings have no crawl section")
        crawl_target = Target(Folder(self._spark, crawl_settings.folder))
        crawler = Crawler(
            crawl_settings.catalog_db,
            crawl_target,
            crawl_settings.include_path,
            crawl_settings.exclusions,
        )
        return crawler.crawl(crawl_settings.database, self.source, refresh)

    def publish(self, append: bool = False) -> dict[TableName, int]:
        """Load the target tables into the warehouse; see `publish_copies`."""
        if self.warehouse is None:
            raise SettingsError("the settings have no warehouse section")
        return publish_copies(
            self.target, self.warehouse, append, self.settings.concurrent_tables
        )

    def _seed_rows(self, seed: SeedSettings, now: datetime) -> DataFrame:
        seed_df = self._spark.read.parquet(seed.rows)
        return (
            seed_df.withColumn(seed.stamp_column, stamp(now))
            if seed.stamp_column
            else seed_df
        )

    def _database(self) -> Database:
        if not isinstance(self.source, Database):
            raise SettingsError("this kind of source can only be read")
        return self.source
