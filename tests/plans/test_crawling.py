from itertools import count

import pytest

from quayside.errors import WriteConflictError
from quayside.functions.names import TableName
from quayside.plans.crawling import Crawler, catalog_name
from quayside.plans.target import Target
from quayside.sources.base import DataFrameSource
from tests.helpers import to_multiset, find_files, unique_name


@pytest.fixture
def crawler(folder):
    return Crawler(unique_name("catalog"), Target(folder), "shop/%", ["shop/%_tmp"])


def crawl(crawler, refresh=False, **dataframes):
    return crawler.crawl("shop", DataFrameSource("source", dataframes), refresh)


def test_crawl_is_idempotent(spark, folder, crawler):
    assert crawl(crawler, a=spark.range(3), a_tmp=spark.range(1)) == {"a": "created"}
    files_before = find_files(folder, "*")
    assert crawl(crawler, a=spark.range(3)) == {"a": "unchanged"}
    assert find_files(folder, "*") == files_before
    assert to_multiset(spark.table(crawler.identifier("a"))) == to_multiset(
        spark.range(3)
    )


def test_updates_changed_tables_and_deprecates_dropped_tables(spark, crawler):
    crawl(crawler, a=spark.range(1), b=spark.range(2))
    evolved_df = spark.range(1).selectExpr("id", "'x' AS `odd name`")
    assert crawl(crawler, a=evolved_df) == {"a": "updated", "b": "deprecated"}
    assert to_multiset(spark.table(crawler.identifier("a"))) == to_multiset(evolved_df)
    assert (
        crawler.is_deprecated("b") and spark.table(crawler.identifier("b")).count() == 2
    )
    assert crawl(crawler, a=evolved_df, b=spark.range(2)) == {
        "a": "unchanged",
        "b": "updated",
    }
    assert not crawler.is_deprecated("b")


def test_refresh_reloads_table_data(spark, crawler):
    crawl(crawler, a=spark.range(1))
    assert crawl(crawler, refresh=True, a=spark.range(5)) == {"a": "updated"}
    assert spark.table(crawler.identifier("a")).count() == 5


def test_normalized_catalog_names_do_not_collide(spark, crawler):
    row_counts = {"a_b": 1, "a b": 2, "A_b": 3}
    crawl(
        crawler,
        **{name: spark.range(row_count) for name, row_count in row_counts.items()}
    )
    identifiers = {
        name: crawler.identifier(catalog_name(TableName("dbo", name)))
        for name in row_counts
    }
    assert {
        name: spark.table(identifier).count()
        for name, identifier in identifiers.items()
    } == row_counts


def test_does_not_overwrite_table_not_owned_by_crawler(spark, crawler):
    crawl(crawler)
    spark.range(7).write.saveAsTable(crawler.identifier("a"))
    with pytest.raises(WriteConflictError):
        crawl(crawler, a=spark.range(1))
    assert spark.table(crawler.identifier("a")).count() == 7


@pytest.mark.parametrize(
    "columns", [["id", "'x' AS more"], ["string(id) AS id"]], ids=["added", "retyped"]
)
def test_table_stays_readable_when_any_ddl_statement_fails(
    spark, folder, monkeypatch, columns
):
    crawler = Crawler(unique_name("catalog"), Target(folder / "a %41 b"), "%")
    crawl(crawler, a=spark.range(5))
    evolved_df = spark.range(7).selectExpr(*columns)
    original_sql = Crawler._sql

    def flaky_sql(self, statement):
        if (
            statement.startswith(("ALTER", "DROP", "CREATE TABLE"))
            and next(ddl_counter) == failure_index
        ):
            raise ConnectionError("catalog lost")
        return original_sql(self, statement)

    monkeypatch.setattr(Crawler, "_sql", flaky_sql)
    for failure_index in count():
        ddl_counter = count()
        try:
            crawl(crawler, a=evolved_df)
            break
        except ConnectionError:
            assert len(spark.table(crawler.identifier("a")).collect()) in (5, 7)
    assert failure_index >= 2 and to_multiset(
        spark.table(crawler.identifier("a"))
    ) == to_multiset(evolved_df)
    assert len({file.parent for file in find_files(folder, "*.parquet")}) == 1
