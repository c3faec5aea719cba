import re
import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id

from kpiwatch.folders import Folder
from kpiwatch.plans.user_store import UserActivityStore
from kpiwatch.queries.dataset import Dataset
from kpiwatch.queries.dataset_sql import EVENTS
from tests.helpers import (
    Stopped,
    assert_tables_equal,
    at,
    physical_plan,
    collect_sorted_rows,
    run_sql,
    stop,
    write_logs,
)
from tests.small_logs import JAN_7, JAN_8, JAN_9, message, view

AUDIENCES = """
count(DISTINCT user_id) FILTER (service = 'feed') AS feed_users,
count(DISTINCT user_id) FILTER (service = 'messages') AS message_users,
count(DISTINCT user_id) AS app_users
"""


def opened(spark, path, num_buckets=None):
    """Open the store under a table name not yet in the catalog, simulating a restart."""
    return UserActivityStore(spark, f"users_{uuid.uuid4().hex}", str(path), num_buckets)


@pytest.fixture(scope="module")
def store(spark, data_dir, tmp_path_factory):
    store = opened(spark, tmp_path_factory.mktemp("users"), 8)
    events_df = Dataset(spark, data_dir).events()
    for load_id in (0, 1):
        store.apply(events_df.where(pmod(F.hash("time"), lit(2)) == load_id), load_id)
    return store


def test_audience_counts_are_exact_for_any_date_range(store, data_dir):
    for start_date, end_date in [(date(2025, 3, 5), date(2025, 3, 17)), (JAN_7, JAN_7)]:
        source_sql = (
            f"FROM identified WHERE event_date BETWEEN '{start_date}' AND '{end_date}'"
        )
        expected = run_sql(f"WITH {EVENTS} SELECT {AUDIENCES} {source_sql}", data_dir)
        assert_tables_equal(store.audience(start_date, end_date).toArrow(), expected)
    daily_sql = (
        f"WITH {EVENTS} SELECT event_date, {AUDIENCES} FROM identified GROUP BY ALL"
    )
    assert_tables_equal(store.daily_audiences().toArrow(), run_sql(daily_sql, data_dir))


def test_queries_avoid_user_shuffle_and_prune_buckets_and_partitions(store):
    assert "Exchange" not in physical_plan(store.histories())
    for audience_df in (store.audience(), store.daily_audiences()):
        assert "hashpartitioning(user_id" not in physical_plan(audience_df)
    assert "SelectedBucketsCount: 1 out of 8" in physical_plan(
        store.days().where("user_id = 7")
    )
    single_day_plan = physical_plan(store.audience(date(2025, 3, 5), date(2025, 3, 5)))
    assert re.search("PartitionFilters.*>= 2025-03-03.*<= 2025-03-05", single_day_plan)


def test_guest_account_does_not_skew_buckets(store):
    max_view_share = store.histories().agg(F.max("views") / F.sum("views")).first()[0]
    bucket_sizes = [
        n
        for _, n in collect_sorted_rows(
            store.days().groupBy(spark_partition_id()).count()
        )
    ]
    assert (
        max_view_share > 0.05
        and len(bucket_sizes) == 8
        and max(bucket_sizes) < 1.5 * min(bucket_sizes)
    )


def test_loads_are_idempotent_across_retries_failures_and_restarts(
    spark, logs, tmp_path, monkeypatch
):
    store_dir = tmp_path / "user's store"
    noon = at("2024-01-08 12:00")
    opened(spark, store_dir, 2).apply(logs.events(spark), 1)
    initial_files = set(store_dir.rglob("*.parquet"))
    late_logs = write_logs(
        tmp_path / "late", [view(noon, 2), view(noon, None)], [message(noon, 2)]
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Folder, "publish_text", stop)
        opened(spark, store_dir).apply(late_logs.events(spark), 2)

    store = opened(spark, store_dir)
    assert store.loads() == [1]
    for load_id in (2, 2, 1):
        store.apply(late_logs.events(spark), load_id)
    assert collect_sorted_rows(store.histories().where("user_id = 2")) == [
        (2, JAN_7, JAN_9, 2, 3, 3, 3, 1, 3)
    ]
    assert collect_sorted_rows(store.audience(JAN_8, JAN_8)) == [(2, 3, 3)]
    assert initial_files < set(store_dir.rglob("*.parquet"))
    with pytest.raises(ValueError, match="has 2 buckets, not 4"):
        opened(spark, store_dir, 4)
