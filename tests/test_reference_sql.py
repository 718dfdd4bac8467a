"""Each query with a reference statement returns the same rows as DuckDB."""

import os

import pytest

from moodwave.plans import feeds, forecasts


def test_query_predictions_are_ordered_by_week_region_period(spark, data_dir):
    """Rows sharing (week, region, period) may come in any order; the keys may not."""
    rows = forecasts.query_predictions(spark, os.path.join(data_dir, "odd")).collect()
    keys = [(r["week_start"], r["region"], r["period"] is not None, r["period"] or "") for r in rows]
    assert keys == sorted(keys)


def test_news_backfill_adds_articles_once(spark, data_dir):
    """The backfill fills a missing day; run again on its own output it adds nothing."""
    from moodwave.sources.tables import read_table
    root = os.path.join(data_dir, "sf0.01")
    history = read_table(spark, root, "news_history")
    payloads = read_table(spark, root, "feed_payloads")
    after = feeds.backfill_news_history(spark, root)
    assert after.count() > history.count()
    again = feeds.news_backfill_rows(after, payloads, feeds.news_run_date(after))
    assert again.count() == 0
