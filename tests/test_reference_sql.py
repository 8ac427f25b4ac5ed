"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from cadence.plans.catalog import JOBS
from cadence.plans.reference_sql import reference_sql, reference_sql_names
from compare import assert_same_rows

# Jobs whose definition fixes an output order, and the columns that order uses.
ORDERED = {
    "artists_by_status": ["artist_count", "artist_status"],
    "artists_by_genre": ["genre"],
    "streams_by_platform": ["streaming_platform"],
    "streams_by_source": ["stream_source"],
    "streams_by_device": ["device_type"],
    "engagements_by_type": ["event_type"],
    "campaigns_by_channel": ["channel"],
    "campaigns_past_cutoff": ["end_date"],
    "campaigns_overlaps": ["artist_id", "channel", "campaign_a_start_date"],
}


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(JOBS[name](spark, sf001), reference_sql(name), sf001, ORDERED.get(name))


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    odd = odd_dir
    assert_same_rows(JOBS[name](spark, odd), reference_sql(name), odd, ORDERED.get(name))
