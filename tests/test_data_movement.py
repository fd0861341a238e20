"""Tests that reads, shuffles and writes scale with the changed data when broadcast joins are disabled."""

from unittest.mock import patch

import pytest
from callmart.plans.maintenance import apply_late_calls
from callmart.sources.store import MAX_FOLDERS
from callmart.sources.tables import Sources
from callmart.streaming.rating import Rater
from callmart.streaming.sink import publish_batches
from callmart.warehouse import pricing, queries
from tests.awkward import at
from tests.support import add_file, assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_restatement_reprices_few_unchanged_bills(spark, sample_folder):
    with patch.object(
        pricing, "price_traffic", side_effect=pricing.price_traffic
    ) as price_spy:
        changed_count = queries.bill_restatement(spark, sample_folder).count()
    priced_count = (
        price_spy.call_args.args[0]
        .selectExpr("phone_number", "trunc(call_time, 'month')")
        .distinct()
        .count()
    )
    assert priced_count < 1.1 * changed_count


def test_manifest_size_stays_bounded_across_batches(spark, store, tmp_path):
    for i in range(50):
        add_file(tmp_path / "arrivals", "rate_types", [(i, "own"), (-1, "shared")])
    folder_counts = []

    def apply_batch(batch_df):
        table = store.extended(
            store.write_changes("rate_types", batch_df, ["rate_type_id"])
        )
        folder_counts.append(sum(map(len, table.all_folders.values())))
        return [table]

    stream_df = Sources(spark, str(tmp_path / "arrivals")).stream(
        "rate_types", max_files_per_batch=1
    )
    publish_batches("types", stream_df, store, apply_batch).awaitTermination()
    assert len(folder_counts) == 50 and max(folder_counts) == MAX_FOLDERS + 1
    assert_same_rows(
        store.read("rate_types"), [(-1, "shared"), *((i, "own") for i in range(50))]
    )
