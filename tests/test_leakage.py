"""Tests for the feature leakage audit, using injected leaks and empty input."""

from shelfcast.queries import features
from tests.support import day, write_tables


def test_audit_detects_future_oil_price_and_unseen_category(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        daily_sales=[
            (offset, day(offset), 1, "A", 1.0 + offset % 5, 0) for offset in range(400)
        ],
        stores=[(1, "Oakby", "North", "corner", 1)],
        oil_quotes=[(day(0), 50.0), (day(396), 66.0)],
        holiday_events=[(1, day(399), "Fair", None, False)],
    )
    audit_by_feature = {
        row.feature: row[1:]
        for row in features.audit_feature_leakage(spark, data_dir).collect()
    }
    assert audit_by_feature.pop("oil_price") == (16, 4, 54, 50)
    assert audit_by_feature.pop("holiday_type") == (16, 16, 15 / 16, -1 / 16)
    assert {name for name, row in audit_by_feature.items() if row[1]} <= {
        "is_anomaly_profile"
    }


def test_audit_handles_empty_input(spark, tmp_path):
    rows = features.audit_feature_leakage(spark, write_tables(tmp_path)).collect()
    assert len(rows) == 41 and {row[1:] for row in rows} == {(0, 0, None, None)}
