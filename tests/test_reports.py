import pytest

from ticketlens.plans import accounts, analyze, evidence, recommending, reports_sql, trends
from tests.rows import assert_same

CASES = [
    (trends.history_trend, reports_sql.HISTORY_TREND_SQL),
    (trends.patterns_with_history, reports_sql.PATTERNS_WITH_HISTORY_SQL),
    (trends.monthly_issue_counts, reports_sql.MONTHLY_ISSUE_COUNTS_SQL),
    (trends.pattern_changes_between_windows, reports_sql.PATTERN_CHANGES_BETWEEN_WINDOWS_SQL),
    (accounts.store_quality_report, reports_sql.STORE_QUALITY_REPORT_SQL),
    (accounts.late_arrivals, reports_sql.LATE_ARRIVALS_SQL),
    (accounts.short_description, reports_sql.SHORT_DESCRIPTION_SQL),
    (accounts.technician_load, reports_sql.TECHNICIAN_LOAD_SQL),
    (accounts.account_noise_coverage, reports_sql.ACCOUNT_NOISE_COVERAGE_SQL),
    (recommending.cache_latest, reports_sql.CACHE_LATEST_SQL),
    (recommending.store_status, reports_sql.STORE_STATUS_SQL),
    (recommending.pattern_fingerprint, reports_sql.PATTERN_FINGERPRINT_SQL),
    (evidence.representative_sample, reports_sql.REPRESENTATIVE_SAMPLE_SQL),
    (evidence.evidence_lines, reports_sql.EVIDENCE_LINES_SQL),
    (trends.daily_pattern_backtest, reports_sql.DAILY_PATTERN_BACKTEST_SQL),
    (analyze.analyze_patterns, reports_sql.ANALYZE_PATTERNS_SQL),
    (trends.rising_patterns, reports_sql.RISING_PATTERNS_SQL),
    (recommending.stale_cache_entries, reports_sql.STALE_CACHE_ENTRIES_SQL),
    (recommending.cache_drift, reports_sql.CACHE_DRIFT_SQL),
    (analyze.import_then_analyze, reports_sql.IMPORT_THEN_ANALYZE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_matches_expected_sql(spark, request, where, job, sql):
    data_dir = request.getfixturevalue(where)
    assert_same(job(spark, data_dir), sql, data_dir)
