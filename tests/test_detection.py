import pytest

from ticketlens.plans import detection, detection_sql
from tests.rows import assert_same

CASES = [
    ("detection_window", detection_sql.DETECTION_WINDOW_SQL),
    ("window_overview", detection_sql.WINDOW_OVERVIEW_SQL),
    ("top_accounts", detection_sql.TOP_ACCOUNTS_SQL),
    ("top_issue_types", detection_sql.TOP_ISSUE_TYPES_SQL),
    ("primary_resource", detection_sql.PRIMARY_RESOURCE_SQL),
    ("recurring_issues", detection_sql.RECURRING_ISSUES_SQL),
    ("repeat_contacts", detection_sql.REPEAT_CONTACTS_SQL),
    ("same_day_bursts", detection_sql.SAME_DAY_BURSTS_SQL),
    ("all_patterns", detection_sql.ALL_PATTERNS_SQL),
    ("all_time_patterns", detection_sql.ALL_TIME_PATTERNS_SQL),
    ("pattern_members", detection_sql.PATTERN_MEMBERS_SQL),
    ("pattern_breakdown", detection_sql.PATTERN_BREAKDOWN_SQL),
    ("top_patterns", detection_sql.TOP_PATTERNS_SQL),
    ("significant_patterns", detection_sql.SIGNIFICANT_PATTERNS_SQL),
    ("pattern_report", detection_sql.PATTERN_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_matches_expected_sql(spark, request, where, name, sql):
    data_dir = request.getfixturevalue(where)
    assert_same(getattr(detection, name)(spark, data_dir), sql, data_dir)
