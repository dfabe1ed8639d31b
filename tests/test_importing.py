import pytest

from ticketlens.plans import importing, importing_sql
from tests.rows import assert_same

CASES = [
    ("export_header_check", importing_sql.EXPORT_HEADER_CHECK_SQL),
    ("clean_export_rows", importing_sql.CLEAN_EXPORT_ROWS_SQL),
    ("noise_filter", importing_sql.NOISE_FILTER_SQL),
    ("imported_tickets", importing_sql.IMPORTED_TICKETS_SQL),
    ("rejected_export_rows", importing_sql.REJECTED_EXPORT_ROWS_SQL),
    ("import_exports", importing_sql.IMPORT_EXPORTS_SQL),
    ("import_restart", importing_sql.IMPORT_RESTART_SQL),
    ("merge_exports", importing_sql.MERGE_EXPORTS_SQL),
    ("conflicting_duplicates", importing_sql.CONFLICTING_DUPLICATES_SQL),
    ("export_quality_report", importing_sql.EXPORT_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_matches_expected_sql(spark, request, where, name, sql):
    data_dir = request.getfixturevalue(where)
    assert_same(getattr(importing, name)(spark, data_dir), sql, data_dir)
