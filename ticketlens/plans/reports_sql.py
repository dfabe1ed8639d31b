"""Expected-result SQL (DuckDB dialect) for trend, account and cache jobs, over views
named after the tables."""

from ticketlens.plans.detection_sql import BREAKDOWN as BREAKDOWN_REF
from ticketlens.plans.detection_sql import CONTACT, MEMBERS, WINDOW, patterns, strip

HISTORY = """
(WITH per AS (
   SELECT account, issue_type, count(*) AS n, min(created) AS f,
          count_if(created IS NULL OR created >= TIMESTAMP '2026-06-01 00:00:00') AS r,
          count_if(coalesce(created >= TIMESTAMP '2026-05-02 00:00:00'
                            AND created < TIMESTAMP '2026-06-01 00:00:00', false)) AS p
     FROM tickets GROUP BY ALL),
 scopes AS (
   SELECT account, issue_type, n, f, r, p FROM per WHERE issue_type NOT IN ('', '(multiple)')
   UNION ALL
   SELECT account, '(multiple)', sum(n), min(f), sum(r), sum(p) FROM per GROUP BY account),
 pct AS (
   SELECT *, CASE WHEN p > 0 THEN printf('%.1f', (r - p)::DOUBLE / p::DOUBLE * 100::DOUBLE)::DOUBLE END AS t
     FROM scopes)
 SELECT account, issue_type, n::BIGINT AS all_time_count, CAST(f AS DATE) AS first_seen,
        r::BIGINT AS recent_count, p::BIGINT AS prior_count, t AS trend_pct,
        CASE WHEN p = 0 THEN 'NEW' WHEN t > 10 THEN 'INCREASING' WHEN t < -10 THEN 'DECREASING' ELSE 'STABLE' END
          AS trend,
        CASE WHEN p = 0 THEN 'No data in prior period (new or recently emerged pattern)'
             WHEN t > 10 THEN '+' || CAST(t AS VARCHAR) || '% vs prior 30-day period (INCREASING)'
             WHEN t < -10 THEN CAST(t AS VARCHAR) || '% vs prior period (DECREASING)'
             ELSE CAST(t AS VARCHAR) || '% vs prior period (STABLE)' END AS trend_label
   FROM pct)"""

HISTORY_TREND_SQL = f"SELECT * FROM {HISTORY} h"

PATTERNS_WITH_HISTORY_SQL = f"""
SELECT p.pattern_type, p.account, p.group_key, p.ticket_count, h.all_time_count, h.first_seen, h.recent_count,
       h.prior_count, h.trend_pct, h.trend, h.trend_label
  FROM {patterns(WINDOW)} p
  LEFT JOIN {HISTORY} h
    ON h.account = p.account
   AND h.issue_type = CASE WHEN p.pattern_type = 'recurring_issue' THEN p.issue_type ELSE '(multiple)' END
"""

MONTHLY_ISSUE_COUNTS_SQL = """
SELECT account, issue_type, month, tickets, sum(tickets) OVER (PARTITION BY account, month)::BIGINT AS accounts_total
  FROM (SELECT account, issue_type, CAST(date_trunc('month', created) AS DATE) AS month, count(*) AS tickets
          FROM tickets WHERE created IS NOT NULL GROUP BY ALL)
"""

STORE_QUALITY_REPORT_SQL = """
SELECT account, count(*) AS tickets, count_if(created IS NULL) AS undated, count_if(issue_type = '') AS blank_issue,
       count_if(sub_issue_type = '') AS blank_sub_issue, count_if(resources = '') AS no_resources,
       count_if(total_hours = 0.0) AS zero_hours,
       count_if(issue_type = 'email' OR sub_issue_type = 'phish') AS lower_noise
  FROM tickets GROUP BY account
"""

LATE_ARRIVALS_SQL = """
SELECT account, count(*) AS tickets, count_if(created IS NULL) AS undated,
       count_if(coalesce(lag > 30 * 86400000000, false)) AS late, floor(max(lag) / 86400000000)::BIGINT AS max_lag_days
  FROM (SELECT *, CASE WHEN created IS NOT NULL THEN epoch_us(imported_at) - epoch_us(created) END AS lag
          FROM tickets)
 GROUP BY account
"""

SHORT_DESCRIPTION_SQL = f"SELECT ticket_number, {strip('substring(description, 1, 300)')} AS short_description FROM tickets"

TECHNICIAN_LOAD_SQL = f"""
SELECT l.contact, l.tickets, l.accounts, coalesce(r.n, 0)::BIGINT AS repeat_patterns
  FROM (SELECT contact, count(*) AS tickets, count(DISTINCT account) AS accounts
          FROM (SELECT *, {CONTACT} AS contact FROM {WINDOW} w) WHERE contact <> '' GROUP BY contact) l
  LEFT JOIN (SELECT contact, count(*) AS n FROM {patterns(WINDOW)} p
              WHERE pattern_type = 'repeat_contact' GROUP BY contact) r USING (contact)
"""

ACCOUNT_NOISE_COVERAGE_SQL = f"""
SELECT t.account, t.tickets, coalesce(c.n, 0)::BIGINT AS in_patterns, coalesce(p.n, 0)::BIGINT AS patterns,
       coalesce(c.n, 0)::DOUBLE / t.tickets::DOUBLE AS coverage
  FROM (SELECT account, count(*) AS tickets FROM {WINDOW} w GROUP BY account) t
  LEFT JOIN (SELECT account, count(DISTINCT ticket_number) AS n FROM {MEMBERS} m GROUP BY account) c USING (account)
  LEFT JOIN (SELECT account, count(*) AS n FROM {patterns(WINDOW)} p GROUP BY account) p USING (account)
"""

CACHE_LATEST_SQL = """
SELECT cache_key, e.pattern_type, e.account, e.issue_type, e.ticket_numbers, e.result_json, e.model, e.created_at,
       e.run_seq
  FROM (SELECT cache_key, arg_max(recommendation_cache, run_seq) AS e FROM recommendation_cache GROUP BY cache_key)
"""

STORE_STATUS_SQL = """
SELECT (SELECT count(*) FROM tickets) AS stored_tickets,
       (SELECT count(DISTINCT cache_key) FROM recommendation_cache) AS cached_results
"""

PATTERN_FINGERPRINT_SQL = f"""
SELECT p.pattern_type, p.account, p.group_key, p.ticket_count,
       sha256(p.pattern_type || '|' || p.account || '|' || p.issue_type || '|' || m.t || '|assist-large-2025-11')
         AS fingerprint
  FROM {patterns(WINDOW)} p
  JOIN (SELECT pattern_type, account, group_key, string_agg(ticket_number, ',' ORDER BY ticket_number) AS t
          FROM {MEMBERS} m GROUP BY ALL) m USING (pattern_type, account, group_key)
"""

PREVIOUS = (
    "(SELECT * FROM tickets WHERE created >= TIMESTAMP '2026-05-02 00:00:00' "
    "AND created < TIMESTAMP '2026-06-01 00:00:00')"
)

PATTERN_CHANGES_BETWEEN_WINDOWS_SQL = f"""
SELECT coalesce(c.pattern_type, p.pattern_type) AS pattern_type, coalesce(c.account, p.account) AS account,
       coalesce(c.group_key, p.group_key) AS group_key,
       CASE WHEN p.ticket_count IS NULL THEN 'new' WHEN c.ticket_count IS NULL THEN 'gone' ELSE 'continuing' END
         AS status,
       coalesce(c.ticket_count, 0)::BIGINT AS current_count, coalesce(p.ticket_count, 0)::BIGINT AS previous_count
  FROM (SELECT * FROM {patterns(WINDOW)} x WHERE pattern_type <> 'same_day_burst') c
  FULL OUTER JOIN (SELECT * FROM {patterns(PREVIOUS)} y WHERE pattern_type <> 'same_day_burst') p
    ON c.pattern_type = p.pattern_type AND c.account = p.account AND c.group_key = p.group_key
"""

MEMBER_DETAIL = f"""
(SELECT m.*, t.title, t.description
   FROM {MEMBERS} m JOIN tickets t USING (ticket_number))"""

SAMPLE = f"""
(SELECT pattern_type, account, group_key, ticket_number, sub_issue_type, title, issue_type, description,
        is_first, pick
   FROM (SELECT *, row_number() OVER (PARTITION BY pattern_type, account, group_key
                                      ORDER BY is_first DESC, length(description) DESC, created IS NULL, created,
                                               ticket_number)::INTEGER AS pick
           FROM (SELECT *, row_number() OVER (PARTITION BY pattern_type, account, group_key, sub_issue_type
                                              ORDER BY length(description) DESC, created IS NULL, created,
                                                       ticket_number) = 1 AS is_first
                   FROM {MEMBER_DETAIL} d))
  WHERE pick <= 15)"""

REPRESENTATIVE_SAMPLE_SQL = f"""
SELECT pattern_type, account, group_key, pick, ticket_number, sub_issue_type, is_first FROM {SAMPLE} s
"""

EVIDENCE_LINES_SQL = f"""
SELECT s.pattern_type, s.account, s.group_key, s.pick, s.ticket_number, s.title, s.issue_type, s.sub_issue_type,
       replace(substring(s.description, 1, 250), chr(10), ' ') AS excerpt,
       CAST(count(*) OVER (PARTITION BY s.pattern_type, s.account, s.group_key) AS VARCHAR) || ' of '
         || CAST(p.ticket_count AS VARCHAR) AS shown
  FROM {SAMPLE} s JOIN {patterns(WINDOW)} p USING (pattern_type, account, group_key)
"""

BACKTEST_KEYED = f"""
(SELECT d.as_of, 'recurring_issue' AS pattern_type, t.account, t.issue_type AS group_key
   FROM days d JOIN tickets t ON t.created >= d.as_of - INTERVAL 30 DAY AND t.created < d.as_of
  WHERE t.issue_type <> ''
 UNION ALL
 SELECT d.as_of, 'repeat_contact', t.account, {CONTACT.replace('resources', 't.resources')}
   FROM days d JOIN tickets t ON t.created >= d.as_of - INTERVAL 30 DAY AND t.created < d.as_of
  WHERE {CONTACT.replace('resources', 't.resources')} <> ''
 UNION ALL
 SELECT d.as_of, 'same_day_burst', t.account, strftime(t.created, '%Y-%m-%d')
   FROM days d JOIN tickets t ON t.created >= d.as_of - INTERVAL 30 DAY AND t.created < d.as_of)"""

DAILY_PATTERN_BACKTEST_SQL = f"""
WITH days AS (
  SELECT CAST(unnest(generate_series(TIMESTAMP '2026-06-01', TIMESTAMP '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS as_of),
groups AS (
  SELECT as_of, pattern_type, count(*) AS n FROM {BACKTEST_KEYED} k
   GROUP BY as_of, pattern_type, account, group_key
  HAVING count(*) >= CASE WHEN pattern_type = 'same_day_burst' THEN 3 ELSE 2 END)
SELECT d.as_of,
       (SELECT count(*) FROM tickets t WHERE t.created >= d.as_of - INTERVAL 30 DAY AND t.created < d.as_of)
         AS window_tickets,
       (SELECT count(*) FROM groups g WHERE g.as_of = d.as_of AND g.pattern_type = 'recurring_issue') AS recurring,
       (SELECT count(*) FROM groups g WHERE g.as_of = d.as_of AND g.pattern_type = 'repeat_contact') AS repeat,
       (SELECT count(*) FROM groups g WHERE g.as_of = d.as_of AND g.pattern_type = 'same_day_burst') AS burst,
       (SELECT max(n) FROM groups g WHERE g.as_of = d.as_of) AS largest
  FROM days d
"""

ANALYZE_PATTERNS_SQL = f"""
WITH ranked AS (
  SELECT row_number() OVER (ORDER BY ticket_count DESC, unique_contacts DESC,
              CASE pattern_type WHEN 'recurring_issue' THEN 0 WHEN 'repeat_contact' THEN 1 ELSE 2 END,
              account, group_key)::INTEGER AS rank, *
    FROM {patterns(WINDOW)} p),
bd AS (
  SELECT pattern_type, account, group_key, list({{'label': label, 'n': n}} ORDER BY pos) AS breakdown
    FROM {BREAKDOWN_REF} b GROUP BY ALL),
nums AS (
  SELECT pattern_type, account, group_key, list(ticket_number ORDER BY ticket_number) AS ticket_numbers
    FROM {MEMBERS} m GROUP BY ALL)
SELECT r.rank, r.pattern_type, r.account, r.group_key, r.issue_type, r.contact, r.burst_date, r.ticket_count,
       r.unique_contacts, r.cluster_age_days, r.recurrence_rate, r.account_noise_ratio, bd.breakdown,
       nums.ticket_numbers
  FROM ranked r JOIN bd USING (pattern_type, account, group_key) JOIN nums USING (pattern_type, account, group_key)
 WHERE r.rank <= 20
"""

RISING_PATTERNS_SQL = f"""
SELECT row_number() OVER (ORDER BY CASE WHEN trend = 'NEW' THEN 0 ELSE 1 END,
                                   CASE WHEN trend = 'NEW' THEN recent_count ELSE 0 END DESC,
                                   trend_pct DESC NULLS LAST, pattern_type, account, group_key)::INTEGER AS rank,
       pattern_type, account, group_key, ticket_count, recent_count, prior_count, trend_pct, trend
  FROM ({PATTERNS_WITH_HISTORY_SQL}) h
 WHERE trend IN ('NEW', 'INCREASING')
"""

_LATEST = f"(SELECT e.* FROM ({CACHE_LATEST_SQL}) e)"

_PATTERN_LISTS = f"""
(SELECT p.pattern_type, p.account, p.group_key, p.issue_type, p.ticket_count, m.t, m.members
   FROM {patterns(WINDOW)} p
   JOIN (SELECT pattern_type, account, group_key, string_agg(ticket_number, ',' ORDER BY ticket_number) AS t,
                list(ticket_number) AS members
           FROM {MEMBERS} m GROUP BY ALL) m USING (pattern_type, account, group_key))"""

STALE_CACHE_ENTRIES_SQL = f"""
SELECT c.cache_key, c.pattern_type, c.account, c.issue_type, c.model, c.created_at,
       len(c.ticket_numbers)::INTEGER AS members
  FROM {_LATEST} c
 WHERE NOT EXISTS (
   SELECT 1 FROM {_PATTERN_LISTS} p
    WHERE sha256(p.pattern_type || '|' || p.account || '|' || p.issue_type || '|' || p.t || '|' || c.model)
          = c.cache_key)
"""

CACHE_DRIFT_SQL = f"""
WITH pl AS (
  SELECT *, sha256(pattern_type || '|' || account || '|' || issue_type || '|' || t || '|assist-large-2025-11') AS fp
    FROM {_PATTERN_LISTS} p),
cur AS (SELECT * FROM {_LATEST} c WHERE model = 'assist-large-2025-11'),
newest AS (
  SELECT pattern_type, account, issue_type, arg_max(cache_key, run_seq) AS cache_key,
         arg_max(ticket_numbers, run_seq) AS old
    FROM cur GROUP BY ALL)
SELECT pl.pattern_type, pl.account, pl.group_key, n.cache_key,
       len(list_filter(pl.members, lambda x: NOT list_contains(list_distinct(n.old), x)))::BIGINT AS added,
       len(list_filter(list_distinct(n.old), lambda x: NOT list_contains(pl.members, x)))::BIGINT AS removed,
       len(list_filter(pl.members, lambda x: list_contains(n.old, x)))::BIGINT AS kept
  FROM pl JOIN newest n USING (pattern_type, account, issue_type)
 WHERE pl.fp NOT IN (SELECT cache_key FROM cur)
"""


def _grown_store() -> str:
    from ticketlens.plans.importing_sql import CLASSIFIED

    return f"""
(SELECT ticket_number, account, issue_type, sub_issue_type, resources, created FROM tickets
 UNION ALL
 SELECT ticket_number, account, issue_type, sub_issue_type, resources, created
   FROM {CLASSIFIED} k WHERE outcome = 'added')"""


def _import_then_analyze() -> str:
    from ticketlens.plans import detection_sql as d

    grown = _grown_store()
    window = f"(SELECT * FROM {grown} g WHERE created >= TIMESTAMP '2026-06-01 00:00:00' OR created IS NULL)"
    members = f"""
(SELECT k.pattern_type, k.account, k.group_key, k.ticket_number
   FROM {d.keyed(window)} k JOIN {d.patterns(window)} p USING (pattern_type, account, group_key))"""
    return f"""
WITH ranked AS (
  SELECT row_number() OVER (ORDER BY ticket_count DESC, unique_contacts DESC,
              CASE pattern_type WHEN 'recurring_issue' THEN 0 WHEN 'repeat_contact' THEN 1 ELSE 2 END,
              account, group_key)::INTEGER AS rank, *
    FROM {d.patterns(window)} p),
nums AS (
  SELECT pattern_type, account, group_key, list(ticket_number ORDER BY ticket_number) AS ticket_numbers
    FROM {members} m GROUP BY ALL)
SELECT r.rank, r.pattern_type, r.account, r.group_key, r.issue_type, r.ticket_count, r.unique_contacts,
       r.recurrence_rate, r.account_noise_ratio, nums.ticket_numbers
  FROM ranked r JOIN nums USING (pattern_type, account, group_key)
 WHERE r.rank <= 20
"""


IMPORT_THEN_ANALYZE_SQL = _import_then_analyze()
