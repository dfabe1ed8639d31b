"""Expected-result SQL (DuckDB dialect) for store refreshes, noise effects, keywords and
pattern lives, over views named after the tables."""

from ticketlens.plans.detection_sql import CONTACT, MEMBERS, WINDOW, patterns
from ticketlens.plans.importing_sql import CLASSIFIED, CLEAN, NOISE

VALUES = ["title", "description", "account", "resources", "status", "created", "total_hours", "billed_hours", "sub_issue_type", "issue_type"]

REFRESH_STORE_SQL = f"""
WITH newest AS (
  SELECT * FROM {CLEAN} c JOIN (SELECT file_name, exported_at FROM export_files) USING (file_name)
   WHERE ok AND NOT {NOISE} AND ticket_number IS NOT NULL
 QUALIFY row_number() OVER (PARTITION BY ticket_number
                            ORDER BY exported_at DESC, import_batch DESC, arg_position DESC, line_no DESC) = 1)
SELECT n.ticket_number, 'new' AS change, {", ".join("n." + v for v in VALUES)}
  FROM newest n ANTI JOIN tickets USING (ticket_number)
UNION ALL
SELECT t.ticket_number,
       CASE WHEN n.exported_at > t.imported_at AND ({" OR ".join(f"n.{v} IS DISTINCT FROM t.{v}" for v in VALUES)})
            THEN 'updated' ELSE 'unchanged' END,
       {", ".join(f"CASE WHEN n.exported_at > t.imported_at THEN n.{v} ELSE t.{v} END" for v in VALUES)}
  FROM tickets t LEFT JOIN newest n USING (ticket_number)
"""

_STORED = "SELECT ticket_number, account, resources, created, sub_issue_type, issue_type FROM"


def _patterns_after_import(classified: str) -> str:
    grown = f"({_STORED} tickets UNION ALL {_STORED} {classified} k WHERE outcome = 'added')"
    return patterns(f"(SELECT * FROM {grown} WHERE created >= TIMESTAMP '2026-06-01' OR created IS NULL)")


NOISE_EXCLUSION_EFFECT_SQL = f"""
SELECT pattern_type, account, group_key, coalesce(e.ticket_count, 0) AS excluded_count, coalesce(f.ticket_count, 0) AS full_count
  FROM {_patterns_after_import(CLASSIFIED)} e
  FULL JOIN {_patterns_after_import(CLASSIFIED.replace(NOISE, "false"))} f USING (pattern_type, account, group_key)
 WHERE coalesce(e.ticket_count, 0) <> coalesce(f.ticket_count, 0)
"""

PATTERN_KEYWORDS_SQL = f"""
WITH worded AS (
  SELECT ticket_number, unnest(list_distinct(list_concat(regexp_extract_all(lower(title), '\\p{{L}}{{3,}}'),
                                                         regexp_extract_all(lower(description), '\\p{{L}}{{3,}}')))) AS word
    FROM {WINDOW} w),
scored AS (
  SELECT m.pattern_type, m.account, m.group_key, word, count(*) AS members, any_value(a.everywhere) AS everywhere,
         count(*) * (SELECT count(*) FROM {WINDOW} w) - any_value(s.n) * any_value(a.everywhere) AS score
    FROM {MEMBERS} m JOIN worded USING (ticket_number)
    JOIN (SELECT word, count(*) AS everywhere FROM worded GROUP BY word) a USING (word)
    JOIN (SELECT pattern_type, account, group_key, count(*) AS n FROM {MEMBERS} m GROUP BY ALL) s
         ON (s.pattern_type, s.account, s.group_key) = (m.pattern_type, m.account, m.group_key)
   GROUP BY ALL)
SELECT pattern_type, account, group_key,
       row_number() OVER (PARTITION BY pattern_type, account, group_key ORDER BY score DESC, word)::INTEGER AS pos,
       word, members, everywhere, score
  FROM scored WHERE score > 0 QUALIFY pos <= 10
"""

PATTERN_LIFECYCLE_SQL = f"""
WITH dated AS (
  SELECT *, DATE '2026-06-01' + 30 * floor((created::DATE - DATE '2026-06-01') / 30.0)::INTEGER AS span
    FROM tickets WHERE created < TIMESTAMP '2026-07-01'),
members AS (
  SELECT 'recurring_issue' AS pattern_type, account, issue_type AS group_key, issue_type, span, ticket_number
    FROM dated WHERE issue_type <> ''
  UNION ALL
  SELECT 'repeat_contact', account, {CONTACT}, '(multiple)', span, ticket_number FROM dated WHERE {CONTACT} <> ''),
detected AS (SELECT *, count(*) OVER (PARTITION BY pattern_type, account, group_key, span) AS n FROM members QUALIFY n >= 2),
lives AS (
  SELECT pattern_type, account, group_key, min(span)::DATE AS first_window, max(span)::DATE AS last_window,
         count(DISTINCT span) AS windows, max(n) AS peak
    FROM detected GROUP BY ALL),
given AS (
  SELECT d.pattern_type, d.account, d.group_key, c.cache_key, c.created_at
    FROM detected d
    JOIN (SELECT *, unnest(ticket_numbers) AS ticket_number FROM recommendation_cache) c
      USING (pattern_type, account, issue_type, ticket_number)
 QUALIFY row_number() OVER (PARTITION BY d.pattern_type, d.account, d.group_key ORDER BY c.created_at DESC, c.run_seq DESC) = 1)
SELECT pattern_type, account, group_key, first_window, last_window, windows, peak,
       CASE WHEN last_window = DATE '2026-06-01' THEN 'open' ELSE 'resolved' END AS status,
       cache_key, created_at AS recommended_at,
       coalesce(last_window < DATE '2026-06-01' AND last_window::TIMESTAMPTZ < created_at, false) AS stopped
  FROM lives LEFT JOIN given USING (pattern_type, account, group_key)
"""
