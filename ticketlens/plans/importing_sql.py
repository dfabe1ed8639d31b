"""Expected-result SQL (DuckDB dialect) for the import jobs, over views named after the tables."""

from ticketlens.functions.text import MISSING_TOKENS
from ticketlens.plans.detection_sql import strip

REQUIRED = (
    "['Ticket Number', 'Title', 'Description', 'Account', 'Resources', 'Status', 'Created', "
    "'Total Hours Worked', 'Billed Hours', 'Sub-Issue Type', 'Issue Type']"
)

TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def tok(c: str) -> str:
    return f"(CASE WHEN {c} IN ({TOKENS}) THEN NULL ELSE {c} END)"


def hours(c: str) -> str:
    return (
        f"coalesce(CASE WHEN regexp_full_match({tok(c)}, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*')"
        f" THEN TRY_CAST(trim({tok(c)}) AS DOUBLE) END, 0.0)"
    )


def created(c: str) -> str:
    fmts = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d", "%m/%d/%Y %I:%M %p", "%m/%d/%Y %H:%M", "%m/%d/%Y"]
    return "coalesce(" + ", ".join(f"try_strptime({tok(c)}, '{f}')" for f in fmts) + ")"


HEADER = f"""
(SELECT file_name, import_batch, arg_position, missing_columns, extra_columns, len(missing_columns) = 0 AS ok
   FROM (SELECT *,
                list_filter({REQUIRED}, lambda r: NOT list_contains(names, r)) AS missing_columns,
                list_filter(names, lambda n: NOT list_contains({REQUIRED}, n)) AS extra_columns
           FROM (SELECT *, list_transform(string_split(regexp_replace(header_line, '^\\x{{FEFF}}', ''), ','),
                                          lambda n: {strip('n')}) AS names
                   FROM export_files)))"""

EXPORT_HEADER_CHECK_SQL = f"SELECT file_name, missing_columns, extra_columns, ok FROM {HEADER} h"

CLEAN = f"""
(SELECT r.file_name, r.line_no, h.import_batch, h.arg_position, h.ok, r.ticket_number AS raw_key,
        {tok('r.ticket_number')} AS ticket_number,
        {strip(f"coalesce({tok('r.title')}, '')")} AS title,
        {strip(f"coalesce({tok('r.description')}, '')")} AS description,
        {strip(f"coalesce({tok('r.account')}, 'Unknown')")} AS account,
        {strip(f"coalesce({tok('r.resources')}, '')")} AS resources,
        {tok('r.status')} AS status,
        {created('r.created')} AS created,
        {hours('r.total_hours_worked')} AS total_hours,
        {hours('r.billed_hours')} AS billed_hours,
        {strip(f"coalesce({tok('r.sub_issue_type')}, '')")} AS sub_issue_type,
        {strip(f"coalesce({tok('r.issue_type')}, '')")} AS issue_type,
        {tok('r.created')} AS created_text,
        {tok('r.total_hours_worked')} AS hours_text
   FROM (SELECT DISTINCT * FROM export_rows) r JOIN {HEADER} h USING (file_name))"""

NOISE = "(issue_type = 'Email' OR sub_issue_type = 'PHISH')"

CLEAN_COLUMNS = (
    "ticket_number, title, description, account, resources, status, created, total_hours, billed_hours, "
    "sub_issue_type, issue_type"
)

CLEAN_EXPORT_ROWS_SQL = f"SELECT file_name, line_no, {CLEAN_COLUMNS} FROM {CLEAN} c WHERE ok"

NOISE_FILTER_SQL = f"""
SELECT file_name, line_no, ticket_number, issue_type, sub_issue_type FROM {CLEAN} c WHERE ok AND NOT {NOISE}
"""

CLASSIFIED = f"""
(SELECT c.*,
        CASE WHEN NOT ok THEN 'bad_header'
             WHEN {NOISE} THEN 'noise'
             WHEN ticket_number IS NULL THEN 'no_key'
             WHEN ticket_number IN (SELECT ticket_number FROM tickets) THEN 'stored'
             WHEN row_number() OVER (PARTITION BY ticket_number,
                                     ok AND NOT {NOISE} AND ticket_number NOT IN (SELECT ticket_number FROM tickets)
                                     ORDER BY import_batch, arg_position, line_no) = 1 THEN 'added'
             ELSE 'duplicate' END AS outcome
   FROM {CLEAN} c)"""

IMPORTED_TICKETS_SQL = f"""
SELECT ticket_number, file_name, line_no, title, account, resources, status, created, total_hours, billed_hours,
       sub_issue_type, issue_type
  FROM {CLASSIFIED} k WHERE outcome = 'added'
"""

REJECTED_EXPORT_ROWS_SQL = f"""
SELECT file_name, line_no, raw_key AS ticket_number, outcome AS reason FROM {CLASSIFIED} k WHERE outcome <> 'added'
"""

IMPORT_EXPORTS_SQL = f"""
SELECT h.file_name,
       CASE WHEN h.ok THEN 'ok' ELSE 'error' END AS status,
       CASE WHEN h.ok THEN coalesce(n.new_tickets, 0) ELSE 0 END::BIGINT AS new_tickets,
       CASE WHEN h.ok THEN coalesce(n.skipped, 0) ELSE 0 END::BIGINT AS skipped,
       CASE WHEN h.ok THEN coalesce(n.rejected, 0) ELSE 0 END::BIGINT AS rejected,
       CASE WHEN h.ok THEN NULL ELSE array_to_string(h.missing_columns, ',') END AS error
  FROM {HEADER} h
  LEFT JOIN (SELECT file_name, count_if(outcome = 'added') AS new_tickets,
                    count_if(outcome IN ('stored', 'duplicate')) AS skipped,
                    count_if(outcome = 'no_key') AS rejected
               FROM {CLASSIFIED} k GROUP BY file_name) n USING (file_name)
"""

IMPORT_RESTART_SQL = f"""
SELECT ticket_number, title, account, issue_type, created, sub_issue_type FROM tickets
UNION ALL
SELECT ticket_number, title, account, issue_type, created, sub_issue_type FROM {CLASSIFIED} k WHERE outcome = 'added'
"""

MERGE_EXPORTS_SQL = f"""
SELECT ticket_number, file_name, line_no, title, description, account, resources, status, created, total_hours,
       billed_hours, sub_issue_type, issue_type
  FROM (SELECT *, row_number() OVER (PARTITION BY ticket_number
                                     ORDER BY import_batch DESC, arg_position DESC, line_no DESC) AS rn
          FROM {CLEAN} c WHERE ok AND NOT {NOISE} AND ticket_number IS NOT NULL)
 WHERE rn = 1
"""

CONFLICTING_DUPLICATES_SQL = f"""
SELECT ticket_number, count(*) AS copies,
       count(DISTINCT (title, description, account, resources, status, created, total_hours, billed_hours,
                       sub_issue_type, issue_type)) AS versions,
       arg_min(file_name, (import_batch, arg_position, line_no)) AS first_file,
       arg_max(file_name, (import_batch, arg_position, line_no)) AS last_file
  FROM {CLEAN} c WHERE ok AND ticket_number IS NOT NULL
 GROUP BY ticket_number
HAVING count(DISTINCT (title, description, account, resources, status, created, total_hours, billed_hours,
                       sub_issue_type, issue_type)) >= 2
"""

EXPORT_QUALITY_REPORT_SQL = f"""
SELECT h.file_name, h.ok AS header_ok,
       coalesce(q.rows, 0)::BIGINT AS rows, coalesce(q.null_keys, 0)::BIGINT AS null_keys,
       coalesce(q.bad_created, 0)::BIGINT AS bad_created, coalesce(q.bad_hours, 0)::BIGINT AS bad_hours,
       coalesce(q.noise, 0)::BIGINT AS noise, coalesce(q.repeated, 0)::BIGINT AS repeated,
       coalesce(q.stored, 0)::BIGINT AS stored
  FROM {HEADER} h
  LEFT JOIN (
    SELECT file_name, count(*) AS rows,
           count_if(ticket_number IS NULL) AS null_keys,
           count_if(created_text IS NOT NULL AND created IS NULL) AS bad_created,
           count_if(hours_text IS NOT NULL AND NOT regexp_full_match(hours_text,
                    '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*')) AS bad_hours,
           count_if({NOISE}) AS noise,
           count_if(ticket_number IS NOT NULL AND line_no > first_line) AS repeated,
           count_if(ticket_number IN (SELECT ticket_number FROM tickets)) AS stored
      FROM (SELECT *, min(line_no) OVER (PARTITION BY file_name, ticket_number) AS first_line FROM {CLEAN} c) c
     GROUP BY file_name) q USING (file_name)
"""
