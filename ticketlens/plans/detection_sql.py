"""Expected-result SQL (DuckDB dialect) for the detection jobs, over views named after
the tables. Tests run each statement and compare it with the Spark job.

Rounding uses ``printf('%.Nf', x)::DOUBLE``, which rounds the exact binary value
half-even like Python's ``round``; whole elapsed days use ``date_sub('day', ...)``.
"""

# Python's str.strip white space, as an RE2 character class.
WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


CONTACT = strip(
    "coalesce(replace(list_filter(string_split(resources, ';'), lambda p: contains(lower(p), '(primary)'))[1],"
    " '(primary)', ''), string_split(resources, ';')[1], '')"
)

WINDOW = "(SELECT * FROM tickets WHERE created >= TIMESTAMP '2026-06-01 00:00:00' OR created IS NULL)"

DETECTION_WINDOW_SQL = f"SELECT ticket_number, account, issue_type, created FROM {WINDOW}"

WINDOW_OVERVIEW_SQL = f"SELECT count(*) AS tickets, count(DISTINCT account) AS accounts FROM {WINDOW}"

TOP_ACCOUNTS_SQL = f"""
SELECT row_number() OVER (ORDER BY tickets DESC, account)::INTEGER AS rank, account, tickets
FROM (SELECT account, count(*) AS tickets FROM {WINDOW} GROUP BY account)
ORDER BY tickets DESC, account LIMIT 10
"""

TOP_ISSUE_TYPES_SQL = f"""
SELECT row_number() OVER (ORDER BY tickets DESC, issue_type)::INTEGER AS rank, issue_type, tickets
FROM (SELECT issue_type, count(*) AS tickets FROM {WINDOW} GROUP BY issue_type)
ORDER BY tickets DESC, issue_type LIMIT 10
"""

PRIMARY_RESOURCE_SQL = f"SELECT ticket_number, resources, {CONTACT} AS contact FROM tickets"


def keyed(source: str) -> str:
    """Every (ticket, pattern key) of ``source``, as the three detectors see them."""
    return f"""
    (SELECT 'recurring_issue' AS pattern_type, account, issue_type AS group_key, ticket_number, resources,
            created, sub_issue_type, issue_type
       FROM {source} WHERE issue_type <> ''
     UNION ALL
     SELECT 'repeat_contact', account, {CONTACT}, ticket_number, resources, created, sub_issue_type, issue_type
       FROM {source} WHERE {CONTACT} <> ''
     UNION ALL
     SELECT 'same_day_burst', account, strftime(created, '%Y-%m-%d'), ticket_number, resources, created,
            sub_issue_type, issue_type
       FROM {source} WHERE created IS NOT NULL)"""


def patterns(source: str) -> str:
    """All patterns over ``source`` with the reported statistics."""
    return f"""
    (SELECT g.pattern_type, g.account, g.group_key,
            CASE WHEN g.pattern_type = 'recurring_issue' THEN g.group_key ELSE '(multiple)' END AS issue_type,
            CASE WHEN g.pattern_type = 'repeat_contact' THEN g.group_key END AS contact,
            CASE WHEN g.pattern_type = 'same_day_burst' THEN CAST(g.group_key AS DATE) END AS burst_date,
            g.ticket_count, g.unique_contacts, g.age AS cluster_age_days,
            CASE WHEN g.age IS NOT NULL
                 THEN printf('%.2f', g.ticket_count::DOUBLE / (greatest(g.age, 1)::DOUBLE / 7::DOUBLE))::DOUBLE
            END AS recurrence_rate,
            printf('%.3f', g.ticket_count::DOUBLE / greatest(t.n, 1)::DOUBLE)::DOUBLE AS account_noise_ratio
       FROM (SELECT pattern_type, account, group_key, count(*) AS ticket_count,
                    count(DISTINCT resources) AS unique_contacts,
                    date_sub('day', min(created), max(created)) AS age
               FROM {keyed(source)} k
              GROUP BY ALL
             HAVING count(*) >= CASE WHEN pattern_type = 'same_day_burst' THEN 3 ELSE 2 END) g
       JOIN (SELECT account, count(*) AS n FROM {source} GROUP BY account) t USING (account))"""


STATS = "ticket_count, unique_contacts, cluster_age_days, recurrence_rate, account_noise_ratio"

RECURRING_ISSUES_SQL = f"""
SELECT account, issue_type, {STATS} FROM {patterns(WINDOW)} p WHERE pattern_type = 'recurring_issue'
"""

REPEAT_CONTACTS_SQL = f"""
SELECT account, contact, issue_type, {STATS} FROM {patterns(WINDOW)} p WHERE pattern_type = 'repeat_contact'
"""

SAME_DAY_BURSTS_SQL = f"""
SELECT account, burst_date, issue_type, {STATS} FROM {patterns(WINDOW)} p WHERE pattern_type = 'same_day_burst'
"""

PATTERN_COLUMNS = f"pattern_type, account, group_key, issue_type, contact, burst_date, {STATS}"

ALL_PATTERNS_SQL = f"SELECT {PATTERN_COLUMNS} FROM {patterns(WINDOW)} p"

ALL_TIME_PATTERNS_SQL = f"SELECT {PATTERN_COLUMNS} FROM {patterns('tickets')} p"

MEMBERS = f"""
(SELECT k.pattern_type, k.account, k.group_key, k.ticket_number, k.created, k.sub_issue_type, k.issue_type,
        k.resources
   FROM {keyed(WINDOW)} k
   JOIN {patterns(WINDOW)} p USING (pattern_type, account, group_key))"""

PATTERN_MEMBERS_SQL = f"""
SELECT pattern_type, account, group_key, ticket_number, created, sub_issue_type, issue_type FROM {MEMBERS} m
"""

BREAKDOWN = f"""
(SELECT pattern_type, account, group_key, label, n,
        row_number() OVER (PARTITION BY pattern_type, account, group_key ORDER BY n DESC, label)::INTEGER AS pos
   FROM (SELECT pattern_type, account, group_key,
                CASE WHEN pattern_type = 'recurring_issue' THEN sub_issue_type ELSE issue_type END AS label,
                count(*) AS n
           FROM {MEMBERS} m GROUP BY ALL))"""

PATTERN_BREAKDOWN_SQL = f"SELECT pattern_type, account, group_key, label, n, pos FROM {BREAKDOWN} b"

RANKED = f"""
(SELECT row_number() OVER (ORDER BY ticket_count DESC, unique_contacts DESC,
            CASE pattern_type WHEN 'recurring_issue' THEN 0 WHEN 'repeat_contact' THEN 1 ELSE 2 END,
            account, group_key)::INTEGER AS rank, *
   FROM {patterns(WINDOW)} p)"""

TOP_PATTERNS_SQL = f"""
SELECT rank, pattern_type, account, group_key, issue_type, ticket_count, unique_contacts, recurrence_rate,
       account_noise_ratio
  FROM {RANKED} r WHERE rank <= 20
"""

SIGNIFICANT_PATTERNS_SQL = f"""
SELECT rank, pattern_type, account, group_key, issue_type, ticket_count
  FROM {RANKED} r WHERE rank <= 20 AND ticket_count >= 3
"""

PATTERN_REPORT_SQL = f"""
SELECT rank, pattern_type, substring(account, 1, 35) AS account, substring(issue_type, 1, 25) AS issue_type,
       ticket_count AS tickets, unique_contacts AS contacts,
       coalesce(CAST(recurrence_rate AS VARCHAR), 'nan') || '/wk' AS rate,
       CAST(printf('%.1f', account_noise_ratio * 100)::DOUBLE AS VARCHAR) || '%' AS share
  FROM {RANKED} r WHERE rank <= 20
"""
