"""Expected results of the review jobs as DuckDB SQL over views named after the tables."""

PROMPT_AUDIT_SQL = """
WITH lines AS (
  SELECT request_id, line, split_part(substr(line, 4), ']', 1) AS ticket_number
  FROM (SELECT request_id, unnest(string_split(prompt_text, chr(10))) AS line FROM model_prompts)
  WHERE starts_with(line, '  [') AND contains(line, ']')
), present AS (
  SELECT ticket_number, '  [' || ticket_number || '] ' || title || ' | ' || issue_type || ' / ' || sub_issue_type || ' | '
         || replace(substr(description, 1, 250), chr(10), ' ') AS line
  FROM tickets
), counted AS (
  SELECT request_id, count(*) AS cited, count_if(p.line IS NULL) AS missing, count_if(p.line <> l.line) AS changed
  FROM lines l LEFT JOIN present p USING (ticket_number) GROUP BY request_id
)
SELECT request_id, coalesce(cited, 0), coalesce(missing, 0), coalesce(changed, 0)
FROM model_prompts LEFT JOIN counted USING (request_id)
"""
