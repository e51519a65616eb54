-- branch_counts_by_activity: the same rows in SQL, over the raw extract tables.
WITH branches AS (
    SELECT company_id, branch_no, check_digits,
           upper(trim(trade_name, ' ' || chr(160))) AS trade_name,
           upper(trim(status_code, ' ' || chr(160))) AS status_code,
           trim(activity_code, ' ' || chr(160)) AS activity_code,
           upper(trim(district, ' ' || chr(160))) AS district,
           upper(trim(state, ' ' || chr(160))) AS state,
           upper(trim(municipality_code, ' ' || chr(160))) AS municipality_code
    FROM branch_extract
)
SELECT b.activity_code, n.activity_name, b.branches
FROM (SELECT activity_code, count(*) AS branches
      FROM (SELECT DISTINCT activity_code, company_id, branch_no, check_digits FROM branches) GROUP BY activity_code) b
LEFT JOIN (SELECT code, min(description) AS activity_name FROM activity_codes GROUP BY code) n
  ON b.activity_code = n.code
