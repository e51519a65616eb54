-- largest_companies_by_branches: the same rows in SQL, over the raw extract tables.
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
SELECT CAST(row_number() OVER (ORDER BY branches DESC, company_id ASC) AS INTEGER) AS rank, company_id, branches
FROM (SELECT company_id, count(*) AS branches FROM (SELECT DISTINCT company_id, branch_no, check_digits FROM branches) GROUP BY company_id)
ORDER BY branches DESC, company_id ASC
LIMIT 100
