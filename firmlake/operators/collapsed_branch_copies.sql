-- collapsed_branch_copies: the same rows in SQL, over the raw extract tables.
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
SELECT company_id, branch_no, check_digits, trade_name, state, municipality_code,
       status_code, activity_code, count(*) AS copies, count(DISTINCT district) AS districts
FROM branches
GROUP BY ALL
HAVING count(*) >= 2
