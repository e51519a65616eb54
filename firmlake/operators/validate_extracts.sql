-- validate_extracts: the same rows in SQL, over the raw extract tables.
SELECT 'company_extract' AS extract, 'bad_company_id' AS rule,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(company_id, '[0-9]{8}'), false)) AS rows
FROM company_extract
UNION ALL
SELECT 'company_extract', 'bad_capital',
       count(*) FILTER (WHERE share_capital IS NOT NULL AND NOT regexp_full_match(trim(replace(share_capital, ',', '.'), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
FROM company_extract
UNION ALL
SELECT 'branch_extract', 'bad_company_id',
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(company_id, '[0-9]{8}'), false))
FROM branch_extract
UNION ALL
SELECT 'branch_extract', 'bad_branch_no',
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(branch_no, '[0-9]{4}'), false))
FROM branch_extract
UNION ALL
SELECT 'branch_extract', 'bad_check_digits',
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(check_digits, '[0-9]{2}'), false))
FROM branch_extract
UNION ALL
SELECT 'partner_extract', 'bad_company_id',
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(company_id, '[0-9]{8}'), false))
FROM partner_extract
