-- capital_parse_failures: the same rows in SQL, over the raw extract tables.
SELECT company_id, lot, share_capital
FROM company_extract
WHERE share_capital IS NOT NULL AND NOT regexp_full_match(trim(replace(share_capital, ',', '.'), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
