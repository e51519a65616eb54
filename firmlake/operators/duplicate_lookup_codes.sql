-- duplicate_lookup_codes: the same rows in SQL, over the raw extract tables.
SELECT 'activities' AS lookup, code, count(*) AS rows, list_sort(list(DISTINCT description)) AS descriptions
FROM activity_codes GROUP BY code HAVING count(*) >= 2 UNION ALL
SELECT 'municipalities' AS lookup, code, count(*) AS rows, list_sort(list(DISTINCT description)) AS descriptions
FROM municipality_codes GROUP BY code HAVING count(*) >= 2 UNION ALL
SELECT 'legal_natures' AS lookup, code, count(*) AS rows, list_sort(list(DISTINCT description)) AS descriptions
FROM legal_nature_codes GROUP BY code HAVING count(*) >= 2
