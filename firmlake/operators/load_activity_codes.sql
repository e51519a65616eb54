-- load_activity_codes: the same rows in SQL, over the raw extract tables.
SELECT code, description FROM activity_codes
