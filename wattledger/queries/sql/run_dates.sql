-- The days as of which the books are stated. The last row stands for "every row", on the usual run date.
SELECT CAST(day AS DATE) AS as_of, CAST(day AS DATE) AS run_date
FROM generate_series(DATE '2024-10-01', DATE '2025-09-01', INTERVAL 1 MONTH) AS days(day)
UNION ALL
SELECT DATE 'infinity', DATE '2025-09-01'
