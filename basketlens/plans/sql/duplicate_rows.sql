WITH d AS (SELECT count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM basket_lines)) AS k FROM basket_lines)
SELECT CAST(n - k AS BIGINT) AS duplicates, CASE WHEN n > 0 THEN 100.0 * (n - k) / n END AS duplicate_percentage FROM d
