SELECT bucket, count(*) AS row_count, @total(principal) AS principal, @total(settled) AS settled
FROM customer_settlement GROUP BY ALL
