SELECT generator,
       CAST(row_number() OVER (PARTITION BY generator ORDER BY @total(gross) DESC, installation) AS INTEGER)
           AS debt_rank,
       installation, count(*) AS overdue_months, @total(gross) AS overdue_gross, min(due_on) AS oldest_due
FROM customer_settlement
WHERE generator IS NOT NULL AND issued AND NOT paid AND deadline < DATE '2025-09-01'
GROUP BY generator, installation QUALIFY debt_rank <= 10
