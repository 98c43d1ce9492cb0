SELECT accrual_month, cash_month, count(*) AS row_count, @count(on_time) AS on_time_count, @count(late) AS late_count,
       @total(settled_on_time) AS settled_on_time, @total(settled_late) AS settled_late
FROM customer_settlement GROUP BY ALL
