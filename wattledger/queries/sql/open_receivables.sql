WITH items AS (
    SELECT generator, gross, due_on, paid_on, CAST(b.create_at AS DATE) AS opened,
           greatest(coalesce(paid_on, CAST(b.cancelled_at AS DATE), DATE 'infinity'), opened) AS cleared,
           due_on IS NULL OR (paid AND paid_on IS NULL) AS lacks_date
    FROM customer_settlement JOIN load_billings b USING (billing_id) WHERE issued
), months AS (
    SELECT CAST(unnest(generate_series(DATE '2024-07-01', DATE '2025-08-01', INTERVAL 1 MONTH)) AS DATE) AS month_begin,
           *
    FROM items
), balances AS (
    SELECT *, last_day(month_begin) AS month_end, if(opened <= month_end AND cleared > month_end, gross, 0) AS owed,
           if(lacks_date, NULL, month_end - due_on) AS days
    FROM months
)
SELECT generator, month_end, @total(if(opened < month_begin AND cleared >= month_begin, gross, 0)) AS opening,
       @total(if(opened BETWEEN month_begin AND month_end, gross, 0)) AS issued,
       @total(if(cleared BETWEEN month_begin AND month_end AND paid_on IS NOT NULL, gross, 0)) AS paid,
       @total(if(cleared BETWEEN month_begin AND month_end AND paid_on IS NULL, gross, 0)) AS cancelled,
       @total(owed) AS closing, @total(if(lacks_date, owed, 0)) AS undated, @total(if(days <= 0, owed, 0)) AS not_due,
       @total(if(days BETWEEN 1 AND 30, owed, 0)) AS overdue_1_30,
       @total(if(days BETWEEN 31 AND 60, owed, 0)) AS overdue_31_60, @total(if(days > 60, owed, 0)) AS overdue_over_60
FROM balances GROUP BY ALL
