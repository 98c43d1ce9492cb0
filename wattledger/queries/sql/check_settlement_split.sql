SELECT installation, accrual_month, billing_id, bucket, paid, on_time, late,
       if(paid, on_time = late, on_time OR late) AS bad_flags, abs(difference) > 0.01 AS bad_split, difference
FROM (
    SELECT *, coalesce(settled, 0) - coalesce(settled_on_time, 0) - coalesce(settled_late, 0) AS difference
    FROM customer_settlement
)
WHERE bad_flags OR bad_split
