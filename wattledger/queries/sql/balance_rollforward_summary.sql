SELECT count(*) AS row_count,
       @count(abs(balance_gap) <= 0.02) AS balance_reconciled, @count(abs(balance_gap) > 0.02) AS balance_divergent,
       @count(abs(billing_gap) <= 0.02) AS billing_reconciled, @count(abs(billing_gap) > 0.02) AS billing_divergent,
       @count(negative_offset) AS negative_offsets, @count(churn_is_balance) AS churn_rows
FROM balance_gaps
