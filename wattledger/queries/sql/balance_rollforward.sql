SELECT *, row_number() OVER (
    ORDER BY if(balance_gap + billing_gap IS NULL, -1, greatest(abs(balance_gap), abs(billing_gap))) DESC,
             installation, accrual_month
) AS severity_rank
FROM balance_gaps WHERE negative_offset OR abs(balance_gap) > 0.02 OR abs(billing_gap) > 0.02
