SELECT generator, plant, utility, accrual_month, if(c.rate IS NULL, 'withdrawn', 'changed') AS drift,
       f.rate AS frozen_rate, c.rate AS current_rate, f.revenue AS frozen_revenue, c.revenue AS current_revenue,
       f.settled_late AS frozen_settled_late, c.settled_late AS current_settled_late,
       f.generator_payout AS frozen_payout, c.generator_payout AS current_payout
FROM dated_payouts f LEFT JOIN payout_report c USING (generator, plant, utility, accrual_month)
WHERE as_of = DATE '2025-04-01' AND (
    c.rate IS NULL OR c.rate <> f.rate OR c.revenue <> f.revenue OR c.settled_late <> f.settled_late
    OR c.generator_payout <> f.generator_payout
)
