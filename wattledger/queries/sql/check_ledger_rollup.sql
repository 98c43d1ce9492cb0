SELECT generator, plant, utility, accrual_month, cash_month, settlement_class,
       d.settled AS detail_settled, l.settled AS ledger_settled,
       coalesce(d.settled, 0) - coalesce(l.settled, 0) AS difference
FROM cash_ledger d
FULL JOIN (SELECT * FROM dated_ledger WHERE as_of = DATE '2025-08-01') l
    USING (generator, plant, utility, accrual_month, cash_month, settlement_class)
WHERE abs(difference) > 0.01
