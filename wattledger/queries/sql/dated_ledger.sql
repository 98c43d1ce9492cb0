-- The cash ledger, as of each run date.
SELECT as_of, generator, plant, utility, accrual_month, cash_month,
       if(on_time, 'dentro_d60', if(late, 'recuperacao_apos_d60', 'vencimento_ausente')) AS settlement_class,
       count(DISTINCT billing_id) AS billings, count(DISTINCT installation) AS installations,
       sum(credits_paid) AS credits_paid, @total(billing_amount) AS billing_amount, @total(principal) AS principal,
       @total(settled) AS settled, @total(interest) AS interest, @total(fine) AS fine, max(ingested_at) AS ingested_at
FROM dated_settlement
WHERE COLUMNS('^(generator|plant|utility|cash_month)$') IS NOT NULL
GROUP BY ALL
