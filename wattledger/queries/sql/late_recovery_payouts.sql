SELECT generator, plant, utility, accrual_month, cash_month, if(rate IS NULL, 'no_close', 'payable') AS status,
       billings, settled AS recovered, interest + fine AS penalties, rate,
       @product(settled, 1 - rate) AS generator_share, @product(settled, rate) AS platform_share,
       @product(penalties, 1 - rate) AS generator_penalties, @product(penalties, rate) AS platform_penalties,
       generator_share + generator_penalties AS generator_owed
FROM cash_ledger LEFT JOIN (
    SELECT generator, plant, utility, accrual_month, first(rate ORDER BY processed_at, rate) AS rate
    FROM publish_payouts_once GROUP BY ALL
) USING (generator, plant, utility, accrual_month)
WHERE settlement_class = 'recuperacao_apos_d60'
