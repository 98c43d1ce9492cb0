SELECT 'load_customer_months' AS table_name, count(*) AS row_count, @total(gmv_gerador_brl) AS control_total
FROM load_customer_months
UNION ALL SELECT 'load_plant_months', count(*), @total(tusd_descontada_gerador) FROM load_plant_months
UNION ALL SELECT 'load_rate_bands', count(*), @total(tr_percentual) FROM load_rate_bands
UNION ALL SELECT 'load_billings', count(*), @total(amount) FROM load_billings
UNION ALL SELECT 'load_charges', count(*), @total(amount) FROM load_charges
UNION ALL SELECT 'load_bank_slips', count(*), @total(amount) FROM load_bank_slips
UNION ALL SELECT 'load_instant_payments', count(*), @total(amount) FROM load_instant_payments
UNION ALL SELECT 'load_edges', count(*), NULL FROM load_edges
UNION ALL SELECT 'payment_instruments', count(*), @total(amount) FROM payment_instruments
UNION ALL SELECT 'customer_settlement', count(*), @total(settled) FROM customer_settlement
UNION ALL SELECT 'cash_ledger', count(*), @total(settled) FROM cash_ledger
UNION ALL SELECT 'plant_performance', count(*), @total(settled_on_time) FROM plant_performance
UNION ALL SELECT 'publish_payouts_once', count(*), @total(generator_payout) FROM publish_payouts_once
