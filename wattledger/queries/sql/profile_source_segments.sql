SELECT table_name, dimension, segment, count(*) AS row_count, @count(amount IS NULL) AS null_amounts,
       sum(amount) AS amount
FROM (
    SELECT 'energy_clients' AS table_name, unnest(['accrual_month', 'utility', 'etapa', 'status']) AS dimension,
           unnest([mes_referencia::VARCHAR, disco, etapa, status]) AS segment, gmv_gerador_brl AS amount
    FROM load_customer_months
    UNION ALL
    SELECT 'finance_charges', unnest(['accrual_month', 'status', 'product', 'type', 'subscriber_type']),
           unnest([reference_month::VARCHAR, status, product, type, subscriber_type]), amount
    FROM load_charges
    UNION ALL
    SELECT 'finance_boletos', unnest(['status', 'receiver_type', 'receiver_id']),
           unnest([status, receiver_type, receiver_id]), amount
    FROM load_bank_slips
    UNION ALL
    SELECT 'finance_pixs', unnest(['status', 'receiver_type', 'receiver_id']),
           unnest([status, receiver_type, receiver_id]), amount
    FROM load_instant_payments
)
GROUP BY ALL
