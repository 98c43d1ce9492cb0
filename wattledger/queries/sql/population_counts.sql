WITH keyed(table_name, key, trusted) AS (
    SELECT 'energy_clients', [numero_instalacao::VARCHAR, mes_referencia::VARCHAR],
        (SELECT count(*) FROM load_customer_months) FROM cleaned_customer_months
    UNION ALL SELECT 'energy_farms', [usina::VARCHAR, mes_referencia::VARCHAR],
        (SELECT count(*) FROM load_plant_months) FROM cleaned_plant_months
    UNION ALL SELECT 'energy_generator_take_rates', [id_tr::VARCHAR, desempenho_min::VARCHAR],
        (SELECT count(*) FROM load_rate_bands) FROM cleaned_rate_bands
    UNION ALL SELECT 'finance_billings', [billing_id::VARCHAR],
        (SELECT count(*) FROM load_billings) FROM cleaned_billings
    UNION ALL SELECT 'finance_charges', [charge_id::VARCHAR],
        (SELECT count(*) FROM load_charges) FROM cleaned_charges
    UNION ALL SELECT 'finance_boletos', [bank_slip_id::VARCHAR],
        (SELECT count(*) FROM load_bank_slips) FROM cleaned_bank_slips
    UNION ALL SELECT 'finance_pixs', [pix_id::VARCHAR],
        (SELECT count(*) FROM load_instant_payments) FROM cleaned_instant_payments
    UNION ALL SELECT 'finance_relations', [source::VARCHAR, target::VARCHAR],
        (SELECT count(*) FROM load_edges) FROM cleaned_edges
)
SELECT table_name, count(*) AS raw_rows, @count(NOT whole) AS keyless_rows,
       @count(whole) - count(DISTINCT key) FILTER (whole) AS superseded_rows,
       count(DISTINCT key) FILTER (whole) - trusted AS rejected_rows, trusted AS trusted_rows
FROM (SELECT *, list_count(key) = len(key) AS whole FROM keyed)
GROUP BY table_name, trusted
