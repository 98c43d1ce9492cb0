WITH pairs(a_column, b_column, a, b) AS (
    SELECT 'disco_consumer_unit_id', identifier, installation, identifier_value FROM installation_identifiers
    UNION
    SELECT 'billing_energy_farm_id', 'usina', billing_energy_farm_id, usina
    FROM load_billings JOIN load_charges USING (billing_id)
    JOIN load_customer_months ON numero_instalacao = disco_consumer_unit_id AND mes_referencia = reference_month
    WHERE billing_energy_farm_id IS NOT NULL AND usina IS NOT NULL
)
SELECT from_column, to_column, count(*) AS from_values, @count(partners = 1) AS single_valued,
       @count(partners > 1) AS multi_valued, max(partners) AS max_partners
FROM (
    SELECT a_column AS from_column, b_column AS to_column, a, count(*) AS partners FROM pairs GROUP BY ALL
    UNION ALL SELECT b_column, a_column, b, count(*) FROM pairs GROUP BY ALL
)
GROUP BY ALL
