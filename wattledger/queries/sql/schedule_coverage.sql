SELECT entity, accrual_month, schedules, count(*) AS row_count
FROM (
    SELECT entity, mes_referencia AS accrual_month, (
        SELECT count(DISTINCT id_tr) FROM load_rate_bands b
        WHERE b.gerador = f.gerador AND b.disco = f.disco AND mes_referencia BETWEEN data_inicio AND data_final
    ) AS schedules
    FROM (
        SELECT 'customer' AS entity, gerador, disco, mes_referencia FROM load_customer_months
        UNION ALL SELECT 'plant', gerador, disco, mes_referencia FROM load_plant_months
    ) f
)
GROUP BY ALL
