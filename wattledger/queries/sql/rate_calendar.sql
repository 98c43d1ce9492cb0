SELECT id_tr AS schedule_id, desempenho_min AS band_min, CAST(day AS DATE) AS accrual_month, gerador AS generator,
       disco AS utility, desempenho_max AS band_max, tr_percentual AS rate
FROM load_rate_bands
JOIN (
    SELECT unnest(generate_series(@month(min(accrual_month)), max(accrual_month), INTERVAL 1 MONTH)) AS day
    FROM plant_records
) ON day BETWEEN data_inicio AND data_final
