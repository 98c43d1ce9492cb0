-- Each plant month with the number of bands that apply, as of each run date.
SELECT p.*, count(id_tr) AS bands, max(id_tr) AS schedule_id, max(desempenho_min) AS band_min,
       max(desempenho_max) AS band_max, max(tr_percentual) AS rate
FROM dated_performance p
LEFT JOIN dated_rate_bands b ON b.as_of = p.as_of AND gerador = generator AND disco = utility
    AND accrual_month BETWEEN data_inicio AND data_final
    AND coalesce(performance, 0) >= desempenho_min AND coalesce(performance, 0) < desempenho_max
GROUP BY ALL
