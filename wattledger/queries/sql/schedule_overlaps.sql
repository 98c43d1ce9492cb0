SELECT DISTINCT gerador AS generator, disco AS utility,
       a.id_tr AS schedule_a, a.data_inicio AS start_a, a.data_final AS end_a,
       b.id_tr AS schedule_b, b.data_inicio AS start_b, b.data_final AS end_b
FROM load_rate_bands a JOIN load_rate_bands b USING (gerador, disco)
WHERE schedule_a < schedule_b AND start_a <= end_b AND start_b <= end_a
