SELECT b.id_tr AS schedule_id, min(b.gerador) AS generator, min(b.disco) AS utility, count(*) AS bands,
       min(b.desempenho_min) AS covers_from, max(b.desempenho_max) AS covers_to,
       min(b.data_inicio) AS valid_from, max(b.data_final) AS valid_to,
       min(b.tr_percentual) AS min_rate, max(b.tr_percentual) AS max_rate,
       @count(b.desempenho_max <= b.desempenho_min) AS empty_bands,
       @count(b.data_inicio > b.data_final) AS reversed_dates,
       @count(b.desempenho_min > p.desempenho_max) AS gap_count,
       @count(b.desempenho_min < p.desempenho_max) AS overlap_count,
       @count(b.tr_percentual < p.tr_percentual) AS falling_rates
FROM load_rate_bands b
ASOF LEFT JOIN load_rate_bands p ON p.id_tr = b.id_tr AND p.desempenho_min < b.desempenho_min
GROUP BY ALL
