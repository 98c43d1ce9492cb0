SELECT source_type, target_type, count(*) AS edges, count(DISTINCT source) AS sources, count(DISTINCT target) AS targets
FROM load_edges GROUP BY ALL
