SELECT CAST(create_at AS DATE) AS created_on, target_type, count(*) AS arrivals,
       count(DISTINCT (source, target)) AS edges, @count(ingestion_time < create_at) AS early,
       @count(ingestion_time > create_at + INTERVAL 1 HOUR) AS slow,
       max(epoch_us(ingestion_time) - epoch_us(create_at)) AS max_delay_micros
FROM cleaned_edges WHERE source IS NOT NULL AND target IS NOT NULL AND create_at IS NOT NULL GROUP BY ALL
