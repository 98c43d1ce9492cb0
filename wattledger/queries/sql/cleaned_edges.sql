-- Every raw row of the edges, cleaned and typed.
SELECT source, lower(string_split(source, '#')[1]) AS source_type, regexp_replace(source, '^[^#]+#', '') AS source_id,
       target, lower(string_split(target, '#')[1]) AS target_type, regexp_replace(target, '^[^#]+#', '') AS target_id,
       create_at, ingestion_time, _ingested_at
FROM (
    SELECT @text(source) AS source, @text(target) AS target, @time(create_at) AS create_at,
           @time(ingestion_time) AS ingestion_time, @utc(_ingested_at) AS _ingested_at
    FROM finance_relations
)
