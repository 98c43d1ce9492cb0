-- Every raw row of the rate bands, cleaned and typed.
SELECT @time(update_time) AS update_time, @text(COLUMNS('^(spreadsheet_id|id_gerador|id_tr)$')) AS "\0",
       @number(COLUMNS('^(desempenho_.*|tr_percentual)$')) AS "\0", @text(status) AS status,
       @date(data_inicio) AS data_inicio, @date(data_final) AS data_final,
       @text(gerador) AS gerador, upper(@text(disco)) AS disco, @utc(_ingested_at) AS _ingested_at
FROM energy_generator_take_rates
