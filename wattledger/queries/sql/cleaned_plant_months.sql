-- Every raw row of the plant months, cleaned and typed.
SELECT @text(gerador) AS gerador, @text(usina) AS usina, upper(@text(disco)) AS disco,
       @date(mes_referencia) AS mes_referencia,
       @number(COLUMNS('^(.*_k_wh|tusd_brl)$')) AS "\0",
       @date(mes_de_desconto_tusd_gerador) AS mes_de_desconto_tusd_gerador,
       @number(COLUMNS('^aluguel_.*')) AS "\0",
       @number(regexp_extract(@text(operations_and_maintenance_cost_brl), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'))
           AS operations_and_maintenance_cost_brl,
       @number(tusd_descontada_gerador) AS tusd_descontada_gerador, @utc(_ingested_at) AS _ingested_at
FROM energy_farms
